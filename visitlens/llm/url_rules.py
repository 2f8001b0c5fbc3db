"""Allow or block URLs by given rules, and by association rules mined from their verdicts.

A given rule names a host and the start of a path; it also covers the host's
subdomains, and the longest rule that fits decides.  URLs that no rule covers are
judged by what the covered ones have in common: FP-growth finds combinations of
URL tokens that come with one verdict often and reliably enough.  Mined rules
are indexed by their rarest token, so a URL meets few rules that do not fit it,
and tokens that most URLs have lead to none.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.sources.tables import read_parquet_table

#: Share of the labelled URLs that hold a combination, and of those that have its verdict.
SUPPORT, CONFIDENCE = 0.01, 0.8

_LOWER = "abcdefghijklmnopqrstuvwxyz"
#: Stands before a verdict among the tokens; no token has two slashes.
_VERDICT = "//"


@dataclass(frozen=True)
class Rule:
    """A verdict for a host, its subdomains and all paths that start alike."""

    verdict: str
    host: str
    path: str = "/"


RULES = (Rule("block", "net"), Rule("allow", "example.net", "/en/"), Rule("block", "example.com", "/de/"),
         Rule("allow", "org", "/fr/"))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a URL; both empty when it has none."""
    rest = F.when(F.contains(url, F.lit("://")), F.expr("substring(url, locate('://', url) + 3)")).otherwise("")
    host = F.regexp_extract(rest, r"(?s)^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    return F.translate(host, _LOWER.upper(), _LOWER), path


def given_rule(rules: tuple[Rule, ...]) -> Column:
    """The longest rule that fits the columns host and path, as (rule, verdict)."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    # The last condition added is asked first.
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = (F.col("host") == rule.host) | F.endswith("host", F.lit(f".{rule.host}"))
        result = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        found = F.when(fits & F.startswith("path", F.lit(rule.path)), result).otherwise(found)
    return found


def url_tokens() -> Column:
    """Distinct tokens of the columns host and path: host parts, their words, and path parts."""
    host = F.split("host", r"\.")
    words = F.flatten(F.transform(host, lambda part: F.split(part, "-")))
    path = F.transform(F.split("path", "/"), lambda part: F.concat(F.lit("/"), part))
    return F.array_remove(F.array_remove(F.array_distinct(F.concat(host, words, path)), ""), "/")


def mined_rules(labelled: DataFrame, support: float = SUPPORT, confidence: float = CONFIDENCE) -> DataFrame:
    """Association rules from tokens to verdicts: columns tokens, verdict, confidence and support."""
    items = labelled.select(F.array_append("tokens", F.concat(F.lit(_VERDICT), "verdict")).alias("items"))
    rules = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(items).associationRules
    verdict = F.get("consequent", F.lit(0))
    return rules.where(F.startswith(verdict, F.lit(_VERDICT))).select(
        F.col("antecedent").alias("tokens"), F.substring(verdict, len(_VERDICT) + 1, 1000).alias("verdict"),
        "confidence", "support")


def by_rarest_token(rules: DataFrame, asked: DataFrame) -> DataFrame:
    """Each mined rule (column ``mined``) with the one of its tokens that the fewest rows of ``asked`` have."""
    mined = rules.select(F.struct("confidence", F.size("tokens").alias("size"), "support", "verdict", "tokens")
                         .alias("mined"))
    often = asked.groupBy("token").count()
    places = mined.select("mined", F.explode("mined.tokens").alias("token")).join(often, "token", "left")
    return places.groupBy("mined").agg(
        F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "token"))["token"].alias("token"))


def judged_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "page_id", url_col: str = "url",
                default: str = "allow") -> DataFrame:
    """A verdict for every URL.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (the given rule that decided,
    else NULL) and ``verdict``.  Of the mined rules that fit a URL, the most
    reliable decides, then the one with more tokens; a URL that none fits gets
    ``default``.  A NULL URL, or one without ``://``, has no host and no path.
    Repeated rows give repeated results; other columns are ignored.
    """
    urls = pages.select(F.col(id_col).alias("page_id"), F.coalesce(F.col(url_col).cast("string"), F.lit("")).alias("url"))
    host, path = host_and_path(F.col("url"))
    parsed = urls.withColumns({"host": host, "path": path}).withColumn("given", given_rule(rules))
    # Equal places are judged once, so a host with a third of all pages is no burden.
    places = parsed.select("host", "path", "given").distinct().withColumn("tokens", url_tokens())
    labelled = places.where("given IS NOT NULL").select("tokens", F.col("given.verdict").alias("verdict"))
    asked = places.where("given IS NULL").select("host", "path", "tokens", F.explode("tokens").alias("token"))
    met = asked.join(by_rarest_token(mined_rules(labelled), asked), "token").where(
        F.size(F.array_except("mined.tokens", "tokens")) == 0)
    best = met.groupBy("host", "path").agg(F.max("mined").alias("mined"))
    return parsed.join(best, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("given.rule").alias("rule"),
        F.coalesce("given.verdict", "mined.verdict", F.lit(default)).alias("verdict"))


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each page of the folder may be used, by its URL."""
    return judged_urls(read_parquet_table(spark, sf_dir, "pages"))
