"""Small daily summaries that tell how many distinct visitors came in any span of days.

Distinct counts of single days cannot be added up, but sketches of them can be
merged.  One sketch is stored per run date and source.  Its size is bounded
however many visitors came, and a reloaded day replaces only its own sketches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.functions.referrer import DEFAULT_RULES, Rule, classify
from visitlens.plans.curate import LABEL
from visitlens.schemas import RUN_DATE
from visitlens.sinks.tables import write_partitions

#: Binary logarithm of a sketch's registers: 16 KiB at most, and a standard error of 0.8%.
LOG_REGISTERS = 14
#: Label of the visitors of all sources together.
ALL = "all"


def summarise_days(rows: DataFrame, table: str, location: str | None = None,
                   rules: Sequence[Rule] = DEFAULT_RULES) -> int:
    """Store one sketch of visitors per run date and source, replacing those of the run dates in ``rows``.

    A visitor counts under every source of their events.  Rows without an id count
    for nobody.
    """
    visitor = F.when(F.col("distinct_id").isNotNull(), F.xxhash64("distinct_id"))
    sketches = rows.groupBy(classify(F.col("referring_domain"), rules).alias(LABEL), RUN_DATE).agg(
        F.hll_sketch_agg(visitor, LOG_REGISTERS).alias("visitors"))
    return write_partitions(sketches.select(LABEL, "visitors", RUN_DATE), table, location=location)


def every_span(summaries: DataFrame) -> DataFrame:
    """All spans from a stored run date to the same or a later one: ``first_date`` and ``last_date``."""
    days = summaries.agg(F.collect_set(RUN_DATE).alias("days"))
    spans = days.select(F.explode("days").alias("first_date"), "days")
    later = F.filter("days", lambda day: day >= F.col("first_date"))
    return spans.select("first_date", F.explode(later).alias("last_date"))


def visitors_in_spans(summaries: DataFrame, spans: DataFrame) -> DataFrame:
    """Distinct visitors per span and source, and under ``all`` of any source, estimated from stored sketches.

    Each sketch is read once for every span that covers its day.  A source without
    visitors in a span has no row.
    """
    first, last = (F.to_date(F.col(x).cast("string"), "yyyyMMdd") for x in ("first_date", "last_date"))
    covered = spans.distinct().withColumn("day", F.explode(F.sequence(first, last)))
    covered = covered.withColumn(RUN_DATE, F.date_format("day", "yyyyMMdd").cast("int"))
    labelled = covered.join(summaries, RUN_DATE).withColumn(LABEL, F.explode(F.array(F.col(LABEL), F.lit(ALL))))
    merged = labelled.groupBy("first_date", "last_date", LABEL).agg(F.hll_union_agg("visitors").alias("visitors"))
    estimate = F.hll_sketch_estimate("visitors").cast("double")
    return merged.withColumn("visitors", estimate).where("visitors > 0")
