"""Find personal data and secrets in texts with DataFrame functions alone.

Well-formed e-mail addresses, IP addresses, card numbers and phone numbers are
found by pattern and checked by their digits.  Everything else is only a
candidate, since no single sign tells whether it is private: other long numbers
and keys, and names of people, street addresses, dates and passwords.  Several
weak labelers vote on each: patterns, gazetteers of names, word lists for what
stands before it, and the way it is quoted or assigned.  Expectation-maximisation
over the counts of all vote combinations estimates how far each labeler can be
trusted, without any labelled text, for codes and for personal details apart.
The resulting probabilities train a classifier over the candidate's shape and
surroundings, which decides.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.sources.tables import read_parquet_table

#: Kinds of spans in the order of ties; those from ``number`` on come from the classifier.
KINDS = ("email", "ip", "card", "phone", "number", "secret", "name", "address", "date", "password")

_FIRST_DETAIL = KINDS.index("name")

# Possessive quantifiers never give back what they took, so long runs cost linear time.
_EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
# Shorter runs of digits cannot be cards.
_CARD = r"[0-9](?:[\x20-]?[0-9]){11,}+"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
# A candidate with the two words before it and the character behind it.
_CANDIDATE = r"(?<![A-Za-z0-9_])(?:[0-9][0-9-]{7,}+|[A-Za-z0-9_-]{16,}+)(?![A-Za-z0-9_])"

# Words that announce private numbers and keys, and words that announce harmless ones.
_PRIVATE_WORDS = ("token", "key", "secret", "password", "passwd", "pwd", "api", "auth", "bearer", "card", "visa",
                  "account", "iban", "phone", "tel", "call", "mobile", "ssn", "passport")
_HARMLESS_WORDS = ("page", "order", "version", "isbn", "issn", "doi", "commit", "build", "year", "figure", "item")

# Given names and family names that are common where English, German, French or Spanish is spoken.
GIVEN_NAMES = tuple("""Alice Andrea Andreas Anna Anne Antonio Barbara Carlos Carmen Catherine Charles Christian Claire
Claudia Daniel David Elena Elizabeth Emily Emma Francisco Franz Hans Helen Isabel Jack James Javier Jean Jennifer Jessica
Johann John Jorge José Joseph Juan Julia Julie Jürgen Karl Katharina Klaus Laura Linda Lucas Luis Luise Manuel Margaret
Maria Marie Mark Martin Mary Michael Miguel Monika Nicolas Olivia Oliver Patricia Paul Pedro Peter Petra Philippe Pierre
Rafael Richard Robert Sabine Sarah Sofia Sophie Stefan Susan Teresa Thomas Ursula William Wolfgang""".split())
FAMILY_NAMES = tuple("""Anderson Bauer Becker Bernard Brown Clark Davis Dubois Durand Fernández Fischer García Gómez
González Hernández Hoffmann Jackson Johnson Jones Koch Lefebvre Lewis López Martin Martínez Meyer Miller Moore Moreau Müller
Pérez Petit Richter Robinson Rodríguez Sánchez Schäfer Schmidt Schneider Schulz Smith Taylor Thompson Wagner Walker Weber
White Williams Wilson Wolf Wright""".split())

# Words that close a street's name, or open it.
_STREETS = r"(?:Street|St|Road|Rd|Avenue|Ave|Lane|Ln|Drive|Court|Square|Boulevard|Blvd|Terrace|Way)"
_ADDRESS = (rf"[0-9]{{1,5}}[a-z]?\x20(?:\p{{Lu}}\p{{Ll}}++\x20){{1,3}}{_STREETS}\b"
            r"|\p{Lu}\p{Ll}*(?:straße|strasse|gasse|weg|platz|allee)\x20[0-9]{1,4}[a-z]?\b"
            r"|[0-9]{1,4},?\x20(?:rue|avenue|place|boulevard)\x20(?:\p{Ll}{1,3}\x20){0,2}\p{Lu}\p{L}++"
            r"|(?:Calle|Avenida|Plaza)\x20(?:\p{Ll}{1,3}\x20){0,2}\p{Lu}\p{L}++,?\x20[0-9]{1,4}\b")
_DATE = r"[0-9]{1,2}[./-][0-9]{1,2}[./-][0-9]{4}\b|[0-9]{4}-[0-9]{2}-[0-9]{2}\b"
_PASSWORD = r"(?<=(?:password|passwd|passcode|pwd|Password|Passwort)(?:[:=]|[:=]\x20|\x20is\x20))[^\x20\x09-\x0D\"',;]{4,}"
_NAME = r"(?!(?:Dear|Hello|Mr|Mrs|Ms|Miss|Dr|Prof|Herr|Frau|Monsieur|Madame|The)\b)\p{Lu}\p{Ll}++(?:\x20\p{Lu}\.)?(?:[\x20-]\p{Lu}\p{Ll}++){1,3}"
# All of them but passwords begin with a digit or a capital, which is the quickest thing to test.
_DETAIL = rf"(?=[0-9A-ZÀ-Þ])(?<![\p{{L}}0-9])(?:{_ADDRESS}|{_DATE}|{_NAME})"
_DETAIL_OR_PASSWORD = rf"{_PASSWORD}|{_DETAIL}"

# Words that announce a person's details, and words that something else follows.
_PERSONAL_WORDS = ("mr", "mrs", "ms", "miss", "dr", "herr", "frau", "monsieur", "madame", "señor", "señora", "dear",
                   "name", "named", "patient", "contact", "signed", "born", "birth", "birthday", "dob", "geboren", "né",
                   "née", "nacido", "address", "lives at", "living at", "resident", "password", "passwd", "pwd")
_IMPERSONAL_WORDS = ("the", "of", "in", "at", "on", "since", "until", "updated", "published", "released", "version", "page",
                     "by the", "university", "company")

#: Probability from which a candidate counts as private.
PRIVATE = 0.5
_ROUNDS = 50


def _placed(matches: Column, between: Column) -> Column:
    """Matches with their places, from the texts between them, and the 40 characters before each.

    All columns go in as arguments of the array functions: inside a lambda they
    would be computed anew for every element.
    """
    pairs = F.zip_with(matches, F.slice(between, 1, F.size(matches)), lambda value, gap: F.struct(
        value.alias("value"), F.length(gap).alias("skip"), F.substring(gap, -40, 40).alias("before")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(
        "array<struct<start:int,end:int,value:string,before:string>>").alias("spans"))

    def step(state: Column, pair: Column) -> Column:
        begin = state["at"] + pair["skip"]
        end = begin + F.length(pair["value"])
        span = F.struct(begin.alias("start"), end.alias("end"), pair["value"].alias("value"),
                        pair["before"].alias("before"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    return F.aggregate(pairs, start, step, lambda state: state["spans"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the weighted digit sum of a card number ends in 0."""

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int")
        twice = 2 * digit - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(i % 2 == 0, twice).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _is_card(value: Column) -> Column:
    digits = _digits(value)
    return F.when(F.length(digits).between(12, 19), _luhn(digits)).otherwise(False)


_CHECKS: dict[str, tuple[str, str, Callable[[Column], Column]]] = {
    "email": (_EMAIL, "@", lambda value: F.lit(True)),
    "ip": (_IP, ".", lambda value: F.forall(F.split(value, r"\."), lambda part: part.cast("double") <= 255)),
    "card": (_CARD, "", _is_card),
    "phone": (_PHONE, "+", lambda value: F.length(_digits(value)).between(9, 15)),
}


def _passing(placed: Column, kind: int, check: Callable[[Column], Column]) -> Column:
    """(start, kind, end) of the matches that pass a check."""
    return F.transform(F.filter(placed, lambda span: check(span["value"])), lambda span: F.struct(
        span["start"].alias("start"), F.lit(kind).alias("kind"), span["end"].alias("end")))


def with_known_spans(texts: DataFrame) -> DataFrame:
    """Add the column ``known`` to a frame with ``text``: an array of (start, kind, end), ordered."""
    for kind, (pattern, sign, _) in _CHECKS.items():
        may = F.contains("text", F.lit(sign))
        none = F.array().cast("array<string>")
        texts = texts.withColumn(f"{kind}_found", F.when(
            may, F.regexp_extract_all("text", F.lit(pattern), F.lit(0))).otherwise(none))
        texts = texts.withColumn(f"{kind}_between", F.when(
            F.size(f"{kind}_found") > 0, F.split("text", pattern, -1)).otherwise(none))
    parts = [_passing(_placed(F.col(f"{kind}_found"), F.col(f"{kind}_between")), number, check)
             for number, (kind, (_, _, check)) in enumerate(_CHECKS.items())]
    spent = [f"{kind}_{part}" for kind in _CHECKS for part in ("found", "between")]
    return texts.withColumn("known", F.array_sort(F.concat(*parts))).drop(*spent)


def with_candidates(texts: DataFrame) -> DataFrame:
    """Add ``candidates``: places, votes and traits of long numbers and keys outside the known spans."""
    none = F.array().cast("array<string>")
    texts = texts.withColumn("found", F.regexp_extract_all("text", F.lit(_CANDIDATE), F.lit(0)))
    texts = texts.withColumn("between", F.when(F.size("found") > 0, F.split("text", _CANDIDATE, -1)).otherwise(none))
    placed = F.filter(_placed(F.col("found"), F.col("between")), lambda span: span["value"].rlike("[0-9]") & ~span["value"].rlike(
        f"^(?:{_DATE})$") & ~F.exists(
        "known", lambda known: (known["start"] < span["end"]) & (span["start"] < known["end"])))

    def describe(span: Column) -> Column:
        value = span["value"]
        before = F.lower(span["before"])
        number = value.rlike("^[0-9-]+$")
        count = F.length(_digits(value))
        last_words = r"\b(?:{})\b[^a-z0-9]*$"
        votes = F.concat(
            F.when(value.rlike("^(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{64})$|^(?:sk|pk|ghp|AKIA)"), "1").when(
                number & count.between(13, 19), "1").when(~value.rlike("[0-9].*[0-9].*[0-9]"), "0").otherwise("-"),
            F.when(before.rlike(last_words.format("|".join(_PRIVATE_WORDS))), "1").when(
                before.rlike(last_words.format("|".join(_HARMLESS_WORDS))), "0").otherwise("-"),
            F.when(before.rlike("[=:]\\s*[\"']?$"), "1").when(before.rlike("[/#]$"), "0").otherwise("-"),
            F.when(value.rlike(r"(.)\1{5}|123456|^[a-z]+(?:[-_][a-z0-9]+)+$"), "0").otherwise("-"),
        )
        traits = F.array(
            F.concat(F.lit("kind "), F.when(number, "number").otherwise("key")),
            F.concat(F.lit("length "), F.least(F.floor(F.length(value) / 4), F.lit(12)).cast("string")),
            F.concat(F.lit("digits "), F.floor(4 * count / F.length(value)).cast("string")),
            F.concat(F.lit("case "), value.rlike("[a-z]").cast("string"), value.rlike("[A-Z]").cast("string")),
            F.concat(F.lit("before "), F.regexp_extract(before, r"([=:\"'/#(]?)\s*[\"']?$", 1)),
        )
        return F.struct(span["start"].alias("start"), F.when(number, 4).otherwise(5).alias("kind"),
                        span["end"].alias("end"), votes.alias("votes"), traits.alias("traits"))

    return texts.withColumn("candidates", F.transform(placed, describe)).drop("found", "between")


def with_details(texts: DataFrame) -> DataFrame:
    """Add ``details``: names of people, addresses, dates and passwords outside the known spans, like ``candidates``.

    Capitals in a row are common, so they are a candidate only with a known name or after a title.
    """
    none = F.array().cast("array<string>")
    secret = F.col("text").rlike(r"(?:password|passwd|passcode|pwd|Password|Passwort)(?::|=| is )")
    texts = texts.withColumn("found", F.when(secret, F.regexp_extract_all(
        "text", F.lit(_DETAIL_OR_PASSWORD), F.lit(0))).otherwise(F.regexp_extract_all("text", F.lit(_DETAIL), F.lit(0))))
    texts = texts.withColumn("between", F.when(F.size("found") == 0, none).when(
        secret, F.split("text", _DETAIL_OR_PASSWORD, -1)).otherwise(F.split("text", _DETAIL, -1)))
    given, family = (F.array(*map(F.lit, names)) for names in (GIVEN_NAMES, FAMILY_NAMES))
    last_words = r"\b(?:{})\b[^\p{{L}}0-9]*$"

    def kind_of(value: Column, before: Column) -> Column:
        # The pattern's order: what is neither address, date nor password is a name.
        return F.when(value.rlike(f"^(?:{_ADDRESS})$"), 7).when(value.rlike(f"^(?:{_DATE})$"), 8).when(
            before.rlike(r"(?:password|passwd|passcode|pwd|passwort)(?:[:=]|[:=] | is )$"), 9).otherwise(6)

    def describe(span: Column) -> Column:
        value, before = span["value"], F.lower(span["before"])
        kind, parts = kind_of(value, before), F.split(value, "[ -]")
        announced = before.rlike(last_words.format("|".join(_PERSONAL_WORDS)))
        is_name = kind == 6
        first, last = F.array_contains(given, F.get(parts, F.lit(0))), F.arrays_overlap(family, parts)
        votes = F.concat(
            F.when(kind.isin(7, 9), "1").otherwise("-"),
            F.when(announced, "1").when(before.rlike(last_words.format("|".join(_IMPERSONAL_WORDS))), "0").when(
                kind == 8, "0").otherwise("-"),
            # A name that is not listed may still be one.
            F.when(is_name & first, "1").otherwise("-"),
            F.when(is_name & last, "1").otherwise("-"))
        traits = F.array(
            F.concat(F.lit("detail "), kind.cast("string"), F.lit(" announced "), announced.cast("string")),
            F.concat(F.lit("names "), (is_name & first).cast("string"), (is_name & last).cast("string")),
            F.concat(F.lit("words "), F.least(F.size(parts), F.lit(4)).cast("string")))
        return F.struct(span["start"].alias("start"), kind.alias("kind"), span["end"].alias("end"),
                        votes.alias("votes"), traits.alias("traits"))

    outside = F.filter(_placed(F.col("found"), F.col("between")), lambda span: ~F.exists(
        "known", lambda known: (known["start"] < span["end"]) & (span["start"] < known["end"])))
    likely = F.filter(F.transform(outside, describe), lambda span: span["votes"].contains("1") | (span["kind"] == 8))
    return texts.withColumn("details", likely).drop("found", "between")


def reliabilities(counts: dict[str, float]) -> dict[str, float]:
    """Probability of each vote combination that its candidates are private.

    Votes are "1", "0" or "-" for no opinion, one character for each labeler.  Most
    labelers know a few kinds of candidates only, so their silence counts for nothing.
    Expectation-maximisation with two classes and independent labelers starts
    from the majority of votes.
    """
    private = {v: (1 + 3 * v.count("1")) / (2 + 3 * v.count("1") + 3 * v.count("0")) for v in counts}
    total = sum(counts.values())
    for _ in range(_ROUNDS if counts else 0):
        share = (1 + sum(n * private[v] for v, n in counts.items())) / (2 + total)
        given: dict[tuple[int, str, int], float] = defaultdict(lambda: 1.0)
        mass = [3.0, 3.0]
        for votes, n in counts.items():
            for side, weight in ((1, n * private[votes]), (0, n * (1 - private[votes]))):
                mass[side] += weight
                for i, vote in enumerate(votes):
                    given[i, vote, side] += weight
        # A labeler never counts against what it says.
        for i in range(len(next(iter(counts)))):
            for vote, side in (("1", 1), ("0", 0)):
                least = given[i, vote, 1 - side] / mass[1 - side] * mass[side]
                given[i, vote, side] = max(given[i, vote, side], least)
        for votes in counts:
            odds = math.log(share / (1 - share)) + sum(
                math.log(given[i, vote, 1] / mass[1]) - math.log(given[i, vote, 0] / mass[0])
                for i, vote in enumerate(votes) if vote != "-")
            private[votes] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
    return private


def trait_weights(rows: list[tuple[str, list[str], float]], private: dict[str, float]) -> dict[str, float]:
    """Log odds of each trait, and at "" of a candidate as such, from soft labels."""
    mass, seen = [1.0, 1.0], defaultdict(lambda: [1.0, 1.0])
    for votes, traits, n in rows:
        for side, weight in ((1, n * private[votes]), (0, n * (1 - private[votes]))):
            mass[side] += weight
            for trait in traits:
                seen[trait][side] += weight
    weights = {trait: math.log(on[1] / (mass[1] + 1)) - math.log(on[0] / (mass[0] + 1)) for trait, on in seen.items()}
    return weights | {"": math.log(mass[1] / mass[0])}


def personal_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All spans of personal data in every document.

    Returns ``doc_id``, ``known`` (found by pattern and check) and ``spans``
    (with those of the classifier), arrays of (start, kind, end) in code points
    with the end exclusive and ``kind`` a place in KINDS.  A NULL text counts as
    empty and has none.  Repeated rows give repeated results; other columns are
    ignored.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    described = with_details(with_candidates(with_known_spans(texts)))
    described = described.withColumn("candidates", F.concat("candidates", F.filter("details", lambda detail: ~F.exists(
        "candidates", lambda code: (code["start"] < detail["end"]) & (detail["start"] < code["end"])))))
    # Votes and traits have few values each, so their combinations are few whatever the input.
    # An outer explode keeps Spark from computing the candidates once more in a filter of its own.
    rows = described.select(F.explode_outer("candidates").alias("c")).groupBy(
        (F.col("c.kind") >= _FIRST_DETAIL).alias("detail"), F.col("c.votes").alias("votes"),
        F.col("c.traits").alias("traits")).count().collect()
    weights, base = {}, []
    for group in (False, True):
        own = [(r.votes, r.traits, float(r["count"])) for r in rows if r.votes is not None and r.detail == group]
        counts: dict[str, float] = defaultdict(float)
        for votes, _, n in own:
            counts[votes] += n
        found = trait_weights(own, reliabilities(dict(counts)))
        base.append(found.pop(""))
        weights |= found
    odds = F.create_map(*(F.lit(x) for item in weights.items() for x in item)) if weights else F.create_map(
        F.lit(""), F.lit(0.0))

    def is_private(span: Column) -> Column:
        start = F.when(span["kind"] >= _FIRST_DETAIL, F.lit(base[1])).otherwise(F.lit(base[0]))
        total = F.aggregate(span["traits"], start, lambda s, trait: s + F.coalesce(
            F.element_at(odds, trait), F.lit(0.0)))
        return total >= math.log(PRIVATE / (1 - PRIVATE))

    added = F.transform(F.filter("candidates", is_private), lambda x: F.struct(
        x["start"].alias("start"), x["kind"].alias("kind"), x["end"].alias("end")))
    return described.select("doc_id", "known", F.array_sort(F.concat("known", added)).alias("spans"))


def listed(spans: str) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*(F.lit(kind) for kind in KINDS))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(
        ":", F.get(names, x["kind"]), x["start"].cast("string"), x["end"].cast("string"))), ",")


def private_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: how much personal data of each kind it has, and where."""
    found = personal_spans(read_parquet_table(spark, sf_dir, "documents"))
    kinds = F.transform("known", lambda x: x["kind"])
    counts = [F.size(F.array_remove(kinds, i)) for i in range(len(_CHECKS))]
    counts = [(F.size("known") - others).cast("bigint").alias(f"n_{kind}") for others, kind in zip(counts, _CHECKS)]
    return found.select("doc_id", *counts, F.sha2(listed("known"), 256).alias("base_sha256"),
                        listed("spans").alias("spans"))
