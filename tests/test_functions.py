"""Column functions: lenient epoch cast, referrer rules, run dates and masking."""

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from visitlens.functions.dates import day_folder, parse_run_date, run_date_int, week_start
from visitlens.functions.epoch import lenient_long
from visitlens.functions.masking import salted_sha256
from visitlens.functions.referrer import DEFAULT_RULES, Rule, classify, matches, rules_from_frame

LENIENT_CASES = [
    ("1700000000123", 1700000000123),
    (" 12 ", 12),
    ("\t12\n", 12),
    ("12.9", 12),
    ("-12.9", -12),
    ("+5", 5),
    ("5.", 5),
    (".5", 0),
    ("-.5", 0),
    (".", 0),
    ("9223372036854775807", 9223372036854775807),
    ("9223372036854775807.9", 9223372036854775807),
    ("-9223372036854775808", -9223372036854775808),
    ("007", 7),
    ("-", None),
    ("+", None),
    ("1e3", None),
    ("12.9x", None),
    ("1.2.3", None),
    ("12L", None),
    ("", None),
    ("   ", None),
    ("abc", None),
    ("n/a", None),
    ("2023-04-12T00:00:00Z", None),
    ("9223372036854775808", None),
    ("-9223372036854775809", None),
    ("1 2", None),
    (None, None),
]


def test_lenient_long_cases(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(LENIENT_CASES)], "i int, t string")
    got = {r.i: r.v for r in df.select("i", lenient_long(F.col("t")).alias("v")).collect()}
    for i, (text, want) in enumerate(LENIENT_CASES):
        assert got[i] == want, (text, got[i], want)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_lenient_long_ignores_ansi_mode(spark, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame([("12.9",), ("junk",), ("99999999999999999999",)], "t string")
        assert [r.v for r in df.select(lenient_long(F.col("t")).alias("v")).collect()] == [12, None, None]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


REFERRERS = [
    ("$direct", "direct traffic"),
    ("$DIRECT", "other"),
    (" $direct", "other"),
    ("$direct ", "other"),
    ("opensea.io", "opensea"),
    ("abc.opensea.example", "opensea"),
    ("fabcart.example", "abc"),
    ("xabcx.net", "abc"),
    ("OpenSea.example", "other"),
    ("open-sea.example", "other"),
    ("", "other"),
    ("bücher.example", "other"),
    (None, "other"),
]


def test_classify_first_match_wins(spark):
    df = spark.createDataFrame(REFERRERS, "r string, want string")
    for row in df.select("want", classify(F.col("r")).alias("got")).collect():
        assert row.got == row.want


def test_matches_never_true_for_null(spark):
    df = spark.createDataFrame([(None,)], "r string")
    rules = [Rule("equals", "$direct", "x"), Rule("contains", "abc", "y")]
    row = df.select(*[matches(F.col("r"), rule).alias(f"m{i}") for i, rule in enumerate(rules)]).first()
    assert row.m0 is False and row.m1 is False


def test_classify_without_fallback_uses_default(spark):
    df = spark.createDataFrame([("zzz",), ("abc",)], "r string")
    rules = [Rule("contains", "abc", "abc")]
    assert [r.l for r in df.select(classify(F.col("r"), rules, default="none").alias("l")).collect()] == ["none", "abc"]


def test_rules_from_frame_orders_by_rule_order(spark):
    rows = [
        (2, "s", 2, "contains", "b", "B"),
        (1, "s", 1, "equals", "a", "A"),
        (3, "s", 3, "fallback", None, "Z"),
        (4, "t", 1, "fallback", None, "T"),
    ]
    frame = spark.createDataFrame(rows, "rule_id long, rule_set string, rule_order int, match_kind string, "
                                        "pattern string, label string")
    sets = rules_from_frame(frame)
    assert sets["s"] == (Rule("equals", "a", "A"), Rule("contains", "b", "B"), Rule("fallback", None, "Z"))
    assert sets["t"] == (Rule("fallback", None, "T"),)
    assert rules_from_frame(frame, "t") == {"t": sets["t"]}


def test_default_rules_are_the_four_sources():
    assert [r.label for r in DEFAULT_RULES] == ["direct traffic", "opensea", "abc", "other"]


def test_run_date_helpers():
    assert run_date_int("2023-04-12") == 20230412
    assert run_date_int(20230412) == 20230412
    assert run_date_int("2023/04/12") == 20230412
    assert day_folder(dt.date(2023, 4, 2)) == "2023/04/02"
    assert parse_run_date("20230430") == dt.date(2023, 4, 30)


def test_week_start_is_monday(spark):
    days = [dt.date(2023, 4, d) for d in (2, 3, 4, 9, 10)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [r.w for r in df.select(week_start(F.col("d")).alias("w")).collect()]
    assert got == [dt.date(2023, 3, 27), dt.date(2023, 4, 3), dt.date(2023, 4, 3), dt.date(2023, 4, 3),
                   dt.date(2023, 4, 10)]


def test_salted_sha256(spark):
    df = spark.createDataFrame([("v1",), (None,), ("ü",)], "v string")
    got = [r.h for r in df.select(salted_sha256(F.col("v"), "pepper").alias("h")).collect()]
    assert got[0] == hashlib.sha256(b"pepperv1").hexdigest()
    assert got[1] is None
    assert got[2] == hashlib.sha256("pepperü".encode()).hexdigest()
