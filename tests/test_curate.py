"""Standardise and curate transformations on small built frames."""

from pyspark.sql import functions as F

from visitlens.operators.dedup import WHOLE_ROW_TIES, latest_per_visitor
from visitlens.plans.curate import curate, curate_days, rank_sources
from visitlens.plans.standardise import flatten, standardise
from visitlens.schemas import ENVELOPE_SCHEMA, STANDARDISED_SCHEMA

DAY = 20230412


def _standardised(spark, rows):
    """rows: (distinct_id, referring_domain, event_time[, emitted, device]) tuples."""
    full = []
    for r in rows:
        distinct_id, ref, ts = r[:3]
        emitted = r[3] if len(r) > 3 else ts
        device = r[4] if len(r) > 4 else None
        full.append((distinct_id, distinct_id, ref, f"url{distinct_id}", device, ts, emitted, DAY))
    return spark.createDataFrame(full, STANDARDISED_SCHEMA)


def _ranked(df):
    return {r.domain_of_interest: (r.unique_events, r.rank) for r in df.collect()}


def test_standardise_one_envelope(spark):
    env = [("1681293605000.0", ("tomo", "device-9", "opensea.example", "/chairs", "Tablet", "1681293600000"))]
    out = standardise(spark.createDataFrame(env, ENVELOPE_SCHEMA), "2023-04-12").collect()
    assert [tuple(r) for r in out] == [
        ("tomo", "device-9", "opensea.example", "/chairs", "Tablet", 1681293600000, 1681293605000, DAY)]


def test_standardise_keeps_every_row_and_null_payload(spark):
    env = [("5", None), (None, None), ("7.9", ("a", None, None, None, None, " 12 "))]
    out = standardise(spark.createDataFrame(env, ENVELOPE_SCHEMA), DAY).collect()
    assert len(out) == 3
    assert [tuple(r) for r in out] == [
        (None, None, None, None, None, None, 5, DAY),
        (None, None, None, None, None, None, None, DAY),
        ("a", None, None, None, None, 12, 7, DAY),
    ]
    flat = flatten(spark.createDataFrame(env, ENVELOPE_SCHEMA)).columns
    assert flat == ["distinct_id", "device_id", "referring_domain", "current_url", "device", "processed_time",
                    "_airbyte_emitted_at"]


def test_curate_ranks_ties_for_first_place(spark):
    # Two visitors end on a marketplace and two come directly; one ends on a news site.
    rows = [
        ("mira", "news.example", 100), ("mira", "shop.opensea.example", 900), ("tomo", "opensea.example", 450),
        ("zoe", "$direct", 300), ("zoe", "news.example", 200), ("ivo", "$direct", 700),
        ("lena", "$direct", 10), ("lena", "opensea.example", 20), ("lena", "news.example", 30),
    ]
    out = curate(_standardised(spark, rows), "2023-04-12")
    assert _ranked(out) == {"opensea": (2, 1), "direct traffic": (2, 1), "other": (1, 2)}
    found = out.collect()
    assert [r._run_date for r in found] == [DAY] * 3 and [r["rank"] for r in found] == [2, 1, 1]


def test_curate_edge_cases_and_dense_rank(spark):
    rows = [
        ("a", "abc.com", 1), ("a", "$direct", 2),
        ("b", "abc.com", None), ("b", "abc.opensea.io", 1),
        ("c", "opensea.io", None),
        ("d", "OpenSea.io", 1),
        ("e", "xabcx.net", 5), ("e", "zzz.org", 5),
        (None, "$direct", 1), (None, None, 2),
    ]
    out = curate(_standardised(spark, rows), DAY)
    assert _ranked(out) == {"opensea": (2, 1), "other": (2, 1), "abc": (1, 2), "direct traffic": (1, 2)}


def test_emit_time_breaks_event_time_ties(spark):
    rows = [("v", "abc.com", 10, 1), ("v", "$direct", 10, 2), ("w", None, None, None), ("w", "abc", None, 3)]
    out = _ranked(curate(_standardised(spark, rows), DAY))
    assert out == {"direct traffic": (1, 1), "abc": (1, 1)}


def test_days_are_curated_separately(spark):
    df = _standardised(spark, [("v", "$direct", 1), ("w", "abc.com", 2)]).union(
        _standardised(spark, [("v", "abc.com", 3)]).withColumn("_run_date", F.lit(20230413))
    )
    got = {(r._run_date, r.domain_of_interest): r.unique_events for r in curate_days(df).collect()}
    assert got == {(DAY, "direct traffic"): 1, (DAY, "abc"): 1, (20230413, "abc"): 1}
    pooled = _ranked(curate(df, DAY))
    assert pooled == {"abc": (2, 1)}


def test_counts_sum_to_distinct_visitors_and_ignore_partitioning(spark):
    rows = [(str(i % 37) if i % 11 else None, ["$direct", "abc.x", "opensea.y", "q"][i % 4], i % 13) for i in range(500)]
    df = _standardised(spark, rows)
    visitors = df.select("distinct_id").distinct().count()
    a = curate(df, DAY)
    b = curate(df.repartition(7, "referring_domain"), DAY)
    assert sum(r.unique_events for r in a.collect()) == visitors
    assert _ranked(a) == _ranked(b)


def test_first_touch_keeps_earliest(spark):
    rows = [("a", "abc.com", 1), ("a", "$direct", 2), ("b", "opensea.io", None), ("b", "zzz", 3)]
    out = rank_sources(_standardised(spark, rows), first_touch=True).collect()
    assert {r.domain_of_interest: r.unique_events for r in out} == {"abc": 1, "other": 1}


def test_whole_row_dedup_is_deterministic(spark):
    rows = [("v", "r", 5, 5, "iPhone"), ("v", "r", 5, 5, "Android"), ("v", "r", 5, 5, None)]
    df = _standardised(spark, rows)
    kept = latest_per_visitor(df, extra_ties=WHOLE_ROW_TIES).collect()
    assert len(kept) == 1 and kept[0].device == "Android"
