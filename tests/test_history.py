"""Jobs that maintain stored history: what they promise when days are reloaded, fail or are stopped."""

import glob
import os
import uuid

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.conftest import data_root
from tests.oracle import assert_same_rows, duckdb_rows
from visitlens.jobs import history, loads
from visitlens.jobs.common import LABEL_SQL
from visitlens.operators.asof import with_latest_before
from visitlens.plans import compact, erase, profiles
from visitlens.plans.compact import compact_days, day_files
from visitlens.plans.curate import curate_days
from visitlens.plans.erase import erase_visitors
from visitlens.plans.profiles import ProfileTables, merge_day, read_profiles
from visitlens.plans.publish import PublishTables, publish_days
from visitlens.plans.summaries import every_span, summarise_days, visitors_in_spans
from visitlens.quality.checks import NULL_SHARE, STANDARDISED_SUITE, Check, evaluate_by_day
from visitlens.schemas import STANDARDISED_SCHEMA
from visitlens.sinks.tables import widen_table, write_partitions

QUERIES = [
    (history.visitor_profiles_daily_merge, history.VISITOR_PROFILES_DAILY_MERGE_SQL),
    (history.publish_checked_days, history.PUBLISH_CHECKED_DAYS_SQL),
    (history.widen_standardised_history, history.WIDEN_STANDARDISED_HISTORY_SQL),
]


@pytest.mark.parametrize("query,sql", QUERIES, ids=[fn.__name__ for fn, _ in QUERIES])
def test_query_matches_sql(spark, query, sql):
    data_dir = os.path.join(data_root(), "odd")
    assert_same_rows(query(spark, data_dir), data_dir, sql)


def name(what):
    return f"{what}_{uuid.uuid4().hex[:10]}"


def events(spark, rows):
    """Standardised rows from (visitor, device, referrer, event time, run date)."""
    return spark.createDataFrame([(v, d, r, None, None, t, 1, day) for v, d, r, t, day in rows], STANDARDISED_SCHEMA)


def files_of(path):
    return {os.path.relpath(x, path) for x in glob.glob(f"{path}/**/*.parquet", recursive=True)}


# ------------------------------------------------------------------ profiles

DAY_1 = [("a", None, "$direct", 10, 20230401), ("a", None, "x.opensea", 20, 20230401), ("b", None, None, 5, 20230401)]
DAY_2 = [("a", None, "abc", 30, 20230402), ("c", None, "abc", None, 20230402), (None, None, "abc", 1, 20230402)]
DAY_2_AGAIN = [("b", None, "abc", 1, 20230402), ("b", None, "abc", 1, 20230402)]

AFTER_RELOAD = {("a", 20230401, 20230401, 1, 2, "direct traffic", "opensea"),
                ("b", 20230401, 20230402, 2, 3, "abc", "other")}


def profile_tables(tmp_path):
    return ProfileTables(name("days"), name("profiles"), str(tmp_path / "profiles"), buckets=3)


def profiles_now(spark, tables):
    return {tuple(r) for r in read_profiles(spark, tables).collect()}


@pytest.mark.parametrize("order", [(1, 2), (2, 1)])
def test_a_reloaded_day_counts_once(spark, tmp_path, order):
    tables = profile_tables(tmp_path)
    for day in order:
        merge_day(spark, events(spark, {1: DAY_1, 2: DAY_2}[day]), 20230400 + day, tables)
    before = profiles_now(spark, tables)
    assert before == {("a", 20230401, 20230402, 2, 3, "direct traffic", "abc"),
                      ("b", 20230401, 20230401, 1, 1, "other", "other"),
                      ("c", 20230402, 20230402, 1, 1, "abc", "abc")}
    merge_day(spark, events(spark, DAY_2), 20230402, tables)
    assert profiles_now(spark, tables) == before
    # Visitors gone from the new rows lose the day, or disappear.
    merge_day(spark, events(spark, DAY_2_AGAIN), 20230402, tables)
    assert profiles_now(spark, tables) == AFTER_RELOAD
    merge_day(spark, events(spark, []), 20230402, tables)
    assert {r[0] for r in profiles_now(spark, tables)} == {"a", "b"}


def test_a_stopped_merge_is_run_again(spark, tmp_path, monkeypatch):
    tables = profile_tables(tmp_path)
    merge_day(spark, events(spark, DAY_1), 20230401, tables)
    merge_day(spark, events(spark, DAY_2), 20230402, tables)
    write = profiles.write_partitions_staged

    def stopped(df, table, *args, **kwargs):
        if table == tables.profiles:  # stopped while buckets are moved: one is missing
            bucket = spark.read.table(table).select("bucket").first()[0]
            spark.sql(f"ALTER TABLE {table} DROP PARTITION (bucket = {bucket})")
            raise RuntimeError("stopped")
        return write(df, table, *args, **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(profiles, "write_partitions_staged", stopped)
        with pytest.raises(RuntimeError):
            merge_day(spark, events(spark, DAY_2_AGAIN), 20230402, tables)
    merge_day(spark, events(spark, DAY_2_AGAIN), 20230402, tables)
    assert profiles_now(spark, tables) == AFTER_RELOAD


# ---------------------------------------------------------------- publishing

def test_only_checked_days_are_published(spark, tmp_path):
    tables = PublishTables(name("published"), name("aside"), name("reports"), str(tmp_path))
    suite = (*STANDARDISED_SUITE, Check("times", NULL_SHARE, column="event_processed_timestamp", null_share=(1, 2)))
    good = [("a", None, "$direct", 1, 20230401), ("b", None, "abc", None, 20230401)]
    bad = [("a", None, "abc", None, 20230402), ("b", None, "abc", None, 20230402), ("c", None, "abc", 1, 20230402)]
    result = publish_days(spark, events(spark, good + bad), tables, suite, days=[20230401, 20230402, 20230403])
    assert result.published == [20230401]
    assert result.failed == {20230402: ["times"], 20230403: ["standardised_not_empty"]}
    ranking = {("direct traffic", 1, 1, 20230401), ("abc", 1, 1, 20230401)}
    assert {tuple(r) for r in spark.read.table(tables.published).collect()} == ranking
    assert spark.read.table(tables.set_aside).count() == 3
    failing = spark.read.table(tables.reports).where("outcome <> 'pass'").select("_run_date", "observed")
    assert {tuple(r) for r in failing.collect()} == {(20230402, 1), (20230403, 0)}

    # A reload that fails leaves what readers see; one that passes takes the day out of the rows set aside.
    reload = [("z", None, "abc", None, 20230401)]
    repaired = [("c", None, "x.opensea", 1, 20230402)]
    result = publish_days(spark, events(spark, reload + repaired), tables, suite)
    assert (result.published, list(result.failed)) == ([20230402], [20230401])
    published = {tuple(r) for r in spark.read.table(tables.published).collect()}
    assert published == ranking | {("opensea", 1, 1, 20230402)}
    assert {r.distinct_id for r in spark.read.table(tables.set_aside).collect()} == {"z"}
    assert not glob.glob(str(tmp_path / "unchecked-*"))


def test_allowed_null_share_is_exact(spark):
    day = spark.range(3_000).select(F.when(F.col("id") >= 1_000, F.col("id")).alias("x"), F.lit(1).alias("_run_date"))
    total = 3 * 10**17
    for nulls, observed in ((10**17, 0), (10**17 - 1, 1), (0, 1000), (total, 0)):
        suite = (Check("share", NULL_SHARE, column="x", null_share=(nulls, total)),)
        assert evaluate_by_day(day, suite).first()["observed"] == observed


# ------------------------------------------------------------------- erasure

HISTORY = [
    ("gone", "phone", "abc", 1, 20230401), ("kept", "tablet", "abc", 1, 20230401),
    ("phone", None, "abc", 1, 20230402), ("kept", "tablet", "$direct", 1, 20230402),
    ("other", "phone", "abc", 1, 20230403),
    ("kept", None, "abc", 1, 20230404), (None, None, "abc", 1, 20230404),
    # A further link from an erased row's visitor does not count.
    ("other", "laptop", "abc", 1, 20230405),
]


def stored_history(spark, tmp_path):
    table, curated = name("standardised"), name("curated")
    write_partitions(events(spark, HISTORY), table, location=str(tmp_path / "standardised"))
    write_partitions(curate_days(spark.read.table(table)), curated, location=str(tmp_path / "curated"))
    return table, curated


def assert_erased(spark, tmp_path, table, curated):
    left = {(r.distinct_id, r._run_date) for r in spark.read.table(table).collect()}
    assert left == {("kept", 20230401), ("kept", 20230402), ("kept", 20230404), (None, 20230404), ("other", 20230405)}
    want = curate_days(spark.read.table(table)).collect()
    assert sorted(map(str, spark.read.table(curated).collect())) == sorted(map(str, want))
    # The emptied day's files are gone too.
    assert not glob.glob(str(tmp_path / "*" / "_run_date=20230403" / "*.parquet"))


def test_erasure_rewrites_only_the_days_it_touches(spark, tmp_path):
    table, curated = stored_history(spark, tmp_path)
    before = {part: files_of(tmp_path / part) for part in ("standardised", "curated")}
    requests = spark.createDataFrame([("gone",), (None,), ("unknown",)], "distinct_id string")
    result = erase_visitors(spark, requests, table, curated, str(tmp_path / "plan"))
    assert (result.days, result.emptied) == ([20230401, 20230402, 20230403], [20230403])
    assert_erased(spark, tmp_path, table, curated)
    for part, files in before.items():
        untouched = {x for x in files if "20230404" in x or "20230405" in x}
        assert untouched and untouched <= files_of(tmp_path / part)


@pytest.mark.parametrize("step", ["write_partitions_staged", "remove_days", "write_partitions"])
def test_a_stopped_erasure_is_run_again(spark, tmp_path, monkeypatch, step):
    table, curated = stored_history(spark, tmp_path)
    requests = spark.createDataFrame([("gone",)], "distinct_id string")
    finish = getattr(erase, step)

    def stopped(*args, **kwargs):
        if step != "write_partitions":
            finish(*args, **kwargs)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(erase, step, stopped)
        with pytest.raises(RuntimeError):
            erase_visitors(spark, requests, table, curated, str(tmp_path / "plan"))
    erase_visitors(spark, requests, table, curated, str(tmp_path / "plan"))
    assert_erased(spark, tmp_path, table, curated)


def test_erasing_nobody_changes_nothing(spark, tmp_path):
    table, curated = stored_history(spark, tmp_path)
    before = files_of(tmp_path)
    requests = spark.createDataFrame([("unknown",)], "distinct_id string")
    assert erase_visitors(spark, requests, table, curated, str(tmp_path / "plan")).days == []
    assert before <= files_of(tmp_path)


# ------------------------------------------------------------------ widening

def test_a_widened_table_keeps_its_files(spark, tmp_path):
    table, _ = stored_history(spark, tmp_path)
    before = files_of(tmp_path / "standardised")
    assert widen_table(spark, table, [("event", "string"), ("device", "string")]) == ["event"]
    assert widen_table(spark, table, [("event", "string")]) == []
    new = events(spark, [("n", None, "abc", 1, 20230406)]).withColumn("event", F.lit("buy"))
    write_partitions(new, table)
    assert before <= files_of(tmp_path / "standardised")
    got = {(r._run_date, r.event) for r in spark.read.table(table).collect()}
    assert got == {(day, None) for day in range(20230401, 20230406)} | {(20230406, "buy")}


# ---------------------------------------------------------------- compaction

def scattered(spark, tmp_path):
    """A table whose first three days lie in six files each, and the last one in a single file."""
    table = name("scattered")
    days = spark.read.parquet(os.path.join(data_root(), "odd", "standardised_web_events.parquet"))
    days = days.where("_run_date <= 20230404")
    write_partitions(days.where("_run_date < 20230404").repartition(6), table, location=str(tmp_path / "rows"))
    write_partitions(days.where("_run_date = 20230404").repartition(1), table)
    return table, days


def assert_compacted(spark, table, days):
    assert {r.files for r in day_files(spark, table).collect()} == {1}
    stored = spark.read.table(table).select(*days.columns)
    assert stored.exceptAll(days).count() == days.exceptAll(stored).count() == 0


def test_compaction_leaves_one_file_a_day_and_compact_days_alone(spark, tmp_path):
    table, days = scattered(spark, tmp_path)
    before = files_of(tmp_path / "rows")
    assert len(before) == 19
    assert compact_days(spark, table, str(tmp_path / "plan")) == [20230401, 20230402, 20230403]
    assert_compacted(spark, table, days)
    assert {x for x in before if "20230404" in x} <= files_of(tmp_path / "rows")
    assert compact_days(spark, table, str(tmp_path / "next")) == []


def test_a_large_day_keeps_several_files(spark, tmp_path):
    table, days = scattered(spark, tmp_path)
    size = day_files(spark, table).where("_run_date = 20230401").first().bytes
    compact_days(spark, table, str(tmp_path / "plan"), file_bytes=size // 2)
    assert all(r.files <= 3 for r in day_files(spark, table).collect())
    assert spark.read.table(table).count() == days.count()


def test_a_stopped_compaction_is_run_again(spark, tmp_path, monkeypatch):
    table, days = scattered(spark, tmp_path)

    def stopped(df, table):
        spark.sql(f"ALTER TABLE {table} DROP PARTITION (_run_date = 20230402)")
        raise RuntimeError("stopped while partitions were moved")

    with monkeypatch.context() as patch:
        patch.setattr(compact, "write_partitions", stopped)
        with pytest.raises(RuntimeError):
            compact_days(spark, table, str(tmp_path / "plan"))
    assert compact_days(spark, table, str(tmp_path / "plan")) == [20230401, 20230402, 20230403]
    assert_compacted(spark, table, days)
    assert compact_days(spark, table, str(tmp_path / "plan")) == []


# ----------------------------------------------------------------- summaries

def test_visitors_of_every_span_within_five_percent(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    found = history.visitors_in_any_span(spark, data_dir)
    assert found.columns == ["first_date", "last_date", "domain_of_interest", "visitors"]
    _, exact = duckdb_rows(data_dir, f"""
        WITH e AS (SELECT DISTINCT _run_date, {LABEL_SQL} AS source, distinct_id FROM standardised_web_events),
             d AS (SELECT DISTINCT _run_date AS day FROM e)
        SELECT a.day, b.day, CASE WHEN GROUPING(source) = 1 THEN 'all' ELSE source END, count(DISTINCT distinct_id) AS n
        FROM d a JOIN d b ON a.day <= b.day JOIN e ON _run_date BETWEEN a.day AND b.day
        GROUP BY GROUPING SETS ((a.day, b.day, source), (a.day, b.day)) HAVING n > 0""")
    got = {tuple(r)[:3]: r.visitors for r in found.collect()}
    assert set(got) == {tuple(r[:3]) for r in exact}
    assert all(abs(got[a, b, source] - n) <= 0.05 * n for a, b, source, n in exact)


def test_a_reloaded_day_replaces_only_its_own_summaries(spark, tmp_path):
    table = name("summaries")
    first = [("a", None, "abc", 1, 20230401), ("", None, "abc", 1, 20230401), (None, None, None, 1, 20230401),
             ("a", None, "$direct", 1, 20230403), ("b", None, "abc", 1, 20230403)]
    summarise_days(events(spark, first), table, location=str(tmp_path / "summaries"))
    before = {x for x in files_of(tmp_path / "summaries") if "20230401" in x}
    summarise_days(events(spark, [("c", None, "abc", 1, 20230403)]), table)
    assert before <= files_of(tmp_path / "summaries")
    stored = spark.read.table(table)
    got = {tuple(r) for r in visitors_in_spans(stored, every_span(stored)).collect()}
    assert got == {(20230401, 20230401, "abc", 2), (20230401, 20230401, "all", 2), (20230403, 20230403, "abc", 1),
                   (20230403, 20230403, "all", 1), (20230401, 20230403, "abc", 3), (20230401, 20230403, "all", 3)}


# --------------------------------------------------------------- as-of lookup

times = st.one_of(st.none(), st.integers(-20, 60), st.sampled_from([-2**63, 2**63 - 1]))
keys = st.sampled_from(["a", "b", None])


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(keys, times), max_size=25),
       st.lists(st.tuples(keys, times, st.sampled_from("xyz")), max_size=25))
def test_latest_before_against_plain_python(spark, asked, known):
    events_df = spark.createDataFrame([(i, k, t) for i, (k, t) in enumerate(asked)], "id int, k string, at bigint")
    known_df = spark.createDataFrame(known, "k string, at bigint, v string")
    found = with_latest_before(events_df, known_df, "k", "at", "v", max_age_ms=9, bucket_ms=7)
    want = []
    for i, (k, t) in enumerate(asked):
        fits = [(-u, v) for key, u, v in known if None not in (k, t, key, u) and key == k and 0 <= t - u <= 9]
        best = min(fits, default=None)
        want.append((i, k, t, best and best[1], best and -best[0]))
    assert sorted(map(tuple, found.collect())) == want


# ------------------------------------------------------- rules and checks of one's own

def test_a_source_with_few_visitors_fails_its_job_and_shows_in_the_report(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    found = {(r.job, r.check_name): r.outcome for r in loads.daily_load_with_own_checks(spark, data_dir, least=10**9).collect()}
    assert [key for key, outcome in found.items() if outcome == "fail"] == [("curate", "curated_count_min")]


def test_a_day_without_rows_is_not_ranked(spark, tmp_path):
    source = os.path.join(data_root(), "sf0.001")
    for part in ("raw_event_lines", "referrer_rules"):
        rows = spark.read.parquet(os.path.join(source, f"{part}.parquet"))
        rows = rows.withColumn("line", F.lit(" ")) if "line" in rows.columns else rows
        rows.write.parquet(str(tmp_path / f"{part}.parquet"))
    found = loads.daily_load_with_own_checks(spark, str(tmp_path)).collect()
    assert {(r.job, r.check_name, r.outcome) for r in found} == {
        ("standardise", "standardised_types", "pass"), ("standardise", "standardised_not_empty", "fail")}
