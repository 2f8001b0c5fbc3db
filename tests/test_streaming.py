"""Streaming queries over several micro-batches, stopped and resumed, against batch results."""

import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from visitlens.operators.dedup import WHOLE_ROW_TIES, latest_per_visitor
from visitlens.plans.curate import curate_days
from visitlens.schemas import STANDARDISED_COLUMNS, STANDARDISED_SCHEMA
from visitlens.streaming.queries import LatestPerVisitorMerge, ingest_landing, latest_per_visitor_stream, unique_records
from visitlens.streaming.sources import landing_stream


def _rows(seed):
    out = []
    for i in range(60):
        k = (i * 7 + seed) % 23
        ts = None if k == 0 else 1000 + (i * 13 + seed) % 17
        ref = ["$direct", "abc.com", "opensea.io", None, "x"][(i + seed) % 5]
        out.append((f"v{k % 9}" if k % 10 else None, f"d{k}", ref, f"u{i % 3}", ["a", None][i % 2], ts,
                    ts, 20230410 + (i % 3)))
    return out


def _write_batches(spark, folder, batches):
    for n, rows in enumerate(batches):
        spark.createDataFrame(rows, STANDARDISED_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _stream(spark, folder):
    return spark.readStream.schema(STANDARDISED_SCHEMA).option("maxFilesPerTrigger", 1).parquet(folder)


def _sorted(df):
    return sorted(map(repr, df.collect()))


def test_latest_and_counts_survive_a_restart(spark):
    scratch = tempfile.mkdtemp()
    source = os.path.join(scratch, "in")
    batches = [_rows(1), _rows(2), _rows(3)]
    _write_batches(spark, source, batches[:2])
    token = uuid.uuid4().hex[:8]
    merge = LatestPerVisitorMerge(f"latest_{token}", os.path.join(scratch, "latest"), f"counts_{token}",
                                  os.path.join(scratch, "counts"))
    checkpoint = os.path.join(scratch, "ck")
    first = latest_per_visitor_stream(_stream(spark, source), merge, checkpoint)
    assert len([p for p in first.recentProgress if p["numInputRows"]]) == 2
    _write_batches(spark, source, batches[2:])
    latest_per_visitor_stream(_stream(spark, source), merge, checkpoint)

    everything = spark.createDataFrame([r for b in batches for r in b], STANDARDISED_SCHEMA)
    want = latest_per_visitor(everything, extra_ties=WHOLE_ROW_TIES).select(*STANDARDISED_COLUMNS)
    assert _sorted(spark.read.table(merge.table).select(*STANDARDISED_COLUMNS)) == _sorted(want)
    want_counts = curate_days(everything).select("domain_of_interest", "unique_events", "_run_date")
    got_counts = spark.read.table(merge.counts_table).select("domain_of_interest", "unique_events", "_run_date")
    assert _sorted(got_counts) == _sorted(want_counts)


def test_redelivered_ids_pass_once_across_restarts(spark):
    scratch = tempfile.mkdtemp()
    source, out, checkpoint = (os.path.join(scratch, n) for n in ("in", "out", "ck"))
    schema = "_airbyte_ab_id string, load_day string, file_name string"
    first = [("a", "2023/04/01", "f1"), ("b", "2023/04/01", "f1"), ("a", "2023/04/01", "f1")]
    later = [("b", "2023/04/01", "f1"), ("c", "2023/04/05", "f9")]
    spark.createDataFrame(first, schema).coalesce(1).write.mode("append").parquet(source)
    stream = lambda: spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(source)
    unique_records(stream(), out, checkpoint)
    spark.createDataFrame(later, schema).coalesce(1).write.mode("append").parquet(source)
    unique_records(stream(), out, checkpoint)
    got = sorted(r._airbyte_ab_id for r in spark.read.parquet(out).collect())
    assert got == ["a", "b", "c"]


def test_landing_ingest_reads_each_file_once(spark):
    scratch = tempfile.mkdtemp()
    landing, out, checkpoint = (os.path.join(scratch, n) for n in ("landing", "out", "ck"))

    def land(day, name, lines):
        folder = os.path.join(landing, day)
        os.makedirs(folder, exist_ok=True)
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")

    # Made-up envelopes; the temporary file must never be read.
    land("2023/04/01", "a.jsonl", ['{"_airbyte_emitted_at": "1", "_airbyte_data": {"distinct_id": "x"}}', ""])
    land("2023/04/01", "_tmp.jsonl", ['{"_airbyte_emitted_at": "9"}'])
    ingest_landing(landing_stream(spark, landing), out, checkpoint)
    land("2023/04/01", "late.jsonl", ['{"_airbyte_emitted_at": "2"}', "garbage"])
    land("2023/04/02", "b.jsonl", ['[{"_airbyte_emitted_at": "3"}, {"_airbyte_emitted_at": "4"}]'])
    ingest_landing(landing_stream(spark, landing), out, checkpoint)
    ingest_landing(landing_stream(spark, landing), out, checkpoint)
    got = sorted((r._run_date, r.airbyte_emitted_at_timestamp or -1) for r in spark.read.parquet(out).collect())
    assert got == [(20230401, -1), (20230401, 1), (20230401, 2), (20230402, 3), (20230402, 4)]


def test_event_time_windows_finalise_before_the_watermark(spark):
    from tests.conftest import data_root
    from tests.oracle import duckdb_rows
    from visitlens.jobs import streams
    from visitlens.jobs.common import LABEL_SQL

    data_dir = os.path.join(data_root(), "sf0.001")
    got = sorted(tuple(r) for r in streams.stream_event_time_windows(spark, data_dir).collect())
    # The table arrives as one batch; afterwards the watermark is the newest event minus seven days,
    # and exactly the windows ending at or before it are written.
    _, want = duckdb_rows(data_dir, f"""
        WITH e AS (SELECT event_processed_timestamp AS t, {LABEL_SQL} AS l FROM standardised_web_events
                   WHERE event_processed_timestamp IS NOT NULL),
        c AS (SELECT h, l, count(*) AS n FROM (SELECT CAST(floor(t / 3600000) * 3600000 AS BIGINT) AS h, l FROM e)
              GROUP BY h, l)
        SELECT h, l, n FROM c WHERE h + 3600000 <= (SELECT max(t) FROM e) - 7 * 86400000""")
    assert got == sorted(tuple(r) for r in want)


def test_late_files_announce_their_day_once(spark):
    import datetime as dt

    from visitlens.streaming.queries import days_needing_rerun

    scratch = tempfile.mkdtemp()
    landing, out, checkpoint = (os.path.join(scratch, n) for n in ("landing", "out", "ck"))

    def land(day, name, landed):
        folder = os.path.join(landing, day)
        os.makedirs(folder, exist_ok=True)
        path = os.path.join(folder, name)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write('{"_airbyte_emitted_at": "1"}\n')
        stamp = landed.replace(tzinfo=dt.timezone.utc).timestamp()
        os.utime(path, (stamp, stamp))

    land("2023/04/01", "on_time.jsonl", dt.datetime(2023, 4, 2, 0, 10))
    land("2023/04/02", "just_before.jsonl", dt.datetime(2023, 4, 3, 23, 59, 59))
    land("2023/04/03", "late.jsonl", dt.datetime(2023, 4, 5, 0, 0))
    days_needing_rerun(landing_stream(spark, landing), out, checkpoint)
    land("2023/04/03", "later.jsonl", dt.datetime(2023, 4, 7, 8, 0))
    land("2023/04/01", "late.jsonl", dt.datetime(2023, 4, 4, 1, 0))
    days_needing_rerun(landing_stream(spark, landing), out, checkpoint)
    assert sorted(r.load_day for r in spark.read.parquet(out).collect()) == ["2023/04/01", "2023/04/03"]


def test_hourly_visitor_estimates_close_to_exact(spark):
    from tests.conftest import data_root
    from tests.oracle import duckdb_rows
    from visitlens.jobs import streams
    from visitlens.jobs.common import LABEL_SQL

    data_dir = os.path.join(data_root(), "sf0.01")
    got = {(r.hour_start, r.domain_of_interest): (r.events, r.approx_visitors)
           for r in streams.stream_hourly_visitors_estimate(spark, data_dir).collect()}
    _, want = duckdb_rows(data_dir, f"""
        WITH e AS (SELECT event_processed_timestamp AS t, {LABEL_SQL} AS l, distinct_id FROM standardised_web_events
                   WHERE event_processed_timestamp IS NOT NULL),
        c AS (SELECT h, l, count(*) AS n, count(DISTINCT distinct_id) AS v
              FROM (SELECT CAST(floor(t / 3600000) * 3600000 AS BIGINT) AS h, l, distinct_id FROM e) GROUP BY h, l)
        SELECT h, l, n, v FROM c WHERE h + 3600000 <= (SELECT max(t) FROM e) - 7 * 86400000""")
    assert set(got) == {(h, l) for h, l, _, _ in want}
    for h, l, n, v in want:
        events, estimate = got[(h, l)]
        assert events == n
        assert abs(estimate - v) <= max(1.0, 0.05 * v)


def test_table_of_part_files_streams_like_a_batch(spark, mid_dir, tmp_path):
    from visitlens.jobs.streams import stream_dedup_redeliveries, stream_event_time_windows, stream_latest_per_visitor

    for name in ("standardised_web_events", "web_event_records"):
        table = spark.read.parquet(os.path.join(mid_dir, f"{name}.parquet"))
        table.repartition(5).write.parquet(str(tmp_path / f"{name}.parquet"))
    for query in (stream_latest_per_visitor, stream_dedup_redeliveries, stream_event_time_windows):
        assert query(spark, str(tmp_path)).count() == query(spark, mid_dir).count() > 0


def test_windows_count_the_same_in_one_batch_and_day_by_day(spark, mid_dir, tmp_path):
    from visitlens.streaming.queries import hourly_source_windows
    from visitlens.streaming.sources import parquet_table_stream

    events = spark.read.parquet(os.path.join(mid_dir, "standardised_web_events.parquet"))
    days = sorted(r[0] for r in events.select("_run_date").distinct().collect())[:12]
    rest = events.where(F.col("_run_date").isin(*days))
    # An event time in nanoseconds by mistake must not stop the stream.
    odd = rest.limit(1).withColumn("event_processed_timestamp", F.lit(1681304876983000000))
    rest.unionByName(odd).coalesce(1).write.parquet(str(tmp_path / "once" / "t.parquet"))
    daily = str(tmp_path / "daily" / "t.parquet")
    for day in days:
        rest.where(F.col("_run_date") == day).coalesce(1).write.mode("append").parquet(daily)
        hourly_source_windows(parquet_table_stream(spark, str(tmp_path / "daily"), "t"), str(tmp_path / "out2"),
                              str(tmp_path / "log2"))
    hourly_source_windows(parquet_table_stream(spark, str(tmp_path / "once"), "t"), str(tmp_path / "out1"),
                          str(tmp_path / "log1"))
    # Windows that are closed in both must agree; the last week is still open.
    once, by_day = ({tuple(r) for r in spark.read.parquet(str(tmp_path / out)).collect()} for out in ("out1", "out2"))
    last = max(r[0] for r in by_day)
    assert by_day and {r for r in once if r[0] <= last} == by_day


def test_files_with_old_times_are_ingested(spark, tmp_path):
    from visitlens.streaming.sources import landing_stream

    root = tmp_path / "landing"
    folder = root / "2023" / "04" / "12"
    folder.mkdir(parents=True)
    for name, age in (("new.jsonl", 0), ("old.jsonl", 40 * 86400)):
        (folder / name).write_text('{"_airbyte_emitted_at": "1"}\n')
        os.utime(folder / name, (1_690_000_000 - age,) * 2)
        ingest_landing(landing_stream(spark, str(root)), str(tmp_path / "out"), str(tmp_path / "log"))
    assert spark.read.parquet(str(tmp_path / "out")).count() == 2


def test_a_merge_that_fails_while_partitions_move_loses_nothing(spark, mid_dir, tmp_path, monkeypatch):
    from visitlens.sinks import tables

    events = spark.read.parquet(os.path.join(mid_dir, "standardised_web_events.parquet"))
    events = events.where(F.col("_run_date") <= 20230403).select(*STANDARDISED_COLUMNS).persist()
    first, second = events.where(F.hash("distinct_id") % 2 == 0), events.where(F.hash("distinct_id") % 2 != 0)
    merge = LatestPerVisitorMerge(f"moved_{uuid.uuid4().hex[:8]}", str(tmp_path / "latest"))
    merge(first, 0)

    def stopped(df, table, **kwargs):
        spark.sql(f"ALTER TABLE {table} DROP PARTITION (_run_date = 20230402)")
        raise RuntimeError("executor and driver lost")

    with monkeypatch.context() as patch:
        patch.setattr(tables, "write_partitions", stopped)
        with pytest.raises(RuntimeError):
            merge(second, 1)
    merge(second, 1)
    want = latest_per_visitor(events, extra_ties=WHOLE_ROW_TIES).select(*STANDARDISED_COLUMNS)
    got = spark.read.table(merge.table).select(*STANDARDISED_COLUMNS)
    assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0
