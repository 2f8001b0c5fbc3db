"""Physical plan shape: pruning, pushdown, map-side top-1, and no Python in the data path."""

import os
import tempfile
import uuid

import pytest

from tests.conftest import data_root
from visitlens.jobs import attribution, behaviour, landing, quality, reports
from visitlens.plans.standardise import standardise_by_folder
from visitlens.sinks.tables import write_partitions
from visitlens.sources.landing import envelopes_from_lines, folder_lines
from visitlens.sources.tables import read_parquet_table, read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan(df) -> str:
    spark = df.sparkSession
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", before)


@pytest.fixture(scope="module")
def data_dir():
    return os.path.join(data_root(), "sf0.001")


def test_curate_prunes_columns_and_limits_before_the_shuffle(spark, data_dir):
    text = plan(attribution.curate_many_days(spark, data_dir))
    assert "WindowGroupLimit" in text and "Partial" in text
    read = text[text.index("ReadSchema"):].split("\n")[0]
    for column in ("distinct_id", "referring_domain", "event_processed_timestamp", "airbyte_emitted_at_timestamp",
                   "_run_date"):
        assert column in read
    for column in ("current_url", "device_id"):
        assert column not in read


def test_day_filter_is_pushed_to_the_scan(spark, data_dir):
    text = plan(attribution.filter_run_date(spark, data_dir))
    assert "PushedFilters" in text and "EqualTo(_run_date,20230412)" in text


def test_day_filter_prunes_partitions_of_a_stored_table(spark, data_dir):
    table = "plan_" + uuid.uuid4().hex[:8]
    write_partitions(read_parquet_table(spark, data_dir, "standardised_web_events"), table,
                     location=tempfile.mkdtemp())
    text = plan(read_table(spark, table, 20230412))
    assert "PartitionFilters: [isnotnull(_run_date" in text and "(_run_date#" in text


def test_standardise_is_one_map_stage(spark, data_dir):
    lines = read_parquet_table(spark, data_dir, "raw_event_lines")
    text = plan(standardise_by_folder(envelopes_from_lines(folder_lines(lines), keep=("load_day",))))
    assert "Exchange" not in text


def test_top_lists_limit_per_map_task(spark, data_dir):
    for query in (reports.hot_visitor_report, reports.top_pages_by_source, reports.unmatched_referrer_top_hosts):
        assert "WindowGroupLimit" in plan(query(spark, data_dir))


LAZY_QUERIES = [
    attribution.curate_transform, attribution.curate_many_days, attribution.source_ranking_by_device,
    attribution.weekly_source_ranking, attribution.returning_visitors_by_source, attribution.latest_event_all_time,
    attribution.classify_with_rule_table, landing.scan_landing_zone, landing.raw_line_parse_status,
    landing.schema_drift_report, landing.epoch_parse_failures, landing.dedup_redeliveries,
    reports.daily_visitor_counts, reports.hourly_events_by_source, reports.referrer_near_misses,
    reports.approx_daily_visitors, reports.approx_latency_quantiles, quality.dq_report_all_days,
    behaviour.sessionize_visitors,
]


@pytest.mark.parametrize("query", LAZY_QUERIES, ids=[q.__name__ for q in LAZY_QUERIES])
def test_no_python_in_the_data_path(spark, data_dir, query):
    text = plan(query(spark, data_dir))
    assert not [node for node in PYTHON_NODES if node in text]


@pytest.mark.parametrize("query", [landing.dedup_redeliveries, behaviour.sessionize_visitors,
                                   reports.daily_visitor_counts, attribution.curate_many_days])
def test_aggregations_stay_hash_based(spark, data_dir, query):
    assert "SortAggregate" not in plan(query(spark, data_dir))
