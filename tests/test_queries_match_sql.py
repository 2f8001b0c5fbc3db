"""Every runnable query with stated SQL returns exactly the rows DuckDB computes from the same tables."""

import os

import pytest

from tests.conftest import data_root
from tests.oracle import assert_same_rows
from visitlens.jobs import attribution, behaviour, landing, loads, quality, reports, streams

PAIRS = [
    (attribution.curate_transform, attribution.CURATE_TRANSFORM_SQL),
    (attribution.curate_pooled_frame, attribution.CURATE_POOLED_FRAME_SQL),
    (attribution.curate_many_days, attribution.CURATE_MANY_DAYS_SQL),
    (attribution.sort_by_rank_report, attribution.SORT_BY_RANK_SQL),
    (attribution.curate_with_rule_set, attribution.CURATE_WITH_RULE_SET_SQL),
    (attribution.first_touch_source_counts, attribution.FIRST_TOUCH_SOURCE_COUNTS_SQL),
    (attribution.source_share_by_day, attribution.SOURCE_SHARE_BY_DAY_SQL),
    (attribution.rank_change_day_over_day, attribution.RANK_CHANGE_DAY_OVER_DAY_SQL),
    (attribution.source_ranking_by_device, attribution.SOURCE_RANKING_BY_DEVICE_SQL),
    (attribution.weekly_source_ranking, attribution.WEEKLY_SOURCE_RANKING_SQL),
    (attribution.returning_visitors_by_source, attribution.RETURNING_VISITORS_BY_SOURCE_SQL),
    (attribution.dedup_latest_per_visitor, attribution.DEDUP_LATEST_PER_VISITOR_SQL),
    (attribution.latest_event_all_time, attribution.LATEST_EVENT_ALL_TIME_SQL),
    (attribution.count_events_by_source, attribution.COUNT_EVENTS_BY_SOURCE_SQL),
    (attribution.dense_rank_sources, attribution.DENSE_RANK_SOURCES_SQL),
    (attribution.classify_referrer, attribution.CLASSIFY_REFERRER_SQL),
    (attribution.classify_with_rule_table, attribution.CLASSIFY_WITH_RULE_TABLE_SQL),
    (attribution.match_referrer_patterns, attribution.MATCH_REFERRER_PATTERNS_SQL),
    (attribution.filter_run_date, attribution.FILTER_RUN_DATE_SQL),
    (landing.scan_raw_day, landing.SCAN_RAW_DAY_SQL),
    (landing.scan_landing_zone, landing.SCAN_LANDING_ZONE_SQL),
    (landing.flatten_envelope, landing.FLATTEN_ENVELOPE_SQL),
    (landing.cast_epoch_lenient, landing.CAST_EPOCH_LENIENT_SQL),
    (landing.standardise_records, landing.STANDARDISE_RECORDS_SQL),
    (landing.redelivery_duplicates_report, landing.REDELIVERY_DUPLICATES_REPORT_SQL),
    (landing.dedup_redeliveries, landing.DEDUP_REDELIVERIES_SQL),
    (landing.epoch_parse_failures, landing.EPOCH_PARSE_FAILURES_SQL),
    (landing.raw_line_parse_status, landing.RAW_LINE_PARSE_STATUS_SQL),
    (landing.schema_drift_report, landing.SCHEMA_DRIFT_REPORT_SQL),
    (landing.late_file_days_to_rerun, landing.LATE_FILE_DAYS_TO_RERUN_SQL),
    (reports.daily_visitor_counts, reports.DAILY_VISITOR_COUNTS_SQL),
    (reports.late_event_lag_report, reports.LATE_EVENT_LAG_REPORT_SQL),
    (reports.unmatched_referrer_top_hosts, reports.UNMATCHED_REFERRER_TOP_HOSTS_SQL),
    (reports.top_pages_by_source, reports.TOP_PAGES_BY_SOURCE_SQL),
    (reports.hot_visitor_report, reports.HOT_VISITOR_REPORT_SQL),
    (reports.hourly_events_by_source, reports.HOURLY_EVENTS_BY_SOURCE_SQL),
    (reports.referrer_near_misses, reports.REFERRER_NEAR_MISSES_SQL),
    (quality.dq_schema_check, quality.DQ_SCHEMA_CHECK_SQL),
    (quality.dq_row_count_check, quality.DQ_ROW_COUNT_CHECK_SQL),
    (quality.dq_valid_values_check, quality.DQ_VALID_VALUES_CHECK_SQL),
    (quality.dq_valid_min_check, quality.DQ_VALID_MIN_CHECK_SQL),
    (quality.dq_report_standardised, quality.DQ_REPORT_STANDARDISED_SQL),
    (quality.dq_report_curated, quality.DQ_REPORT_CURATED_SQL),
    (quality.dq_report_all_days, quality.DQ_REPORT_ALL_DAYS_SQL),
    (quality.dq_gate, quality.DQ_GATE_SQL),
    (loads.standardise_day, loads.STANDARDISE_DAY_SQL),
    (loads.curate_day, loads.CURATE_DAY_SQL),
    (loads.daily_load_end_to_end, loads.DAILY_LOAD_END_TO_END_SQL),
    (loads.backfill_all_days, loads.BACKFILL_ALL_DAYS_SQL),
    (loads.standardise_all_days, loads.STANDARDISE_ALL_DAYS_SQL),
    (loads.standardise_with_quarantine, loads.STANDARDISE_WITH_QUARANTINE_SQL),
    (loads.standardise_with_masking, loads.STANDARDISE_WITH_MASKING_SQL),
    (loads.rerun_days_with_late_files, loads.RERUN_DAYS_WITH_LATE_FILES_SQL),
    (loads.create_partitioned_table, loads.CREATE_PARTITIONED_TABLE_SQL),
    (loads.daily_load_with_own_checks, loads.DAILY_LOAD_WITH_OWN_CHECKS_SQL),
    (loads.backfill_with_new_rules, loads.BACKFILL_WITH_NEW_RULES_SQL),
    (behaviour.sessionize_visitors, behaviour.SESSIONIZE_VISITORS_SQL),
    (behaviour.page_transitions_by_source, behaviour.PAGE_TRANSITIONS_BY_SOURCE_SQL),
    (behaviour.identity_stitch_components, behaviour.IDENTITY_STITCH_COMPONENTS_SQL),
    (behaviour.people_ranking_by_source, behaviour.PEOPLE_RANKING_BY_SOURCE_SQL),
    (streams.stream_latest_per_visitor, streams.STREAM_LATEST_PER_VISITOR_SQL),
    (streams.stream_source_counts, streams.STREAM_SOURCE_COUNTS_SQL),
    (streams.stream_dedup_redeliveries, streams.STREAM_DEDUP_REDELIVERIES_SQL),
    (landing.landing_file_inventory, landing.LANDING_FILE_INVENTORY_SQL),
    (behaviour.bounce_rate_by_entry_source, behaviour.BOUNCE_RATE_BY_ENTRY_SOURCE_SQL),
    (attribution.visitor_retention_by_first_source, attribution.VISITOR_RETENTION_BY_FIRST_SOURCE_SQL),
    (attribution.rolling_active_visitors, attribution.ROLLING_ACTIVE_VISITORS_SQL),
    (attribution.multi_source_visitors, attribution.MULTI_SOURCE_VISITORS_SQL),
    (attribution.source_switches, attribution.SOURCE_SWITCHES_SQL),
    (attribution.source_mix_by_browser, attribution.SOURCE_MIX_BY_BROWSER_SQL),
    (quality.curated_history_gaps, quality.CURATED_HISTORY_GAPS_SQL),
    (attribution.referrer_rule_coverage, attribution.REFERRER_RULE_COVERAGE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", PAIRS, ids=[fn.__name__ for fn, _ in PAIRS])
def test_query_matches_sql(spark, folder, query, sql):
    data_dir = os.path.join(data_root(), folder)
    assert_same_rows(query(spark, data_dir), data_dir, sql)


ZONE_SENSITIVE = [
    (behaviour.bounce_rate_by_entry_source, behaviour.BOUNCE_RATE_BY_ENTRY_SOURCE_SQL),
    (reports.late_event_lag_report, reports.LATE_EVENT_LAG_REPORT_SQL),
    (reports.hourly_events_by_source, reports.HOURLY_EVENTS_BY_SOURCE_SQL),
    (landing.late_file_days_to_rerun, landing.LATE_FILE_DAYS_TO_RERUN_SQL),
    (attribution.weekly_source_ranking, attribution.WEEKLY_SOURCE_RANKING_SQL),
]


@pytest.mark.parametrize("query,sql", ZONE_SENSITIVE, ids=[fn.__name__ for fn, _ in ZONE_SENSITIVE])
def test_results_ignore_the_session_time_zone(spark, query, sql):
    data_dir = os.path.join(data_root(), "sf0.001")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        assert_same_rows(query(spark, data_dir), data_dir, sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_history_gaps_on_a_partial_history(spark, tmp_path):
    source = os.path.join(data_root(), "sf0.001")
    partial = str(tmp_path)
    days = spark.read.parquet(os.path.join(source, "standardised_web_events.parquet"))
    days.where("_run_date IN (20230401, 20230403, 20230430)").write.parquet(
        os.path.join(partial, "standardised_web_events.parquet"))
    result = quality.curated_history_gaps(spark, partial)
    assert result.count() == 27
    assert_same_rows(result, partial, quality.CURATED_HISTORY_GAPS_SQL)


def test_near_misses_with_letters_outside_ascii(spark, tmp_path):
    values = ["$D\u0130RECT", "OPENSEA.\u0130o", "\u0130", "\u03a3ABC\u03a3", "$direct"]
    spark.createDataFrame([(v, 20230401) for v in values], "referring_domain string, _run_date int").write.parquet(
        str(tmp_path / "standardised_web_events.parquet"))
    found = reports.referrer_near_misses(spark, str(tmp_path))
    assert found.count() == 3
    assert_same_rows(found, str(tmp_path), reports.REFERRER_NEAR_MISSES_SQL)
