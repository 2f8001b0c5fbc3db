"""Data-quality queries: single checks, whole suites and the job gate."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.jobs.common import CURATED_DAYS_SQL, DEFAULT_RUN_DATE, check_specs, standardised
from visitlens.plans.curate import curate_days
from visitlens.quality.checks import (
    CURATED_SUITE,
    STANDARDISED_SUITE,
    VALID_MIN,
    VALID_VALUES,
    evaluate,
    evaluate_by_day,
    gate,
    suite_from_frame,
)
from visitlens.schemas import RUN_DATE
from visitlens.sources.tables import for_run_date

# The month the daily checks cover when run without explicit bounds.
FIRST_DAY = 20230401
LAST_DAY = 20230430
# The gate also looks at the day after the month, which has no load.
GATE_LAST_DAY = 20230501


def run_date_range(spark: SparkSession, first: int, last: int) -> DataFrame:
    """One row per calendar day from ``first`` to ``last`` as ``_run_date`` ints."""
    start, end = (dt.datetime.strptime(str(d), "%Y%m%d").date() for d in (first, last))
    days = F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))
    exploded = spark.range(1).select(F.explode(days).alias("day"))
    return exploded.select(F.date_format("day", "yyyyMMdd").cast("int").alias(RUN_DATE))


# Spark SQL names of DuckDB's types, for stating type checks in SQL.
_TYPE_NAME_SQL = (
    "CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' "
    "ELSE lower(data_type) END"
)

_STANDARDISED_TYPES_SQL = """
SELECT * FROM (VALUES ('distinct_id', 'string'), ('device_id', 'string'), ('referring_domain', 'string'),
  ('current_url', 'string'), ('device', 'string'), ('event_processed_timestamp', 'bigint'),
  ('airbyte_emitted_at_timestamp', 'bigint'), ('_run_date', 'int')) AS d(column_name, expected_type)
"""


def dq_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each declared standardised column against the table's type; reads the schema only."""
    df = standardised(spark, data_dir)
    actual = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    (types_check,) = [c for c in STANDARDISED_SUITE if c.types]
    rows = [(name, expected, actual.get(name)) for name, expected in types_check.types]
    frame = spark.createDataFrame(rows, "column_name string, expected_type string, actual_type string")
    outcome = F.when(F.col("actual_type") == F.col("expected_type"), "pass").otherwise("fail")
    return frame.withColumn("outcome", outcome)


DQ_SCHEMA_CHECK_SQL = f"""
WITH a AS (SELECT column_name, {_TYPE_NAME_SQL} AS actual_type FROM information_schema.columns
           WHERE table_name = 'standardised_web_events')
SELECT d.column_name, d.expected_type, a.actual_type,
       CASE WHEN a.actual_type = d.expected_type THEN 'pass' ELSE 'fail' END AS outcome
FROM ({_STANDARDISED_TYPES_SQL}) d LEFT JOIN a USING (column_name)
"""


def dq_row_count_check(spark: SparkSession, data_dir: str, first: int = FIRST_DAY, last: int = LAST_DAY) -> DataFrame:
    """Rows per run date for every day of the range, present or not; passes above zero."""
    (not_empty,) = [c for c in STANDARDISED_SUITE if c.name.endswith("not_empty")]
    report = evaluate_by_day(standardised(spark, data_dir).select(RUN_DATE), [not_empty],
                             days=run_date_range(spark, first, last))
    return report.select(RUN_DATE, "observed", "outcome")


DQ_ROW_COUNT_CHECK_SQL = f"""
WITH d AS (SELECT CAST(strftime(x, '%Y%m%d') AS INT) AS _run_date
           FROM range(DATE '2023-04-01', DATE '2023-05-01', INTERVAL 1 DAY) t(x)),
c AS (SELECT _run_date, count(*) AS n FROM standardised_web_events GROUP BY 1)
SELECT d._run_date, CAST(coalesce(c.n, 0) AS BIGINT) AS observed,
       CASE WHEN coalesce(c.n, 0) > 0 THEN 'pass' ELSE 'fail' END AS outcome
FROM d LEFT JOIN c USING (_run_date)
"""


def dq_valid_values_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, curated labels outside the four allowed values; passes at zero."""
    check = [c for c in CURATED_SUITE if c.kind == VALID_VALUES]
    report = evaluate_by_day(curate_days(standardised(spark, data_dir)), check)
    return report.select(RUN_DATE, "observed", "outcome")


DQ_VALID_VALUES_CHECK_SQL = f"""
SELECT _run_date,
       count(*) FILTER (WHERE domain_of_interest IS NOT NULL AND
                        domain_of_interest NOT IN ('direct traffic', 'opensea', 'abc', 'other')) AS observed,
       CASE WHEN observed = 0 THEN 'pass' ELSE 'fail' END AS outcome
FROM ({CURATED_DAYS_SQL}) GROUP BY _run_date
"""


def dq_valid_min_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and column, curated counts and ranks below the inclusive minimum; passes at zero."""
    checks = [c for c in CURATED_SUITE if c.kind == VALID_MIN]
    report = evaluate_by_day(curate_days(standardised(spark, data_dir)), checks)
    return report.select(RUN_DATE, "column_name", "observed", "outcome")


DQ_VALID_MIN_CHECK_SQL = f"""
WITH c AS ({CURATED_DAYS_SQL}), m AS (
  SELECT _run_date, 'unique_events' AS column_name, count(*) FILTER (WHERE unique_events < 0) AS observed FROM c GROUP BY 1
  UNION ALL
  SELECT _run_date, 'rank' AS column_name, count(*) FILTER (WHERE rank < 0) AS observed FROM c GROUP BY 1
)
SELECT _run_date, column_name, observed, CASE WHEN observed = 0 THEN 'pass' ELSE 'fail' END AS outcome FROM m
"""


def dq_report_standardised(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """The standardised suite of the spec table for one run date, in one scan of that day."""
    suite = suite_from_frame(check_specs(spark, data_dir), "standardised")
    return evaluate(for_run_date(standardised(spark, data_dir), run_date), suite)


def _types_observed_sql(expected: str, table: str) -> str:
    return f"""(SELECT count(*) FROM ({expected}) d LEFT JOIN
      (SELECT column_name, {_TYPE_NAME_SQL} AS actual_type FROM information_schema.columns WHERE table_name = '{table}') a
      USING (column_name) WHERE a.actual_type IS DISTINCT FROM d.expected_type)"""


DQ_REPORT_STANDARDISED_SQL = f"""
SELECT check_name, column_name, observed, CASE WHEN observed = 0 THEN 'pass' ELSE 'fail' END AS outcome FROM (
  SELECT 'standardised_types' AS check_name, CAST(NULL AS VARCHAR) AS column_name,
         {_types_observed_sql(_STANDARDISED_TYPES_SQL, 'standardised_web_events')} AS observed)
UNION ALL
SELECT 'standardised_not_empty', NULL, count(*), CASE WHEN count(*) > 0 THEN 'pass' ELSE 'fail' END
FROM standardised_web_events WHERE _run_date = {DEFAULT_RUN_DATE}
"""


def dq_report_curated(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """The curated suite of the spec table on one day's curated ranking."""
    suite = suite_from_frame(check_specs(spark, data_dir), "curated")
    day = curate_days(for_run_date(standardised(spark, data_dir), run_date))
    return evaluate(day, suite)


DQ_REPORT_CURATED_SQL = f"""
WITH c AS (SELECT * FROM ({CURATED_DAYS_SQL}) WHERE _run_date = {DEFAULT_RUN_DATE})
SELECT 'curated_types' AS check_name, CAST(NULL AS VARCHAR) AS column_name, CAST(0 AS BIGINT) AS observed,
       'pass' AS outcome
UNION ALL SELECT 'curated_not_empty', NULL, count(*), CASE WHEN count(*) > 0 THEN 'pass' ELSE 'fail' END FROM c
UNION ALL SELECT 'curated_label_allowed', 'domain_of_interest',
  count(*) FILTER (WHERE domain_of_interest IS NOT NULL AND domain_of_interest NOT IN ('direct traffic', 'opensea', 'abc', 'other')),
  CASE WHEN count(*) FILTER (WHERE domain_of_interest IS NOT NULL AND domain_of_interest NOT IN ('direct traffic', 'opensea', 'abc', 'other')) = 0 THEN 'pass' ELSE 'fail' END FROM c
UNION ALL SELECT 'curated_count_min', 'unique_events', count(*) FILTER (WHERE unique_events < 0),
  CASE WHEN count(*) FILTER (WHERE unique_events < 0) = 0 THEN 'pass' ELSE 'fail' END FROM c
UNION ALL SELECT 'curated_rank_min', 'rank', count(*) FILTER (WHERE rank < 0),
  CASE WHEN count(*) FILTER (WHERE rank < 0) = 0 THEN 'pass' ELSE 'fail' END FROM c
"""


def dq_report_all_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The standardised suite evaluated separately for every run date present, in one grouped scan."""
    suite = suite_from_frame(check_specs(spark, data_dir), "standardised")
    return evaluate_by_day(standardised(spark, data_dir), suite)


DQ_REPORT_ALL_DAYS_SQL = f"""
WITH t AS (SELECT {_types_observed_sql(_STANDARDISED_TYPES_SQL, 'standardised_web_events')} AS observed)
SELECT _run_date, 'standardised_types' AS check_name, CAST(NULL AS VARCHAR) AS column_name, t.observed,
       CASE WHEN t.observed = 0 THEN 'pass' ELSE 'fail' END AS outcome
FROM (SELECT DISTINCT _run_date FROM standardised_web_events), t
UNION ALL
SELECT _run_date, 'standardised_not_empty', NULL, count(*), CASE WHEN count(*) > 0 THEN 'pass' ELSE 'fail' END
FROM standardised_web_events GROUP BY _run_date
"""


def dq_gate(spark: SparkSession, data_dir: str, first: int = FIRST_DAY, last: int = GATE_LAST_DAY) -> DataFrame:
    """Per run date of the range, the job's decision from the standardised suite."""
    suite = suite_from_frame(check_specs(spark, data_dir), "standardised")
    report = evaluate_by_day(standardised(spark, data_dir), suite, days=run_date_range(spark, first, last))
    return gate(report, by=[RUN_DATE])


DQ_GATE_SQL = """
WITH d AS (SELECT CAST(strftime(x, '%Y%m%d') AS INT) AS _run_date
           FROM range(DATE '2023-04-01', DATE '2023-05-02', INTERVAL 1 DAY) t(x)),
c AS (SELECT _run_date, count(*) AS n FROM standardised_web_events GROUP BY 1)
SELECT d._run_date, CASE WHEN coalesce(c.n, 0) > 0 THEN 'pass' ELSE 'fail' END AS gate,
       CASE WHEN coalesce(c.n, 0) > 0 THEN []::VARCHAR[] ELSE ['standardised_not_empty'] END AS failed_checks
FROM d LEFT JOIN c USING (_run_date)
"""



def curated_history_gaps(spark: SparkSession, data_dir: str, first: int = FIRST_DAY, last: int = LAST_DAY) -> DataFrame:
    """Run dates of the range whose curated ranking is missing or fails the curated suite, with
    the failing checks: what a backfilled history still needs."""
    curated = curate_days(standardised(spark, data_dir))
    report = evaluate_by_day(curated, CURATED_SUITE, days=run_date_range(spark, first, last))
    return gate(report, by=[RUN_DATE]).where(F.col("gate") != "pass")


CURATED_HISTORY_GAPS_SQL = f"""
WITH d AS (SELECT CAST(strftime(x, '%Y%m%d') AS INT) AS _run_date
           FROM range(DATE '2023-04-01', DATE '2023-05-01', INTERVAL 1 DAY) t(x)),
c AS (SELECT _run_date, count(*) AS n,
             count(*) FILTER (WHERE domain_of_interest IS NOT NULL
                              AND domain_of_interest NOT IN ('direct traffic', 'opensea', 'abc', 'other')) AS bad_labels,
             count(*) FILTER (WHERE unique_events < 0) AS bad_counts,
             count(*) FILTER (WHERE rank < 0) AS bad_ranks
      FROM ({CURATED_DAYS_SQL}) GROUP BY 1),
g AS (
  SELECT d._run_date, list_sort(list_filter([
           CASE WHEN coalesce(c.n, 0) = 0 THEN 'curated_not_empty' END,
           CASE WHEN coalesce(c.bad_labels, 0) > 0 THEN 'curated_label_allowed' END,
           CASE WHEN coalesce(c.bad_counts, 0) > 0 THEN 'curated_count_min' END,
           CASE WHEN coalesce(c.bad_ranks, 0) > 0 THEN 'curated_rank_min' END], lambda x: x IS NOT NULL)) AS failed_checks
  FROM d LEFT JOIN c USING (_run_date)
)
SELECT _run_date, 'fail' AS gate, failed_checks FROM g WHERE len(failed_checks) > 0
"""
