"""Shared inputs and SQL fragments of the runnable queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from visitlens.sources.tables import read_parquet_table

# Run date used when a query that works on one day is run without one:
# a load day in the middle of the data's month.
DEFAULT_RUN_DATE = 20230412

STANDARDISED = "standardised_web_events"
RECORDS = "web_event_records"
LINES = "raw_event_lines"
RULES = "referrer_rules"
CHECK_SPECS = "dq_check_specs"


def standardised(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet_table(spark, data_dir, STANDARDISED)


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet_table(spark, data_dir, RECORDS)


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet_table(spark, data_dir, LINES)


def rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet_table(spark, data_dir, RULES)


def check_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet_table(spark, data_dir, CHECK_SPECS)


# The four-source rule as SQL over a column named referring_domain.
LABEL_SQL = (
    "CASE WHEN referring_domain = '$direct' THEN 'direct traffic' "
    "WHEN contains(referring_domain, 'opensea') THEN 'opensea' "
    "WHEN contains(referring_domain, 'abc') THEN 'abc' ELSE 'other' END"
)

# Latest event first within a visitor.
LATEST_ORDER_SQL = (
    "event_processed_timestamp DESC NULLS LAST, airbyte_emitted_at_timestamp DESC NULLS LAST, "
    "referring_domain ASC NULLS LAST"
)


def curated_sql(source: str) -> str:
    """The curated counts of every run date of ``source`` (a table name or parenthesised query)."""
    return f"""
WITH kept AS (
  SELECT *, row_number() OVER (PARTITION BY _run_date, distinct_id ORDER BY {LATEST_ORDER_SQL}) AS rn
  FROM {source}
), counted AS (
  SELECT _run_date, {LABEL_SQL} AS domain_of_interest, count(*) AS unique_events
  FROM kept WHERE rn = 1 GROUP BY ALL
)
SELECT domain_of_interest, unique_events,
       CAST(dense_rank() OVER (PARTITION BY _run_date ORDER BY unique_events DESC) AS INT) AS rank,
       CAST(_run_date AS INT) AS _run_date
FROM counted
"""


CURATED_DAYS_SQL = curated_sql("standardised_web_events")
