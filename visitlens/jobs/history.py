"""Jobs that maintain stored history: visitor profiles and summaries, checked publishing and a table that gains columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.functions.dates import folder_to_run_date
from visitlens.jobs.common import LABEL_SQL, curated_sql, records, standardised
from visitlens.jobs.sql import lenient_long_sql
from visitlens.plans.jobs import curate_many
from visitlens.plans.profiles import ProfileTables, merge_day, read_profiles
from visitlens.plans.publish import PublishTables, publish_days
from visitlens.plans.standardise import standardise_by_folder
from visitlens.plans.summaries import every_span, summarise_days, visitors_in_spans
from visitlens.plans.workspace import new_workspace
from visitlens.quality.checks import NULL_SHARE, STANDARDISED_SUITE, Check, enforce, evaluate_by_day
from visitlens.schemas import RUN_DATE, STANDARDISED_COLUMNS
from visitlens.sinks.tables import widen_table, write_partitions

#: First run date that is stored with the event name and browser.
WIDE_FROM = 20230416
EXTRA_COLUMNS = (("event", "string"), ("browser", "string"))


def visitor_profiles_daily_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile per visitor, kept in a stored table that each day's load is merged into."""
    ws = new_workspace(spark, "profiles")
    tables = ProfileTables(ws.table("visitor_days"), ws.table("profiles"), ws.path("profiles"))
    rows = standardised(spark, data_dir)
    for day in sorted(r[RUN_DATE] for r in rows.select(RUN_DATE).distinct().collect()):
        merge_day(spark, rows.where(F.col(RUN_DATE) == day), day, tables)
    return read_profiles(spark, tables)


VISITOR_PROFILES_DAILY_MERGE_SQL = f"""
WITH e AS (
  SELECT *, {LABEL_SQL} AS source,
         row_number() OVER (PARTITION BY distinct_id ORDER BY event_processed_timestamp ASC NULLS LAST,
           airbyte_emitted_at_timestamp ASC NULLS LAST, _run_date, referring_domain ASC NULLS LAST) AS from_first,
         row_number() OVER (PARTITION BY distinct_id ORDER BY event_processed_timestamp DESC NULLS LAST,
           airbyte_emitted_at_timestamp DESC NULLS LAST, _run_date DESC, referring_domain ASC NULLS LAST) AS from_last
  FROM standardised_web_events WHERE distinct_id IS NOT NULL
)
SELECT distinct_id, CAST(min(_run_date) AS INT) AS first_run_date, CAST(max(_run_date) AS INT) AS last_run_date,
       count(DISTINCT _run_date) AS active_days, count(*) AS events,
       min(source) FILTER (WHERE from_first = 1) AS first_source, min(source) FILTER (WHERE from_last = 1) AS last_source
FROM e GROUP BY distinct_id
"""


def publish_checked_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published rankings: only days whose rows have the right types and no more unreadable event
    times, as a share, than the whole table."""
    ws = new_workspace(spark, "publish")
    rows = standardised(spark, data_dir).select(*STANDARDISED_COLUMNS)
    total = rows.agg(F.count_if(F.col("event_processed_timestamp").isNull()), F.count(F.lit(1))).first()
    suite = (*STANDARDISED_SUITE,
             Check("event_time_null_share", NULL_SHARE, column="event_processed_timestamp", null_share=tuple(total)))
    tables = PublishTables(ws.table("published"), ws.table("set_aside"), ws.table("reports"), ws.path("tables"))
    publish_days(spark, rows, tables, suite)
    return spark.read.table(tables.published)


PUBLISH_CHECKED_DAYS_SQL = f"""
SELECT * FROM ({curated_sql("standardised_web_events")}) WHERE _run_date IN (
  SELECT _run_date FROM standardised_web_events GROUP BY _run_date
  HAVING (count(*) - count(event_processed_timestamp))::HUGEINT * (SELECT count(*) FROM standardised_web_events)
    <= count(*)::HUGEINT * (SELECT count(*) - count(event_processed_timestamp) FROM standardised_web_events))
"""


def widen_standardised_history(spark: SparkSession, data_dir: str, wide_from: int = WIDE_FROM) -> DataFrame:
    """A standardised table that gains the event name and browser from one run date on.

    The days before are loaded in the old layout and stay as they are stored.
    Every later day is a load of its own.  Checks and rankings cover both layouts.
    """
    ws = new_workspace(spark, "widen")
    table = ws.table("standardised")
    run_date = folder_to_run_date(F.col("load_day"))
    delivered = records(spark, data_dir)
    write_partitions(standardise_by_folder(delivered.where(run_date < wide_from)), table,
                     location=ws.path("standardised"))
    widen_table(spark, table, EXTRA_COLUMNS)
    later = delivered.where(run_date >= wide_from)
    extra = tuple(name for name, _ in EXTRA_COLUMNS)
    for row in sorted(later.select("load_day").distinct().collect()):
        write_partitions(standardise_by_folder(later.where(F.col("load_day") == row["load_day"]), extra=extra), table)
    stored = spark.read.table(table)
    enforce(evaluate_by_day(stored, STANDARDISED_SUITE), "widened history")
    days = [r[RUN_DATE] for r in stored.select(RUN_DATE).distinct().collect()]
    curate_many(spark, table, days, ws.table("curated"), ws.path("curated"))
    return stored.select(*STANDARDISED_COLUMNS[:-1], *extra, RUN_DATE)


WIDEN_STANDARDISED_HISTORY_SQL = f"""
WITH r AS (SELECT CAST(replace(load_day, '/', '') AS INT) AS d, _airbyte_data AS p, _airbyte_emitted_at AS emitted
           FROM web_event_records)
SELECT p.distinct_id AS distinct_id, p.device_id AS device_id, p.referring_domain AS referring_domain,
       p.current_url AS current_url, p.device AS device,
       {lenient_long_sql('p.processed_time')} AS event_processed_timestamp,
       {lenient_long_sql('emitted')} AS airbyte_emitted_at_timestamp,
       CASE WHEN d >= {WIDE_FROM} THEN p.event END AS event, CASE WHEN d >= {WIDE_FROM} THEN p.browser END AS browser,
       d AS _run_date
FROM r
"""


def visitors_in_any_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct visitors each source brought in every span of days, estimated from stored daily summaries."""
    ws = new_workspace(spark, "spans")
    table = ws.table("summaries")
    summarise_days(standardised(spark, data_dir), table, location=ws.path("summaries"))
    summaries = spark.read.table(table)
    return visitors_in_spans(summaries, every_span(summaries))
