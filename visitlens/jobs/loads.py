"""Loading jobs run end to end: each writes real tables in a fresh workspace and returns
what was stored."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.functions.dates import day_folder, parse_run_date, run_date_int
from visitlens.jobs.attribution import rule_label_sql
from visitlens.jobs.common import DEFAULT_RUN_DATE, LATEST_ORDER_SQL, curated_sql, lines, rules, standardised
from visitlens.jobs.landing import STANDARDISED_FROM_LINES_SQL, late_files
from visitlens.operators.dedup import WHOLE_ROW_TIES, latest_per_visitor
from visitlens.plans.curate import LABEL, with_source
from visitlens.plans.jobs import (
    JobConfig,
    JobFailed,
    backfill,
    curate_job,
    curate_many,
    daily_load,
    run_stage,
    run_task,
    standardise_days,
    standardise_job,
)
from visitlens.plans.workspace import new_workspace
from visitlens.quality.checks import COLUMN_TYPE, PASS, ROW_COUNT_POSITIVE, VALID_VALUES, Check, curated_suite_for
from visitlens.functions.referrer import DEFAULT_LABELS, classify, rules_from_frame
from visitlens.schemas import RUN_DATE, STANDARDISED_COLUMNS
from visitlens.sinks.tables import write_partitions
from visitlens.sources.landing import FILE_NAME, LOAD_DAY
from visitlens.sources.tables import read_table

log = logging.getLogger(__name__)

# Salt used when masking is run without one.
DEFAULT_MASK_SALT = "visitlens"


def _config(spark: SparkSession, data_dir: str, purpose: str) -> JobConfig:
    ws = new_workspace(spark, purpose)
    return JobConfig(
        landing=lines(spark, data_dir),
        standardised_table=ws.table("standardised"),
        curated_table=ws.table("curated"),
        standardised_location=ws.path("standardised"),
        curated_location=ws.path("curated"),
    )


def _standardised_source(spark: SparkSession, data_dir: str, purpose: str) -> str:
    """Register the stored standardised table under a fresh name for a job to read."""
    name = new_workspace(spark, purpose).table("standardised_source")
    standardised(spark, data_dir).createOrReplaceTempView(name)
    return name


def standardise_day(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Load one landing folder into a new standardised table, check it, return the stored day."""
    config = _config(spark, data_dir, "standardise_day")
    standardise_job(spark, config.landing, run_date, config.standardised_table, config.standardised_location)
    return read_table(spark, config.standardised_table, run_date)


STANDARDISE_DAY_SQL = (
    f"SELECT * FROM ({STANDARDISED_FROM_LINES_SQL}) WHERE _run_date = {DEFAULT_RUN_DATE}"
)


def curate_day(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Rank one stored standardised day into a new curated table, check it, return the stored day."""
    ws = new_workspace(spark, "curate_day")
    source = _standardised_source(spark, data_dir, "curate_day")
    curate_job(spark, source, run_date, ws.table("curated"), ws.path("curated"))
    return read_table(spark, ws.table("curated"), run_date)


CURATE_DAY_SQL = f"SELECT * FROM ({curated_sql('standardised_web_events')}) WHERE _run_date = {DEFAULT_RUN_DATE}"


def daily_load_end_to_end(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """The standardise job then the curate job for one day, from landing lines to the stored ranking."""
    config = _config(spark, data_dir, "daily_load")
    daily_load(spark, parse_run_date(run_date), config)
    return read_table(spark, config.curated_table, run_date)


DAILY_LOAD_END_TO_END_SQL = (
    f"SELECT * FROM ({curated_sql('(' + STANDARDISED_FROM_LINES_SQL + ')')}) WHERE _run_date = {DEFAULT_RUN_DATE}"
)


def backfill_all_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise and curate every landed day; returns the full curated history."""
    config = _config(spark, data_dir, "backfill")
    # A day failing its checks is reported and keeps its rows; the other days still load.
    backfill(spark, config, raise_on_failure=False)
    return spark.read.table(config.curated_table)


BACKFILL_ALL_DAYS_SQL = curated_sql("(" + STANDARDISED_FROM_LINES_SQL + ")")


def standardise_all_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landing folder standardised in one job, a partition per load day, each day checked."""
    ws = new_workspace(spark, "standardise_all_days")
    _, _, failures = standardise_days(spark, lines(spark, data_dir), ws.table("standardised"), ws.path("standardised"))
    for day, names in sorted(failures.items()):
        log.warning("standardise: run date %s failed checks %s; its written rows stay", day, names)
    return spark.read.table(ws.table("standardised"))


STANDARDISE_ALL_DAYS_SQL = STANDARDISED_FROM_LINES_SQL


def standardise_with_quarantine(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Standardise one day with unreadable lines set aside; returns the day's quarantine."""
    ws = new_workspace(spark, "quarantine")
    standardise_job(
        spark, lines(spark, data_dir), run_date, ws.table("standardised"), ws.path("standardised"),
        quarantine_table=ws.table("quarantine"), quarantine_location=ws.path("quarantine"),
    )
    return read_table(spark, ws.table("quarantine"), run_date).select(LOAD_DAY, "file_name", "line_no", "line")


STANDARDISE_WITH_QUARANTINE_SQL = f"""
WITH l AS (
  SELECT load_day, file_name, line_no, line,
         CASE WHEN json_valid(line) THEN json_type(line::JSON) END AS t,
         CASE WHEN json_valid(line) AND json_type(line::JSON) = 'ARRAY' THEN coalesce(list_bool_and(
           list_transform(json_extract(line, '$[*]'), lambda x: json_type(x) = 'OBJECT')), true) END AS all_objects
  FROM raw_event_lines
  WHERE load_day = '{day_folder(DEFAULT_RUN_DATE)}'
    AND NOT (starts_with(file_name, '_') OR starts_with(file_name, '.'))
    AND NOT regexp_full_match(line, '[ \\t\\r\\n]*')
)
SELECT load_day, file_name, line_no, line FROM l
WHERE t IS NULL OR NOT (t = 'OBJECT' OR (t = 'ARRAY' AND all_objects))
"""


def standardise_with_masking(
    spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE, salt: str = DEFAULT_MASK_SALT
) -> DataFrame:
    """Standardise one day with visitor and device ids replaced by salted SHA-256 before storing."""
    ws = new_workspace(spark, "masking")
    standardise_job(spark, lines(spark, data_dir), run_date, ws.table("standardised"), ws.path("standardised"),
                    mask_salt=salt)
    return read_table(spark, ws.table("standardised"), run_date)


STANDARDISE_WITH_MASKING_SQL = f"""
SELECT CASE WHEN distinct_id IS NOT NULL THEN sha256('{DEFAULT_MASK_SALT}' || distinct_id) END AS distinct_id,
       CASE WHEN device_id IS NOT NULL THEN sha256('{DEFAULT_MASK_SALT}' || device_id) END AS device_id,
       referring_domain, current_url, device, event_processed_timestamp, airbyte_emitted_at_timestamp, _run_date
FROM ({STANDARDISED_FROM_LINES_SQL}) WHERE _run_date = {DEFAULT_RUN_DATE}
"""


def rerun_days_with_late_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """After the daily loads, rerun exactly the load days that received late files.

    Returns the curated rows of the rerun days.
    """
    config = _config(spark, data_dir, "late_rerun")
    all_lines = config.landing
    # The regular daily loads ran before the late files landed.
    late = late_files(all_lines).select(LOAD_DAY, FILE_NAME).distinct()
    on_time = replace(config, landing=all_lines.join(late, [LOAD_DAY, FILE_NAME], "left_anti"))
    backfill(spark, on_time, raise_on_failure=False)
    late_days = sorted(
        run_date_int(r[LOAD_DAY]) for r in late_files(all_lines).select(LOAD_DAY).distinct().collect()
    )
    if late_days:
        backfill(spark, config, days=late_days, raise_on_failure=False)
    return spark.read.table(config.curated_table).where(F.col(RUN_DATE).isin(*late_days))


RERUN_DAYS_WITH_LATE_FILES_SQL = f"""
WITH late AS (
  SELECT DISTINCT CAST(replace(load_day, '/', '') AS INT) AS d FROM (
    SELECT load_day, file_name, max(landed_at) AS landed_at FROM raw_event_lines
    WHERE NOT (starts_with(file_name, '_') OR starts_with(file_name, '.')) GROUP BY ALL
  ) WHERE landed_at >= CAST(strptime(load_day, '%Y/%m/%d') AS DATE) + INTERVAL 2 DAY
)
SELECT * FROM ({curated_sql('(' + STANDARDISED_FROM_LINES_SQL + ')')}) WHERE _run_date IN (SELECT d FROM late)
"""


def create_partitioned_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a new standardised table partitioned by run date, load all rows, return it."""
    ws = new_workspace(spark, "create_table")
    write_partitions(standardised(spark, data_dir), ws.table("standardised"), location=ws.path("standardised"))
    return spark.read.table(ws.table("standardised"))


CREATE_PARTITIONED_TABLE_SQL = "SELECT * FROM standardised_web_events"


# A user's own stage: each day's latest event per visitor with its traffic source.
VISITOR_SNAPSHOT_SUITE = (
    Check("snapshot_types", COLUMN_TYPE, types=(("distinct_id", "string"), ("domain_of_interest", "string"),
                                                 (RUN_DATE, "int"))),
    Check("snapshot_not_empty", ROW_COUNT_POSITIVE),
    Check("snapshot_label_allowed", VALID_VALUES, column="domain_of_interest", valid_values=DEFAULT_LABELS),
)


def custom_stage_day(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """A user stage through the shared daily write and checks: the day's visitor snapshot
    (latest event per visitor with its source) stored in its own partitioned table."""
    ws = new_workspace(spark, "custom_stage")
    source = read_table(spark, _standardised_source(spark, data_dir, "custom_stage"), run_date)
    steps = (
        lambda df: latest_per_visitor(df, extra_ties=WHOLE_ROW_TIES),
        with_source,
        lambda df: df.select(*STANDARDISED_COLUMNS[:-1], "domain_of_interest", RUN_DATE),
    )
    run_stage(source, ws.table("snapshot"), run_date, VISITOR_SNAPSHOT_SUITE, steps=steps,
              location=ws.path("snapshot"), task="visitor_snapshot")
    return read_table(spark, ws.table("snapshot"), run_date)




def daily_load_with_own_checks(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE,
                               rule_set: str = "channels", least: int = 3) -> DataFrame:
    """Both jobs for one day with a rule set, checks and partitions of the caller's choice: what each check found.

    A source with fewer than ``least`` visitors fails the curate job.  Without a
    sound standardised day that job does not start.
    """
    chosen = rules_from_frame(rules(spark, data_dir), rule_set)[rule_set]
    config = replace(
        _config(spark, data_dir, "own_checks"), rules=chosen,
        curated_suite=curated_suite_for([rule.label for rule in chosen], least),
        standardised_partitions=(RUN_DATE, "device"), curated_partitions=(RUN_DATE, LABEL))
    found = []
    for task in ("standardise", "curate"):
        try:
            result = run_task(spark, task, parse_run_date(run_date).isoformat(), config)
        except JobFailed as failure:
            log.warning("%s", failure)
            result = failure.result
        found += [(task, check["check_name"], check["observed"], check["outcome"]) for check in result.report]
        if result.gate != PASS or not result.rows_written:
            break
    return spark.createDataFrame(found, "job string, check_name string, observed bigint, outcome string")


DAILY_LOAD_WITH_OWN_CHECKS_SQL = f"""
WITH d AS (SELECT * FROM ({STANDARDISED_FROM_LINES_SQL}) WHERE _run_date = {DEFAULT_RUN_DATE}), s AS (
  SELECT *, row_number() OVER (PARTITION BY distinct_id ORDER BY {LATEST_ORDER_SQL}) AS rn FROM d
), l AS (SELECT {rule_label_sql('channels')} AS label FROM s WHERE rn = 1),
c AS (SELECT label, count(*) AS n FROM l GROUP BY label), r AS (
  SELECT 'standardise' AS job, 'standardised_types' AS check_name, 0 AS observed, true AS good
  UNION ALL SELECT 'standardise', 'standardised_not_empty', count(*), count(*) > 0 FROM d
  UNION ALL SELECT 'curate', 'curated_types', 0, true
  UNION ALL SELECT 'curate', 'curated_not_empty', count(*), count(*) > 0 FROM c
  UNION ALL SELECT 'curate', 'curated_label_allowed', count(*) FILTER (WHERE label IS NULL),
                   count(*) FILTER (WHERE label IS NULL) = 0 FROM c
  UNION ALL SELECT 'curate', 'curated_count_min', count(*) FILTER (WHERE n < 3), count(*) FILTER (WHERE n < 3) = 0 FROM c
)
SELECT job, check_name, CAST(observed AS BIGINT) AS observed, CASE WHEN good THEN 'pass' ELSE 'fail' END AS outcome
FROM r WHERE job = 'standardise' OR EXISTS (FROM d)
"""


def backfill_with_new_rules(spark: SparkSession, data_dir: str, old: str = "default", new: str = "channels") -> DataFrame:
    """The landed history ranked under two rule sets, side by side: visitors by their old and new label.

    Each set's ranking is stored in a table of its own and checked against the set's
    labels.  A day that fails is reported and stops no other.
    """
    sets = {name: chosen for name, chosen in rules_from_frame(rules(spark, data_dir)).items() if name in (old, new)}
    suites = {name: curated_suite_for([rule.label for rule in chosen]) for name, chosen in sets.items()}
    config = replace(_config(spark, data_dir, "new_rules"), rules=sets[old], curated_suite=suites[old])
    loaded = backfill(spark, config, raise_on_failure=False)
    _, failures = curate_many(spark, config.standardised_table, loaded.days, f"{config.curated_table}_{new}",
                              f"{config.curated_location}_{new}", sets[new], suites[new])
    for day, names in sorted(failures.items()):
        log.warning("rules %s: run date %s failed checks %s; its written rows stay", new, day, names)
    kept = latest_per_visitor(spark.read.table(config.standardised_table))
    labels = [classify(F.col("referring_domain"), sets[name]).alias(f"{age}_label")
              for age, name in (("old", old), ("new", new))]
    return kept.groupBy(RUN_DATE, *labels).agg(F.count(F.lit(1)).alias("visitors"))


BACKFILL_WITH_NEW_RULES_SQL = f"""
WITH s AS (
  SELECT *, row_number() OVER (PARTITION BY _run_date, distinct_id ORDER BY {LATEST_ORDER_SQL}) AS rn
  FROM ({STANDARDISED_FROM_LINES_SQL})
), l AS (
  SELECT _run_date, {rule_label_sql('default')} AS old_label, {rule_label_sql('channels')} AS new_label
  FROM s WHERE rn = 1
)
SELECT _run_date, old_label, new_label, count(*) AS visitors FROM l GROUP BY ALL
"""
