"""Raw-layer queries: landing folders, delivered records and their quirks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.functions.dates import day_folder
from visitlens.functions.epoch import has_fraction, lenient_long
from visitlens.jobs.common import DEFAULT_RUN_DATE, lines, records
from visitlens.jobs.sql import lenient_long_sql
from visitlens.plans.standardise import flatten, standardise
from visitlens.sources.landing import (
    DECLARED_PAYLOAD_KEYS,
    FILE_NAME,
    LINE,
    LOAD_DAY,
    envelopes_from_lines,
    folder_lines,
    line_status,
    object_texts,
    payload_keys,
    readable_file,
)


class MissingFolderError(FileNotFoundError):
    """The landing folder of a run date does not exist."""


def _require_folder(all_lines: DataFrame, run_date) -> None:
    # A folder exists when it holds any file, even one still being written.
    if not all_lines.where(F.col(LOAD_DAY) == F.lit(day_folder(run_date))).limit(1).count():
        raise MissingFolderError(f"no landing folder {day_folder(run_date)}")


def day_envelopes(all_lines: DataFrame, run_date, keep: tuple[str, ...] = ()) -> DataFrame:
    """Envelopes of one landing folder; a missing folder raises, an empty one gives no rows."""
    _require_folder(all_lines, run_date)
    return envelopes_from_lines(folder_lines(all_lines, run_date), keep=keep)


# ------------------------------------------------------------------ SQL building blocks

# Envelopes of every readable landing file, one row each, as DuckDB SQL:
# load_day, file_name, line_no, _airbyte_emitted_at, _airbyte_data (struct or NULL).
ENVELOPES_SQL = """
WITH l AS (
  SELECT load_day, file_name, line_no, line FROM raw_event_lines
  WHERE NOT (starts_with(file_name, '_') OR starts_with(file_name, '.'))
    AND NOT regexp_full_match(line, '[ \\t\\r\\n]*')
), p AS (
  SELECT *, CASE WHEN json_valid(line) THEN json_type(line::JSON) END AS t,
         CASE WHEN json_valid(line) AND json_type(line::JSON) = 'ARRAY' THEN coalesce(list_bool_and(
           list_transform(json_extract(line, '$[*]'), lambda x: json_type(x) = 'OBJECT')), true) END AS all_objects
  FROM l
), e AS (
  SELECT load_day, file_name, line_no, line::JSON AS j FROM p WHERE t = 'OBJECT'
  UNION ALL
  SELECT load_day, file_name, line_no, unnest(json_extract(line, '$[*]')) AS j FROM p WHERE t = 'ARRAY' AND all_objects
  UNION ALL
  SELECT load_day, file_name, line_no, NULL::JSON AS j FROM p
  WHERE t IS NULL OR t NOT IN ('OBJECT', 'ARRAY') OR (t = 'ARRAY' AND NOT all_objects)
)
SELECT load_day, file_name, line_no, j->>'_airbyte_emitted_at' AS _airbyte_emitted_at,
  CASE WHEN json_type(j->'_airbyte_data') = 'OBJECT' THEN struct_pack(
    distinct_id := j->'_airbyte_data'->>'distinct_id',
    device_id := j->'_airbyte_data'->>'device_id',
    referring_domain := j->'_airbyte_data'->>'referring_domain',
    current_url := j->'_airbyte_data'->>'current_url',
    device := j->'_airbyte_data'->>'device',
    processed_time := j->'_airbyte_data'->>'processed_time') END AS _airbyte_data
FROM e
"""

# Envelopes standardised with the run date of their folder.
STANDARDISED_FROM_LINES_SQL = f"""
SELECT _airbyte_data.distinct_id AS distinct_id, _airbyte_data.device_id AS device_id,
       _airbyte_data.referring_domain AS referring_domain, _airbyte_data.current_url AS current_url,
       _airbyte_data.device AS device,
       {lenient_long_sql('_airbyte_data.processed_time')} AS event_processed_timestamp,
       {lenient_long_sql('_airbyte_emitted_at')} AS airbyte_emitted_at_timestamp,
       CAST(replace(load_day, '/', '') AS INT) AS _run_date
FROM ({ENVELOPES_SQL})
"""


# ------------------------------------------------------------------ scans

def scan_raw_day(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """One load day's envelopes, read against the declared schema and nothing else."""
    return day_envelopes(lines(spark, data_dir), run_date)


SCAN_RAW_DAY_SQL = (
    f"SELECT _airbyte_emitted_at, _airbyte_data FROM ({ENVELOPES_SQL}) WHERE load_day = '{day_folder(DEFAULT_RUN_DATE)}'"
)


def scan_landing_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every folder's envelopes, each tagged with its load day."""
    return envelopes_from_lines(folder_lines(lines(spark, data_dir)), keep=(LOAD_DAY,))


SCAN_LANDING_ZONE_SQL = f"SELECT load_day, _airbyte_emitted_at, _airbyte_data FROM ({ENVELOPES_SQL})"


# ------------------------------------------------------------------ delivered records

_PAYLOAD = "_airbyte_data"


def flatten_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payload fields of every delivered record lifted to top-level text columns by name."""
    flat = flatten(records(spark, data_dir), keep=("_airbyte_ab_id", LOAD_DAY))
    return flat.select(
        "_airbyte_ab_id", LOAD_DAY, "distinct_id", "device_id", "referring_domain", "current_url", "device",
        "processed_time", "_airbyte_emitted_at",
    )


FLATTEN_ENVELOPE_SQL = """
SELECT _airbyte_ab_id, load_day, _airbyte_data.distinct_id AS distinct_id, _airbyte_data.device_id AS device_id,
       _airbyte_data.referring_domain AS referring_domain, _airbyte_data.current_url AS current_url,
       _airbyte_data.device AS device, _airbyte_data.processed_time AS processed_time, _airbyte_emitted_at
FROM web_event_records
"""


def cast_epoch_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both epoch texts of every record next to their lenient bigint values."""
    df = records(spark, data_dir)
    processed = F.col(_PAYLOAD).getField("processed_time")
    emitted = F.col("_airbyte_emitted_at")
    return df.select(
        "_airbyte_ab_id",
        processed.alias("processed_time"),
        lenient_long(processed).alias("event_processed_timestamp"),
        emitted.alias("_airbyte_emitted_at"),
        lenient_long(emitted).alias("airbyte_emitted_at_timestamp"),
    )


CAST_EPOCH_LENIENT_SQL = f"""
SELECT _airbyte_ab_id, _airbyte_data.processed_time AS processed_time,
       {lenient_long_sql('_airbyte_data.processed_time')} AS event_processed_timestamp,
       _airbyte_emitted_at, {lenient_long_sql('_airbyte_emitted_at')} AS airbyte_emitted_at_timestamp
FROM web_event_records
"""


def standardise_records(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """One load day's delivered records in the standardised layout, every copy kept."""
    day = records(spark, data_dir).where(F.col(LOAD_DAY) == F.lit(day_folder(run_date)))
    return standardise(day, run_date)


STANDARDISE_RECORDS_SQL = f"""
SELECT _airbyte_data.distinct_id AS distinct_id, _airbyte_data.device_id AS device_id,
       _airbyte_data.referring_domain AS referring_domain, _airbyte_data.current_url AS current_url,
       _airbyte_data.device AS device,
       {lenient_long_sql('_airbyte_data.processed_time')} AS event_processed_timestamp,
       {lenient_long_sql('_airbyte_emitted_at')} AS airbyte_emitted_at_timestamp,
       CAST({DEFAULT_RUN_DATE} AS INT) AS _run_date
FROM web_event_records WHERE load_day = '{day_folder(DEFAULT_RUN_DATE)}'
"""


def redelivery_duplicates_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load day: records, distinct record ids, redelivered copies and ids delivered more than once."""
    per_id = records(spark, data_dir).groupBy(LOAD_DAY, "_airbyte_ab_id").agg(F.count(F.lit(1)).alias("n"))
    return per_id.groupBy(LOAD_DAY).agg(
        F.sum("n").cast("bigint").alias("records"),
        F.count(F.lit(1)).alias("distinct_records"),
        (F.sum("n") - F.count(F.lit(1))).cast("bigint").alias("redelivered_copies"),
        F.count_if(F.col("n") > 1).alias("affected_records"),
    )


REDELIVERY_DUPLICATES_REPORT_SQL = """
WITH per_id AS (SELECT load_day, _airbyte_ab_id, count(*) AS n FROM web_event_records GROUP BY ALL)
SELECT load_day, CAST(sum(n) AS BIGINT) AS records, count(*) AS distinct_records,
       CAST(sum(n) - count(*) AS BIGINT) AS redelivered_copies, count(*) FILTER (WHERE n > 1) AS affected_records
FROM per_id GROUP BY load_day
"""


def dedup_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per delivered record id.

    Copies of an id are exact copies, so dropping repeated whole rows keeps one
    per id; that is a hash aggregation whose map side already removes most
    copies, where a per-id ``dropDuplicates`` would sort every record.
    """
    return records(spark, data_dir).distinct()


DEDUP_REDELIVERIES_SQL = "SELECT DISTINCT * FROM web_event_records"


def epoch_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load day and epoch field: records, missing texts, unreadable texts and truncated fractions."""
    fields = F.array(
        F.struct(F.lit("processed_time").alias("field"), F.col(_PAYLOAD).getField("processed_time").alias("text")),
        F.struct(F.lit("_airbyte_emitted_at").alias("field"), F.col("_airbyte_emitted_at").alias("text")),
    )
    texts = records(spark, data_dir).select(LOAD_DAY, F.inline(fields))
    value = lenient_long(F.col("text"))
    return texts.groupBy(LOAD_DAY, "field").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("text").isNull()).alias("null_text"),
        F.count_if(F.col("text").isNotNull() & value.isNull()).alias("unreadable"),
        F.count_if(value.isNotNull() & has_fraction(F.col("text"))).alias("truncated"),
    )


EPOCH_PARSE_FAILURES_SQL = f"""
WITH t AS (
  SELECT load_day, 'processed_time' AS field, _airbyte_data.processed_time AS text FROM web_event_records
  UNION ALL
  SELECT load_day, '_airbyte_emitted_at' AS field, _airbyte_emitted_at AS text FROM web_event_records
), v AS (SELECT *, {lenient_long_sql('text')} AS value FROM t)
SELECT load_day, field, count(*) AS records,
       count(*) FILTER (WHERE text IS NULL) AS null_text,
       count(*) FILTER (WHERE text IS NOT NULL AND value IS NULL) AS unreadable,
       count(*) FILTER (WHERE value IS NOT NULL AND contains(text, '.')) AS truncated
FROM v GROUP BY ALL
"""


# ------------------------------------------------------------------ landing files

def raw_line_parse_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per folder by how they read: object, array, blank, bad or skipped, with envelopes held."""
    df = lines(spark, data_dir)
    status = line_status(F.col(LINE), F.col(FILE_NAME))
    held = F.when(status.isin("object", "array"), F.size(object_texts(F.col(LINE)))).otherwise(F.lit(0))
    return (
        df.select(LOAD_DAY, status.alias("status"), held.alias("held"))
        .groupBy(LOAD_DAY, "status")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("held").cast("bigint").alias("envelopes"))
    )


RAW_LINE_PARSE_STATUS_SQL = """
WITH s AS (
  SELECT load_day, line,
    CASE WHEN starts_with(file_name, '_') OR starts_with(file_name, '.') THEN 'skipped'
         WHEN regexp_full_match(line, '[ \\t\\r\\n]*') THEN 'blank'
         WHEN json_valid(line) AND json_type(line::JSON) = 'OBJECT' THEN 'object'
         WHEN json_valid(line) AND json_type(line::JSON) = 'ARRAY' THEN 'array'
         ELSE 'bad' END AS status
  FROM raw_event_lines
)
SELECT load_day, status, count(*) AS lines,
  CAST(sum(CASE status WHEN 'object' THEN 1
    WHEN 'array' THEN coalesce(list_count(list_filter(json_extract(line, '$[*]'), lambda x: json_type(x) = 'OBJECT')), 0)
    ELSE 0 END) AS BIGINT) AS envelopes
FROM s GROUP BY ALL
"""


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payload keys found in the landing files, flagged when the declared schema does not read them."""
    df = folder_lines(lines(spark, data_dir))
    envelopes = df.select(LOAD_DAY, F.explode(object_texts(F.col(LINE))).alias("envelope"))
    keys = envelopes.select(LOAD_DAY, F.explode(payload_keys(F.col("envelope"))).alias("payload_key"))
    counted = keys.groupBy(LOAD_DAY, "payload_key").agg(F.count(F.lit(1)).alias("envelopes"))
    return counted.withColumn("declared", F.col("payload_key").isin(*DECLARED_PAYLOAD_KEYS))


SCHEMA_DRIFT_REPORT_SQL = """
WITH l AS (
  SELECT load_day, line FROM raw_event_lines
  WHERE NOT (starts_with(file_name, '_') OR starts_with(file_name, '.')) AND json_valid(line)
), e AS (
  SELECT load_day, line::JSON AS j FROM l WHERE json_type(line::JSON) = 'OBJECT'
  UNION ALL
  SELECT load_day, unnest(json_extract(line, '$[*]')) AS j FROM l WHERE json_type(line::JSON) = 'ARRAY'
), k AS (
  SELECT load_day, unnest(list_distinct(json_keys(j->'_airbyte_data'))) AS payload_key
  FROM e WHERE json_type(j) = 'OBJECT' AND json_type(j->'_airbyte_data') = 'OBJECT'
)
SELECT load_day, payload_key, count(*) AS envelopes,
       payload_key IN ('distinct_id', 'device_id', 'referring_domain', 'current_url', 'device', 'processed_time') AS declared
FROM k GROUP BY ALL
"""


def late_files(all_lines: DataFrame) -> DataFrame:
    """Readable files that landed on or after 00:00 of the second day after their folder's date.

    Columns: load_day, file_name, lines, landed_at.
    """
    per_file = (
        all_lines.where(readable_file(F.col(FILE_NAME)))
        .groupBy(LOAD_DAY, FILE_NAME)
        .agg(F.count(F.lit(1)).alias("lines"), F.max("landed_at").alias("landed_at"))
    )
    folder_date = F.to_date(F.col(LOAD_DAY), "yyyy/MM/dd")
    deadline = F.to_timestamp_ntz(F.date_add(folder_date, 2))
    return per_file.where(F.col("landed_at") >= deadline)


def late_file_days_to_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load days whose folders received files after the normal load."""
    return late_files(lines(spark, data_dir)).groupBy(LOAD_DAY).agg(
        F.count(F.lit(1)).alias("late_files"),
        F.sum("lines").cast("bigint").alias("late_lines"),
        F.max("landed_at").alias("last_landed_at"),
    )


LATE_FILE_DAYS_TO_RERUN_SQL = """
WITH f AS (
  SELECT load_day, file_name, count(*) AS n, max(landed_at) AS landed_at FROM raw_event_lines
  WHERE NOT (starts_with(file_name, '_') OR starts_with(file_name, '.')) GROUP BY ALL
)
SELECT load_day, count(*) AS late_files, CAST(sum(n) AS BIGINT) AS late_lines, max(landed_at) AS last_landed_at
FROM f WHERE landed_at >= CAST(strptime(load_day, '%Y/%m/%d') AS DATE) + INTERVAL 2 DAY
GROUP BY load_day
"""



def landing_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing folder: readable and temporary files, line kinds, envelopes, and landing times."""
    df = lines(spark, data_dir)
    status = line_status(F.col(LINE), F.col(FILE_NAME))
    held = F.when(status.isin("object", "array"), F.size(object_texts(F.col(LINE)))).otherwise(F.lit(0))
    readable = readable_file(F.col(FILE_NAME))
    per_line = df.select(LOAD_DAY, FILE_NAME, "landed_at", readable.alias("readable"), status.alias("status"),
                         held.alias("held"))
    # Per file first, then per folder: two hash aggregations instead of distinct counts.
    per_file = per_line.groupBy(LOAD_DAY, FILE_NAME, "readable").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("status") == "blank").alias("blank_lines"),
        F.count_if(F.col("status") == "bad").alias("bad_lines"),
        F.sum("held").alias("held"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    )
    ok = F.col("readable")
    return per_file.groupBy(LOAD_DAY).agg(
        F.count_if(ok).alias("files"),
        F.count_if(~ok).alias("skipped_files"),
        F.coalesce(F.sum(F.when(ok, F.col("lines"))), F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.sum(F.when(ok, F.col("blank_lines"))), F.lit(0)).cast("bigint").alias("blank_lines"),
        F.coalesce(F.sum(F.when(ok, F.col("bad_lines"))), F.lit(0)).cast("bigint").alias("bad_lines"),
        F.sum("held").cast("bigint").alias("envelopes_held"),
        F.min(F.when(ok, F.col("first_landed_at"))).alias("first_landed_at"),
        F.max(F.when(ok, F.col("last_landed_at"))).alias("last_landed_at"),
    )


LANDING_FILE_INVENTORY_SQL = """
WITH s AS (
  SELECT load_day, file_name, landed_at, line,
    NOT (starts_with(file_name, '_') OR starts_with(file_name, '.')) AS readable,
    CASE WHEN starts_with(file_name, '_') OR starts_with(file_name, '.') THEN 'skipped'
         WHEN regexp_full_match(line, '[ \\t\\r\\n]*') THEN 'blank'
         WHEN json_valid(line) AND json_type(line::JSON) = 'OBJECT' THEN 'object'
         WHEN json_valid(line) AND json_type(line::JSON) = 'ARRAY' THEN 'array'
         ELSE 'bad' END AS status
  FROM raw_event_lines
)
SELECT load_day,
  count(DISTINCT file_name) FILTER (WHERE readable) AS files,
  count(DISTINCT file_name) FILTER (WHERE NOT readable) AS skipped_files,
  count(*) FILTER (WHERE readable) AS lines,
  count(*) FILTER (WHERE status = 'blank') AS blank_lines,
  count(*) FILTER (WHERE status = 'bad') AS bad_lines,
  CAST(sum(CASE status WHEN 'object' THEN 1
    WHEN 'array' THEN coalesce(list_count(list_filter(json_extract(line, '$[*]'), lambda x: json_type(x) = 'OBJECT')), 0)
    ELSE 0 END) AS BIGINT) AS envelopes_held,
  min(landed_at) FILTER (WHERE readable) AS first_landed_at,
  max(landed_at) FILTER (WHERE readable) AS last_landed_at
FROM s GROUP BY load_day
"""
