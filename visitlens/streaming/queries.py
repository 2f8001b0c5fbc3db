"""Streaming queries: landing ingest, redelivery dedup, latest event per visitor,
source counts and event-time windows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from visitlens.functions.referrer import DEFAULT_RULES, Rule, classify
from visitlens.operators.dedup import WHOLE_ROW_TIES, latest_per_visitor
from visitlens.operators.ranking import count_by
from visitlens.plans.curate import COUNT, LABEL
from visitlens.plans.standardise import standardise_by_folder
from visitlens.schemas import RUN_DATE, STANDARDISED_COLUMNS
from visitlens.sinks.tables import table_exists, write_partitions, write_partitions_staged
from visitlens.sources.folders import finished_writes
from visitlens.sources.landing import LOAD_DAY, envelopes_from_lines


# Events reach the landing folders up to five days late, and a load day is one day long.
LATENESS = "7 days"

# Years 1 to 9999; a time outside has no place in any window.
_FIRST_MS, _LAST_MS = -62_135_596_800_000, 253_402_300_799_999


def _event_time() -> Column:
    """The event time as a timestamp; NULL when it is too far out for one."""
    ms = F.col("event_processed_timestamp")
    return F.when(ms.between(_FIRST_MS, _LAST_MS), F.timestamp_millis(ms))


def _start(df: DataFrame, checkpoint: str, available_now: bool, **sink) -> StreamingQuery:
    writer = df.writeStream.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start(**sink)
    if available_now:
        query.awaitTermination()
    return query


def days_needing_rerun(
    lines: DataFrame, output_path: str, checkpoint: str, grace_days: int = 2, available_now: bool = True
) -> StreamingQuery:
    """Emit each load day once, as soon as a file lands in its folder on or after 00:00 UTC of
    the ``grace_days``-th day after the folder's date, so the day can be rerun.

    ``lines`` is a landing stream with ``landed_at`` (the file's modification time).  Days
    already announced are kept in the checkpointed state and never emitted again.
    """
    folder_day = F.unix_date(F.to_date(F.col(LOAD_DAY), "yyyy/MM/dd"))
    landed_day = F.floor(F.unix_seconds(F.col("landed_at")) / F.lit(86_400))
    late = lines.where(landed_day >= folder_day + grace_days).select(LOAD_DAY)
    return _start(late.dropDuplicates([LOAD_DAY]), checkpoint, available_now,
                  path=output_path, format="parquet", outputMode="append")


def ingest_landing(
    lines: DataFrame, output_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Standardise landing lines as they arrive and append them to ``output_path``, partitioned
    by run date.  The file sink's log commits each batch once, so a restart neither loses nor
    repeats a file, and a late file's rows are appended to its own day."""
    rows = standardise_by_folder(envelopes_from_lines(lines.drop("landed_at"), keep=(LOAD_DAY,))).select(
        *STANDARDISED_COLUMNS
    )
    return _start(
        rows, checkpoint, available_now,
        path=output_path, format="parquet", outputMode="append", partitionBy=RUN_DATE,
    )


def unique_records(
    records: DataFrame, output_path: str, checkpoint: str, key: str = "_airbyte_ab_id",
    columns: Sequence[str] = ("_airbyte_ab_id", "load_day", "file_name"), available_now: bool = True,
) -> StreamingQuery:
    """Pass each record id on the first time it is seen; later copies are dropped however late.

    The seen ids live in the checkpointed state store.
    """
    unique = records.dropDuplicates([key]).select(*columns)
    return _start(unique, checkpoint, available_now, path=output_path, format="parquet", outputMode="append")


class LatestPerVisitorMerge:
    """``foreachBatch`` sink keeping each visitor's latest row per run date in a table.

    Each batch is reduced to its latest row per (run date, visitor), merged
    with the stored rows of the run dates it touches, and those partitions are
    replaced.  A replayed batch merges to the same rows.  With
    ``counts_table``, the touched days' visitor counts per source are
    recomputed from the merged rows, so a visitor whose latest row moves to
    another source moves with it.
    """

    def __init__(
        self,
        table: str,
        location: str,
        counts_table: str | None = None,
        counts_location: str | None = None,
        rules: Sequence[Rule] = DEFAULT_RULES,
    ):
        self.table = table
        self.location = location
        # Each batch stages its merged rows here and removes them after the write.
        self.staging = location.rstrip("/") + "_staging"
        self.counts_table = counts_table
        self.counts_location = counts_location
        self.rules = tuple(rules)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # The batch is read twice (its run dates, then the merge); keep it instead of re-reading.
        rows = batch.select(*STANDARDISED_COLUMNS).persist()
        try:
            self._merge(spark, rows, batch_id)
        finally:
            rows.unpersist()

    def _merge(self, spark, rows: DataFrame, batch_id: int) -> None:
        days = [r[RUN_DATE] for r in rows.select(RUN_DATE).distinct().collect()]
        if not days:
            return
        if table_exists(spark, self.table):
            # Rows staged by a merge that failed may be missing from the table; the latest row wins anyway.
            stored = [spark.read.table(self.table),
                      *(spark.read.parquet(path) for path in finished_writes(spark, f"{self.staging}/batch=*/*"))]
            for part in stored:
                rows = rows.unionByName(part.where(F.col(RUN_DATE).isin(*days)).select(*STANDARDISED_COLUMNS))
            merged = latest_per_visitor(rows, extra_ties=WHOLE_ROW_TIES)
            # The merge reads the partitions it replaces, so it is staged first.
            write_partitions_staged(merged, self.table, f"{self.staging}/batch={batch_id}")
        else:
            write_partitions(latest_per_visitor(rows, extra_ties=WHOLE_ROW_TIES), self.table, location=self.location)
        if self.counts_table is not None:
            latest = spark.read.table(self.table).where(F.col(RUN_DATE).isin(*days))
            labelled = latest.withColumn(LABEL, classify(F.col("referring_domain"), self.rules))
            counts = count_by(labelled, [RUN_DATE, LABEL], COUNT).select(LABEL, COUNT, RUN_DATE)
            write_partitions(counts, self.counts_table, location=self.counts_location)


def latest_per_visitor_stream(
    rows: DataFrame, merge: LatestPerVisitorMerge, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Maintain the latest row per (run date, visitor) as standardised rows stream in."""
    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def hourly_visitor_estimates(
    rows: DataFrame, output_path: str, checkpoint: str, lateness: str = LATENESS, rsd: float = 0.01,
    rules: Sequence[Rule] = DEFAULT_RULES, available_now: bool = True,
) -> StreamingQuery:
    """Per hourly event-time window and source: events and an estimate of distinct visitors.

    The estimate is a HyperLogLog++ sketch in the streaming state, so memory per window stays
    bounded however many visitors arrive; windows are written once the watermark passes them.
    """
    timed = rows.where(_event_time().isNotNull()).select(
        _event_time().alias("event_time"),
        classify(F.col("referring_domain"), rules).alias(LABEL),
        "distinct_id",
    )
    counted = (
        timed.withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", "1 hour"), LABEL)
        .agg(F.count(F.lit(1)).alias("events"),
             F.approx_count_distinct("distinct_id", rsd).cast("double").alias("approx_visitors"))
        .select(F.unix_millis(F.col("window.start")).alias("hour_start"), LABEL, "events", "approx_visitors")
    )
    return _start(counted, checkpoint, available_now, path=output_path, format="parquet", outputMode="append")


def hourly_source_windows(
    rows: DataFrame, output_path: str, checkpoint: str, lateness: str = LATENESS,
    rules: Sequence[Rule] = DEFAULT_RULES, available_now: bool = True,
) -> StreamingQuery:
    """Events per source in hourly event-time windows.  A window is written once the watermark
    (newest event time minus ``lateness``) passes its end; rows arriving later than that are
    dropped by design."""
    timed = rows.where(_event_time().isNotNull()).select(
        _event_time().alias("event_time"),
        classify(F.col("referring_domain"), rules).alias(LABEL),
    )
    counted = (
        timed.withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", "1 hour"), LABEL)
        .agg(F.count(F.lit(1)).alias("events"))
        .select(F.unix_millis(F.col("window.start")).alias("hour_start"), LABEL, "events")
    )
    return _start(counted, checkpoint, available_now, path=output_path, format="parquet", outputMode="append")
