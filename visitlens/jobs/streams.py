"""Streaming queries run over the stored tables read as streams, each to completion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from visitlens.jobs.attribution import DEDUP_LATEST_PER_VISITOR_SQL
from visitlens.jobs.common import CURATED_DAYS_SQL, RECORDS, STANDARDISED
from visitlens.plans.workspace import new_workspace
from visitlens.schemas import STANDARDISED_COLUMNS
from visitlens.streaming.queries import (
    LatestPerVisitorMerge,
    hourly_source_windows,
    hourly_visitor_estimates,
    latest_per_visitor_stream,
    unique_records,
)
from visitlens.streaming.sources import parquet_table_stream


def stream_latest_per_visitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest event row per run date and visitor, maintained as the standardised rows stream in."""
    ws = new_workspace(spark, "stream_latest")
    merge = LatestPerVisitorMerge(ws.table("latest"), ws.path("latest"))
    latest_per_visitor_stream(parquet_table_stream(spark, data_dir, STANDARDISED), merge, ws.path("checkpoint"))
    return spark.read.table(merge.table).select(*STANDARDISED_COLUMNS)


# After all rows the stream holds the same rows as the batch dedup over the whole table.
STREAM_LATEST_PER_VISITOR_SQL = DEDUP_LATEST_PER_VISITOR_SQL


def stream_source_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-day visitor counts by source, kept current as standardised rows stream in."""
    ws = new_workspace(spark, "stream_counts")
    merge = LatestPerVisitorMerge(
        ws.table("latest"), ws.path("latest"), counts_table=ws.table("counts"), counts_location=ws.path("counts")
    )
    latest_per_visitor_stream(parquet_table_stream(spark, data_dir, STANDARDISED), merge, ws.path("checkpoint"))
    return spark.read.table(merge.counts_table).select("_run_date", "domain_of_interest", "unique_events")


STREAM_SOURCE_COUNTS_SQL = f"SELECT _run_date, domain_of_interest, unique_events FROM ({CURATED_DAYS_SQL})"


def stream_dedup_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered records with redelivered copies dropped, as the delivery stream arrives."""
    ws = new_workspace(spark, "stream_dedup")
    unique_records(parquet_table_stream(spark, data_dir, RECORDS), ws.path("unique"), ws.path("checkpoint"))
    return spark.read.parquet(ws.path("unique"))


STREAM_DEDUP_REDELIVERIES_SQL = "SELECT DISTINCT _airbyte_ab_id, load_day, file_name FROM web_event_records"


def stream_event_time_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finalised hourly event-time windows of events per source."""
    ws = new_workspace(spark, "stream_windows")
    hourly_source_windows(parquet_table_stream(spark, data_dir, STANDARDISED), ws.path("windows"),
                          ws.path("checkpoint"))
    return spark.read.parquet(ws.path("windows"))



def stream_hourly_visitors_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finalised hourly event-time windows per source with events and estimated distinct visitors."""
    ws = new_workspace(spark, "stream_visitor_estimates")
    hourly_visitor_estimates(parquet_table_stream(spark, data_dir, STANDARDISED), ws.path("windows"),
                             ws.path("checkpoint"))
    return spark.read.parquet(ws.path("windows"))
