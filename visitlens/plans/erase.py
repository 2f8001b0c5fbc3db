"""Erase visitors from the stored history and correct the rankings of the days they visited.

What to erase and which days it touches is settled and written down before the
first row goes.  An erasure that was stopped is started again with the same
``plan_path`` and works from those lists, although rows that led to them may be
gone by then.  Days without a row to erase are never rewritten.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.functions.referrer import DEFAULT_RULES
from visitlens.plans.curate import curate_days
from visitlens.schemas import RUN_DATE
from visitlens.sinks.tables import partition_columns, remove_days, write_partitions, write_partitions_staged
from visitlens.sources.folders import finished_writes


@dataclass(frozen=True)
class Erasure:
    """The days that lost rows, and those of them that have none left."""

    days: list[int]
    emptied: list[int]


def identifiers_of(rows: DataFrame, requests: DataFrame) -> DataFrame:
    """Every id to erase: the requested visitors and the devices on their rows.

    Columns: ``id`` and ``is_device``.  Links go no further than that.
    """
    visitors = requests.select(F.col("distinct_id").alias("id")).where("id IS NOT NULL").distinct()
    devices = rows.join(visitors, F.col("distinct_id") == F.col("id"), "left_semi").select(F.col("device_id").alias("id"))
    return visitors.withColumn("is_device", F.lit(False)).unionByName(
        devices.where("id IS NOT NULL").distinct().withColumn("is_device", F.lit(True)))


def _marked(rows: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows to keep and those to erase.  NULL ids match nothing."""
    visitors = ids.select(F.col("id").alias("visitor")).distinct()
    devices = ids.where("is_device").select(F.col("id").alias("gone_device")).distinct()
    by_visitor, by_device = F.col("distinct_id") == F.col("visitor"), F.col("device_id") == F.col("gone_device")
    kept = rows.join(visitors, by_visitor, "left_anti")
    erased = rows.join(visitors, by_visitor, "left_semi").unionByName(kept.join(devices, by_device, "left_semi"))
    return kept.join(devices, by_device, "left_anti"), erased


def erase_visitors(spark: SparkSession, requests: DataFrame, standardised_table: str, curated_table: str,
                   plan_path: str, rules=DEFAULT_RULES) -> Erasure:
    """Erase the visitors of ``requests`` (``distinct_id``) with their devices, and rank the touched days anew.

    Both tables must be partitioned by run date alone.  ``plan_path`` is a folder for
    this erasure, new or left by a stopped run of it.  A day left without rows
    disappears from both tables.
    """
    for table in (standardised_table, curated_table):
        if partition_columns(spark, table) != [RUN_DATE]:
            raise ValueError(f"{table} must be partitioned by {RUN_DATE} alone")
    plan_path = plan_path.rstrip("/")
    rows = spark.read.table(standardised_table)
    if not finished_writes(spark, f"{plan_path}/ids"):
        identifiers_of(rows, requests).write.mode("overwrite").parquet(f"{plan_path}/ids")
    ids = spark.read.parquet(f"{plan_path}/ids")
    if not finished_writes(spark, f"{plan_path}/days"):
        _marked(rows, ids)[1].select(RUN_DATE).distinct().coalesce(1).write.mode("overwrite").parquet(
            f"{plan_path}/days")
    days = sorted(r[RUN_DATE] for r in spark.read.parquet(f"{plan_path}/days").collect())
    if not days:
        return Erasure([], [])

    def stored() -> DataFrame:
        return spark.read.table(standardised_table).where(F.col(RUN_DATE).isin(*days))

    write_partitions_staged(_marked(stored(), ids)[0], standardised_table, f"{plan_path}/staging")
    # A day of which nothing stays is not in the frame just written, so its old rows are still there.
    left = _marked(stored(), ids)[0].select(RUN_DATE).distinct().collect()
    emptied = sorted(set(days) - {r[RUN_DATE] for r in left})
    for table in (standardised_table, curated_table):
        remove_days(spark, table, emptied)
    write_partitions(curate_days(stored(), rules), curated_table)
    return Erasure(days, emptied)
