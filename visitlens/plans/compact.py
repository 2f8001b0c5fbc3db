"""Merge the many small files that frequent loads leave in stored days into few large ones.

Rows are copied aside before any partition is replaced, so a compaction that was
stopped at any point is run again with the same ``plan_path`` and finishes from
the copy.  Compacted days are ordinary partitions: later loads append to them or
replace them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.schemas import RUN_DATE
from visitlens.sinks.tables import partition_columns, remove_own_folder, write_partitions
from visitlens.sources.folders import finished_writes

#: Size that files should have; a day with less ends as one file.
FILE_BYTES = 128 << 20
#: Neighbouring rows of a file that stay together when a day is dealt to several files.
_RUN_OF_ROWS = 10_000
_PART = "__part"


def day_files(spark: SparkSession, table: str) -> DataFrame:
    """Per run date of a stored table: ``rows``, and the number (``files``) and ``bytes`` of the files that hold them."""
    rows = spark.read.table(table).select(RUN_DATE, F.col("_metadata.file_path").alias("path"),
                                          F.col("_metadata.file_size").alias("size"))
    files = rows.groupBy(RUN_DATE, "path", "size").count()
    return files.groupBy(RUN_DATE).agg(F.sum("count").alias("rows"), F.count("path").alias("files"),
                                       F.sum("size").alias("bytes"))


def _set_aside(spark: SparkSession, table: str, path: str, file_bytes: int) -> bool:
    """Copy the rows of days with too many files to ``path``, each with the part of its day it goes to."""
    parts = F.ceil(F.col("bytes") / file_bytes).alias("parts")
    found = day_files(spark, table).select(RUN_DATE, "files", parts).where("files > parts").collect()
    if not found:
        return False
    rows = spark.read.table(table)
    place = F.xxhash64("_metadata.file_path", F.floor(F.col("_metadata.row_index") / _RUN_OF_ROWS))
    rows = rows.where(F.col(RUN_DATE).isin([r[RUN_DATE] for r in found])).withColumn(_PART, place)
    days = spark.createDataFrame([(r[RUN_DATE], r["parts"]) for r in found], f"{RUN_DATE} int, parts bigint")
    rows.join(days, RUN_DATE).withColumn(_PART, F.pmod(_PART, "parts")).drop("parts").write.parquet(path)
    return True


def compact_days(spark: SparkSession, table: str, plan_path: str, file_bytes: int = FILE_BYTES) -> list[int]:
    """Rewrite the days of ``table`` that have more files than their size asks for; return them.

    The table must be stored as Parquet and partitioned by run date alone.  ``plan_path``
    is a folder for this compaction, new or left by a stopped run of it; finish a
    stopped one before loading its days again.  No row changes, repeated ones included.
    """
    if partition_columns(spark, table) != [RUN_DATE]:
        raise ValueError(f"{table} must be partitioned by {RUN_DATE} alone")
    plan_path = plan_path.rstrip("/")
    if finished_writes(spark, f"{plan_path}/done/*"):
        return []
    copies = finished_writes(spark, f"{plan_path}/rows/*")
    own = None
    if not copies:
        own = f"{plan_path}/rows/{uuid.uuid4().hex}"
        if not _set_aside(spark, table, own, file_bytes):
            return []
    copy = spark.read.parquet(own or copies[0])
    write_partitions(copy.repartition(RUN_DATE, _PART).drop(_PART), table)
    days = copy.select(RUN_DATE).distinct()
    compacted = sorted(r[RUN_DATE] for r in days.collect())
    days.coalesce(1).write.parquet(f"{plan_path}/done/{uuid.uuid4().hex}")
    if own:
        remove_own_folder(spark, own)
    return compacted
