"""Streaming readers for landing folders and stored tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.sources.folders import is_folder
from visitlens.sources.landing import FILE_NAME, LINE, LOAD_DAY

_ANY_AGE = "36500d"


def landing_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New landing files as lines (load_day, file_name, line), each file read once.

    Files are taken in modification-time order; names starting with ``_`` or
    ``.`` are never listed.  A file counts as new however old its modification
    time is, since copies keep the time of the original.
    """
    reader = spark.readStream.format("text").option("maxFileAge", _ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.load(os.path.join(root, "*", "*", "*"))
    file_path = F.col("_metadata.file_path")
    return lines.select(
        F.regexp_extract(file_path, r"([0-9]{4}/[0-9]{2}/[0-9]{2})/[^/]+$", 1).alias(LOAD_DAY),
        F.col("_metadata.file_name").alias(FILE_NAME),
        F.col("value").alias(LINE),
        F.col("_metadata.file_modification_time").alias("landed_at"),
    )


def parquet_table_stream(
    spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream table ``name`` stored as ``<folder>/<name>.parquet``, a folder of part files or one file."""
    path = os.path.join(folder, f"{name}.parquet")
    reader = spark.readStream.schema(spark.read.parquet(path).schema).option("maxFileAge", _ANY_AGE)
    if is_folder(spark, path):
        folder = path
    else:
        # A stream reads folders, so a single file is picked out of its own.
        reader = reader.option("pathGlobFilter", f"{name}.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)
