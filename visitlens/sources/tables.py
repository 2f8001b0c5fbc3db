"""Reading stored tables, optionally one run date at a time."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.functions.dates import run_date_int
from visitlens.schemas import RUN_DATE


def read_parquet_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def for_run_date(df: DataFrame, run_date) -> DataFrame:
    """Keep one run date.  Comparing the bare column with an int lets Spark prune partitions."""
    return df.where(F.col(RUN_DATE) == F.lit(run_date_int(run_date)))


def read_table(spark: SparkSession, table: str, run_date=None) -> DataFrame:
    """Read a catalog table, or only partition ``run_date`` of it."""
    df = spark.read.table(table)
    return df if run_date is None else for_run_date(df, run_date)
