"""Writing a frame into a table partitioned by run date.

The first write creates the table partitioned by ``_run_date`` (and any
extra partition columns below it).  Each write then replaces only the
partitions present in the frame, so rerunning a day is idempotent and
never touches other days.  The table is created with dynamic partition
overwrite as a table option, which later inserts honour whatever the session
says.  For a table created elsewhere without it, the session setting is
switched to dynamic for the duration of the insert and then restored.

Columns are matched by name, not position: a frame with missing or extra
columns is rejected instead of being written into the wrong columns.

Spark stages each write and moves whole partition directories into place
when the job commits.  A write that is stopped before that leaves the old
partitions in place; one stopped while they are moved may leave a partition
missing.  Running the write again completes it in both cases.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from visitlens.schemas import RUN_DATE
from visitlens.sources.folders import holds_data

_OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"


class SchemaMismatchError(ValueError):
    """The frame's columns do not match the table's."""


def table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created (a staging area), through Hadoop's file system API."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)


def write_partitions_staged(df: DataFrame, table: str, staging: str, **kwargs) -> int:
    """``write_partitions`` for a frame that reads the partitions it replaces.

    The frame is first written to a new folder below ``staging``, the
    partitions are replaced from there, and that folder, made by this call, is
    removed.  When replacing them fails, the folder stays: it may hold the only
    copy of rows whose partitions were just being moved.
    """
    spark = df.sparkSession
    staging = f"{staging.rstrip('/')}/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(staging)
    written = write_partitions(spark.read.parquet(staging), table, **kwargs)
    remove_own_folder(spark, staging)
    return written


def _aligned(df: DataFrame, spark: SparkSession, table: str) -> DataFrame:
    """The frame's columns in the table's order, matched by name."""
    target = spark.read.table(table).columns
    missing = [c for c in target if c not in df.columns]
    extra = [c for c in df.columns if c not in target]
    if missing or extra:
        raise SchemaMismatchError(f"cannot write into {table}: missing columns {missing}, extra columns {extra}")
    return df.select(*target)


def _create(df: DataFrame, table: str, location: str | None, partition_by: Sequence[str], fmt: str) -> None:
    """Create ``table`` without rows, so that a first load that is killed can simply run again.

    Files that such a load left at ``location`` do not matter; data of another
    table there is refused.
    """
    spark = df.sparkSession
    if location is not None and holds_data(spark, location):
        raise ValueError(f"cannot create {table}: {location} already holds data")
    columns = ", ".join(f"`{x.name}` {x.dataType.simpleString()}" for x in df.schema)
    parts = ", ".join(f"`{name}`" for name in partition_by)
    where = "" if location is None else "LOCATION '{}'".format(location.replace("'", "\\'"))
    spark.sql(f"CREATE TABLE {table} ({columns}) USING {fmt} OPTIONS (partitionOverwriteMode 'dynamic') "
              f"PARTITIONED BY ({parts}) {where}")


def write_partitions(
    df: DataFrame,
    table: str,
    location: str | None = None,
    partition_by: Sequence[str] = (RUN_DATE,),
    fmt: str = "parquet",
) -> int:
    """Create ``table`` or replace the partitions present in ``df``; return the rows written.

    ``location`` makes the table external, stored at that path.
    """
    spark = df.sparkSession
    observed = Observation(f"rows_written_{table}")
    if not table_exists(spark, table):
        _create(df, table, location, partition_by, fmt)
    counted = _aligned(df, spark, table).observe(observed, F.count(F.lit(1)).alias("rows"))
    if _overwrites_dynamically(spark, table):
        # The table's own option applies; the session is not touched, so writes from
        # several threads of one session cannot interfere.
        counted.write.insertInto(table, overwrite=True)
    else:
        previous = spark.conf.get(_OVERWRITE_MODE, None)
        spark.conf.set(_OVERWRITE_MODE, "dynamic")
        try:
            counted.write.insertInto(table, overwrite=True)
        finally:
            if previous is None:
                spark.conf.unset(_OVERWRITE_MODE)
            else:
                spark.conf.set(_OVERWRITE_MODE, previous)
    return int(observed.get.get("rows", 0))


def _overwrites_dynamically(spark: SparkSession, table: str) -> bool:
    """Whether the table was created with dynamic partition overwrite as a table option."""
    for row in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect():
        if row["col_name"] == "Storage Properties":
            return "partitionOverwriteMode=dynamic" in (row["data_type"] or "")
    return False


def partition_columns(spark: SparkSession, table: str) -> list[str]:
    """The columns a table is partitioned by, in order."""
    return [c.name for c in spark.catalog.listColumns(table) if c.isPartition]


def remove_days(spark: SparkSession, table: str, days: Sequence[int]) -> None:
    """Delete all rows of some run dates, and their partitions, from a table partitioned by run date alone.

    Dropping a partition of a table stored at a path of its own would leave the
    files, so the partition is first overwritten with nothing.
    """
    columns = [x for x in spark.read.table(table).schema if x.name != RUN_DATE]
    nothing = ", ".join(f"CAST(NULL AS {x.dataType.simpleString()})" for x in columns)
    stored = spark.read.table(table).where(F.col(RUN_DATE).isin(*days)).select(RUN_DATE).distinct().collect()
    for row in sorted(stored):
        partition = f"PARTITION ({RUN_DATE} = {row[RUN_DATE]})"
        spark.sql(f"INSERT OVERWRITE TABLE {table} {partition} SELECT {nothing} WHERE false")
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {partition}")


def widen_table(spark: SparkSession, table: str, columns: Sequence[tuple[str, str]]) -> list[str]:
    """Add the (name, type) columns that a table lacks; return their names.

    Stored rows are not rewritten and show NULL in them.
    """
    known = set(spark.read.table(table).columns)
    new = [(name, kind) for name, kind in columns if name not in known]
    if new:
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({', '.join(f'`{name}` {kind}' for name, kind in new)})")
    return [name for name, _ in new]
