"""Questions about folders, answered by Hadoop's file system API so that any store works."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    context = spark.sparkContext
    hadoop_path = context._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(context._jsc.hadoopConfiguration()), hadoop_path


def is_folder(spark: SparkSession, path: str) -> bool:
    store, hadoop_path = _path(spark, path)
    return store.exists(hadoop_path) and store.getFileStatus(hadoop_path).isDirectory()


def holds_data(spark: SparkSession, path: str) -> bool:
    """Whether a folder has entries other than those that unfinished writes leave."""
    store, hadoop_path = _path(spark, path)
    if not store.exists(hadoop_path):
        return False
    names = [x.getPath().getName() for x in store.listStatus(hadoop_path)]
    # Partition folders of a column like _run_date begin with an underscore too.
    return any(not name.startswith(("_", ".")) or name.startswith("_") and "=" in name for name in names)


def finished_writes(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching a glob pattern to which Spark has written a whole frame."""
    store, marks = _path(spark, f"{pattern}/_SUCCESS")
    return sorted(x.getPath().getParent().toString() for x in store.globStatus(marks) or ())


def folders_matching(spark: SparkSession, pattern: str) -> list[str]:
    """Paths of the folders that a glob pattern matches."""
    store, hadoop_path = _path(spark, pattern)
    return sorted(x.getPath().toString() for x in store.globStatus(hadoop_path) or () if x.isDirectory())
