"""Turn a folder of documents into packed training sequences.

Each stage takes the documents that the one before left, and its decisions take
effect: rejected documents are gone and removed text is cut out.  All stages but
the last return the columns of the documents table.  Results are written between
stages, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.llm.decontamination import without_leaks
from visitlens.llm.line_dedup import without_repeated_lines
from visitlens.llm.line_rules import with_clean_lines
from visitlens.llm.near_duplicates import one_of_each_group
from visitlens.llm.packing import packed
from visitlens.llm.token_counts import default_tokenizer
from visitlens.plans.workspace import new_workspace


def _measured(docs: DataFrame) -> DataFrame:
    """``docs`` with the length of the texts as they are now."""
    return docs.withColumn("n_chars", F.length("text").cast("bigint"))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out lines that are not prose; drop documents that lose too much with them."""
    return _measured(with_clean_lines(docs))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out later copies of repeated lines; a document of nothing else goes."""
    left = without_repeated_lines(docs).where("lines_removed = 0 OR lines_removed < lines")
    return _measured(left.select(*docs.columns))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return one_of_each_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold items of the folder's benchmark."""
    return without_leaks(docs, spark.read.parquet(os.path.join(sf_dir, "benchmark.parquet")))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents left into training sequences."""
    return packed(docs, default_tokenizer())


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the packed sequences."""
    workspace = new_workspace(spark, "corpus")
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(workspace.path(name))
        docs = spark.read.parquet(workspace.path(name))
    return docs
