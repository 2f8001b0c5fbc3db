"""Counting and ranking of categories."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_by(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """Rows per key as a bigint column ``name``; partial aggregation runs before the shuffle."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def dense_rank_by(df: DataFrame, metric: str, within: Sequence[str] = (), name: str = "rank") -> DataFrame:
    """Dense rank of ``metric`` descending (1 is largest, ties share, no gaps) within ``within``.

    Without ``within`` the window has a single partition; use it only on
    aggregated input, where it holds a handful of rows.
    """
    window = Window.partitionBy(*within).orderBy(F.col(metric).desc())
    return df.withColumn(name, F.dense_rank().over(window))


def top_k(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, name: str = "position") -> DataFrame:
    """The first ``k`` rows of each group under ``order``, numbered 1..k in ``name``.

    A filter on ``row_number`` lets Spark keep only k rows per group in each
    map task before the shuffle.
    """
    window = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(window)).where(F.col(name) <= k)


def sort_by_rank(df: DataFrame, rank: str = "rank") -> DataFrame:
    """Rank descending, so the smallest category comes first."""
    return df.orderBy(F.col(rank).desc())
