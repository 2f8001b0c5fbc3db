"""Keep one row per key: the first by an explicit order.

Implemented as ``row_number() == 1`` over a window.  Spark plans this with a
partial ``WindowGroupLimit`` before the shuffle, so each map task sends at
most one row per key; a visitor holding a large share of all rows therefore
does not swamp a single reduce task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RN = "__row_in_key"


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each key under ``order``; NULL keys form one group."""
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RN, F.row_number().over(window)).where(F.col(_RN) == 1).drop(_RN)


def latest_event_order(extra_ties: Sequence[str] = ()) -> list[Column]:
    """Latest event first: event time, then emit time, both descending with NULL lowest,
    then the smallest referrer, NULL last, then ``extra_ties`` ascending, NULL last."""
    return [
        F.col("event_processed_timestamp").desc_nulls_last(),
        F.col("airbyte_emitted_at_timestamp").desc_nulls_last(),
        F.col("referring_domain").asc_nulls_last(),
        *[F.col(c).asc_nulls_last() for c in extra_ties],
    ]


def earliest_event_order(extra_ties: Sequence[str] = ()) -> list[Column]:
    """Earliest event first: event time, then emit time, ascending with NULL highest,
    then the smallest referrer, NULL last."""
    return [
        F.col("event_processed_timestamp").asc_nulls_last(),
        F.col("airbyte_emitted_at_timestamp").asc_nulls_last(),
        F.col("referring_domain").asc_nulls_last(),
        *[F.col(c).asc_nulls_last() for c in extra_ties],
    ]


# Columns that settle every remaining tie between two standardised rows.
WHOLE_ROW_TIES = ("current_url", "device", "device_id")


def latest_per_visitor(
    df: DataFrame,
    within: Sequence[str] = ("_run_date",),
    visitor: str = "distinct_id",
    extra_ties: Sequence[str] = (),
) -> DataFrame:
    """Each visitor's latest event within ``within`` (per run date by default)."""
    return first_per_key(df, [*within, visitor], latest_event_order(extra_ties))


def earliest_per_visitor(
    df: DataFrame,
    within: Sequence[str] = ("_run_date",),
    visitor: str = "distinct_id",
    extra_ties: Sequence[str] = (),
) -> DataFrame:
    """Each visitor's earliest event within ``within``."""
    return first_per_key(df, [*within, visitor], earliest_event_order(extra_ties))
