"""Ordered steps: when each key first goes on from one step to the next.

Every step is one join of the keys that reached the step before with that step's
events, followed by the minimum of the later times.  Both are grouped by key, so
each event is shuffled once, in the step it belongs to.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def step_times(first: DataFrame, events: DataFrame, key: str, time: str, steps: Sequence[Column],
               start: str) -> DataFrame:
    """``first`` with the columns ``step_2``, ``step_3``, ...: when each further step was reached.

    ``first`` has one row for each key, with the time ``start`` of its first step.  A
    step is reached at the key's earliest event that fulfils its condition and is
    strictly later than the step before; it is NULL when there is none.
    """
    reached, before = first, start
    for number, condition in enumerate(steps, 2):
        # Events at one time count once, which leaves little of a key that sends very many.
        later = events.where(condition).select(F.col(key).alias("k"), F.col(time).alias("t")).distinct()
        name = f"step_{number}"
        pairs = reached.join(later, (F.col(key) == F.col("k")) & (F.col("t") > F.col(before)), "left")
        reached = pairs.groupBy(*reached.columns).agg(F.min("t").alias(name))
        before = name
    return reached
