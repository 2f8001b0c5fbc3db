"""Journeys as a Markov chain: how often one label follows another, and what each label is worth.

A heavy visitor's events are cut into (visitor, time bucket) groups.  Each group
counts its own steps and keeps its first and last label; only these summaries are
ordered per visitor, to add the steps between groups and to leave out what comes
after the goal.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, GOAL, NONE = "start", "goal", "none"
BUCKET_MS = 60 * 60 * 1000


def step_counts(events: DataFrame, key: str, order: Sequence[str], label: str, is_goal: Column,
                labels: Sequence[str], bucket_ms: int = BUCKET_MS) -> DataFrame:
    """How often each step of all journeys occurs: ``source``, ``target`` and ``steps``.

    A journey is a key's labels in ``order`` (a time in milliseconds, then ties), up
    to and including the first event for which ``is_goal`` holds.  It begins at
    ``start`` and ends at ``goal``, or at ``none`` without such an event.  ``labels``
    lists all labels that occur.
    """
    time = order[0]
    number = F.create_map(*[x for i, name in enumerate(labels) for x in (F.lit(name), F.lit(i))])[F.col(label)]
    rows = events.select(F.col(key).alias("k"), F.floor(F.col(time) / F.lit(bucket_ms)).alias("b"), *order,
                         number.alias("label"), F.coalesce(is_goal, F.lit(False)).alias("goal"))
    window = Window.partitionBy("k", "b").orderBy(*order)
    goals_before = F.coalesce(
        F.sum(F.col("goal").cast("int")).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rows = rows.withColumn("before", F.lag("label").over(window)).withColumn("goals_before", goals_before)
    rows = rows.withColumn("place", F.row_number().over(window)).where("goals_before = 0")
    size = len(labels)
    pair = F.col("before") * size + F.col("label")
    groups = rows.groupBy("k", "b").agg(
        F.min(F.when(F.col("place") == 1, F.col("label"))).alias("first"),
        # The last row that counts is the one with the greatest place.
        F.max(F.col("place") * size + F.col("label")).alias("last"),
        F.max("goal").alias("goal"), *[F.count_if(pair == i).alias(f"pair_{i}") for i in range(size * size)])
    groups = groups.withColumn("last", F.col("last") % size)
    by_time = Window.partitionBy("k").orderBy("b")
    done = F.max("goal").over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    groups = groups.withColumn("done", F.coalesce(done, F.lit(False))).withColumn(
        "previous", F.lag("last").over(by_time)).withColumn("following", F.lead("b").over(by_time)).where("NOT done")
    ends = F.when(F.col("goal"), F.lit(GOAL)).when(F.col("following").isNull(), F.lit(NONE))

    def name(number: str) -> Column:
        return F.get(F.array(*[F.lit(x) for x in labels]), F.col(number).cast("int"))

    def step(source: Column, target: Column, count: Column) -> Column:
        return F.struct(source.alias("source"), target.alias("target"), count.cast("bigint").alias("steps"))

    one = F.lit(1)
    steps = [step(F.coalesce(name("previous"), F.lit(START)), name("first"), one), step(name("last"), ends, one)]
    steps += [step(F.lit(a), F.lit(b), F.col(f"pair_{i * size + j}"))
              for i, a in enumerate(labels) for j, b in enumerate(labels)]
    counted = groups.select(F.inline(F.array(*steps))).where("steps > 0 AND target IS NOT NULL")
    return counted.groupBy("source", "target").agg(F.sum("steps").alias("steps"))


def chance_of_goal(steps: dict[tuple[str, str], int], removed: str | None = None) -> float:
    """The chance of reaching the goal from the start; every step into ``removed`` leads nowhere."""
    inner = sorted({a for a, _ in steps})
    place = {name: i for i, name in enumerate(inner)}
    leaving = np.zeros(len(inner))
    for (a, _), count in steps.items():
        leaving[place[a]] += count
    moves, goals = np.zeros((len(inner), len(inner))), np.zeros(len(inner))
    for (a, b), count in steps.items():
        if b == removed:
            continue
        if b == GOAL:
            goals[place[a]] += count / leaving[place[a]]
        elif b != NONE:
            moves[place[a], place[b]] += count / leaving[place[a]]
    if START not in place:
        return 0.0
    return float(np.linalg.solve(np.eye(len(inner)) - moves, goals)[place[START]])


def removal_credit(steps: dict[tuple[str, str], int]) -> dict[str, tuple[float | None, float]]:
    """For each label, the share of goals lost without it, and its part of all goals reached.

    Without any goal the share is None and the part 0.
    """
    labels = sorted({b for _, b in steps} - {GOAL, NONE})
    whole = chance_of_goal(steps)
    if not whole:
        return {label: (None, 0.0) for label in labels}
    lost = {label: 1 - chance_of_goal(steps, label) / whole for label in labels}
    goals = sum(count for (_, target), count in steps.items() if target == GOAL)
    total = sum(lost.values())
    return {label: (effect, goals * effect / total) for label, effect in lost.items()}
