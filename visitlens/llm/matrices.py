"""Sums of matrices that the tasks of a Spark job compute, each task one of a fixed size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Strips that a matrix is cut into, and the first gatherers of each.
STRIPS, GATHERERS = 8, 16


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for strip, values in zip(batch.column(0).to_pylist(), batch.column(1)):
            values = np.frombuffer(values.as_buffer(), np.float64)
            totals[strip] = totals[strip] + values if strip in totals else values.copy()
    yield _strips(totals)


def _strips(parts: dict[int, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(list(parts), pa.int32()), pa.array([x.tobytes() for x in parts.values()], pa.binary())],
        names=["strip", "part"])


def matrix_sum(rows: DataFrame, shape: tuple[int, int],
               add: Callable[[np.ndarray, pa.RecordBatch], None]) -> np.ndarray:
    """The sum over all tasks of a matrix that ``add`` builds up batch by batch.

    Matrices travel in strips and meet in two steps, summed as they arrive, so
    neither a task nor the driver holds more than a few of them.
    """
    n_rows, n_columns = shape

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        used = False
        for batch in batches:
            used = used or batch.num_rows > 0
            add(total, batch)
        if used:
            yield _strips(dict(enumerate(np.array_split(total, STRIPS))))

    kind = "strip int, part binary"
    parts = rows.mapInArrow(build, kind).withColumn("gatherer", F.pmod(F.spark_partition_id(), F.lit(GATHERERS)))
    parts = parts.repartition("strip", "gatherer").select("strip", "part").mapInArrow(_added, kind)
    parts = parts.repartition("strip").mapInArrow(_added, kind)
    found = {r.strip: np.frombuffer(r.part, np.float64).reshape(-1, n_columns) for r in parts.collect()}
    empty = np.array_split(np.zeros(shape), STRIPS)
    return np.concatenate([found.get(i, empty[i]) for i in range(STRIPS)])
