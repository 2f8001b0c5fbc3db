"""Blocks: groups of documents small enough for one task, and questions they ask of each other.

Operators that compare all documents put them into blocks by a hash.  A block
never sends its texts anywhere.  It sends the sorted, distinct 64-bit names of
what it holds, split by their leading bits into buckets; each bucket gathers
one sorted list from every block and answers each list with one small number a
name, in the same order.  A name that millions of documents share is therefore
sent once a block, so no key can overload a task.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Text held by one block.  A worker needs some twenty times this while it works on a block.
BLOCK_BYTES = 6 << 20
#: Bytes of names that one bucket gathers.
BUCKET_BYTES = 16 << 20

BLOCK, BUCKET = "__block", "__bucket"


def text_bytes(docs: DataFrame, text_col: str = "text") -> int:
    """UTF-8 bytes of all texts."""
    return docs.agg(F.sum(F.octet_length(F.col(text_col).cast("string")))).first()[0] or 0


def in_blocks(docs: DataFrame, n_bytes: int, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with the column ``__block``, which deals rows evenly and alike on every run."""
    count = max(1, math.ceil(n_bytes / block_bytes))
    return docs.withColumn(BLOCK, F.pmod(F.xxhash64(*docs.columns), F.lit(count)))


def bucket_bits(n_names: int, width: int = 8) -> int:
    """Leading bits that split ``n_names`` names of ``width`` bytes into buckets of bounded size."""
    return max(3, math.ceil(math.log2(max(1, n_names * width / BUCKET_BYTES))))


def cuts(names: np.ndarray, bits: int) -> np.ndarray:
    """Where each bucket begins in sorted names; one more entry for the end."""
    edges = np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits)
    return np.concatenate([[0], np.searchsorted(names, edges), [len(names)]])


def lists_of(block: int, names: np.ndarray, bits: int, *more: np.ndarray) -> pa.Table:
    """The sorted names of a block, and arrays beside them, as one row for each bucket."""
    at = cuts(names, bits)
    full = np.flatnonzero(np.diff(at))
    columns = [pa.array(np.full(len(full), block, np.int64)), pa.array(full.astype(np.int32))]
    for values in (names, *more):
        columns.append(pa.array([values[at[i]:at[i + 1]].tobytes() for i in full], pa.binary()))
    return pa.table(columns, names=[BLOCK, BUCKET, "names", *(f"more{i}" for i in range(len(more)))])


def joined(column: pa.ChunkedArray, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The lists of a binary column one after another, and the length of each."""
    lists = [np.frombuffer(x.as_buffer(), dtype=kind) for x in column]
    lengths = np.array([len(x) for x in lists], dtype=np.int64)
    return (np.concatenate(lists) if lists else np.zeros(0, kind)), lengths


def answered(lists: DataFrame, answer: Callable[[pa.Table], np.ndarray]) -> DataFrame:
    """Answer every name in its bucket.

    ``answer`` gets the rows of one bucket and returns a small unsigned number
    for each name, in order.  The result has one row a block and bucket, with
    ``answers`` beside the names it was asked for; blocks whose answers are all
    zero get none.
    """

    def reply(table: pa.Table) -> pa.Table:
        values = answer(table).astype(np.uint8)
        ends = np.cumsum([len(x.as_buffer()) // 8 for x in table["names"]])
        parts = np.split(values, ends[:-1])
        keep = [i for i, x in enumerate(parts) if x.any()]
        return pa.table([table[BLOCK].take(pa.array(keep, pa.int64())), table[BUCKET].take(pa.array(keep, pa.int64())),
                         pa.array([parts[i].tobytes() for i in keep], pa.binary())], names=[BLOCK, BUCKET, "answers"])

    return lists.groupBy(BUCKET).applyInArrow(reply, f"{BLOCK} bigint, {BUCKET} int, answers binary")


def answers_for(names: np.ndarray, bits: int, replies: pa.Table) -> np.ndarray:
    """Bring the answers of a block back to the order of its sorted names."""
    at = cuts(names, bits)
    out = np.zeros(len(names), dtype=np.uint8)
    for bucket, answers in zip(replies[BUCKET].to_pylist(), replies["answers"]):
        out[at[bucket]:at[bucket + 1]] = np.frombuffer(answers.as_buffer(), dtype=np.uint8)
    return out

