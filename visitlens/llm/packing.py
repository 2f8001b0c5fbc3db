"""Pack tokenised documents into training sequences of a fixed length.

Documents are dealt at random into groups that one task can hold.  In each
group, every document gives full sequences as far as it reaches, and its rest is
placed by first-fit decreasing: the largest rest first, into the first sequence
with room.  A tournament tree over the room left in the sequences finds that one
in logarithmic time.  The emptiest sequences are then cut up to fill what room of
some size the others have left.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.llm.blocks import BLOCK, in_blocks, text_bytes
from visitlens.llm.token_counts import default_tokenizer, encoder
from visitlens.llm.words import pieces, texts_of
from visitlens.sources.tables import read_parquet_table

SEQUENCE_TOKENS = 2048
#: Closes every document.
END_OF_DOCUMENT = 1
#: Less room than this at the end of a sequence is padded, so that no scraps of text arise.
LEAST_CUT = 16
#: Text dealt to one group.
GROUP_BYTES = 8 << 20


class Tournament:
    """Room left in a row of sequences; each inner node knows the most room below it."""

    def __init__(self, count: int, room: int):
        self.leaves = 1 << max(0, (count - 1).bit_length())
        self.most = [room] * (2 * self.leaves)

    def place(self, size: int) -> tuple[int, int]:
        """Put ``size`` tokens into the first sequence with room: its index, and the room it had."""
        most, at = self.most, 1
        while at < self.leaves:
            at *= 2
            if most[at] < size:
                at += 1
        before = most[at]
        sequence = at - self.leaves
        most[at] = before - size
        while at > 1:
            at //= 2
            most[at] = max(most[2 * at], most[2 * at + 1])
        return sequence, before


def first_fit_decreasing(sizes: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset in it for each size; equal sizes are placed in the given order."""
    sequences, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    tree = Tournament(max(1, len(sizes)), room)
    for i in np.argsort(-sizes, kind="stable").tolist():
        sequences[i], before = tree.place(int(sizes[i]))
        offsets[i] = room - before
    return sequences, offsets


def filled_up(length: np.ndarray, sequence: np.ndarray, offset: np.ndarray, room: int,
              least: int = LEAST_CUT) -> tuple[np.ndarray, ...]:
    """Cut pieces of the emptiest sequences to fill the room in the fullest.

    Returns the piece each new piece was cut from, how far into it, its length,
    its sequence and its offset there.
    """
    used = np.bincount(sequence, weights=length).astype(np.int64).tolist() if len(length) else []
    inside: list[list[tuple[int, int, int]]] = [[] for _ in used]
    for i in np.argsort(offset, kind="stable").tolist():
        inside[sequence[i]].append((i, 0, int(length[i])))
    order = sorted((k for k, n in enumerate(used) if n), key=lambda k: used[k])
    low, high = 0, len(order) - 1
    while low < high:
        giver, taker = order[low], order[high]
        if not inside[giver]:
            low += 1
        elif room - used[taker] < least:
            high -= 1
        else:
            piece, start, size = inside[giver].pop()
            take = min(size, room - used[taker])
            if take < size:
                inside[giver].append((piece, start, size - take))
            inside[taker].append((piece, start + size - take, take))
            used[giver] -= take
            used[taker] += take
    out = []
    for k, parts in enumerate(inside):
        at = 0
        for piece, start, size in parts:
            out.append((piece, start, size, k, at))
            at += size
    return tuple(np.array(x, dtype=np.int64) for x in zip(*out)) if out else (np.zeros(0, np.int64),) * 5


def packed(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
           room: int = SEQUENCE_TOKENS, end_token: int = END_OF_DOCUMENT, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """Pack all documents into sequences of at most ``room`` tokens.

    Returns one row for each piece of a document: ``doc_id``, ``start`` (tokens
    of the document before it), ``length``, ``ids`` (little-endian unsigned
    32-bit token ids), ``doc_tokens`` (with the end token), ``sequence_id`` and
    ``offset`` in the sequence.  A NULL or empty text is the end token alone.
    Repeated rows are packed each for itself; other columns are ignored.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    schema = (f"doc_id {kind}, start bigint, length bigint, ids binary, doc_tokens bigint, "
              "sequence_id bigint, offset bigint")
    chosen = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    dealt = in_blocks(chosen, text_bytes(chosen), group_bytes).withColumn("draw", F.xxhash64("text", "doc_id"))

    def pack(group: pa.Table) -> pa.Table:
        group = group.sort_by([("draw", "ascending")])  # the same order, whichever way the rows arrived
        tokens, sizes = [], []
        for _, _, part in pieces(texts_of(group["text"])):
            found = encoder(tokenizer_path).encode(part)
            tokens.append(np.insert(found.ids, found.bounds[1:], end_token).astype("<u4"))
            sizes.append(np.diff(found.bounds) + 1)
        ids, sizes = np.concatenate(tokens), np.concatenate(sizes)
        full = sizes // room
        count = full + (sizes % room > 0)
        doc = np.repeat(np.arange(len(sizes)), count)
        start = room * (np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count))
        length = np.minimum(room, sizes[doc] - start)
        rest, whole = np.flatnonzero(length < room), np.flatnonzero(length == room)
        piece, into, size, sequence, offset = filled_up(length[rest], *first_fit_decreasing(length[rest], room), room)
        doc = np.concatenate([doc[whole], doc[rest][piece]])
        start = np.concatenate([start[whole], start[rest][piece] + into])
        length = np.concatenate([length[whole], size])
        sequence = np.concatenate([len(rest) + np.arange(len(whole)), sequence])
        offset = np.concatenate([np.zeros(len(whole), np.int64), offset])
        first = (np.cumsum(sizes) - sizes)[doc] + start
        raw = ids.tobytes()
        parts = [raw[4 * a:4 * (a + n)] for a, n in zip(first.tolist(), length.tolist())]
        return pa.table({
            "doc_id": group["doc_id"].take(pa.array(doc)), "start": start, "length": length,
            "ids": pa.array(parts, pa.binary()), "doc_tokens": sizes[doc],
            "sequence_id": (group[BLOCK][0].as_py() << 32) + sequence, "offset": offset,
        })

    return dealt.groupBy(BLOCK).applyInArrow(pack, schema)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's pieces in training sequences, with a checksum of their token ids."""
    pieces_of = packed(read_parquet_table(spark, sf_dir, "documents"), default_tokenizer())
    return pieces_of.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                            "sequence_id", "offset")
