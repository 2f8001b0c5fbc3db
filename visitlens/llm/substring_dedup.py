"""Remove passages that repeat in other documents, found by recompression.

Each document is a sequence of named words.  A round of recompression first
names every run of one symbol, then splits the symbols by a hash into left and
right ones and names every left-right pair.  Names depend on content alone, so
equal passages get equal symbols everywhere but near their ends, where the
surroundings still have a say.  For each symbol the operator keeps the range of
words that decided it.

Two steps follow, both over all documents:

1. Blocks of documents tell each other which symbol sequences they hold.  A
   passage with a sequence that no other document has cannot repeat, so all
   windows around it are settled.
2. The windows left are named word by word and compared exactly.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.llm.blocks import (BLOCK, BUCKET, answered, answers_for, bucket_bits, in_blocks, joined, lists_of,
                                  text_bytes)
from visitlens.llm.words import Texts, Words, mix, owners, texts_of, window_names, words_of
from visitlens.sources.tables import read_parquet_table

#: Words in a row that must repeat.
WINDOW_WORDS = 13
#: Rounds of naming runs and pairs, and the symbols in a row that are compared.
ROUNDS = 2
SEQUENCE = 2

_FAR = 1 << 40
_LAST_ID = np.iinfo(np.int64).max
_LISTS = f"{BLOCK} bigint, {BUCKET} int, names binary"


def _beside(values: np.ndarray, same: np.ndarray, edge: int, step: int) -> np.ndarray:
    """The value of the symbol before (-1) or after (1); ``edge`` where the document ends."""
    out = np.full(len(values), edge, dtype=np.int64)
    if step < 0:
        out[1:] = np.where(same, values[:-1], edge)
    else:
        out[:-1] = np.where(same, values[1:], edge)
    return out


def recompressed(names: np.ndarray, docs: np.ndarray, rounds: int) -> tuple[np.ndarray, ...]:
    """Symbols after some rounds: names, documents, and the range of words that decided each."""
    low = np.arange(len(names), dtype=np.int64)
    high = low + 1
    for level in range(rounds):
        # Runs of one symbol.
        same = docs[1:] == docs[:-1]
        before, after = _beside(low, same, -_FAR, -1), _beside(high, same, _FAR, 1)
        first = np.flatnonzero(np.concatenate([[True], ~(same & (names[1:] == names[:-1]))]))
        last = np.append(first[1:], len(names)) - 1
        length = (last - first + 1).astype(np.uint64)
        names, docs, low, high = names[first], docs[first], before[first], after[last]
        names = np.where(length > 1, mix(names + length * np.uint64(0xD6E8FEB86659FD93)), names)
        # Pairs of a left and a right symbol.
        same = docs[1:] == docs[:-1]
        right = (mix(names + np.uint64(level + 1)) & np.uint64(1)).astype(bool)
        pair = np.zeros(len(names), dtype=bool)
        pair[:-1] = same & ~right[:-1] & right[1:]
        second = np.concatenate([[False], pair[:-1]])
        after, before = _beside(high, same, _FAR, 1), _beside(low, same, -_FAR, -1)
        following = np.append(names[1:], np.uint64(0))
        low = np.where(right, before, low)
        high = np.where(right, high, after)
        names = np.where(pair, mix(names * np.uint64(0x9E3779B97F4A7C15) + following), names)
        names, docs, low, high = names[~second], docs[~second], low[~second], high[~second]
    return names, docs, low, high


def symbol_sequences(words: Words, width: int) -> tuple[np.ndarray, ...]:
    """Names of symbol sequences decided within ``width`` words: names, documents, word ranges."""
    if not len(words.names):
        return words.names, *(np.zeros(0, np.int64) for _ in range(3))
    names, docs, low, high = recompressed(words.names, owners(words.bounds), ROUNDS)
    rows = window_names(names, SEQUENCE, seed=5)
    low, high, docs = low[:len(rows)], high[SEQUENCE - 1:], docs[:len(rows)]
    inside = high - low <= width
    return rows[inside], docs[inside], low[inside], high[inside]


def _covered(starts: np.ndarray, ends: np.ndarray, count: int) -> np.ndarray:
    """Which of ``count`` positions lie in any of the ranges."""
    depth = np.bincount(starts, minlength=count + 1)[:count + 1] - np.bincount(ends, minlength=count + 1)[:count + 1]
    return np.cumsum(depth)[:count] > 0


def _open_windows(words: Words, shared: np.ndarray, low: np.ndarray, high: np.ndarray, width: int) -> np.ndarray:
    """Starts of the windows without a sequence that only one document has."""
    count = len(words.names) - width + 1
    if count <= 0:
        return np.zeros(0, np.int64)
    docs = owners(words.bounds)
    lone = ~shared
    settled = _covered(np.maximum(0, high[lone] - width), np.minimum(low[lone] + 1, count), count)
    return np.flatnonzero(~settled & (docs[:count] == docs[width - 1:]))


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    width: int = WINDOW_WORDS) -> DataFrame:
    """Delete each word in a window of ``width`` words that also starts in a document with a smaller id.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``text``, the words left
    with one space between them.  Windows are judged on the texts as given.  A
    NULL text has no words; a NULL id counts as the largest.  Rows that share an
    id do not remove each other's words.  Other columns are ignored.  Names have
    64 bits, so two different windows are taken for one about once in 10**19 pairs.
    """
    chosen = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    n_bytes = text_bytes(chosen)
    blocks = in_blocks(chosen, n_bytes)
    bits = bucket_bits(n_bytes // 12)

    def read(block: pa.Table) -> tuple[pa.Table, Texts, Words]:
        block = block.sort_by([("doc_id", "ascending")])  # NULLs come last
        texts = texts_of(block["text"])
        return block, texts, words_of(texts)

    def sequences(words: Words) -> tuple[np.ndarray, ...]:
        rows, owner, low, high = symbol_sequences(words, width)
        names, first, which = np.unique(rows, return_index=True, return_inverse=True)
        several = np.zeros(len(names), dtype=bool)
        several[which[owner != owner[first[which]]]] = True
        return names, several, which, low, high

    def ask_sequences(block: pa.Table) -> pa.Table:
        number = block[BLOCK][0].as_py()
        return lists_of(number, sequences(read(block)[2])[0], bits)

    def held_twice(lists: pa.Table) -> np.ndarray:
        names, _ = joined(lists["names"], np.uint64)
        _, which, counts = np.unique(names, return_inverse=True, return_counts=True)
        return counts[which] > 1

    def windows(block: pa.Table, replies: pa.Table) -> tuple[np.ndarray, ...]:
        block, texts, words = read(block)
        names, several, which, low, high = sequences(words)
        shared = (several | (answers_for(names, bits, replies) > 0))[which]
        starts = _open_windows(words, shared, low, high, width)
        names, first, which = np.unique(window_names(words.names, width)[starts], return_index=True,
                                        return_inverse=True)
        ids = block["doc_id"].fill_null(_LAST_ID).to_numpy()[owners(words.bounds)[starts]]
        return block, texts, words, starts, names, ids[first], which, ids

    def ask_windows(block: pa.Table, replies: pa.Table) -> pa.Table:
        found = windows(block, replies)
        return lists_of(block[BLOCK][0].as_py(), found[4], bits, found[5])

    def held_earlier(lists: pa.Table) -> np.ndarray:
        names, _ = joined(lists["names"], np.uint64)
        ids, _ = joined(lists["more0"], np.int64)
        order = np.lexsort((ids, names))
        opens = np.concatenate([[True], names[order][1:] != names[order][:-1]])
        least = ids[order][np.flatnonzero(opens)[np.cumsum(opens) - 1]]
        out = np.zeros(len(names), dtype=bool)
        out[order] = ids[order] > least
        return out

    def cut(block: pa.Table, shared: pa.Table, earlier: pa.Table) -> pa.Table:
        block, texts, words, starts, names, least, which, ids = windows(block, shared)
        repeats = (answers_for(names, bits, earlier)[which] > 0) | (ids > least[which])
        gone = _covered(starts[repeats], starts[repeats] + width, len(words.names))
        removed = np.add.reduceat(np.append(gone, False), np.minimum(words.bounds[:-1], len(gone)), dtype=np.int64)
        removed[np.diff(words.bounds) == 0] = 0
        left = []
        for i in range(len(texts)):
            own = texts.data[texts.offsets[i]:texts.offsets[i + 1]].tobytes().split()
            if removed[i]:
                own = compress(own, (~gone[words.bounds[i]:words.bounds[i + 1]]).tolist())
            left.append(b" ".join(own))
        return pa.table({"doc_id": block["doc_id"], "n_words": np.diff(words.bounds), "n_removed": removed,
                         "text": pa.array(left, pa.binary()).cast(pa.string())})

    shared = answered(blocks.groupBy(BLOCK).applyInArrow(ask_sequences, _LISTS), held_twice)
    lists = blocks.groupBy(BLOCK).cogroup(shared.groupBy(BLOCK)).applyInArrow(ask_windows, f"{_LISTS}, more0 binary")
    earlier = answered(lists, held_earlier)
    # One reply table for the last pass; the step tells the two kinds apart.
    replies = shared.withColumn("step", F.lit(1)).unionByName(earlier.withColumn("step", F.lit(2)))

    def finish(block: pa.Table, both: pa.Table) -> pa.Table:
        step = both["step"].to_numpy()
        return cut(block, both.filter(pa.array(step == 1)), both.filter(pa.array(step == 2)))

    return blocks.groupBy(BLOCK).cogroup(replies.groupBy(BLOCK)).applyInArrow(
        finish, "doc_id bigint, n_words bigint, n_removed bigint, text string")


def deduplicated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its words, those removed as repeats, and a digest of the text left."""
    kept = without_repeats(read_parquet_table(spark, sf_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
