"""Delete later copies of repeated runs of lines, by prefix doubling over line names.

Every document is a sequence of named lines, and every line opens a suffix of
it.  Doubling names the first 1, 2, 4, ... lines of all suffixes, each step from
two names of the step before.  Suffixes with one name for their first lines form
an interval of the suffix array whose common prefix is at least that long, and
any length in between is named by two overlapping prefixes.  Such an interval is
gathered by its name instead of by its place in one total order, so a line that
begins a third of all suffixes does not bring them to one task.

Lines that occur once in the corpus end every repeated run, so only the
stretches between them are doubled and compared.

Shorter lines repeat by chance, so they count only when a good share of all
documents holds them.  Lines of a few words, like the closing braces of source
code, belong to the structure of a text and always stay, unless a longer run that
repeats holds them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visitlens.llm.blocks import (BLOCK, BUCKET, answered, answers_for, bucket_bits, in_blocks, joined, lists_of,
                                  text_bytes)
from visitlens.llm.line_rules import line_ranges
from visitlens.llm.words import mix, names_of, owners, texts_of, word_ranges
from visitlens.sources.tables import read_parquet_table

#: A run of lines counts as repeated when it has at least so many words.
LEAST_WORDS = 8
#: A line with fewer words counts as repeated when it has at least SHORT_WORDS and so large a share of all
#: documents holds it, and no fewer than MANY_DOCUMENTS.
SHORT_WORDS = 4
MANY_SHARE = 0.001
MANY_DOCUMENTS = 20

_LAST_ID = np.iinfo(np.int64).max
_LISTS = f"{BLOCK} bigint, {BUCKET} int, names binary, more0 binary"


def run_names(names: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Names of runs of any length, from the names of their first and last 2**k lines."""
    out = np.zeros(len(starts), dtype=np.uint64)
    level, width = names, 1
    while len(starts):
        here = np.flatnonzero((lengths >= width) & (lengths < 2 * width))
        tail = level[starts[here] + lengths[here] - width]
        out[here] = mix(mix(level[starts[here]] + np.uint64(3)) + tail + lengths[here].astype(np.uint64))
        if 2 * width > lengths.max():
            break
        doubled = np.zeros(len(level), dtype=np.uint64)
        doubled[:-width] = mix(mix(level[:-width]) + level[width:] + np.uint64(width))
        level, width = doubled, 2 * width
    return out


def shortest_runs(words: np.ndarray, stretch: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """The shortest run of ``least`` words that starts, and that ends, at each line of a stretch.

    Every run with so many words is covered by the ones inside it.
    """
    total = np.concatenate([[0], np.cumsum(words)])
    lines = np.arange(len(words))
    ends = np.searchsorted(total, total[:-1] + least, side="left")
    ok = ends <= len(words)
    ok[ok] = stretch[ends[ok] - 1] == stretch[ok]
    begins = np.searchsorted(total, total[1:] - least, side="right") - 1
    back = total[1:] >= least
    back[back] = stretch[begins[back]] == stretch[back]
    starts = np.concatenate([lines[ok], begins[back]])
    runs = np.unique(np.stack([starts, np.concatenate([ends[ok], lines[back] + 1])]), axis=1)
    return runs[0], runs[1] - runs[0]


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           least_words: int = LEAST_WORDS, short_words: int = SHORT_WORDS,
                           many_share: float = MANY_SHARE) -> DataFrame:
    """Delete the lines of every run that stands earlier in the corpus; first copies stay.

    A run is one or more lines in a row, blank lines aside, with at least
    ``least_words`` words, or a line of at least ``short_words`` that a share of
    ``many_share`` of all documents holds.  Earlier means in a document with a
    smaller id, or before in the same document.  Returns all columns of ``docs``
    with the text changed, and ``lines`` and ``lines_removed`` (lines with words).  A NULL text
    stays NULL and has no lines; a NULL id counts as the largest; rows that share
    an id do not delete each other's lines.  Existing columns called ``lines`` or
    ``lines_removed`` are replaced.
    """
    docs = docs.drop("lines", "lines_removed").withColumn(text_col, F.col(text_col).cast("string"))
    n_bytes, n_docs = text_bytes(docs, text_col), docs.count()
    many = max(MANY_DOCUMENTS, many_share * n_docs)
    blocks = in_blocks(docs, n_bytes)
    bits = bucket_bits(n_bytes // 64)
    counts = [T.StructField(name, T.LongType()) for name in ("lines", "lines_removed")]
    schema = T.StructType([*docs.schema.fields, *counts])

    def read(block: pa.Table) -> tuple:
        block = block.sort_by([(id_col, "ascending")])
        texts = texts_of(block[text_col])
        starts, ends, bounds = line_ranges(texts)
        begins, _, _ = word_ranges(texts)
        words = np.searchsorted(begins, ends) - np.searchsorted(begins, starts)
        filled = np.flatnonzero(words)
        docs_of = owners(bounds)[filled]
        ids = block[id_col].cast(pa.int64()).fill_null(_LAST_ID).to_numpy()
        return block, texts, bounds, filled, names_of(texts.data, starts[filled], ends[filled]), words[filled], docs_of, ids

    def distinct(names: np.ndarray) -> tuple[np.ndarray, ...]:
        return np.unique(names, return_index=True, return_inverse=True, return_counts=True)

    def ask_lines(block: pa.Table) -> pa.Table:
        _, _, _, _, lines, _, docs_of, _ = read(block)
        names, _, which, counts = distinct(lines)
        order = np.lexsort((docs_of, which))
        new = np.ones(len(order), dtype=bool)
        new[1:] = (np.diff(which[order]) != 0) | (np.diff(docs_of[order]) != 0)
        holders = np.bincount(which[order][new], minlength=len(names))
        # The lowest bit tells of a line that one document repeats.
        return lists_of(block[BLOCK][0].as_py(), names, bits, (2 * holders + (counts > holders)).astype(np.uint32))

    def times_held(lists: pa.Table) -> np.ndarray:
        """0 for a line that occurs once, 1 for a repeated one, 2 for one that many documents hold."""
        names, _ = joined(lists["names"], np.uint64)
        held, _ = joined(lists["more0"], np.uint32)
        _, which = np.unique(names, return_inverse=True)
        holders, again = (np.bincount(which, weights=x)[which] for x in (held >> 1, held & 1))
        repeated = (holders > 1) | (again > 0)
        return repeated.astype(np.uint8) + (repeated & (holders >= many))

    def runs(block: pa.Table, replies: pa.Table) -> tuple:
        block, texts, bounds, filled, names, words, docs_of, ids = read(block)
        known, _, which, _ = distinct(names)
        held = answers_for(known, bits, replies)[which]
        # Stretches of repeated lines in one document.
        at = np.flatnonzero(held)
        breaks = (np.diff(at) > 1) | (np.diff(docs_of[at]) != 0)
        stretch = np.concatenate([[0], np.cumsum(breaks)])[:len(at)]
        starts, lengths = shortest_runs(words[at], stretch, least_words)
        short = np.flatnonzero((held[at] == 2) & (words[at] < least_words) & (words[at] >= short_words))
        starts, lengths = np.concatenate([starts, short]), np.concatenate([lengths, np.ones(len(short), np.int64)])
        order = np.argsort(starts, kind="stable")
        starts, lengths = starts[order], lengths[order]
        return block, texts, bounds, filled, at, docs_of, ids, starts, lengths, run_names(names[at], starts, lengths)

    def ask_runs(block: pa.Table, replies: pa.Table) -> pa.Table:
        found = runs(block, replies)
        at, docs_of, ids, starts = found[4:8]
        names, first, _, _ = distinct(found[9])  # documents are in the order of their ids
        return lists_of(block[BLOCK][0].as_py(), names, bits, ids[docs_of[at[starts[first]]]])

    def held_earlier(lists: pa.Table) -> np.ndarray:
        names, _ = joined(lists["names"], np.uint64)
        ids, _ = joined(lists["more0"], np.int64)
        order = np.lexsort((ids, names))
        opens = np.concatenate([[True], names[order][1:] != names[order][:-1]])
        least = ids[order][np.flatnonzero(opens)[np.cumsum(opens) - 1]]
        out = np.zeros(len(names), dtype=bool)
        out[order] = ids[order] > least
        return out

    shared = answered(blocks.groupBy(BLOCK).applyInArrow(ask_lines, _LISTS), times_held)
    earlier = answered(blocks.groupBy(BLOCK).cogroup(shared.groupBy(BLOCK)).applyInArrow(ask_runs, _LISTS),
                       held_earlier)
    replies = shared.withColumn("step", F.lit(1)).unionByName(earlier.withColumn("step", F.lit(2)))

    def finish(block: pa.Table, both: pa.Table) -> pa.Table:
        step = both["step"].to_numpy()
        block, texts, bounds, filled, at, docs_of, ids, starts, lengths, named = runs(
            block, both.filter(pa.array(step == 1)))
        names, first, which, _ = distinct(named)
        row = docs_of[at[starts]] if len(starts) else np.zeros(0, np.int64)
        own = mix(named + mix(row.astype(np.uint64) + np.uint64(1)))
        _, own_first, own_which = np.unique(own, return_index=True, return_inverse=True)
        later = answers_for(names, bits, both.filter(pa.array(step == 2)))[which] > 0
        later |= ids[row] > ids[row[first]][which]
        later |= own_first[own_which] != np.arange(len(own))
        depth = np.bincount(starts[later], minlength=len(at) + 1) - np.bincount((starts + lengths)[later],
                                                                                minlength=len(at) + 1)
        gone = np.zeros(bounds[-1], dtype=bool)
        gone[filled[at[np.cumsum(depth)[:len(at)] > 0]]] = True
        removed = np.bincount(owners(bounds)[gone], minlength=len(texts))
        column = block[text_col].to_pylist()
        for i in np.flatnonzero(removed):
            own_lines = zip(column[i].split("\n"), gone[bounds[i]:bounds[i + 1]].tolist())
            column[i] = "\n".join(line for line, cut in own_lines if not cut)
        block = block.drop_columns([BLOCK])
        block = block.set_column(block.column_names.index(text_col), text_col, pa.array(column, pa.string()))
        return block.append_column("lines", pa.array(np.bincount(docs_of, minlength=len(texts)))).append_column(
            "lines_removed", pa.array(removed))

    return blocks.groupBy(BLOCK).cogroup(replies.groupBy(BLOCK)).applyInArrow(finish, schema)


def documents_without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: lines, lines removed as later copies, and the text left."""
    kept = without_repeated_lines(read_parquet_table(spark, sf_dir, "documents"))
    return kept.select("doc_id", "lines", "lines_removed", "text")
