"""Find benchmark items in documents, copied or reworded, by latent semantic retrieval.

1. Every text gives passages of a fixed number of words.  A randomised singular
   value decomposition of their TF-IDF matrix, its one large product summed over
   all tasks, yields a latent space.  The passages of every text are rows of the
   matrix.  So are the items' own, which weigh most, so that the space tells items apart.
2. Overlapping passages of all texts are compared with all items by the cosine of
   their vectors in that space.  Both vectors are scaled to the length they have
   there, so a copy stays close to its item however many items share the space.
   Passages with hardly any weight on the items' terms are passed over.
3. The cosine is a matter of degree.  As an exact backstop, each item is also
   sought by its rarest words: a text that holds enough of the item must hold
   some of them close together.
4. For passages that come up in either search, the longest common subsequence of words tells
   how much of the item stands there in order.  Most of it is a copy.  A smaller
   part counts when the item's answer stands there too.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.llm.matrices import matrix_sum
from visitlens.llm.words import Words, pieces, texts_of, words_of
from visitlens.plans.workspace import new_workspace
from visitlens.sources.tables import read_parquet_table

#: Columns of the TF-IDF matrix, which words share by their names, and directions kept.
TERMS = 1 << 14
DIRECTIONS = 128
#: A passage is two cells of so many words; passages overlap by one cell.
CELL = 16
#: Terms in more than this share of all passages tell nothing apart in the latent space.
#: Items that so many passages hold are found by their rarest words, which have no such limit.
COMMON = 0.05
#: Least cosine of a candidate, and the least part of its weight that lies on terms of the items.
NEAR, KNOWN = 0.6, 0.15
#: Share of an item's words found in order that makes a copy, or with the answer a rewording.
COPIED, REWORDED = 0.75, 0.6
#: Share of the answer's words that must be found.
ANSWERED = 0.75
#: Items that are searched for in one pass over the documents.
ITEMS = 20_000

#: An item is sought by so many of its rarest words that a leak has this part of its least words among them.
RARE_PART = 3

_PIECE = 1 << 20
#: Rows of one group, and groups, that are summed side by side.
_RUN, _GROUPS = 32, 512
#: Leading bits of word names by which most words of a text are passed over.
_LEAD_BITS = 18


def _terms(names: np.ndarray) -> np.ndarray:
    return (names >> np.uint64(64 - TERMS.bit_length() + 1)).astype(np.int64)


def _cells(bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """First words of all cells, and the text of each; a text's last cell may be short."""
    count = -(-np.diff(bounds) // width)
    docs = np.repeat(np.arange(len(count)), count)
    return bounds[docs] + width * (np.arange(len(docs)) - (np.cumsum(count) - count)[docs]), docs


def _by_term(terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A stable order by term, and the terms in it; 16 bits are sorted in linear time."""
    order = np.argsort(terms.astype(np.uint16), kind="stable")
    return order, terms[order]


@dataclass(frozen=True)
class Space:
    """Terms in the latent space: a row each, weighted, and the squared weight of every term."""

    rows: np.ndarray
    known: np.ndarray
    energy: np.ndarray


def _count(total: np.ndarray, batch: pa.RecordBatch) -> None:
    """Passages with each term, and in the second column all passages."""
    for _, _, part in pieces(texts_of(batch.column(0)), _PIECE):
        words = words_of(part, lower=True)
        starts, _ = _cells(words.bounds, 2 * CELL)
        passage = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(words.names)))
        order, terms = _by_term(_terms(words.names))
        passage = passage[order]
        new = np.ones(len(terms), dtype=bool)
        new[1:] = (terms[1:] != terms[:-1]) | (passage[1:] != passage[:-1])
        total[:, 0] += np.bincount(terms[new], minlength=TERMS)
        total[0, 1] += len(starts)


def _unit(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; empty rows stay."""
    return rows / np.maximum(1e-9, np.linalg.norm(rows, axis=-1, keepdims=True))


def row_sums(table: np.ndarray, which: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Sums of groups of rows: group ``i`` has the rows ``which[firsts[i]:firsts[i + 1]]`` of ``table``.

    No group is empty.  Many groups grow together by a row each, several times as
    fast as one group after another; long groups are first summed in runs.
    """
    sizes = np.diff(firsts, append=len(which))
    if len(sizes) and sizes.max() > _RUN:
        runs = -(-sizes // _RUN)
        opens = np.cumsum(runs) - runs
        group = np.repeat(np.arange(len(sizes)), runs)
        starts = firsts[group] + _RUN * (np.arange(len(group)) - opens[group])
        return row_sums(row_sums(table, which, starts), np.arange(len(group)), opens)
    out = np.empty((len(sizes), table.shape[1]), table.dtype)
    order = np.argsort(-sizes, kind="stable")
    for k in range(0, len(order), _GROUPS):
        some = order[k:k + _GROUPS]
        at, size = firsts[some], sizes[some]
        total = table[which[at]]
        for i in range(1, size[0]):
            longer = np.count_nonzero(size > i)
            total[:longer] += table[which[at[:longer] + i]]
        out[some] = total
    return out


def latent_space(texts: DataFrame, items: DataFrame) -> Space:
    """The space of all passages of two one-column frames, the texts and the items."""
    counts = matrix_sum(texts, (TERMS, 2), _count)
    passages = counts[0, 1]
    weights = np.log((2 + passages) / (1 + counts[:, 0]))
    telling = (matrix_sum(items, (TERMS, 2), _count)[:, 0] > 0) & (counts[:, 0] <= max(1, COMMON * passages))
    start = np.linalg.qr(np.random.default_rng(3).normal(size=(TERMS, DIRECTIONS)))[0]
    # Only rows of telling terms are summed and sent; all others are zero.
    chosen = np.flatnonzero(telling)
    row_of = np.cumsum(telling) - 1
    weighted = (start * weights[:, None])[chosen].astype(np.float32)

    def multiply(total: np.ndarray, batch: pa.RecordBatch) -> None:
        """Add the passages' part of AᵀA times the start, for the TF-IDF matrix A."""
        for _, _, part in pieces(texts_of(batch.column(0)), _PIECE):
            words = words_of(part, lower=True)
            starts, _ = _cells(words.bounds, 2 * CELL)
            terms = _terms(words.names)
            used = np.flatnonzero(telling[terms])
            if not len(used):
                continue
            terms, passage = row_of[terms[used]], np.searchsorted(starts, used, side="right") - 1
            opens = np.concatenate([[True], np.diff(passage) > 0])
            rows = row_sums(weighted, terms, np.flatnonzero(opens))
            order, terms = _by_term(terms)
            first = np.flatnonzero(np.concatenate([[True], terms[1:] != terms[:-1]]))
            total[terms[first]] += row_sums(rows, (np.cumsum(opens) - 1)[order], first)

    product, own = np.zeros((2, TERMS, DIRECTIONS))
    for whole, rows in ((product, texts), (own, items)):
        whole[chosen] = matrix_sum(rows, (len(chosen), DIRECTIONS), multiply)
    product += own * 10 * max(1.0, np.linalg.norm(product) / max(1e-12, np.linalg.norm(own)))
    product *= (weights * telling)[:, None]
    # The eigenvectors of AᵀA within the range of the product.
    core = start.T @ product
    values, vectors = np.linalg.eigh((core + core.T) / 2)
    kept = values > max(1e-12, 1e-9 * values[-1])
    left = np.zeros((TERMS, 1))
    if kept.any():
        left = np.linalg.svd(product @ (vectors[:, kept] / np.sqrt(values[kept])), full_matrices=False)[0]
    return Space((weights[:, None] * telling[:, None] * left).astype(np.float32), telling, weights ** 2)


def _cell_sums(values: np.ndarray, cells: np.ndarray, count: int) -> np.ndarray:
    """Sums of the rows of each cell; ``cells`` is ordered."""
    out = np.zeros((count, values.shape[1]), values.dtype)
    if len(cells):
        opens = np.flatnonzero(np.concatenate([[True], np.diff(cells) > 0]))
        out[cells[opens]] = np.add.reduceat(values, opens)
    return out


def common_in_order(item: dict[int, int], size: int, words: list[int]) -> int:
    """Longest common subsequence of an item and some words; ``item`` has the places of each word as bits."""
    row = (1 << size) - 1
    every = row
    for word in words:
        at = item.get(word)
        if at:
            met = row & at
            row = ((row + met) | (row - met)) & every
    return size - row.bit_count()


def _places(names: list[int]) -> dict[int, int]:
    out: dict[int, int] = {}
    for i, name in enumerate(names):
        out[name] = out.get(name, 0) | (1 << i)
    return out


@dataclass(frozen=True)
class RareWords:
    """The rarest words of every item, and how many of them a passage that holds the item must have.

    Word ``names[i]`` is sought for the items ``items[bounds[i]:bounds[i + 1]]``.
    """

    names: np.ndarray
    bounds: np.ndarray
    items: np.ndarray
    needed: np.ndarray
    reach: np.ndarray
    leads: np.ndarray


def _reach(size: int) -> int:
    """Words among which an item is sought in order: its length with some slack."""
    return math.ceil(1.25 * size) + 2


def rare_words(names: list[np.ndarray], energy: np.ndarray) -> RareWords:
    """Choose the words by which items are sought.

    A leak has at least ``least`` of an item's words.  Of any ``size - least + k``
    words it therefore has ``k``, so frequencies decide the cost but no result.
    """
    chosen, needed = [], []
    for own in names:
        least = math.ceil(REWORDED * len(own) - 1e-9)
        needed.append(max(1, least // RARE_PART))
        order = np.lexsort((own, -energy[_terms(own)]))
        chosen.append(np.unique(own[order[:len(own) - least + needed[-1]]]))
    words = np.concatenate([*chosen, np.zeros(0, np.uint64)])
    order = np.argsort(words, kind="stable")
    distinct, first = np.unique(words[order], return_index=True)
    leads = np.zeros(1 << _LEAD_BITS, dtype=bool)
    leads[distinct >> np.uint64(64 - _LEAD_BITS)] = True
    owner = np.repeat(np.arange(len(names)), [len(x) for x in chosen])[order]
    return RareWords(distinct, np.append(first, len(words)), owner, np.array(needed, np.int64),
                     np.array([_reach(len(x)) for x in names], np.int64), leads)


def rare_word_places(words: Words, rare: RareWords) -> Iterator[tuple[int, int, int, int]]:
    """Text, item, and the range of words to look at, wherever enough rare words of an item stand close together."""
    at = np.flatnonzero(rare.leads[words.names >> np.uint64(64 - _LEAD_BITS)])
    which = np.searchsorted(rare.names, words.names[at])
    same = rare.names[np.minimum(which, len(rare.names) - 1)] == words.names[at]
    at, which = at[same], which[same]
    count = rare.bounds[which + 1] - rare.bounds[which]
    item = rare.items[np.repeat(rare.bounds[which] - (np.cumsum(count) - count), count) + np.arange(count.sum())]
    order = np.argsort(item, kind="stable")
    at, item = np.repeat(at, count)[order], item[order]
    last = np.arange(len(at)) + rare.needed[item] - 1
    inside = np.flatnonzero(last < len(at))
    last = last[inside]
    inside = inside[(item[last] == item[inside]) & (at[last] - at[inside] < rare.reach[item[inside]])]
    last = inside + rare.needed[item[inside]] - 1
    doc = np.searchsorted(words.bounds, at[inside], side="right") - 1
    whole = at[last] < words.bounds[doc + 1]
    at, item, doc = at[inside[whole]], item[inside[whole]], doc[whole]
    # One look for each stretch of the item's reach.
    part = (at - words.bounds[doc]) // rare.reach[item]
    new = np.ones(len(at), dtype=bool)
    new[1:] = (item[1:] != item[:-1]) | (doc[1:] != doc[:-1]) | (part[1:] != part[:-1])
    at, item, doc = at[new], item[new], doc[new]
    low = np.maximum(words.bounds[doc], at - rare.reach[item])
    high = np.minimum(words.bounds[doc + 1], at + 2 * rare.reach[item])
    yield from zip(doc.tolist(), item.tolist(), low.tolist(), high.tolist())


@dataclass(frozen=True)
class Items:
    """Benchmark items ready for the search; a long item is sought by several passages."""

    ids: list
    names: list[np.ndarray]
    answers: list[np.ndarray]
    probes: np.ndarray
    probe_items: np.ndarray
    space: Space
    rare: RareWords


def prepared(rows: list[tuple], space: Space) -> Items:
    """Items from rows of id, text and answer.  Without an answer the last sentence stands for it."""
    ids, names, answers, probes, probe_items = [], [], [], [], []
    for item_id, text, answer in rows:
        if answer is None:
            sentences = [x for x in (text or "").replace("\n", " ").split(". ") if len(x.split()) > 2]
            answer = sentences[-1] if sentences else text
        own, wanted = (words_of(texts_of(pa.array([x], pa.string())), lower=True).names for x in (text, answer))
        if not len(own):
            continue
        last = max(0, len(own) - 2 * CELL)
        for first in sorted({*range(0, last, CELL), last}):
            terms = _terms(own[first:first + 2 * CELL])
            probes.append(_unit(space.rows[terms].sum(axis=0)))
            probe_items.append(len(ids))
        ids.append(item_id)
        names.append(own)
        answers.append(wanted)
    matrix = np.array(probes, np.float32) if probes else np.zeros((0, space.rows.shape[1]), np.float32)
    return Items(ids, names, answers, matrix, np.array(probe_items, np.int64), space,
                 rare_words(names, space.energy))


def latent_places(words: Words, items: Items) -> Iterator[tuple[int, int, int, int]]:
    """Text, item, and the range of words to look at, for passages close to an item in the latent space."""
    starts, docs = _cells(words.bounds, CELL)
    terms = _terms(words.names)
    used = np.flatnonzero(items.space.known[terms])
    holder = np.searchsorted(starts, used, side="right") - 1
    energy = np.add.reduceat(items.space.energy[terms], starts)
    known = np.bincount(holder, weights=items.space.energy[terms[used]], minlength=len(starts))
    follows = np.append(docs[1:] == docs[:-1], False)
    size, telling = (x + np.where(follows, np.append(x[1:], 0), 0) for x in (energy, known))
    # The last cell of a text is part of the passage before it, unless it is the only one.
    passage = follows | (np.diff(docs, prepend=-1) != 0)
    passages = np.flatnonzero(passage & (telling >= KNOWN * size) & (telling > 0))
    for k in range(0, len(passages), 2048):
        some = passages[k:k + 2048]
        low, high = np.searchsorted(holder, [some[0], some[-1] + 2])
        sums = _cell_sums(items.space.rows[terms[used[low:high]]], holder[low:high] - some[0], some[-1] - some[0] + 2)
        rows = sums[some - some[0]] + sums[some - some[0] + 1] * follows[some, None]
        near, probe = np.nonzero(_unit(rows) @ items.probes.T > NEAR)
        for at, item in {*zip(some[near].tolist(), items.probe_items[probe].tolist())}:
            size_of_item, doc = len(items.names[item]), int(docs[at])
            yield (doc, item, max(int(words.bounds[doc]), int(starts[at]) - size_of_item),
                   min(int(words.bounds[doc + 1]), int(starts[at]) + 2 * CELL + size_of_item))


def found_in(column: pa.Array | pa.ChunkedArray, items: Items) -> list[tuple[int, int, int, float]]:
    """Leaks in a batch of texts: text, item, first word of the passage, share of the item."""
    best: dict[tuple[int, int], tuple[float, int]] = {}
    # A last name that is repeated gives every search a place to look at.
    ordered = [np.sort(np.append(own, own.max())) for own in items.names]
    for first, _, part in pieces(texts_of(column), _PIECE):
        words = words_of(part, lower=True)
        if not len(words.names) or not len(items.probes):
            continue
        for doc, item, low, high in chain(rare_word_places(words, items.rare), latent_places(words, items)):
            own = items.names[item]
            region = words.names[low:high]
            hits = np.flatnonzero(ordered[item][np.searchsorted(ordered[item][:-1], region)] == region)
            if len(hits) < REWORDED * len(own):
                continue
            # The densest stretch of the item's length with some slack, so that scattered words do not add up.
            reach = _reach(len(own))
            inside = np.searchsorted(hits, hits + reach) - np.arange(len(hits))
            open_at = int(hits[np.argmax(inside)])
            stretch = region[open_at:open_at + reach].tolist()
            share = common_in_order(_places(own.tolist()), len(own), stretch) / len(own)
            if share < REWORDED:
                continue
            if share < COPIED:
                answer = items.answers[item]
                if common_in_order(_places(answer.tolist()), len(answer), stretch) < ANSWERED * len(answer):
                    continue
            place = low + open_at - int(words.bounds[doc])
            best[first + doc, item] = max(best.get((first + doc, item), (0.0, 0)), (share, -place))
    return [(doc, item, -place, share) for (doc, item), (share, place) in sorted(best.items())]


def item_blocks(benchmark: DataFrame, id_col: str, text_col: str, answer_col: str | None,
                space: Space) -> Iterator[tuple[Items, bool]]:
    """The benchmark in blocks of about ITEMS items, each small enough to send to every task.

    With each comes whether it is the last one.
    """
    answer = F.col(answer_col) if answer_col else F.lit(None)
    rows = benchmark.select(F.col(id_col), F.col(text_col).cast("string"), answer.cast("string"))
    blocks = max(1, math.ceil(rows.count() / ITEMS))
    for i in range(blocks):
        own = rows.where(F.pmod(F.xxhash64(*rows.columns), F.lit(blocks)) == i).collect()
        yield prepared([tuple(r) for r in own], space), i + 1 == blocks


def _written(found: DataFrame) -> DataFrame:
    """``found`` from a file of its own, so that the items it was searched with can go."""
    spark = found.sparkSession
    path = new_workspace(spark, "benchmark_search").path("found")
    found.write.parquet(path)
    return spark.read.schema(found.schema).parquet(path)


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    item_col: str = "item_id", item_text_col: str = "text", answer_col: str | None = None) -> DataFrame:
    """Documents that hold a benchmark item.

    Returns one row for each document row and item found in it: ``doc_id``,
    ``item_id``, ``start_word`` of the passage and ``share``, the part of the
    item's words found in order.  NULL and empty texts hold nothing and are found
    nowhere.  Repeated rows give repeated results; other columns are ignored.
    """
    chosen = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    space = latent_space(chosen.select("text"), benchmark.select(F.col(item_text_col).cast("string")))
    named = benchmark.schema[item_col].dataType.simpleString() == "string"
    item_kind = pa.string() if named else pa.int64()
    schema = (f"doc_id {chosen.schema['doc_id'].dataType.simpleString()}, item_id {'string' if named else 'bigint'}, "
              "start_word bigint, share double")
    out = None
    for items, is_last in item_blocks(benchmark, item_col, item_text_col, answer_col, space):

        def search(batches: Iterator[pa.RecordBatch], items: Items = items) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = found_in(batch.column(1), items)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array([r[0] for r in rows], pa.int64())),
                     pa.array([items.ids[r[1]] for r in rows], item_kind), pa.array([r[2] for r in rows], pa.int64()),
                     pa.array([r[3] for r in rows], pa.float64())],
                    names=["doc_id", "item_id", "start_word", "share"])

        found = chosen.mapInArrow(search, schema)
        found = found if is_last else _written(found)
        out = found if out is None else out.unionByName(found)
    return out


def without_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents, all columns, that hold no benchmark item."""
    docs = docs.withColumn(text_col, F.col(text_col).cast("string"))
    space = latent_space(docs.select(text_col), benchmark.select(F.col("text").cast("string")))
    at = docs.columns.index(text_col)
    out = docs
    for items, is_last in item_blocks(benchmark, "item_id", "text", None, space):

        def keep(batches: Iterator[pa.RecordBatch], items: Items = items) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(batch.num_rows, dtype=bool)
                clean[[r[0] for r in found_in(batch.column(at), items)]] = False
                yield batch.filter(pa.array(clean))

        out = out.mapInArrow(keep, docs.schema)
        out = out if is_last else _written(out)
    return out


def leaked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document of the folder that holds an item of its benchmark."""
    return benchmark_leaks(read_parquet_table(spark, sf_dir, "documents"), read_parquet_table(spark, sf_dir, "benchmark"))
