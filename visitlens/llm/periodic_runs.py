"""Find stretches of text that repeat a passage over and over, and keep the passage once.

The search uses a dictionary of basic factors: every stretch of 4, 8, 16, ...
words gets a name, each built from the names of its halves, so equal stretches
have equal names.  Only stretches that occur again in their document stay in it.

For each length, the occurrences of a name in a document fall into clusters:
occurrences less than half a length apart overlap so much that they form an
arithmetic progression.  Its step is a period to try.  So is the way from an
occurrence to the first one of a later cluster, or to it from the last one of an
earlier cluster, if it is at most twice the length.  A run of period ``q`` holds
such a pair at the greatest length below ``q``.  Each pair is extended word by
word as far as the period holds, and the runs found several times are kept once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.llm.words import Texts, mix, owners, pieces, texts_of, words_of

#: Shorter stretches do not count as runs, whatever their period.
RUN_WORDS = 12
#: Words compared at a time when a run is extended.
_STEP = 32


@dataclass(frozen=True)
class Runs:
    """Runs of a batch in order: where each starts and ends among all words, and its period."""

    starts: np.ndarray
    ends: np.ndarray
    periods: np.ndarray


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix(left * np.uint64(0x9E3779B97F4A7C15) + mix(right + np.uint64(0x632BE59BD9B4E019)))


def _repeated(names: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order ``places`` by name, and number the groups of equal names; lone names go."""
    order = np.argsort(names, kind="stable")
    names = names[order]
    opens = np.concatenate([[True], names[1:] != names[:-1]])
    alone = opens & np.concatenate([opens[1:], [True]])
    return places[order[~alone]], np.cumsum(opens)[~alone]


def _pairs(places: np.ndarray, group: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and distances of the pairs of occurrences that propose a period."""
    gap = np.diff(places)
    same = group[1:] == group[:-1]
    close = same & (2 * gap <= length)
    first = np.flatnonzero(np.concatenate([[True], ~close]))  # where each cluster begins
    cluster = np.cumsum(np.concatenate([[True], ~close])) - 1
    last = np.append(first[1:], len(places)) - 1
    # One step of each progression.
    inside = first[last > first]
    starts, distances = [places[inside]], [gap[inside]]
    at = np.arange(len(places))
    for further in (1, 2, 3):  # a fourth cluster is always more than twice the length away
        ahead = cluster + further
        ok = ahead < len(first)
        one, other = at[ok], first[ahead[ok]]
        ok = group[one] == group[other]
        starts.append(places[one[ok]])
        distances.append(places[other[ok]] - places[one[ok]])
        behind = cluster - further
        ok = behind >= 0
        one, other = last[behind[ok]], at[ok]
        ok = group[one] == group[other]
        starts.append(places[one[ok]])
        distances.append(places[other[ok]] - places[one[ok]])
    starts, distances = np.concatenate(starts), np.concatenate(distances)
    near = distances <= 2 * length
    return starts[near], distances[near]


def _stretches(starts: np.ndarray, periods: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Merge pairs of one period that touch: first start, end of the matching words, period."""
    order = np.lexsort((starts, periods))
    starts, periods = starts[order], periods[order]
    opens = np.ones(len(starts), dtype=bool)
    opens[1:] = (periods[1:] != periods[:-1]) | (np.diff(starts) > length)
    first = np.flatnonzero(opens)
    last = np.append(first[1:], len(starts)) - 1
    return starts[first], starts[last] + length, periods[first]


def _reach(names: np.ndarray, at: np.ndarray, periods: np.ndarray, step: int) -> np.ndarray:
    """How many words from ``at`` onwards (step 1) or before it (-1) equal those a period later."""
    out = np.zeros(len(at), dtype=np.int64)
    going = np.arange(len(at))
    ahead = np.arange(_STEP) if step > 0 else -1 - np.arange(_STEP)
    while len(going):
        here = (at[going] + step * out[going])[:, None] + ahead
        there = here + periods[going][:, None]
        inside = (here >= 0) & (there < len(names))
        equal = inside & (names[np.where(inside, here, 0)] == names[np.where(inside, there, 0)])
        count = np.where(equal.all(axis=1), _STEP, np.argmin(equal, axis=1))
        out[going] += count
        going = going[count == _STEP]
    return out


def runs_of(names: np.ndarray, bounds: np.ndarray, min_words: int = RUN_WORDS) -> Runs:
    """All runs of named words within documents ``bounds[i]:bounds[i + 1]``."""
    min_words = max(2, min_words)
    docs = owners(bounds)
    # A word of its own between documents keeps runs apart.
    places = np.arange(len(names)) + docs
    spread = mix(np.arange(len(names) + len(bounds), dtype=np.uint64) ^ np.uint64(0xA5A5A5A5F0F0F0F0))
    spread[places] = mix(names + mix(docs.astype(np.uint64) + np.uint64(1)))
    factors, length = spread, 1
    while 4 * length <= min_words:
        factors, length = _joined(factors[:-length], factors[length:]), 2 * length
    active = np.arange(len(factors))
    table = np.zeros(len(spread) + 1, dtype=np.uint64)
    found = []
    values = factors
    while len(active):
        active, group = _repeated(values, active)
        if not len(active):
            break
        starts, periods = _pairs(active, group, length)
        if len(starts):
            starts, ends, periods = _stretches(starts, periods, length)
            ends = ends + _reach(spread, ends, periods, 1) + periods
            starts = starts - _reach(spread, starts, periods, -1)
            found.append(np.stack([starts, ends, periods]))
        # A stretch twice as long can only occur again if both halves do; groups number the halves.
        table[active] = group
        partner = np.minimum(active + length, len(spread))
        both = table[partner] > 0
        nexts, halves = active[both], (table[active[both]], table[partner[both]])
        table[active] = 0
        active, values = nexts, _joined(*halves)
        length *= 2
    none = np.zeros(0, np.int64)
    if not found:
        return Runs(none, none, none)
    starts, ends, periods = np.concatenate(found, axis=1)
    long_enough = ends - starts >= np.maximum(min_words, 2 * periods)
    starts, ends, periods = starts[long_enough], ends[long_enough], periods[long_enough]
    # A stretch may also hold multiples of its smallest period.
    order = np.lexsort((periods, ends, starts))
    starts, ends, periods = starts[order], ends[order], periods[order]
    new = np.ones(len(starts), dtype=bool)
    new[1:] = (starts[1:] != starts[:-1]) | (ends[1:] != ends[:-1])
    starts, ends, periods = starts[new], ends[new], periods[new]
    order = np.lexsort((periods, starts))
    starts, ends, periods = starts[order], ends[order], periods[order]
    doc = np.searchsorted(bounds[1:] + np.arange(1, len(bounds)), starts, side="right")
    return Runs(starts - doc, ends - doc, periods)


def _left_over(runs: Runs, count: int) -> np.ndarray:
    """Which words stay when each run keeps its first period only."""
    depth = np.bincount(runs.starts + runs.periods, minlength=count + 1) - np.bincount(runs.ends, minlength=count + 1)
    return np.cumsum(depth[:count]) == 0


def _kept_text(texts: Texts, i: int, keep: np.ndarray | None) -> bytes:
    words = texts.data[texts.offsets[i]:texts.offsets[i + 1]].tobytes().split()
    return b" ".join(words if keep is None else [word for word, stays in zip(words, keep.tolist()) if stays])


def with_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
              min_words: int = RUN_WORDS) -> DataFrame:
    """Every run of each text, and the text with each run cut down to its first period.

    A run is a stretch of words in which words ``period`` apart are equal, of at
    least ``min_words`` words and two periods, that cannot be extended; its period
    is the smallest it has.  Returns ``doc_id``, ``n_words``, ``runs`` (start word,
    length and period, by start and period), and ``text``, the words left with one
    space between them.

    A NULL text has no words and no runs.  Repeated rows give repeated results, and
    other columns are ignored.  Runs do not cross texts, so nothing is shuffled.
    """
    chosen = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, part in pieces(texts_of(batch.column(1))):
                words = words_of(part)
                runs = runs_of(words.names, words.bounds, min_words)
                stays = _left_over(runs, len(words.names))
                at = np.searchsorted(runs.starts, words.bounds)
                begins = runs.starts - np.repeat(words.bounds[:-1], np.diff(at))
                items = pa.StructArray.from_arrays(
                    [pa.array(begins), pa.array(runs.ends - runs.starts), pa.array(runs.periods)],
                    names=["start", "length", "period"])
                texts = [_kept_text(part, i, stays[words.bounds[i]:words.bounds[i + 1]] if at[i + 1] > at[i] else None)
                         for i in range(len(part))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), pa.array(np.diff(words.bounds)),
                     pa.ListArray.from_arrays(pa.array(at, pa.int32()), items),
                     pa.array(texts, pa.binary()).cast(pa.string())], names=["doc_id", "n_words", "runs", "text"])

    kind = chosen.schema["doc_id"].dataType.simpleString()
    return chosen.mapInArrow(find, f"doc_id {kind}, n_words bigint, "
                                   "runs array<struct<start:bigint,length:bigint,period:bigint>>, text string")


def run_report(found: DataFrame) -> DataFrame:
    """One row for each document of ``with_runs``: its longest run, and digests of all runs and of the text left.

    Of equally long runs the first counts, then that of the smaller period.  Without
    a run, the four columns of the longest one are NULL.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("less"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.when(F.size("runs") > 0, F.concat(F.array_join(lines, "\n"), F.lit("\n"))).otherwise("")
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), (-F.col("longest.before")).alias("start"),
        F.col("longest.length").alias("length"), (-F.col("longest.less")).alias("period"),
        F.floor(1000 * F.col("longest.length") / -F.col("longest.less")).alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
