"""Mine hard negatives: for each anchor and positive, near rows of other labels.

A hard negative scores nearly as high as a positive but not higher.  Scores are
inner products of whole numbers, so results do not depend on the order of sums.

Rows are dealt into blocks of bounded size.  Each block holds its rows in a
cover tree.  A component is added to every row so that all rows are equally
long; a small distance then means a large inner product.  A node covers its rows
within a known radius, which bounds the scores an anchor can have below it.  An
anchor visits leaves in order of that bound, skips those that cannot reach its
windows or its best rows so far, and scores the rows of the others exactly.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitlens.operators.ranking import top_k

#: Rows of one block and anchors that visit it together; either takes some 20 MB at 64 components.
BLOCK_ROWS = 1 << 15
ANCHOR_ROWS = 1 << 16
#: Each level of a cover tree has a radius smaller by this factor.
SHRINK = 1.25
#: Nodes with fewer rows are leaves.  A node has this many children at most, none of them smaller than CHILD_ROWS.
LEAF_ROWS, CHILDREN, CHILD_ROWS = 256, 32, 64
#: Whole numbers are held within this bound, so that scores fit a long.
LARGEST = 1 << 26
#: Scores computed at once.
_SCORES = 1 << 22


@dataclass(frozen=True)
class Leaf:
    """Rows of a cover tree's leaf; ``path`` numbers the nodes from the root to it."""

    rows: np.ndarray
    path: tuple[int, ...]


@dataclass(frozen=True)
class CoverTree:
    """Leaves, the centre row and covering radius of every node, and the length of all augmented rows."""

    leaves: list[Leaf]
    centres: np.ndarray
    radii: np.ndarray
    length: float


def _net(points: np.ndarray, rows: np.ndarray, radius: float) -> tuple[list[np.ndarray], np.ndarray]:
    """Groups of ``rows`` within ``radius`` of centres that are further apart than that, and the rows left over."""
    groups, strays, left = [], [], rows
    for _ in range(CHILDREN):
        if len(left) < CHILD_ROWS:
            break
        apart = points[left] - points[left[0]]
        near = np.einsum("ij,ij->i", apart, apart) <= radius * radius
        near[0] = True
        (groups if near.sum() >= CHILD_ROWS else strays).append(left[near])
        left = left[~near]
    return groups, np.concatenate([left, *strays])


def cover_tree(vectors: np.ndarray) -> CoverTree:
    """A cover tree over norm-augmented ``vectors``.

    The centres of a node's children are further apart than the radius that
    covers their rows.  Rows that no child covers form a leaf of the node itself.
    """
    norms = np.einsum("ij,ij->i", vectors, vectors, dtype=np.float64)
    longest = norms.max(initial=0)
    points = np.concatenate([vectors, np.sqrt(longest - norms)[:, None]], axis=1).astype(np.float32)
    leaves, centres, radii = [], [], []
    waiting = [(np.arange(len(vectors)), np.inf, ())]
    while waiting:
        rows, radius, path = waiting.pop()
        path = (*path, len(centres))
        centres.append(rows[0])
        radii.append(np.linalg.norm(points[rows].astype(np.float64) - points[rows[0]], axis=1).max())
        # Levels at which one centre still covers all rows would hold no new node.
        radius = min(radius, radii[-1]) / SHRINK
        groups, left = _net(points, rows, radius) if len(rows) > LEAF_ROWS and radii[-1] > 0 else ([], rows)
        waiting += [(group, radius, path) for group in groups]
        if len(left):
            leaves.append(Leaf(left, path))
    return CoverTree(leaves, np.array(centres, dtype=np.int64), np.array(radii), float(np.sqrt(longest)))


def score_bounds(tree: CoverTree, anchors: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest score that each anchor (down) can have in each leaf (across).

    All augmented rows lie on one sphere, where a covering radius is an angle; a
    row's angle to an anchor differs from its centre's by no more than that.
    """
    lengths = np.sqrt(np.einsum("ij,ij->i", anchors, anchors, dtype=np.float64))
    scale = np.maximum(lengths * tree.length, 1)[:, None]
    angle = np.arccos(np.clip((anchors.astype(np.float64) @ centres.T.astype(np.float64)) / scale, -1, 1))
    reach = 2 * np.arcsin(np.minimum(1, tree.radii / max(2 * tree.length, 1e-9)))
    spare = scale * 1e-6 + 1  # covers rounding
    most = scale * np.cos(np.maximum(0, angle - reach)) + spare
    least = scale * np.cos(np.minimum(np.pi, angle + reach)) - spare
    paths = [list(x.path) for x in tree.leaves]
    return (np.stack([least[:, x].max(axis=1) for x in paths], axis=1),
            np.stack([most[:, x].min(axis=1) for x in paths], axis=1))


def _exact(largest: float) -> type:
    """The fastest type whose sums of products up to ``largest`` are exact."""
    return np.float32 if largest < 1 << 24 else np.float64 if largest < 1 << 53 else np.int64


class _Best:
    """The best ``k`` rows found so far for each anchor and window."""

    def __init__(self, low: np.ndarray, high: np.ndarray, k: int):
        self.low, self.high, self.k = low, high, k
        self.floor = low.copy()
        self.found = np.zeros((0, 4), dtype=np.int64)  # anchor and window as one number, score, id, row

    def add(self, anchors: np.ndarray, scores: np.ndarray, fits: np.ndarray, ids: np.ndarray,
            rows: np.ndarray) -> None:
        """Take in ``scores`` of some anchors (down) with some rows (across) where ``fits`` allows it."""
        width = self.low.shape[1]
        parts = [self.found]
        for w in range(width):
            floor, high = (x[anchors, w][:, None].astype(scores.dtype) for x in (self.floor, self.high))
            down, across = np.nonzero((scores >= floor) & (scores <= high) & fits)
            parts.append(np.stack([anchors[down] * width + w, scores[down, across].astype(np.int64), ids[across],
                                   rows[across]], axis=1))
        if sum(map(len, parts)) == len(self.found):
            return
        found = np.concatenate(parts)
        found = found[np.lexsort((found[:, 3], found[:, 2], -found[:, 1], found[:, 0]))]
        opens = np.flatnonzero(np.concatenate([[True], found[1:, 0] != found[:-1, 0]]))
        place = np.arange(len(found)) - np.repeat(opens, np.diff(np.append(opens, len(found))))
        self.found = found[place < self.k]
        last = found[place == self.k - 1]
        self.floor.reshape(-1)[last[:, 0]] = last[:, 1]


def search(tree: CoverTree, vectors: np.ndarray, ids: np.ndarray, labels: np.ndarray, anchors: np.ndarray,
           anchor_ids: np.ndarray, anchor_labels: np.ndarray, low: np.ndarray, high: np.ndarray, k: int,
           same_label: bool) -> np.ndarray:
    """The best ``k`` rows for each anchor and window of scores from ``low`` to ``high`` (whole numbers).

    Returns rows of anchor number, window number, id and score.  Other rows only:
    an anchor never finds its own id.  Ties go to the smaller id.
    """
    longest = np.sqrt(np.einsum("ij,ij->i", anchors, anchors, dtype=np.float64).max(initial=0))
    kind = _exact(longest * tree.length + 1)
    rows, questions = vectors.astype(kind), anchors.astype(kind)
    best = _Best(low, high, k)
    least, most = score_bounds(tree, anchors, vectors[tree.centres])
    order = np.argsort(-most, axis=1, kind="stable")
    for turn in range(len(tree.leaves)):
        visits = order[:, turn]
        at = np.arange(len(anchors))
        open_ones = ((most[at, visits][:, None] >= best.floor) & (least[at, visits][:, None] <= high)).any(axis=1)
        for number in np.unique(visits[open_ones]):
            some = np.flatnonzero(open_ones & (visits == number))
            inside = tree.leaves[number].rows
            # A few rows first: they raise the floors that the others have to reach.
            cuts = [0, *range(min(1024, len(inside)), len(inside), 8192), len(inside)]
            step = max(1, _SCORES // min(8192, len(inside)))
            for first in range(0, len(some), step):
                few = some[first:first + step]
                for start, end in zip(cuts, cuts[1:]):
                    part = inside[start:end]
                    fits = anchor_labels[few][:, None] == labels[part]
                    fits = fits & (anchor_ids[few][:, None] != ids[part]) if same_label else ~fits
                    best.add(few, questions[few] @ rows[part].T, fits, ids[part], part)
    anchor, window = np.divmod(best.found[:, 0], low.shape[1])
    return np.stack([anchor, window, best.found[:, 2], best.found[:, 1]], axis=1)


def _as_numbers(scale: int):
    """Turn vectors into whole numbers; rows with a missing or non-finite part go."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(2)
            flat = lists.flatten()
            bad = np.isnan(flat.fill_null(np.nan).to_numpy()) | np.isinf(flat.fill_null(0.0).to_numpy())
            values = np.clip(np.floor(np.where(bad, 0, flat.fill_null(0.0).to_numpy()) * scale), -LARGEST, LARGEST)
            values = values.astype(np.int32)
            ends = np.cumsum(lists.value_lengths().fill_null(0).to_numpy())
            spoilt = np.concatenate([[0], np.cumsum(bad)])
            starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
            keep = np.flatnonzero(spoilt[ends] == spoilt[starts])
            texts = [values[starts[i]:ends[i]].tobytes() for i in keep]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(keep)), batch.column(1).take(pa.array(keep)),
                 pa.array(texts, pa.binary()), batch.column(3).take(pa.array(keep))],
                names=["id", "label", "numbers", "anchor"])

    return convert


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """One row for each binary list of whole numbers, filled up with zeros."""
    out = np.zeros((len(column), width), dtype=np.int64)
    for row, value in zip(out, column):
        numbers = np.frombuffer(value.as_buffer(), np.int32)
        row[:len(numbers)] = numbers
    return out


def _width(*columns: pa.ChunkedArray) -> int:
    return max((len(x.as_buffer()) // 4 for column in columns for x in column), default=0)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                   percent: Sequence[int] = (80, 100), scale: int = 256, id_col: str = "vec_id",
                   vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Near rows of other labels for each anchor and each of its best rows of the same label.

    Components are multiplied by ``scale`` and rounded down, and a score is the
    inner product of the results.  The positives of an anchor are its best other
    rows of the same label.  A negative's score must lie within ``percent`` of the
    positive's.  Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score`` and ``negative_score``.  Ties go to the
    smaller id.

    Rows with a NULL id, label or vector, or a NULL or non-finite component, take
    no part.  Short vectors are filled up with zeros.  Several rows of one id are
    several candidates, while only one of them, the smallest, is an anchor.
    Anchors without a positive or a fitting negative give no row.  Other columns
    are ignored.
    """
    chosen = vectors.select(
        F.col(id_col).cast("bigint").alias("id"), F.col(label_col).cast("bigint").alias("label"),
        F.col(vector_col).cast("array<double>").alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
    chosen = chosen.where("id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL")
    rows = chosen.mapInArrow(_as_numbers(scale), "id bigint, label bigint, numbers binary, anchor boolean")
    n_rows, n_anchors = chosen.agg(F.count("id"), F.count_if("anchor")).first()
    blocks, parts = -(-max(1, n_rows) // BLOCK_ROWS), -(-max(1, n_anchors) // ANCHOR_ROWS)

    def everywhere(count: int, name: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias(name)

    candidates = rows.select("id", "label", "numbers", F.pmod(F.xxhash64("id", "numbers"), F.lit(blocks)).cast("int")
                             .alias("block"), everywhere(parts, "part"))
    anchors = rows.where("anchor").groupBy("id").agg(F.min(F.struct("label", "numbers")).alias("row"))
    anchors = anchors.select("id", "row.*", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias("part"))

    def visit(questions: DataFrame, answer, schema: str) -> DataFrame:
        # New names for all columns, since both sides of the cogroup stem from the same rows.
        questions = questions.select(*[F.col(x).alias(x) for x in questions.columns], everywhere(blocks, "block"))
        return candidates.groupBy("block", "part").cogroup(questions.groupBy("block", "part")).applyInArrow(
            answer, schema)

    def answers(block: pa.Table, questions: pa.Table, low: np.ndarray, high: np.ndarray, k: int,
                same_label: bool) -> np.ndarray:
        if not len(block) or not len(questions):
            return np.zeros((0, 4), dtype=np.int64)
        width = _width(block["numbers"], questions["numbers"])
        numbers = _matrix(block["numbers"], width)
        return search(cover_tree(numbers), numbers, block["id"].to_numpy(), block["label"].to_numpy(),
                      _matrix(questions["numbers"], width), questions["id"].to_numpy(), questions["label"].to_numpy(),
                      low, high, k, same_label)

    no_limit = np.iinfo(np.int64).max >> 2

    def find_positives(block: pa.Table, questions: pa.Table) -> pa.Table:
        every = np.full((len(questions), 1), no_limit)
        found = answers(block, questions, -every, every, positives, True)
        ids = questions["id"].to_numpy()
        return pa.table({"id": ids[found[:, 0]], "positive_id": found[:, 2], "positive_score": found[:, 3]})

    best = [F.col("positive_score").desc(), F.col("positive_id")]
    near = top_k(visit(anchors, find_positives, "id bigint, positive_id bigint, positive_score bigint"),
                 ["id"], best, positives)
    near = near.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("position", "positive_id", "positive_score")))
                                  .alias("near"))
    questions = anchors.join(near, "id").select(
        "id", "label", "numbers", "part", F.col("near.positive_id").alias("positive_ids"),
        F.col("near.positive_score").alias("positive_scores"))

    def find_negatives(block: pa.Table, questions: pa.Table) -> pa.Table:
        # Unused places hold windows that no score fits.
        scores = np.zeros((len(questions), positives), dtype=np.int64)
        given = np.zeros((len(questions), positives), dtype=np.int64)
        used = np.zeros((len(questions), positives), dtype=bool)
        for i, (some_ids, some) in enumerate(zip(questions["positive_ids"].to_pylist(),
                                                 questions["positive_scores"].to_pylist())):
            scores[i, :len(some)], given[i, :len(some)], used[i, :len(some)] = some, some_ids, True
        low = np.where(used, -((-percent[0] * scores) // 100), no_limit)
        high = np.where(used, (percent[1] * scores) // 100, -no_limit)
        found = answers(block, questions, low, high, negatives, False)
        anchor, window = found[:, 0], found[:, 1]
        return pa.table({
            "anchor_id": questions["id"].to_numpy()[anchor], "place": window, "positive_id": given[anchor, window],
            "negative_id": found[:, 2], "positive_score": scores[anchor, window], "negative_score": found[:, 3]})

    found = visit(questions, find_negatives, "anchor_id bigint, place bigint, positive_id bigint, negative_id bigint, "
                                             "positive_score bigint, negative_score bigint")
    ranked = top_k(found, ["anchor_id", "place"], [F.col("negative_score").desc(), F.col("negative_id")], negatives,
                   "rank")
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
