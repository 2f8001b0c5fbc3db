"""Hard negatives against scores of all pairs, on clustered, repeated and odd vectors made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from visitlens.llm import hard_negatives as hn

NO_LIMIT = 1 << 60


def by_all_pairs(vectors, ids, labels, asked, low, high, k, same_label):
    found = []
    for a in range(asked):
        scores = vectors @ vectors[a]
        for w in range(low.shape[1]):
            fits = (labels == labels[a]) & (ids != ids[a]) if same_label else labels != labels[a]
            rows = np.flatnonzero(fits & (scores >= low[a, w]) & (scores <= high[a, w]))
            rows = rows[np.lexsort((ids[rows], -scores[rows]))][:k]
            found += [(a, w, int(ids[r]), int(scores[r])) for r in rows]
    return found


@pytest.mark.parametrize("seed", range(12))
def test_search_finds_what_all_pairs_give(seed):
    rng = np.random.default_rng(seed)
    n, d = int(rng.integers(1, 3000)), int(rng.integers(1, 9))
    centres = rng.normal(0, 100, (5, d))
    spread = rng.choice([0, 3, 50])
    vectors = np.floor(centres[rng.integers(0, 5, n)] + rng.normal(0, spread, (n, d))).astype(np.int64)
    vectors *= 100_000 if seed % 4 == 0 else 1
    ids, labels, asked = rng.permutation(n), rng.integers(0, 4, n), min(n, 30)
    tree = hn.cover_tree(vectors)
    assert sorted(np.concatenate([leaf.rows for leaf in tree.leaves])) == list(range(n))
    every = np.full((asked, 1), NO_LIMIT)
    high = rng.integers(-10, int((vectors @ vectors.T[:, :asked]).max()) + 11, (asked, 3))
    for low, high, same in ((-every, every, True), (-((-80 * high) // 100), high, False)):
        got = hn.search(tree, vectors, ids, labels, vectors[:asked], ids[:asked], labels[:asked], low, high, 5, same)
        want = by_all_pairs(vectors, ids, labels, asked, low, high, 5, same)
        assert sorted(map(tuple, got.tolist())) == sorted(want)


def test_far_leaves_are_skipped(monkeypatch):
    rng = np.random.default_rng(2)
    centres = 1000 * np.eye(6)
    vectors = np.floor(np.repeat(centres, 2000, axis=0) + rng.normal(0, 5, (12_000, 6))).astype(np.int64)
    ids, labels = np.arange(len(vectors)), np.zeros(len(vectors), dtype=np.int64)
    tree = hn.cover_tree(vectors)
    scored = []
    add = hn._Best.add
    monkeypatch.setattr(hn._Best, "add", lambda self, a, s, *rest: (scored.append(s.size), add(self, a, s, *rest)))
    every = np.full((6, 1), NO_LIMIT)
    some = np.arange(0, 12_000, 2000)
    found = hn.search(tree, vectors, ids, labels, vectors[some], ids[some], labels[some], -every, every, 5, True)
    assert len(found) == 30 and sum(scored) <= 6 * 2100


SCHEMA = "vec_id bigint, embedding array<float>, label int, block string, part int, numbers double"


def frame(spark, rows):
    return spark.createDataFrame([(*row, "clash", 1, 0.5) for row in rows], SCHEMA)


def mined(df, **kwargs):
    return sorted(tuple(r) for r in hn.hard_negatives(df, F.col("vec_id") < 3, scale=1, **kwargs).collect())


def test_windows_ties_and_odd_rows(spark):
    rows = [
        (0, [10.0, 0.0], 1), (1, [0.0, 0.0], 1), (2, None, 1), (3, [10.0, 5.0], 1), (4, [9.0, 1.0], 1),
        (5, [8.0, 0.0], 2), (6, [8.0, 9.0], 2), (7, [10.5, 0.0], 2), (8, [11.0, 0.0], 2), (9, [7.9, 0.0], 2),
        (10, [None, 1.0], 2), (11, [float("nan"), 1.0], 2), (12, [float("inf"), 1.0], 2), (13, [9.0, 0.0], None),
        (None, [9.0, 0.0], 2), (14, [9.0], 2), (15, [], 3),
    ]
    got = mined(frame(spark, rows), positives=2, negatives=3)
    assert got == [
        (0, 3, 1, 7, 100, 100), (0, 3, 2, 14, 100, 90), (0, 3, 3, 5, 100, 80),
        (0, 4, 1, 14, 90, 90), (0, 4, 2, 5, 90, 80), (0, 4, 3, 6, 90, 80),
        (1, 0, 1, 5, 0, 0), (1, 0, 2, 6, 0, 0), (1, 0, 3, 7, 0, 0),
        (1, 3, 1, 5, 0, 0), (1, 3, 2, 6, 0, 0), (1, 3, 3, 7, 0, 0),
    ]


def test_repeated_ids_and_empty_tables(spark):
    rows = [(0, [1.0], 1), (0, [1.0], 1), (5, [1.0], 1), (6, [1.0], 2), (6, [1.0], 2)]
    assert mined(frame(spark, rows)) == [(0, 5, 1, 6, 1, 1), (0, 5, 2, 6, 1, 1)]
    assert mined(frame(spark, [])) == []


def test_blocks_do_not_change_the_result(spark, monkeypatch):
    rng = np.random.default_rng(4)
    rows = [(i, [float(x) for x in rng.integers(-9, 10, 4)], i % 3) for i in range(200)]
    whole = mined(frame(spark, rows))
    monkeypatch.setattr(hn, "BLOCK_ROWS", 37)
    monkeypatch.setattr(hn, "ANCHOR_ROWS", 2)
    assert mined(frame(spark, rows)) == whole and whole
