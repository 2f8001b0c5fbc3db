"""Periodic runs against their definition, on made-up words."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.conftest import frame
from visitlens.llm.periodic_runs import run_report, runs_of, with_runs


def by_definition(words, min_words):
    """Every maximal stretch with words q apart equal, at its smallest q."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j + q - i >= max(min_words, 2 * q):
                found.setdefault((i, j + q), q)
            i = j + 1
    return sorted((start, end, q) for (start, end), q in found.items())


def found_in(docs, min_words):
    bounds = np.cumsum([0, *map(len, docs)])
    runs = runs_of(np.array([w for doc in docs for w in doc], dtype=np.uint64), bounds, min_words)
    out = [[] for _ in docs]
    for start, end, period in zip(runs.starts, runs.ends, runs.periods):
        i = int(np.searchsorted(bounds, start, side="right")) - 1
        out[i].append((int(start - bounds[i]), int(end - bounds[i]), int(period)))
    return [sorted(x) for x in out]


passages = st.builds(lambda part, times, more: part * times + more, st.lists(st.integers(0, 2), min_size=1, max_size=12),
                     st.integers(1, 9), st.lists(st.integers(0, 2), max_size=6))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.builds(lambda a, b: a + b, passages, passages), min_size=1, max_size=4),
       st.sampled_from([2, 3, 5, 8, 12, 17]))
def test_runs_follow_their_definition(docs, min_words):
    assert found_in(docs, min_words) == [by_definition(doc, min_words) for doc in docs]


def fibonacci_words(n):
    one, two = [0], [0, 1]
    while len(two) < n:
        one, two = two, two + one
    return two[:n]


@pytest.mark.parametrize("words", [fibonacci_words(400), [bin(i).count("1") % 2 for i in range(512)], [7] * 300])
def test_words_with_very_many_or_no_repeats(words):
    assert found_in([words, words[:90]], 4) == [by_definition(words, 4), by_definition(words[:90], 4)]


def test_odd_documents(spark, odd_docs, no_docs):
    rows = with_runs(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    texts = [(r.doc_id, r.text) for r in odd_docs.collect()]
    for row, (doc_id, text) in zip(rows, texts):
        words = (text or "").encode().split()
        expected = by_definition(words, 12)
        assert row.doc_id == doc_id and row.n_words == len(words)
        assert [(r.start, r.start + r.length, r.period) for r in row.runs] == expected
        gone = {i for start, end, q in expected for i in range(start + q, end)}
        assert row.text.encode() == b" ".join(w for i, w in enumerate(words) if i not in gone)
    assert with_runs(no_docs).collect() == []


def test_report_names_the_longest_run(spark):
    texts = ["a b " * 6 + "x " + "c d e " * 4 + "y", "all words differ here", None]
    first, *others = run_report(with_runs(frame(spark, texts))).orderBy("doc_id").collect()
    assert first[:6] == (0, 2, 0, 12, 2, 6000)
    assert all(row[1:6] == (0, None, None, None, None) for row in others)
    assert others[0].runs_sha256 == others[1].collapsed_sha256
