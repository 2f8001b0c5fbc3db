"""Removal of repeated passages against a plain scan over all windows."""

import random
from collections import Counter

from tests.llm.conftest import frame, sentence
from visitlens.llm import substring_dedup
from visitlens.llm.substring_dedup import without_repeats


def plain(rows, width=13):
    last = float("inf")
    first = {}
    texts = [(last if i is None else i, i, (t or "").encode().split()) for i, t in rows]
    for order, _, words in texts:
        for s in range(len(words) - width + 1):
            key = tuple(words[s:s + width])
            first[key] = min(order, first.get(key, last))
    out = Counter()
    for order, doc_id, words in texts:
        gone = [False] * len(words)
        for s in range(len(words) - width + 1):
            if first[tuple(words[s:s + width])] < order:
                gone[s:s + width] = [True] * width
        kept = b" ".join(w for w, g in zip(words, gone) if not g).decode()
        out[(doc_id, len(words), sum(gone), kept)] += 1
    return out


def check(docs):
    assert Counter(map(tuple, without_repeats(docs).collect())) == plain(
        [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()])


def test_odd_rows(odd_docs, no_docs):
    check(odd_docs)
    assert without_repeats(no_docs).count() == 0


def test_copies_across_blocks(spark, monkeypatch):
    rng = random.Random(11)
    shared = [sentence(rng, n) for n in (12, 13, 14, 30, 55)]
    texts = []
    for _ in range(120):
        parts = [sentence(rng, rng.randint(0, 40)) for _ in range(3)]
        parts.insert(rng.randint(0, 3), rng.choice(shared))
        texts.append(" ".join(parts))
    # Few different words make runs and pairs that repeat inside a document too.
    texts += [" ".join(rng.choice("ab") for _ in range(60)) for _ in range(40)] + ["a " * 30, "b " + "a " * 13]
    monkeypatch.setattr(substring_dedup.in_blocks, "__defaults__", (3000,))
    check(frame(spark, texts))


def test_generated_documents(spark, small_dir):
    check(spark.read.parquet(f"{small_dir}/documents.parquet"))
