"""The quality model: accuracy on texts it has not learnt from, and odd rows."""

import random

import numpy as np

from tests.llm.conftest import frame, sentence
from visitlens.llm.matrices import matrix_sum
from visitlens.llm.quality_model import document_scores, quality_scores


def test_matrix_sum_adds_all_tasks(spark):
    def add(total, batch):
        for x in batch.column(0).to_pylist():
            total[x % 20, x % 3] += x

    expected = np.zeros((20, 3))
    for x in range(1000):
        expected[x % 20, x % 3] += x
    assert np.array_equal(matrix_sum(spark.range(1000).repartition(7), (20, 3), add), expected)
    assert not matrix_sum(spark.range(0), (20, 3), add).any()


def test_held_out_accuracy(spark):
    rng = random.Random(1)
    texts, labels = [], []
    for i in range(600):
        words = sentence(rng, rng.randint(5, 60)).split()
        good = rng.random() < 0.7
        texts.append(" ".join(words) + "." if good else " ".join(w + rng.choice(["###", "!!"]) for w in words))
        labels.append((i, int(good)))
    known = spark.createDataFrame(labels[:400], "doc_id bigint, quality int")
    scores = {r.doc_id: r.score for r in quality_scores(frame(spark, texts), known).collect()}
    right = [(scores[i] >= 0.5) == bool(label) for i, label in labels[400:]]
    assert np.mean(right) > 0.97


def test_odd_rows(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(1, 1), (None, 0), (13, None), (13, 1), (9, 0), (9, 0)], "doc_id bigint, quality int")
    rows = quality_scores(odd_docs, labels).collect()
    assert len(rows) == odd_docs.count() and all(0 <= r.score <= 1 for r in rows)
    none = quality_scores(odd_docs, labels.limit(0)).collect()
    assert {round(r.score, 6) for r in none} == {0.5}
    assert quality_scores(no_docs, labels).count() == 0


def test_generated_documents(spark, mid_dir):
    truth = {r.doc_id: r.quality for r in spark.read.parquet(f"{mid_dir}/labels.parquet").collect()}
    rows = [r for r in document_scores(spark, mid_dir).collect() if r.held_out and r.doc_id in truth]
    assert np.mean([r.predicted == truth[r.doc_id] for r in rows]) > 0.9
