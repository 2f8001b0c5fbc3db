"""Benchmark search against a plain dynamic program and planted passages."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.conftest import frame, sentence
from visitlens.llm import decontamination
from visitlens.llm.decontamination import _places, benchmark_leaks, common_in_order, without_leaks
from visitlens.llm.words import texts_of, words_of


def test_common_subsequence_equals_the_plain_table():
    rng = random.Random(8)
    for _ in range(200):
        a, b = ([rng.randrange(6) for _ in range(rng.randint(1, 20))] for _ in range(2))
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1, j + 1] = table[i, j] + 1 if x == y else max(table[i, j + 1], table[i + 1, j])
        assert common_in_order(_places(a), len(a), b) == table[-1, -1]


def test_sums_of_row_groups_equal_plain_sums():
    rng = np.random.default_rng(2)
    table = rng.integers(0, 9, (50, 3)).astype(np.float64)
    for groups in (0, 1, 7, 1500):
        sizes = rng.choice([1, 2, 31, 32, 33, 1100], groups, p=[0.4, 0.3, 0.1, 0.1, 0.09, 0.01])
        which = rng.integers(0, 50, sizes.sum())
        sums = decontamination.row_sums(table, which, np.cumsum(sizes) - sizes)
        assert sums.tolist() == [table[x].sum(axis=0).tolist() for x in np.split(which, np.cumsum(sizes))[:-1]]


def test_every_text_shapes_the_latent_space(spark):
    count, rare = 12_000, 400
    ids = spark.range(count).withColumn("text", F.when(F.col("id") % (count // rare) == 0, "seldom").otherwise("often"))
    items = spark.createDataFrame([("seldom often",)], "text string")
    space = decontamination.latent_space(ids.select("text"), items)
    seldom, often = decontamination._terms(words_of(texts_of(pa.array(["seldom often"]))).names)
    # A word's weight is the logarithm of all passages over those that hold it.
    assert np.sqrt(space.energy[seldom]) == pytest.approx(np.log((count + 2) / (rare + 1)), abs=1e-12)
    assert np.sqrt(space.energy[often]) == pytest.approx(np.log((count + 2) / (count - rare + 1)), abs=1e-12)


def test_only_rows_of_telling_terms_travel(spark, monkeypatch):
    shapes, add_up = [], decontamination.matrix_sum
    monkeypatch.setattr(decontamination, "matrix_sum", lambda rows, shape, add: shapes.append(shape) or add_up(rows, shape, add))
    texts = frame(spark, ["seldom words", *["other text"] * 60]).select("text")
    decontamination.latent_space(texts, spark.createDataFrame([("seldom other",)], "text string"))
    # "other" stands in most passages and "words" in no item.
    assert [rows for rows, columns in shapes if columns == decontamination.DIRECTIONS] == [1, 1]


def test_copies_and_rewordings_are_found(spark):
    rng = random.Random(6)
    items = [sentence(rng, n) for n in (12, 20, 34, 60, 90)]
    texts, expected = [], set()
    for i in range(400):
        words = sentence(rng, rng.randint(0, 300)).split()
        if i % 4 == 0:
            k = rng.randrange(len(items))
            passage = items[k].split()
            if i % 8 == 0:  # one word in ten replaced
                for j in range(0, len(passage), 10):
                    passage[j] = sentence(rng, 1)
            at = rng.randint(0, len(words))
            words[at:at] = passage
            expected.add((i, k))
        elif i % 4 == 1:  # a third of an item is no leak
            words += rng.choice(items).split()[:4]
        texts.append(" ".join(words))
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    docs = frame(spark, texts)
    assert {(r.doc_id, r.item_id) for r in benchmark_leaks(docs, benchmark).collect()} == expected
    left = without_leaks(docs, benchmark)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == set(range(400)) - {d for d, _ in expected}


def test_odd_rows(spark, odd_docs, no_docs):
    page = odd_docs.where("doc_id = 9").first().text
    benchmark = spark.createDataFrame([(1, None), (2, ""), (None, page), (4, page), (4, page)],
                                      "item_id bigint, text string")
    found = benchmark_leaks(odd_docs, benchmark).collect()
    # The passage stands in 9, 10, 11, the upper-case 12 and in the row without an id.
    assert {r.doc_id for r in found} == {9, 10, 11, 12, None} and {r.item_id for r in found} == {None, 4}
    assert benchmark_leaks(no_docs, benchmark).count() == 0
    assert benchmark_leaks(odd_docs, benchmark.limit(0)).count() == 0
    assert without_leaks(odd_docs, benchmark.limit(0)).count() == odd_docs.count()


def test_generated_documents(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet")
    benchmark = spark.read.parquet(f"{mid_dir}/benchmark.parquet")
    texts = {r.doc_id: " ".join(r.text.split()) for r in docs.collect()}
    items = {r.item_id: " ".join(r.text.split()) for r in benchmark.collect()}
    copies = {(d, i) for d, t in texts.items() for i, x in items.items() if x in t}
    found = {(r.doc_id, r.item_id) for r in benchmark_leaks(docs, benchmark).collect()}
    assert copies and copies <= found


def test_copies_of_thousands_of_items_are_found(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet").limit(200).cache()
    texts = {r.doc_id: " ".join(r.text.split()) for r in docs.collect()}
    rng = random.Random(4)
    items = []
    while len(items) < 4000:
        words = rng.choice(list(texts.values())).split()
        at = rng.randrange(len(words) + 1)
        if len(words) >= at + 15:
            items.append(" ".join(words[at:at + rng.randint(15, 60)]))
    copies = {(d, i) for d, t in texts.items() for i, x in enumerate(items) if f" {x} " in f" {t} "}
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    found = {(r.doc_id, r.item_id) for r in benchmark_leaks(docs, benchmark).collect()}
    assert len(copies) >= 4000 and copies <= found


def reworded(item, rng, part):
    """An item with some of its words replaced; its last sentence, the answer, stays."""
    *start, answer = item.split(". ")
    words = ". ".join(start).split()
    for i in rng.sample(range(len(words)), int(part * len(words))):
        words[i] = sentence(rng, 1)
    return " ".join(words) + ". " + answer


@pytest.mark.parametrize("part,recall", [(0, 0.98), (0.15, 0.95), (0.4, 0.9)])
def test_latent_search_alone_tells_thousands_of_items_apart(spark, monkeypatch, part, recall):
    rng = random.Random(31)
    vocabulary = sentence(rng, 5000).split()
    frequent = [1 / (k + 5) for k in range(len(vocabulary))]

    def prose(n):
        return " ".join(rng.choices(vocabulary, frequent, k=n))

    items = [f"{prose(rng.randint(12, 40))}. {prose(6)}" for _ in range(4000)]
    texts = [f"{prose(rng.randint(0, 60))} {reworded(items[i], rng, part)} {prose(rng.randint(0, 60))}" for i in range(800)]
    texts += [prose(80) for _ in range(400)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    monkeypatch.setattr(decontamination, "rare_word_places", lambda words, rare: iter(()))
    space = decontamination.latent_space(frame(spark, texts).select("text"), benchmark.select("text"))
    known = decontamination.prepared(list(zip(range(4000), items, [None] * 4000)), space)
    found = {(doc, item) for doc, item, _, _ in decontamination.found_in(pa.array(texts), known)}
    assert len(found & {(i, i) for i in range(800)}) >= recall * 800
    assert not any(doc >= 800 for doc, _ in found)


def test_blocks_of_items_find_the_same(spark, monkeypatch):
    rng = random.Random(3)
    items = [sentence(rng, 20) for _ in range(12)]
    docs = frame(spark, [sentence(rng, 30) + " " + items[i % 15] if i % 15 < 12 else sentence(rng, 40) for i in range(45)])
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    whole = sorted(map(tuple, benchmark_leaks(docs, benchmark).collect()))
    monkeypatch.setattr(decontamination, "ITEMS", 5)
    assert sorted(map(tuple, benchmark_leaks(docs, benchmark).collect())) == whole and len(whole) == 36
    assert {r.doc_id % 15 for r in without_leaks(docs, benchmark).collect()} == {12, 13, 14}


def test_items_that_many_documents_hold_are_found(spark):
    rng = random.Random(12)
    item = sentence(rng, 20)
    benchmark = spark.createDataFrame([(0, item)], "item_id bigint, text string")
    for count in (6, 300):
        texts = [sentence(rng, 40) + (f" {item} " if i % 3 == 0 else " ") + sentence(rng, 40) for i in range(count)]
        assert {r.doc_id for r in benchmark_leaks(frame(spark, texts), benchmark).collect()} == {*range(0, count, 3)}
        texts = [item if i % 3 == 0 else sentence(rng, 40) for i in range(count)]
        assert {r.doc_id for r in benchmark_leaks(frame(spark, texts), benchmark).collect()} == {*range(0, count, 3)}
