"""Languages of texts; the languages are made up from syllables of their own."""

import random

import numpy as np
from pyspark.sql import functions as F

from tests.llm.conftest import frame
from visitlens.llm.language_id import LanguageModel, calibrated, document_languages, languages_of, subwords
from visitlens.llm.words import Texts

SYLLABLES = {"aa": "tion ing the er wh ou".split(), "bb": "sch ung für ei tz ß".split(), "cc": "漢 字 か な 交 じ".split()}


def text_in(lang, rng, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words))


def labelled(spark, n, seed=1):
    rng = random.Random(seed)
    langs = [rng.choice(["aa", "aa", "aa", "bb", "cc"]) for _ in range(n)]
    docs = frame(spark, [text_in(lang, rng, rng.choice([3, 20, 300])) for lang in langs])
    names = F.array(*[F.lit(x) for x in langs])
    return docs.withColumn("lang", names[F.col("doc_id").cast("int")]).withColumn("score", F.lit("clash"))


def test_held_out_texts_are_told_apart(spark):
    docs = labelled(spark, 300)
    found = languages_of(docs, learn_from=F.col("doc_id") % 3 != 0).where("doc_id % 3 = 0")
    rows = found.join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert len(rows) == 100
    assert np.mean([r.lang_pred == r.lang for r in rows]) >= 0.95
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_texts(spark, odd_docs, no_docs):
    known = labelled(spark, 60).select(*odd_docs.columns)
    odd = odd_docs.withColumn("doc_id", F.col("doc_id") + 1000)
    rows = languages_of(known.unionByName(odd)).collect()
    assert len(rows) == 60 + odd_docs.count()
    unread = [r for r in rows if r.lang_pred == "und"]
    assert len(unread) == 4 and all(r.score == 0 and not r.accepted for r in unread)  # NULL and three blank texts
    assert languages_of(no_docs).collect() == []
    assert {r.lang_pred for r in languages_of(odd_docs).collect()} == {"und"}  # nothing to learn from


def test_subwords_do_not_depend_on_other_texts():
    texts = [b"", b"ab c", b"9", b"abc", b"ab c"]
    numbers, bounds = subwords(Texts(np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])))
    lists = [numbers[a:b].tolist() for a, b in zip(bounds, bounds[1:])]
    # " a", "ab", "b ", " ab", "ab ", " ab " and " c", "c ", " c "
    assert [len(x) for x in lists] == [0, 9, 0, 9, 9] and lists[1] == lists[4]


def test_floor_keeps_the_promised_accuracy():
    rng = np.random.default_rng(0)
    labels = rng.integers(0, 3, 4000)
    strength = rng.uniform(0, 6, 4000)
    odds = rng.normal(0, 1.5, (4000, 3))
    odds[np.arange(4000), labels] += strength
    model = calibrated(LanguageModel(["a", "b", "c"], None, None), odds, labels, accuracy=0.97)
    chances = model.probabilities(odds)
    taken = chances.max(axis=1) >= model.floor
    assert 0.3 < taken.mean() < 1 and (chances.argmax(axis=1) == labels)[taken].mean() >= 0.97
    # Calibrated: predictions made with 60 to 80 % are right about that often.
    middle = (chances.max(axis=1) > 0.6) & (chances.max(axis=1) < 0.8)
    assert abs((chances.argmax(axis=1) == labels)[middle].mean() - 0.7) < 0.1


def test_documents_of_a_folder(spark, mid_dir):
    langs = spark.read.parquet(mid_dir + "/documents.parquet").select("doc_id", "lang")
    found = document_languages(spark, mid_dir)
    assert found.columns[:4] == ["doc_id", "held_out", "lang_pred", "score"]
    held = found.where("held_out").join(langs, "doc_id").select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert found.count() == langs.count() and held.first()[0] >= 0.98
