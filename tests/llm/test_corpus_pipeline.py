"""The whole pipeline on generated and odd documents."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from visitlens.llm import decontamination


def test_stages_narrow_the_documents(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet")
    counts = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, mid_dir).checkpoint()
        assert left.columns == docs.columns
        assert left.where("n_chars != length(text)").count() == 0
        counts.append(left.count())
        docs = left
    assert counts == sorted(counts, reverse=True) and counts[-1] > counts[0] / 2


def test_run_packs_what_is_left(spark, small_dir):
    rows = corpus_pipeline.run(spark, small_dir)
    assert rows.count() and rows.where("length > 2048").count() == 0


def test_odd_rows(spark, odd_docs, no_docs, small_dir):
    for docs in (odd_docs, no_docs):
        for _, stage in corpus_pipeline.STAGES:
            docs = stage(spark, docs, small_dir).checkpoint()


def test_benchmark_search_weighs_words_by_all_documents(spark, small_dir, monkeypatch):
    spaces, fit = [], decontamination.latent_space
    monkeypatch.setattr(decontamination, "latent_space", lambda *frames: spaces.append(fit(*frames)) or spaces[-1])
    docs = spark.range(12_000).select(F.col("id").alias("doc_id"), F.lit("one short text").alias("text"))
    assert corpus_pipeline.decontamination(spark, docs, small_dir).count() == 12_000
    # A word that no document holds weighs the logarithm of all passages, one for each document here.
    assert np.sqrt(spaces[0].energy.max()) == pytest.approx(np.log(12_000 + 2), abs=1e-12)
