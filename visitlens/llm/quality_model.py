"""Score texts for quality with pooled random-indexing vectors and a small network.

Random indexing gives every word a sparse random vector and adds up, over the
whole corpus, those of the words around it; words used alike end up with like
vectors.  Each word also counts by its shape (``Word,`` or ``word***``), which
carries rare words.  A text is the mean of its words' vectors.  A network of two
layers, trained on labelled texts and calibrated by a temperature, gives the
probability that the text is good.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.llm.matrices import matrix_sum
from visitlens.llm.words import Texts, names_of, owners, pieces, texts_of, words_of
from visitlens.sources.tables import read_parquet_table

#: Words share this many vectors by their names; half of them are for shapes.
VECTORS = 1 << 14
WIDTH = 32
#: Words on either side that count as context.
REACH = 2
#: Labelled documents that the network learns from at most, drawn by a hash of their ids.
TRAINING_ROWS = 20_000
HIDDEN = 32
#: Scores from here on count as good.
GOOD = 0.3

_FORM = np.arange(256, dtype=np.uint8)
_FORM[ord("A"):ord("Z") + 1] = ord("A")
_FORM[ord("a"):ord("z") + 1] = ord("a")
_FORM[0x80:] = ord("a")
_FORM[ord("0"):ord("9") + 1] = ord("0")


def terms_of(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Vector numbers of each word and of its shape, and where each text's words begin."""
    words = words_of(texts)
    half = np.uint64(VECTORS // 2)
    if not len(words.names):
        none = np.zeros(0, np.int64)
        return none, none, words.bounds
    form = _FORM[texts.data]
    keep = np.ones(len(form), dtype=bool)
    keep[1:] = form[1:] != form[:-1]
    keep[words.starts] = True
    place = np.concatenate([[0], np.cumsum(keep)])
    shapes = names_of(form[keep], place[words.starts], place[words.ends])
    return ((words.names % half).astype(np.int64), (shapes % half + half).astype(np.int64), words.bounds)


def _random_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Two places in each sparse random vector; the first holds 1 and the second -1."""
    rng = np.random.default_rng(17)
    first = rng.integers(0, WIDTH, VECTORS)
    return first, (first + rng.integers(1, WIDTH, VECTORS)) % WIDTH


def context_vectors(docs: DataFrame) -> np.ndarray:
    """The vectors of all words and shapes, from every text of the one-column frame ``docs``."""
    plus, minus = _random_vectors()

    def add(total: np.ndarray, batch: pa.RecordBatch) -> None:
        for _, _, part in pieces(texts_of(batch.column(0)), 1 << 20):
            words, shapes, bounds = terms_of(part)
            docs_of = owners(bounds)
            for step in range(1, REACH + 1):
                near = docs_of[step:] == docs_of[:-step]
                left, right = words[:-step][near], words[step:][near]
                for terms, context in ((words[step:][near], left), (words[:-step][near], right),
                                       (shapes[step:][near], shapes[:-step][near]),
                                       (shapes[:-step][near], shapes[step:][near])):
                    total += (np.bincount(terms * WIDTH + plus[context], minlength=total.size)
                              - np.bincount(terms * WIDTH + minus[context], minlength=total.size)).reshape(total.shape)

    vectors = matrix_sum(docs, (VECTORS, WIDTH), add)
    # A word's own share keeps apart words that no text puts into a context.
    rows = np.arange(VECTORS)
    vectors[rows, plus] += 1
    vectors[rows, minus] -= 1
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def pooled(texts: Texts, vectors: np.ndarray) -> np.ndarray:
    """One row for each text: mean vectors of words and shapes, repeated neighbours, and length."""
    out = np.zeros((len(texts), 2 * WIDTH + 2), dtype=np.float32)
    for first, last, part in pieces(texts, 1 << 20):
        words, shapes, bounds = terms_of(part)
        count = np.diff(bounds)
        filled = np.flatnonzero(count)
        rows = out[first:last]
        if len(filled):
            at = bounds[filled]
            same = np.zeros(len(words), dtype=np.float32)
            same[1:] = words[1:] == words[:-1]
            same[at] = 0
            rows[filled, :WIDTH] = np.add.reduceat(vectors[words], at)
            rows[filled, WIDTH:2 * WIDTH] = np.add.reduceat(vectors[shapes], at)
            rows[filled, 2 * WIDTH] = np.add.reduceat(same, at)
            rows[filled] /= count[filled, None]
        rows[:, -1] = np.log1p(count)
    return out


@dataclass(frozen=True)
class Network:
    """Two layers over standardised inputs; ``temperature`` softens the odds."""

    mean: np.ndarray
    scale: np.ndarray
    inner: np.ndarray
    outer: np.ndarray
    temperature: float = 1.0

    def odds(self, rows: np.ndarray) -> np.ndarray:
        hidden = np.tanh(_with_one((rows - self.mean) / self.scale) @ self.inner)
        return _with_one(hidden) @ self.outer

    def scores(self, rows: np.ndarray) -> np.ndarray:
        return _sigmoid(self.odds(rows) / self.temperature)


def _with_one(rows: np.ndarray) -> np.ndarray:
    return np.concatenate([rows, np.ones((len(rows), 1), rows.dtype)], axis=1)


def _sigmoid(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def _loss(odds: np.ndarray, labels: np.ndarray) -> float:
    return float(np.mean(np.logaddexp(0, -odds * (2 * labels - 1))))


def trained(rows: np.ndarray, labels: np.ndarray, epochs: int = 60, batch: int = 256) -> Network:
    """Train on four fifths of the rows and set the temperature on the rest."""
    rng = np.random.default_rng(5)
    width = rows.shape[1]
    scale = np.maximum(rows.std(axis=0), 1e-3) if len(rows) else np.ones(width)
    mean = rows.mean(axis=0) if len(rows) else np.zeros(width)
    inner = rng.normal(0, width ** -0.5, (width + 1, HIDDEN))
    # Start from the labels' share, which is also the answer when one class is missing.
    share = (labels.sum() + 1) / (len(labels) + 2)
    outer = np.append(np.zeros(HIDDEN), np.log(share / (1 - share)))
    order = rng.permutation(len(rows))
    held, used = order[:len(rows) // 5], order[len(rows) // 5:]
    if len(held) == 0 or len(np.unique(labels[used])) < 2:
        return Network(mean, scale, inner, outer)
    inputs = _with_one((rows - mean) / scale)
    weights, moments = [inner, outer], [(np.zeros_like(x), np.zeros_like(x)) for x in (inner, outer)]
    step = 0
    for _ in range(epochs):
        rng.shuffle(used)
        for k in range(0, len(used), batch):
            some = used[k:k + batch]
            hidden = _with_one(np.tanh(inputs[some] @ weights[0]))
            error = (_sigmoid(hidden @ weights[1]) - labels[some]) / len(some)
            back = error[:, None] * weights[1][:-1] * (1 - hidden[:, :-1] ** 2)
            step += 1
            for i, slope in enumerate((inputs[some].T @ back + 1e-5 * weights[0], hidden.T @ error)):
                first, second = moments[i]
                first += 0.1 * (slope - first)
                second += 0.001 * (slope ** 2 - second)
                weights[i] = weights[i] - 0.003 * (first / (1 - 0.9 ** step)) / (
                    np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    network = Network(mean, scale, *weights)
    odds = network.odds(rows[held])
    best = min(np.geomspace(0.25, 8, 41), key=lambda t: _loss(odds / t, labels[held]))
    return Network(mean, scale, *weights, float(best))


def labelled_rows(docs: DataFrame, labels: DataFrame, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pooled vectors and labels of a sample of at most TRAINING_ROWS labels with their documents."""
    chosen = labels.where("label IS NOT NULL AND doc_id IS NOT NULL").orderBy(F.xxhash64("doc_id", "label")).limit(
        TRAINING_ROWS)

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pooled(texts_of(batch.column(0)), vectors)
            values = pa.array([x.tobytes() for x in rows], pa.binary())
            yield pa.RecordBatch.from_arrays([values, batch.column(1)], names=["row", "label"])

    found = docs.join(F.broadcast(chosen), "doc_id").select("text", F.col("label").cast("double").alias("label"))
    found = found.mapInArrow(pool, "row binary, label double").orderBy("row", "label").collect()
    rows = np.frombuffer(b"".join(r.row for r in found), np.float32).reshape(-1, 2 * WIDTH + 2).astype(np.float64)
    return rows, np.array([r.label for r in found])


def quality_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "quality") -> DataFrame:
    """Score every document; learn from all rows of ``labels`` that the training sample takes.

    Returns ``doc_id`` and ``score``, from 0 to 1 and higher for label 1.  Word
    vectors come from all texts.  A NULL text counts as empty and has a score
    too.  Without labels of both kinds, every score is near the share of label 1.
    Repeated rows give repeated results, and other columns are ignored.
    """
    chosen = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    vectors = context_vectors(chosen.select("text"))
    known = labels.select(F.col(id_col).alias("doc_id"), F.col(label_col).alias("label"))
    network = trained(*labelled_rows(chosen, known, vectors))
    kind = chosen.schema["doc_id"].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pooled(texts_of(batch.column(1)), vectors)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(network.scores(rows))],
                                             names=["doc_id", "score"])

    return chosen.mapInArrow(score, f"doc_id {kind}, score double")


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A quality score for every document; a fifth of the ids is held out from learning."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    labels = read_parquet_table(spark, sf_dir, "labels").where(~held_out)
    scores = quality_scores(read_parquet_table(spark, sf_dir, "documents"), labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= GOOD).cast("int").alias("predicted"))
