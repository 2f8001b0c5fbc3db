"""Tell the language of a text from averaged vectors of its subwords.

Letters in a row (two to four bytes, with the edge of a word counting as one)
are hashed to vectors.  A text is the mean of its subwords' vectors, and a linear
layer with a softmax turns the mean into a probability for each language.
Vectors and layer are learned together by stochastic gradient descent on short
passages, so that short texts work too.  Whole texts kept from learning then set
the temperature of the softmax and the probability below which a prediction is
not to be trusted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.llm.words import Texts, pieces, texts_of
from visitlens.sources.tables import read_parquet_table

#: Subwords share this many vectors by their hashes.
VECTORS = 1 << 15
WIDTH = 16
#: Labelled texts that the model learns from, drawn by a hash of their ids, in equal parts for each language.
TRAINING_TEXTS = 4000
#: Languages that are learned at most, the most frequent ones.
LANGUAGES = 500
#: Passages taken from a drawn text, spread over all of it, and the bytes of each.
PASSAGES, PASSAGE_BYTES = 4, 160
#: Share of accepted predictions that must be right.
ACCURACY = 0.99
#: Stands for a text without letters.
UNKNOWN = "und"

_SPACE = 0x20
_LETTERS = np.full(256, _SPACE, dtype=np.uint8)
for _range in (range(ord("a"), ord("z") + 1), range(0x80, 0x100)):
    _LETTERS[_range] = _range
_LETTERS[ord("A"):ord("Z") + 1] = _LETTERS[ord("a"):ord("z") + 1]

_DRAW = 1 << 30


def subwords(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Vector numbers of all subwords of lower-case texts, and where each text's begin."""
    count = len(texts)
    # A space stands before each text and after the last.
    letters = np.full(len(texts.data) + count + 4, _SPACE, dtype=np.uint8)
    begins = texts.offsets + np.arange(count + 1)
    inside = np.ones(len(letters), dtype=bool)
    inside[begins] = False
    inside[begins[-1]:] = False
    letters[inside] = _LETTERS[texts.data]
    size = int(begins[-1])
    is_letter = letters != _SPACE
    code = letters[:size].astype(np.uint32)
    places, numbers = [], []
    whole = np.ones(size, dtype=bool)  # no space inside
    for width in (2, 3, 4):
        code |= letters[width - 1:size + width - 1].astype(np.uint32) << np.uint32(8 * (width - 1))
        if width > 2:
            whole &= is_letter[width - 2:size + width - 2]
        at = np.flatnonzero(whole & (is_letter[:size] | is_letter[1:size + 1]))
        hashed = (code[at] + np.uint32(width)) * np.uint32(0x9E3779B1)
        hashed ^= hashed >> np.uint32(15)
        numbers.append((hashed * np.uint32(0x85EBCA77)) >> np.uint32(32 - VECTORS.bit_length() + 1))
        places.append(np.searchsorted(at, begins))
    parts = []
    for i in range(count):
        parts += [x[p[i]:p[i + 1]] for x, p in zip(numbers, places)]
    bounds = np.sum(places, axis=0)
    return (np.concatenate(parts) if parts else np.zeros(0, np.uint32)).astype(np.int32), bounds


@dataclass(frozen=True)
class LanguageModel:
    """Subword vectors and a linear layer; predictions below ``floor`` are not to be trusted."""

    languages: list[str]
    vectors: np.ndarray
    layer: np.ndarray
    temperature: float = 1.0
    floor: float = 0.0

    def odds(self, texts: Texts) -> np.ndarray:
        """One row of log odds for each text."""
        means = np.zeros((len(texts), WIDTH), dtype=np.float32)
        for first, last, part in pieces(texts, 1 << 19):
            numbers, bounds = subwords(part)
            filled = np.flatnonzero(np.diff(bounds))
            if len(filled):
                sums = np.add.reduceat(self.vectors[numbers], bounds[filled], axis=0)
                means[first + filled] = sums / np.diff(bounds)[filled, None]
        return means @ self.layer

    def probabilities(self, odds: np.ndarray) -> np.ndarray:
        return _softmax(odds.astype(np.float64) / self.temperature)


def _softmax(odds: np.ndarray) -> np.ndarray:
    out = np.exp(odds - odds.max(axis=1, keepdims=True))
    return out / out.sum(axis=1, keepdims=True)


def trained(languages: list[str], passages: list[np.ndarray], labels: np.ndarray, epochs: int = 3, batch: int = 64,
            least_steps: int = 500, rate: float = 2.0) -> LanguageModel:
    """Learn from subwords of passages by stochastic gradient descent; few passages are seen more often."""
    rng = np.random.default_rng(3)
    vectors = rng.uniform(-1 / WIDTH, 1 / WIDTH, (VECTORS, WIDTH)).astype(np.float32)
    layer = np.zeros((WIDTH, len(languages)), dtype=np.float32)
    order = np.array([i for i, x in enumerate(passages) if len(x)], dtype=np.int64)
    steps = max(least_steps, epochs * -(-len(order) // batch))
    for step in range(steps if len(order) else 0):
        start = step * batch % len(order)
        if start < batch:
            rng.shuffle(order)
        some = order[start:start + batch]
        sizes = np.array([len(passages[i]) for i in some])
        numbers = np.concatenate([passages[i] for i in some])
        means = np.add.reduceat(vectors[numbers], np.cumsum(sizes) - sizes, axis=0) / sizes[:, None]
        error = _softmax(means @ layer)
        error[np.arange(len(some)), labels[some]] -= 1
        speed = rate * (1 - step / steps) / len(some)
        back = (error @ layer.T / sizes[:, None]).astype(np.float32)
        layer -= (speed * (means.T @ error)).astype(np.float32)
        # A vector moves by the sum of what all its uses ask for; each text counts in full.
        np.add.at(vectors, numbers, np.repeat(-speed * len(some) * back, sizes, axis=0))
    return LanguageModel(languages, vectors, layer)


def calibrated(model: LanguageModel, odds: np.ndarray, labels: np.ndarray, accuracy: float = ACCURACY) -> LanguageModel:
    """Set the temperature by known texts, and the least floor above which ``accuracy`` of them are right."""
    if not len(odds):
        return model

    def loss(temperature: float) -> float:
        chances = _softmax(odds.astype(np.float64) / temperature)[np.arange(len(labels)), labels]
        return -float(np.log(np.maximum(chances, 1e-12)).mean())

    model = replace(model, temperature=float(min(np.geomspace(0.05, 20, 61), key=loss)))
    chances = model.probabilities(odds)
    best = chances.max(axis=1)
    order = np.argsort(-best, kind="stable")
    right = np.cumsum((chances.argmax(axis=1) == labels)[order]) / np.arange(1, len(order) + 1)
    good = np.flatnonzero(right >= accuracy)
    if len(good) == len(order) or (len(good) and good[-1] == len(order) - 1):
        return model
    return replace(model, floor=float(best[order[good[-1]]]) if len(good) else 1.0)


def _passages(texts: Texts, i: int) -> list[bytes]:
    """Short passages spread over all of a text; a short text is one passage."""
    start, end = int(texts.offsets[i]), int(texts.offsets[i + 1])
    spare = end - start - PASSAGE_BYTES
    begins = [start] if spare <= 0 else sorted({start + spare * k // (PASSAGES - 1) for k in range(PASSAGES)})
    return [texts.data[x:min(end, x + PASSAGE_BYTES)].tobytes() for x in begins]


def learned(docs: DataFrame, accuracy: float = ACCURACY) -> LanguageModel:
    """Learn from a frame of ``doc_id``, lower-case ``text`` and ``lang``.

    A fifth of the drawn texts sets the temperature and the floor.
    """
    known = docs.where("lang IS NOT NULL AND text IS NOT NULL")
    counts = known.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(LANGUAGES).collect()
    languages = sorted(r["lang"] for r in counts)
    if not languages:
        return LanguageModel([], np.zeros((VECTORS, WIDTH), np.float32), np.zeros((WIDTH, 0), np.float32))
    share = -(-TRAINING_TEXTS // len(languages))
    rates = F.create_map(*[x for r in counts for x in (F.lit(r["lang"]), F.lit(int(_DRAW * min(1, share / r["count"]))))])
    number = {name: i for i, name in enumerate(languages)}
    draw = F.xxhash64("doc_id", F.lit(11))
    drawn = known.withColumn("draw", draw).where(F.pmod("draw", F.lit(_DRAW)) < rates[F.col("lang")])
    held = F.pmod(F.shiftright("draw", 32), F.lit(5)) == 0

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = texts_of(batch.column(0))
            found = [(number[lang], draw, passage) for i, (lang, draw) in enumerate(
                zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())) for passage in _passages(texts, i)]
            yield pa.RecordBatch.from_pylist([{"label": a, "draw": b, "passage": c} for a, b, c in found], kind)

    kind = pa.schema([("label", pa.int32()), ("draw", pa.int64()), ("passage", pa.binary())])
    rows = drawn.where(~held).select("text", "lang", "draw").mapInArrow(cut, "label int, draw bigint, passage binary")
    rows = rows.orderBy("draw", "label", "passage").limit(2 * PASSAGES * TRAINING_TEXTS).collect()
    data = np.frombuffer(b"".join(r["passage"] for r in rows), np.uint8)
    numbers, bounds = subwords(Texts(data, np.cumsum([0, *(len(r["passage"]) for r in rows)])))
    model = trained(languages, np.split(numbers, bounds[1:-1]) if rows else [], np.array([r["label"] for r in rows]))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            odds = model.odds(texts_of(batch.column(0)))
            labels = [number[x] for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(labels, pa.int32()), batch.column(2),
                                              pa.array([x.tobytes() for x in odds], pa.binary())],
                                             names=["label", "draw", "odds"])

    tests = drawn.where(held).select("text", "lang", "draw").mapInArrow(weigh, "label int, draw bigint, odds binary")
    tests = tests.orderBy("draw", "label", "odds").limit(TRAINING_TEXTS).collect()
    odds = np.frombuffer(b"".join(r["odds"] for r in tests), np.float32).reshape(len(tests), len(languages))
    return calibrated(model, odds, np.array([r["label"] for r in tests], dtype=np.int64), accuracy)


def languages_of(docs: DataFrame, learn_from: Column | None = None, id_col: str = "doc_id", text_col: str = "text",
                 lang_col: str = "lang", accuracy: float = ACCURACY) -> DataFrame:
    """The language of every text, learned from the rows that ``learn_from`` selects (all by default).

    Returns ``doc_id``, ``lang_pred``, ``score`` (the probability of that
    language) and ``accepted``: whether the score reaches the level from which
    ``accuracy`` of the known texts were told right.  A NULL text, one without any
    letter, or a lack of known languages gives ``und``, a score of 0 and no
    acceptance.  Rows without a language are predicted but not learned from.
    Repeated rows give repeated results, and other columns are ignored.
    """
    text = F.col(text_col).cast("string")
    chosen = docs.select(F.col(id_col).alias("doc_id"), F.lower(text).alias("text"),
                         F.col(lang_col).cast("string").alias("lang"),
                         F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("readable"),
                         F.coalesce(F.lit(True) if learn_from is None else learn_from, F.lit(False)).alias("known"))
    model = learned(chosen.where("known").select("doc_id", "text", "lang"), accuracy)
    names = np.array([*model.languages, UNKNOWN], dtype=object)

    def tell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            readable = batch.column(2).to_numpy(zero_copy_only=False) & bool(model.languages)
            best, score = np.full(len(readable), len(names) - 1), np.zeros(len(readable))
            if readable.any():
                chances = model.probabilities(model.odds(texts_of(batch.column(1))))
                best = np.where(readable, chances.argmax(axis=1), best)
                score = np.where(readable, chances.max(axis=1), 0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names[best], pa.string()), pa.array(score),
                 pa.array(readable & (score >= model.floor))], names=["doc_id", "lang_pred", "score", "accepted"])

    kind = chosen.schema["doc_id"].dataType.simpleString()
    return chosen.select("doc_id", "text", "readable").mapInArrow(
        tell, f"doc_id {kind}, lang_pred string, score double, accepted boolean")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document; a quarter of the ids is held out from learning."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    found = languages_of(read_parquet_table(spark, sf_dir, "documents"), learn_from=~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")
