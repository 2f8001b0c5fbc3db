"""Clean texts line by line, then reject documents that lose too much.

Every line is judged by itself: a menu or table row, markup debris, shouting, a
word said over and over, a label without closing punctuation, or a legal or
cookie notice.  Failing lines are removed.  A document goes when most of its
words stood in such lines, when it is very short, or when it repeats itself.

Source code is full of signs and of short lines.  Texts that mostly consist of
indented lines and of lines closed like statements only lose notices.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.llm.words import Texts, mix, names_of, owners, pieces, texts_of, window_names, words_of
from visitlens.sources.tables import read_parquet_table

#: A document needs so many words.
LEAST_WORDS = 20
#: Words in a row that must recur, and the percentage of words in such windows that fails a document.
REPEAT_WINDOW = 8
MOST_REPEATED = 30
#: A document goes when it loses more than this share of its words with its failing lines.
MOST_LOST = 0.5
#: A line fails when separators and markup make up more than this share of its characters without white space,
MOST_SYMBOLS = 0.08
#: capitals more than this share of its letters (from SHOUTED_WORDS words on),
MOST_CAPITALS = 0.7
SHOUTED_WORDS = 4
#: or words equal to the one before them more than this share of its words.
MOST_ECHOES = 0.4
#: Shorter lines without closing punctuation are labels or menu entries.
LABEL_WORDS = 4
#: A text is source code when at least so many lines, and this share of all, are indented or end like statements.
CODE_LINES = 3
CODE_SHARE = 0.5

#: Notices that are not content, in lower case.
NOTICES = (
    "all rights reserved", "licensed under", "terms of use", "terms of service", "privacy policy",
    "cookie policy", "we use cookies", "subscribe to our newsletter",
)


def _table(characters: str) -> np.ndarray:
    found = np.zeros(256, dtype=bool)
    found[[ord(x) for x in characters]] = True
    return found


_SYMBOLS = _table("#*$%&|<>")
_MARKUP = _table("#*$%&|<>{}[]\\^~_=")
_CAPITALS = _table("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_SMALL = _table("abcdefghijklmnopqrstuvwxyz")
_CLOSING = _table(".!?:;,\"')]}")
_CLOSING[0x80:] = True  # quotation marks and full stops of other scripts
_STATEMENT_END = _table(";{}")
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


@dataclass(frozen=True)
class Judged:
    """Figures for each text, and its lines with the verdict on each."""

    n_words: np.ndarray
    word_chars: np.ndarray
    n_symbols: np.ndarray
    n_dup_lines: np.ndarray
    n_repeat_words: np.ndarray
    base_failed: np.ndarray
    kept: np.ndarray
    line_starts: np.ndarray
    line_ends: np.ndarray
    line_bounds: np.ndarray
    line_failed: np.ndarray


def line_ranges(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte ranges of all lines, empty ones too, and where each text's lines begin among them."""
    breaks = np.flatnonzero(texts.data == 0x0A)
    starts = np.sort(np.concatenate([texts.offsets[:-1], breaks + 1]))
    ends = np.sort(np.concatenate([breaks, texts.offsets[1:]]))
    before = np.searchsorted(breaks, texts.offsets)
    return starts, ends, before + np.arange(len(texts) + 1)


def _sums(flags: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[ends] - total[starts]


def _seen_before(names: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each name stood earlier in its own document, and how often it stands there."""
    own = mix(names + mix(docs.astype(np.uint64) + np.uint64(1)))
    _, first, which, counts = np.unique(own, return_index=True, return_inverse=True, return_counts=True)
    return first[which] != np.arange(len(own)), counts[which]


def _is_code(data: np.ndarray, starts: np.ndarray, filled: np.ndarray, last_signs: np.ndarray, docs: np.ndarray,
             count: int) -> np.ndarray:
    """Which of ``count`` texts are source code, judged by their lines with words."""
    first, second = data[starts[filled]], data[np.minimum(starts[filled] + 1, len(data) - 1)]
    indented = (first == 0x09) | (first == 0x20) & ((second == 0x20) | (second == 0x09))
    alike = np.bincount(docs[filled[indented | _STATEMENT_END[data[last_signs]]]], minlength=count)
    return (alike >= CODE_LINES) & (alike >= CODE_SHARE * np.bincount(docs[filled], minlength=count))


def judged(texts: Texts) -> Judged:
    """Judge every text of a batch."""
    words = words_of(texts)
    count, data = len(texts), texts.data
    docs = owners(words.bounds)
    n_words = np.diff(words.bounds)
    characters = (data & 0xC0) != 0x80
    chars = np.concatenate([[0], np.cumsum(_sums(characters, words.starts, words.ends))])
    word_chars = chars[words.bounds[1:]] - chars[words.bounds[:-1]]
    n_symbols = _sums(_SYMBOLS[data], texts.offsets[:-1], texts.offsets[1:])

    # Repeated windows of words inside a text.
    rows = window_names(words.names, REPEAT_WINDOW)
    inside = np.flatnonzero(docs[:len(rows)] == docs[REPEAT_WINDOW - 1:]) if len(rows) else np.zeros(0, np.int64)
    _, times = _seen_before(rows[inside], docs[inside])
    again = inside[times > 1]
    depth = np.bincount(again, minlength=len(docs) + 1) - np.bincount(again + REPEAT_WINDOW, minlength=len(docs) + 1)
    n_repeat = np.bincount(docs[np.cumsum(depth)[:len(docs)] > 0], minlength=count)

    # Lines.
    starts, ends, bounds = line_ranges(texts)
    line_docs = owners(bounds)
    first_word = np.searchsorted(words.starts, starts)
    line_words = np.searchsorted(words.starts, ends) - first_word
    filled = np.flatnonzero(line_words)
    dup, _ = _seen_before(names_of(data, starts[filled], ends[filled]), line_docs[filled])
    n_dup = np.bincount(line_docs[filled[dup]], minlength=count)

    word_bytes = np.concatenate([[0], np.cumsum(words.ends - words.starts)])
    ink = np.maximum(1, word_bytes[first_word + line_words] - word_bytes[first_word])
    capitals = _sums(_CAPITALS[data], starts, ends)
    letters = np.maximum(1, capitals + _sums(_SMALL[data], starts, ends))
    echo = np.zeros(len(docs), dtype=bool)
    echo[1:] = words.names[1:] == words.names[:-1]
    echoes = _sums(echo, first_word, first_word + line_words)
    failed = _sums(_MARKUP[data], starts, ends) > MOST_SYMBOLS * ink
    failed |= (capitals > MOST_CAPITALS * letters) & (line_words >= SHOUTED_WORDS)
    failed |= echoes > MOST_ECHOES * line_words
    closed = np.zeros(len(starts), dtype=bool)
    closed[filled] = _CLOSING[data[words.ends[(first_word + line_words)[filled] - 1] - 1]]
    failed |= (line_words < LABEL_WORDS) & ~closed
    failed &= ~_is_code(data, starts, filled, words.ends[(first_word + line_words)[filled] - 1] - 1, line_docs,
                        count)[line_docs]
    lower = _LOWER[data].tobytes()
    for notice in NOTICES:
        at = lower.find(notice.encode())
        while at >= 0:
            line = np.searchsorted(starts, at, side="right") - 1
            failed[line] |= at + len(notice) <= ends[line]
            at = lower.find(notice.encode(), at + 1)
    failed &= line_words > 0

    lost = np.bincount(line_docs[failed], weights=line_words[failed], minlength=count)
    base_failed = (n_words < LEAST_WORDS) | (100 * n_repeat > MOST_REPEATED * n_words)
    return Judged(n_words, word_chars, n_symbols, n_dup, n_repeat, base_failed,
                  ~base_failed & (lost <= MOST_LOST * n_words), starts, ends, bounds, failed)


def line_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Figures and verdict for every document.

    Returns ``doc_id``; ``n_words``; ``word_chars``, the characters in words;
    ``n_symbols``; ``n_dup_lines``, lines equal to an earlier one;
    ``n_repeat_words``, words in windows that recur in the text; ``base_failed``;
    and ``kept``.  A NULL or empty text has no words and is not kept.  Repeated
    rows give repeated results, and other columns are ignored.
    """
    fields = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"doc_id {kind}, {', '.join(f'{x} bigint' for x in fields)}, base_failed boolean, kept boolean"

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, part in pieces(texts_of(batch.column(1))):
                found = judged(part)
                columns = [pa.array(getattr(found, x).astype(np.int64)) for x in fields]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), *columns, pa.array(found.base_failed),
                     pa.array(found.kept)], names=["doc_id", *fields, "base_failed", "kept"])

    return docs.select(F.col(id_col), F.col(text_col).cast("string")).mapInArrow(judge, schema)


def with_clean_lines(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents that are kept, all columns, their texts without the failing lines."""
    at = docs.columns.index(text_col)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, part in pieces(texts_of(batch.column(at))):
                found = judged(part)
                rows = np.flatnonzero(found.kept)
                texts = []
                for i in rows:
                    lines = slice(found.line_bounds[i], found.line_bounds[i + 1])
                    text = part.data[part.offsets[i]:part.offsets[i + 1]].tobytes()
                    if found.line_failed[lines].any():
                        own = zip(text.split(b"\n"), found.line_failed[lines].tolist())
                        text = b"\n".join(line for line, failed in own if not failed)
                    texts.append(text)
                kept = batch.slice(first, last - first).take(pa.array(rows))
                yield kept.set_column(at, text_col, pa.array(texts, pa.binary()).cast(pa.string()))

    return docs.withColumn(text_col, F.col(text_col).cast("string")).mapInArrow(clean, docs.schema)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Figures and verdict for every document of the folder."""
    return line_quality(read_parquet_table(spark, sf_dir, "documents"))
