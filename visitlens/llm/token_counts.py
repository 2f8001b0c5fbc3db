"""Exact token counts at every prefix of a text, kept as a running table.

White space that follows other text always opens a new piece for a byte-level
BPE tokenizer, so the tokens of the pieces are independent and the count at a
piece's end is the count at its start plus its own tokens.  This recurrence
gives a table of counts for each document.  Inside one piece the count at every
byte comes from a second recurrence over the merge rules: the last token of an
encoded prefix is the one vocabulary entry that may stand behind the last token
of what is left.  Truncation and budget questions read the table.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.llm.words import Texts, _IS_SPACE, names_of, pieces, texts_of
from visitlens.sources.tables import read_parquet_table

#: Documents of more tokens than this are marked.
TOKEN_LIMIT = 512
#: Tokens of distinct pieces that a worker keeps before it starts its memory anew.
REMEMBERED_TOKENS = 6_000_000

#: Pieces handed to the tokenizer as one text; it is fastest on short ones.
_JOINED = 64
#: Texts encoded in one call; what the tokenizer returns takes a hundred bytes a token until it is read.
_AT_ONCE = 128

_MAY_BE_SPACE = _IS_SPACE.copy()
_MAY_BE_SPACE[0x1C:0x20] = True
_SPACE_LEADS = np.zeros(256, dtype=bool)
_SPACE_LEADS[[0xC2, 0xE1, 0xE2, 0xE3]] = True
# UTF-8 forms of the white space outside ASCII.
_WIDE_SPACES = [chr(x).encode() for x in (0x85, 0xA0, 0x1680, 0x180E, *range(0x2000, 0x200B), 0x2028, 0x2029,
                                          0x202F, 0x205F, 0x3000)]


def _any_space(data: np.ndarray) -> np.ndarray:
    """Bytes of characters that some tokenizer might take for white space."""
    found = _MAY_BE_SPACE[data]
    leads = np.flatnonzero(_SPACE_LEADS[data])
    if len(leads):
        after = np.append(data, [0, 0]).astype(np.uint32)
        code = (after[leads] << 16) | (after[leads + 1] << 8) | after[leads + 2]
        for space in _WIDE_SPACES:
            shift = 8 * (3 - len(space))
            here = leads[code >> shift == int.from_bytes(space)]
            for i in range(len(space)):
                found[here + i] = True
    return found


@dataclass(frozen=True)
class Encoded:
    """Tokens of a batch of texts, and the ends of pieces with the tokens up to them.

    Text ``i`` has ``ids[bounds[i]:bounds[i + 1]]`` and the pieces
    ``piece_bounds[i]:piece_bounds[i + 1]``; piece ends are byte offsets in the text.
    """

    ids: np.ndarray
    bounds: np.ndarray
    piece_ends: np.ndarray
    piece_tokens: np.ndarray
    piece_bounds: np.ndarray


class PieceEncoder:
    """Encodes batches of texts, running the tokenizer once for each distinct piece."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark gives each task its core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
        for token, number in vocabulary.items():
            self.token_bytes[number] = len(token)  # a byte-level entry has one character a byte
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.first = self.counts = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, names: np.ndarray, ids: np.ndarray, counts: np.ndarray) -> None:
        """Remember the tokens of new pieces, in the order of their names."""
        known = np.concatenate([self.known, names])
        order = np.argsort(known, kind="stable")
        self.known = known[order]
        self.first = np.concatenate([self.first, len(self.ids) + np.cumsum(counts) - counts])[order]
        self.counts = np.concatenate([self.counts, counts])[order]
        self.ids = np.concatenate([self.ids, ids])

    def _encode_each(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, dtype=np.uint32) for k in range(0, len(texts), _AT_ONCE)
                for x in self.tokenizer.encode_batch(texts[k:k + _AT_ONCE], add_special_tokens=False)]

    def _distinct(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                  blank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of the given pieces one after another, and how many each has."""
        spaced = _IS_SPACE[data[starts]] & ~blank[ends - 1]
        counts = np.zeros(len(starts), dtype=np.int64)
        joined = np.flatnonzero(spaced)
        parts, order = [], []
        buffer = data.tobytes()
        # Pieces that open with white space keep their tokens when they follow one another.
        for k in range(0, len(joined), _JOINED):
            some = joined[k:k + _JOINED]
            text = b"".join([buffer[a:b] for a, b in zip(starts[some].tolist(), ends[some].tolist())])
            parts.append(text.decode("utf-8", "replace"))
            order.append(some)
        alone = np.flatnonzero(~spaced)
        parts += [buffer[a:b].decode("utf-8", "replace") for a, b in zip(starts[alone].tolist(), ends[alone].tolist())]
        ids = self._encode_each(parts)
        for some, own in zip(order, ids):
            reach = np.cumsum(self.token_bytes[own])
            upto = np.searchsorted(reach, np.cumsum(ends[some] - starts[some]), side="left") + 1
            counts[some] = np.diff(upto, prepend=0)
        counts[alone] = [len(x) for x in ids[len(order):]]
        flat = np.concatenate(ids) if ids else np.zeros(0, np.uint32)
        # Bring the tokens back to the order of the pieces.
        sequence = np.concatenate([*order, alone]) if len(starts) else np.zeros(0, np.int64)
        first = np.zeros(len(starts), dtype=np.int64)
        first[sequence] = np.cumsum(counts[sequence]) - counts[sequence]
        return flat[_spans(first, counts)], counts

    def encode(self, texts: Texts) -> Encoded:
        data, offsets, count = texts.data, texts.offsets, len(texts)
        if not len(data):
            none = np.zeros(0, np.int64)
            zeros = np.zeros(count + 1, np.int64)
            return Encoded(np.zeros(0, np.uint32), zeros, none, none, zeros)
        blank = _any_space(data)
        begins = _IS_SPACE[data]
        begins[1:] &= ~blank[:-1]
        begins[offsets[:-1][np.diff(offsets) > 0]] = True
        starts = np.flatnonzero(begins)
        ends = np.append(starts[1:], len(data))
        names = names_of(data, starts, ends)
        names, sample, which = np.unique(names, return_index=True, return_inverse=True)
        if len(self.ids) > REMEMBERED_TOKENS:
            self._forget()
        at = np.minimum(np.searchsorted(self.known, names), max(0, len(self.known) - 1))
        new = self.known[at] != names if len(self.known) else np.ones(len(names), dtype=bool)
        self._learn(names[new], *self._distinct(data, starts[sample[new]], ends[sample[new]], blank))
        which = np.searchsorted(self.known, names)[which]
        piece_counts = self.counts[which]
        piece_bounds = np.searchsorted(starts, offsets)
        total = np.concatenate([[0], np.cumsum(piece_counts)])
        bounds = total[piece_bounds]
        owner = np.repeat(np.arange(count), np.diff(piece_bounds))
        return Encoded(self.ids[_spans(self.first[which], piece_counts)], bounds, ends - offsets[owner],
                       total[1:] - bounds[owner], piece_bounds)


def _spans(first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Indices of the ranges that begin at ``first`` and hold ``counts`` items, one after another."""
    total = int(counts.sum())
    return np.repeat(first - (np.cumsum(counts) - counts), counts) + np.arange(total)


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> PieceEncoder:
    """One encoder for each Python worker and tokenizer file."""
    return PieceEncoder(path)


class PrefixCounter:
    """Token counts at every byte of one piece of text, by the recurrence over last tokens."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        tokenizer = Tokenizer.from_file(path)
        self.model = tokenizer.model
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str
        self.spell = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.vocabulary = tokenizer.get_vocab(with_added_tokens=False)
        self.longest = max(map(len, self.vocabulary))
        self.fits = functools.lru_cache(maxsize=1 << 16)(self._fits)

    def _fits(self, left: str, right: str) -> bool:
        """Whether the tokenizer leaves these two entries as they are when they meet."""
        return [x.value for x in self.model.tokenize(left + right)] == [x for x in (left, right) if x]

    def counts(self, spelled: str) -> list[int]:
        """Tokens of each prefix of a piece written in the tokenizer's byte alphabet."""
        counts, last = [0], [""]
        for end in range(1, len(spelled) + 1):
            for start in range(max(0, end - self.longest), end):
                token = spelled[start:end]
                if token in self.vocabulary and self.fits(last[start], token):
                    counts.append(counts[start] + 1)
                    last.append(token)
                    break
        return counts

    def count(self, text: str) -> int:
        """Tokens of a text, from the tables of its pieces."""
        return sum(self.counts(piece)[-1] for piece, _ in self.split(text)) if text else 0


def tokens_up_to(text: str, ends: list[int], tokens: list[int], n_chars: int, counter: PrefixCounter) -> int:
    """Exact token count of ``text[:n_chars]``, reading the document's table and one piece."""
    at = len(text[:n_chars].encode())
    k = int(np.searchsorted(ends, at, side="right"))
    start, before = (ends[k - 1], tokens[k - 1]) if k else (0, 0)
    return before + counter.count(text.encode()[start:at].decode())


def longest_within(text: str, ends: list[int], tokens: list[int], budget: int, counter: PrefixCounter) -> int:
    """Characters of the longest prefix of ``text`` with at most ``budget`` tokens.

    Reads the document's table and one piece: no prefix that goes beyond the first
    piece over the budget can be within it, while a longer prefix inside that piece
    may have fewer tokens than a shorter one.
    """
    k = int(np.searchsorted(tokens, budget, side="right"))
    start, before = (ends[k - 1], tokens[k - 1]) if k else (0, 0)
    data = text.encode()
    whole = len(data[:start].decode())
    piece = data[start:ends[k]].decode() if k < len(ends) else ""
    # No token has more bytes than the longest entry, so longer prefixes need not be tried.
    piece = piece[:max(0, budget - before) * counter.longest]
    return whole + next((n for n in range(len(piece), 0, -1) if before + counter.count(piece[:n]) <= budget), 0)


def default_tokenizer() -> str:
    """The tokenizer file used unless a caller names another."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def prefix_token_counts(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                        tables: bool = True) -> DataFrame:
    """Token counts of every document and, with ``tables``, at every piece end.

    Returns ``doc_id``, ``n_bytes``, ``n_tokens`` and the arrays ``piece_ends``
    (byte offsets) and ``piece_tokens`` (tokens up to there).  A NULL text
    counts as empty: no bytes, no tokens, empty arrays.  Repeated rows give
    repeated results, and other columns are ignored.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"doc_id {kind}, n_bytes bigint, n_tokens bigint"
    if tables:
        schema += ", piece_ends array<int>, piece_tokens array<int>"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = texts_of(batch.column(1))
            for first, last, part in pieces(texts):
                found = encoder(tokenizer_path).encode(part)
                columns = [batch.column(0).slice(first, last - first), pa.array(np.diff(part.offsets)),
                           pa.array(np.diff(found.bounds))]
                if tables:
                    bounds = pa.array(found.piece_bounds.astype(np.int32))
                    columns += [pa.ListArray.from_arrays(bounds, pa.array(x.astype(np.int32)))
                                for x in (found.piece_ends, found.piece_tokens)]
                yield pa.RecordBatch.from_arrays(columns, names=[x.split()[0] for x in schema.split(", ")])

    return docs.select(F.col(id_col), F.col(text_col).cast("string")).mapInArrow(count, schema)


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: bytes, tokens, whether it is over the token limit, and the table of counts at piece ends."""
    counts = prefix_token_counts(read_parquet_table(spark, sf_dir, "documents"), default_tokenizer())
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
                         "piece_ends", "piece_tokens")
