"""Token counts and packing against the tokenizer run on whole texts."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.conftest import frame, odd_texts
from visitlens.llm.packing import first_fit_decreasing, packed
from visitlens.llm.token_counts import (PrefixCounter, document_token_counts, longest_within, prefix_token_counts,
                                        tokens_up_to)


@pytest.fixture(scope="module")
def tokenizer(tokenizer_path):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokenizer_path)


def ids_of(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_counts_equal_the_tokenizer(odd_docs, tokenizer_path, tokenizer):
    rows = prefix_token_counts(odd_docs, tokenizer_path).collect()
    got = Counter((r.doc_id, r.n_bytes, r.n_tokens) for r in rows)
    assert got == Counter((r.doc_id, len((r.text or "").encode()), len(ids_of(tokenizer, r.text)))
                          for r in odd_docs.collect())
    assert all((r.piece_tokens or [0])[-1] == r.n_tokens for r in rows)


def test_every_prefix_is_exact(spark, tokenizer_path, tokenizer):
    counter = PrefixCounter(tokenizer_path)
    texts = ["It's  a prefix,\n\nisn't it? 12345 ünï", " antidisestablishmentarianism!!! ...", "tab\tand  spaces  "]
    for row in prefix_token_counts(frame(spark, texts), tokenizer_path).collect():
        text = texts[row.doc_id]
        for n in range(len(text) + 1):
            expected = len(ids_of(tokenizer, text[:n]))
            assert tokens_up_to(text, row.piece_ends, row.piece_tokens, n, counter) == expected, text[:n]
        counts = [len(ids_of(tokenizer, text[:n])) for n in range(len(text) + 1)]
        for budget in range(row.n_tokens + 2):
            best = max(n for n, count in enumerate(counts) if count <= budget)
            assert longest_within(text, row.piece_ends, row.piece_tokens, budget, counter) == best


def test_documents_keep_their_prefix_counts(spark, small_dir):
    found = document_token_counts(spark, small_dir)
    assert found.columns == ["doc_id", "n_bytes", "n_tokens", "over_limit", "piece_ends", "piece_tokens"]
    rows = found.collect()
    assert rows and all(row.over_limit == (row.n_tokens > 512) for row in rows)
    for row in rows:
        assert (row.n_bytes, row.n_tokens) == ((row.piece_ends or [0])[-1], (row.piece_tokens or [0])[-1])


def test_first_fit_decreasing_equals_a_plain_scan():
    rng = random.Random(3)
    sizes = [rng.randint(1, 100) for _ in range(300)]
    room = [100] * len(sizes)
    expected = {}
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        k = next(k for k, r in enumerate(room) if r >= sizes[i])
        expected[i] = (k, 100 - room[k])
        room[k] -= sizes[i]
    sequences, offsets = first_fit_decreasing(np.array(sizes), 100)
    assert {i: (s, o) for i, (s, o) in enumerate(zip(sequences.tolist(), offsets.tolist()))} == expected


def test_packing_keeps_every_token_once(odd_docs, tokenizer_path, tokenizer):
    rows = packed(odd_docs, tokenizer_path, room=64, group_bytes=20_000).collect()
    texts = defaultdict(list)
    for r in odd_docs.collect():
        texts[r.doc_id].append([*ids_of(tokenizer, r.text), 1])
    # Pieces of rows that share an id are told apart by nothing, so compare all their tokens.
    got = defaultdict(Counter)
    for r in rows:
        got[r.doc_id].update(zip(range(r.start, r.start + r.length), np.frombuffer(r.ids, "<u4").tolist()))
    assert got == {k: Counter((i, x) for ids in v for i, x in enumerate(ids)) for k, v in texts.items()}
    filled = defaultdict(list)
    for r in rows:
        filled[r.sequence_id].append((r.offset, r.length))
    for parts in filled.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) <= 64


def test_empty_tables(no_docs, tokenizer_path):
    assert packed(no_docs, tokenizer_path).count() == 0
    assert prefix_token_counts(no_docs, tokenizer_path).count() == 0


def test_little_padding(spark, tokenizer_path):
    docs = frame(spark, [t for t in odd_texts() if t] * 20)
    rows = packed(docs, tokenizer_path).collect()
    used = sum(r.length for r in rows)
    assert used / (2048 * len({r.sequence_id for r in rows})) > 0.98
