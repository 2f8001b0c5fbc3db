"""The registered corpus queries over whole table folders, against plain Python, column by column."""

import hashlib
import os
import re
import struct
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tests.conftest import data_root
from visitlens.llm import line_rules, near_duplicates, packing, personal_data, substring_dedup, token_counts, url_rules

FOLDERS = ("sf0.001", "odd")
RULES = {("net", "/"): "block", ("example.net", "/en/"): "allow", ("example.com", "/de/"): "block",
         ("org", "/fr/"): "allow"}


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    return os.path.join(data_root(), request.param)


@pytest.fixture(scope="module")
def docs(folder):
    table = pq.read_table(f"{folder}/documents.parquet", columns=["doc_id", "text"])
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def assert_rows(found, columns, want):
    """The first columns of a result, with these names and in this order, hold these rows."""
    columns = columns.split()
    assert found.columns[:len(columns)] == columns
    got = Counter(map(tuple, found.select(*columns).collect()))
    want = Counter(want)
    assert got == want, (list((got - want).items())[:3], list((want - got).items())[:3])


def test_repeated_passages(spark, folder, docs):
    first = {}
    windows = lambda w: [tuple(w[i:i + 13]) for i in range(len(w) - 12)]
    for doc_id, text in docs:
        for window in windows(words(text)):
            first[window] = min(doc_id, first.get(window, doc_id))
    want = []
    for doc_id, text in docs:
        own = words(text)
        gone = {i + k for i, window in enumerate(windows(own)) if first[window] < doc_id for k in range(13)}
        want.append((doc_id, len(own), len(gone), sha(" ".join(w for i, w in enumerate(own) if i not in gone))))
    assert_rows(substring_dedup.deduplicated_documents(spark, folder), "doc_id n_words n_removed kept_sha256", want)


def test_token_counts_and_packing(spark, folder, docs, tokenizer_path):
    from tokenizers import Tokenizer

    ids = [x.ids for x in Tokenizer.from_file(tokenizer_path).encode_batch([t or "" for _, t in docs],
                                                                           add_special_tokens=False)]
    assert_rows(token_counts.document_token_counts(spark, folder), "doc_id n_bytes n_tokens over_limit",
                [(d, len((t or "").encode()), len(x), len(x) > 512) for (d, t), x in zip(docs, ids)])

    closed = defaultdict(list)
    for (doc_id, _), own in zip(docs, ids):
        closed[doc_id].append([*own, 1])
    found = packing.packed_documents(spark, folder)
    assert found.columns[:7] == ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    packed, sequences = Counter(), defaultdict(list)
    for row in found.collect():
        parts = [x[row.start:row.start + row.length] for x in closed[row.doc_id] if len(x) == row.doc_tokens]
        assert row.ids_crc32 in [zlib.crc32(struct.pack(f"<{len(x)}I", *x)) for x in parts]
        packed[row.doc_id] += row.length
        sequences[row.sequence_id].append((row.offset, row.length))
    assert packed == {d: sum(map(len, x)) for d, x in closed.items()}
    for parts in sequences.values():
        ends = [0]
        for offset, length in sorted(parts):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 2048
    assert sum(packed.values()) > 0.97 * 2048 * (len(sequences) - 1)


def _luhn(digits):
    doubled = [int(x) * (1 + i % 2) for i, x in enumerate(reversed(digits))]
    return sum(x - 9 * (x > 9) for x in doubled) % 10 == 0


def _digits(text):
    return re.sub("[^0-9]", "", text)


KINDS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda x: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda x: all(int(n) <= 255 for n in x.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda x: 12 <= len(_digits(x)) <= 19 and _luhn(_digits(x))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda x: 9 <= len(_digits(x)) <= 15),
}


def test_personal_data(spark, folder, docs):
    want = []
    for doc_id, text in docs:
        spans = [(m.start(), k, f"{kind}:{m.start()}:{m.end()}") for k, (kind, (pattern, valid)) in enumerate(KINDS.items())
                 for m in re.finditer(pattern, text or "") if valid(m[0])]
        counts = Counter(k for _, k, _ in spans)
        want.append((doc_id, *(counts[k] for k in range(4)), sha(",".join(x for *_, x in sorted(spans)))))
    found = personal_data.private_documents(spark, folder).cache()
    assert_rows(found, "doc_id n_email n_ip n_card n_phone base_sha256", want)
    # The method may add spans, and leaves every span above in place.
    texts = dict(docs)
    if len(texts) == len(docs):
        by_id = {row[0]: row for row in want}
        for row in found.collect():
            kept = [x for x in row.spans.split(",") if x]
            assert len(kept) >= sum(by_id[row.doc_id][1:5])
    found.unpersist()


def test_url_verdicts(spark, folder):
    table = pq.read_table(f"{folder}/pages.parquet", columns=["page_id", "url"])
    want = []
    for page_id, url in zip(table["page_id"].to_pylist(), table["url"].to_pylist()):
        rest = url.split("://", 1)[1] if url and "://" in url else ""
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host):])[0]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
        fits = [h + p for h, p in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
        want.append((page_id, host, path, max(fits, key=len, default=None)))
    found = url_rules.page_verdicts(spark, folder)
    assert_rows(found, "page_id host path rule", want)
    given = {h + p: verdict for (h, p), verdict in RULES.items()}
    assert all(row.verdict == given.get(row.rule, row.verdict) and row.verdict in ("allow", "block")
               for row in found.collect())


def test_quality_rules(spark, folder, docs):
    want = []
    for doc_id, text in docs:
        own = words(text)
        windows = [tuple(own[i:i + 8]) for i in range(len(own) - 7)]
        often = Counter(windows)
        repeated = {i + k for i, window in enumerate(windows) if often[window] > 1 for k in range(8)}
        lines = [line for line in (text or "").split("\n") if words(line)]
        want.append((doc_id, len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text or "")),
                     len(lines) - len(set(lines)), len(repeated),
                     len(own) < 20 or 100 * len(repeated) > 30 * len(own)))
    found = line_rules.document_quality(spark, folder)
    assert_rows(found, "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed", want)
    assert found.columns[7] == "kept" and found.where("base_failed AND kept").count() == 0


def test_near_duplicate_groups(spark, folder, docs):
    sets = []
    for _, text in docs:
        own = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words(text)]
        sets.append(frozenset(tuple(own[i:i + 5]) for i in range(max(1, len(own) - 4))) if own else frozenset())
    holders = defaultdict(set)
    for kept in set(sets):
        for shingle in kept:
            holders[shingle].add(kept)
    root = {kept: kept for kept in sets}

    def top(x):
        while root[x] is not x:
            x = root[x]
        return x

    for kept in root:
        common = Counter(other for shingle in kept for other in holders[shingle])
        for other, n in common.items():
            if 100 * n >= 75 * (len(kept) + len(other) - n):
                root[top(kept)] = top(other)
    least = {}
    for (doc_id, _), kept in zip(docs, sets):
        least[top(kept)] = min(doc_id, least.get(top(kept), doc_id))
    assert_rows(near_duplicates.document_groups(spark, folder), "doc_id n_shingles component_id",
                [(d, len(kept), least[top(kept)] if kept else d) for (d, _), kept in zip(docs, sets)])
