"""Line rules and line dedup against plain Python."""

import random
import re
from collections import Counter

from tests.llm.conftest import frame, sentence
from visitlens.llm.line_dedup import without_repeated_lines
from visitlens.llm.line_rules import line_quality, with_clean_lines

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def figures(text):
    text = text or ""
    words = WORD.findall(text)
    seen, dup = set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            dup += line in seen
            seen.add(line)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    times = Counter(windows)
    repeat = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(8)}
    failed = len(words) < 20 or 100 * len(repeat) > 30 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(repeat), failed


def check_figures(docs):
    got = Counter(tuple(r)[:7] for r in line_quality(docs).collect())
    assert got == Counter((r.doc_id, *figures(r.text)) for r in docs.collect())


def test_figures_of_odd_rows(odd_docs, no_docs):
    check_figures(odd_docs)
    assert line_quality(no_docs).count() == 0
    assert with_clean_lines(no_docs).count() == 0


def test_figures_of_generated_documents(spark, small_dir):
    check_figures(spark.read.parquet(f"{small_dir}/documents.parquet"))


def test_junk_goes_and_prose_stays(spark):
    rng = random.Random(5)
    prose = [sentence(rng, 12).capitalize() + "." for _ in range(6)]
    texts = [
        "\n".join(prose), "\n".join([*prose, "Home", "All rights reserved."]),
        "\n".join(" | ".join(sentence(rng, 6).split()) for _ in range(6)),
        "\n".join(sentence(rng, 12).upper() + "!!" for _ in range(6)),
        " ".join(w + "###" for w in sentence(rng, 60).split()), "Short.",
    ]
    kept = {r.doc_id: r for r in with_clean_lines(frame(spark, texts)).collect()}
    assert {k: r.text for k, r in kept.items()} == {0: texts[0], 1: texts[0]}
    assert kept[0].start == "clash"
    assert {r.doc_id for r in line_quality(frame(spark, texts)).collect() if r.kept} == {0, 1}


def plain_dedup(rows, least=8, many=20, short=4):
    """Every run of lines, longest common prefixes by comparison of all pairs of starts."""
    last = float("inf")
    texts = []
    for doc_id, text in rows:
        lines = (text or "").split("\n") if text is not None else []
        filled = [i for i, x in enumerate(lines) if WORD.search(x)]
        texts.append((last if doc_id is None else doc_id, doc_id, text, lines, filled))
    starts = {}
    for t, (_, _, _, lines, filled) in enumerate(texts):
        for p, i in enumerate(filled):
            starts.setdefault(lines[i], []).append((t, p))
    holders = {line: len({t for t, _ in places}) for line, places in starts.items()}
    out = Counter()
    for t, (order, doc_id, text, lines, filled) in enumerate(texts):
        gone = set()
        for p, i in enumerate(filled):
            for u, q in starts[lines[i]]:
                if not (texts[u][0] < order or (u == t and q < p)):
                    continue
                size = 0
                while (p + size < len(filled) and q + size < len(texts[u][4])
                       and lines[filled[p + size]] == texts[u][3][texts[u][4][q + size]]):
                    size += 1
                if sum(len(WORD.findall(lines[x])) for x in filled[p:p + size]) >= least:
                    gone.update(filled[p:p + size])
                elif holders[lines[i]] >= many and len(WORD.findall(lines[i])) >= short:
                    gone.add(i)
        left = None if text is None else "\n".join(x for i, x in enumerate(lines) if i not in gone)
        out[(doc_id, left, len(filled), len(gone))] += 1
    return out


def check_dedup(docs):
    got = Counter((r.doc_id, r.text, r.lines, r.lines_removed) for r in without_repeated_lines(docs).collect())
    assert got == plain_dedup([(r.doc_id, r.text) for r in docs.collect()])


def test_dedup_of_odd_rows(odd_docs, no_docs):
    check_dedup(odd_docs)
    assert without_repeated_lines(no_docs).count() == 0


def test_dedup_of_runs(spark, monkeypatch):
    from visitlens.llm import line_dedup

    rng = random.Random(2)
    lines = [sentence(rng, n) for n in (1, 2, 3, 4, 5, 9)] + ["", " "]
    texts = ["\n".join(rng.choice(lines) for _ in range(rng.randint(1, 12))) for _ in range(60)]
    texts += ["\n".join(sentence(rng, rng.randint(1, 6)) for _ in range(8)) for _ in range(40)]
    texts += [texts[70] + "\n" + texts[80], texts[80], "x\n" + texts[70]]
    monkeypatch.setattr(line_dedup.in_blocks, "__defaults__", (1500,))
    check_dedup(frame(spark, texts))


def test_short_lines_go_once_many_documents_hold_them(spark):
    rng = random.Random(9)
    texts = [f"{sentence(rng, 9)}\nRead more of this\n{sentence(rng, 9)}" for _ in range(20)]
    texts += [f"{sentence(rng, 9)}\nSeen in few\n{sentence(rng, 9)}" for _ in range(19)]
    left = {r.doc_id: r.text for r in without_repeated_lines(frame(spark, texts)).collect()}
    assert [i for i, text in left.items() if "Read more of this" in text] == [0]
    assert sum("Seen in few" in text for text in left.values()) == 19
    check_dedup(frame(spark, texts))


def test_dedup_of_generated_documents(spark, small_dir):
    check_dedup(spark.read.parquet(f"{small_dir}/documents.parquet"))


# Source code made up for the tests.
C_FILE = """#include <stdio.h>

static int total_%d(const int *values, size_t n) {
    int sum = 0;
    for (size_t i = %d; i < n; i++) {
        if (values[i] > 0) {
            sum += values[i] & 0x%x;
        }
    }
    return sum;
}
"""

PYTHON_FUNCTION = """def merged(left, right, *, key_%d=None):
    out, i, j = [], 0, 0
    while i < len(left) and j < len(right):
        if left[i] <= right[j]:
            out.append(left[i])
            i += 1
        else:
            out.append(right[j])
            j += %d
    out[len(out):] = left[i:]
    out[len(out):] = right[j:]
    return {"n": len(out), "rows": out}
"""


def test_source_code_is_kept_whole(spark):
    files = [C_FILE % (i, i, i) for i in range(25)] + [PYTHON_FUNCTION % (i, i) for i in range(25)]
    docs = frame(spark, files)
    assert all(r.kept for r in line_quality(docs).collect())
    assert {r.text for r in with_clean_lines(docs).collect()} == set(files)
    left = {r.doc_id: r.text for r in without_repeated_lines(docs).collect()}
    for i, text in enumerate(files[:25]):
        assert [x for x in left[i].split("\n") if x.strip() == "}"] == [x for x in text.split("\n") if x.strip() == "}"]
