"""Personal data against the plain patterns in Python; all names and numbers are made up for the tests."""

import random
import re
from collections import Counter

from tests.llm.conftest import frame, sentence
from visitlens.llm.personal_data import FAMILY_NAMES, GIVEN_NAMES, KINDS, personal_spans, reliabilities

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def right(kind, value):
    digits = [int(x) for x in value if x.isdigit()]
    if kind == "ip":
        return all(int(x) <= 255 for x in value.split("."))
    if kind == "card":
        twice = [x if i % 2 == 0 else 2 * x - 9 * (x > 4) for i, x in enumerate(digits[::-1])]
        return 12 <= len(digits) <= 19 and sum(twice) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def plain(text):
    found = [(m.start(), KINDS.index(kind), m.end()) for kind, pattern in PATTERNS.items()
             for m in re.finditer(pattern, text or "") if right(kind, m.group())]
    return tuple(sorted(found))


def check(docs):
    rows = personal_spans(docs).collect()
    assert Counter((r.doc_id, tuple(map(tuple, r.known))) for r in rows) == Counter(
        (r.doc_id, plain(r.text)) for r in docs.collect())
    for r in rows:
        assert set(map(tuple, r.known)) <= set(map(tuple, r.spans))


def test_random_signs(spark):
    rng = random.Random(13)
    parts = ["a@b.co", "_x@y-z.org", ".", "..", "@", "+", "-", " ", "1", "22", "300", "1.2.3.4", "999.1.1.1", "(", ")",
             "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (555) 010-9999", "ü", "𝛑", "\n", "x", "%", "0000000000000"]
    check(frame(spark, ["".join(rng.choice(parts) for _ in range(rng.randint(0, 25))) for _ in range(800)]))


def test_odd_rows(spark, odd_docs, no_docs):
    check(odd_docs)
    assert personal_spans(no_docs).count() == 0


def test_long_runs_take_linear_time(spark):
    texts = ["a" * 200_000 + " x@y.zz", "1" * 200_000 + ".", "a.b-" * 50_000 + "@", "x@y.zz " * 3000]
    found = {r.doc_id: [tuple(x) for x in r.known] for r in personal_spans(frame(spark, texts)).collect()}
    assert found == {0: [(200_001, 0, 200_007)], 1: [], 2: [], 3: [(7 * i, 0, 7 * i + 6) for i in range(3000)]}


def test_keys_are_added(spark):
    rng = random.Random(3)
    texts = []
    for i in range(300):
        key = "".join(rng.choice("abcdef") + rng.choice("0123456789") for _ in range(20))
        texts.append(sentence(rng, 9) + (f' token = "{key}" ' if i % 2 else " page-2-of-the-long-list ") + sentence(rng, 9))
    rows = personal_spans(frame(spark, texts)).collect()
    assert all([KINDS[x.kind] for x in r.spans] == (["secret"] if r.doc_id % 2 else []) for r in rows)


def test_generated_documents(spark, small_dir):
    check(spark.read.parquet(f"{small_dir}/documents.parquet"))


def test_reliable_labelers_outvote_noise():
    # Labelers 1 and 2 agree; labeler 3 votes at random.
    counts = {"111": 400.0, "110": 400.0, "001": 500.0, "000": 500.0, "101": 10.0, "011": 10.0}
    private = reliabilities(counts)
    assert private["110"] > 0.9 and private["001"] < 0.1
    assert reliabilities({}) == {}


def test_names_addresses_dates_and_passwords(spark):
    """People and their details are made up; each text holds one detail or something alike that is none."""
    rng = random.Random(21)

    def word():
        return sentence(rng, 1).capitalize() + "a"

    private = {
        "name": [lambda: f"{rng.choice(GIVEN_NAMES)} {word()}", lambda: f"{rng.choice(GIVEN_NAMES)} {rng.choice(FAMILY_NAMES)}",
                 lambda: ("Dear ", f"{word()} {word()}"), lambda: ("signed, ", f"{word()} {rng.choice(FAMILY_NAMES)}")],
        "address": [lambda: f"{rng.randint(1, 999)} {word()} Street", lambda: f"{word()}straße {rng.randint(1, 99)}",
                    lambda: f"{rng.randint(1, 99)} rue de la {word()}"],
        "date": [lambda: ("born ", f"{rng.randint(1, 28)}.{rng.randint(1, 12)}.19{rng.randint(10, 99)}"),
                 lambda: ("date of birth: ", f"19{rng.randint(10, 99)}-0{rng.randint(1, 9)}-1{rng.randint(0, 9)}")],
        "password": [lambda: ("my password is ", sentence(rng, 1) + "x7!q"), lambda: ("pwd=", "Zz9" + sentence(rng, 1))],
    }
    harmless = [lambda: f"the {word()} {word()}", lambda: f"{word()} {word()}", lambda: "updated 2021-03-04",
                lambda: "version 1.2.2020", lambda: f"on {word()}", lambda: "the password is", lambda: "12 streets"]
    texts, expected = [], []
    for i in range(900):
        kind = rng.choice([*private, None, None, None, None])
        made = rng.choice(private[kind] if kind else harmless)()
        before, detail = made if isinstance(made, tuple) else ("", made)
        start = sentence(rng, 6) + ", "
        texts.append(f"{start}{before}{detail}, {sentence(rng, 6)}")
        begin = len(start) + len(before)
        expected.append((KINDS.index(kind), begin, begin + len(detail)) if kind else None)
    rows = {r.doc_id: [(x.kind, x.start, x.end) for x in r.spans] for r in personal_spans(frame(spark, texts)).collect()}
    for kind in private:
        own = [i for i, x in enumerate(expected) if x and KINDS[x[0]] == kind]
        found = sum(expected[i] in rows[i] for i in own)
        assert found >= 0.9 * len(own), (kind, found, len(own))
    clean = [i for i, x in enumerate(expected) if x is None]
    assert sum(bool(rows[i]) for i in clean) <= 0.03 * len(clean)
