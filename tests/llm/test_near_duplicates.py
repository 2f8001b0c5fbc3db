"""Groups of near duplicates against a comparison of all pairs."""

import random
import re
from collections import Counter

from tests.llm.conftest import frame, sentence
from visitlens.llm import near_duplicates
from visitlens.llm.near_duplicates import duplicate_groups, one_of_each_group

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(rows):
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    parent = list(range(len(rows)))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if both and 100 * both >= 75 * (len(a) + len(sets[j]) - both):
                parent[find(i)] = find(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            least[find(i)] = min(doc_id, least.get(find(i), doc_id))
    return Counter((doc_id, len(sets[i]), least.get(find(i))) for i, (doc_id, _) in enumerate(rows))


def check(docs):
    expected = plain([(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()])
    assert Counter(map(tuple, duplicate_groups(docs).collect())) == expected


def test_odd_rows(odd_docs, no_docs):
    check(odd_docs)
    assert duplicate_groups(no_docs).count() == 0
    assert one_of_each_group(no_docs).count() == 0


def test_one_of_each_group_stays(odd_docs):
    groups = plain([(r.doc_id, r.text) for r in odd_docs.select("doc_id", "text").collect()])
    left = one_of_each_group(odd_docs)
    assert left.columns == odd_docs.columns
    got = Counter(r.doc_id for r in left.collect())
    # Ids that name their own group stay; the text without an id has no partner.
    expected = {doc_id for doc_id, _, group in groups if doc_id == group}
    assert set(got) == expected | {None} and max(got.values()) == got[4] == 2


def test_chains_and_groups_across_blocks(spark, monkeypatch):
    rng = random.Random(9)
    texts = []
    for _ in range(6):
        base = sentence(rng, rng.choice([30, 80, 150])).split()
        walk = list(base)
        for _ in range(25):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = sentence(rng, 1)
            texts.append(" ".join(copy))
            # Each step is near the one before, but the ends are far apart.
            walk[rng.randrange(len(walk))] = sentence(rng, 1)
            texts.append(" ".join(walk))
    passage = sentence(rng, 50)
    texts += [f"{sentence(rng, rng.randint(0, 14))} {passage} {sentence(rng, rng.randint(0, 8))}" for _ in range(80)]
    rng.shuffle(texts)
    monkeypatch.setattr(near_duplicates.in_blocks, "__defaults__", (20_000,))
    monkeypatch.setattr(near_duplicates, "ROWS", 16)
    check(frame(spark, texts))


def test_generated_documents(spark, small_dir):
    check(spark.read.parquet(f"{small_dir}/documents.parquet"))
