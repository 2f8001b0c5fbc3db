"""Sessions and identity clusters against brute-force Python on random small inputs."""

import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from visitlens.operators.components import connected_components
from visitlens.operators.sessions import sessionize
from visitlens.operators.transitions import page_steps

SLOW = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def brute_sessions(events, gap):
    out = []
    by_key = {}
    for k, t, lab in events:
        by_key.setdefault(k, []).append((t, lab))
    for k, items in by_key.items():
        items.sort()
        start, end, n, labels = None, None, 0, []
        for t, lab in items:
            if start is not None and t - end > gap:
                out.append((k, start, end, n, min(labels)))
                start = None
            if start is None:
                start, n, labels = t, 0, []
            if t == start:
                labels.append(lab)
            end, n = t, n + 1
        out.append((k, start, end, n, min(labels)))
    return sorted(out)


events_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 400), st.sampled_from(["x", "y", "z"])),
    min_size=1, max_size=60,
)


@SLOW
@given(events=events_strategy, gap=st.integers(0, 60), bucket=st.sampled_from([7, 25, 100, 1000]))
def test_sessions_match_brute_force(spark, events, gap, bucket):
    df = spark.createDataFrame(events, "k string, t long, lab string")
    got = sorted(tuple(r) for r in sessionize(df, "k", "t", "lab", gap_ms=gap, bucket_ms=bucket).collect())
    assert got == brute_sessions(events, gap)


def test_gap_equal_to_limit_continues(spark):
    df = spark.createDataFrame([("a", 0, "x"), ("a", 30, "y"), ("a", 61, "z")], "k string, t long, lab string")
    got = sorted(tuple(r) for r in sessionize(df, "k", "t", "lab", gap_ms=30, bucket_ms=10).collect())
    assert got == [("a", 0, 30, 2, "x"), ("a", 61, 61, 1, "z")]


def brute_components(edges):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        if a is None or b is None:
            continue
        parent.setdefault(a, a)
        parent.setdefault(b, b)
        parent[find(a)] = find(b)
    groups = {}
    for v in parent:
        groups.setdefault(find(v), []).append(v)
    return sorted((v, min(m), len(m)) for m in groups.values() for v in m)


@SLOW
@given(edges=st.lists(st.tuples(st.sampled_from([None, "a", "b", "c", "d", "e", "f", "g", "A"]),
                                st.sampled_from([None, "a", "b", "c", "d", "e", "f", "g", "h"])), max_size=25))
def test_components_match_union_find(spark, edges):
    df = spark.createDataFrame(edges or [(None, None)], "a string, b string")
    got = sorted(tuple(r) for r in connected_components(df, "a", "b").collect())
    assert got == brute_components(edges)


@pytest.mark.parametrize("order", ["ascending", "descending", "shuffled"])
def test_long_chains_settle(spark, order):
    numbers = list(range(1001))
    if order == "descending":
        # The smallest name sits at one end and the rest fall away from it.
        numbers[1:] = numbers[:0:-1]
    elif order == "shuffled":
        random.Random(4).shuffle(numbers)
    edges = [(f"n{a:04d}", f"n{b:04d}") for a, b in zip(numbers, numbers[1:])]
    got = connected_components(spark.createDataFrame(edges, "a string, b string"), "a", "b")
    assert got.groupBy("component", "component_size").count().collect() == [("n0000", 1001, 1001)]


@SLOW
@given(events=events_strategy, gap=st.integers(0, 60))
def test_coded_labels_give_the_same_sessions(spark, events, gap):
    df = spark.createDataFrame(events, "k string, t long, lab string")
    coded = sessionize(df, "k", "t", "lab", gap_ms=gap, bucket_ms=25, label_values=["z", "y", "x"])
    assert sorted(tuple(r) for r in coded.collect()) == brute_sessions(events, gap)


def test_nodes_without_edges_are_their_own_clusters(spark):
    edges = spark.createDataFrame([("a", "b"), ("b", None)], "x string, y string")
    nodes = spark.createDataFrame([("c",), ("a",), (None,)], "n string")
    got = sorted(tuple(r) for r in connected_components(edges, "x", "y", nodes=nodes).collect())
    assert got == [("a", "a", 2), ("b", "a", 2), ("c", "c", 1)]


def brute_steps(events, gap):
    steps = {}
    for key in {k for k, *_ in events}:
        session = []
        own = sorted((t, lab, page) for k, t, page, lab in events if k == key for page in [page or ""])
        for i, (t, _, _) in enumerate(own):
            session.append(own[i])
            if i + 1 == len(own) or own[i + 1][0] - t > gap:
                start = session[0][0]
                source = min(lab for u, lab, _ in session if u == start)
                pages = [p for _, p in sorted((u, p) for u, _, p in session if p)]
                for step in zip(pages, pages[1:]):
                    steps[(start, source, *step)] = steps.get((start, source, *step), 0) + 1
                session = []
    return steps


@SLOW
@given(events=st.lists(st.tuples(st.sampled_from("ab"), st.integers(0, 300), st.sampled_from(["p", "q", "r", None]),
                                 st.sampled_from("xy")), max_size=50),
       gap=st.integers(0, 60), bucket=st.sampled_from([7, 25, 1000]))
def test_page_steps_match_brute_force(spark, events, gap, bucket):
    df = spark.createDataFrame(events, "k string, t long, page string, lab string")
    rows = page_steps(df, "k", "t", "page", "lab", gap_ms=gap, bucket_ms=bucket).collect()
    got = {}
    for row in rows:
        got[tuple(row)[:4]] = got.get(tuple(row)[:4], 0) + row.steps
    assert got == brute_steps(events, gap)
