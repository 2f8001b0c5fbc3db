"""What leads to purchases, against SQL and plain Python over the same events."""

import os
from collections import Counter, defaultdict

import pytest

from tests.conftest import data_root
from tests.oracle import assert_same_rows, duckdb_rows
from visitlens.jobs import purchases
from visitlens.operators.journeys import chance_of_goal, removal_credit

QUERIES = [
    (purchases.purchase_source_last_non_direct, purchases.PURCHASE_SOURCE_LAST_NON_DIRECT_SQL),
    (purchases.purchase_funnel_by_source, purchases.PURCHASE_FUNNEL_BY_SOURCE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("query,sql", QUERIES, ids=[fn.__name__ for fn, _ in QUERIES])
def test_query_matches_sql(spark, folder, query, sql):
    data_dir = os.path.join(data_root(), folder)
    assert_same_rows(query(spark, data_dir), data_dir, sql)


def followed(steps, removed=None, rounds=4000):
    """The chance of the goal by walking the chain many steps."""
    leaving = Counter()
    for (a, _), n in steps.items():
        leaving[a] += n
    at, reached = {"start": 1.0}, 0.0
    for _ in range(rounds):
        after = defaultdict(float)
        for (a, b), n in steps.items():
            if b != removed:
                after[b] += at.get(a, 0) * n / leaving[a]
        reached += after.pop("goal", 0)
        at = after
    return reached


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_credit_against_plain_journeys(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    _, rows = duckdb_rows(data_dir, f"SELECT distinct_id, event_time, _airbyte_ab_id, event, source "
                                    f"FROM ({purchases.TIMED_EVENTS_SQL})")
    journeys = defaultdict(list)
    for visitor, *event in sorted(rows, key=lambda r: (r[0], r[1], r[2].encode())):
        journeys[visitor].append(event)
    steps, bought = Counter(), 0
    for events in journeys.values():
        path = ["start"]
        for _, _, event, source in events:
            path.append(source)
            if event == "buy_click":
                path.append("goal")
                bought += 1
                break
        else:
            path.append("none")
        steps.update(zip(path, path[1:]))
    whole = followed(steps)
    lost = {b: 1 - followed(steps, b) / whole for _, b in steps if b not in ("goal", "none")}
    got = {r[0]: r[1:] for r in purchases.purchase_credit_by_removal(spark, data_dir).collect()}
    assert bought and set(got) == set(lost)
    for label, effect in lost.items():
        assert got[label] == pytest.approx((effect, bought * effect / sum(lost.values())), abs=1e-9)


def test_credit_of_a_small_chain():
    steps = {("start", "a"): 3, ("start", "b"): 1, ("a", "b"): 1, ("a", "none"): 1, ("a", "goal"): 1, ("b", "goal"): 2}
    assert chance_of_goal(steps) == pytest.approx(3 / 4)
    assert chance_of_goal(steps, "a") == pytest.approx(1 / 4)
    assert removal_credit(steps)["b"][0] == pytest.approx(2 / 3)
    assert removal_credit({("start", "a"): 2, ("a", "none"): 2}) == {"a": (None, 0.0)}
    assert removal_credit({}) == {}
