"""Bounded-memory estimates stay inside their stated error against exact answers."""

import math
import os

import pytest

from tests.conftest import data_root
from tests.oracle import duckdb_rows
from visitlens.jobs import reports

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_daily_visitors_within_two_percent(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    _, exact = duckdb_rows(data_dir, "SELECT _run_date, count(DISTINCT distinct_id) FROM standardised_web_events GROUP BY 1")
    got = {r._run_date: r.approx_visitors for r in reports.approx_daily_visitors(spark, data_dir).collect()}
    assert set(got) == {d for d, _ in exact}
    for day, n in exact:
        assert abs(got[day] - n) <= 0.02 * n, (day, got[day], n)


@pytest.mark.parametrize("folder", FOLDERS)
def test_visitors_by_source_within_five_percent(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    label = reports.LABEL_SQL
    _, exact = duckdb_rows(
        data_dir, f"SELECT _run_date, {label}, count(DISTINCT distinct_id) FROM standardised_web_events GROUP BY ALL"
    )
    got = {(r._run_date, r.domain_of_interest): r.approx_visitors
           for r in reports.approx_visitors_by_source(spark, data_dir).collect()}
    assert set(got) == {(d, l) for d, l, _ in exact}
    for day, lab, n in exact:
        assert abs(got[(day, lab)] - n) <= 0.05 * n, (day, lab, got[(day, lab)], n)


@pytest.mark.parametrize("folder", FOLDERS)
def test_latency_quantiles_within_rank_tolerance(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    _, rows = duckdb_rows(
        data_dir,
        "SELECT _run_date, airbyte_emitted_at_timestamp - event_processed_timestamp FROM standardised_web_events "
        "WHERE airbyte_emitted_at_timestamp IS NOT NULL AND event_processed_timestamp IS NOT NULL",
    )
    delays = {}
    for day, d in rows:
        delays.setdefault(day, []).append(d)
    got = {r._run_date: (r.p50, r.p90, r.p99) for r in reports.approx_latency_quantiles(spark, data_dir).collect()}
    assert set(got) == set(delays)
    for day, values in delays.items():
        values.sort()
        n = len(values)
        for q, value in zip((0.5, 0.9, 0.99), got[day]):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks, (day, q, value)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9, (day, q, value, target)
