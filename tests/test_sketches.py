"""Approximate answers meet their stated error bounds against exact computations."""

import collections

from starmart import jobs
from tests.conftest import data_dir


def test_distinct_customers_within_five_percent(spark, duck):
    exact = dict(duck.execute(
        "SELECT c.Country, COUNT(DISTINCT c.CustomerId) FROM invoice i JOIN store_customer c ON i.CustomerId = c.CustomerId GROUP BY 1"
    ).fetchall())
    got = {r["Country"]: r["approx_customers"] for r in jobs.approx_distinct_customers_by_country(spark, data_dir("sf0.01")).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v


def test_quantiles_within_rank_error(spark, duck):
    totals = sorted(t for (t,) in duck.execute("SELECT Total FROM invoice WHERE Total IS NOT NULL").fetchall())
    n = len(totals)
    for r in jobs.approx_invoice_total_quantiles(spark, data_dir("sf0.01")).collect():
        positions = [i + 1 for i, t in enumerate(totals) if t == r["value"]]
        assert positions and min(abs(p - r["q"] * n) for p in positions) <= 0.01 * n


def test_heavy_hitters(spark, duck):
    counts = collections.Counter(t for (t,) in duck.execute("SELECT TrackId FROM invoice_line WHERE TrackId IS NOT NULL").fetchall())
    n = sum(counts.values())
    got = {r["TrackId"]: r["est_lines"] for r in jobs.heavy_hitter_tracks(spark, data_dir("sf0.01")).collect()}
    assert {t for t, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[t] >= 0.009 * n and abs(v - counts[t]) <= 0.001 * n for t, v in got.items())
