"""Reports, stars and checks on the hand-sized store, with answers worked out by hand."""

from datetime import date
from decimal import Decimal as D

import pytest
from starmart.plans import analytics, dashboard, reports, star
from tests.golden import golden_sources


@pytest.fixture(scope="module")
def src(spark):
    return golden_sources(spark)


def pairs(df):
    return [tuple(r) for r in df.collect()]


def test_top_tracks_merges_namesakes_and_counts_orphans(src):
    assert pairs(reports.top_tracks(src)) == [("Intro", 4), ("Single", 1), ("Sketch", 1)]
    assert pairs(reports.top_tracks(src, k=2)) == [("Intro", 4), ("Single", 1)]


def test_units_differ_from_lines(src):
    assert pairs(reports.top_tracks_by_units(src)) == [("Single", 5), ("Intro", 4), ("Sketch", 2)]


def test_revenue_by_genre_keeps_null_name_and_drops_null_id(src):
    assert pairs(reports.revenue_by_genre(src)) == [("Folk", D("10.50")), (None, D("2.00"))]


def test_revenue_by_country_counts_invoices_without_lines(src):
    assert pairs(reports.revenue_by_country(src)) == [("Peru", D("16.50")), (None, D("4.00")), ("Chile", D("1.00"))]


def test_tracks_per_album_merges_titles(src):
    assert pairs(reports.tracks_per_album(src)) == [("Live", 3), ("Demos", 1)]


def test_revenue_by_employee_merges_namesakes(src):
    assert pairs(reports.revenue_by_employee(src)) == [("Ana Lee", D("16.50"))]


def test_weekday_activity_both_ends(src):
    assert pairs(reports.weekday_activity(src)) == [
        ("Sunday", 2, D("10.50")),
        ("Monday", 1, D("4.00")),
        ("Thursday", 1, D("6.00")),
        ("Saturday", 1, D("1.00")),
    ]


def test_dim_date_repeated_date_and_leap_day(src):
    rows = sorted(pairs(star.dim_date(src)))
    assert rows == [
        (date(2024, 1, 7), 7, 1, 1, 2024),
        (date(2024, 2, 29), 29, 2, 1, 2024),
        (date(2024, 4, 1), 1, 4, 2, 2024),
        (date(2024, 12, 28), 28, 12, 4, 2024),
    ]


def test_fact_sales_drops_albumless_and_nulls_unknown_rep(src):
    rows = {r["invoice_line_id"]: r for r in star.fact_sales(src).collect()}
    assert sorted(rows) == [1, 2, 4, 5]
    assert sum(r["total"] for r in rows.values()) == D("8.00")
    assert rows[4]["employee_id"] is None and rows[5]["employee_id"] is None
    assert rows[1]["employee_id"] == 1 and rows[4]["genre_id"] is None


def test_fact_invoice_line_drops_only_orphans(src):
    rows = star.fact_invoice_line(src).collect()
    assert sorted(r["InvoiceLineId"] for r in rows) == [1, 2, 3, 4, 5]
    assert sum(r["TotalAmount"] for r in rows) == D("15.50")


def test_leaders_share_ranks(src):
    rows = {(r["panel"], r["label"]): r for r in dashboard.report_leaders(src).collect()}
    intro, single, sketch = rows[("top_tracks", "Intro")], rows[("top_tracks", "Single")], rows[("top_tracks", "Sketch")]
    assert (intro["rank"], intro["lead_pct"]) == (1, 300.0)
    assert (single["rank"], single["lead_pct"]) == (2, 0.0)
    assert (sketch["rank"], sketch["lead_pct"]) == (2, None)


def test_dashboard_positions(src):
    feed = dashboard.dashboard_feed(src).collect()
    tracks = sorted((r["position"], r["label"]) for r in feed if r["panel"] == "top_tracks")
    assert tracks == [(1, "Intro"), (2, "Single"), (3, "Sketch")]
    days = sorted((r["position"], r["label"], r["metric"]) for r in feed if r["panel"] == "weekday_activity")
    assert [d[:2] for d in days[::2]] == [(1, "Sunday"), (2, "Monday"), (3, "Thursday"), (4, "Saturday")]
    genres = sorted((r["position"], r["label"]) for r in feed if r["panel"] == "revenue_by_genre")
    assert genres == [(1, "Folk"), (2, None)]


def test_reconciliation_passes(src):
    laws = dashboard.star_reconciliation(src, star.fact_sales(src), star.fact_invoice_line(src), star.dim_date(src))
    assert all(r["passed"] for r in laws.collect())


def test_rep_portfolio_and_rollup(src):
    rows = {r["EmployeeId"]: r for r in analytics.rep_portfolio(src).collect()}
    assert (rows[1]["customers"], rows[1]["invoices"], rows[1]["revenue"]) == (1, 2, D("9.00"))
    assert (rows[3]["customers"], rows[3]["invoices"], rows[3]["revenue"]) == (0, 0, None)
    roll = {r["EmployeeId"]: r for r in analytics.manager_revenue_rollup(src).collect()}
    assert (roll[1]["reports"], roll[1]["total_revenue"]) == (2, D("16.50"))
    assert (roll[2]["reports"], roll[2]["total_revenue"]) == (0, D("7.50"))
