"""Revenue forecasts: accuracy on months held out, and laws on small rows."""

from datetime import date, datetime
from math import isfinite, sqrt

import pytest

from starmart import jobs
from starmart.plans.forecast import country_revenue_forecast
from tests.conftest import data_dir

SHAPE = "BillingCountry string, InvoiceDate timestamp_ntz, Total int"


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecasts_beat_the_same_month_of_last_year(spark, scale):
    root = data_dir(scale)
    rows = jobs.country_revenue_forecast(spark, root).collect()
    monthly = {}
    for r in spark.read.parquet(f"{root}/invoice.parquet").select("BillingCountry", "InvoiceDate", "Total").collect():
        if r[1] and r[2] is not None:
            key = (r[0], date(r[1].year, r[1].month, 1))
            monthly[key] = monthly.get(key, 0) + float(r[2])
    test = [r for r in rows if r["part"] == "test"]
    assert len(test) % 12 == 0 and all(isfinite(r["forecast"]) and r["forecast"] >= 0 for r in rows)
    assert all(abs(float(r["revenue"]) - monthly.get((r["BillingCountry"], r["month"]), 0)) < 0.01 for r in test)
    error = lambda guess: sqrt(sum((float(r["revenue"]) - guess(r)) ** 2 for r in test) / len(test))
    last_year = lambda r: monthly.get((r["BillingCountry"], r["month"].replace(year=r["month"].year - 1)), 0)
    assert error(lambda r: r["forecast"]) <= 0.85 * error(last_year)


def test_short_and_empty_histories(spark):
    assert country_revenue_forecast(spark.createDataFrame([], SHAPE)).collect() == []
    rows = [("Peru", datetime(2024, 1, 5), 10), (None, datetime(2025, 3, 1), 0), ("Peru", datetime(2025, 3, 31), 4), ("Chile", None, 5), ("Chile", datetime(2025, 3, 1), None)]
    got = country_revenue_forecast(spark.createDataFrame(rows, SHAPE)).collect()
    assert {(r["part"], r["BillingCountry"]) for r in got} == {("test", "Peru"), ("next", "Peru"), ("next", None)} and len(got) == 36
    assert {r["month"] for r in got if r["part"] == "next"} == {date(2025 + (3 + m) // 12, (3 + m) % 12 + 1, 1) for m in range(12)}


def test_later_amounts_change_no_trial(spark):
    rows = [(c, datetime(2023 + m // 12, m % 12 + 1, 1), m + 5) for m in range(36) for c in ("Peru", "Chile")]
    changed = [(c, d, 900 if d >= datetime(2025, 1, 1) else t) for c, d, t in rows]
    trial = lambda r: sorted((x["BillingCountry"], x["month"], x["forecast"]) for x in country_revenue_forecast(spark.createDataFrame(r, SHAPE)).collect() if x["part"] == "test")
    assert trial(rows) == trial(changed) and len(trial(rows)) == 24
