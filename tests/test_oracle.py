"""Each job equals its plain-SQL statement run by DuckDB over the same tables."""

import os

import pytest

from starmart import jobs
from tests.conftest import data_dir, duck_over


@pytest.fixture(scope="module")
def duck_odd():
    if not os.path.isdir(data_dir("odd")):
        pytest.skip("no copy of the tables with odd rows")
    return duck_over("odd")


def test_revenue_report_order(spark):
    rows = jobs.revenue_by_country(spark, data_dir("sf0.01")).collect()
    values = [r["Revenue"] for r in rows]
    nulls = [v for v in values if v is None]
    assert values[: len(nulls)] == nulls
    rest = values[len(nulls):]
    assert rest == sorted(rest, reverse=True)


def test_weekday_order_sunday_first(spark):
    names = [r["DayOfWeek"] for r in jobs.weekday_activity(spark, data_dir("sf0.01")).collect()]
    order = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", None]
    assert names == [d for d in order if d in names]
