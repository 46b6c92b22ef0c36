"""Results do not depend on how the input is split into partitions or files."""

from pyspark.sql import functions as F

from starmart import jobs
from starmart.operators.indexing import number_within
from starmart.plans import analytics, dashboard, reports, star
from starmart.sources.tables import Sources, sources_from
from tests.conftest import data_dir, rows_of


def test_repartitioned_input_gives_the_same_results(spark):
    src = Sources(spark, data_dir("sf0.01"))
    shuffled = sources_from(spark, {t: src[t].repartition(7) for t in src})
    for build in (reports.revenue_by_genre, reports.tracks_per_album, reports.weekday_activity, star.fact_sales,
                  analytics.track_co_purchase, dashboard.dashboard_feed, analytics.customer_cohorts):
        assert rows_of(build(src)) == rows_of(build(shuffled)), build.__name__


def test_weekday_revenue_sums_to_invoice_totals(spark):
    assert {r["check_name"]: r["passed"] for r in jobs.star_reconciliation(spark, data_dir("sf0.01")).collect()} == {
        "weekday_revenue": True, "sales_within_lines": True, "sales_dates_known": True, "line_amounts": True,
    }


def test_numbering_within_groups_with_ties(spark):
    rows = spark.range(5000).selectExpr("id", "id % 2 AS side", "IF(id < 4000, 7, NULL) AS measure").repartition(5)
    order = [F.col("measure").desc_nulls_first(), F.col("id").asc_nulls_last()]
    placed = number_within(rows, "side", order, "place").collect()
    want = {i: place + 1 for side in (0, 1) for place, i in enumerate([*range(4000 + side, 5000, 2), *range(side, 4000, 2)])}
    assert {r["id"]: r["place"] for r in placed} == want
