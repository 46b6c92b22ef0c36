"""Chart-ready views of the six dashboard reports, and laws that tie the stars together.

``dashboard_feed`` stacks the six reports into one long table (panel,
position, label, metric, value) that a dashboard can chart without further
work.  ``report_leaders`` reads off what the dashboard's charts show: the
leading rows of each report with ties kept and each leader's lead over the
next row.  ``star_reconciliation`` checks laws that any correct build of the
stars and reports satisfies.

No window runs over a whole report: rows are spread over sorted ranges and
numbered within each, and leaders are found among the counts of each value, however many rows share it.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.indexing import number_within
from starmart.plans import reports
from starmart.functions import line_amount
from starmart.functions.calendar import WEEKDAY_NAMES
from starmart.session import checkpoint_root

Src = Mapping[str, DataFrame]

def _unordered(report):
    """The report's rows without its final sort (positions are computed here)."""
    return lambda src: report(src, ordered=False)


# (panel, report, label column, measure columns in order)
PANELS = (
    ("top_tracks", reports.top_tracks, "TrackName", ("TotalSales",)),
    ("revenue_by_genre", _unordered(reports.revenue_by_genre), "Genre", ("Revenue",)),
    ("revenue_by_country", _unordered(reports.revenue_by_country), "Country", ("Revenue",)),
    ("tracks_per_album", _unordered(reports.tracks_per_album), "AlbumTitle", ("NumberOfTracks",)),
    ("revenue_by_employee", _unordered(reports.revenue_by_employee), "EmployeeName", ("Revenue",)),
    ("weekday_activity", _unordered(reports.weekday_activity), "DayOfWeek", ("TotalInvoices", "TotalRevenue")),
)

VALUE = "decimal(38,2)"


def stacked_panels(src: Src) -> DataFrame:
    """All reports' rows in one table: panel, label, sort_value and its measures (metric, value).

    ``sort_value`` orders a panel largest first, null before all: the first
    measure, or for weekdays Sunday to Saturday and the null date last.
    """
    parts = []
    for panel, build, label, measures in PANELS:
        sort_value = F.col(measures[0])
        if panel == "weekday_activity":
            day = F.array_position(F.array(*[F.lit(d) for d in WEEKDAY_NAMES]), F.col(label))
            sort_value = -F.coalesce(day, F.lit(len(WEEKDAY_NAMES) + 1))
        values = [F.struct(F.lit(m).alias("metric"), F.col(m).cast(VALUE).alias("value")) for m in measures]
        parts.append(
            build(src).select(
                F.lit(panel).alias("panel"),
                F.col(label).cast("string").alias("label"),
                sort_value.cast(VALUE).alias("sort_value"),
                F.array(*values).alias("measures"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def dashboard_feed(src: Src) -> DataFrame:
    """All six dashboard reports as one long table: panel, position, label, metric, value.

    position is a row's place in its report: by measure descending (null
    first), then label (null last); weekdays from Sunday.
    """
    order = [F.col("sort_value").desc_nulls_first(), F.col("label").asc_nulls_last()]
    placed = number_within(stacked_panels(reports.with_line_totals(src)), "panel", order, "position")
    return placed.select("panel", F.col("position").cast("int").alias("position"), "label", F.explode("measures").alias("m")).select(
        "panel", "position", "label", "m.metric", "m.value"
    )


def report_leaders(src: Src, max_rank: int = 3) -> DataFrame:
    """Per report: rows ranked 1 to ``max_rank`` (ties kept) with their percentage lead over the next row.

    The rows of each value are counted first.  The ranks of the few highest values, and what follows each, then
    come from those counts, so a tie of millions of rows is never sorted or gathered.
    """
    checkpoint_root(src["invoice"].sparkSession)
    rows = stacked_panels(reports.with_line_totals(src)).select("panel", "label", F.col("measures")[0]["value"].alias("value"))
    rows = rows.where(F.col("value").isNotNull()).checkpoint()

    # Rows of one value are in order of their labels, null last: all but the last are followed by an equal.
    last = F.when(F.count("label") == F.count(F.lit(1)), F.max("label")).alias("last")
    values = rows.groupBy("panel", "value").agg(F.count(F.lit(1)).alias("n"), last)
    downwards = Window.partitionBy("panel").orderBy(F.col("value").desc())
    top = values.withColumn("place", F.row_number().over(downwards)).where(F.col("place") <= max_rank + 1)
    above = F.coalesce(F.sum("n").over(downwards.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    top = top.withColumn("rank", (above + 1).cast("int")).withColumn("below", F.lead("value").over(downwards))
    leaders = top.where(F.col("rank") <= max_rank).select("panel", "value", "rank", "last", "below")

    following = F.when(F.col("label").eqNullSafe(F.col("last")), F.col("below")).otherwise(F.col("value"))
    lead = F.when(
        following != 0,
        # Exact decimal difference, then the ratio in double precision.
        (F.col("value") - following).cast("double") * 100 / following.cast("double"),
    )
    # At most ``max_rank`` values for each report.
    return rows.join(F.broadcast(leaders), ["panel", "value"]).select("panel", "label", "value", "rank", lead.alias("lead_pct"))


def star_reconciliation(src: Src, sales: DataFrame, lines: DataFrame, dates: DataFrame) -> DataFrame:
    """Four laws tying the stars and reports to each other and to the source tables.

    ``sales``, ``lines`` and ``dates`` are the published sales fact, line fact
    and date dimension.

    weekday_revenue: the weekday report's revenue sums to the invoice totals.
    sales_within_lines: every sales-fact line id is a line id of the line fact.
    sales_dates_known: every sales-fact date is in the date dimension.
    line_amounts: the line fact's amounts sum to price times quantity of the
    lines that have an invoice (once per matching invoice row).
    """
    weekday_sum = reports.weekday_activity(src, ordered=False).agg(F.sum("TotalRevenue")).scalar()
    invoice_sum = src["invoice"].agg(F.sum("Total")).scalar()
    law1 = F.coalesce(weekday_sum == invoice_sum, weekday_sum.isNull() & invoice_sum.isNull())

    line_ids = lines.select(F.col("InvoiceLineId").alias("invoice_line_id")).distinct()
    unmatched_lines = sales.select("invoice_line_id").join(line_ids, "invoice_line_id", "left_anti").agg(F.count(F.lit(1)))
    dates = dates.select("date_id").where(F.col("date_id").isNotNull())
    unknown_dates = (
        sales.select("date_id").where(F.col("date_id").isNotNull()).join(dates, "date_id", "left_anti").agg(F.count(F.lit(1)))
    )
    fact_sum = lines.agg(F.sum("TotalAmount")).scalar()
    inv_per_id = src["invoice"].groupBy("InvoiceId").agg(F.count(F.lit(1)).alias("k"))
    expected = (
        src["invoice_line"]
        .select("InvoiceId", line_amount().alias("amount"))
        .join(inv_per_id, "InvoiceId")
        .agg(F.sum(F.col("amount") * F.col("k")))
        .scalar()
    )
    law4 = F.coalesce(fact_sum == expected, fact_sum.isNull() & expected.isNull())

    spark = src["invoice"].sparkSession
    base = spark.range(1).select(
        F.array(
            F.struct(F.lit("weekday_revenue").alias("check_name"), F.when(law1, 0).otherwise(1).cast("bigint").alias("violations")),
            F.struct(F.lit("sales_within_lines").alias("check_name"), unmatched_lines.scalar().cast("bigint").alias("violations")),
            F.struct(F.lit("sales_dates_known").alias("check_name"), unknown_dates.scalar().cast("bigint").alias("violations")),
            F.struct(F.lit("line_amounts").alias("check_name"), F.when(law4, 0).otherwise(1).cast("bigint").alias("violations")),
        ).alias("c")
    )
    return base.select(F.explode("c").alias("c")).select(
        "c.check_name", (F.col("c.violations") == 0).alias("passed"), "c.violations"
    )
