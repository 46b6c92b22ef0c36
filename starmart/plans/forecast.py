"""Monthly revenue of each billing country for the coming year, and how the same forecast would have done in the past one."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import calendar_date

#: Yearly growth is not carried on beyond these limits.
LEAST_GROWTH, MOST_GROWTH = 0.5, 2.0


def _month(number: int) -> date:
    return date(number // 12, number % 12 + 1, 1)


def expected_totals(totals: dict[int, float], first: int) -> list[float]:
    """Revenue of all countries in the twelve months from ``first``, from that of the months before it.

    The level is the last year's mean, carried on by its growth over the year before.  Each calendar month's share
    of a year is averaged over all full years.  Months are numbered; one without revenue is missing.
    """
    years = (first - min(totals) + 11) // 12
    means = [max(0.0, sum(totals.get(first - 12 * y - m, 0.0) for m in range(1, 13)) / 12) for y in range(years)]
    full = [y for y in range((first - min(totals)) // 12) if means[y] > 0]
    growth = min(MOST_GROWTH, max(LEAST_GROWTH, means[0] / means[1])) if len(full) > 1 and full[:2] == [0, 1] else 1.0
    season = lambda m: sum(totals.get(first - 12 * (y + 1) + m, 0.0) / means[y] for y in full) / len(full) if full else 1.0
    return [max(0.0, means[0] * growth * season(m)) for m in range(12)]


def country_revenue_forecast(invoices: DataFrame) -> DataFrame:
    """(part, BillingCountry, month, revenue, forecast): ``test`` covers the last twelve months, ``next`` the twelve after them.

    ``test`` is forecast only from rows before its months.  A country gets its share of the last two years' revenue
    in the months expected of all countries.  Rows without date or total are left out.
    """
    day = calendar_date("InvoiceDate")
    monthly = (
        invoices.where(day.isNotNull() & F.col("Total").isNotNull())
        .groupBy("BillingCountry", (F.year(day) * 12 + F.month(day) - 1).alias("number"))
        .agg(F.sum("Total").cast("decimal(20,2)").alias("revenue"))
    )
    # One row for each calendar month.
    totals = {r["number"]: float(r["revenue"]) for r in monthly.groupBy("number").agg(F.sum("revenue").alias("revenue")).collect()}
    latest = max(totals, default=0)
    found = None
    for part, first in (("test", latest - 11), ("next", latest + 1)):
        before = {n: r for n, r in totals.items() if n < first}
        expected = expected_totals(before, first) if before else []
        months = F.array(*[F.struct(F.lit(_month(first + m)).alias("month"), F.lit(first + m).alias("number"), F.lit(e).alias("all")) for m, e in enumerate(expected)])
        recent = sum(r for n, r in before.items() if n >= first - 24)
        share = F.greatest(F.lit(0.0), F.coalesce(F.sum(F.when(F.col("number") >= first - 24, F.col("revenue"))).cast("double") / recent if recent > 0 else F.lit(0.0), F.lit(0.0)))
        countries = monthly.where(F.col("number") < first).groupBy("BillingCountry").agg(share.alias("share"))
        if not expected:
            months = F.expr("cast(array() as array<struct<month: date, number: int, all: double>>)")
        rows = countries.select(F.lit(part).alias("part"), "BillingCountry", "share", F.explode(months).alias("m")).select(
            "part", "BillingCountry", "m.month", "m.number", (F.col("share") * F.col("m.all")).alias("forecast")
        )
        found = rows if found is None else found.unionByName(rows)
    actual = monthly.select(F.col("BillingCountry").alias("country"), F.col("number").alias("n"), "revenue")
    joined = found.join(actual, F.col("BillingCountry").eqNullSafe(F.col("country")) & (F.col("number") == F.col("n")), "left")
    revenue = F.when(F.col("part") == "test", F.coalesce("revenue", F.lit(0).cast("decimal(20,2)"))).alias("revenue")
    return joined.select("part", "BillingCountry", "month", revenue, "forecast")
