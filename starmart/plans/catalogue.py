"""Sales seen from the catalogue and the staff: playlists, track lengths, composers and years of service.

Sale lines and invoices are reduced to one row per track or customer before
they are joined, as in the other reports, so that a hit track costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import calendar_date, full_name, line_amount
from starmart.operators.ranking import by_measure

Src = Mapping[str, DataFrame]

#: What stands between the names of several composers.
BETWEEN_COMPOSERS = ",|&|/| and "


def _sales_per_track(src: Src) -> DataFrame:
    return src["invoice_line"].groupBy("TrackId").agg(F.count("*").alias("lines"), F.sum(line_amount()).alias("revenue"))


def playlist_revenue(src: Src) -> DataFrame:
    """Lines and revenue of each playlist's distinct member tracks, with playlists ranked by revenue.

    A line counts once for every playlist that holds its track.  Playlists
    that sold nothing are listed with a revenue of 0.00.  The playlist table has a fixed, small size,
    so ranking it in one task is cheap.
    """
    members = src["playlist_track"].select("PlaylistId", "TrackId").distinct()
    sold = members.join(_sales_per_track(src), "TrackId").groupBy("PlaylistId").agg(F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue"))
    out = src["playlist"].select("PlaylistId", "Name").join(sold, "PlaylistId", "left").select(
        "PlaylistId", "Name", F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(31,2)").alias("revenue"),
    )
    return out.withColumn("rank", F.rank().over(Window.orderBy(F.desc("revenue")))).orderBy("rank", "PlaylistId")


def track_length_buckets(src: Src) -> DataFrame:
    """Distinct catalogue tracks and their sale lines per whole minute of length, shortest first."""
    minute = F.floor(F.col("Milliseconds") / 60000).cast("bigint")
    tracks = src["track"].where(F.col("Milliseconds").isNotNull()).select(minute.alias("minute"), "TrackId").distinct()
    out = tracks.join(_sales_per_track(src).select("TrackId", "lines"), "TrackId", "left").groupBy("minute").agg(
        F.count("TrackId").alias("tracks"), F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("lines")
    )
    return out.orderBy("minute")


def employee_tenure_revenue(src: Src) -> DataFrame:
    """Invoices and revenue of each representative's customers by full years since the representative was hired.

    Years are null if the hiring or invoice date is, and negative for sales before hiring.
    """
    per_day = src["invoice"].groupBy("CustomerId", calendar_date("InvoiceDate").alias("day")).agg(F.count("*").alias("n"), F.sum("Total").alias("total"))
    served = src["store_customer"].select("CustomerId", F.col("SupportRepId").alias("EmployeeId")).distinct()
    staff = src["employee"].select("EmployeeId", "HireDate", full_name().alias("EmployeeName"))
    month_day = lambda c: F.month(c) * 100 + F.dayofmonth(c)
    years = F.year("day") - F.year("HireDate") - (month_day("day") < month_day("HireDate")).cast("int")
    return (
        per_day.join(served, "CustomerId")
        .join(staff, "EmployeeId")
        .groupBy("EmployeeId", years.alias("tenure_years"), "EmployeeName")
        .agg(F.sum("n").cast("bigint").alias("invoices"), F.sum("total").cast("decimal(20,2)").alias("revenue"))
    )


def revenue_by_composer(src: Src) -> DataFrame:
    """Sale lines and revenue per composer name, largest first.

    A track's composer text may name several people; a line counts in full for each of them.
    """
    names = F.explode(F.transform(F.split("Composer", BETWEEN_COMPOSERS), lambda name: F.trim(name)))
    composers = src["track"].select("TrackId", names.alias("Composer")).where(F.col("Composer") != "").distinct()
    out = composers.join(_sales_per_track(src), "TrackId").groupBy("Composer").agg(
        F.sum("lines").cast("bigint").alias("lines"), F.sum("revenue").cast("decimal(31,2)").alias("Revenue")
    )
    return out.orderBy(*by_measure("Revenue", "Composer"))
