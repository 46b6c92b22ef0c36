"""Builders of the two star schemas.

*Wide star* (namespace ``star``): seven snapshot dimensions under snake-case
names and ``fact_sales``, a line-grain fact that keeps a line only if its
invoice, track, album and customer exist, with the representative joined
optionally.  *Compact star* (namespace ``star_compact``): seven dimensions with
source column names and ``fact_invoice_line``, every line that has an invoice.

Dimensions are full snapshots on source keys: no surrogate keys, no history,
repeats and nulls kept.  Facts read the source tables, not the dimensions, so
the sixteen builds are independent and can be written in any order.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import calendar_date, line_amount

Src = Mapping[str, DataFrame]

# ------------------------------------------------------------- wide star


def dim_artist(src: Src) -> DataFrame:
    return src["artist"].select(F.col("ArtistId").alias("artist_id"), F.col("Name").alias("artist_name"))


def dim_album(src: Src) -> DataFrame:
    return src["album"].select(
        F.col("AlbumId").alias("album_id"), F.col("Title").alias("album_title"), F.col("ArtistId").alias("artist_id")
    )


def dim_date(src: Src) -> DataFrame:
    """One row per calendar date that has an invoice (and one all-null row if some date is null)."""
    d = src["invoice"].select(calendar_date("InvoiceDate").alias("date_id")).distinct()
    return d.select(
        "date_id",
        F.dayofmonth("date_id").alias("day"),
        F.month("date_id").alias("month"),
        F.quarter("date_id").alias("quarter"),
        F.year("date_id").alias("year"),
    )


def dim_customers(src: Src) -> DataFrame:
    return src["store_customer"].select(
        F.col("CustomerId").alias("customer_id"),
        F.col("FirstName").alias("first_name"),
        F.col("LastName").alias("last_name"),
        "Country",
        "City",
        "Email",
    )


def dim_employees(src: Src) -> DataFrame:
    return src["employee"].select(
        F.col("EmployeeId").alias("employee_id"),
        F.col("FirstName").alias("first_name"),
        F.col("LastName").alias("last_name"),
        "Title",
    )


def dim_tracks(src: Src) -> DataFrame:
    return src["track"].select(F.col("TrackId").alias("track_id"), F.col("Name").alias("track_name"), "Composer")


def dim_genre(src: Src) -> DataFrame:
    return src["genre"].select(F.col("GenreId").alias("genre_id"), F.col("Name").alias("genre_name"))


def fact_sales(src: Src) -> DataFrame:
    """Line-grain sales fact of the wide star.

    Join order keeps the big line table to two shuffles: tracks are joined to
    albums, and invoices to their customer's representative, before any line
    is touched.  Lines then meet invoices on InvoiceId and tracks on TrackId.
    Adaptive execution splits the hot track's partition if a sort-merge join
    is chosen, and broadcasts a mapping only when its measured size is small.
    """
    track_album = src["track"].select("TrackId", "AlbumId", "GenreId").join(
        src["album"].select("AlbumId", "ArtistId"), "AlbumId"
    )
    reps = src["employee"].select(F.col("EmployeeId").alias("SupportRepId"), F.col("EmployeeId").alias("employee_id"))
    customer_rep = (
        src["store_customer"]
        .select("CustomerId", "SupportRepId")
        .join(reps, "SupportRepId", "left")
        .select("CustomerId", "employee_id")
    )
    invoices = src["invoice"].select("InvoiceId", "CustomerId", calendar_date("InvoiceDate").alias("date_id"))
    lines = src["invoice_line"].select("InvoiceLineId", "InvoiceId", "TrackId", "Quantity", "UnitPrice")
    joined = lines.join(invoices.join(customer_rep, "CustomerId"), "InvoiceId").join(track_album, "TrackId")
    return joined.select(
        F.col("InvoiceId").alias("invoice_id"),
        "date_id",
        F.col("InvoiceLineId").alias("invoice_line_id"),
        F.col("TrackId").alias("track_id"),
        F.col("CustomerId").alias("customer_id"),
        "employee_id",
        F.col("Quantity").alias("quantity"),
        F.col("UnitPrice").alias("unit_price"),
        line_amount().alias("total"),
        F.col("AlbumId").alias("album_id"),
        F.col("GenreId").alias("genre_id"),
        F.col("ArtistId").alias("artist_id"),
    )


DIM_DATE_SQL = """
SELECT DISTINCT CAST(InvoiceDate AS DATE) AS date_id, CAST(day(InvoiceDate) AS INTEGER) AS day,
       CAST(month(InvoiceDate) AS INTEGER) AS month, CAST(quarter(InvoiceDate) AS INTEGER) AS quarter,
       CAST(year(InvoiceDate) AS INTEGER) AS year
FROM invoice
"""

# ------------------------------------------------------------- compact star


def compact_dim_artist(src: Src) -> DataFrame:
    return src["artist"].select("ArtistId", "Name")


def compact_dim_album(src: Src) -> DataFrame:
    return src["album"].select("AlbumId", "Title", "ArtistId")


def compact_dim_track(src: Src) -> DataFrame:
    return src["track"].select("TrackId", "Name", "AlbumId", "GenreId", "UnitPrice")


def compact_dim_genre(src: Src) -> DataFrame:
    return src["genre"].select("GenreId", "Name")


def compact_dim_customer(src: Src) -> DataFrame:
    return src["store_customer"].select("CustomerId", "FirstName", "LastName", "Country")


def compact_dim_invoice(src: Src) -> DataFrame:
    return src["invoice"].select("InvoiceId", calendar_date("InvoiceDate").alias("InvoiceDate"), "BillingCountry")


def compact_dim_employee(src: Src) -> DataFrame:
    return src["employee"].select("EmployeeId", "FirstName", "LastName")


def line_fact(lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """Lines paired with their invoices on InvoiceId, with amount, calendar date and customer."""
    inv = invoices.select("InvoiceId", calendar_date("InvoiceDate").alias("InvoiceDate"), "CustomerId")
    return lines.join(inv, "InvoiceId").select(
        "InvoiceLineId",
        "InvoiceId",
        "TrackId",
        "UnitPrice",
        "Quantity",
        line_amount().alias("TotalAmount"),
        "InvoiceDate",
        "CustomerId",
    )


def fact_invoice_line(src: Src) -> DataFrame:
    """Every invoice line that has an invoice; tracks and customers are not looked up."""
    return line_fact(src["invoice_line"], src["invoice"])


# Snapshot dimensions in plain SQL over the source tables.
DIM_SQL = {
    "dim_artist": "SELECT ArtistId AS artist_id, Name AS artist_name FROM artist",
    "dim_album": "SELECT AlbumId AS album_id, Title AS album_title, ArtistId AS artist_id FROM album",
    "dim_customers": "SELECT CustomerId AS customer_id, FirstName AS first_name, LastName AS last_name, Country, City, Email FROM store_customer",
    "dim_employees": "SELECT EmployeeId AS employee_id, FirstName AS first_name, LastName AS last_name, Title FROM employee",
    "dim_tracks": "SELECT TrackId AS track_id, Name AS track_name, Composer FROM track",
    "dim_genre": "SELECT GenreId AS genre_id, Name AS genre_name FROM genre",
    "compact_dim_artist": "SELECT ArtistId, Name FROM artist",
    "compact_dim_album": "SELECT AlbumId, Title, ArtistId FROM album",
    "compact_dim_track": "SELECT TrackId, Name, AlbumId, GenreId, UnitPrice FROM track",
    "compact_dim_genre": "SELECT GenreId, Name FROM genre",
    "compact_dim_customer": "SELECT CustomerId, FirstName, LastName, Country FROM store_customer",
    "compact_dim_invoice": "SELECT InvoiceId, CAST(InvoiceDate AS DATE) AS InvoiceDate, BillingCountry FROM invoice",
    "compact_dim_employee": "SELECT EmployeeId, FirstName, LastName FROM employee",
}

# ------------------------------------------------------------- registry

WIDE_STAR: dict[str, Callable[[Src], DataFrame]] = {
    "dim_artist": dim_artist,
    "dim_album": dim_album,
    "dim_date": dim_date,
    "dim_customers": dim_customers,
    "dim_employees": dim_employees,
    "dim_tracks": dim_tracks,
    "dim_genre": dim_genre,
    "fact_sales": fact_sales,
}

COMPACT_STAR: dict[str, Callable[[Src], DataFrame]] = {
    "dim_artist": compact_dim_artist,
    "dim_album": compact_dim_album,
    "dim_track": compact_dim_track,
    "dim_genre": compact_dim_genre,
    "dim_customer": compact_dim_customer,
    "dim_invoice": compact_dim_invoice,
    "dim_employee": compact_dim_employee,
    "fact_invoice_line": fact_invoice_line,
}

STARS: dict[str, dict[str, Callable[[Src], DataFrame]]] = {"star": WIDE_STAR, "star_compact": COMPACT_STAR}


def quarterly_revenue_star(src: Src) -> DataFrame:
    """Line revenue per year and quarter from the wide star's fact and date dimension.

    The fact is reduced to one row per date before it meets the date dimension
    (a few thousand rows), so the join moves no line-grain data.
    """
    per_date = fact_sales(src).groupBy("date_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("total").alias("revenue")
    )
    dates = dim_date(src).where(F.col("date_id").isNotNull())
    out = per_date.join(dates, "date_id").groupBy("year", "quarter").agg(
        F.sum("lines").cast("bigint").alias("lines"), F.sum("revenue").cast("decimal(31,2)").alias("revenue")
    )
    return out.orderBy("year", "quarter")

