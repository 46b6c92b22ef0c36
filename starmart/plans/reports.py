"""The six dashboard reports and the sales reports built beside them.

Every report reads the source tables (not the star), groups by a display
label so that namesakes merge and a null label forms one group, and orders its
rows largest first.

Sale lines are by far the largest table and are skewed: one track sits on
about a tenth of all lines.  Measures over lines are therefore reduced to one
row per join key (TrackId, or CustomerId for invoices) with a partial
(map-side) and final aggregate before any dimension join.  Since every measure
is a count or a sum, summing the per-key partials over the join gives exactly
the result of joining first, including the multiplication by repeated
dimension rows, and the hot keys never reach a join as one huge partition.

Each function takes ``src``, a mapping from source table name to DataFrame,
and returns a lazy DataFrame.  The ``*_SQL`` constants state the same results
in plain SQL over the source tables; the tests compare both.
"""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import calendar_date, full_name, line_amount, weekday_name, weekday_number
from starmart.operators.ranking import by_measure, ranked_within, top_k
from starmart.session import checkpoint_root

Src = Mapping[str, DataFrame]

LINE_TOTALS = "line_totals"


def with_line_totals(src: Src) -> Src:
    """The same tables, with the sums of sale lines per track worked out once and stored, for runs of several reports."""
    checkpoint_root(src["invoice_line"].sparkSession)
    return ChainMap({LINE_TOTALS: _line_totals(src).checkpoint()}, src)


def _line_totals(src: Src) -> DataFrame:
    """Sale lines reduced to one row per track: line count, counted quantities, units and revenue."""
    if isinstance(src, ChainMap) and LINE_TOTALS in src.maps[0]:
        return src[LINE_TOTALS]
    return src["invoice_line"].groupBy("TrackId").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("Quantity").alias("counted"),
        F.sum("Quantity").alias("units"),
        F.sum(line_amount()).alias("revenue"),
    )


def _tracks_with(src: Src, *cols: str) -> DataFrame:
    return src["track"].select("TrackId", *cols)


# ---------------------------------------------------------------- top tracks


def top_tracks(src: Src, k: int = 10) -> DataFrame:
    """Track names with the most sale lines (lines with a non-null quantity), top ``k``.

    Lines pair with every track row of their TrackId; namesake tracks merge.
    """
    per_track = _line_totals(src).join(_tracks_with(src, "Name"), "TrackId")
    named = per_track.groupBy(F.col("Name").alias("TrackName")).agg(F.sum("counted").cast("bigint").alias("TotalSales"))
    return top_k(named, "TotalSales", "TrackName", k)



def top_tracks_by_units(src: Src, k: int = 10) -> DataFrame:
    """Track names with the most units sold (sum of quantity), top ``k``; a null sum ranks lowest."""
    per_track = _line_totals(src).join(_tracks_with(src, "Name"), "TrackId")
    named = per_track.groupBy(F.col("Name").alias("TrackName")).agg(F.sum("units").cast("bigint").alias("UnitsSold"))
    return top_k(named, "UnitsSold", "TrackName", k)


TOP_TRACKS_BY_UNITS_SQL = """
SELECT t.Name AS TrackName, CAST(SUM(il.Quantity) AS BIGINT) AS UnitsSold
FROM invoice_line il JOIN track t ON il.TrackId = t.TrackId
GROUP BY t.Name
ORDER BY UnitsSold DESC NULLS LAST, TrackName ASC NULLS LAST
LIMIT 10
"""


def top_albums(src: Src, k: int = 10) -> DataFrame:
    """Album titles with the most sale lines (non-null quantity), through track and album, top ``k``."""
    per_album = (
        _line_totals(src)
        .join(_tracks_with(src, "AlbumId"), "TrackId")
        .groupBy("AlbumId")
        .agg(F.sum("counted").alias("counted"))
    )
    titled = per_album.join(src["album"].select("AlbumId", "Title"), "AlbumId")
    named = titled.groupBy(F.col("Title").alias("AlbumTitle")).agg(F.sum("counted").cast("bigint").alias("TotalSales"))
    return top_k(named, "TotalSales", "AlbumTitle", k)


TOP_ALBUMS_SQL = """
SELECT a.Title AS AlbumTitle, COUNT(il.Quantity) AS TotalSales
FROM invoice_line il JOIN track t ON il.TrackId = t.TrackId JOIN album a ON t.AlbumId = a.AlbumId
GROUP BY a.Title
ORDER BY TotalSales DESC, AlbumTitle ASC NULLS LAST
LIMIT 10
"""


def top_tracks_per_genre(src: Src, max_rank: int = 3) -> DataFrame:
    """Within each genre name, track names ranked by sale lines, ranks 1 to ``max_rank`` with ties kept."""
    per_track = _line_totals(src).join(_tracks_with(src, "Name", "GenreId"), "TrackId")
    genres = src["genre"].select("GenreId", F.col("Name").alias("Genre"))
    pairs = (
        per_track.join(genres, "GenreId")
        .groupBy("Genre", F.col("Name").alias("TrackName"))
        .agg(F.sum("lines").cast("bigint").alias("TotalSales"))
    )
    ranked = ranked_within(pairs, ["Genre"], "TotalSales", max_rank)
    return ranked.select("Genre", "TrackName", "TotalSales", F.col("rank").cast("int").alias("rank"))


TOP_TRACKS_PER_GENRE_SQL = """
SELECT Genre, TrackName, TotalSales, CAST(rnk AS INTEGER) AS rank FROM (
  SELECT g.Name AS Genre, t.Name AS TrackName, COUNT(*) AS TotalSales,
         RANK() OVER (PARTITION BY g.Name ORDER BY COUNT(*) DESC) AS rnk
  FROM invoice_line il JOIN track t ON il.TrackId = t.TrackId JOIN genre g ON t.GenreId = g.GenreId
  GROUP BY g.Name, t.Name
) WHERE rnk <= 3
"""

# ---------------------------------------------------------------- revenue


def revenue_by_genre(src: Src, ordered: bool = True) -> DataFrame:
    """Line revenue (price charged times quantity) per genre name, largest first."""
    # Genre is a small fixed table: per-track totals meet it directly (broadcast), no regroup per GenreId.
    per_track = _line_totals(src).join(_tracks_with(src, "GenreId"), "TrackId")
    named = per_track.join(src["genre"].select("GenreId", "Name"), "GenreId")
    out = named.groupBy(F.col("Name").alias("Genre")).agg(F.sum("revenue").cast("decimal(31,2)").alias("Revenue"))
    return out.orderBy(*by_measure("Revenue", "Genre")) if ordered else out



def revenue_by_media_type(src: Src) -> DataFrame:
    """Line count and revenue per media type name, largest revenue first."""
    per_track = _line_totals(src).join(_tracks_with(src, "MediaTypeId"), "TrackId")
    named = per_track.join(src["media_type"].select("MediaTypeId", "Name"), "MediaTypeId")
    out = named.groupBy(F.col("Name").alias("MediaType")).agg(
        F.sum("lines").cast("bigint").alias("lines"), F.sum("revenue").cast("decimal(31,2)").alias("Revenue")
    )
    return out.orderBy(*by_measure("Revenue", "MediaType"))


REVENUE_BY_MEDIA_TYPE_SQL = """
SELECT m.Name AS MediaType, COUNT(*) AS lines, CAST(SUM(il.UnitPrice * il.Quantity) AS DECIMAL(31,2)) AS Revenue
FROM invoice_line il JOIN track t ON il.TrackId = t.TrackId JOIN media_type m ON t.MediaTypeId = m.MediaTypeId
GROUP BY m.Name
ORDER BY Revenue DESC NULLS FIRST, MediaType ASC NULLS LAST
"""


def revenue_by_artist(src: Src) -> DataFrame:
    """Line revenue per artist name, through track and album; tracks without album never count."""
    per_album = (
        _line_totals(src)
        .join(_tracks_with(src, "AlbumId"), "TrackId")
        .groupBy("AlbumId")
        .agg(F.sum("revenue").alias("revenue"))
    )
    per_artist = (
        per_album.join(src["album"].select("AlbumId", "ArtistId"), "AlbumId")
        .groupBy("ArtistId")
        .agg(F.sum("revenue").alias("revenue"))
    )
    named = per_artist.join(src["artist"].select("ArtistId", "Name"), "ArtistId")
    out = named.groupBy(F.col("Name").alias("ArtistName")).agg(F.sum("revenue").cast("decimal(31,2)").alias("Revenue"))
    return out.orderBy(*by_measure("Revenue", "ArtistName"))


REVENUE_BY_ARTIST_SQL = """
SELECT ar.Name AS ArtistName, CAST(SUM(il.UnitPrice * il.Quantity) AS DECIMAL(31,2)) AS Revenue
FROM invoice_line il JOIN track t ON il.TrackId = t.TrackId JOIN album a ON t.AlbumId = a.AlbumId
JOIN artist ar ON a.ArtistId = ar.ArtistId
GROUP BY ar.Name
ORDER BY Revenue DESC NULLS FIRST, ArtistName ASC NULLS LAST
"""


def _invoice_totals_per_customer(src: Src) -> DataFrame:
    return src["invoice"].groupBy("CustomerId").agg(
        F.count(F.lit(1)).alias("invoices"), F.sum("Total").alias("revenue")
    )


def revenue_by_country(src: Src, ordered: bool = True) -> DataFrame:
    """Invoice totals per customer country (not billing country), largest first."""
    per_customer = _invoice_totals_per_customer(src).join(src["store_customer"].select("CustomerId", "Country"), "CustomerId")
    out = per_customer.groupBy("Country").agg(F.sum("revenue").cast("decimal(20,2)").alias("Revenue"))
    return out.orderBy(*by_measure("Revenue", "Country")) if ordered else out



def revenue_by_billing_country(src: Src) -> DataFrame:
    """Invoice count and totals per billing country as written on the invoice, largest first."""
    out = src["invoice"].groupBy("BillingCountry").agg(
        F.count(F.lit(1)).alias("invoices"), F.sum("Total").cast("decimal(20,2)").alias("Revenue")
    )
    return out.orderBy(*by_measure("Revenue", "BillingCountry"))


REVENUE_BY_BILLING_COUNTRY_SQL = """
SELECT BillingCountry, COUNT(*) AS invoices, CAST(SUM(Total) AS DECIMAL(20,2)) AS Revenue
FROM invoice GROUP BY BillingCountry
ORDER BY Revenue DESC NULLS FIRST, BillingCountry ASC NULLS LAST
"""


def revenue_by_employee(src: Src, ordered: bool = True) -> DataFrame:
    """Invoice totals per support representative's full name; unassigned customers drop out."""
    per_customer = _invoice_totals_per_customer(src).join(
        src["store_customer"].select("CustomerId", "SupportRepId"), "CustomerId"
    )
    reps = src["employee"].select(F.col("EmployeeId").alias("SupportRepId"), full_name().alias("EmployeeName"))
    out = per_customer.join(reps, "SupportRepId").groupBy("EmployeeName").agg(
        F.sum("revenue").cast("decimal(20,2)").alias("Revenue")
    )
    return out.orderBy(*by_measure("Revenue", "EmployeeName")) if ordered else out



def tracks_per_album(src: Src, ordered: bool = True) -> DataFrame:
    """Catalogue tracks per album title, sold or not; empty albums drop out. Largest first."""
    per_album = src["track"].groupBy("AlbumId").agg(F.count(F.lit(1)).alias("tracks"))
    titled = per_album.join(src["album"].select("AlbumId", "Title"), "AlbumId")
    out = titled.groupBy(F.col("Title").alias("AlbumTitle")).agg(F.sum("tracks").cast("bigint").alias("NumberOfTracks"))
    return out.orderBy(*by_measure("NumberOfTracks", "AlbumTitle")) if ordered else out



def weekday_activity(src: Src, ordered: bool = True) -> DataFrame:
    """Invoice count and revenue per day of the week, Sunday first; null dates form a last row."""
    per_day = (
        src["invoice"]
        .groupBy(weekday_number(calendar_date("InvoiceDate")).alias("dow"))
        .agg(F.count("InvoiceId").alias("TotalInvoices"), F.sum("Total").cast("decimal(20,2)").alias("TotalRevenue"))
    )
    if ordered:
        per_day = per_day.orderBy(F.col("dow").asc_nulls_last())
    return per_day.select(weekday_name(F.col("dow")).alias("DayOfWeek"), "TotalInvoices", "TotalRevenue")



def monthly_revenue(src: Src) -> DataFrame:
    """Invoice count and revenue per calendar month of the invoice date, in time order."""
    d = calendar_date("InvoiceDate")
    out = (
        src["invoice"]
        .where(F.col("InvoiceDate").isNotNull())
        .groupBy(F.year(d).alias("year"), F.month(d).alias("month"))
        .agg(F.count(F.lit(1)).alias("invoices"), F.sum("Total").cast("decimal(20,2)").alias("revenue"))
    )
    return out.orderBy("year", "month")


MONTHLY_REVENUE_SQL = """
SELECT CAST(year(InvoiceDate) AS INTEGER) AS year, CAST(month(InvoiceDate) AS INTEGER) AS month,
       COUNT(*) AS invoices, CAST(SUM(Total) AS DECIMAL(20,2)) AS revenue
FROM invoice WHERE InvoiceDate IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2
"""


def genre_revenue_by_country(src: Src) -> DataFrame:
    """Line revenue per customer country and genre name.

    Lines are shuffled once, by InvoiceId, to find their country.  They are
    then summed per country and track, so that the join to tracks sees no hot track.
    """
    invoice_country = src["invoice"].select("InvoiceId", "CustomerId").join(
        src["store_customer"].select("CustomerId", "Country"), "CustomerId"
    )
    per_track = (
        src["invoice_line"]
        .select("InvoiceId", "TrackId", line_amount().alias("amount"))
        .join(invoice_country.select("InvoiceId", "Country"), "InvoiceId")
        .groupBy("Country", "TrackId")
        .agg(F.sum("amount").alias("revenue"))
    )
    track_genre = src["track"].select("TrackId", "GenreId").join(
        src["genre"].select("GenreId", F.col("Name").alias("Genre")), "GenreId"
    )
    out = (
        per_track.join(track_genre, "TrackId")
        .groupBy("Country", "Genre")
        .agg(F.sum("revenue").cast("decimal(31,2)").alias("Revenue"))
    )
    return out.orderBy(F.col("Revenue").desc_nulls_first(), F.col("Country").asc_nulls_last(), F.col("Genre").asc_nulls_last())


GENRE_REVENUE_BY_COUNTRY_SQL = """
SELECT c.Country, g.Name AS Genre, CAST(SUM(il.UnitPrice * il.Quantity) AS DECIMAL(31,2)) AS Revenue
FROM invoice_line il JOIN invoice i ON il.InvoiceId = i.InvoiceId
JOIN store_customer c ON i.CustomerId = c.CustomerId
JOIN track t ON il.TrackId = t.TrackId JOIN genre g ON t.GenreId = g.GenreId
GROUP BY c.Country, g.Name
"""


def revenue_rollup_country_year(src: Src) -> DataFrame:
    """Invoice revenue by customer country and year, with country subtotals and a grand total."""
    per_customer_year = (
        src["invoice"]
        .groupBy("CustomerId", F.year(calendar_date("InvoiceDate")).alias("year"))
        .agg(F.count(F.lit(1)).alias("invoices"), F.sum("Total").alias("revenue"))
    )
    joined = per_customer_year.join(src["store_customer"].select("CustomerId", "Country"), "CustomerId")
    rolled = joined.rollup("Country", "year").agg(
        F.grouping_id().alias("gid"),
        F.sum("invoices").cast("bigint").alias("invoices"),
        F.sum("revenue").cast("decimal(20,2)").alias("revenue"),
    )
    level = F.when(F.col("gid") == 0, "country_year").when(F.col("gid") == 1, "country").otherwise("all")
    return rolled.select(level.alias("level"), "Country", F.col("year").cast("int").alias("year"), "invoices", "revenue")


REVENUE_ROLLUP_COUNTRY_YEAR_SQL = """
SELECT CASE GROUPING(c.Country, year(i.InvoiceDate)) WHEN 0 THEN 'country_year' WHEN 1 THEN 'country' ELSE 'all' END AS level,
       c.Country, CAST(year(i.InvoiceDate) AS INTEGER) AS year, COUNT(*) AS invoices,
       CAST(SUM(i.Total) AS DECIMAL(20,2)) AS revenue
FROM invoice i JOIN store_customer c ON i.CustomerId = c.CustomerId
GROUP BY ROLLUP (c.Country, year(i.InvoiceDate))
"""

# ---------------------------------------------------------------- catalogue


def unsold_tracks(src: Src) -> DataFrame:
    """Catalogue track rows whose TrackId is on no invoice line.

    The sold ids are deduplicated (map-side first) before the anti join, so the
    hot tracks shrink to one row each.
    """
    sold = src["invoice_line"].select("TrackId").where(F.col("TrackId").isNotNull()).distinct()
    return src["track"].select("TrackId", "Name", "AlbumId", "GenreId").join(sold, "TrackId", "left_anti")


UNSOLD_TRACKS_SQL = """
SELECT TrackId, Name, AlbumId, GenreId FROM track t
WHERE NOT EXISTS (SELECT 1 FROM invoice_line il WHERE il.TrackId = t.TrackId)
"""


def playlist_summary(src: Src) -> DataFrame:
    """Every playlist with its distinct member tracks and how many are missing from the catalogue."""
    members = src["playlist_track"].select("PlaylistId", "TrackId").where(
        F.col("PlaylistId").isNotNull() & F.col("TrackId").isNotNull()
    ).distinct()
    known = src["track"].select("TrackId").distinct().withColumn("known", F.lit(True))
    per_list = (
        members.join(known, "TrackId", "left")
        .groupBy("PlaylistId")
        .agg(F.count(F.lit(1)).alias("tracks"), F.count_if(F.col("known").isNull()).alias("missing"))
    )
    lists = src["playlist"].select("PlaylistId", "Name").where(F.col("PlaylistId").isNotNull())
    return lists.join(per_list, "PlaylistId", "left").select(
        "PlaylistId",
        "Name",
        F.coalesce("tracks", F.lit(0)).cast("bigint").alias("tracks"),
        F.coalesce("missing", F.lit(0)).cast("bigint").alias("missing"),
    )


PLAYLIST_SUMMARY_SQL = """
WITH m AS (SELECT DISTINCT PlaylistId, TrackId FROM playlist_track),
     k AS (SELECT DISTINCT TrackId FROM track)
SELECT p.PlaylistId, p.Name,
       (SELECT COUNT(*) FROM m WHERE m.PlaylistId = p.PlaylistId) AS tracks,
       (SELECT COUNT(*) FROM m WHERE m.PlaylistId = p.PlaylistId AND m.TrackId NOT IN (SELECT TrackId FROM k)) AS missing
FROM playlist p
"""


def playlist_genre_mix(src: Src) -> DataFrame:
    """Distinct tracks of each genre name in each playlist."""
    members = src["playlist_track"].select("PlaylistId", "TrackId").distinct()
    track_genre = src["track"].select("TrackId", "GenreId").join(
        src["genre"].select("GenreId", F.col("Name").alias("Genre")), "GenreId"
    )
    reached = members.join(track_genre, "TrackId").select("PlaylistId", "Genre", "TrackId").distinct()
    return reached.groupBy("PlaylistId", "Genre").agg(F.count(F.lit(1)).alias("tracks"))


PLAYLIST_GENRE_MIX_SQL = """
SELECT pt.PlaylistId, g.Name AS Genre, COUNT(DISTINCT pt.TrackId) AS tracks
FROM (SELECT DISTINCT PlaylistId, TrackId FROM playlist_track) pt
JOIN track t ON pt.TrackId = t.TrackId JOIN genre g ON t.GenreId = g.GenreId
GROUP BY pt.PlaylistId, g.Name
"""
