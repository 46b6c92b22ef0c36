"""Customer, staff and data-quality analytics over the source tables.

All of these are grouped aggregates and joins; where a per-key reduction can
happen before a join (per customer, per invoice, per track) it does, so that
the reseller account and the hot tracks reach no join as one huge key.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import calendar_date, full_name, line_amount
from starmart.operators.hierarchy import chain_status, reach_pairs
from starmart.sources.tables import conform

Src = Mapping[str, DataFrame]

# ---------------------------------------------------------------- customers


def customer_purchase_summary(src: Src) -> DataFrame:
    """Per CustomerId on invoices: invoice rows, revenue, first and last purchase date."""
    d = calendar_date("InvoiceDate")
    return (
        src["invoice"]
        .where(F.col("CustomerId").isNotNull())
        .groupBy("CustomerId")
        .agg(
            F.count(F.lit(1)).alias("invoices"),
            F.sum("Total").cast("decimal(20,2)").alias("revenue"),
            F.min(d).alias("first_date"),
            F.max(d).alias("last_date"),
        )
    )


CUSTOMER_PURCHASE_SUMMARY_SQL = """
SELECT CustomerId, COUNT(*) AS invoices, CAST(SUM(Total) AS DECIMAL(20,2)) AS revenue,
       MIN(CAST(InvoiceDate AS DATE)) AS first_date, MAX(CAST(InvoiceDate AS DATE)) AS last_date
FROM invoice WHERE CustomerId IS NOT NULL GROUP BY CustomerId
"""


def customer_cohorts(src: Src) -> DataFrame:
    """Customers grouped by the month of their first purchase, counted as active per later month.

    One shuffle gathers each customer's set of active months (at most one
    entry per calendar month, however many invoices the customer has); the
    cohort is the smallest month in the set.
    """
    months = (
        src["invoice"]
        .where(F.col("CustomerId").isNotNull() & F.col("InvoiceDate").isNotNull())
        .select("CustomerId", F.trunc(calendar_date("InvoiceDate"), "month").alias("m"))
        .groupBy("CustomerId")
        .agg(F.collect_set("m").alias("ms"))
    )
    active = months.select(F.array_min("ms").alias("cohort_month"), F.explode("ms").alias("m"))
    since = (F.year("m") - F.year("cohort_month")) * 12 + F.month("m") - F.month("cohort_month")
    return active.groupBy("cohort_month", since.cast("int").alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers")
    )


CUSTOMER_COHORTS_SQL = """
WITH a AS (SELECT DISTINCT CustomerId, date_trunc('month', CAST(InvoiceDate AS DATE)) AS m
           FROM invoice WHERE CustomerId IS NOT NULL AND InvoiceDate IS NOT NULL),
     c AS (SELECT CustomerId, MIN(m) AS cohort_month FROM a GROUP BY CustomerId)
SELECT CAST(c.cohort_month AS DATE) AS cohort_month,
       CAST((year(a.m) - year(c.cohort_month)) * 12 + month(a.m) - month(c.cohort_month) AS INTEGER) AS months_since,
       COUNT(*) AS active_customers
FROM a JOIN c USING (CustomerId) GROUP BY 1, 2
"""


def customer_current_view(src: Src) -> DataFrame:
    """One current record per customer id.

    Exact repeats collapse.  When an id was exported with different details
    (a new city or e-mail) and nothing records which export is newer, the
    record with the most filled-in fields wins, then the greatest values in
    column order, so the choice is the same on every run.  ``variants`` tells
    how many distinct records the id had.
    """
    df = src["store_customer"]
    cols = [c for c in df.columns]
    filled = sum(
        (F.when(F.col(c).isNotNull() & (F.trim(F.col(c).cast("string")) != ""), 1).otherwise(0) for c in cols),
        F.lit(0),
    )
    record = F.struct(*[F.col(c) for c in cols if c != "CustomerId"])
    rank_key = F.struct(filled.alias("filled"), record.alias("r"))
    best = (
        df.where(F.col("CustomerId").isNotNull())
        .groupBy("CustomerId")
        .agg(F.max_by(record, rank_key).alias("rec"), F.count_distinct(record).alias("variants"))
    )
    return best.select("CustomerId", "rec.*", F.col("variants").cast("bigint").alias("variants"))


# ---------------------------------------------------------------- staff


def rep_portfolio(src: Src) -> DataFrame:
    """Per employee: assigned customers, those customers' invoices and revenue."""
    assigned = src["store_customer"].select("SupportRepId", "CustomerId").where(
        F.col("SupportRepId").isNotNull() & F.col("CustomerId").isNotNull()
    ).distinct()
    per_customer = src["invoice"].groupBy("CustomerId").agg(
        F.count(F.lit(1)).alias("invoices"), F.sum("Total").alias("revenue")
    )
    per_rep = (
        assigned.join(per_customer, "CustomerId", "left")
        .groupBy("SupportRepId")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.sum(F.coalesce("invoices", F.lit(0))).alias("invoices"),
            F.sum("revenue").alias("revenue"),
        )
    )
    staff = src["employee"].select("EmployeeId", full_name().alias("EmployeeName"))
    return staff.join(per_rep, staff["EmployeeId"] == per_rep["SupportRepId"], "left").select(
        "EmployeeId",
        "EmployeeName",
        F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"),
        F.coalesce("invoices", F.lit(0)).cast("bigint").alias("invoices"),
        F.col("revenue").cast("decimal(20,2)").alias("revenue"),
    )


REP_PORTFOLIO_SQL = """
WITH a AS (SELECT DISTINCT SupportRepId, CustomerId FROM store_customer
           WHERE SupportRepId IS NOT NULL AND CustomerId IS NOT NULL),
     r AS (SELECT a.SupportRepId, COUNT(DISTINCT a.CustomerId) AS customers, COUNT(i.CustomerId) AS invoices,
                  SUM(i.Total) AS revenue
           FROM a LEFT JOIN invoice i ON i.CustomerId = a.CustomerId GROUP BY a.SupportRepId)
SELECT e.EmployeeId, e.FirstName || ' ' || e.LastName AS EmployeeName,
       COALESCE(r.customers, 0) AS customers, COALESCE(r.invoices, 0) AS invoices,
       CAST(r.revenue AS DECIMAL(20,2)) AS revenue
FROM employee e LEFT JOIN r ON r.SupportRepId = e.EmployeeId
"""


def employee_hierarchy(src: Src) -> DataFrame:
    """Each employee's reporting-chain status ('ok', 'broken' or 'cycle'), level and top manager."""
    return chain_status(src["employee"].select("EmployeeId", "ReportsTo"), "EmployeeId", "ReportsTo")


def manager_revenue_rollup(src: Src) -> DataFrame:
    """Revenue of each employee's own customers and of everyone whose chain passes through them."""
    direct = rep_portfolio(src).select(
        "EmployeeId", F.coalesce("revenue", F.lit(0).cast("decimal(20,2)")).alias("direct_revenue")
    )
    pairs = reach_pairs(src["employee"].select("EmployeeId", "ReportsTo"), "EmployeeId", "ReportsTo")
    # Every (x, e) pair with e on x's chain credits x's direct revenue to e.
    credited = pairs.join(direct.withColumnRenamed("direct_revenue", "x_revenue"), "EmployeeId").groupBy(
        F.col("visited").alias("manager")
    ).agg(
        F.count_if(F.col("EmployeeId") != F.col("visited")).alias("reports"),
        F.sum("x_revenue").alias("total_revenue"),
    )
    return direct.join(credited, direct["EmployeeId"] == credited["manager"], "left").select(
        "EmployeeId",
        F.coalesce("reports", F.lit(0)).cast("bigint").alias("reports"),
        F.col("direct_revenue").cast("decimal(20,2)").alias("direct_revenue"),
        F.coalesce("total_revenue", F.col("direct_revenue")).cast("decimal(30,2)").alias("total_revenue"),
    )


# ---------------------------------------------------------------- invoices


def invoice_total_mismatch(src: Src) -> DataFrame:
    """Invoice rows whose stored Total is null or differs from the sum of their lines."""
    per_invoice = src["invoice_line"].groupBy("InvoiceId").agg(
        F.sum(line_amount()).alias("s"), F.count(F.lit(1)).alias("line_count")
    )
    inv = src["invoice"].select("InvoiceId", "Total").where(F.col("InvoiceId").isNotNull())
    joined = inv.join(per_invoice, "InvoiceId", "left").select(
        "InvoiceId",
        "Total",
        F.coalesce("s", F.lit(0)).cast("decimal(31,2)").alias("line_sum"),
        F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"),
    )
    return joined.where(F.col("Total").isNull() | (F.col("Total") != F.col("line_sum")))


INVOICE_TOTAL_MISMATCH_SQL = """
WITH l AS (SELECT InvoiceId, SUM(UnitPrice * Quantity) AS s, COUNT(*) AS n FROM invoice_line GROUP BY InvoiceId)
SELECT i.InvoiceId, i.Total, CAST(COALESCE(l.s, 0) AS DECIMAL(31,2)) AS line_sum, COALESCE(l.n, 0) AS line_count
FROM invoice i LEFT JOIN l ON l.InvoiceId = i.InvoiceId
WHERE i.InvoiceId IS NOT NULL AND (i.Total IS NULL OR i.Total <> COALESCE(l.s, 0))
"""


def invoice_line_dedupe(src: Src) -> DataFrame:
    """Distinct invoice-line rows, flagging line ids that still occur with conflicting values.

    Rows are hash-partitioned by InvoiceLineId once; the de-duplication and the
    per-id count then run inside those partitions with no further shuffle.
    """
    cols = ["InvoiceLineId", "InvoiceId", "TrackId", "UnitPrice", "Quantity"]
    distinct = src["invoice_line"].select(*cols).repartition("InvoiceLineId").dropDuplicates(cols)
    w = Window.partitionBy("InvoiceLineId")
    return distinct.withColumn("conflicting", F.count(F.lit(1)).over(w) > 1)


INVOICE_LINE_DEDUPE_SQL = """
WITH d AS (SELECT DISTINCT InvoiceLineId, InvoiceId, TrackId, UnitPrice, Quantity FROM invoice_line)
SELECT *, COUNT(*) OVER (PARTITION BY InvoiceLineId) > 1 AS conflicting FROM d
"""


def conform_invoice_dates(src: Src) -> DataFrame:
    """Invoice rows in declared column order and types, date-times reduced to calendar dates."""
    return conform(src["invoice"], "invoice")


CONFORM_INVOICE_DATES_SQL = """
SELECT InvoiceId, CustomerId, CAST(InvoiceDate AS DATE) AS InvoiceDate, BillingAddress, BillingCity, BillingState,
       BillingCountry, BillingPostalCode, Total FROM invoice
"""

# ---------------------------------------------------------------- baskets


def track_co_purchase(src: Src) -> DataFrame:
    """Pairs of different tracks on the same invoice, with the number of invoices holding both.

    Lines are reduced to distinct (invoice, track) first; the self-join is on
    InvoiceId, so its work is the sum over invoices of their squared sizes,
    which is what the output needs.  Adaptive skew handling splits an unusually
    large invoice across tasks.
    """
    basket = src["invoice_line"].select("InvoiceId", "TrackId").where(
        F.col("InvoiceId").isNotNull() & F.col("TrackId").isNotNull()
    ).distinct()
    a = basket.select("InvoiceId", F.col("TrackId").alias("track_a"))
    b = basket.select("InvoiceId", F.col("TrackId").alias("track_b"))
    pairs = a.join(b, "InvoiceId").where(F.col("track_a") < F.col("track_b"))
    return pairs.groupBy("track_a", "track_b").agg(F.count(F.lit(1)).alias("invoices"))


TRACK_CO_PURCHASE_SQL = """
WITH b AS (SELECT DISTINCT InvoiceId, TrackId FROM invoice_line WHERE InvoiceId IS NOT NULL AND TrackId IS NOT NULL)
SELECT x.TrackId AS track_a, y.TrackId AS track_b, COUNT(*) AS invoices
FROM b x JOIN b y ON x.InvoiceId = y.InvoiceId AND x.TrackId < y.TrackId
GROUP BY 1, 2
"""

# ---------------------------------------------------------------- sketches


def approx_distinct_customers_by_country(src: Src, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct purchasing customers per customer country.

    Customer rows are semi-joined to the (deduplicated) ids on invoices, then
    each country's sketch is merged from per-partition partial sketches; with
    ``rsd=0.01`` the estimate is within a few percent.
    """
    buyers = src["invoice"].select("CustomerId").where(F.col("CustomerId").isNotNull()).distinct()
    customers = src["store_customer"].select("CustomerId", "Country").join(buyers, "CustomerId", "left_semi")
    return customers.groupBy("Country").agg(
        F.approx_count_distinct("CustomerId", rsd).cast("double").alias("approx_customers")
    )


def approx_invoice_total_quantiles(src: Src, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of invoice totals (rank error about n/accuracy)."""
    qs = [0.5, 0.9, 0.99]
    est = src["invoice"].where(F.col("Total").isNotNull()).agg(
        F.percentile_approx("Total", qs, accuracy).alias("v")
    )
    return est.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("value"))).alias("z")
    ).select(F.col("z.q").cast("double").alias("q"), F.col("z.value").cast("decimal(10,2)").alias("value"))


def heavy_hitter_tracks(src: Src, share: float = 0.01) -> DataFrame:
    """Track ids on at least ``share`` of all invoice lines, with their line counts.

    Counts per track come from a partial (map-side) and final aggregate, so a
    track on a tenth of all lines costs one row per partition in the shuffle;
    the total is a scalar subquery, not a join.  Counts are exact, which meets
    any error bound.
    """
    lines = src["invoice_line"].where(F.col("TrackId").isNotNull())
    per_track = lines.groupBy("TrackId").agg(F.count(F.lit(1)).alias("n"))
    total = lines.agg(F.count(F.lit(1))).scalar()
    return per_track.where(F.col("n") >= F.lit(share) * total).select(
        "TrackId", F.col("n").cast("double").alias("est_lines")
    )
