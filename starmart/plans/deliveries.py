"""Dated deliveries: merging newer rows into the sales tables, and keeping customer history.

Delivered files are CSV files in dated folders (``2026-10-05_000/customer.csv``).
Folder names in ascending text order run from the oldest delivery to the
newest.  A file counts whole or not at all, as for any landed file.  Every
result is worked out from all deliveries at hand and replaces its stored table,
so a repeated delivery or a restart changes nothing.  Records without an id
cannot be told apart and are left out.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.schemas import TABLES
from starmart.sources.landing import load_all
from starmart.sources.tables import conform

Src = Mapping[str, DataFrame]

SALES_TABLES = ["invoice", "invoice_line"]


def folder(path: Column) -> Column:
    """The part of a delivered file's name before its last '/'."""
    return F.regexp_replace(path, "/[^/]*$", "")


def latest(rows: DataFrame, by: list[Column], table: str) -> DataFrame:
    """Per group, the record of the newest folder, and within a file the last one."""
    names = TABLES[table].column_names
    newest = F.max_by(F.struct(*names), F.struct(folder(F.col("file_name")), F.col("record_line")))
    return rows.groupBy(*by).agg(newest.alias("record"))


def merge(current: DataFrame, delivered: DataFrame, table: str) -> DataFrame:
    """``current`` with every delivered id's rows replaced by its latest delivered record."""
    key = TABLES[table].key[0]
    newer = latest(delivered.where(F.col(key).isNotNull()), [F.col(key)], table).select("record.*")
    kept = conform(current, table, canonical_dates=False).join(newer.select(key), key, "left_anti")
    return kept.select(*newer.columns).unionByName(newer)


def merged_sales(src: Src, deliveries: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """The merged invoice and invoice-line tables, and each delivered file's outcome (applied or rejected)."""
    loaded, summary = load_all(deliveries, SALES_TABLES)
    rejected = (F.col("records") > 0) & (F.col("rows_loaded") == 0)
    files = summary.select(
        "file_name", "target_table", "records", F.when(rejected, "rejected").otherwise("applied").alias("outcome")
    )
    return {t: merge(src[t], loaded[t], t) for t in SALES_TABLES}, files


def customer_history(deliveries: DataFrame) -> DataFrame:
    """Every version of each customer's delivered record, with the dates between which it held.

    A delivery's date is the start of its folder's name; the last record of a
    date counts.  A record equal to the one before starts no version, and a
    customer missing from a delivery is unchanged.  ``valid_to`` is the day the
    next version starts, null for the latest.
    """
    table = "store_customer"
    loaded, _ = load_all(deliveries, [table])
    delivered_on = F.substring("file_name", 1, 10).try_cast("date").alias("valid_from")
    rows = loaded[table].where(F.col("CustomerId").isNotNull())
    daily = latest(rows, [F.col("CustomerId"), delivered_on], table)
    in_time = Window.partitionBy("CustomerId").orderBy("valid_from")
    changed = daily.withColumn("before", F.lag("record").over(in_time)).where(~F.col("record").eqNullSafe(F.col("before")))
    names = TABLES[table].column_names[1:]
    return changed.select(
        "CustomerId",
        F.row_number().over(in_time).alias("version"),
        "valid_from",
        F.lead("valid_from").over(in_time).alias("valid_to"),
        *[F.col(f"record.{n}").alias(n) for n in names],
    )
