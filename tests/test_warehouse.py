"""Refreshes, staging and landed appends can be rerun without changing the result."""

from starmart import jobs
from tests.conftest import data_dir


def counts(df):
    return sorted(tuple(r) for r in df.collect())


def test_refresh_twice_same_tables(spark):
    root = data_dir("sf0.001")
    first = counts(jobs.warehouse_refresh(spark, root))
    second = counts(jobs.warehouse_refresh(spark, root))
    assert first == second and len(first) == 16
    fact = dict(((ns, t), n) for ns, t, n in first)
    assert fact[("star_compact", "fact_invoice_line")] == jobs.fact_invoice_line(spark, root).count()
    assert spark.table("checks.check_links").count() == 11


def test_landed_append_is_idempotent(spark):
    root = data_dir("sf0.001")
    once = jobs.invoice_append(spark, root).count()
    twice = jobs.invoice_append(spark, root).count()
    base = spark.read.parquet(f"{root}/invoice.parquet").count()
    summary = {r["file_name"]: r for r in jobs.landing_load_all(spark, root).collect()}
    loaded = sum(r["rows_loaded"] for r in summary.values() if r["target_table"] == "invoice")
    assert once == twice == base + loaded and loaded > 0
