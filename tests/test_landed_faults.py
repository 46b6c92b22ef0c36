"""Landed files with unusual or broken records, and batches that land again.

All file contents here are made up for the tests.
"""

import datetime

import pytest
from starmart.session import WAREHOUSE_CONF, require_shared, warehouse_root


def landed(spark, name, lines):
    return spark.createDataFrame([(name, i + 1, x) for i, x in enumerate(lines)], "file_name string, line_no bigint, line string")


def invoices(spark, *records, name="b/invoiceline.csv"):
    head = "InvoiceId,CustomerId,InvoiceDate,BillingAddress,BillingCity,BillingState,BillingCountry,BillingPostalCode,Total"
    return landed(spark, name, [head, *records])


def test_cluster_needs_a_shared_warehouse():
    with pytest.raises(ValueError, match="starmart.warehouse.dir"):
        require_shared("yarn", "file:/home/user/spark-warehouse")
    require_shared("yarn", "s3://bucket/warehouse")
    require_shared("local[8]", "file:/home/user/spark-warehouse")


def test_cluster_may_share_the_default_warehouse(spark, tmp_path, monkeypatch):
    folder = tmp_path / "spark-warehouse"
    held = spark.conf.get(WAREHOUSE_CONF)
    monkeypatch.setattr(spark.sparkContext, "master", "spark://host:7077")
    try:
        spark.conf.set(WAREHOUSE_CONF, f"file:{folder}")
        assert warehouse_root(spark) == f"file:{folder}"
    finally:
        spark.conf.set(WAREHOUSE_CONF, held)
    assert list(folder.iterdir()) == []
