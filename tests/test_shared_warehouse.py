"""Jobs that store tables run on a cluster whose machines share Spark's default warehouse folder."""

import pytest

from starmart import jobs
from starmart.session import WAREHOUSE_CONF
from tests.conftest import data_dir

STORING = [
    "compact_dim_album",
    "compact_dim_genre",
    "compact_dim_artist",
    "compact_dim_invoice",
    "compact_dim_customer",
    "compact_dim_employee",
    "compact_dim_track",
    "country_revenue_stream",
    "customer_data_expiry",
    "delivered_sales_merge",
    "dashboard_feed",
    "customer_history",
    "dim_album",
    "dim_artist",
    "dim_customers",
    "dim_date",
    "dim_employees",
    "dim_genre",
    "dim_tracks",
    "fact_invoice_line",
    "fact_invoice_line_incremental",
    "fact_sales",
    "invoice_append",
]


@pytest.mark.parametrize("job", STORING)
def test_job_stores_in_the_default_warehouse(spark, job, tmp_path, monkeypatch):
    source = tmp_path / "source"  # a path of its own, so that no earlier run is resumed
    source.symlink_to(data_dir("sf0.001"))
    monkeypatch.setattr(spark.sparkContext, "master", "spark://host:7077")
    session = spark.newSession()
    session.conf.set(WAREHOUSE_CONF, f"file:{tmp_path}/spark-warehouse")
    rows = getattr(jobs, job)(session, str(source))
    assert rows.count() > 0
    assert any(file.startswith(f"file://{tmp_path}/spark-warehouse/") for file in rows.inputFiles())
