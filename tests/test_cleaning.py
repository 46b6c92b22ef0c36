"""Declared rules enforced on source tables, and stars built from dumps and from clean rows."""

from starmart import jobs
from starmart.plans.star import fact_sales
from starmart.sources.dump import dump_rows, failed_statements
from starmart.sources.tables import Sources
from tests.conftest import data_dir, rows_of


def test_clean_build_on_odd_rows(spark):
    root = data_dir("odd")
    counts = {r["table_name"]: r for r in jobs.clean_warehouse_build(spark, root).collect()}
    assert set(counts) == set(Sources(spark, root))
    for table, r in counts.items():
        assert r["rows_in"] == spark.read.parquet(f"{root}/{table}.parquet").count()
        assert r["rows_in"] == r["repeats"] + r["invalid"] + r["conflicting"] + r["accepted"]
        refused = spark.table(f"quarantine.{table}")
        assert refused.count() == r["invalid"] + r["conflicting"]
    sales = spark.table("star.fact_sales")
    assert sales.count() == sales.select("invoice_line_id").distinct().count() > 0
    tracks = spark.table("star.dim_tracks")
    assert tracks.count() == tracks.select("track_id").distinct().count() == counts["track"]["accepted"]


# A made-up store in one dump, its tables in any order.
STORE = """insert into InvoiceLine (Quantity, InvoiceLineId, InvoiceId, TrackId, UnitPrice) values (2, 1, 1, 1, 0.99);
INSERT INTO Invoice (InvoiceId, CustomerId, InvoiceDate) VALUES (1, 1, '2023-02-28');
INSERT INTO Invoice (InvoiceId, CustomerId, InvoiceDate) VALUES (1, 1, '2023-02-27'), (2, 1, '2023-02-29');
INSERT INTO Customer (CustomerId, FirstName, SupportRepId) VALUES (1, 'Ann', NULL);
INSERT INTO Album (AlbumId, Title, ArtistId) VALUES (1, 'NULL', 5);
INSERT INTO Album (AlbumId, Title, ArtistId) VALUES (1, 'short');
INSERT INTO TRACK (TrackId, Name, AlbumId) VALUES (1, 'One', 1);
INSERT INTO Other (a) VALUES (1, 2);"""


def test_stars_from_dumps(spark, tmp_path):
    rows = [("d/store.sql", i + 1, line) for i, line in enumerate(STORE.split("\n"))]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    lines.write.parquet(str(tmp_path / "dump_line.parquet"))
    failed = failed_statements(dump_rows(lines)).collect()
    assert sorted((r["statement"], r["table_name"], r["bad_tuples"]) for r in failed) == [(2, "invoice", 1), (5, "album", 1)]
    got = jobs.dump_warehouse_build(spark, str(tmp_path))
    assert got.columns == fact_sales(Sources(spark, data_dir("sf0.001"))).columns
    assert rows_of(got) == [(1, "2023-02-28", 1, 1, 1, None, 2, "0.99", "1.98", 1, None, 5)]
    assert [r["album_title"] for r in spark.table("star.dim_album").collect()] == ["NULL"]
    assert not [n for n in spark.catalog.listDatabases("staging_*") if spark.catalog.listTables(n.name)]
