"""The required columns and text limits that the checks cover, written out here apart from the declared schema."""

from starmart import jobs
from tests.conftest import data_dir

REQUIRED = {
    "album": "AlbumId Title ArtistId",
    "artist": "ArtistId",
    "store_customer": "CustomerId FirstName LastName Email",
    "employee": "EmployeeId LastName FirstName",
    "genre": "GenreId",
    "invoice": "InvoiceId CustomerId InvoiceDate Total",
    "invoice_line": "InvoiceLineId InvoiceId TrackId UnitPrice Quantity",
    "media_type": "MediaTypeId",
    "playlist": "PlaylistId",
    "playlist_track": "PlaylistId TrackId",
    "track": "TrackId Name MediaTypeId Milliseconds UnitPrice",
}
ADDRESS = {"Address": 70, "City": 40, "State": 40, "Country": 40, "PostalCode": 10}
LIMITS = {
    "artist": {"Name": 120},
    "genre": {"Name": 120},
    "media_type": {"Name": 120},
    "playlist": {"Name": 120},
    "album": {"Title": 160},
    "track": {"Name": 200, "Composer": 220},
    "store_customer": {"FirstName": 40, "LastName": 20, "Company": 80, "Email": 60, "Phone": 24, "Fax": 24, **ADDRESS},
    "employee": {"FirstName": 20, "LastName": 20, "Title": 30, "Email": 60, "Phone": 24, "Fax": 24, **ADDRESS},
    "invoice": {f"Billing{name}": limit for name, limit in ADDRESS.items()},
}


def column(spark, table, name):
    return [r[0] for r in spark.read.parquet(f"{data_dir('odd')}/{table}.parquet").select(name).collect()]


def test_nulls_in_required_columns(spark):
    got = {(r["table_name"], r["column_name"]): r["null_count"] for r in jobs.check_not_null(spark, data_dir("odd")).collect()}
    assert len(got) == 30 and set(got) == {(t, c) for t, names in REQUIRED.items() for c in names.split()}
    for table, name in (("album", "Title"), ("store_customer", "Email"), ("invoice", "InvoiceDate"), ("invoice_line", "Quantity")):
        assert got[(table, name)] == column(spark, table, name).count(None)


def test_texts_over_their_limit(spark):
    rows = jobs.check_lengths(spark, data_dir("odd")).collect()
    assert len(rows) == 34
    assert {(r["table_name"], r["column_name"], r["max_length"]) for r in rows} == {(t, c, n) for t, names in LIMITS.items() for c, n in names.items()}
    got = {(r["table_name"], r["column_name"]): r["over_count"] for r in rows}
    for table, name in (("artist", "Name"), ("track", "Composer"), ("store_customer", "LastName")):
        assert got[(table, name)] == sum(len(v or "") > LIMITS[table][name] for v in column(spark, table, name))
