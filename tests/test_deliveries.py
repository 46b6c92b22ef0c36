"""Dated deliveries: merged sales tables and customer history, against a plain replay of the same files."""

import csv
import io
from datetime import date
from decimal import Decimal

import duckdb
import pytest

from starmart import jobs
from starmart.plans import deliveries
from tests.conftest import data_dir

HEADER = "CustomerId,FirstName,LastName,Company,Address,City,State,Country,PostalCode,Phone,Fax,Email,SupportRepId"


def replay(name, width):
    """(folder, records) of each delivered file with this name, oldest first; None for a file with a fault."""
    lines = duckdb.sql(f"SELECT file_name, line FROM '{data_dir('sf0.01')}/delivery_line.parquet' ORDER BY file_name, line_no")
    files = {}
    for path, line in lines.fetchall():
        files.setdefault(path, []).append(line)
    for path in sorted(files):
        if path.endswith("/" + name):
            rows = list(csv.reader(io.StringIO("\n".join(files[path]))))[1:]
            yield path.split("/")[0], rows if all(len(r) == width for r in rows) else None


def test_customer_history_matches_a_replay(spark):
    by_customer = {}
    for folder, rows in replay("customer.csv", 13):
        for r in rows or []:
            by_customer.setdefault(int(r[0]), {})[folder[:10]] = tuple(v or None for v in r[1:])
    want = set()
    for customer, days in by_customer.items():
        versions = []
        for day in sorted(days):
            if not versions or versions[-1][1] != days[day]:
                versions.append((day, days[day]))
        ends = [v[0] for v in versions[1:]] + [None]
        want |= {(customer, i + 1, start, end, *record) for i, ((start, record), end) in enumerate(zip(versions, ends))}
    text = lambda v: None if v is None else str(v)
    got = [(r[0], r[1], *map(text, r[2:])) for r in jobs.customer_history(spark, data_dir("sf0.01")).collect()]
    assert len(got) == len(want) and set(got) == want
    assert max(r[1] for r in got) > 1


def test_merged_lines_match_a_replay(spark):
    con = duckdb.connect()
    root = data_dir("sf0.01")
    latest = {}
    for _, rows in replay("invoicelineid.csv", 5):
        if rows and all("," not in r[3] for r in rows):
            latest.update({int(r[0]): (int(r[0]), int(r[1]), int(r[2]), Decimal(r[3]), int(r[4])) for r in rows})
    base = con.execute(f"SELECT InvoiceLineId, InvoiceId, TrackId, UnitPrice, Quantity FROM '{root}/invoice_line.parquet'").fetchall()
    want = [r for r in base if r[0] not in latest] + list(latest.values())
    src = {t: spark.read.parquet(f"{root}/{t}.parquet") for t in deliveries.SALES_TABLES}
    merged, files = deliveries.merged_sales(src, spark.read.parquet(f"{root}/delivery_line.parquet"))
    got = [tuple(r) for r in merged["invoice_line"].select("InvoiceLineId", "InvoiceId", "TrackId", "UnitPrice", "Quantity").collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert {r["outcome"] for r in files.collect()} == {"applied", "rejected"}


@pytest.fixture
def customers(spark):
    def build(files):
        rows = [(f, i + 1, line) for f, lines in files.items() for i, line in enumerate([HEADER] + lines)]
        return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")

    return build


def test_history_of_unchanged_returning_and_faulty_records(spark, customers):
    # Made-up customers: an unchanged record, a return to older values, two records in a file, a short record.
    row = lambda name: f"1,{name},B,,,,,,,,,a@x,"
    got = deliveries.customer_history(customers({
        "2026-01-01_000/customer.csv": [row("Old"), row("Ann")],
        "2026-01-02_000/customer.csv": [row("Ann")],
        "2026-01-03_000/customer.csv": [row("Bea")],
        "2026-01-03_001/customer.csv": [row("Cat")],
        "2026-01-04_000/customer.csv": [row("Dee"), "1,short"],
        "2026-01-05_000/customer.csv": [row("Ann")],
    })).orderBy("version").collect()
    day = lambda d: date(2026, 1, d)
    assert [(r["version"], r["FirstName"], r["valid_from"], r["valid_to"]) for r in got] == [
        (1, "Ann", day(1), day(3)), (2, "Cat", day(3), day(5)), (3, "Ann", day(5), None),
    ]
