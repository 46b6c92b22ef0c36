"""Reports and facts equal answers worked out in plain Python from the stored rows."""

import re
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from starmart import jobs
from tests.conftest import data_dir, rows_of

ZERO = Decimal(0)
DAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


class Store:
    def __init__(self, spark, root):
        self.spark, self.root, self.held = spark, root, {}

    def __getitem__(self, name):
        if name not in self.held:
            self.held[name] = [r.asDict() for r in self.spark.read.parquet(f"{self.root}/{name}.parquet").collect()]
        return self.held[name]

    def by(self, name, key):
        found = defaultdict(list)
        for row in self[name]:
            if row[key] is not None:
                found[row[key]].append(row)
        return found


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def store(spark, request):
    return Store(spark, data_dir(request.param))


def amount(line):
    return None if line["UnitPrice"] is None or line["Quantity"] is None else line["UnitPrice"] * line["Quantity"]


def total(values):
    known = [v for v in values if v is not None]
    return sum(known, ZERO) if known else None


def grouped(pairs):
    found = defaultdict(list)
    for key, value in pairs:
        found[key].append(value)
    return found


def same(df, expected):
    clean = lambda rows: sorted((tuple(round(float(v), 2) if isinstance(v, Decimal) else str(v) for v in r) for r in rows), key=repr)
    assert clean(df.collect()) == clean(expected)


def full_name(e):
    return None if e["FirstName"] is None or e["LastName"] is None else f"{e['FirstName']} {e['LastName']}"


def test_top_tracks(spark, store):
    tracks, sold = store.by("track", "TrackId"), Counter()
    for line in store["invoice_line"]:
        for track in tracks[line["TrackId"]]:
            sold[track["Name"]] += line["Quantity"] is not None
    best = sorted(sold.items(), key=lambda x: (-x[1], x[0] is None, x[0] or ""))[:10]
    assert [tuple(r) for r in jobs.top_tracks(spark, store.root).collect()] == best


def test_revenue_by_genre(spark, store):
    tracks, genres = store.by("track", "TrackId"), store.by("genre", "GenreId")
    sales = grouped(
        (g["Name"], amount(line)) for line in store["invoice_line"] for t in tracks[line["TrackId"]] for g in genres[t["GenreId"]]
    )
    same(jobs.revenue_by_genre(spark, store.root), [(name, total(v)) for name, v in sales.items()])


def test_revenue_by_country_and_employee(spark, store):
    customers, staff = store.by("store_customer", "CustomerId"), store.by("employee", "EmployeeId")
    bought = [(c, i["Total"]) for i in store["invoice"] for c in customers[i["CustomerId"]]]
    countries = grouped((c["Country"], v) for c, v in bought)
    same(jobs.revenue_by_country(spark, store.root), [(k, total(v)) for k, v in countries.items()])
    names = grouped((full_name(e), v) for c, v in bought for e in staff[c["SupportRepId"]])
    same(jobs.revenue_by_employee(spark, store.root), [(k, total(v)) for k, v in names.items()])


def test_tracks_per_album_and_weekdays(spark, store):
    albums = store.by("album", "AlbumId")
    same(jobs.tracks_per_album(spark, store.root), Counter(a["Title"] for t in store["track"] for a in albums[t["AlbumId"]]).items())
    days = grouped((i["InvoiceDate"] and DAYS[i["InvoiceDate"].weekday()], i) for i in store["invoice"])
    expected = [(d, sum(i["InvoiceId"] is not None for i in v), total(i["Total"] for i in v)) for d, v in days.items()]
    same(jobs.weekday_activity(spark, store.root), expected)


def test_facts_and_quarters(spark, store):
    invoices, tracks, albums = store.by("invoice", "InvoiceId"), store.by("track", "TrackId"), store.by("album", "AlbumId")
    customers, staff = store.by("store_customer", "CustomerId"), store.by("employee", "EmployeeId")
    day = lambda i: i["InvoiceDate"] and i["InvoiceDate"].date()
    pairs = [(line, i) for line in store["invoice_line"] for i in invoices[line["InvoiceId"]]]
    same(jobs.fact_invoice_line(spark, store.root), [
        (x["InvoiceLineId"], x["InvoiceId"], x["TrackId"], x["UnitPrice"], x["Quantity"], amount(x), day(i), i["CustomerId"]) for x, i in pairs
    ])
    sales = [
        (x["InvoiceId"], day(i), x["InvoiceLineId"], x["TrackId"], i["CustomerId"], e and e["EmployeeId"], x["Quantity"], x["UnitPrice"],
         amount(x), t["AlbumId"], t["GenreId"], a["ArtistId"])
        for x, i in pairs for t in tracks[x["TrackId"]] for a in albums[t["AlbumId"]]
        for c in customers[i["CustomerId"]] for e in staff[c["SupportRepId"]] or [None]
    ]
    same(jobs.fact_sales(spark, store.root), sales)
    quarters = grouped(((s[1].year, (s[1].month + 2) // 3), s[8]) for s in sales if s[1])
    same(jobs.quarterly_revenue_star(spark, store.root), [(*q, len(v), total(v)) for q, v in quarters.items()])


def test_playlists_and_lengths(spark, store):
    lines = store.by("invoice_line", "TrackId")
    members = grouped((p["PlaylistId"], p["TrackId"]) for p in store["playlist_track"])
    found = []
    for p in store["playlist"]:
        sold = [x for t in set(members[p["PlaylistId"]]) for x in lines[t]]
        found.append((p["PlaylistId"], p["Name"], len(sold), total(map(amount, sold)) or ZERO))
    same(jobs.playlist_revenue(spark, store.root), [(*f, 1 + sum(o[3] > f[3] for o in found)) for f in found])
    bands = grouped((t["Milliseconds"] // 60000, t["TrackId"]) for t in store["track"] if t["Milliseconds"] is not None)
    same(jobs.track_length_buckets(spark, store.root), [(b, len(set(v)), sum(len(lines[t]) for t in set(v))) for b, v in bands.items()])


def test_tenure_and_composers(spark, store):
    invoices, staff = store.by("invoice", "CustomerId"), store.by("employee", "EmployeeId")
    found = defaultdict(list)
    for rep, customer in {(c["SupportRepId"], c["CustomerId"]) for c in store["store_customer"]}:
        for e in staff[rep]:
            for i in invoices[customer]:
                hired, sold = e["HireDate"], i["InvoiceDate"]
                years = sold.year - hired.year - ((sold.month, sold.day) < (hired.month, hired.day)) if hired and sold else None
                found[(e["EmployeeId"], years, full_name(e))].append(i["Total"])
    same(jobs.employee_tenure_revenue(spark, store.root), [(*k, len(v), total(v)) for k, v in found.items()])
    names = defaultdict(set)
    for t in store["track"]:
        names[t["TrackId"]] |= {n.strip(" ") for n in re.split(",|&|/| and ", t["Composer"] or "")} - {""}
    sales = grouped((n, amount(x)) for x in store["invoice_line"] for n in names[x["TrackId"]])
    same(jobs.revenue_by_composer(spark, store.root), [(n, len(v), total(v)) for n, v in sales.items()])


def test_playlist_order(spark):
    ranks = [r["rank"] for r in jobs.playlist_revenue(spark, data_dir("sf0.001")).collect()]
    assert ranks == sorted(ranks) and rows_of(jobs.playlist_revenue(spark, data_dir("sf0.001")))
