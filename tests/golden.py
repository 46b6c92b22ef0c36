"""A hand-sized store with namesakes, null labels, orphan lines and a leap day (made-up rows)."""

from datetime import date, datetime
from decimal import Decimal

from starmart.schemas import TABLES
from starmart.sources.tables import sources_from


def _rows(table, given, **constants):
    spec = TABLES[table]
    out = []
    for values in given:
        row = dict(constants)
        row.update(values)
        out.append(tuple(row.get(c.name) for c in spec.columns))
    return out


def golden_sources(spark):
    d = Decimal
    tables = {
        "artist": _rows("artist", [dict(ArtistId=1, Name="North Choir"), dict(ArtistId=2, Name=None)]),
        "album": _rows("album", [
            dict(AlbumId=10, Title="Live", ArtistId=1), dict(AlbumId=11, Title="Live", ArtistId=2),
            dict(AlbumId=12, Title="Demos", ArtistId=1), dict(AlbumId=13, Title="Unreleased", ArtistId=1),
        ]),
        "genre": _rows("genre", [dict(GenreId=1, Name="Folk"), dict(GenreId=2, Name=None), dict(GenreId=3, Name="Unsold")]),
        "media_type": _rows("media_type", [dict(MediaTypeId=1, Name="Audio"), dict(MediaTypeId=2, Name="Video")]),
        "track": _rows("track", [
            dict(TrackId=100, Name="Intro", AlbumId=10, GenreId=1), dict(TrackId=101, Name="Intro", AlbumId=11, GenreId=2),
            dict(TrackId=102, Name="Single", AlbumId=None, GenreId=1), dict(TrackId=103, Name="Sketch", AlbumId=12, GenreId=None),
            dict(TrackId=104, Name="Outro", AlbumId=10, GenreId=3),
        ], MediaTypeId=1, Milliseconds=1000, UnitPrice=d("9.99")),
        "employee": _rows("employee", [
            dict(EmployeeId=1, FirstName="Ana", LastName="Lee"), dict(EmployeeId=2, FirstName="Ana", LastName="Lee", ReportsTo=1),
            dict(EmployeeId=3, FirstName="Bo", LastName="Žiak", ReportsTo=1),
        ]),
        "store_customer": _rows("store_customer", [
            dict(CustomerId=1, Country="Peru", SupportRepId=1), dict(CustomerId=2, Country="Peru", SupportRepId=2),
            dict(CustomerId=3, Country=None, SupportRepId=None), dict(CustomerId=4, Country="Chile", SupportRepId=99),
        ], FirstName="F", LastName="L", Email="x@example.com"),
        "invoice": _rows("invoice", [
            dict(InvoiceId=1, CustomerId=1, InvoiceDate=datetime(2024, 1, 7), Total=d("3.00")),
            dict(InvoiceId=2, CustomerId=2, InvoiceDate=datetime(2024, 1, 7, 15, 30), Total=d("7.50")),
            dict(InvoiceId=3, CustomerId=3, InvoiceDate=datetime(2024, 4, 1), Total=d("4.00")),
            dict(InvoiceId=4, CustomerId=4, InvoiceDate=datetime(2024, 12, 28), Total=d("1.00")),
            dict(InvoiceId=5, CustomerId=1, InvoiceDate=datetime(2024, 2, 29), Total=d("6.00")),
        ]),
        "invoice_line": _rows("invoice_line", [
            dict(InvoiceLineId=1, InvoiceId=1, TrackId=100, UnitPrice=d("1.00"), Quantity=1),
            dict(InvoiceLineId=2, InvoiceId=1, TrackId=101, UnitPrice=d("2.00"), Quantity=1),
            dict(InvoiceLineId=3, InvoiceId=2, TrackId=102, UnitPrice=d("1.50"), Quantity=5),
            dict(InvoiceLineId=4, InvoiceId=3, TrackId=103, UnitPrice=d("2.00"), Quantity=2),
            dict(InvoiceLineId=5, InvoiceId=4, TrackId=100, UnitPrice=d("1.00"), Quantity=1),
            dict(InvoiceLineId=6, InvoiceId=77, TrackId=100, UnitPrice=d("1.00"), Quantity=1),
        ]),
        "playlist": _rows("playlist", [dict(PlaylistId=1, Name="Mix"), dict(PlaylistId=2, Name=None)]),
        "playlist_track": _rows("playlist_track", [
            dict(PlaylistId=1, TrackId=100), dict(PlaylistId=1, TrackId=101), dict(PlaylistId=2, TrackId=100),
        ]),
    }
    return sources_from(spark, {t: spark.createDataFrame(rows, TABLES[t].schema) for t, rows in tables.items()})
