"""Declared schema of the eleven source tables and the links between them.

The store's source system declares column types, required (NOT NULL) columns,
maximum string lengths and primary keys, but enforces none of them.  The specs
below keep all four so that loaders can type raw text and the checks can
report what the data violates.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

MONEY = "decimal(10,2)"


@dataclass(frozen=True)
class Column:
    name: str
    dtype: str
    required: bool = False
    max_length: int | None = None

    @property
    def spark_type(self) -> T.DataType:
        return T._parse_datatype_string(self.dtype)


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Column, ...]
    key: tuple[str, ...]
    landing_file: str
    null_tokens: tuple[str, ...] = field(default=())

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.spark_type, True) for c in self.columns])

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(f"{self.name} has no column {name}")


def _c(name, dtype="string", required=False, max_length=None):
    return Column(name, dtype, required, max_length)


# Source tables in declared column order.  Integer ids are widened to bigint;
# Quantity stays int.  InvoiceDate is stored as a date-time by the source and
# reduced to a date by the star builders.
TABLES: dict[str, TableSpec] = {
    t.name: t
    for t in [
        TableSpec(
            "album",
            (_c("AlbumId", "bigint", True), _c("Title", "string", True, 160), _c("ArtistId", "bigint", True)),
            ("AlbumId",),
            "Album.csv",
        ),
        TableSpec(
            "artist",
            (_c("ArtistId", "bigint", True), _c("Name", "string", False, 120)),
            ("ArtistId",),
            "Artist.csv",
            null_tokens=("NULL", ""),
        ),
        TableSpec(
            "store_customer",
            (
                _c("CustomerId", "bigint", True),
                _c("FirstName", "string", True, 40),
                _c("LastName", "string", True, 20),
                _c("Company", "string", False, 80),
                _c("Address", "string", False, 70),
                _c("City", "string", False, 40),
                _c("State", "string", False, 40),
                _c("Country", "string", False, 40),
                _c("PostalCode", "string", False, 10),
                _c("Phone", "string", False, 24),
                _c("Fax", "string", False, 24),
                _c("Email", "string", True, 60),
                _c("SupportRepId", "bigint"),
            ),
            ("CustomerId",),
            "customer.csv",
        ),
        TableSpec(
            "employee",
            (
                _c("EmployeeId", "bigint", True),
                _c("LastName", "string", True, 20),
                _c("FirstName", "string", True, 20),
                _c("Title", "string", False, 30),
                _c("ReportsTo", "bigint"),
                _c("BirthDate", "date"),
                _c("HireDate", "date"),
                _c("Address", "string", False, 70),
                _c("City", "string", False, 40),
                _c("State", "string", False, 40),
                _c("Country", "string", False, 40),
                _c("PostalCode", "string", False, 10),
                _c("Phone", "string", False, 24),
                _c("Fax", "string", False, 24),
                _c("Email", "string", False, 60),
            ),
            ("EmployeeId",),
            "employee.csv",
        ),
        TableSpec(
            "genre",
            (_c("GenreId", "bigint", True), _c("Name", "string", False, 120)),
            ("GenreId",),
            "Genre.csv",
        ),
        TableSpec(
            "invoice",
            (
                _c("InvoiceId", "bigint", True),
                _c("CustomerId", "bigint", True),
                _c("InvoiceDate", "timestamp_ntz", True),
                _c("BillingAddress", "string", False, 70),
                _c("BillingCity", "string", False, 40),
                _c("BillingState", "string", False, 40),
                _c("BillingCountry", "string", False, 40),
                _c("BillingPostalCode", "string", False, 10),
                _c("Total", MONEY, True),
            ),
            ("InvoiceId",),
            "invoiceline.csv",
        ),
        TableSpec(
            "invoice_line",
            (
                _c("InvoiceLineId", "bigint", True),
                _c("InvoiceId", "bigint", True),
                _c("TrackId", "bigint", True),
                _c("UnitPrice", MONEY, True),
                _c("Quantity", "int", True),
            ),
            ("InvoiceLineId",),
            "invoicelineid.csv",
        ),
        TableSpec(
            "media_type",
            (_c("MediaTypeId", "bigint", True), _c("Name", "string", False, 120)),
            ("MediaTypeId",),
            "Media.csv",
        ),
        TableSpec(
            "playlist",
            (_c("PlaylistId", "bigint", True), _c("Name", "string", False, 120)),
            ("PlaylistId",),
            "playlist.csv",
        ),
        TableSpec(
            "playlist_track",
            (_c("PlaylistId", "bigint", True), _c("TrackId", "bigint", True)),
            ("PlaylistId", "TrackId"),
            "playlisttrack.csv",
        ),
        TableSpec(
            "track",
            (
                _c("TrackId", "bigint", True),
                _c("Name", "string", True, 200),
                _c("AlbumId", "bigint"),
                _c("MediaTypeId", "bigint", True),
                _c("GenreId", "bigint"),
                _c("Composer", "string", False, 220),
                _c("Milliseconds", "bigint", True),
                _c("Bytes", "bigint"),
                _c("UnitPrice", MONEY, True),
            ),
            ("TrackId",),
            "Track.csv",
        ),
    ]
}

# Order in which checks and reports list the tables.
SOURCE_TABLES: tuple[str, ...] = (
    "artist",
    "album",
    "track",
    "genre",
    "media_type",
    "playlist",
    "playlist_track",
    "employee",
    "store_customer",
    "invoice",
    "invoice_line",
)


@dataclass(frozen=True)
class Link:
    child: str
    column: str
    parent: str
    parent_column: str

    @property
    def name(self) -> str:
        return f"{self.child}.{self.column}->{self.parent}.{self.parent_column}"


# Links between source tables; none is declared as a foreign key at the source.
LINKS: tuple[Link, ...] = (
    Link("album", "ArtistId", "artist", "ArtistId"),
    Link("track", "AlbumId", "album", "AlbumId"),
    Link("track", "GenreId", "genre", "GenreId"),
    Link("track", "MediaTypeId", "media_type", "MediaTypeId"),
    Link("playlist_track", "PlaylistId", "playlist", "PlaylistId"),
    Link("playlist_track", "TrackId", "track", "TrackId"),
    Link("store_customer", "SupportRepId", "employee", "EmployeeId"),
    Link("employee", "ReportsTo", "employee", "EmployeeId"),
    Link("invoice", "CustomerId", "store_customer", "CustomerId"),
    Link("invoice_line", "InvoiceId", "invoice", "InvoiceId"),
    Link("invoice_line", "TrackId", "track", "TrackId"),
)

# Landed file name (the part after the last '/') to the table it loads.
LANDING_FILES: dict[str, str] = {spec.landing_file: spec.name for spec in TABLES.values()}
