"""Reading the stored source tables.

A source root holds one Parquet table per source table, named
``<root>/<table>.parquet`` (a file or a folder of part files).  Readers pass
the declared schema so that no job depends on schema inference, and return
lazy DataFrames: Catalyst prunes columns and pushes filters into the scans.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.schemas import SOURCE_TABLES, TABLES

# Column names used by other exports of the same tables, mapped to the declared name.
COLUMN_ALIASES = {"Minute": "Milliseconds"}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table under ``root``."""
    return spark.read.parquet(table_path(root, name))


class Sources(Mapping[str, DataFrame]):
    """Lazily opened source tables of one root, looked up by table name."""

    def __init__(self, spark: SparkSession, root: str, tables: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._tables: dict[str, DataFrame] = dict(tables or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = read_table(self.spark, self.root, name)
        return self._tables[name]

    def __iter__(self):
        return iter(SOURCE_TABLES)

    def __len__(self) -> int:
        return len(SOURCE_TABLES)

    def with_tables(self, tables: Mapping[str, DataFrame]) -> "Sources":
        merged = dict(self._tables)
        merged.update(tables)
        return Sources(self.spark, self.root, merged)


def sources_from(spark: SparkSession, tables: Mapping[str, DataFrame]) -> Sources:
    """Wrap in-memory DataFrames (for example test rows) as a source set."""
    return Sources(spark, "", tables)


def conform(df: DataFrame, table: str, canonical_dates: bool = True, aliases: Mapping[str, str] = COLUMN_ALIASES) -> DataFrame:
    """Give rows of ``table`` the declared column names, order and types.

    Columns exported under another name are renamed, absent columns become
    typed nulls, and values are cast with ``try_cast`` (a value that does not
    fit becomes null; the type check reports such values).  With
    ``canonical_dates`` the date-time columns are reduced to their calendar
    date, the canonical form of the three date columns.
    """
    present = {c.lower(): c for c in df.columns}
    renamed = df
    for old, new in aliases.items():
        if old.lower() in present and new.lower() not in present:
            renamed = renamed.withColumnRenamed(present[old.lower()], new)
            present[new.lower()] = new
    cols = []
    for c in TABLES[table].columns:
        dtype = "date" if canonical_dates and c.dtype == "timestamp_ntz" else c.dtype
        src = present.get(c.name.lower())
        value = F.col(f"`{src}`").try_cast(dtype) if src else F.lit(None).cast(dtype)
        cols.append(value.alias(c.name))
    return renamed.select(*cols)
