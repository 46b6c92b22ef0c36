"""Storing results as tables, all of a run at once.

Every write of a table goes to a new folder, ``<root>/<namespace>/<table>/<version>``.
A release writes any number of tables and then makes all of them current with one
commit: a single small file under ``<root>/_commits`` that names their
folders.  Each commit has a folder of its own there, so runs may commit at the same time.
A file appears whole or not at all, so a run that stops half-way
changes nothing, and a reader that looks up all its tables in one
:func:`current_versions` never sees a new fact beside old dimensions.

The session catalog gets each table under ``namespace.table`` too, for SQL
users; those names move one after the other.  Folders of earlier
versions stay, since readers may still use them: :func:`superseded` lists them for the storage's own clean-up.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.session import warehouse_root

COMMITS = "_commits"
REGISTER_TRIES = 10
COMMIT = "number bigint, id string, namespace string, table_name string, folder string"

Versions = Mapping[tuple[str, str], str]


def table_location(spark: SparkSession, namespace: str, table: str) -> str:
    return f"{warehouse_root(spark)}/{namespace}/{table}"


def source_namespace(prefix: str, source: str) -> str:
    """The namespace for tables that follow one source, so that two sources never share a table."""
    return f"{prefix}_{hashlib.sha1(source.encode()).hexdigest()[:10]}"


def qualified(namespace: str, table: str) -> str:
    return f"`{namespace}`.`{table}`"


def ensure_namespace(spark: SparkSession, namespace: str) -> None:
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}`")


# ---------------------------------------------------------------- commits


def _commits(spark: SparkSession) -> DataFrame:
    """One row for each table of each commit."""
    try:
        return spark.read.schema(COMMIT).option("recursiveFileLookup", True).parquet(f"{warehouse_root(spark)}/{COMMITS}")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], COMMIT)


def current_versions(spark: SparkSession) -> dict[tuple[str, str], str]:
    """The folder of every published table as of the last commit."""
    newest = F.max_by("folder", F.struct("number", "id")).alias("folder")
    rows = _commits(spark).groupBy("namespace", "table_name").agg(newest).collect()
    return {(r["namespace"], r["table_name"]): r["folder"] for r in rows}


def superseded(spark: SparkSession) -> DataFrame:
    """(namespace, table_name, folder) of committed versions that a later commit replaced."""
    commits = _commits(spark)
    current = commits.groupBy("namespace", "table_name").agg(F.max_by("folder", F.struct("number", "id")).alias("folder"))
    return commits.select("namespace", "table_name", "folder").join(current, ["namespace", "table_name", "folder"], "left_anti")


class Release:
    """New versions of tables, made current together when the ``with`` block ends without an error."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self.versions: dict[tuple[str, str], str] = {}

    def write(self, df: DataFrame, namespace: str, table: str) -> DataFrame:
        """Store ``df`` as the next version of ``namespace.table`` and return the stored rows."""
        folder = f"{table_location(self.spark, namespace, table)}/{uuid.uuid4().hex}"
        df.write.parquet(folder)
        self.versions[namespace, table] = folder
        return self.spark.read.parquet(folder)

    def __enter__(self) -> Release:
        return self

    def __exit__(self, error: type | None, *_: object) -> None:
        if error is None and self.versions:
            self._commit()

    def _commit(self) -> None:
        number = (_commits(self.spark).agg(F.max("number")).first()[0] or 0) + 1
        name = uuid.uuid4().hex
        rows = [(number, name, namespace, table, folder) for (namespace, table), folder in self.versions.items()]
        self.spark.createDataFrame(rows, COMMIT).coalesce(1).write.parquet(f"{warehouse_root(self.spark)}/{COMMITS}/{name}")
        for (namespace, table), folder in self.versions.items():
            _register(self.spark, namespace, table, folder)


def _register(spark: SparkSession, namespace: str, table: str, folder: str) -> None:
    """Let the catalog's ``namespace.table`` name this folder, also while other runs register the same table."""
    ensure_namespace(spark, namespace)
    for _ in range(REGISTER_TRIES - 1):
        try:
            return _name_folder(spark, namespace, table, folder)
        except AnalysisException as changed:
            if changed.getCondition() not in ("TABLE_OR_VIEW_ALREADY_EXISTS", "TABLE_OR_VIEW_NOT_FOUND"):
                raise
    _name_folder(spark, namespace, table, folder)


def _name_folder(spark: SparkSession, namespace: str, table: str, folder: str) -> None:
    name = qualified(namespace, table)
    if spark.catalog.tableExists(f"{namespace}.{table}"):
        if spark.table(name).schema == spark.read.parquet(folder).schema:
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{folder}'")
            spark.catalog.refreshTable(f"{namespace}.{table}")
            return
        spark.sql(f"DROP TABLE IF EXISTS {name}")  # the files of a table with a location stay
    spark.catalog.createTable(f"{namespace}.{table}", path=folder, source="parquet")


# ---------------------------------------------------------------- single tables


def publish(df: DataFrame, namespace: str, table: str) -> DataFrame:
    """Replace ``namespace.table`` with the rows of ``df`` and return the stored rows."""
    with Release(df.sparkSession) as release:
        return release.write(df, namespace, table)


def stored(spark: SparkSession, namespace: str, table: str, versions: Versions | None = None) -> DataFrame:
    """Rows of a published table: its current version, or that in ``versions``."""
    versions = current_versions(spark) if versions is None else versions
    if (namespace, table) not in versions:
        raise ValueError(f"{namespace}.{table} has not been published")
    return spark.read.parquet(versions[namespace, table])
