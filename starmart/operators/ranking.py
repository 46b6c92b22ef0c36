"""Ordering, top-k and ranking helpers.

Top-k keeps ``limit`` next to ``orderBy`` so that Spark plans a
``TakeOrderedAndProject`` (a per-partition heap, no global sort).  Rank filters
are written as ``rank() <= k`` so that Spark inserts a partial
``WindowGroupLimit`` before the shuffle and only the leading rows of each
partition travel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def by_measure(measure: str, label: str, nulls_first: bool = True) -> list[Column]:
    """Order largest first, a null measure first (or last), ties by label with null last."""
    m = F.col(measure).desc_nulls_first() if nulls_first else F.col(measure).desc_nulls_last()
    return [m, F.col(label).asc_nulls_last()]


def top_k(df: DataFrame, measure: str, label: str, k: int) -> DataFrame:
    """The k rows with the largest measure (null measures rank lowest)."""
    return df.orderBy(*by_measure(measure, label, nulls_first=False)).limit(k)


def ranked_within(df: DataFrame, group: list[str], measure: str, max_rank: int, name: str = "rank") -> DataFrame:
    """Rows whose rank within their group is at most ``max_rank``; ties share a rank and are all kept."""
    w = Window.partitionBy(*group).orderBy(F.col(measure).desc())
    return df.withColumn(name, F.rank().over(w)).where(F.col(name) <= max_rank)
