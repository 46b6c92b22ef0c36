"""Numbering rows without a window over all of them.

:func:`number_within` gives every row its place in an ordering, and
:func:`dense_index` maps ids to small integers: Spark's recommender needs ids in the int range; store ids are 64-bit.  The
distinct ids are checkpointed (so their partitioning is fixed even if a task
is retried), numbered within each partition, and offset by a prefix sum over
the per-partition counts, a table with one row per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import checkpoint_root


def dense_index(ids: DataFrame, column: str, index: str = "idx") -> DataFrame:
    """Map each distinct non-null value of ``column`` to a unique int in 0 .. n-1."""
    checkpoint_root(ids.sparkSession)
    distinct = ids.select(column).where(F.col(column).isNotNull()).distinct().checkpoint()
    tagged = distinct.withColumn("_part", F.spark_partition_id())
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part", (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off")
    )
    numbered = tagged.withColumn("_rn", F.row_number().over(Window.partitionBy("_part").orderBy(column)) - 1)
    return numbered.join(F.broadcast(offsets), "_part").select(
        column, (F.coalesce("_off", F.lit(0)) + F.col("_rn")).cast("int").alias(index)
    )


def number_within(df: DataFrame, group: str, order: list[Column], name: str) -> DataFrame:
    """Add ``name``: each row's 1-based place within its group by ``order``.

    Rows are spread over sorted ranges of (group, order), so a large group, or
    one whose rows share a leading value, takes many tasks.  The ranges are
    checkpointed, which fixes them even if a task is retried; a row's place is
    its place in its range plus the group's rows in earlier ranges.
    """
    checkpoint_root(df.sparkSession)
    ranges = df.repartitionByRange(F.col(group), *order).checkpoint().withColumn("_part", F.spark_partition_id())
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranges.groupBy(group, "_part")
        .agg(F.count(F.lit(1)).alias("_n"))
        .select(group, "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    )
    place = F.row_number().over(Window.partitionBy(group, "_part").orderBy(*order))
    return (
        ranges.withColumn("_place", place)
        .join(offsets, [group, "_part"])
        .withColumn(name, F.col("_before") + F.col("_place"))
        .drop("_part", "_place", "_before")
    )
