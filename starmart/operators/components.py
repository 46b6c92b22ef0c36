"""Connected components of a large graph, and joins on very frequent keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import checkpoint_root


def join_hot(left: DataFrame, right: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join on ``key``, which is unique in ``right`` and may be very frequent in ``left``.

    Adaptive execution splits a large partition between tasks only if both
    sides are shuffled for the join itself.  A right side that was just grouped by the
    key would be joined where it lies, so a second key, derived from the first, asks for
    a shuffle of its own.
    """
    part = F.hash(F.col(key)) % 8
    return left.withColumn("_part", part).join(right.withColumn("_part", part), [key, "_part"], how).drop("_part")


def connected_components(links: DataFrame, most_rounds: int = 60) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); component is the smallest node reachable.

    Each round points the neighbours of every node at the smallest one it
    knows, first those above the node, then those below, until every node
    hangs on its component's smallest.  The number of rounds grows with the
    logarithm of the longest chain.  No node's neighbours are gathered.  Links with a null end and links from a node to itself
    are ignored; no links give no rows.
    """
    checkpoint_root(links.sparkSession)
    edges = (
        links.where("a is not null and b is not null and a <> b")
        .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        .distinct()
        .checkpoint()
    )
    before = None
    for _ in range(most_rounds):
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            break
        before = state
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        up = join_hot(both.where("v > u"), least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        low = up.groupBy("u").agg(F.min("v").alias("m"))
        down = join_hot(up, low, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = down.unionByName(low.select("u", F.col("m").alias("v"))).distinct().checkpoint()
    else:
        raise RuntimeError(f"components did not settle within {most_rounds} rounds")
    roots = edges.select(F.col("v").alias("node")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component"))
    )
