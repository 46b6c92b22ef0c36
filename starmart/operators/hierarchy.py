"""Walking parent chains (who reports to whom) with distributed pointer jumping.

Each node has at most one parent.  A chain from a node follows parents until
the parent is null, names no node, or repeats a node already visited.  The
walk is done with joins that double the covered distance on every round, so a
table of N nodes needs about log2(N) rounds whatever the depth, and no round
collects anything to the driver except one count.  Intermediate tables are
checkpointed to the cluster's checkpoint folder to keep lineage short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import checkpoint_root


def reach_pairs(nodes: DataFrame, node: str, parent: str) -> DataFrame:
    """Pairs (node, visited) for every node on each node's chain, the node itself included.

    ``nodes`` holds one row per node id with its parent id.  With A_k(x) the
    nodes at distances 0 .. 2^k-1 from x and J_k(x) the node at distance 2^k,
    A_{k+1}(x) = A_k(x) + A_k(J_k(x)) and J_{k+1}(x) = J_k(J_k(x)).  When a
    round adds no pair, the node at distance 2^k was already visited for every
    x, so each walk has ended or is circling inside its set: the sets are final.
    Rounds: about log2 of the longest chain.
    """
    spark = nodes.sparkSession
    checkpoint_root(spark)
    base = nodes.select(F.col(node).alias("x"), F.col(parent).alias("p")).where(F.col("x").isNotNull())
    ids = base.select(F.col("x").alias("p")).distinct()
    # J_0: the parent, when it names an existing node.
    jump = base.join(ids.withColumn("ok", F.lit(True)), "p", "left").select(
        "x", F.when(F.col("ok"), F.col("p")).alias("j")
    ).checkpoint()
    reach = base.select("x", F.col("x").alias("y")).checkpoint()
    size = reach.count()
    while True:
        live = jump.where(F.col("j").isNotNull())
        via = live.join(reach.withColumnRenamed("x", "j").withColumnRenamed("y", "y2"), "j").select(
            "x", F.col("y2").alias("y")
        )
        reach = reach.unionByName(via).distinct().checkpoint()
        grown = reach.count()
        # No new pair means every walk has ended or closed a cycle it already covers.
        if grown == size:
            break
        size = grown
        j2 = jump.select(F.col("x").alias("j"), F.col("j").alias("jj"))
        jump = jump.join(j2, "j", "left").select("x", F.col("jj").alias("j")).checkpoint()
    return reach.select(F.col("x").alias(node), F.col("y").alias("visited"))


def chain_status(nodes: DataFrame, node: str, parent: str) -> DataFrame:
    """Per node: 'ok' with level and top node if the chain reaches a node with no parent,
    'broken' if it reaches a parent id that no node holds, 'cycle' if it revisits a node."""
    ids = nodes.select(F.col(node).alias("visited")).distinct().withColumn("known", F.lit(True))
    ends = (
        nodes.select(F.col(node).alias("visited"), F.col(parent).alias("p"))
        .join(ids.withColumnRenamed("visited", "p").withColumnRenamed("known", "p_known"), "p", "left")
        .select(
            "visited",
            F.col("p").isNull().alias("is_root"),
            (F.col("p").isNotNull() & F.col("p_known").isNull()).alias("is_broken"),
        )
    )
    walked = reach_pairs(nodes, node, parent).join(ends, "visited")
    per_node = walked.groupBy(node).agg(
        F.count(F.lit(1)).alias("size"),
        F.max(F.when(F.col("is_root"), F.col("visited"))).alias("root"),
        F.max(F.col("is_broken").cast("int")).alias("broken"),
    )
    status = F.when(F.col("root").isNotNull(), "ok").when(F.col("broken") == 1, "broken").otherwise("cycle")
    return per_node.select(
        node,
        status.alias("status"),
        F.when(F.col("root").isNotNull(), F.col("size") - 1).cast("int").alias("level"),
        F.col("root").cast("bigint").alias("top_id"),
    )
