"""A Merkle manifest of a dataset, with a witness for every row.

Rows of each tree (here: each language) are leaves in order.  Every two consecutive
nodes become one, a last odd node becomes one alone, until a single node
remains; the roots of all trees are joined the same way into one root.  A row's witness holds
the siblings on its way to that root, so anyone can check the row without the rest.

Leaves are cut into aligned blocks.  A block is built by appending its nodes
one by one: each open subtree keeps the partial witnesses of its nodes, and
when its sibling is complete the witnesses of both are extended by the other's digest.
The roots of the blocks are appended in the same way, block by block, until
one node is left; their witnesses then extend those of the nodes below.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.operators.indexing import number_within
from starmart.session import checkpoint_root

#: Levels of a block, which holds up to two to this power nodes; it changes no result.
LEVELS = 12
STEPS = "array<struct<before: string, after: string>>"


def row_digest(*fields: str | Column) -> Column:
    """SHA-256 of a row: each field as its number of UTF-8 bytes, a colon and its text, or ``-`` if null."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(digest: Column, witness: Column) -> Column:
    """The root that follows from a leaf's digest and its witness."""
    return F.aggregate(witness, digest, lambda below, step: F.sha2(F.concat(step["before"], below, step["after"]), 256))


def _append_all(digests: Iterable[str], levels: int, lone: bool) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root and witnesses of a block.  A block that is not alone in its tree reaches full height."""
    witnesses: list[list[tuple[str, str]]] = []
    subtrees: list[tuple[int, str, int]] = []  # height, digest and first node of each open subtree

    def extend(first: int, last: int, before: str, after: str) -> None:
        for witness in witnesses[first:last]:
            witness.append((before, after))

    def close(last: int) -> None:
        """Join the last subtree with its sibling, or raise it by a level if it has none."""
        height, digest, first = subtrees.pop()
        sibling = ""
        if subtrees and subtrees[-1][0] == height:
            _, sibling, begin = subtrees.pop()
            extend(begin, first, "", digest)
        extend(first, last, sibling, "")
        subtrees.append((height + 1, hashlib.sha256((sibling + digest).encode()).hexdigest(), begin if sibling else first))

    for digest in digests:
        witnesses.append([])
        subtrees.append((0, digest, len(witnesses) - 1))
        while len(subtrees) > 1 and subtrees[-2][0] == subtrees[-1][0]:
            close(len(witnesses))
    while len(subtrees) > 1 or not lone and subtrees[0][0] < levels:
        close(len(witnesses))
    return subtrees[0][1], witnesses


def _block_of(nodes: pa.Table, levels: int) -> tuple[pa.Table, str, list[list[tuple[str, str]]]]:
    nodes = nodes.sort_by("place")
    lone = nodes["place"][0].as_py() == 0 and nodes.num_rows < 1 << levels
    return nodes, *_append_all(nodes["digest"].to_pylist(), levels, lone)


def _block_root(nodes: pa.Table, levels: int) -> pa.Table:
    nodes, root, _ = _block_of(nodes, levels)
    return pa.table({"tree": nodes["tree"][:1], "place": pa.array([nodes["place"][0].as_py() >> levels]), "digest": [root]})


def _block_witnesses(nodes: pa.Table, above: pa.Table, levels: int) -> pa.Table:
    """Each node with its witness, extended by that of the block's root."""
    nodes, _, witnesses = _block_of(nodes, levels)
    rest = [(s["before"], s["after"]) for s in above["witness"][0].as_py()]
    steps = [step for w in witnesses for step in (*w, *rest)]
    ends = [0]
    for w in witnesses:
        ends.append(ends[-1] + len(w) + len(rest))
    pairs = pa.StructArray.from_arrays([pa.array([s[k] for s in steps], pa.string()) for k in (0, 1)], ["before", "after"])
    found = nodes.append_column("witness", pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pairs))
    for name in ("subroot", "root"):
        found = found.append_column(name, pa.array(above[name].to_pylist() * nodes.num_rows, pa.string()))
    return found


def _climb(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """The nodes (tree, place, digest), then the roots of their blocks, and so on until every tree has one node."""
    tiers = [nodes]
    while tiers[-1].filter("place > 0").head(1):
        blocks = tiers[-1].select("tree", "place", "digest").groupBy("tree", F.shiftright("place", levels))
        tiers.append(blocks.applyInArrow(lambda nodes: _block_root(nodes, levels), "tree string, place bigint, digest string").checkpoint())
    return tiers


def _descend(tiers: list[DataFrame], above: DataFrame, levels: int) -> DataFrame:
    """The lowest nodes with their witnesses, from those of the single nodes of the highest tier."""
    for nodes in reversed(tiers[:-1]):
        kind = T.StructType(nodes.schema.fields + T.StructType.fromDDL(f"witness {STEPS}, subroot string, root string").fields)
        above = above.select("tree", "place", "witness", "subroot", "root")
        pairs = nodes.groupBy("tree", F.shiftright("place", levels)).cogroup(above.groupBy("tree", "place"))
        above = pairs.applyInArrow(lambda nodes, above: _block_witnesses(nodes, above, levels), kind)
    return above


def merkle_manifest(rows: DataFrame, digest_col: str, tree_col: str, order_col: str, levels: int = LEVELS) -> DataFrame:
    """Every row of ``rows`` with ``subroot`` (its tree's root), ``root`` and ``witness``.

    Trees are ordered by ``tree_col`` and leaves by ``order_col``, nulls first;
    rows with equal ``order_col`` are ordered by their digests.  A null tree is
    a tree of its own.  Repeated rows are leaves of their own.  ``witness`` holds the
    digests before and after the node on each level, empty where it has no sibling.  No rows give no
    rows.  Other columns are kept as they are, whatever their names.
    """
    checkpoint_root(rows.sparkSession)
    kept = F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row")
    tree = F.coalesce(F.concat(F.lit("="), F.col(tree_col).cast("string")), F.lit("")).alias("tree")
    leaves = rows.select(tree, F.col(digest_col).alias("digest"), F.col(order_col).alias("order"), kept).checkpoint()
    zero_based = (F.col("place") - 1).cast("long")
    leaves = number_within(leaves, "tree", [F.col("order").asc_nulls_first(), F.col("digest")], "place").withColumn("place", zero_based).drop("order").checkpoint()
    tiers = _climb(leaves, levels)
    subroots = tiers[-1].select(F.lit("").alias("tree"), "digest", F.col("tree").alias("name"))
    top = _climb(number_within(subroots, "tree", [F.col("name")], "place").withColumn("place", zero_based).checkpoint(), levels)
    none = F.expr(f"cast(array() as {STEPS})")
    summit = top[-1].select("*", none.alias("witness"), F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"))
    roots = _descend(top, summit, levels).select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("place"), "witness", F.col("digest").alias("subroot"), "root")
    if len(tiers) == 1:
        found = leaves.join(roots, ["tree", "place"])
    else:
        found = _descend(tiers, roots.checkpoint(), levels)
    return found.select("row.*", "subroot", "root", "witness")
