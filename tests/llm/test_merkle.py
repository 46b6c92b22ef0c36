"""Merkle manifests on small rows built here, against a plain build of the same trees."""

import hashlib

import pytest

from pyspark.sql import functions as F

from starmart.llm import merkle

SHAPE = "doc_id long, lang string, text string, root string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row[0], row[2])])


def plain_root(nodes):
    while len(nodes) > 1:
        nodes = [digest(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0]


def manifest(spark, rows, levels=merkle.LEVELS):
    read = spark.createDataFrame(rows, SHAPE).withColumnRenamed("root", "place").withColumn("leaf", merkle.row_digest("doc_id", "text"))
    found = merkle.merkle_manifest(read, "leaf", tree_col="lang", order_col="doc_id", levels=levels)
    return found.withColumn("folded", merkle.folded(F.col("leaf"), F.col("witness"))).collect()


@pytest.mark.parametrize("levels", [1, 2, 12])
def test_manifest_equals_plain_trees(spark, levels):
    rows = [(i, "en", f"text {i}", None) for i in range(11)] + [(i, "fr", "é" * i, "x") for i in range(20, 28)]
    rows += [(40, None, None, None), (None, "", "", None), (41, "de", "same", None), (41, "de", "same", None), (None, "de", "z" * 70_000, None)]
    trees = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r))):
        trees.setdefault(row[1], []).append(leaf_of(row))
    order = sorted(trees, key=lambda name: (name is not None, (name or "").encode()))
    root = plain_root([plain_root(trees[name]) for name in order])
    got = manifest(spark, rows, levels)
    assert sorted(map(repr, ((r['doc_id'], r['lang'], r['text'], r['place']) for r in got))) == sorted(map(repr, rows))
    for r in got:
        assert (r["subroot"], r["root"], r["folded"]) == (plain_root(trees[r["lang"]]), root, root)


def test_changed_rows_fail_their_proof(spark):
    read = spark.range(9).select("id", F.lit("en").alias("lang"), merkle.row_digest("id").alias("leaf"))
    found = merkle.merkle_manifest(read, "leaf", tree_col="lang", order_col="id")
    changed = found.select((merkle.folded(merkle.row_digest(F.col("id") + 1), F.col("witness")) == F.col("root")).alias("holds"))
    assert not any(r["holds"] for r in changed.collect())


def test_manifest_of_one_row_or_none(spark):
    assert manifest(spark, []) == []
    (one,) = manifest(spark, [(3, None, "a", None)])
    assert one["leaf"] == one["subroot"] == one["root"] == one["folded"] and one["witness"] == []
