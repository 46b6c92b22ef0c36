"""From raw documents to a training mixture: five stages, each over all that the one before kept.

``run(spark, sf_dir)`` reads ``documents`` and ``benchmark`` under ``sf_dir``.
Each stage's result is written as Parquet and read again by the next, so a lost
executor costs no finished stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import decontamination, joins, language_id, near_duplicates, secret_scan, source_mixing
from starmart.session import checkpoint_root

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _keyed(docs: DataFrame) -> DataFrame:
    """The columns of documents, and a key that tells documents apart even if their id is missing or repeated."""
    return docs.select(*COLUMNS, F.struct("doc_id", F.xxhash64("text").alias("text")).alias("_key"))


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set ``lang`` to the language found, and drop documents in which none can be: those without a letter."""
    model = language_id.fit_language_model(docs)
    found = docs.select(*COLUMNS, language_id.predict_language(F.col("text"), model)["lang_pred"].alias("_found"))
    return found.filter(F.col("_found") != language_id.UNKNOWN).withColumn("lang", F.col("_found")).select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: that with the smallest id, or one without if none has any."""
    keyed = docs.select(*COLUMNS, F.xxhash64("text").alias("_text"))
    groups = near_duplicates.near_duplicate_groups(keyed, id_col="_text").select("_text", "component_id").distinct()
    members = keyed.select("doc_id", "_text").join(groups, "_text").checkpoint()
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_text")).alias("first")
    shared = members.groupBy("component_id").agg(first, F.count("*").alias("n")).filter("n > 1").drop("n")
    grouped = members.join(shared, "component_id").select("_text", "first").distinct().checkpoint()
    # Texts alone in their group stay where they are. The others, and a few that only may be among them, are dealt by
    # their hash once; a second hash tells those apart that share the first.
    together = joins.may_be_among("_text", grouped)
    held = keyed.filter(together).join(grouped, "_text", "left")
    held = held.filter(F.col("first").isNull() | ((F.col("first._text") == F.col("_text")) & F.col("doc_id").eqNullSafe(F.col("first.doc_id"))))
    one = held.withColumn("_more", F.md5("text")).dropDuplicates(["_text", "_more"])
    return keyed.filter(~together).select(*COLUMNS).union(one.select(*COLUMNS))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    benchmark = spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet")
    keyed = _keyed(docs)
    hits = decontamination.benchmark_hits(keyed, benchmark, id_col="_key").filter("contaminated").select("_key")
    return keyed.join(hits, "_key", "left_anti").select(*COLUMNS)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets by a mark that tells live-looking ones from copied examples; all documents stay."""
    keyed = _keyed(docs)
    found = secret_scan.scan_secrets(keyed, id_col="_key").filter(F.size("found") > 0).select("_key", "found").dropDuplicates(["_key"])
    text = secret_scan.redact(F.col("text"), F.col("found"))
    changed = keyed.join(found, "_key", "left").withColumn("text", text)
    return changed.withColumn("n_chars", F.when(F.col("found").isNull(), F.col("n_chars")).otherwise(F.length("text"))).select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row for each time a document is used, so that the sources have their target weights; sort by ``place`` to train."""
    return source_mixing.mix_sources(docs, keep=("text", "lang", "n_chars"))


STAGES = [
    ("language identification", identify_language),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("secret redaction", redact_secrets),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is kept in the shared checkpoint folder."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{place}")
        docs = spark.read.parquet(f"{folder}/{place}")
    return docs
