"""One runnable job per operator over the stored tables of text data: ``(spark, root) -> DataFrame``."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import collocations, compression_quality, decontamination, html_text, language_id, near_duplicates, quality_outliers
from starmart.llm import merkle, secret_scan, source_mixing, token_records, url_filter, warc
from starmart.session import checkpoint_root

#: Hosts and paths that are blocked or allowed outright.
URL_RULES = (
    url_filter.Rule("net", "/", block=True),
    url_filter.Rule("example.net", "/en/", block=False),
    url_filter.Rule("example.com", "/de/", block=True),
    url_filter.Rule("org", "/fr/", block=False),
)
LEAST_QUALITY = 0.3
BEST_PHRASES = 2000


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def fold_of(id_col: str, folds: int) -> Column:
    """A stable fold number from 0 to ``folds - 1`` for each id."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Group of near-duplicates of every document, and which one of each group to keep."""
    return near_duplicates.near_duplicate_groups(_table(spark, root, "documents"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones outside a held-out fifth."""
    docs = _table(spark, root, "documents")
    labels = _table(spark, root, "labels").filter(fold_of("doc_id", 5) != 0)
    model = compression_quality.fit_compression_model(docs, labels, "quality")
    scored = docs.select("doc_id", (fold_of("doc_id", 5) == 0).alias("held_out"), compression_quality.quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= LEAST_QUALITY).cast("int"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document, with a digest of the pattern finds and all reported spans."""
    found = secret_scan.scan_secrets(_table(spark, root, "documents"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("base_spans", 256).alias("base_sha256"), "spans", "n_copied")


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document lies in passages of the benchmark, and of which items."""
    hits = decontamination.benchmark_hits(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    digest = F.sha2(F.array_join("items", ","), 256)
    return hits.select("doc_id", "n_words", "n_hit", "n_items", digest.alias("items_sha256"), "contaminated", "spans")


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether to block or allow the URL of every page."""
    return url_filter.judge_urls(_table(spark, root, "pages"), URL_RULES)


def archive_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Write every page to WARC files in the shared checkpoint folder, and list the records read back."""
    path = f"{checkpoint_root(spark)}/archive-{uuid.uuid4().hex}"
    warc.write_archive(_table(spark, root, "pages"), path)
    return warc.archived_pages(spark, path)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from the stated languages outside a held-out third."""
    docs = _table(spark, root, "documents")
    held_out = fold_of("doc_id", 3) == 1
    model = language_id.fit_language_model(docs.filter(~held_out))
    predicted = docs.select("doc_id", held_out.alias("held_out"), language_id.predict_language(F.col("text"), model).alias("p"))
    return predicted.select("doc_id", "held_out", "p.lang_pred", "p.score")


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Training schedule in which the sources have their target weights."""
    return source_mixing.mix_sources(_table(spark, root, "documents"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    found = html_text.extract_pages(_table(spark, root, "pages").select("page_id", "url", "html"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def document_rules(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of every document, and whether the quality rules keep it."""
    return quality_outliers.quality_rules(_table(spark, root, "documents"))


def document_proofs(spark: SparkSession, root: str) -> DataFrame:
    """Merkle proof of every document, tried on a copy of the table in which some lengths are wrong.

    The lengths of about a seventh of the documents are raised by one; their proofs must fail and all others hold.
    """
    docs = _table(spark, root, "documents")
    tampered = F.coalesce(fold_of("doc_id", 7) == 0, F.lit(False))
    leaf = merkle.row_digest("doc_id", "source", "lang", "n_chars", "text")
    changed = merkle.row_digest("doc_id", "source", "lang", F.col("n_chars") + F.when(tampered, 1).otherwise(0), "text")
    read = docs.select("doc_id", "lang", leaf.alias("leaf"), F.when(tampered, changed).alias("changed"))
    proved = merkle.merkle_manifest(read, "leaf", tree_col="lang", order_col="doc_id")
    proof = F.sha2(F.array_join(F.transform("witness", lambda s: F.concat(s["before"], s["after"])), ""), 256)
    folded = merkle.folded(F.coalesce("changed", "leaf"), F.col("witness"))
    found = proved.select("doc_id", "leaf", "subroot", "root", proof.alias("proof_sha256"), folded.alias("folded_root"))
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Write the token ids of every document to record files in the shared checkpoint folder, and list them as read back."""
    path = f"{checkpoint_root(spark)}/tokens-{uuid.uuid4().hex}"
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_records.write_token_records(_table(spark, root, "documents"), path, tokenizer, end_id=0)
    read = token_records.read_token_records(token_records.in_file_order(token_records.read_index(spark, path)), path)
    count = F.shiftright(F.octet_length("ids"), 2).cast("long")
    return read.select(F.col("id").alias("doc_id"), "start", count.alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of each language whose words occur together far more often than their parts suggest."""
    return collocations.collocations(collocations.frequent_phrases(_table(spark, root, "documents")), BEST_PHRASES)
