"""URL filtering by host and path rules, and by gradient-boosted trees where no rule fits.

The trees see lexical features of the URL alone: lengths, path depth, share of
digits, character entropy, number of parameters, and how often URLs with the
same host suffix were blocked among the labelled ones.  All steps are Spark SQL
functions and Spark ML.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.joins import join_small
from starmart.session import checkpoint_root

FEATURES = (
    "host_length", "path_length", "rest_length", "labels", "depth", "digit_share", "hyphens", "entropy", "parameters", "suffix_blocked"
)
#: Labelled URLs that the trees are fitted on at most, chosen by a hash of the URL.
MOST_LABELLED = 100_000
#: Added blocked and allowed URLs that keep the statistics of rare suffixes near one half.
PRIOR = 5.0


@dataclass(frozen=True)
class Rule:
    """Blocks or allows a host, its subdomains, and paths that begin with ``path``."""

    host: str
    path: str
    block: bool

    @property
    def name(self) -> str:
        return self.host + self.path


def fold(text: Column) -> Column:
    """A-Z as a-z; other letters stay."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def split_url(url: Column) -> tuple[Column, Column]:
    """Host and path; both are empty for a null URL or one without ``://``."""
    text = F.coalesce(url.cast("string"), F.lit(""))
    rest = F.when(F.instr(text, "://") > 0, F.substring(text, F.instr(text, "://") + 3, F.length(text))).otherwise("")
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    return fold(host), F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """Name of the longest rule that fits, or null; of equally long ones the first listed."""
    fits = lambda r: ((host == r.host) | F.endswith(host, F.lit("." + r.host))) & F.startswith(path, F.lit(r.path))
    ordered = sorted(rules, key=lambda r: -len(r.name))
    return F.coalesce(*[F.when(fits(r), F.lit(r.name)) for r in ordered], F.lit(None).cast("string"))


def _entropy(text: Column) -> Column:
    """Bits per character of the text's own character counts."""
    size = F.greatest(F.length(text), F.lit(1))
    share = lambda c: (F.length(text) - F.length(F.replace(text, c, F.lit("")))) / size
    letters = F.array_distinct(F.filter(F.split(text, ""), lambda c: c != ""))
    return F.aggregate(letters, F.lit(0.0), lambda total, c: total - share(c) * F.log2(share(c)))


def suffix(host: Column) -> Column:
    """The last two labels of a host."""
    return F.substring_index(host, ".", -2)


def lexical_features(url: Column, host: Column, path: Column) -> list[Column]:
    text = F.coalesce(url.cast("string"), F.lit(""))
    count = lambda pattern, of=text: F.length(of) - F.length(F.regexp_replace(of, pattern, ""))
    query = F.regexp_extract(text, r"(?s)\?([^#]*)", 1)
    columns = {
        "host_length": F.length(host),
        "path_length": F.length(path),
        "rest_length": F.length(text) - F.length(host) - F.length(path),
        "labels": count(r"\.", host),
        "depth": count("/", path),
        "digit_share": count("[0-9]") / F.greatest(F.length(text), F.lit(1)),
        "hyphens": count("-", host),
        "entropy": _entropy(host),
        "parameters": F.when(query == "", 0).otherwise(count("&", query) + 1),
    }
    return [c.cast("double").alias(n) for n, c in columns.items()]


@dataclass(frozen=True)
class UrlModel:
    """Fitted trees and the suffix statistics they were fitted with; ``trees`` is None if all labels were alike."""

    trees: GBTClassificationModel | None
    suffixes: DataFrame
    constant: float


def _with_features(urls: DataFrame, suffixes: DataFrame) -> DataFrame:
    """``urls`` (url, host, path, ...) with all features; suffixes that were never labelled count as even."""
    others = [F.col(c) for c in urls.columns]
    return (
        urls.select(*others, suffix(F.col("host")).alias("suffix"), *lexical_features(F.col("url"), F.col("host"), F.col("path")))
        .transform(lambda rows: join_small(rows, suffixes, ["suffix"], "left"))
        .withColumn("suffix_blocked", (F.coalesce("blocked", F.lit(0.0)) + PRIOR) / (F.coalesce("seen", F.lit(0.0)) + 2 * PRIOR))
    )


def fit_url_model(labelled: DataFrame, most_labelled: int = MOST_LABELLED, trees: int = 10, depth: int = 3) -> UrlModel:
    """Fit on ``labelled`` (url, host, path, label), label 1 for blocked URLs.

    Suffix statistics cover all labelled rows, the trees up to ``most_labelled``.
    Without two different labels the model always answers with the one there is, or allows.
    """
    checkpoint_root(labelled.sparkSession)
    suffixes = labelled.groupBy(suffix(F.col("host")).alias("suffix")).agg(
        F.sum("label").cast("double").alias("blocked"), F.count("*").cast("double").alias("seen")
    ).checkpoint()
    low, high = labelled.agg(F.min("label"), F.max("label")).first()
    if low is None or low == high:
        return UrlModel(None, suffixes, float(low or 0))
    sample = labelled.orderBy(F.xxhash64("url"), "url").limit(most_labelled)
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(_with_features(sample, suffixes))
    booster = GBTClassifier(labelCol="label", maxIter=trees, maxDepth=depth, maxBins=32, seed=5, cacheNodeIds=False)
    return UrlModel(booster.fit(rows.select("features", F.col("label").cast("double"))), suffixes, 0.0)


def blocked_probability(urls: DataFrame, model: UrlModel) -> DataFrame:
    """``urls`` (url, host, path, ...) with ``probability`` of being blocked."""
    if model.trees is None:
        return urls.withColumn("probability", F.lit(model.constant))
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="_features").transform(_with_features(urls, model.suffixes))
    judged = model.trees.setFeaturesCol("_features").setProbabilityCol("_probability").setRawPredictionCol("_raw").setPredictionCol("_prediction")
    return judged.transform(rows).select(*urls.columns, vector_to_array("_probability")[1].alias("probability"))


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...], id_col: str = "page_id", url_col: str = "url", most_probable: float = 0.5) -> DataFrame:
    """(id, host, path, rule, probability, verdict) for every row of ``pages``.

    A URL takes the verdict of the longest rule that fits its host and path.
    URLs that a rule decides are the labelled examples from which the trees learn to judge
    the others; those with a probability over ``most_probable`` are blocked.  A null URL or one without
    ``://`` has an empty host and path and is judged by the trees.  Repeated rows give repeated results.
    """
    host, path = split_url(F.col(url_col))
    blocking = [r.name for r in rules if r.block]
    read = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), host.alias("host"), path.alias("path"))
    read = read.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    label = F.col("rule").isin(blocking).cast("int")
    model = fit_url_model(read.filter("rule is not null").select("url", "host", "path", label.alias("label")))
    verdict = lambda blocked: F.when(blocked, "block").otherwise("allow")
    return blocked_probability(read, model).select(
        F.col("id").alias(id_col), "host", "path", "rule", "probability",
        F.when(F.col("rule").isNotNull(), verdict(F.col("rule").isin(blocking))).otherwise(verdict(F.col("probability") > most_probable)).alias("verdict"),
    )
