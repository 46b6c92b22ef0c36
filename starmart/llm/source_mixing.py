"""Mixing sources by temperature: flatter shares than the corpus has, without dropping a document.

Each source's share of tokens is raised to an exponent and the results are
normalised.  The exponent is found by bisection, so that the weights reach a
target entropy unless a source would then be repeated too often.  The weights
are realised by passes over the sources.  In every pass the blocks of a source
are dealt out in a new order, and its last pass stops when its budget is spent.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.joins import join_small
from starmart.session import checkpoint_root

#: Share of the highest possible entropy that the weights aim at.
ENTROPY_SHARE = 0.98
#: Passes over any source at most.
MOST_PASSES = 3.0
BLOCK_DOCUMENTS = 1000
MOST_BLOCKS = 10_000


@dataclass(frozen=True)
class SourceWeight:
    """A source's weight in the mix, and how often its documents are passed over."""

    source: str | None
    tokens: int
    documents: int
    weight: float
    passes: float


def _bisect(reached, low: float = 0.0, high: float = 1.0) -> float:
    """Largest exponent for which ``reached`` holds; it holds at ``low`` and ceases to hold once."""
    if reached(high):
        return high
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if reached(middle) else (low, middle)
    return low


def temperature_weights(
    totals: list[tuple[str | None, int, int]], entropy_share: float = ENTROPY_SHARE, most_passes: float = MOST_PASSES
) -> list[SourceWeight]:
    """Weights for sources given as (source, tokens, documents).

    The source with the largest share is passed over once, the others more
    often, as their weights demand.  Sources without tokens have no weight and are passed over once.
    """
    full = [t for t in totals if t[1] > 0]
    everything = sum(t[1] for t in full)
    shares = [t[1] / everything for t in full]

    def weights(exponent: float) -> list[float]:
        raised = [s**exponent for s in shares]
        return [r / sum(raised) for r in raised]

    exponent = 1.0
    if len(full) > 1:
        entropy = lambda ws: -sum(w * math.log(w) for w in ws)
        by_entropy = _bisect(lambda a: entropy(weights(a)) >= entropy_share * math.log(len(full)))
        spread = max(shares) / min(shares)
        by_passes = 1 - _bisect(lambda gap: spread**gap <= most_passes)
        exponent = max(by_entropy, by_passes)
    found = {t: w for t, w in zip(full, weights(exponent), strict=True)}
    budget = max((t[1] / w for t, w in found.items()), default=0)
    return [SourceWeight(*t, found.get(t, 0.0), max(1.0, round(budget * found[t] / t[1], 9)) if t in found else 1.0) for t in totals]


def count_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _uniform(*parts: Column) -> Column:
    """A number in [0, 1) that depends on the given values only."""
    return F.pmod(F.xxhash64(*parts), F.lit(1 << 40)) / float(1 << 40)


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    keep: tuple[str, ...] = (),
    entropy_share: float = ENTROPY_SHARE,
    most_passes: float = MOST_PASSES,
    seed: int = 17,
) -> DataFrame:
    """(id, source, kept columns, n_tokens, pass, place): one row for each time a document is used.

    ``pass`` counts from 0, and sorting by ``place``, between 0 and 1, gives a
    training order in which every stretch has the sources in about their weights.  Every
    document is used at least once.  A null source is a source of its own; null and empty
    texts have no tokens.  Repeated rows are used each; clashing names of other columns do no harm,
    as only those in ``keep`` are read.
    """
    checkpoint_root(docs.sparkSession)
    kept = [c for c in keep if c not in (id_col, source_col)]
    rows = docs.select(
        F.col(id_col).alias("_id"), F.col(source_col).alias("_source"), F.to_json(F.array(F.col(source_col).cast("string"))).alias("_key"),
        count_words(F.col(text_col)).alias("_tokens"), F.struct(F.lit(1), *kept).alias("_kept"),
    )
    sizes = rows.select("_id", "_key", "_tokens").checkpoint()
    totals = sizes.groupBy("_key").agg(F.sum("_tokens"), F.count("*")).orderBy("_key").collect()
    spark = docs.sparkSession
    shape = "_key string, _total bigint, _docs bigint, _weight double, _passes double"
    plan = spark.createDataFrame([(w.source, w.tokens, w.documents, w.weight, w.passes) for w in temperature_weights([tuple(t) for t in totals], entropy_share, most_passes)], shape)

    blocks = F.least(F.ceil(F.col("_docs") / BLOCK_DOCUMENTS), F.lit(MOST_BLOCKS))
    dealt = lambda df: join_small(df, plan, ["_key"]).withColumn("_block", F.pmod(F.xxhash64("_id", F.lit(seed)), blocks))
    order = Window.partitionBy("_key", "pass").orderBy(F.xxhash64("_block", "pass", F.lit(seed)), "_block").rowsBetween(Window.unboundedPreceding, -1)
    turns = (
        dealt(sizes)
        .groupBy("_key", "_block", "_total", "_passes")
        .agg(F.sum("_tokens").alias("_size"))
        .withColumn("pass", F.explode(F.sequence(F.lit(0), (F.ceil("_passes") - 1).cast("int"))))
        .withColumn("_before", F.coalesce(F.sum("_size").over(order), F.lit(0)))
        .withColumn("_room", F.when(F.col("pass") < F.floor("_passes"), F.lit(None)).otherwise((F.col("_passes") - F.floor("_passes")) * F.col("_total") - F.col("_before")))
        .filter("_room is null or _room > 0")
        .drop("_total", "_passes")
        .checkpoint()
    )
    draw = _uniform(F.col("_id"), F.col("pass"), F.lit(seed + 1))
    placed = join_small(dealt(rows), turns, ["_key", "_block"]).withColumn("_draw", draw)
    whole = placed.filter("_room is null or _size <= _room").drop("_room")
    inside = Window.partitionBy("_key", "_block").orderBy("_draw", "_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cut = placed.filter("_size > _room").withColumn("_spent", F.sum("_tokens").over(inside)).filter("_spent <= _room").drop("_room", "_spent")
    place = (F.col("pass") + (F.col("_before") + F.col("_draw") * F.col("_size")) / F.greatest("_total", F.lit(1))) / F.col("_passes")
    return whole.unionByName(cut).select(
        F.col("_id").alias(id_col), F.col("_source").alias(source_col), *[F.col("_kept")[c].alias(c) for c in kept],
        F.col("_tokens").alias("n_tokens"), "pass", F.least(place, F.lit(1.0)).alias("place"),
    )
