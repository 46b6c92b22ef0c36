"""Quality rules on text statistics: fixed limits, then robust multivariate outliers.

Documents of one language from one source look alike in most statistics.  For
each such group a minimum-covariance-determinant estimate gives the centre and
spread of its bulk: starting from medians, the rows closest to the centre are
used to estimate centre and covariance anew, a few times over.  Documents whose
Mahalanobis distance from the bulk is extreme are rejected.  Documents of a
small group are held against the bulk of their language, or of all documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm import textscan
from starmart.llm.joins import join_small
from starmart.session import checkpoint_root

REPEAT_WORDS = 8
FEWEST_WORDS = 20
MOST_REPEATED_PERCENT = 30
#: Share of a group that its estimate rests on.
BULK = 0.75
CONCENTRATION_STEPS = 3
#: Rows of smaller groups are judged within a wider one: five statistics need more to estimate a covariance.
FEWEST_ROWS = 40
#: Median of the chi-square distribution with five degrees of freedom; scales distances.
CHI2_MEDIAN = 4.351
#: Squared distance over which a document is rejected: the 99.9 % point of the same distribution.
FARTHEST = 20.515
FEATURES = ("f_length", "f_symbols", "f_upper", "f_marks", "f_repeats")
#: Variances added to the diagonal, for statistics that hardly vary within a group: about those of plain prose in one
#: language, and for repeats, which most texts lack, that among texts with any.
FLOORS = (0.0015, 0.0003, 0.0003, 0.0003, 0.01)

_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_UPPER = (np.arange(256) >= 65) & (np.arange(256) <= 90)
_MARK = np.isin(np.arange(256), [*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)])
STATS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_marks")


def _repeated(words: textscan.Words) -> np.ndarray:
    """For each word, whether a run of ``REPEAT_WORDS`` words that covers it occurs again in the same text."""
    runs = textscan.run_hashes(words.hashes, REPEAT_WORDS)
    covered = np.zeros(len(words.hashes), bool)
    if not len(runs):
        return covered
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    inside = np.flatnonzero(text[: len(runs)] == text[REPEAT_WORDS - 1 :])
    with np.errstate(over="ignore"):
        keys = textscan.mix(runs[inside] + textscan.mix(text[inside].astype(np.uint64) + np.uint64(1)))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    twice = np.zeros(len(keys), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    change = np.zeros(len(covered) + 1, np.int64)
    np.add.at(change, inside[twice], 1)
    np.add.at(change, inside[twice] + REPEAT_WORDS, -1)
    return np.cumsum(change[:-1]) > 0


def _repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _text_stats(texts: pa.Array) -> pa.Array:
    found = []
    for lo, hi in textscan.slices(texts):
        part = texts.slice(lo, hi - lo)
        data, offsets = textscan.utf8(part)
        words = textscan.scan_words(part, fold_case=False)
        totals = lambda hits, at: np.concatenate([[0], np.cumsum(hits)])[at]
        points = totals((data & 0xC0) != 0x80, np.stack([words.starts, words.ends]))
        per_text = lambda hits: np.diff(totals(hits, offsets))
        raw = data.tobytes()
        lines = [_repeated_lines(raw[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        of_words = lambda values: np.diff(np.concatenate([[0], np.cumsum(values)])[words.first])
        found.append(
            np.stack([
                np.diff(words.first), of_words(points[1] - points[0]), per_text(_SYMBOL[data]), np.array(lines, np.int64),
                of_words(_repeated(words)), per_text(_UPPER[data]), per_text(_MARK[data]),
            ])
        )
    columns = np.concatenate(found, axis=1) if found else np.zeros((len(STATS), 0))
    return pa.StructArray.from_arrays([pa.array(c.astype(np.int64)) for c in columns], list(STATS))


def text_statistics(text: Column) -> Column:
    """struct of word count, characters in words, symbols ``#*$%&|<>``, repeated lines, words in repeated runs, capitals and marks.

    Words are runs of characters other than white space.  A line counts as
    repeated if it has a word and equals an earlier line.  Null counts as empty.
    """
    return F.arrow_udf(_text_stats, f"struct<{', '.join(f'{n}: bigint' for n in STATS)}>")(text.cast("string"))


def _estimate(counts: pa.Array, sums: pa.Array, products: pa.Array) -> pa.Array:
    """Centre and inverse covariance, as one flat list, from each group's sums and sums of products."""
    out, p = [], len(FEATURES)
    for n, s, q in zip(counts.to_pylist(), sums.to_pylist(), products.to_pylist(), strict=True):
        centre = np.array(s) / n
        cross = np.zeros((p, p))
        cross[np.triu_indices(p)] = np.array(q) / n
        cross = cross + np.triu(cross, 1).T - np.outer(centre, centre)
        out.append([*centre, *np.linalg.inv(cross + np.diag(FLOORS)).ravel()])
    return pa.array(out, pa.list_(pa.float64()))


def _squared_distance(shape: str) -> Column:
    p = len(FEATURES)
    off = [F.col(f) - F.col(shape)[i] for i, f in enumerate(FEATURES)]
    terms = [off[i] * off[j] * F.col(shape)[p + p * i + j] * (1 if i == j else 2) for i in range(p) for j in range(i, p)]
    return sum(terms[1:], terms[0])


def _judging_groups(rows: DataFrame) -> DataFrame:
    """(_levels, _home, _of) for each narrowest group: where its rows are judged, and which estimates they count towards."""
    counts = rows.groupBy("_levels").agg(F.count("*").alias("_n")).checkpoint()
    levels = counts.select("_levels", "_n", F.posexplode("_levels").alias("_at", "_group"))
    sizes = levels.groupBy("_group").agg(F.sum("_n").alias("_size"))
    enough = (F.col("_size") >= FEWEST_ROWS) | (F.col("_at") == F.size("_levels") - 1)
    homes = levels.join(sizes, "_group").filter(enough).groupBy("_levels").agg(F.min_by("_group", "_at").alias("_home")).checkpoint()
    used = homes.select(F.col("_home").alias("_group")).distinct()
    return homes.join(levels.join(used, "_group").groupBy("_levels").agg(F.collect_set("_group").alias("_of")), "_levels").checkpoint()


def outlier_distances(stats: DataFrame, groups: list[str]) -> DataFrame:
    """Add ``distance``, the squared robust distance of each row from the bulk of its group.

    ``stats`` has the feature columns; the group columns, widest first, may hold nulls, which form a group of their
    own.  A group of fewer than ``FEWEST_ROWS`` rows is judged within the next wider one that has
    enough, at last within all rows.  Every row counts towards the estimate of each group that it lies in.  Only sums and
    quantile summaries of a group travel, so a group may hold most rows.
    """
    level = lambda n: F.to_json(F.array(*[F.col(g).cast("string") for g in groups[:n]])) if n else F.lit("[]")
    rows = stats.withColumn("_levels", F.array(*[level(n) for n in range(len(groups), -1, -1)])).checkpoint()
    homes = _judging_groups(rows)
    members = join_small(rows, homes, ["_levels"]).select(*FEATURES, F.explode("_of").alias("_group"))
    p = len(FEATURES)
    middle = members.groupBy("_group").agg(F.array(*[F.percentile_approx(f, [0.25, 0.5, 0.75], 2000) for f in FEATURES]).alias("_q"))
    spread = [F.pow((F.col("_q")[i][2] - F.col("_q")[i][0]) / 1.349, 2) + FLOORS[i] for i in range(p)]
    start = [F.col("_q")[i][1] for i in range(p)]
    start += [1 / spread[i] if i == j else F.lit(0.0) for i in range(p) for j in range(p)]
    shapes = middle.select("_group", F.array(*start).alias("_shape")).checkpoint()
    estimate = F.arrow_udf(_estimate, "array<double>")
    for _ in range(CONCENTRATION_STEPS):
        at = join_small(members, shapes, ["_group"]).withColumn("_d", _squared_distance("_shape"))
        limit = at.groupBy("_group").agg(F.percentile_approx("_d", BULK, 2000).alias("_limit")).checkpoint()
        shapes = (
            join_small(at, limit, ["_group"])
            .filter("_d <= _limit")
            .groupBy("_group")
            .agg(
                F.count("*").alias("n"),
                F.array(*[F.sum(f) for f in FEATURES]).alias("s"),
                F.array(*[F.sum(F.col(FEATURES[i]) * F.col(FEATURES[j])) for i in range(p) for j in range(i, p)]).alias("q"),
            )
            .select("_group", estimate("n", "s", "q").alias("_shape"))
            .checkpoint()
        )
    at = join_small(members, shapes, ["_group"]).withColumn("_d", _squared_distance("_shape"))
    scale = at.groupBy("_group").agg(F.greatest(F.percentile_approx("_d", 0.5, 2000) / CHI2_MEDIAN, F.lit(1.0)).alias("_scale"))
    judges = homes.select("_levels", F.col("_home").alias("_group")).join(shapes, "_group").join(scale, "_group").drop("_group").checkpoint()
    return join_small(rows, judges, ["_levels"]).withColumn("distance", _squared_distance("_shape") / F.col("_scale")).drop("_levels", "_shape", "_scale")


def quality_rules(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", source_col: str = "source"
) -> DataFrame:
    """(id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, distance, kept) for every row.

    ``base_failed``: fewer than ``FEWEST_WORDS`` words, or more than
    ``MOST_REPEATED_PERCENT`` percent of words in repeated runs.  Other rows are kept unless they are
    extreme outliers of their language and source, or of a wider group where these have few rows.  Null and empty texts have
    no words and fail.  Repeated rows give repeated results; other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    stats = docs.select(
        F.col(id_col), F.col(lang_col).alias("_lang"), F.col(source_col).alias("_source"), text_statistics(F.col(text_col)).alias("s")
    ).select(id_col, "_lang", "_source", "s.*")
    chars = F.greatest("word_chars", F.lit(1))
    failed = (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    measured = stats.select(
        "*",
        failed.alias("base_failed"),
        F.log(chars / F.greatest("n_words", F.lit(1))).alias("f_length"),
        F.sqrt(F.col("n_symbols") / chars).alias("f_symbols"),
        F.sqrt(F.col("n_upper") / chars).alias("f_upper"),
        F.sqrt(F.col("n_marks") / chars).alias("f_marks"),
        F.sqrt(F.col("n_repeat_words") / F.greatest("n_words", F.lit(1))).alias("f_repeats"),
    )
    judged = outlier_distances(measured, ["_lang", "_source"])
    return judged.select(
        id_col, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "distance",
        (~F.col("base_failed") & (F.col("distance") <= FARTHEST)).alias("kept"),
    )
