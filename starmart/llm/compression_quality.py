"""Text quality from compression: which dictionary, good or bad text, shrinks a document more.

One Zstandard dictionary is trained on text labelled good, one on text labelled
bad.  A document is compressed whole with each.  The difference of the two
sizes per byte of text, with their sum per byte beside it, goes through a
logistic curve fitted on labelled documents that neither dictionary has seen.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DICTIONARY_BYTES = 112 << 10
LEVEL = 3
#: Labelled documents of each kind that a model needs.
FEWEST = 12


@dataclass(frozen=True)
class CompressionModel:
    """Two dictionaries, the logistic weights (none if all texts score alike), and the score of a text without bytes."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...]
    empty_score: float


def _compressors(good: bytes, bad: bytes) -> list[zstandard.ZstdCompressor]:
    return [
        zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(d), write_content_size=False, write_dict_id=False)
        for d in (good, bad)
    ]


def _features(texts: list[bytes], compressors: list[zstandard.ZstdCompressor]) -> np.ndarray:
    good, bad = (np.array([len(c.compress(t)) for t in texts], float) for c in compressors)
    size = np.maximum([len(t) for t in texts], 1)
    return np.stack([np.ones(len(texts)), (bad - good) / size, (bad + good) / size], axis=1)


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3, steps: int = 50) -> np.ndarray:
    """Weights of a lightly penalised logistic regression, by Newton steps."""
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (y - p) - penalty * w
        curve = (x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(w))
        step = np.linalg.solve(curve, slope)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return w


def fit_compression_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    per_class: int = 2500,
    longest_bytes: int = 100_000,
) -> CompressionModel:
    """Fit the dictionaries and the curve on a bounded sample of labelled documents.

    The sample is up to ``per_class`` documents of each label (1 good, 0 bad),
    chosen by a hash of their id among the rows of ``labels``.  Empty texts
    and texts over ``longest_bytes`` are left out of it.  Two thirds train the dictionaries, the
    rest the curve.  If a label has fewer than ``FEWEST`` documents, also because a table is empty, the model gives
    every text the same score: the share of good ones, or 0.5 without any label.
    """
    rank = F.xxhash64(F.col(id_col))
    known = labels.select(F.col(id_col), F.col(label_col).cast("int").alias("label")).filter(F.col(id_col).isNotNull())
    chosen = None
    for value in (0, 1):
        part = known.filter(F.col("label") == value).orderBy(rank, id_col).limit(per_class)
        chosen = part if chosen is None else chosen.unionByName(part)
    size = F.octet_length(F.col(text_col))
    rows = (
        docs.select(id_col, text_col)
        .filter((size > 0) & (size <= longest_bytes))
        .join(F.broadcast(chosen.dropDuplicates([id_col])), id_col)
        .select("label", F.col(text_col).cast("binary").alias("text"), rank.alias("rank"), id_col)
        .collect()
    )
    rows.sort(key=lambda r: (r["rank"], r[id_col]))
    by_label = {v: [bytes(r["text"]) for r in rows if r["label"] == v] for v in (0, 1)}
    if min(map(len, by_label.values())) < FEWEST:
        return CompressionModel(b"", b"", (), len(by_label[1]) / len(rows) if rows else 0.5)
    cut = {v: 2 * len(t) // 3 for v, t in by_label.items()}
    dictionaries = []
    for v in (1, 0):
        texts = by_label[v][: cut[v]]
        room = min(DICTIONARY_BYTES, max(1024, sum(map(len, texts)) // 8))
        dictionaries.append(zstandard.train_dictionary(room, texts, k=200, d=8).as_bytes())
    rest = {v: t[cut[v] :] for v, t in by_label.items()}
    x = _features(rest[0] + rest[1], _compressors(*dictionaries))
    y = np.r_[np.zeros(len(rest[0])), np.ones(len(rest[1]))]
    return CompressionModel(*dictionaries, tuple(float(v) for v in _logistic(x, y)), len(by_label[1]) / len(rows))


def quality_score(text: Column, model: CompressionModel) -> Column:
    """Score from 0 to 1 of each whole text, higher for text like the good examples; null and empty texts score alike."""

    def score(texts: pa.Array) -> pa.Array:
        out = np.full(len(texts), model.empty_score)
        if not model.weights:
            return pa.array(out)
        compressors = _compressors(model.good, model.bad)
        for i, t in enumerate(texts):
            raw = t.as_buffer() if t.is_valid else b""
            if len(raw):
                x = _features([raw], compressors)[0]
                out[i] = 1 / (1 + np.exp(-np.clip(x @ np.array(model.weights), -30, 30)))
        return pa.array(out)

    return F.arrow_udf(score, "double")(text.cast("string"))
