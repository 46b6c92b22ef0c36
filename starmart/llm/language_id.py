"""Language of a text by hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  A three-letter sequence is the
product of its letters' vectors, each rotated by its position; a text, or all
training text of a language, is the sum of its sequences' vectors.  A text gets
the language whose sum has the largest cosine with its own.

A text's dot product with a language is the sum of its sequences' dot products
with that language, and the text's own length does not change which cosine is
largest.  So the vectors are only ever built for the sequences seen in
training; scoring adds up one small table row for each letter of a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm import textscan

UNKNOWN = "und"
DIMENSIONS = 4096
#: 0 stands for anything but a letter, 1 to 26 for a to z, the rest for all other letters.
SYMBOLS = 96


@dataclass(frozen=True)
class LanguageModel:
    """Languages, the letter sequences seen in training, and their dot products with each language."""

    languages: tuple[str, ...]
    sequences: np.ndarray
    products: np.ndarray


@lru_cache(maxsize=1)
def _symbol_table() -> np.ndarray:
    """Symbol of every code point; upper and lower case are one letter."""
    table = np.zeros(0x110000, np.uint8)
    for code in range(0x110000):
        if (letter := chr(code)).isalpha():
            low = ord(letter.lower()[0])
            table[code] = low - 96 if 97 <= low <= 122 else 27 + low % (SYMBOLS - 27)
    return table


def _sequences(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Three-letter sequences of all texts in one array, and where each text begins; 0 marks a place between texts."""
    data, offsets = textscan.utf8(texts)
    codes = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    begins = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
    symbols = np.insert(_symbol_table()[codes], begins, 0)
    places = begins + np.arange(len(begins))
    kept = symbols != 0
    kept[1:] |= symbols[:-1] != 0
    kept[0] = True
    places = np.cumsum(kept)[places] - 1
    symbols = symbols[kept].astype(np.int32)
    if len(symbols) < 3:
        return np.zeros(0, np.int32), np.zeros(len(begins), np.int64)
    found = (symbols[:-2] * SYMBOLS + symbols[1:-1]) * SYMBOLS + symbols[2:]
    between = places[1:] - 1
    found[between[(between >= 0) & (between < len(found))]] = 0
    return found, places


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each sequence in each language over a whole partition."""
    names: dict[str, int] = {}
    keys, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        texts, languages = batch["text"], batch["lang"].to_pylist()
        ids = np.array([names.setdefault(x, len(names)) for x in languages], np.int64)
        for lo, hi in textscan.slices(texts):
            found, places = _sequences(texts.slice(lo, hi - lo))
            if not len(found):
                continue
            of = np.repeat(ids[lo:hi], np.diff(np.minimum(places, len(found))))
            seen = found[: len(of)] > 0
            key, n = np.unique(of[seen] * SYMBOLS**3 + found[: len(of)][seen], return_counts=True)
            keys, place = np.unique(np.concatenate([keys, key]), return_inverse=True)
            counts = np.bincount(place, np.concatenate([counts, n]), len(keys)).astype(np.int64)
    label = np.array([*names, ""], object)
    yield pa.RecordBatch.from_arrays(
        [pa.array(label[keys // SYMBOLS**3], pa.string()), pa.array(keys % SYMBOLS**3), pa.array(counts)], ["lang", "sequence", "n"]
    )


def fit_language_model(labelled: DataFrame) -> LanguageModel:
    """Learn a profile for every language of ``labelled`` (text, lang), from all of its rows.

    Rows with a null text or language are passed over.  The driver receives one
    count for each language and letter sequence, which the alphabet bounds, whatever the
    number of documents.
    """
    rows = (
        labelled.select(F.col("text").cast("string"), F.col("lang").cast("string"))
        .filter("text is not null and lang is not null")
        .mapInArrow(_count, "lang string, sequence bigint, n bigint")
        .groupBy("lang", "sequence")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    names = np.array(rows["lang"].to_pylist(), object)
    languages = tuple(sorted(set(names)))
    if not languages:
        return LanguageModel((), np.zeros(0, np.int64), np.zeros((0, 0), np.float32))
    sequences, place = np.unique(rows["sequence"].to_numpy(), return_inverse=True)
    counts = np.zeros((len(sequences), len(languages)))
    counts[place, np.searchsorted(np.array(languages, object), names)] = rows["n"].to_numpy()
    letters = np.random.RandomState(11).choice(np.array([-1, 1], np.float32), (SYMBOLS, DIMENSIONS))

    def vectors(part: np.ndarray) -> np.ndarray:
        first, second, third = part // SYMBOLS**2, part // SYMBOLS % SYMBOLS, part % SYMBOLS
        return np.roll(letters, 2, 1)[first] * np.roll(letters, 1, 1)[second] * letters[third]

    steps = range(0, len(sequences), 2048)
    profiles = sum(vectors(sequences[k : k + 2048]).T @ counts[k : k + 2048] for k in steps)
    profiles = (profiles / np.linalg.norm(profiles, axis=0)).astype(np.float32)
    products = np.concatenate([vectors(sequences[k : k + 2048]) @ profiles for k in steps])
    return LanguageModel(languages, sequences, products)


def predict_language(text: Column, model: LanguageModel) -> Column:
    """struct(lang_pred, score): the closest language, and its share of the similarity to all of them.

    A text that is null, empty or has no letter is ``und`` with a score of 0, as is every
    text if nothing was learned.  Equal similarities go to the first language by name.
    """

    def predict(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        wide = max(1, len(model.languages))
        table = np.zeros((SYMBOLS**3, wide), np.float32)
        if len(model.sequences):
            table[model.sequences] = model.products
        for lo, hi in textscan.slices(texts):
            found, places = _sequences(texts.slice(lo, hi - lo))
            size = hi - lo
            sums = np.zeros((size, wide))
            full = np.flatnonzero(places[1:] - places[:-1] > 1)
            if len(full) and model.languages:
                sums[full] = np.add.reduceat(table[found], places[full], axis=0)
            known = np.zeros(size, bool)
            known[full] = bool(model.languages)
            best = sums.argmax(axis=1)
            above = np.maximum(sums, 0)
            total = above.sum(axis=1)
            share = np.where(total > 0, above[np.arange(size), best] / np.where(total > 0, total, 1), 1 / wide)
            names += [model.languages[b] if k else UNKNOWN for b, k in zip(best, known, strict=True)]
            scores.append(np.where(known, share, 0.0))
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(np.concatenate(scores) if scores else np.zeros(0))], ["lang_pred", "score"]
        )

    # Spark copies a deterministic function into each filter on its result, and would then score every text again.
    return F.arrow_udf(predict, "struct<lang_pred: string, score: double>").asNondeterministic()(text.cast("string"))
