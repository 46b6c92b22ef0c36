"""Benchmark passages in training text, found with one Aho-Corasick automaton.

Questions and answers of a benchmark are cut into windows of ten words, and all
windows go into one automaton.  Every document is normalised the same way and
scanned once, whatever the number of windows.  Hits are mapped back to
positions in the original text.
"""

from __future__ import annotations

from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm import textscan

WINDOW_WORDS = 10
#: Benchmark text that one automaton may hold; a larger benchmark is scanned for in several turns.
PART_BYTES = 4 << 20

#: Words are runs of digits, letters and all characters beyond ASCII; A-Z fold to a-z, the rest become blanks.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
_WORD = np.frombuffer(_FOLD, np.uint8) != 32


def _normal(text: bytes) -> str:
    """Words between single blanks, one character for each byte."""
    return f" {b' '.join(text.translate(_FOLD).split()).decode('latin-1')} "


@lru_cache(maxsize=1)
def _automaton(items: tuple[tuple[str | None, bytes], ...]) -> ahocorasick.Automaton:
    """Maps each window to its number of words and the items that hold it."""
    windows: dict[str, tuple[int, set]] = {}
    for item, text in items:
        words = [w for w in _normal(text).split(" ") if w]
        for at in range(max(1, len(words) - WINDOW_WORDS + 1) if words else 0):
            window = words[at : at + WINDOW_WORDS]
            windows.setdefault(f" {' '.join(window)} ", (len(window), set()))[1].add(item)
    found = ahocorasick.Automaton()
    for window, (count, holders) in windows.items():
        found.add_word(window, (count, sorted(h for h in holders if h is not None)))
    if windows:
        found.make_automaton()
    return found


def _hits(parts: list[tuple[tuple[str | None, bytes], ...]], texts: pa.Array) -> pa.Array:
    """Hits of all parts in each text; one automaton is held at a time."""
    counts, word_spans, char_spans, held = [], [], [], []
    raws = [value.as_buffer().to_pybytes() if value.is_valid else b"" for value in texts]
    normal = [_normal(raw) for raw in raws]
    matches: list[list] = [[] for _ in raws]
    for items in parts:
        automaton = _automaton(items)
        for text, found in zip(normal, matches, strict=True):
            if len(automaton) and len(text) > 2:
                found += automaton.iter(text)
    for raw, text, found in zip(raws, normal, matches, strict=True):
        counts.append(text.count(" ") - 1 if len(text) > 2 else 0)
        if not found:
            word_spans.append([])
            char_spans.append([])
            held.append([])
            continue
        blanks = np.flatnonzero(np.frombuffer(text.encode("latin-1"), np.uint8) == 32)
        lasts = np.searchsorted(blanks, [end for end, _ in found])
        spans: list[list[int]] = []
        for last, (count, _) in sorted(zip(lasts.tolist(), (v for _, v in found), strict=True), key=lambda x: x[0] - x[1][0]):
            first = last - count
            if spans and first <= spans[-1][1]:
                spans[-1][1] = max(spans[-1][1], last)
            else:
                spans.append([first, last])
        data = np.frombuffer(raw, np.uint8)
        word = np.concatenate([[False], _WORD[data], [False]])
        edges = np.flatnonzero(word[1:] != word[:-1])
        points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        word_spans.append(spans)
        char_spans.append([[int(points[edges[2 * a]]), int(points[edges[2 * b - 1]])] for a, b in spans])
        held.append(sorted({i for _, (_, ids) in found for i in ids}))
    pairs = pa.list_(pa.list_(pa.int64()))
    return pa.StructArray.from_arrays(
        [pa.array(counts, pa.int64()), pa.array(word_spans, pairs), pa.array(char_spans, pairs), pa.array(held, pa.list_(pa.string()))],
        ["n_words", "words", "spans", "items"],
    )


def _parts(benchmark: DataFrame, item_col: str, text_col: str) -> list[tuple[tuple[str | None, bytes], ...]]:
    """The benchmark in parts of bounded size; one part unless it is large."""
    rows = benchmark.select(F.col(item_col).cast("string"), F.col(text_col).cast("binary")).filter(F.col(text_col).isNotNull()).distinct()
    parts, size = [[]], 0
    for item, text in rows.toLocalIterator():
        if size + len(text) > PART_BYTES and parts[-1]:
            parts.append([])
            size = 0
        parts[-1].append((item, bytes(text)))
        size += len(text)
    return [tuple(sorted(p, key=lambda r: (r[0] is None, r[0] or "", r[1]))) for p in parts]


def benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """(id, n_words, n_hit, n_items, items, spans, contaminated) for every row of ``docs``.

    A window is ten consecutive words of an item; a shorter item is one
    window.  Document words inside any occurrence of a window are hit.
    ``items`` holds the ids of the items with an occurring window, sorted as strings, and
    ``spans`` the hit passages as [first, last) character positions of the original
    text.  Null, empty and wordless texts, on either side, hit nothing; repeated items count
    once; an item without an id hits words but is not listed.  Repeated documents
    give repeated results.
    """
    parts = _parts(benchmark, item_col, item_text_col)
    kind = "struct<n_words: bigint, words: array<array<bigint>>, spans: array<array<bigint>>, items: array<string>>"
    scan = F.arrow_udf(lambda texts: _hits(parts, texts), kind)
    found = docs.select(F.col(id_col), scan(F.col(text_col).cast("string")).alias("h")).select(id_col, "h.*")
    hit = F.aggregate("words", F.lit(0).cast("bigint"), lambda total, s: total + s[1] - s[0])
    return found.select(
        id_col, "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"), "items", "spans", (hit > 0).alias("contaminated")
    )
