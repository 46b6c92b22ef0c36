"""Vectorised scanning of Arrow string columns: words, their hashes, and runs of words.

A whole Arrow batch is treated as one array of UTF-8 bytes.  Every character
class used here splits on ASCII characters only, so bytes of longer characters
can be classified without decoding them.  Memory stays bounded because bytes
are hashed in pieces of a quarter of a megabyte, cut between words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE = 1 << 18
_MUL = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_SPACE = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(31))) * _MIX
    return x ^ (x >> np.uint64(29))


def numbers(count: int, seed: int) -> np.ndarray:
    """``count`` odd 64-bit constants that are the same on every machine."""
    with np.errstate(over="ignore"):
        return mix(mix((np.arange(1, count + 1, dtype=np.uint64) + np.uint64(seed << 20)) * _MUL)) | np.uint64(1)


_BYTES = numbers(256, 1)
_LOWER = _BYTES.copy()
_LOWER[65:91] = _BYTES[97:123]
_BASE = int(_MUL)
_UNBASE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_POWER = {"up": _powers(_BASE, 2 * PIECE), "down": _powers(_UNBASE, 2 * PIECE)}


def _power(kind: str, n: int) -> np.ndarray:
    held = _POWER[kind]
    return held[:n] if n <= len(held) else _powers(_BASE if kind == "up" else _UNBASE, n)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string array and the offsets of its values; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    ends = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1]
    ends = ends.astype(np.int64)
    held = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return held[ends[0] : ends[-1]], ends - ends[0]


@dataclass
class Words:
    """Words of a batch: ``first[i]:first[i + 1]`` are those of text ``i``; starts and ends are byte offsets."""

    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray


def _pieces(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut the bytes into pieces that end between words or texts."""
    at, total = 0, len(data)
    while at < total:
        end = min(at + PIECE, total)
        if end < total:
            text_end = int(offsets[np.searchsorted(offsets, end)])
            probe = end
            while probe < text_end:
                gap = np.flatnonzero(_SPACE[data[probe : min(probe + 4096, text_end)]])
                if len(gap):
                    break
                probe += 4096
            end = min(text_end, probe + int(gap[0])) if probe < text_end else text_end
        yield at, end
        at = end


def scan_words(texts: pa.Array, fold_case: bool = True) -> Words:
    """Words are runs of characters other than space and the ASCII controls 9 to 13; A-Z may be folded to a-z."""
    data, offsets = utf8(texts)
    table = _LOWER if fold_case else _BYTES
    starts, ends, hashes = [], [], []
    with np.errstate(over="ignore"):
        for at, end in _pieces(data, offsets):
            piece = data[at:end]
            word = ~_SPACE[piece]
            cuts = offsets[np.searchsorted(offsets, at, "right") : np.searchsorted(offsets, end, "left")] - at
            opens, closes = word.copy(), word.copy()
            opens[1:] &= ~word[:-1]
            closes[:-1] &= ~word[1:]
            opens[cuts] = word[cuts]
            closes[cuts - 1] = word[cuts - 1]
            a, b = np.flatnonzero(opens), np.flatnonzero(closes) + 1
            sums = np.zeros(len(piece) + 1, np.uint64)
            np.cumsum(table[piece] * _power("up", len(piece)), out=sums[1:])
            starts.append(a + at)
            ends.append(b + at)
            hashes.append(mix((sums[b] - sums[a]) * _power("down", len(piece))[a]))
    joined = [np.concatenate(x) if x else np.zeros(0, t) for x, t in ((starts, np.int64), (ends, np.int64), (hashes, np.uint64))]
    return Words(np.searchsorted(joined[0], offsets), *joined)


def run_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` consecutive words, by the index of its first word."""
    if len(hashes) < width:
        return np.zeros(0, np.uint64)
    with np.errstate(over="ignore"):
        total = np.zeros(len(hashes) - width + 1, np.uint64)
        for k, factor in enumerate(numbers(width, 2)):
            total += hashes[k : k + len(total)] * factor
        return mix(total)


def slices(texts: pa.Array, most_bytes: int = 4 * PIECE) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold about ``most_bytes`` each; a longer text stands alone."""
    _, offsets = utf8(texts)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most_bytes, "right")) - 1)
        yield at, min(end, len(texts))
        at = min(end, len(texts))
