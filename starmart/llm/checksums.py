"""CRC-32C of many short arrays at once.

The checksum of a message is a sum (exclusive or) over its 16-bit words, each shifted by the
words behind it.  So halves are joined pairwise: shift the left one by the
length of the right one and add.  Words in front that are zero change nothing, which lets
arrays of different lengths share a matrix.
"""

from __future__ import annotations

import numpy as np

#: The Castagnoli polynomial, lowest power in the highest bit.
POLYNOMIAL = 0x82F63B78
MASK = 0xA282EAD8


def _shift_tables(count: int) -> np.ndarray:
    """``[k, j, b]``: what byte ``b`` at place ``j`` of a checksum becomes after two to the power ``k`` further words of zeros."""
    values = np.arange(256, dtype=np.uint32) << np.uint32(8) * np.arange(4, dtype=np.uint32)[:, None]
    for _ in range(16):
        values = values >> np.uint32(1) ^ np.where(values & np.uint32(1), np.uint32(POLYNOMIAL), np.uint32(0))
    tables = [values]
    while len(tables) < count:
        tables.append(_shift(tables[-1], tables[-1]))
    return np.stack(tables)


def _shift(table: np.ndarray, sums: np.ndarray) -> np.ndarray:
    return table[0][sums & 255] ^ table[1][sums >> 8 & 255] ^ table[2][sums >> 16 & 255] ^ table[3][sums >> 24]


_TABLES = _shift_tables(40)


def masked_crc32c(arrays: list[np.ndarray]) -> np.ndarray:
    """Masked CRC-32C of each array of at least one little-endian unsigned 16-bit integer."""
    sizes = np.array([len(a) for a in arrays], np.int64)
    widths = np.ceil(np.log2(np.maximum(sizes, 1))).astype(np.int64)
    found = np.zeros(len(arrays), np.uint32)
    for width in np.unique(widths):
        rows = np.flatnonzero(widths == width)
        sums = np.zeros((len(rows), 1 << width), np.uint32)
        for row, at in enumerate(rows):
            sums[row, -sizes[at] :] = arrays[at]
            sums[row, -sizes[at]] ^= 0xFFFFFFFF
        for k in range(width):
            sums = _shift(_TABLES[k], sums[:, 0::2]) ^ sums[:, 1::2]
        found[rows] = ~_shift(_TABLES[0], sums[:, 0])
    return (found >> np.uint32(15) | found << np.uint32(17)) + np.uint32(MASK)
