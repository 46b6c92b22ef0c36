"""Joins with a side that may be small enough to send to every task, or that most rows can do without."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows of a right side that may be sent to every task.
SMALL_ROWS = 50_000
#: Least and most places for hashed ids in the table that sorts out rows before a join; it has at least eight for each id up to the most.
PLACES, MOST_PLACES = 1 << 21, 1 << 25


def join_small(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join with a stored right side: sent to every task if it has few rows, else by shuffling both."""
    if right.count() <= SMALL_ROWS:
        right = F.broadcast(right)
    return left.join(right, keys, how)


def may_be_among(column: str, ids: DataFrame) -> Column:
    """True for each value of ``column`` that the stored table ``ids`` holds, and false for most others: sorts out rows before a join."""
    places = min(MOST_PLACES, max(PLACES, 1 << (8 * ids.count() - 1).bit_length()))
    place = F.pmod(F.xxhash64(column), F.lit(places)).cast("int")
    held = np.zeros(places, bool)
    held[ids.select(place.alias("place")).distinct().toArrow()["place"].to_numpy()] = True  # no more than the table has
    table = np.packbits(held, bitorder="little")

    def look_up(at: pa.Array) -> pa.Array:
        at = at.to_numpy()
        return pa.array((table[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool))

    return F.arrow_udf(look_up, "boolean")(place)
