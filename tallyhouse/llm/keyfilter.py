"""A filter of bounded size for keys, used before a join shuffles its large side.

The filter is a bitmap in which each key of the small side sets two bits.  Rows whose
bits are not set can't find a partner and need not be shuffled.  Its size has
a fixed bound; with very many keys it lets more rows through, and the join
that follows removes them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Each key sets two bits, taken from its value after these shifts.
SHIFTS = 0, 31
BITS = 27
_BITS_IN_SLICE = 32768


def key_filter(keys: DataFrame, key: Column) -> np.ndarray:
    """The bitmap of a 64-bit integer column, at most 16 MB.  NULL keys set no bit."""
    places = F.array(
        *[F.shiftrightunsigned(key, s).bitwiseAND((1 << BITS) - 1) + 1 for s in SHIFTS]
    )
    bits = keys.where(key.isNotNull()).select(F.explode(places).alias("bit"))
    slices = bits.groupBy(F.bitmap_bucket_number("bit").alias("slice")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")
    )
    out = np.zeros((1 << BITS) // 8, np.uint8)
    for row in slices.collect():
        begin = (row["slice"] - 1) * _BITS_IN_SLICE // 8
        bits_of_slice = np.frombuffer(row["bits"], np.uint8)
        out[begin : begin + len(bits_of_slice)] = bits_of_slice
    # With few keys, a smaller bitmap does as well: laying one half over the other drops
    # the highest bit of every place.
    filled = int(np.bitwise_count(out).sum())
    while len(out) > 1024 and len(out) >= 4 * filled:
        out = out[: len(out) // 2] | out[len(out) // 2 :]
    return out


def may_contain(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """False for keys that are surely not in the filter."""
    found = np.ones(len(keys), bool)
    highest = 8 * len(bitmap) - 1
    for shift in SHIFTS:
        bit = (keys.view(np.uint64) >> np.uint64(shift)).astype(np.int64) & highest
        found &= (bitmap[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1
    return found


def may_match(bitmap: np.ndarray, key: Column) -> Column:
    """False where a 64-bit integer column is surely not in the filter; NULL never is."""

    def found(keys: pa.Array) -> pa.Array:
        values = keys.fill_null(0).to_numpy(zero_copy_only=False)
        return pa.array(may_contain(bitmap, values) & ~np.asarray(keys.is_null()))

    return F.arrow_udf(found, "boolean")(key)


def without(rows: DataFrame, key: Column, dropped: DataFrame) -> DataFrame:
    """``rows`` whose ``key`` is not in the only column of ``dropped``.

    Only rows that may be dropped are shuffled for the exact comparison.
    """
    name = dropped.columns[0]
    suspect = may_match(key_filter(dropped, F.col(name)), key)
    return rows.where(~suspect).union(
        rows.where(suspect).join(dropped, key == dropped[name], "left_anti")
    )
