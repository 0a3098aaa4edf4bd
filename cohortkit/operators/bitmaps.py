"""A filter of bounded size that keeps rows from a shuffle when few of them can match."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of the filter; its bitmaps take 2 MB whatever the number of keys.
BITS = 1 << 24


def probably_in(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """``rows`` without most of those whose ``key`` isn't in ``keys``.

    No row with a listed key is lost, so a join with ``keys`` still has to follow. The share of other
    rows that stay is the number of keys over BITS.
    """
    return _looked_up(rows, keys, key, "inner").where("_listed").drop("_bucket", "_bitmap", "_listed")


def surely_not_in(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows that ``probably_in`` leaves out. Their ``key`` isn't in ``keys``, so they need no join."""
    return _looked_up(rows, keys, key, "left").where("NOT coalesce(_listed, false)").drop("_bucket", "_bitmap", "_listed")


def _looked_up(rows: DataFrame, keys: DataFrame, key: str, how: str) -> DataFrame:
    """``rows`` with ``_listed``: whether the filter of ``keys`` has the bit of their ``key``."""
    bit = F.pmod(F.xxhash64(key), F.lit(BITS)) + 1  # buckets of bitmaps begin at 1
    bitmaps = keys.select(bit.alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("_bitmap"))
    place = F.bitmap_bit_position(bit).cast("int")
    byte = F.conv(F.hex(F.substring("_bitmap", F.shiftright(place, 3) + 1, F.lit(1))), 16, 10).cast("int")
    return (rows.join(F.broadcast(bitmaps), F.bitmap_bucket_number(bit) == F.col("_bucket"), how)
            .withColumn("_listed", F.getbit(byte, place.bitwiseAND(7)) == 1))


def bitmap_of(hashes: DataFrame, column: str) -> np.ndarray:
    """A bitmap of the last bits of 64-bit hashes, for tasks that look up hashes themselves; 2 MB whatever their number."""
    bit = F.col(column).bitwiseAND(F.lit(BITS - 1)) + 1
    rows = hashes.select(bit.alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bitmap")).collect()
    out = np.zeros(BITS // 8, np.uint8)
    for row in rows:
        part = np.frombuffer(row.bitmap, np.uint8)
        out[(row.bucket - 1) * len(part):row.bucket * len(part)] = part
    return out
