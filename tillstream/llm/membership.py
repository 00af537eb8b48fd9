"""Rows whose key is among many others, without shuffling those that are not."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTER_BITS, BITMAP_BITS = 24, 15  # a filter of 2 MB in rows of 4 KB


def among(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` occurs in ``wanted``.

    A bitmap of hashed keys, of one size however many there are, is sent to the scan, so that mostly
    wanted rows are shuffled.  The join behind it is exact.
    """
    place = F.xxhash64(key).bitwiseAND((1 << FILTER_BITS) - 1)
    cell, bit = F.shiftright(place, BITMAP_BITS), place.bitwiseAND((1 << BITMAP_BITS) - 1)
    bitmap = wanted.groupBy(cell.alias("_cell")).agg(F.bitmap_construct_agg(bit).alias("_bits"))
    placed = rows.withColumn("_at", cell).withColumn("_bit", bit.cast("int"))
    is_set = F.expr("cast(conv(hex(substring(_bits, _bit div 8 + 1, 1)), 16, 10) as int) & shiftleft(1, _bit % 8)") != 0
    near = placed.join(F.broadcast(bitmap), (F.col("_at") == F.col("_cell")) & is_set, "left_semi").drop("_at", "_bit")
    return near.join(wanted, key, "left_semi")
