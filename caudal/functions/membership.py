"""A test for membership in a large set of keys that moves no rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits that the filter of likely_among has at most.
MOST_BITS = 1 << 30


def likely_among(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """``rows`` without most of those whose ``key`` isn't in ``keys``, so that a join with ``keys`` moves fewer.

    Tests one bit for each hash of a key. The bits grow with ``keys`` up to
    ``MOST_BITS`` (128 MB), which bounds what is broadcast; with far more keys than
    bits fewer rows go. No row whose key is in ``keys`` is ever left out.
    """
    bits = min(MOST_BITS, 1 << (16 * keys.count()).bit_length())
    place = F.pmod(F.xxhash64(key), F.lit(bits)) + 1
    maps = keys.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("map"))
    at = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("map", (F.shiftright(at, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    found = rows.select(F.struct("*").alias("row"), F.bitmap_bucket_number(place).alias("part"), key).join(F.broadcast(maps), "part")
    return found.where(F.getbit(byte, F.pmod(at, F.lit(8)).cast("int")) == 1).select("row.*")
