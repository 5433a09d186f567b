"""A blocked Bloom filter as a small table, built and probed by Spark's own expressions.

Each key sets a few bits of one 64-bit block. A filter is a table of at most
``MAX_BLOCKS`` blocks whatever the number of keys, so it may be broadcast; more
keys only let more false hits pass. It never turns away a key that it holds.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BLOCKS = 1 << 19
KEYS_PER_BLOCK = 4
BITS_PER_KEY = 5


def _block(key: str, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks))


def _hash(key: str) -> Column:
    return F.xxhash64(key, F.lit("bits")).alias("__bloom_hash")


def _bits() -> Column:
    """The bits that ``__bloom_hash`` sets in its block: six bits of the hash choose each."""
    chosen = [F.expr(f"shiftleft(1L, cast(shiftright(__bloom_hash, {6 * i}) & 63 as int))") for i in range(BITS_PER_KEY)]
    return reduce(lambda a, b: a.bitwiseOR(b), chosen)


def bloom_filter(keys: DataFrame, key: str) -> tuple[DataFrame, int]:
    """The filter of a key column (nulls are left out) and its number of blocks."""
    blocks = min(MAX_BLOCKS, keys.count() // KEYS_PER_BLOCK + 1)
    held = keys.where(F.col(key).isNotNull()).select(_block(key, blocks).alias("bloom_block"), _hash(key))
    return held.groupBy("bloom_block").agg(F.bit_or(_bits()).alias("bloom_bits")), blocks


def possible_hits(rows: DataFrame, key: str, bloom: tuple[DataFrame, int], misses: bool = False) -> DataFrame:
    """The rows whose key the filter may hold: all that it holds and a few others. ``misses``: all other rows instead."""
    held, blocks = bloom
    probed = rows.select("*", _hash(key)).withColumn("__bloom_own", _bits()).withColumn("__bloom_at", _block(key, blocks))
    hit = (F.col("__bloom_at") == F.col("bloom_block")) & (F.col("bloom_bits").bitwiseAND(F.col("__bloom_own")) == F.col("__bloom_own"))
    return probed.join(F.broadcast(held), hit, "left_anti" if misses else "left_semi").drop("__bloom_hash", "__bloom_own", "__bloom_at")
