"""A Bloom filter built from DataFrame operations, used to prune non-matching rows before a join's shuffle."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SLOT_BITS = 20
_NUM_HASHES = 3


def apply_bloom_filter(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return all rows of `df` whose `key` occurs in `keys_df`, plus some false positives.

    The broadcast holds one 64-bit word for each of at most 2**20 slots, regardless of the size of `keys_df`. Beyond
    roughly ten million keys the filter saturates and the false positive rate rises.
    """
    key_hash = F.xxhash64(key)
    slot = F.shiftrightunsigned(key_hash, 64 - _SLOT_BITS)
    bit_positions = (
        F.shiftright(key_hash, 6 * probe).bitwiseAND(63).cast("int")
        for probe in range(_NUM_HASHES)
    )
    mask = reduce(
        lambda left, right: left.bitwiseOR(right),
        (
            F.call_function("shiftleft", F.lit(1).cast("long"), position)
            for position in bit_positions
        ),
    )
    filter_words = keys_df.groupBy(slot.alias("sieve_slot")).agg(
        F.bit_or(mask).alias("sieve_word")
    )
    might_contain: Column = (slot == F.col("sieve_slot")) & (
        F.bitwise_not("sieve_word").bitwiseAND(mask) == 0
    )
    return df.join(F.broadcast(filter_words), might_contain, "left_semi")
