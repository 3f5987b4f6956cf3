"""A blocked Bloom filter of fixed size, built by Spark and tested inside tasks.

Each key sets three bits of one 64-bit block. The filter's size is a parameter, not the number of
keys: more keys only let more false positives through, and every user of the filter follows it with
an exact join. It is therefore always safe to send to all executors.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_BLOCKS = 1 << 20  # 8 MB


def _bits(keys: np.ndarray) -> np.ndarray:
    one = np.uint64(1)
    return (one << (keys & np.uint64(63))) | (one << ((keys >> np.uint64(6)) & np.uint64(63))) | (
        one << ((keys >> np.uint64(12)) & np.uint64(63)))


def build(keys: DataFrame, blocks: int = DEFAULT_BLOCKS) -> np.ndarray:
    """The filter of all 64-bit hashes in the only column of ``keys``; ``blocks`` is a power of two."""
    key = F.col(keys.columns[0])

    def bit(shift):
        return F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(key, shift).bitwiseAND(63).cast("int"))

    rows = keys.where(key.isNotNull()).select(
        F.shiftrightunsigned(key, 20).bitwiseAND(blocks - 1).cast("int").alias("block"),
        bit(0).bitwiseOR(bit(6)).bitwiseOR(bit(12)).alias("bits")).groupBy("block").agg(F.bit_or("bits").alias("bits"))
    table = rows.toArrow()  # at most one row per block
    words = np.zeros(blocks, np.uint64)
    words[table["block"].to_numpy()] = table["bits"].to_numpy().view(np.uint64)
    return words


def may_contain(words: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of the unsigned 64-bit ``keys`` may be in the filter; never false for one that is."""
    bits = _bits(keys)
    return (words[(keys >> np.uint64(20)) & np.uint64(len(words) - 1)] & bits) == bits


def contains(keys: DataFrame) -> Callable[[Column], Column]:
    """A function that tells of a column of 64-bit hashes which may be in the only column of ``keys``."""
    words = build(keys)

    @F.arrow_udf("boolean")
    def run(hashes: pa.Array) -> pa.Array:
        return pa.array(may_contain(words, hashes.to_numpy(zero_copy_only=False).view(np.uint64)))

    return run
