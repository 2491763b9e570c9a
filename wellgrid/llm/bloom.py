"""A fixed-size Bloom filter for dropping most non-matching rows before a join."""

from __future__ import annotations

import zlib
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_NUM_BLOCKS = 2**21
# Right shifts that extract a hash's three bit positions within a 64-bit block.
_HASH_SHIFTS = (46, 52, 58)


class BloomFilter:
    """A Bloom filter over a single-column DataFrame of 64-bit hashes, with a fixed size of 16 MiB.

    There are no false negatives. The false positive rate is about 1% at ten million hashes.
    """

    def __init__(self, hashes_df: DataFrame):
        mask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright(key, {shift}) & 63))"
            for shift in _HASH_SHIFTS
        )
        grouped = hashes_df.toDF("key").groupBy(
            F.expr(f"key & {_NUM_BLOCKS - 1} AS block")
        )
        nonempty_blocks = grouped.agg(F.expr(f"bit_or({mask_sql}) AS bits")).toArrow()
        blocks = np.zeros(_NUM_BLOCKS, np.int64)
        blocks[nonempty_blocks["block"].to_numpy()] = nonempty_blocks["bits"].to_numpy()
        self._packed = hashes_df.sparkSession.sparkContext.broadcast(
            zlib.compress(blocks, 1)
        )

    @cached_property
    def _blocks(self) -> np.ndarray:
        return np.frombuffer(zlib.decompress(self._packed.value), np.int64)

    def may_contain(self, hashes: np.ndarray) -> np.ndarray:
        """Test signed 64-bit hashes for membership in a task. False means definitely absent."""
        mask = np.bitwise_or.reduce(
            [1 << (hashes >> shift & 63) for shift in _HASH_SHIFTS]
        )
        return self._blocks[hashes & (_NUM_BLOCKS - 1)] & mask == mask
