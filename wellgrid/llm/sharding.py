"""Assign rows to shards with jump consistent hashing (Lamping and Veach, 2014).

A row's shard depends only on its key and the shard count, so no range table is needed.
Adding a shard moves a proportional share of keys to the new shard and leaves the rest in place.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellgrid.llm.corpus import unpack_struct
from wellgrid.llm.positions import with_position
from wellgrid.operators.ordering import sort_globally
from wellgrid.storage import materialize

# The multiplier of the published algorithm's linear congruential generator.
_LCG_MULTIPLIER = np.uint64(2862933555777941757)


def jump_hash(keys: np.ndarray, shard_count: int) -> np.ndarray:
    """Return the shard for each 64-bit key, using about ``ln(shard_count)`` jumps per key."""
    shards = np.zeros(len(keys), np.int32)
    active_indices = np.arange(len(keys))
    state = keys.astype(np.uint64)
    while len(active_indices):
        state = state * _LCG_MULTIPLIER + 1
        target = (
            (shards[active_indices] + 1.0) * (2.0**31 / ((state >> 33) + 1))
        ).astype(np.int64)
        in_range = target < shard_count
        active_indices = active_indices[in_range]
        state = state[in_range]
        shards[active_indices] = target[in_range]
    return shards


def shard_for_key(key: Column, shard_count: int) -> Column:
    """Return the zero-based shard ID for a key of any type.

    The key is hashed as a string, so widening its type does not reassign rows. Null keys are
    hashed like any other value.
    """
    if shard_count < 1:
        raise ValueError("shard_count must be at least 1")

    @F.arrow_udf("int")
    def jump_hash_udf(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy(), shard_count))

    return jump_hash_udf(F.xxhash64(key.cast("string")))


def assign_shards(df: DataFrame, shard_count: int, key: str = "doc_id") -> DataFrame:
    """Add ``shard`` and ``slot``, the zero-based row number within the shard in key order.

    All rows are preserved. Rows with equal keys share a shard and get consecutive slots, with null
    keys first. Existing ``shard`` and ``slot`` columns are replaced. Empty input returns no rows.
    """
    keyed_df = df.select(
        F.struct("*").alias("fields"),
        shard_for_key(F.col(key), shard_count).alias("shard"),
        F.col(key).alias("key"),
        F.xxhash64(F.struct("*").cast("string")).alias("tie"),
    )
    keyed_df = materialize(keyed_df, "sharded", compression="zstd")
    ranked_df = with_position(keyed_df, ["key", "tie"], by=["shard"])
    return unpack_struct(
        ranked_df, "fields", {"shard": F.col("shard"), "slot": F.col("position")}
    )


def find_moved_rows(
    df: DataFrame, shard_count: int, new_shard_count: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that resharding would move, with ``shard`` and ``new_shard`` columns."""
    shard_columns = {
        "shard": shard_for_key(F.col(key), shard_count),
        "new_shard": shard_for_key(F.col(key), new_shard_count),
    }
    return df.withColumns(shard_columns).filter("shard != new_shard")


def write_shards(
    df: DataFrame, folder: str, shard_count: int, key: str = "doc_id"
) -> None:
    """Write Parquet to a new folder, with one ``shard=N`` partition per non-empty shard.

    Large shards are written by multiple tasks. Reading a shard's files by name gives key order.
    """
    sharded_df = df.withColumn("shard", shard_for_key(F.col(key), shard_count))
    sort_globally(sharded_df, ["shard", key]).write.partitionBy("shard").parquet(folder)
