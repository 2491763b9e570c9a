"""Shuffle integer keys and counts as compressed blocks, with map-side and reduce-side aggregation.

A corpus has nearly as many distinct n-grams as words. Shuffled as individual rows, they would take
several times the size of the corpus; in sorted, compressed blocks they take about four bytes each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from wellgrid.llm.hash_arrays import leading_bits, sort_with_indices
from wellgrid.llm.words import hash_columns

PACKED_COUNTS_SCHEMA = "shard int, parcel binary"


class KeyCounts(NamedTuple):
    """Distinct rows of ``keys`` with their summed ``counts``, sorted by ``hashes``."""

    hashes: np.ndarray
    keys: list[np.ndarray]
    counts: list[np.ndarray]


def sum_by_key(keys: list[np.ndarray], counts: list[np.ndarray]) -> KeyCounts:
    hashes, order = sort_with_indices(hash_columns(keys))
    group_ends = np.flatnonzero(np.append(hashes[1:] != hashes[:-1], True))
    key_indices = order.take(group_ends)
    running_totals = (
        np.cumsum(column.take(order), dtype=np.int64).take(group_ends)
        for column in counts
    )
    totals = [np.diff(column, prepend=0) for column in running_totals]
    return KeyCounts(
        hashes.take(group_ends), [column.take(key_indices) for column in keys], totals
    )


def pack_by_shard(key_counts: KeyCounts, shard_bits: int) -> pa.RecordBatch:
    """Serialize the keys and counts into one ``PACKED_COUNTS_SCHEMA`` row per non-empty shard."""
    shards = leading_bits(key_counts.hashes, shard_bits)
    starts = np.flatnonzero(np.diff(shards, prepend=-1))
    payloads = []
    for start, stop in pairwise([*starts, len(shards)]):
        sort_key, order = sort_with_indices(key_counts.keys[0][start:stop])
        other_columns = (
            column[start:stop].take(order)
            for column in (*key_counts.keys[1:], *key_counts.counts)
        )
        payloads.append(
            _serialize_columns(
                [np.append(sort_key[:1], np.diff(sort_key)), *other_columns]
            )
        )
    return pa.record_batch(
        {"shard": shards[starts].astype(np.int32), "parcel": payloads}
    )


def repartition_by_shard(packed_df: DataFrame, shard_bits: int) -> DataFrame:
    """Create one partition per shard. Sharding on the full key's hash avoids skew from hot words."""
    return packed_df.repartitionById(1 << shard_bits, "shard")


def map_shards(
    sharded_df: DataFrame,
    num_key_columns: int,
    func: Callable[[KeyCounts], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to the aggregated counts of each non-empty shard."""

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> KeyCounts | None:
        blocks = [
            _deserialize_columns(payload.as_py())
            for batch in batches
            for payload in batch["parcel"]
        ]
        columns = [np.concatenate(chunks) for chunks in zip(*blocks)]
        blocks.clear()
        return (
            sum_by_key(columns[:num_key_columns], columns[num_key_columns:])
            if columns
            else None
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if key_counts := merge_counts(batches):
            yield func(key_counts)

    return sharded_df.mapInArrow(process_partition, schema)


def _serialize_columns(columns: list[np.ndarray]) -> bytes:
    """Serialize columns as a header of byte widths, then separately entropy-coded byte planes."""
    columns = [column.astype(np.min_scalar_type(column.max())) for column in columns]
    compressor = zstandard.ZstdCompressor(level=1).compressobj(
        sum(c.nbytes for c in columns)
    )
    chunks = [bytes([len(columns), *(column.itemsize for column in columns)])]
    for column in columns:
        for plane in column.view(np.uint8).reshape(len(column), -1).T:
            chunks += compressor.compress(plane.tobytes()), compressor.flush(
                zstandard.COMPRESSOBJ_FLUSH_BLOCK
            )
    return b"".join([*chunks, compressor.flush()])


def _deserialize_columns(payload: bytes) -> list[np.ndarray]:
    widths = list(payload[1 : 1 + payload[0]])
    planes = np.frombuffer(zstandard.decompress(payload[1 + len(widths) :]), np.uint8)
    groups = np.split(planes.reshape(sum(widths), -1), np.cumsum(widths)[:-1])
    deltas, *other_columns = (
        np.stack(group, axis=1).view(f"u{len(group)}").ravel() for group in groups
    )
    return [np.cumsum(deltas, dtype=np.uint64), *other_columns]
