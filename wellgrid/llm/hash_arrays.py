"""Lookup tables from 64-bit hashes to rows of counts, stored as sorted, memory-mapped arrays.

A table is sharded by the leading bits of the hash. Within a shard, the next bits select a small
sorted bucket, so only the remaining suffix is stored. Rows of counts are dictionary-encoded.
Each entry takes five or six bytes, and counts are exact.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from wellgrid import storage
from wellgrid.llm.words import hash_columns, sizes_to_offsets

SHARD_FILE_SCHEMA = "table string, shard int, content binary"
_TARGET_BUCKET_SIZE = 32


def leading_bits(keys: np.ndarray, num_bits: int) -> np.ndarray:
    return (
        (keys >> np.uint64(64 - num_bits)).astype(np.int64)
        if num_bits
        else np.zeros(len(keys), np.int64)
    )


def sort_with_indices(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unsigned values and their original indices.

    Several times faster than ``argsort``: each value's leading bits are packed with its index and
    sorted directly, which leaves few if any values out of order for a second pass.
    """
    index_mask = np.uint64((1 << len(values).bit_length()) - 1)
    packed = values.astype(np.uint64)
    packed <<= np.uint64(64 - max(int(values.max()).bit_length(), 1))
    packed &= ~index_mask
    packed |= np.arange(len(values), dtype=np.uint64)
    packed.sort()
    packed &= index_mask
    order = packed.view(np.int64)
    values = values.take(order)
    if (values[1:] >= values[:-1]).all():
        return values, order
    tiebreak_order = np.argsort(values, kind="stable")
    return values[tiebreak_order], order[tiebreak_order]


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct unsigned values and the inverse indices, like ``np.unique``."""
    values, order = sort_with_indices(values)
    is_first = np.append(True, values[1:] != values[:-1])
    inverse = np.empty_like(order)
    inverse[order] = np.cumsum(is_first) - 1
    return values[is_first], inverse


def build_shard_file(
    table: str,
    keys: np.ndarray,
    counts: Sequence[np.ndarray],
    shard_bits: int,
    kept_bits: int = 32,
) -> pa.RecordBatch:
    """Serialise a shard's sorted, distinct ``keys`` and counts as one ``SHARD_FILE_SCHEMA`` row.

    With ``kept_bits=32``, fewer than 1 in 10**8 lookups return another key's row; with 64, none do.
    """
    bucket_bits = (len(keys) // _TARGET_BUCKET_SIZE).bit_length()
    buckets, suffixes = _bucket_and_suffix(keys, shard_bits, bucket_bits, kept_bits)
    row_hashes, codes = distinct(hash_columns(counts))
    distinct_row_indices = np.empty(len(row_hashes), np.int64)
    distinct_row_indices[codes] = np.arange(len(codes))
    bucket_offsets = sizes_to_offsets(np.bincount(buckets, minlength=1 << bucket_bits))
    arrays = [
        suffixes,
        *map(
            _downcast,
            [
                bucket_offsets,
                codes,
                *(column[distinct_row_indices] for column in counts),
            ],
        ),
    ]

    batch = pa.record_batch(
        {str(i): pa.array([array]) for i, array in enumerate(arrays)}
    )
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as writer:
        writer.write_batch(batch)
    shard = leading_bits(keys[:1], shard_bits).astype(np.int32)
    return pa.record_batch(
        {"table": [table], "shard": shard, "content": [sink.getvalue().to_pybytes()]}
    )


def _bucket_and_suffix(
    keys: np.ndarray, shard_bits: int, bucket_bits: int, kept_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    shard_local_keys = keys << np.uint64(shard_bits)
    suffixes = shard_local_keys << np.uint64(bucket_bits) >> np.uint64(64 - kept_bits)
    return leading_bits(shard_local_keys, bucket_bits), suffixes.astype(
        f"uint{kept_bits}"
    )


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max()))


def write(shard_files: DataFrame, folder: str) -> None:
    """Write the content of each ``SHARD_FILE_SCHEMA`` row as a raw file in a new folder."""
    raw_files = shard_files.selectExpr("table", "shard", "string(content)")
    raw_files.write.partitionBy("table", "shard").text(folder, compression="none")


def share(spark: SparkSession, folder: str) -> str:
    """Make a table folder available to workers and return its path for :class:`MemoryMappedTable`.

    A mounted folder is memory-mapped in place. For other storage, Spark copies it to each executor.
    """
    uri = storage.qualify_path(spark, folder)
    if urlparse(uri).scheme == "file":
        return uri.removeprefix("file:")
    spark.sparkContext.addFile(uri, recursive=True)
    return uri.rpartition("/")[2]


class MemoryMappedTable:
    """A worker's read-only view of a table. Memory pages are shared by all processes on a host."""

    def __init__(self, shared_path: str, table: str, shard_bits: int, width: int):
        root = Path(
            shared_path if shared_path.startswith("/") else SparkFiles.get(shared_path)
        )
        if not root.is_dir():
            raise FileNotFoundError(f"This worker cannot see {root}")
        self._folder = root / f"table={table}"
        self._shard_bits = shard_bits
        self._width = width
        self._mapped: dict[int, list[np.ndarray]] = {}

    def _arrays(self, shard: int) -> list[np.ndarray]:
        if shard not in self._mapped:
            self._mapped[shard] = []
            for path in (self._folder / f"shard={shard}").glob("part-*"):
                with pa.memory_map(str(path)) as source:
                    batch = pa.ipc.open_stream(source.read_buffer()).read_next_batch()
                self._mapped[shard] = [
                    column.values.to_numpy() for column in batch.columns
                ]
        return self._mapped[shard]

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        """Return counts for sorted ``keys``, one array per count column. Missing keys get zeros."""
        counts = np.zeros((self._width, len(keys)), np.int64)
        shards = leading_bits(keys, self._shard_bits)
        for start, stop in pairwise(
            [*np.flatnonzero(np.diff(shards, prepend=-1)), len(keys)]
        ):
            if arrays := self._arrays(int(shards[start])):
                counts[:, start:stop] = self._search(keys[start:stop], *arrays)
        return counts

    def _search(
        self, keys, suffixes, bucket_offsets, codes, *counts
    ) -> list[np.ndarray]:
        bucket_bits = (len(bucket_offsets) - 2).bit_length()
        buckets, query_suffixes = _bucket_and_suffix(
            keys, self._shard_bits, bucket_bits, 8 * suffixes.itemsize
        )
        positions = bucket_offsets[buckets].astype(np.int64)
        ends = bucket_offsets[buckets + 1].astype(np.int64)
        for power in reversed(range(int((ends - positions).max()).bit_length())):
            probes = positions + (1 << power)
            positions += (
                (probes < ends) & (suffixes.take(probes, mode="clip") <= query_suffixes)
            ) * (1 << power)
        is_present = (positions < ends) & (
            suffixes.take(positions, mode="clip") == query_suffixes
        )
        row_indices = codes.take(positions, mode="clip").astype(np.int64)
        return [column.take(row_indices) * is_present for column in counts]

    def tally(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first count and the number of keys for each distinct row in a shard."""
        if not (arrays := self._arrays(shard)):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        _, _, codes, first_column, *_ = arrays
        return first_column.astype(np.int64), np.bincount(codes)
