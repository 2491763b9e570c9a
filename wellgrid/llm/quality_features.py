"""Sparse feature vectors of documents: hashed words, structure statistics and metadata."""

from __future__ import annotations

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wellgrid.llm.words import (
    TokenizedTexts,
    words_from_lists,
    ngram_starts,
    hash_columns,
    sizes_to_offsets,
    owners,
    split_on_whitespace,
    segment_sums,
    take_segments,
)

WORD_BUCKETS = 2**15
METADATA_BUCKETS = 2**10
STRUCTURE_SLOTS = 2**10
FEATURE_COUNT = WORD_BUCKETS + METADATA_BUCKETS + STRUCTURE_SLOTS

# Byte classes whose relative frequencies are features. All other ASCII bytes form one extra class.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t\r",
    b"\n",
    b".",
    b",;:",
    b"!?",
)
# Each statistic is encoded by linear interpolation between knots, on a coarse and a fine grid.
_KNOT_SPANS = (4, 16)


class SparseFeatures(NamedTuple):
    """CSR matrix: row ``i`` spans ``offsets[i]:offsets[i + 1]`` of ``indices`` and ``values``."""

    indices: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def take(self, rows: np.ndarray) -> SparseFeatures:
        positions, offsets = take_segments(self.offsets, rows)
        return SparseFeatures(self.indices[positions], self.values[positions], offsets)


def featurise(texts: pa.Array, metadata: pa.ListArray) -> SparseFeatures:
    """Build a sparse feature vector from each full text and its list of 64-bit metadata hashes."""
    words = split_on_whitespace(pc.utf8_lower(texts))
    hashes = words.hashes()
    all_rows = np.arange(len(texts))

    rows, buckets, counts = _count_by_bucket(
        owners(words.offsets), hashes, WORD_BUCKETS
    )
    parts = [(rows, buckets, np.sqrt(counts / np.diff(words.offsets)[rows]))]
    metadata_hashes = metadata.flatten().to_numpy().view(np.uint64)
    rows, buckets, counts = _count_by_bucket(
        owners(metadata.offsets.to_numpy()), metadata_hashes, METADATA_BUCKETS
    )
    parts.append((rows, WORD_BUCKETS + buckets, counts))

    feature_offset = WORD_BUCKETS + METADATA_BUCKETS
    for statistic in _compute_structure_features(texts, words, hashes):
        for n_spans in _KNOT_SPANS:
            fraction, knot = np.modf(np.clip(statistic, 0, 1 - 1e-9) * n_spans)
            index = feature_offset + knot.astype(np.int64)
            parts += (all_rows, index, 1 - fraction), (all_rows, index + 1, fraction)
            feature_offset += n_spans + 1

    rows, indices, values = map(np.concatenate, zip(*parts))
    order = np.argsort(rows, kind="stable")
    return SparseFeatures(
        indices[order].astype(np.int32),
        values[order].astype(np.float32),
        sizes_to_offsets(np.bincount(rows)),
    )


def _count_by_bucket(
    rows: np.ndarray, hashes: np.ndarray, n_buckets: int
) -> tuple[np.ndarray, ...]:
    """Count each distinct (row, bucket) pair and return ``(rows, buckets, counts)``."""
    pairs, counts = np.unique(
        rows * n_buckets + (hashes % n_buckets).astype(np.int64), return_counts=True
    )
    return *np.divmod(pairs, n_buckets), counts


def _compute_structure_features(
    texts: pa.Array, words: TokenizedTexts, hashes: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield size, character, word, line and repetition statistics, scaled to roughly [0, 1]."""

    def sqrt_ratio(count: np.ndarray, total: np.ndarray) -> np.ndarray:
        return np.sqrt(count / np.maximum(total, 1))

    def measure_repetition(
        items: np.ndarray, offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        rows, _, counts = _count_by_bucket(owners(offsets), items, 2**40)
        max_repeats = np.zeros(len(texts), np.int64)
        np.maximum.at(max_repeats, rows, counts - 1)
        yield sqrt_ratio(np.bincount(rows, counts - 1, len(texts)), np.diff(offsets))
        yield sqrt_ratio(max_repeats, np.diff(offsets))

    lines = words_from_lists(pc.split_pattern(texts, "\n"))
    n_bytes = pc.binary_length(texts).to_numpy()
    n_words = np.diff(words.offsets)
    n_lines = np.diff(lines.offsets)
    yield np.log2(1 + n_words) / 16
    yield np.log2(1 + n_lines) / 12
    yield np.log2(1 + n_words / np.maximum(n_lines, 1)) / 10
    yield np.log2(1 + n_bytes / np.maximum(n_words, 1)) / 6

    byte_to_class = np.full(256, len(_BYTE_CLASSES), np.uint8)
    for class_id, members in enumerate(_BYTE_CLASSES):
        byte_to_class[list(members)] = class_id
    class_ids = byte_to_class[
        np.frombuffer(b"".join(texts.cast(pa.large_binary()).to_pylist()), np.uint8)
    ]
    for class_id in range(len(_BYTE_CLASSES) + 1):
        yield sqrt_ratio(
            segment_sums(class_ids == class_id, sizes_to_offsets(n_bytes)), n_bytes
        )

    lengths = pc.utf8_length(words.vocabulary).to_numpy()
    is_alpha = pc.utf8_is_alpha(pc.ascii_rtrim(words.vocabulary, ".,")).to_numpy(
        zero_copy_only=False
    )
    for mask in (lengths <= 3, lengths >= 16, ~is_alpha):
        yield sqrt_ratio(segment_sums(mask[words.codes], words.offsets), n_words)
    has_end_punctuation = pc.match_substring_regex(
        lines.vocabulary, r"""[.!?"'”。]\s*$"""
    ).to_numpy(zero_copy_only=False)
    for mask in (
        ~has_end_punctuation,
        pc.binary_length(lines.vocabulary).to_numpy() < 30,
    ):
        yield sqrt_ratio(segment_sums(mask[lines.codes], lines.offsets), n_lines)

    yield from measure_repetition(lines.codes.astype(np.uint64), lines.offsets)
    for n in (1, 2, 5):
        starts, ngram_offsets = ngram_starts(words.offsets, n)
        yield from measure_repetition(
            hash_columns(hashes[starts + i] for i in range(n)), ngram_offsets
        )
