"""Word-level Order MinHash sketches (Marçais, DeBlasio, Pandey and Kingsford, 2019).

Each k-mer of a text is labelled with its occurrence number, so that repeats count. A sketch holds
the few k-mers with the smallest hashes, in text order. Two texts share a sketch only if they have
those k-mers in the same order, so the collision probability reflects their edit similarity and not
just their set overlap.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wellgrid.llm.corpus import text_digest, text_or_empty
from wellgrid.llm.words import (
    hash_columns,
    to_list_array,
    mix_hash64,
    sizes_to_offsets,
    owners,
    split_batches,
    tokenize_normalized,
)
from wellgrid.runtime import ensure_parallelism

_HASH_MASK = np.uint64(0xFFFFFFFF00000000)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and sketch parameters for near-duplicate detection.

    Two texts are near-duplicates if ``1 - edits / words >= threshold``, where ``edits`` is their
    word-level edit distance and ``words`` is the word count of the longer text. Texts whose k-mers
    have Jaccard similarity J, in the same order, share at least one sketch with probability
    ``1 - (1 - J ** kmers_per_sketch) ** sketches``. With the defaults, this exceeds 0.999 for
    J >= 0.37 (10% of words changed at random) and is 0.86 with 20% of words changed.
    """

    kmer_words: int = 5
    threshold: float = 0.8
    kmers_per_sketch: int = 2
    sketches: int = 48

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")
        if min(self.kmer_words, self.kmers_per_sketch, self.sketches) < 1:
            raise ValueError("The sizes of k-mers and sketches must be at least 1")

    @property
    def edits_per_word(self) -> float:
        """Maximum edits per word, plus an epsilon so a pair exactly at the threshold matches."""
        return 1 - self.threshold + 1e-12


def sketch_texts(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return ``digest``, ``n_words`` and ``sketches`` for each row's full text.

    A text shorter than a k-mer is treated as one k-mer, and a text without words has no sketches.
    """

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = tokenize_normalized(batch["text"])
            n_words = np.diff(words.offsets)
            sketches = compute_order_sketches(
                words.hashes(), np.unique(words.offsets), config
            )
            sketch_lists = to_list_array(
                sketches.ravel(), sizes_to_offsets((n_words > 0) * config.sketches)
            )
            yield pa.record_batch(
                {
                    "digest": batch["digest"],
                    "n_words": n_words,
                    "sketches": sketch_lists,
                }
            )

    texts = ensure_parallelism(docs.select(text_or_empty())).select(
        text_digest(), "text"
    )
    return texts.mapInArrow(
        sketch_batches, "digest binary, n_words long, sketches array<long>"
    )


def compute_order_sketches(
    hashes: np.ndarray, offsets: np.ndarray, config: SimilarityConfig
) -> np.ndarray:
    """Return one row of 64-bit sketch hashes for each non-empty segment of word hashes."""
    kmers, kmer_offsets = _hash_labelled_kmers(hashes, offsets, config.kmer_words)
    positions = np.arange(len(kmers), dtype=np.uint64)
    sketches = np.empty((len(kmer_offsets) - 1, config.sketches), np.uint64)
    for column, multiplier in enumerate(
        mix_hash64(np.arange(config.sketches, dtype=np.uint64)) | 1
    ):
        # Pack the position into the low 32 bits, so a plain minimum also gives the argmin.
        packed = kmers * multiplier
        packed &= _HASH_MASK
        packed |= positions
        min_positions = []
        for _ in range(config.kmers_per_sketch):
            min_positions.append(
                np.minimum.reduceat(packed, kmer_offsets[:-1]) & ~_HASH_MASK
            )
            packed[min_positions[-1]] |= _HASH_MASK
        sketches[:, column] = (
            hash_columns(kmers[np.sort(min_positions, axis=0)]) ^ multiplier
        )
    return sketches.view(np.int64)


def _hash_labelled_kmers(
    hashes: np.ndarray, offsets: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    kmer_offsets = sizes_to_offsets(np.maximum(np.diff(offsets) - k + 1, 1))
    text_ids = owners(kmer_offsets)
    positions = np.arange(kmer_offsets[-1])
    starts = positions + (offsets - kmer_offsets)[text_ids]
    last_indices = offsets[text_ids + 1] - 1
    kmers = hash_columns(hashes[np.minimum(starts + i, last_indices)] for i in range(k))

    group_keys = hash_columns([kmers, text_ids])
    order = np.argsort(group_keys, kind="stable")
    group_keys = group_keys[order]
    group_starts = np.maximum.accumulate(
        np.where(group_keys != np.roll(group_keys, 1), positions, 0)
    )
    occurrence = np.empty_like(positions)
    occurrence[order] = positions - group_starts
    return hash_columns([kmers, occurrence]), kmer_offsets
