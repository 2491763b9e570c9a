"""Executor-side helpers that convert batches of text to flat arrays of tokens and n-gram hashes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = np.uint64(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB]
)
_ROW_OVERHEAD_BYTES = 64


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens: text ``i`` is ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def vocabulary_hashes(self) -> np.ndarray:
        token_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, token_bytes), np.uint64, len(token_bytes)
        )

    def hashes(self) -> np.ndarray:
        return self.vocabulary_hashes()[self.codes]


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = 2**21
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``target_bytes`` of ``text`` each."""
    for batch in batches:
        sizes = (
            pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
            + _ROW_OVERHEAD_BYTES
        )
        split_points = np.flatnonzero(
            np.diff(np.cumsum(sizes) // target_bytes, prepend=-1)
        )
        for start, stop in pairwise([*split_points, len(batch)]):
            yield batch.slice(start, stop - start)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment along the first axis. Empty segments sum to 0."""
    totals = np.zeros((len(offsets) - 1, *values.shape[1:]))
    is_nonempty = np.diff(offsets) > 0
    totals[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=np.float64
    )
    return totals


def take_segments(
    offsets: np.ndarray, segment_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the element indices and new offsets of the selected segments, in the given order."""
    sizes = offsets[segment_ids + 1] - offsets[segment_ids]
    new_offsets = sizes_to_offsets(sizes)
    return (
        np.arange(new_offsets[-1])
        + np.repeat(offsets[segment_ids] - new_offsets[:-1], sizes),
        new_offsets,
    )


def words_from_lists(token_lists: pa.Array) -> TokenizedTexts:
    """Dictionary-encode lists of tokens, dropping empty strings."""
    encoded = token_lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    is_nonempty = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
    return TokenizedTexts(
        encoded.dictionary,
        codes[is_nonempty],
        sizes_to_offsets(is_nonempty)[token_lists.offsets.to_numpy()],
    )


def split_on_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Tokenize on ASCII whitespace without normalization."""
    return words_from_lists(pc.ascii_split_whitespace(texts))


def tokenize_normalized(texts: pa.Array) -> TokenizedTexts:
    """Split into lowercase alphanumeric tokens. Each Chinese or Japanese character is one token."""
    raw_tokens = split_on_whitespace(texts)
    normalized_vocabulary = pc.replace_substring_regex(
        pc.utf8_lower(raw_tokens.vocabulary),
        r"([\p{Han}\p{Hiragana}\p{Katakana}])|[^\pL\pN\pM]+",
        r" \1 ",
    )
    subtokens = split_on_whitespace(normalized_vocabulary)
    indices, offsets = take_segments(subtokens.offsets, raw_tokens.codes)
    return TokenizedTexts(
        subtokens.vocabulary, subtokens.codes[indices], offsets[raw_tokens.offsets]
    )


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit values."""
    values = values + _GOLDEN
    values ^= values >> 30
    values *= _MIX_1
    values ^= values >> 27
    values *= _MIX_2
    values ^= values >> 31
    return values


def hash_columns(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Compute a row-wise hash of equal-length integer columns. Column order affects the result."""
    combined = np.uint64(0)
    for column in columns:
        combined = mix_hash64(combined ^ column.astype(np.uint64, copy=False))
    return combined


def ngram_starts(offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return n-gram start indices and their per-text offsets. N-grams never span texts."""
    counts = np.maximum(np.diff(offsets) - n + 1, 0)
    ngram_offsets = sizes_to_offsets(counts)
    return (
        np.arange(ngram_offsets[-1])
        + np.repeat(offsets[:-1] - ngram_offsets[:-1], counts),
        ngram_offsets,
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
