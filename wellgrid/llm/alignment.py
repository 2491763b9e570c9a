"""Executor-side alignment algorithms for two integer sequences. All use at most linear memory."""

from __future__ import annotations

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1


def edit_distance(a: np.ndarray, b: np.ndarray, max_edits: int) -> int:
    """Return the Levenshtein distance of two non-negative sequences, capped at ``max_edits + 1``.

    Uses Ukkonen's banded alignment: each additional edit widens the band of diagonals by one and
    extends each diagonal while the sequences match. Run time scales with the distance rather than
    the size of the full DP matrix.
    """
    n, m = len(a), len(b)
    if _multiset_distance(a, b) > max_edits:
        return max_edits + 1
    a, b = np.append(a, -1), np.append(b, -2)
    left, right = a.tolist(), b.tolist()
    # furthest[k] is the last row i reached on the diagonal containing (i, i + diagonals[k]).
    offset = max_edits + 1
    diagonals = np.arange(-offset, offset + 1)
    last_row = np.minimum(n, m - diagonals)
    furthest = np.full(len(diagonals), -1)
    for edits in range(max_edits + 1):
        remaining_edits = max_edits - edits
        low = offset + max(-edits, -n, m - n - remaining_edits)
        high = offset + min(edits, m, m - n + remaining_edits) + 1
        rows = np.maximum(furthest[low:high], furthest[low + 1 : high + 1]) + 1
        rows = np.minimum(
            np.maximum(rows, furthest[low - 1 : high - 1]), last_row[low:high]
        )
        furthest[low:high] = rows
        for k in (
            low + np.flatnonzero(a[rows] == b[rows + diagonals[low:high]])
        ).tolist():
            row, diagonal = int(furthest[k]), k - offset
            while left[row] == right[row + diagonal]:
                row += 1
            furthest[k] = row
        if furthest[offset + m - n] == n:
            return edits
    return max_edits + 1


def _multiset_distance(a: np.ndarray, b: np.ndarray) -> int:
    """Return a lower bound on the edit distance by ignoring element order."""
    (unique_a, counts_a), (unique_b, counts_b) = (
        np.unique(seq, return_counts=True) for seq in (a, b)
    )
    _, idx_a, idx_b = np.intersect1d(
        unique_a, unique_b, assume_unique=True, return_indices=True
    )
    return max(len(a), len(b)) - int(np.minimum(counts_a[idx_a], counts_b[idx_b]).sum())


def smith_waterman(query: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """Return the score of an optimal local alignment and its start and end offsets in ``text``."""
    score, query_end, text_end = _find_best_alignment_end(query, text)
    _, _, length = _find_best_alignment_end(
        query[:query_end][::-1], text[:text_end][::-1]
    )
    return score, text_end - length, text_end


def _find_best_alignment_end(
    query: np.ndarray, text: np.ndarray
) -> tuple[int, int, int]:
    row = np.zeros(len(text) + 1, np.int64)
    gap_penalties = GAP * np.arange(len(text) + 1)
    best = 0, 0, 0
    for i, word in enumerate(query, 1):
        diagonal_scores = row[:-1] + np.where(text == word, MATCH, MISMATCH)
        row[1:] = np.maximum(np.maximum(diagonal_scores, row[1:] + GAP), 0)
        # The gap penalty is linear, so horizontal gaps reduce to a running maximum.
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        if row[j := int(row.argmax())] > best[0]:
            best = int(row[j]), i, j
    return best


def longest_common_subsequence(a: list[int], b: list[int]) -> list[int]:
    """Return the indices in ``a`` of a longest common subsequence, using Hirschberg's algorithm."""
    common_values = set(a).intersection(b)
    indices = [i for i, value in enumerate(a) if value in common_values]
    a, b = [a[i] for i in indices], [value for value in b if value in common_values]
    remaining = iter(b)
    if all(value in remaining for value in a):
        return indices
    mid = len(a) // 2
    lengths = (
        _lcs_prefix_lengths(a[:mid], b)
        + _lcs_prefix_lengths(a[mid:][::-1], b[::-1])[::-1]
    )
    split = int(lengths.argmax())
    right_indices = (mid + i for i in longest_common_subsequence(a[mid:], b[split:]))
    return [
        indices[i]
        for i in (*longest_common_subsequence(a[:mid], b[:split]), *right_indices)
    ]


def _lcs_prefix_lengths(a: list[int], b: list[int]) -> np.ndarray:
    """Return the length of the longest common subsequence of ``a`` and each prefix of ``b``."""
    b_array = np.array(b)
    row = np.zeros(len(b) + 1, np.int32)
    for value in a:
        row[1:] = np.maximum.accumulate(
            np.maximum(row[1:], row[:-1] + (b_array == value))
        )
    return row
