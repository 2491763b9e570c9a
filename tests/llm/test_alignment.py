import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from wellgrid.llm.alignment import (
    longest_common_subsequence,
    edit_distance,
    smith_waterman,
)

sequence_strategy = st.lists(st.integers(0, 3), max_size=14)
thorough_settings = settings(max_examples=400, deadline=None, database=None)


def to_arrays(*lists):
    return (np.array(values, np.int64) for values in lists)


@thorough_settings
@given(sequence_strategy, sequence_strategy, st.integers(0, 16))
def test_banded_edit_distance_is_exact_within_band(a, b, max_dist):
    assert edit_distance(*to_arrays(a, b), max_dist) == min(
        brute_force.levenshtein(a, b), max_dist + 1
    )


@thorough_settings
@given(sequence_strategy, sequence_strategy)
def test_smith_waterman_returns_best_score_and_span(query, text):
    score, start, end = smith_waterman(*to_arrays(query, text))
    assert score == brute_force.local_alignment_score(query, text)
    assert score == brute_force.local_alignment_score(query, text[start:end])


@thorough_settings
@given(sequence_strategy, sequence_strategy)
def test_lcs_returns_common_subsequence_of_max_length(a, b):
    indices = longest_common_subsequence(a, b)
    remaining = iter(b)
    assert indices == sorted(set(indices)) and all(a[i] in remaining for i in indices)
    assert len(indices) == brute_force.lcs_length(a, b)
