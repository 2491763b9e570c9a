import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_same_rows
from wellgrid.llm import words
from wellgrid.llm.bloom import BloomFilter
from wellgrid.llm.positions import with_neighbours, with_position


def to_word_lists(tokenized):
    flat_words = tokenized.vocabulary.take(tokenized.codes).to_pylist()
    return [
        flat_words[start:stop]
        for start, stop in zip(tokenized.offsets, tokenized.offsets[1:])
    ]


def test_splits_on_ascii_whitespace_only():
    texts = pa.array(["skipped", " a\tB\x0b\x0cc\r\n", "", "  ", "d\u00a0e\x1cf"])[1:]
    assert to_word_lists(words.split_on_whitespace(texts)) == [
        ["a", "B", "c"],
        [],
        [],
        ["d\u00a0e\x1cf"],
    ]


def test_tokenize_normalized_ignores_case_and_punctuation():
    texts = pa.array(["It's ÉTÉ,2024 -- ok!", "***", "", "漢字x"])
    expected = [["it", "s", "été", "2024", "ok"], [], [], ["漢", "字", "x"]]
    assert to_word_lists(words.tokenize_normalized(texts)) == expected


def test_split_batches_preserves_rows_and_order():
    texts = ["a" * size for size in (0, 900, 5000, 10, 10, 700, 700, 0)]
    batches = [
        pa.record_batch({"text": pa.array(batch_texts, pa.string())})
        for batch_texts in (texts, [])
    ]
    chunks = [chunk["text"].to_pylist() for chunk in words.split_batches(batches, 1000)]
    assert sum(chunks, []) == texts and len(chunks) > 2


def test_segment_sums_returns_zero_for_empty_segments():
    assert words.segment_sums(
        np.array([1, 2, 3]), np.array([0, 0, 2, 2, 3, 3])
    ).tolist() == [0, 3, 0, 3, 0]


@pytest.mark.usefixtures("at_both_scales")
def test_positions_are_contiguous_in_skewed_and_null_groups(spark):
    rows = [
        (group, value // 3)
        for group, size in (("hot", 400), (None, 5), ("one", 1))
        for value in range(size)
    ]
    positions_df = with_position(
        spark.createDataFrame(rows, "g string, v int"), ["v"], by=["g"]
    )
    expected = [
        (g, v // 3, v)
        for g, size in (("hot", 400), (None, 5), ("one", 1))
        for v in range(size)
    ]
    assert_same_rows(positions_df, expected)


@pytest.mark.usefixtures("at_both_scales")
def test_neighbours_span_partition_boundaries(spark):
    neighbours_df = with_neighbours(spark.range(200), ["id"], "id", 2)
    expected = [
        (i, [j for j in (i - 2, i - 1, i + 1, i + 2) if 0 <= j < 200])
        for i in range(200)
    ]
    assert_same_rows(neighbours_df, expected)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes_df = spark.range(20_000).selectExpr("id", "xxhash64(id) AS hash")
    match_mask = BloomFilter(hashes_df.filter("id < 10000").select("hash")).may_contain(
        hashes_df.toArrow()["hash"].to_numpy()
    )
    assert match_mask[:10_000].all() and match_mask[10_000:].sum() < 3
