import hashlib
import sys
import unicodedata

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows, get_physical_plan, read_table_rows
from tests.llm.texts import DOCS_SCHEMA, make_edge_case_rows, with_conflicting_columns
from wellgrid.llm import byte_bpe, queries
from wellgrid.llm.byte_bpe import Vocabulary
from wellgrid.llm.pre_tokens import split_texts


@pytest.fixture(scope="module")
def vocabulary(spark):
    return Vocabulary.read(spark)


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    encoding = tiktoken.Encoding(
        "own",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return lambda text: encoding.encode_ordinary(text or "")


def encode_locally(text, vocabulary):
    (words,) = split_texts(pa.array([text]), vocabulary.pattern)
    return [
        token
        for word in words
        for token in byte_bpe.merge_word(word.encode(), vocabulary.ranks)
    ]


def test_encoding_matches_tiktoken_on_arbitrary_text(vocabulary, expected_ids):
    @settings(max_examples=500, deadline=None, database=None)
    @given(st.text("aab eé't\n1-=") | st.text(st.characters(exclude_categories=["Cs"])))
    def check(text):
        assert encode_locally(text, vocabulary) == expected_ids(text)

    check()


def test_unicode_whitespace_splitting_matches_tiktoken(vocabulary, expected_ids):
    for space in (chr(code) for code in range(sys.maxunicode) if chr(code).isspace()):
        text = f"a {space} b{space}{space}'s{space}\n\n{space}"
        assert encode_locally(text, vocabulary) == expected_ids(text)


def test_newly_assigned_unicode_letters_and_digits_match_tiktoken(
    vocabulary, expected_ids
):
    characters = map(chr, range(sys.maxunicode))
    unassigned = "".join(c for c in characters if unicodedata.category(c) == "Cn")
    for char in regex.findall(r"[\p{L}\p{N}]", unassigned):
        text = f"a{char}'s 1{char}'t"
        assert encode_locally(text, vocabulary) == expected_ids(
            text
        ), f"U+{ord(char):04X}"


@pytest.mark.usefixtures("at_both_scales")
def test_edge_case_rows_round_trip_exactly(spark, vocabulary, expected_ids):
    rows = (
        make_edge_case_rows()
        + [(1, "<|endoftext|> is ordinary text")]
        + [(2, "the the the")] * 50
    )
    rows += [(3, "a letter of Unicode 17: \U000323b0's")]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, DOCS_SCHEMA), "token_ids", "block", "kept"
    )
    encoded_df = byte_bpe.encode(
        docs, vocabulary, keep=["doc_id", "block", "token_ids"]
    )
    round_trip_df = encoded_df.select(
        "*", byte_bpe.decoded(spark, "token_ids", vocabulary)
    )
    assert_same_rows(
        round_trip_df,
        [(i, "extra", expected_ids(t), (t or "").encode()) for i, t in rows],
    )


def test_encode_handles_empty_input_and_null_text(spark, vocabulary):
    assert (
        byte_bpe.encode(spark.createDataFrame([], DOCS_SCHEMA), vocabulary).collect()
        == []
    )
    assert_same_rows(
        byte_bpe.encode(spark.createDataFrame([(1, None)], DOCS_SCHEMA), vocabulary),
        [(1, [])],
    )


def test_invalid_token_ids_decode_to_null(spark, vocabulary):
    rows = [
        (0, None),
        (1, []),
        (2, [64, None]),
        (3, [64, 10**6]),
        (4, [-1]),
        (5, [64, 65]),
    ]
    ids_df = spark.createDataFrame(rows, "id int, ids array<int>").coalesce(1)
    expected = [(0, None), (1, b""), (2, None), (3, None), (4, None), (5, b"ab")]
    assert_same_rows(
        ids_df.select("id", byte_bpe.decoded(spark, "ids", vocabulary)), expected
    )


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="every single byte"):
        Vocabulary({b"a": 0})


def test_encode_shuffles_only_words_and_token_ids(spark, vocabulary):
    plan = get_physical_plan(
        byte_bpe.encode(spark.createDataFrame([(1, "a b")], DOCS_SCHEMA), vocabulary)
    )
    assert plan.count("Exchange") == 2 and "Bucketed: true" in plan


def test_round_trip_query_matches_tiktoken(spark, data_dir, expected_ids):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = []
    for row in read_table_rows(data_dir, "documents"):
        ids = expected_ids(row["text"])
        expected.append(
            (
                row["doc_id"],
                len(ids),
                digest(" ".join(map(str, ids))),
                digest(row["text"] or ""),
            )
        )
    assert_same_rows(queries.token_round_trip(spark, data_dir), expected)
