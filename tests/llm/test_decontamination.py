import pytest

from tests.compare import assert_same_rows, read_table_rows
from tests.llm import brute_force
from tests.llm.texts import (
    DOCS_SCHEMA,
    LONG_TEXT_WORD_COUNT,
    perturb_text,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from wellgrid.llm import queries
from wellgrid.llm.decontamination import drop_contaminated, find_leaks

BENCHMARK_SCHEMA = "item_id long, text string"
# Synthetic benchmark items.
FIRST = generate_text(1, 40)
SECOND = generate_text(2, 24)


def embed_passage(passage, seed):
    return f"{generate_text(seed, 150)} {passage} {generate_text(-seed - 1000, 150)}"


@pytest.mark.usefixtures("at_both_scales")
def test_scores_match_brute_force_alignment(spark):
    words = FIRST.split()
    passages = [
        FIRST,
        ", ".join(words).upper(),
        perturb_text(FIRST, 0.2),
        perturb_text(FIRST, 0.6),
        " ".join(words[:12] + ["three", "new", "words"] + words[12:30] + words[34:]),
        " ".join(words[:20]),
        " ".join(words[:12]),
        " ".join(reversed(words)),
        f"{perturb_text(SECOND, 0.1)} {generate_text(3, 400)} {FIRST}",
        "",
    ]
    rows = [(i, embed_passage(passage, 100 + i)) for i, passage in enumerate(passages)]
    results = find_leaks(
        spark.createDataFrame(rows, DOCS_SCHEMA),
        spark.createDataFrame([(1, FIRST), (2, SECOND)], BENCHMARK_SCHEMA),
    )
    expected = []
    for i, text in rows:
        for item_id, item in ((1, words), (2, SECOND.split())):
            score = brute_force.local_alignment_score(
                item, brute_force.tokenize_words(text)
            ) / (2 * len(item))
            expected += [(i, item_id, score)] * (score >= 0.5)
    results = {row.doc_id: row for row in results.collect()}
    assert_same_rows(
        [(i, leak.item_id, leak.score) for i in results for leak in results[i].leaks],
        expected,
    )
    assert [i for i in sorted(results) if results[i].contaminated] == [0, 1, 2, 4, 5, 8]
    assert results[0][1:] == (True, 1.0, [(1.0, 1, 150, 190)]) and results[9][1:] == (
        False,
        0.0,
        [],
    )


def test_detects_item_present_in_most_documents(spark):
    rows = [(i, f"{SECOND} {generate_text(i, 3)}") for i in range(100, 300)] + [
        (0, generate_text(0, 50))
    ]
    clean_df = drop_contaminated(
        spark.createDataFrame(rows, DOCS_SCHEMA),
        spark.createDataFrame([(2, SECOND)], BENCHMARK_SCHEMA),
    )
    assert_same_rows(clean_df, rows[-1:])


def test_handles_edge_case_documents_and_benchmark_items(spark):
    contaminated_rows = [
        (1, f"{generate_text(5, LONG_TEXT_WORD_COUNT)} {FIRST}"),
        (None, SECOND),
        (907, FIRST),
        (907, FIRST),
    ]
    items = [(1, FIRST), (1, FIRST), (None, SECOND), (3, None), (4, ""), (5, "w1 w2")]
    docs = with_conflicting_columns(
        spark.createDataFrame(make_edge_case_rows() + contaminated_rows, DOCS_SCHEMA),
        "digest",
        "row",
        "leaks",
        "item_id",
    )
    benchmark = with_conflicting_columns(
        spark.createDataFrame(items, BENCHMARK_SCHEMA), "doc_id", "item"
    )
    leaks_df = find_leaks(docs, benchmark).selectExpr("doc_id", "leaks.item_id")
    assert_same_rows(
        leaks_df,
        [(i, []) for i, _ in make_edge_case_rows()]
        + [(1, [1]), (None, [None]), (907, [1]), (907, [1])],
    )
    assert_same_rows(
        drop_contaminated(docs, benchmark),
        [(*row, *["extra"] * 4) for row in make_edge_case_rows()],
    )


def test_handles_empty_corpus_or_benchmark(spark):
    docs = spark.createDataFrame([(1, FIRST)], DOCS_SCHEMA)
    benchmark = spark.createDataFrame([(1, FIRST)], BENCHMARK_SCHEMA)
    assert find_leaks(docs.limit(0), benchmark).collect() == []
    assert_same_rows(find_leaks(docs, benchmark.limit(0)), [(1, False, 0.0, [])])


def test_leaks_query_flags_documents_with_high_ngram_overlap(spark, data_dir):
    def extract_ngrams(text, n):
        words = brute_force.tokenize_words(text)
        return set(zip(*(words[i:] for i in range(n))))

    item_ngrams = [
        extract_ngrams(row["text"], 5) for row in read_table_rows(data_dir, "benchmark")
    ]
    flags = {
        row.doc_id: row.contaminated
        for row in queries.benchmark_leaks(spark, data_dir).collect()
    }
    for row in read_table_rows(data_dir, "documents"):
        doc_ngrams = extract_ngrams(row["text"], 5)
        max_overlap = max(len(item & doc_ngrams) / len(item) for item in item_ngrams)
        assert flags[row["doc_id"]] == (max_overlap > 0.6) or 0.1 < max_overlap <= 0.6
    assert any(flags.values())
