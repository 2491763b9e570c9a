import math

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, get_physical_plan
from tests.llm import brute_force
from tests.llm.texts import (
    DOCS_SCHEMA,
    perturb_text,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from wellgrid.llm import fingerprints
from wellgrid.llm.fingerprints import (
    fingerprint_texts,
    fingerprint_similarity,
    compute_weighted_signatures,
    compute_term_weights,
)

NUM_SAMPLES = 3000


def assert_collision_rates(signatures, expected):
    signatures = dict(signatures.collect())
    for i, similarity in enumerate(expected):
        num_collisions = sum(
            signatures[0][pos : pos + 4] == signatures[i][pos : pos + 4]
            for pos in range(0, 4 * NUM_SAMPLES, 4)
        )
        assert num_collisions / NUM_SAMPLES == pytest.approx(
            similarity,
            abs=4 * math.sqrt(similarity * (1 - similarity) / NUM_SAMPLES) + 0.001,
        )


def test_collision_rate_matches_weighted_jaccard_similarity(spark):
    base = generate_text(1, 300, vocabulary=200)
    texts = [
        base,
        base.upper(),
        perturb_text(base, 0.1),
        perturb_text(base, 0.5),
        f"{base} {base} {base}",
        "other words",
    ]
    words = [brute_force.tokenize_words(text) for text in texts]
    signatures = fingerprint_texts(
        spark.createDataFrame(enumerate(texts), DOCS_SCHEMA), samples=NUM_SAMPLES
    )
    assert_collision_rates(
        signatures, [brute_force.weighted_jaccard(words[0], other) for other in words]
    )


def test_supports_arbitrary_positive_weights(spark):
    vectors = [
        (0.01, 2.5, 40.0),
        (0.02, 2.5, 10.0),
        (30.0, 0.3, 40.0),
        (0.001, 0.25, 4.0),
    ]
    rows = [
        (i, term, weight, sum(v))
        for i, v in enumerate(vectors)
        for term, weight in zip("abc", v)
    ]
    terms_df = spark.createDataFrame(
        rows, "id int, term string, weight double, total double"
    )
    expected = [
        sum(map(min, vectors[0], v)) / sum(map(max, vectors[0], v)) for v in vectors
    ]
    assert_collision_rates(
        compute_weighted_signatures(terms_df, ["id"], NUM_SAMPLES), expected
    )


def test_pruning_draws_does_not_change_fingerprints(spark, monkeypatch):
    docs = spark.createDataFrame(
        [(i, generate_text(i, 5 * i * i)) for i in range(30)], DOCS_SCHEMA
    )
    with_pruning = fingerprint_texts(docs).collect()
    monkeypatch.setattr(fingerprints, "_DRAW_LIMIT", 10**9)
    assert_same_rows(fingerprint_texts(docs), with_pruning)


def test_term_frequencies_are_computed_per_row(spark):
    terms_df = compute_term_weights(
        spark.createDataFrame([(1, "b a, B! c b a"), (2, "?")], DOCS_SCHEMA), ["doc_id"]
    )
    assert_same_rows(
        terms_df.drop("term"),
        [(1, 6.0, 3.0), (1, 6.0, 2.0), (1, 6.0, 1.0), (2, 1.0, 1.0)],
    )


@pytest.mark.usefixtures("at_both_scales")
def test_handles_edge_case_rows(spark):
    docs = with_conflicting_columns(
        spark.createDataFrame(make_edge_case_rows(), DOCS_SCHEMA),
        "term",
        "sample",
        "fingerprint",
    )
    rows = fingerprint_texts(docs, keys=["doc_id", "sample"]).collect()
    assert_same_rows(
        [(i, extra, len(f)) for i, extra, f in rows],
        [(i, "extra", 256) for i, _ in set(make_edge_case_rows())],
    )
    signatures = {row.doc_id: row.fingerprint for row in rows}
    assert (
        signatures[900] == signatures[901]
        and len({row.fingerprint for row in rows}) == len(rows) - 1
    )


def test_similarity_is_fraction_of_matching_samples(spark):
    rows = [
        ("00010002", "00010002"),
        ("00010002", "00010003"),
        ("00010002", "00020001"),
        ("0001", None),
        ("", ""),
    ]
    similarity_df = spark.createDataFrame(rows, "a string, b string").select(
        fingerprint_similarity(F.col("a"), F.col("b"))
    )
    assert [row[0] for row in similarity_df.collect()] == [1.0, 0.5, 0.0, None, None]


def test_handles_empty_input_and_reuses_partitioning_without_python_udfs(spark):
    assert fingerprint_texts(spark.createDataFrame([], DOCS_SCHEMA)).collect() == []
    plan = get_physical_plan(
        fingerprint_texts(
            spark.createDataFrame([(1, "a")], DOCS_SCHEMA).repartition("doc_id")
        )
    )
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan
