import random
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_same_rows, read_table_rows
from tests.llm.texts import (
    DOCS_SCHEMA,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from wellgrid.llm import quality, queries
from wellgrid.llm.corpus import SCHEMAS
from wellgrid.llm.quality import FactorisationMachine, TrainingConfig
from wellgrid.llm.quality_features import FEATURE_COUNT, featurise

LABELS_SCHEMA = "doc_id long, quality int"
FAST_TRAINING_CONFIG = TrainingConfig(steps=60, batch_rows=32)


def make_spam_text(seed):
    """Generate synthetic low-quality text."""
    return generate_text(seed, 60).upper().replace(" ", "!!! ")


@pytest.fixture(scope="module")
def labelled(spark):
    docs_df = spark.createDataFrame(
        [(i, generate_text(i, 60) if i % 2 else make_spam_text(i)) for i in range(60)],
        DOCS_SCHEMA,
    )
    return docs_df, spark.createDataFrame(
        [(i, i % 2) for i in range(60)], LABELS_SCHEMA
    )


def test_linear_time_logits_match_brute_force_pairwise_sum():
    rng = np.random.default_rng(0)
    model = FactorisationMachine(
        0.5, rng.normal(size=FEATURE_COUNT), rng.normal(size=(FEATURE_COUNT, 3))
    )
    features = featurise(
        pa.array(["a b b\nc.", "", generate_text(1, 30)]), pa.array([[1], [], [-2, 3]])
    )
    for logit, start, stop in zip(
        model.logits(features)[0], features.offsets, features.offsets[1:]
    ):
        entries = list(
            zip(features.indices[start:stop], features.values[start:stop].tolist())
        )
        interaction_sum = sum(
            model.factors[i] @ model.factors[j] * x * y
            for (i, x), (j, y) in combinations(entries, 2)
        )
        assert logit == pytest.approx(
            0.5 + sum(model.weights[i] * x for i, x in entries) + interaction_sum,
            abs=1e-3,
        )
        assert len({i for i, _ in entries}) == len(entries)


def test_learns_xor_interaction_between_words_and_metadata(spark):
    rng = random.Random(0)
    cases = [(i, rng.randrange(2), rng.randrange(2)) for i in range(400)]
    rows = [
        (i, f"{['alpha', 'gamma'][a]} n{i}", ["x", None][b], a ^ b) for i, a, b in cases
    ]
    docs_df = spark.createDataFrame(rows, f"{DOCS_SCHEMA}, site string, quality int")
    model = quality.fit(docs_df, docs_df.filter("doc_id < 300"), metadata=["site"])
    assert (
        quality.classify(docs_df.filter("doc_id >= 300"), model, 0.5)
        .filter("predicted != quality")
        .count()
        == 0
    )


def test_scoring_and_filtering_agree_on_edge_case_rows(spark, labelled):
    model = quality.fit(*labelled, training=FAST_TRAINING_CONFIG)
    rows = make_edge_case_rows() + [
        (1, make_spam_text(100)),
        (2, generate_text(100, 60)),
    ]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(rows, DOCS_SCHEMA), "score", "metadata"
    )
    scored_rows = quality.classify(docs_df, model).collect()
    scores = {row.doc_id: row.score for row in scored_rows}
    assert len(scored_rows) == len(rows) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert scores[900] == scores[901] and scores[1] < 0.1 and scores[2] > 0.9
    assert_same_rows(
        quality.drop_low_quality(docs_df, model),
        [(*row[:2], "extra", "extra") for row in scored_rows if row.predicted],
    )
    assert quality.classify(docs_df.limit(0), model).collect() == []


@pytest.mark.usefixtures("at_both_scales")
def test_fit_ignores_duplicate_and_invalid_rows(spark, labelled):
    docs_df, labels_df = labelled
    invalid_labels_df = spark.createDataFrame(
        [(None, 1), (3, None), (900, None), (5000, 1)], LABELS_SCHEMA
    )
    dirty_docs_df = (
        docs_df.union(docs_df)
        .union(spark.createDataFrame(make_edge_case_rows(), DOCS_SCHEMA))
        .repartition(5)
    )
    model = quality.fit(
        dirty_docs_df,
        labels_df.union(labels_df).union(invalid_labels_df),
        training=FAST_TRAINING_CONFIG,
    )
    assert np.array_equal(
        model.factors,
        quality.fit(docs_df, labels_df, training=FAST_TRAINING_CONFIG).factors,
    )


def test_fit_respects_max_rows_and_handles_empty_sample(spark, labelled):
    docs_df, labels_df = labelled
    skewed_docs_df = docs_df.union(
        spark.createDataFrame([(1, f"text {i}") for i in range(50)], DOCS_SCHEMA)
    )
    positive_labels_df = labels_df.filter("quality = 1")
    for train_df, max_rows in ((skewed_docs_df, 40), (docs_df, 9)):
        model = quality.fit(
            train_df,
            positive_labels_df,
            training=TrainingConfig(max_rows=max_rows, steps=0),
        )
        assert model.bias == pytest.approx(np.log(max_rows + 1))
    untrained_model = quality.fit(docs_df, labels_df.limit(0))
    assert {
        row.score for row in quality.classify(docs_df, untrained_model).collect()
    } == {0.5}


def test_query_is_accurate_on_holdout_without_label_leakage(spark, data_dir, tmp_path):
    true_labels = {
        row["doc_id"]: row["quality"]
        for row in read_table_rows(data_dir, "labels")
        if row["quality"] is not None
    }
    held_out_ids = {i for i in true_labels if zlib.crc32(str(i).encode()) % 5 == 0}
    flipped_labels = [
        (i, 1 - label if i in held_out_ids else label, 0)
        for i, label in true_labels.items()
    ]
    spark.createDataFrame(flipped_labels, SCHEMAS["labels"]).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")

    scored_rows = queries.quality_scores(spark, data_dir).collect()
    assert_same_rows(queries.quality_scores(spark, str(tmp_path)), scored_rows)
    assert len(scored_rows) == len(read_table_rows(data_dir, "documents"))
    assert all(row.predicted == (row.score >= 0.3) for row in scored_rows)
    is_correct = [
        row.held_out and row.predicted == true_labels[row.doc_id]
        for row in scored_rows
        if row.doc_id in held_out_ids
    ]
    assert np.mean(is_correct) >= 0.95
