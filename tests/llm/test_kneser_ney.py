import zlib

import numpy as np
import pytest

from tests.compare import assert_same_rows, read_table_rows
from tests.llm.brute_force import KneserNey
from tests.llm.texts import (
    DOCS_SCHEMA,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from wellgrid.llm import hash_arrays, kneser_ney, queries

SCORE_COLUMNS = ["doc_id", "n_tokens", "n_known", "base_score", "score"]
TRAINING_DOCS = [(i, generate_text(i, 150, vocabulary=300)) for i in range(40)]
TRAINING_DOCS += [(40, None), (41, "W1 w1 É é")] * 2


@pytest.mark.parametrize(
    "order, shard_bytes", [(1, 2**23), (2, 4000), (3, 2**23), (3, 2000), (5, 8000)]
)
def test_scores_match_reference_model(spark, tmp_path, order, shard_bytes):
    model = kneser_ney.train(
        spark.createDataFrame(TRAINING_DOCS, DOCS_SCHEMA),
        str(tmp_path),
        order,
        shard_bytes,
    )
    reference = KneserNey([text for _, text in TRAINING_DOCS], order)
    rows = TRAINING_DOCS[-8:] + [
        (50, generate_text(50, 200, vocabulary=600)),
        (51, "never seen"),
        (52, ""),
    ]
    scored_df = kneser_ney.score(
        spark.createDataFrame(rows, DOCS_SCHEMA), model
    ).select(*SCORE_COLUMNS)
    assert_same_rows(scored_df, [(i, *reference.scores(text)) for i, text in rows])
    assert model.train_tokens == reference.words.total()
    assert np.allclose(
        model.discounts, [reference.discounts[n + 1][1:] for n in range(order)]
    )


def test_reference_probabilities_sum_to_one_with_estimated_discounts():
    model = KneserNey([text for _, text in TRAINING_DOCS], 3)
    assert model.discounts[3][1] != 0.5
    for context in [("w1", "w1"), ("unseen", "w2"), (model.START, model.START)]:
        total = sum(model.probability((*context, word)) for word in [*model.words, "?"])
        assert total == pytest.approx(1)


def test_model_trained_on_edge_case_rows_can_be_reloaded(spark, tmp_path):
    docs_df = with_conflicting_columns(
        spark.createDataFrame(make_edge_case_rows(), DOCS_SCHEMA),
        "score",
        "kept",
        "shard",
    )
    trained_model = kneser_ney.train(docs_df, str(tmp_path))
    loaded_model = kneser_ney.LanguageModel.open(spark, str(tmp_path))
    scored_rows = kneser_ney.score(
        docs_df, loaded_model, keep=["doc_id", "kept", "score"]
    ).collect()
    reference = KneserNey([text for _, text in make_edge_case_rows()], 3)
    assert loaded_model == trained_model
    assert_same_rows(
        [(r.doc_id, r.kept, r.n_tokens, r.n_known) for r in scored_rows],
        [
            (i, "extra", *[len(reference.tokens(t))] * 2)
            for i, t in make_edge_case_rows()
        ],
    )
    assert all(
        row.score < 0
        and row.perplexity == pytest.approx(10 ** (-row.score / row.n_tokens))
        for row in scored_rows
    )


def test_train_and_score_handle_empty_input(spark, tmp_path):
    empty_df = spark.createDataFrame([], DOCS_SCHEMA)
    model = kneser_ney.train(empty_df, str(tmp_path))
    scored_df = kneser_ney.score(
        spark.createDataFrame([(1, "a b")], DOCS_SCHEMA), model
    )
    assert_same_rows(scored_df.select(*SCORE_COLUMNS), [(1, 3, 0, 0.0, 0.0)])
    assert kneser_ney.score(empty_df, model).collect() == []


def test_model_on_non_local_filesystem_is_copied_to_executors(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.models.link./all", tmp_path.as_uri()
    )
    docs_df = spark.createDataFrame(TRAINING_DOCS, DOCS_SCHEMA)
    model = kneser_ney.train(docs_df, "viewfs://models/all/bigrams", order=2)
    reference = KneserNey([text for _, text in TRAINING_DOCS], 2)
    assert_same_rows(
        kneser_ney.score(docs_df, model).select(*SCORE_COLUMNS),
        [(i, *reference.scores(t)) for i, t in TRAINING_DOCS],
    )


@pytest.mark.parametrize("kept_bits", [32, 64])
def test_memory_mapped_table_returns_stored_counts_and_zero_for_missing_keys(
    spark, tmp_path, kept_bits
):
    keys = np.unique(
        np.random.default_rng(1).integers(2**63, size=20_000, dtype=np.uint64)
    )
    counts = [np.arange(10_000) % 7 + 1, np.arange(10_000) % 3 * 2**40]
    shard_file_rows = hash_arrays.build_shard_file(
        "t", keys[::2], counts, 1, kept_bits
    ).to_pylist()
    hash_arrays.write(
        spark.createDataFrame(shard_file_rows, hash_arrays.SHARD_FILE_SCHEMA),
        str(tmp_path / "tables"),
    )
    table = hash_arrays.MemoryMappedTable(
        hash_arrays.share(spark, str(tmp_path / "tables")), "t", 1, 2
    )
    assert np.array_equal(table.look_up(keys[::2]), counts)
    assert not table.look_up(keys[1::2]).any() and not table.look_up(keys + 2**63).any()


def test_query_scores_all_documents_and_excludes_holdout_from_training(spark, data_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(data_dir, "documents")
    }
    held_out_ids = {i for i in texts if zlib.crc32(str(i).encode()) % 7 == 2}
    reference = KneserNey(
        [text for i, text in texts.items() if i not in held_out_ids], 3
    )
    rows_by_id = {
        row.doc_id: row
        for row in queries.language_model_scores(spark, data_dir).collect()
    }
    assert (
        rows_by_id.keys() == texts.keys()
        and {i for i in rows_by_id if rows_by_id[i].held_out} == held_out_ids
    )
    assert {row.train_tokens for row in rows_by_id.values()} == {
        reference.words.total()
    }
    shortest_ids = sorted(held_out_ids, key=lambda i: len(texts[i] or ""))[:5]
    assert_same_rows(
        [[rows_by_id[i][c] for c in SCORE_COLUMNS] for i in shortest_ids],
        [(i, *reference.scores(texts[i])) for i in shortest_ids],
    )
    assert sum(rows_by_id[i].score for i in held_out_ids) > sum(
        rows_by_id[i].base_score for i in held_out_ids
    )
