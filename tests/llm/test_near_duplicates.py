import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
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
from wellgrid.llm.near_duplicates import drop_duplicates, find_duplicate_clusters
from wellgrid.llm.order_minhash import SimilarityConfig, compute_order_sketches
from wellgrid.llm.words import tokenize_normalized


def sketch_match_rate(text_a, text_b):
    words = tokenize_normalized(pa.array([text_a, text_b]))
    sketches_a, sketches_b = compute_order_sketches(
        words.hashes(), words.offsets, SimilarityConfig(sketches=2000)
    )
    return np.mean(sketches_a == sketches_b)


def test_order_sketches_are_sensitive_to_order_and_repetition():
    text_a = generate_text(1, 400)
    text_b = generate_text(2, 400)
    assert sketch_match_rate(f"{text_a} {text_b}", f"{text_a.upper()}, {text_b}!") == 1
    assert sketch_match_rate(
        f"{text_a} {text_b}", f"{text_b} {text_a}"
    ) == pytest.approx(0.5, abs=0.05)
    assert sketch_match_rate(text_a, f"{text_a} {text_a}") == pytest.approx(
        0.25, abs=0.04
    )
    assert sketch_match_rate(text_a, text_b) == 0


def make_duplicate_groups():
    """Return texts keyed by document ID for the clustering tests.

    Includes duplicates, a chain of transitive matches, two clusters just below the similarity
    threshold, and texts that share only one passage.
    """
    base_text = generate_text(1, 80)
    chain_words = generate_text(2, 200).split()
    shared_passage = generate_text(3, 50)
    other_passage = generate_text(4, 40)
    variant_text = " ".join(base_text.split()[:56]) + " " + generate_text(5, 24)
    texts = [perturb_text(base_text, 0.025, seed) for seed in range(12)]
    texts += [perturb_text(variant_text, 0.025, seed) for seed in range(12, 20)]
    texts += [" ".join(chain_words[start : start + 80]) for start in range(0, 56, 7)]
    texts += [
        f"{shared_passage} {generate_text(seed, 6 + seed % 25)}"
        for seed in range(100, 125)
    ]
    texts += [
        f"{other_passage} {shared_passage}",
        f"{shared_passage} {other_passage}",
        generate_text(6, 80),
        "short one",
        "Short, one.",
    ]
    texts += [
        generate_text(7, 50),
        generate_text(7, 40),
        generate_text(8, 50),
        generate_text(8, 39),
    ]
    random.Random(0).shuffle(texts)
    return dict(enumerate(texts))


@pytest.mark.parametrize("tile_rows", [3, 1024])
def test_clusters_match_brute_force_pairwise_alignment(spark, tile_rows):
    cluster_ids = brute_force.find_near_duplicate_clusters(make_duplicate_groups())
    cluster_sizes = Counter(cluster_ids.values())
    clusters_df = find_duplicate_clusters(
        spark.createDataFrame(make_duplicate_groups().items(), DOCS_SCHEMA),
        tile_rows=tile_rows,
    )
    assert_same_rows(
        clusters_df,
        [
            (i, cluster_id, cluster_sizes[cluster_id], i != cluster_id)
            for i, cluster_id in cluster_ids.items()
        ],
    )
    assert {12, 8, 2, 1} <= set(cluster_sizes.values())


def test_assigns_clusters_to_edge_case_rows(spark):
    rows = make_edge_case_rows() + [
        (950, perturb_text(generate_text(903, LONG_TEXT_WORD_COUNT), 0.01)),
        (951, generate_text(909, 40)),
        (952, "?!"),
    ]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(rows, DOCS_SCHEMA), "class_id", "digest", "node"
    )
    expected = [
        (900, 900, 2),
        (901, 900, 2),
        (903, 903, 2),
        (950, 903, 2),
        (None, 951, 2),
        (951, 951, 2),
    ]
    expected += [(906, 906, 2)] * 2 + [
        (i, i, 1) for i in (902, 904, 905, 907, 907, 952)
    ]
    assert_same_rows(find_duplicate_clusters(docs_df).drop("is_duplicate"), expected)


@pytest.mark.usefixtures("at_both_scales")
def test_drop_duplicates_keeps_one_row_per_cluster_on_skewed_data(spark):
    rows = [(i, perturb_text(generate_text(1, 100), 0.02, i)) for i in range(100, 250)]
    rows += [(i, generate_text(2, 50)) for i in range(300, 400)] + [
        (5, generate_text(3, 50))
    ] * 60
    rows += [
        (6, generate_text(4, 50)),
        (6, generate_text(5, 50)),
        (None, None),
        (None, None),
    ]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(rows, DOCS_SCHEMA), "digest", "row", "first"
    )
    deduplicated_df = drop_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df,
        [
            (*row, *["extra"] * 3)
            for row in (rows[0], rows[150], rows[250], *rows[-4:-1])
        ],
    )


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert (
        find_duplicate_clusters(spark.createDataFrame([], DOCS_SCHEMA)).collect() == []
    )
    with pytest.raises(ValueError, match="threshold"):
        SimilarityConfig(threshold=0)


def test_query_clusters_similar_documents_and_excludes_dissimilar_ones(spark, data_dir):
    rows_by_id = {
        row.doc_id: row
        for row in queries.near_duplicate_classes(spark, data_dir).collect()
    }
    shingles = {}
    doc_ids_by_shingle = defaultdict(list)
    for row in read_table_rows(data_dir, "documents"):
        words = brute_force.tokenize_words(row["text"])
        shingles[row["doc_id"]] = set(zip(*(words[i:] for i in range(5)))) or {
            tuple(words)
        }
        for shingle in shingles[row["doc_id"]]:
            doc_ids_by_shingle[shingle].append(row["doc_id"])
    assert rows_by_id.keys() == shingles.keys()
    for i, doc_shingles in shingles.items():
        overlap_counts = Counter(
            j for shingle in doc_shingles for j in doc_ids_by_shingle[shingle] if j != i
        )
        jaccard = {
            j: n / (len(doc_shingles) + len(shingles[j]) - n)
            for j, n in overlap_counts.items()
        }
        assert all(
            rows_by_id[j].class_id == rows_by_id[i].class_id
            for j in jaccard
            if jaccard[j] >= 0.8
        )
        assert rows_by_id[i].class_size == 1 or max(jaccard.values()) > 0.15
