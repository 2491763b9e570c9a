import pytest

import corpus_pipeline
from tests.compare import assert_same_rows
from tests.llm.texts import (
    perturb_text,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from wellgrid.llm import byte_bpe
from wellgrid.llm.corpus import SCHEMAS, load
from wellgrid.storage import materialize

# Synthetic benchmark item and corpus; ids from 100 are documents the pipeline should drop.
BENCHMARK_ITEM = generate_text(1000, 30)
CLEAN_DOCS = [(i, generate_text(i, 40 + 5 * i)) for i in range(40)]
LOW_QUALITY_DOCS = [
    (i, generate_text(i, 80).upper().replace(" ", "!!! ")) for i in range(100, 120)
]
DUPLICATE_DOCS = [
    (200, CLEAN_DOCS[3][1]),
    (201, perturb_text(CLEAN_DOCS[20][1], 0.03)),
    CLEAN_DOCS[5],
]
CONTAMINATED_DOCS = [
    (300, f"{generate_text(300, 60)} {BENCHMARK_ITEM}"),
    (301, f"{perturb_text(BENCHMARK_ITEM, 0.1)} {generate_text(301, 60)}"),
]


def write_input_dir(spark, path, docs):
    tables = {
        "documents": [
            (i, text, None, "hot", text and len(text) or 0) for i, text in docs
        ],
        "labels": [(i, 1, 0) for i, _ in CLEAN_DOCS[::2] + make_edge_case_rows()]
        + [(i, 0, 0) for i, _ in LOW_QUALITY_DOCS[::2]],
        "benchmark": [(1, BENCHMARK_ITEM)],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(
            str(path / f"{name}.parquet")
        )
    return str(path)


def test_pipeline_tokenises_only_clean_documents(spark, tmp_path):
    tokens_df = corpus_pipeline.run(
        spark,
        write_input_dir(
            spark,
            tmp_path,
            CLEAN_DOCS + LOW_QUALITY_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS,
        ),
    )
    decoded_text = byte_bpe.decoded(
        spark, "token_ids", byte_bpe.Vocabulary.read(spark)
    ).cast("string")
    assert_same_rows(
        tokens_df.filter("n_tokens = size(token_ids)").select("doc_id", decoded_text),
        CLEAN_DOCS,
    )


@pytest.mark.parametrize(
    "rows, counts",
    [(make_edge_case_rows(), [11, 9, 9, 9]), ([], [0, 0, 0, 0])],
    ids=["odd", "none"],
)
def test_stage_schemas_and_row_counts_on_edge_cases(spark, tmp_path, rows, counts):
    input_dir = write_input_dir(spark, tmp_path, rows)
    docs = with_conflicting_columns(
        load(spark, input_dir, "documents"),
        "score",
        "digest",
        "row",
        "token_ids",
        "a.b",
    )
    schemas = [docs.dtypes] * 3 + [
        [("doc_id", "bigint"), ("token_ids", "array<int>"), ("n_tokens", "bigint")]
    ]
    for (name, stage), count, schema in zip(
        corpus_pipeline.PIPELINE_STAGES, counts, schemas, strict=True
    ):
        docs = materialize(stage(spark, docs, input_dir), name)
        assert (docs.count(), docs.dtypes) == (count, schema)
