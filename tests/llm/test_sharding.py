import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import to_tuples, read_table_rows
from tests.llm.texts import DOCS_SCHEMA, make_edge_case_rows, with_conflicting_columns
from wellgrid.llm import queries, sharding
from wellgrid.llm.__main__ import main


def reference_jump_hash(key, shard_count):
    shard, next_shard = -1, 0
    while next_shard < shard_count:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(rows):
    shard_sizes = Counter(row.shard for row in rows)
    expected = [
        (shard, slot)
        for shard in sorted(shard_sizes)
        for slot in range(shard_sizes[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected


@pytest.mark.parametrize("shard_count", [1, 2, 8, 1000, 2**31 - 1])
def test_jump_hash_matches_reference_implementation(shard_count):
    keys = np.random.default_rng(0).integers(2**64, size=500, dtype=np.uint64)
    expected = [reference_jump_hash(int(key), shard_count) for key in keys]
    assert sharding.jump_hash(keys.view(np.int64), shard_count).tolist() == expected


def test_adding_shard_moves_rows_evenly_and_only_to_new_shard(spark):
    moved_rows = sharding.find_moved_rows(spark.range(18_000), 8, 9, key="id").collect()
    assert {row.new_shard for row in moved_rows} == {8}
    assert all(
        190 < size < 310 for size in Counter(row.shard for row in moved_rows).values()
    )


def test_int_and_long_keys_map_to_same_shard(spark):
    int_shard, long_shard = (
        sharding.shard_for_key(F.col("id").cast(dtype), 8) for dtype in ("int", "long")
    )
    assert spark.range(200).filter(int_shard != long_shard).isEmpty()


@pytest.mark.usefixtures("at_both_scales")
def test_assigns_slots_for_edge_case_rows_and_skewed_key(spark):
    rows = make_edge_case_rows() + [(7, "the same row")] * 100
    docs_df = with_conflicting_columns(
        spark.createDataFrame(rows, DOCS_SCHEMA),
        "shard",
        "slot",
        "key",
        "row",
        "position",
    )
    sharded_rows = sharding.assign_shards(docs_df, 3).collect()
    assert Counter((row.doc_id, row.text) for row in sharded_rows) == Counter(rows)
    assert {(row.key, row.row, row.position) for row in sharded_rows} == {
        ("extra",) * 3
    }
    assert len({row.shard for row in sharded_rows if row.doc_id == 7}) == 1
    assert_contiguous_slots(sharded_rows)


def test_handles_empty_input_and_rejects_zero_shards(spark):
    assert (
        sharding.assign_shards(spark.createDataFrame([], DOCS_SCHEMA), 8).collect()
        == []
    )
    with pytest.raises(ValueError, match="at least 1"):
        sharding.assign_shards(spark.createDataFrame([], DOCS_SCHEMA), 0)


def test_write_shards_sorts_rows_by_key(spark, tmp_path):
    docs_df = spark.range(300).toDF("doc_id")
    sharding.write_shards(docs_df, str(tmp_path / "shards"), 4)
    expected_df = (
        sharding.assign_shards(docs_df, 4)
        .filter("shard = 2")
        .orderBy("slot")
        .select("doc_id")
    )
    files = sorted((tmp_path / "shards" / "shard=2").glob("part-*"))
    assert [
        row for file in files for row in to_tuples(spark.read.parquet(str(file)))
    ] == to_tuples(expected_df)


def test_query_assigns_every_document_to_a_shard(spark, data_dir):
    sharded_rows = queries.document_shards(spark, data_dir).collect()
    texts = {
        row["doc_id"]: (row["text"] or "").encode()
        for row in read_table_rows(data_dir, "documents")
    }
    assert sorted(row[:4] for row in sharded_rows) == [
        (i, len(t) + 1, zlib.crc32(t), "key") for i, t in sorted(texts.items())
    ]
    assert {row.shard for row in sharded_rows} == set(range(8))
    assert all(row.grown_shard in (row.shard, 8) for row in sharded_rows)
    assert_contiguous_slots(sharded_rows)


def test_cli_writes_query_output(spark, tmp_path):
    spark.createDataFrame([(1, "é")], DOCS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    main(["document_shards", f"--data={tmp_path}", f"--output={tmp_path / 'out'}"])
    output_df = spark.read.parquet(str(tmp_path / "out" / "document_shards"))
    assert to_tuples(output_df.select("doc_id", "size", "slot")) == [(1, 3, 0)]
