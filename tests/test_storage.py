from types import SimpleNamespace

import pytest

from tests.compare import to_tuples
from wellgrid import storage
from wellgrid.sources.catalog import Catalog
from wellgrid.sources.snapshots import Snapshot


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file
        for file in storage.materialize(spark.range(3), "rows").inputFiles()
    )
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_cluster_without_checkpoint_dir_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_snapshot_commit_is_atomic(spark, output):
    first = Snapshot.latest(output)
    first.replace("a", spark.range(1))
    first.append("b", spark.range(1))
    first.commit(["monday"])

    second = Snapshot.latest(output)
    second.replace("a", spark.range(5, 6))
    second.append("b", spark.range(5, 6))
    assert Snapshot.latest(output) == first

    second.commit(["tuesday"])
    latest = Snapshot.latest(output)
    assert latest.applied == ["tuesday"]
    assert [latest.includes(day) for day in ("monday", "tuesday", "friday")] == [
        True,
        True,
        False,
    ]
    assert to_tuples(latest.read("a")) == [(5,)] and sorted(
        to_tuples(latest.read("b"))
    ) == [(0,), (5,)]
    assert to_tuples(first.read("a")) == [(0,)]


def test_replacing_or_dropping_external_table_preserves_files(spark, output, tmp_path):
    path = str(tmp_path / "own rows.parquet")
    catalog = Catalog(output, "registered")
    spark.range(3).write.parquet(path)
    for drop_or_replace in (
        catalog.drop,
        lambda table: catalog.replace(table, spark.range(1)),
    ):
        catalog.register("rows", path, spark.range(0).schema)
        assert catalog.read("rows").count() == 3
        drop_or_replace("rows")
        assert spark.read.parquet(path).count() == 3
