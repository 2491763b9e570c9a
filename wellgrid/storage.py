"""Hadoop file system helpers, and storage for intermediate results that survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence

from py4j.java_gateway import is_instance_of
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def join_path(folder: str, *names: str) -> str:
    return "/".join([str(folder).rstrip("/"), *names])


def _open(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI. The catalog resolves relative paths against its warehouse."""
    fs, hadoop_path = _open(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _open(spark, path)
    return fs.exists(hadoop_path)


def require(spark: SparkSession, **inputs: str) -> None:
    """Check that all input paths exist, raising a single error that lists any missing ones."""
    missing = [
        f"{name} ({path})" for name, path in inputs.items() if not exists(spark, path)
    ]
    if missing:
        raise FileNotFoundError(f"Input not found: {', '.join(missing)}")


def list_folder(spark: SparkSession, folder: str) -> dict[str, bool]:
    """Map each entry's name to whether it is a folder. A missing folder is treated as empty."""
    fs, hadoop_path = _open(spark, folder)
    if not fs.exists(hadoop_path):
        return {}
    return {
        entry.getPath().getName(): entry.isDirectory()
        for entry in fs.listStatus(hadoop_path)
    }


def get_max_sequence_number(spark: SparkSession, folder: str) -> int:
    """Return the highest numeric entry name in a folder, or 0 if there is none."""
    return max(
        (int(name) for name in list_folder(spark, folder) if name.isdigit()), default=0
    )


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small marker file atomically by renaming a temporary file."""
    fs, hadoop_path = _open(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"Could not create {path}")


def read_marker(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _open(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def change_part_file_suffix(
    spark: SparkSession, folder: str, old_suffix: str, new_suffix: str
) -> None:
    """Rename newly written part files so that their suffix matches their actual format."""
    fs, hadoop_path = _open(spark, folder)
    for name in list_folder(spark, folder):
        if name.startswith("part-") and name.endswith(old_suffix):
            new_path = hadoop_path.suffix(
                f"/{name.removesuffix(old_suffix)}{new_suffix}"
            )
            if not fs.rename(hadoop_path.suffix(f"/{name}"), new_path):
                raise OSError(f"Could not rename {join_path(folder, name)}")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="wellgrid-")
    if not checkpoint_dir:
        sc.setCheckpointDir(folder)
    return folder


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path in the shared folder."""
    return join_path(get_shared_folder(spark), f"{label}-{uuid.uuid4().hex}")


def _delete_on_exit(spark: SparkSession, path: str) -> None:
    """Register an intermediate result of this run for deletion when the application exits."""
    fs, hadoop_path = _open(spark, path)
    fs.deleteOnExit(hadoop_path)


def copy_to_scratch(spark: SparkSession, path: str) -> str:
    """Copy a file or folder whose name Spark cannot read to a scratch path, and return that path."""
    fs, source_path = _open(spark, path)
    scratch_path = new_scratch_path(spark, "copy")
    hadoop = spark._jvm.org.apache.hadoop.fs
    # ChecksumFileSystem cannot build the checksum path for a file name that contains a colon.
    if is_instance_of(spark.sparkContext._gateway, fs, hadoop.ChecksumFileSystem):
        fs = fs.getRawFileSystem()
    hadoop.FileUtil.copy(
        fs,
        source_path,
        *_open(spark, scratch_path),
        False,
        spark._jsc.hadoopConfiguration(),
    )
    _delete_on_exit(spark, scratch_path)
    return scratch_path


def checkpoint(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage. Best when it is read back in full."""
    get_shared_folder(rows.sparkSession)
    # toDF gives the columns new expression IDs, so the result can be joined to its own source.
    return rows.toDF(*rows.columns).checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict]:
    """Run :func:`checkpoint` and collect the given SQL aggregates as metrics in the same pass."""
    observation = Observation()
    metrics = (
        F.expr(f"{aggregate} AS {name}") for name, aggregate in aggregates.items()
    )
    return checkpoint(rows.observe(observation, *metrics)), observation.get


def materialize(
    rows: DataFrame, label: str, partition_by: Sequence[str] = (), **options: object
) -> DataFrame:
    """Materialize a DataFrame as Parquet. Best for large rows that benefit from column pruning."""
    path = new_scratch_path(rows.sparkSession, label)
    rows.write.partitionBy(*partition_by).options(**options).parquet(path)
    _delete_on_exit(rows.sparkSession, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_bucketed(
    rows: DataFrame, label: str, key: str, num_buckets: int, **options: object
) -> DataFrame:
    """Like :func:`materialize`, but bucketed by ``key`` so that joins on it do not shuffle the rows.

    Each task writes one file per bucket that it has rows for, so each partition should hold few keys.
    """
    spark = rows.sparkSession
    table_name = f"{label}_{uuid.uuid4().hex}"
    path = qualify_path(spark, new_scratch_path(spark, label))
    rows.write.options(path=path, **options).bucketBy(num_buckets, key).saveAsTable(
        table_name, "parquet"
    )
    _delete_on_exit(spark, path)
    bucketed_df = spark.table(table_name)
    # The plan retains the bucketing metadata, and dropping an external table keeps its files.
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df
