"""Helpers for Spark tuning settings, partitioning and running independent actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BROADCAST_BYTES_KEY = "spark.wellgrid.broadcastBytes"
ROWS_PER_TASK_KEY = "spark.wellgrid.rowsPerTask"

# Exceptions raised in Python when a Spark read, write or job fails.
SPARK_ERRORS = (PySparkException, Py4JJavaError)

_MAX_CONCURRENT_ACTIONS = 8
_REPARTITION_BYTES = 2**20


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a table is broadcast."""
    configured_bytes = spark.conf.get(BROADCAST_BYTES_KEY, None)
    if configured_bytes is not None:
        return int(configured_bytes)
    return min(256 * 2**20, spark._jvm.java.lang.Runtime.getRuntime().maxMemory() // 16)


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows per key, or edges per graph, assigned to a single task."""
    return int(spark.conf.get(ROWS_PER_TASK_KEY, "250000"))


def get_parallelism(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def get_task_count(spark: SparkSession) -> int:
    return max(
        get_parallelism(spark), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )


@contextmanager
def default_setting(spark: SparkSession, key: str, value: object) -> Iterator[None]:
    """Temporarily set a config value, unless the session already sets it."""
    if spark.conf.get(key, None) is not None:
        yield
        return
    spark.conf.set(key, str(value))
    try:
        yield
    finally:
        spark.conf.unset(key)


def repartition_for_fanout(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition to increase parallelism before a step that multiplies the row count.

    Adaptive query execution sizes tasks by input bytes, which leaves too few tasks for a step
    whose work is far larger than its input. This uses at least one partition per core, and up to
    the session's shuffle partition count if the input is large.
    """
    min_partitions = get_parallelism(df.sparkSession)
    max_partitions = get_task_count(df.sparkSession)
    if min_partitions < max_partitions:
        estimated_bytes = int(
            str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        )
        max_partitions = min(max_partitions, estimated_bytes // _REPARTITION_BYTES)
    return df.repartition(max(min_partitions, max_partitions), *keys)


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan whose splits would leave at least half the cores idle.

    Use before expensive per-row work. A table with enough splits is returned unchanged.
    """
    parallelism = get_parallelism(df.sparkSession)
    return (
        df
        if 2 * df.rdd.getNumPartitions() > parallelism
        else df.repartition(parallelism)
    )


def prevent_pushdown(value: Column) -> Column:
    """Wrap a column in a generator so it is evaluated only at this point in the plan.

    Predicate pushdown inlines a column's expression into the filter, which repeats expensive
    parsing. Spark does not push down filters on a generator's output.
    """
    return F.explode(F.array(value))


def projection_barrier(df: DataFrame) -> DataFrame:
    """Force all columns to be evaluated at this point in the plan, without changing the data.

    Besides blocking pushdown, this starts a new method in the generated code. The JVM does not
    JIT-compile methods over 8,000 bytes, a limit a long expression chain would otherwise exceed.
    """
    return df.selectExpr("inline(array(struct(*)))")


def get_error_message(error: Exception) -> str:
    """Return the message of a ``SPARK_ERRORS`` exception without its stack trace."""
    return str(getattr(error, "java_exception", error)).strip().partition("\n")[0]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
