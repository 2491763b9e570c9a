"""High-cardinality aggregation with a bounded number of rows per task."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellgrid.runtime import get_parallelism, get_rows_per_task

# Rows sampled per task's worth of input, to estimate the partition count and detect hot keys.
_SAMPLES_PER_TASK = 250


def aggregate_in_buckets(
    df: DataFrame,
    partition_keys: Sequence[str],
    agg_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``agg_fn`` to ``df`` with about ``spark.wellgrid.rowsPerTask`` rows per task.

    Spark partially aggregates each entire input split, then shuffles into a fixed number of
    partitions, so memory use in both stages grows with the input. This repartitions by
    ``partition_keys`` first. Only hot keys, which exceed the per-task row target, are
    pre-aggregated map-side.

    ``agg_fn`` must group by at least ``partition_keys`` and accept its own output as part of its
    input. Sampling only affects partitioning; every row is aggregated.
    """
    spark = df.sparkSession
    key_hash = F.xxhash64(*partition_keys)
    samples_per_task = min(_SAMPLES_PER_TASK, get_rows_per_task(spark))
    sampled = df.select(*partition_keys).sample(
        fraction=samples_per_task / get_rows_per_task(spark), seed=0
    )
    key_counts = sampled.groupBy(key_hash.alias("key")).count()
    sample_size, hot_keys = key_counts.selectExpr(
        "nvl(sum(count), 0)",
        f"collect_list(key) FILTER (WHERE count > {samples_per_task})",
    ).first()
    if sample_size <= samples_per_task:
        return agg_fn(df)
    if hot_keys:
        df = df.filter(~key_hash.isin(hot_keys)).unionByName(
            agg_fn(df.filter(key_hash.isin(hot_keys)))
        )
    return agg_fn(
        df.repartition(
            max(get_parallelism(spark), math.ceil(sample_size / samples_per_task)),
            *partition_keys,
        )
    )
