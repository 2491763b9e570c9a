"""Order-dependent operations that avoid moving a large table or group into a single partition."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellgrid.runtime import get_rows_per_task
from wellgrid.storage import checkpoint

SortOrder = Sequence[Column | str]

# Expressions that merge a slice's running aggregate with the aggregate of all preceding slices.
_CARRY_EXPRESSIONS = {
    "sum": "_running + coalesce(_carried, 0)",
    "min": "least(_running, _carried)",
}


def range_partition(df: DataFrame, order: SortOrder) -> DataFrame:
    """Range-partition ``df`` by ``order``.

    The input partition ID is a tiebreaker, so long runs of equal sort keys are also split.
    """
    tagged = df.withColumn("_source", F.spark_partition_id())
    return tagged.repartitionByRange(*order, "_source").drop("_source")


def sort_globally(df: DataFrame, order: SortOrder) -> DataFrame:
    return range_partition(df, order).sortWithinPartitions(*order)


def with_slice_number(df: DataFrame, order: SortOrder) -> DataFrame:
    """Range-partition by ``order`` and add the partition ID as ``slice_no``."""
    return range_partition(df, order).withColumn("slice_no", F.spark_partition_id())


def with_running_aggregate(
    df: DataFrame, by: Sequence[str], order: SortOrder, agg_name: str, value: str
) -> DataFrame:
    """Add the cumulative (``running``) and group-wide (``overall``) ``sum`` or ``min`` of ``value``.

    Uses a plain window if every group fits in one task. Otherwise each slice (range partition) of
    a group is scanned independently, and only the per-slice subtotals are combined. Group keys must
    not be null, and ``df`` should be cheap to read twice.
    """
    start = Window.unboundedPreceding
    end = Window.unboundedFollowing
    value_agg = F.expr(f"{agg_name}({value})")
    subtotal_agg = F.expr(f"{agg_name}(_subtotal)")
    max_group_size = (
        df.groupBy(*by).count().selectExpr("coalesce(max(count), 0)").first()[0]
    )
    if max_group_size <= get_rows_per_task(df.sparkSession):
        group_window = Window.partitionBy(*by).orderBy(*order)
        return df.select(
            "*",
            value_agg.over(group_window.rowsBetween(start, Window.currentRow)).alias(
                "running"
            ),
            value_agg.over(group_window.rowsBetween(start, end)).alias("overall"),
        )

    slice_keys = [*by, "slice_no"]
    sliced = checkpoint(with_slice_number(df, [*by, *order]))
    slice_window = Window.partitionBy(*by).orderBy("slice_no")
    prefix_aggs = (
        sliced.groupBy(*slice_keys)
        .agg(value_agg.alias("_subtotal"))
        .select(
            *slice_keys,
            subtotal_agg.over(slice_window.rowsBetween(start, -1)).alias("_carried"),
            subtotal_agg.over(slice_window.rowsBetween(start, end)).alias("overall"),
        )
    )
    running_window = (
        Window.partitionBy(*slice_keys)
        .orderBy(*order)
        .rowsBetween(start, Window.currentRow)
    )
    return (
        sliced.join(prefix_aggs, slice_keys)
        .withColumn("_running", value_agg.over(running_window))
        .select(
            *df.columns,
            F.expr(_CARRY_EXPRESSIONS[agg_name]).alias("running"),
            "overall",
        )
    )


def top_n_rows(
    df: DataFrame, order: SortOrder, n: int, rank_col: str = "place"
) -> DataFrame:
    """Return the first ``n`` rows in order, ranked from 1. Each task emits only its local top n."""
    row_number = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(n).select(row_number.alias(rank_col), "*")


def paginate(
    df: DataFrame,
    page: int,
    page_size: int = 50,
    contains: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return one page (1-based) of ``df``, sorted by all columns with nulls last.

    ``contains`` maps a column to a required substring, ignoring ASCII case. ``row_no`` is the row
    number among all matching rows.
    """
    if page < 1 or page_size < 1:
        raise ValueError("page and page_size count from 1")
    for column, substring in (contains or {}).items():
        df = df.filter(
            F.col(column).cast("string").rlike(f"(?i){re.escape(substring)}")
        )
    order = [F.asc_nulls_last(column) for column in df.columns]
    return (
        top_n_rows(df, order, page * page_size, "row_no")
        .filter(f"row_no > {(page - 1) * page_size}")
        .withColumn("row_no", F.col("row_no").cast("long"))
    )
