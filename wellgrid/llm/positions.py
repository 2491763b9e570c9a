"""Row numbers and neighbouring rows in sort order, without moving a whole group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wellgrid.operators.lookup import LookupTable
from wellgrid.operators.ordering import sort_globally
from wellgrid.storage import materialize

_CHUNK_ROWS = 64


def with_position(
    df: DataFrame, order_by: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add ``position``, the zero-based row number within each ``by`` group, sorted by ``order_by``.

    The table is sorted across partitions, and only one count per partition and group is aggregated.
    Tied rows get consecutive positions. ``df`` is read twice.
    """
    numbered = sort_globally(df, [*by, *order_by]).select(
        F.struct("*").alias("row"),
        F.struct(F.spark_partition_id().alias("slice_no"), *by).alias("run"),
        F.monotonically_increasing_id().alias("serial"),
    )
    numbered = materialize(numbered, "sorted", compression="zstd")
    preceding_window = (
        Window.partitionBy(F.col("run").withField("slice_no", F.lit(0)))
        .orderBy("run.slice_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    run_stats = numbered.groupBy("run").agg(
        F.count("*").alias("size"), F.min("serial").alias("first")
    )
    offset = F.coalesce(F.sum("size").over(preceding_window), F.lit(0)) - F.col("first")
    with_offsets = LookupTable(run_stats.select("run", offset.alias("shift"))).join(
        numbered, ["run"]
    )
    return with_offsets.selectExpr("row.*", "serial + shift AS position")


def with_neighbours(
    df: DataFrame, order_by: Sequence[str], value_col: str, radius: int
) -> DataFrame:
    """Add ``neighbours``, the ``value_col`` values of up to ``radius`` rows on either side.

    Rows are sorted by ``order_by`` and split into small chunks. Rows near a chunk boundary are
    replicated into the adjacent chunk.
    """
    chunk_size = max(_CHUNK_ROWS, radius)
    chunk_ids = f"sequence(greatest(position - {radius}, 0) div {chunk_size}, (position + {radius}) div {chunk_size})"
    replicated = with_position(df, order_by).withColumn(
        "stretch", F.explode(F.expr(chunk_ids))
    )
    chunk_window = Window.partitionBy("stretch").orderBy("position")
    neighbours = [
        F.lead(value_col, offset).over(chunk_window)
        for offset in range(-radius, radius + 1)
        if offset
    ]
    return (
        replicated.withColumn("neighbours", F.array_compact(F.array(*neighbours)))
        .filter(f"stretch = position div {chunk_size}")
        .select(*df.columns, "neighbours")
    )
