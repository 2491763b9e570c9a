"""Streaming jobs for raster files and grid cells."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wellgrid.functions.classes import count_classes
from wellgrid.functions.numbers import to_number
from wellgrid.operators import profile
from wellgrid.operators.assignment import assign_counties
from wellgrid.operators.containment import ZoneIndex
from wellgrid.operators.grouping import aggregate_in_buckets
from wellgrid.operators.lookup import LookupTable
from wellgrid.runtime import run_concurrently
from wellgrid.scheme import LITHIUM_SCHEME
from wellgrid.sources import tables
from wellgrid.sources.geotiff import GeoTiffScan
from wellgrid.sources.outputs import OutputFolder
from wellgrid.sources.snapshots import Snapshot
from wellgrid.streaming.runner import (
    AVAILABLE_NOW,
    Trigger,
    create_checkpointed_writer,
    start_snapshot_stream,
)

CELLS = "cells"
FILE_LOG = "file_log"
ASSIGNED = "assigned"
SEEN, PROFILE, DAYS = "seen", "profile", "days"

_DAILY_COUNT_COLUMNS = ("cells", "unmatched", "late_cells")
_MICROS = "unix_micros(mapped_at)"
_PER_DAY = 86_400_000_000
# Counting days from the epoch makes the result independent of the session's time zone.
_UTC_DAY_SQL = f"int(({_MICROS} - pmod({_MICROS}, {_PER_DAY})) DIV {_PER_DAY})"


def start_raster_extraction_stream(
    files: DataFrame, output: OutputFolder, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Append the cells of each GeoTIFF to the ``cells`` table, and one row to ``file_log``."""

    def update_snapshot(snapshot: Snapshot, batch_df: DataFrame) -> None:
        scan = GeoTiffScan(batch_df)
        cells = scan.cells()
        class_columns = LITHIUM_SCHEME.class_columns()
        file_stats = cells.groupBy("file_id").agg(
            F.expr("count(*) AS cells"),
            *count_classes(class_columns),
            F.expr("min(longitude) AS west"),
            F.expr("max(longitude) AS east"),
            F.expr("min(latitude) AS south"),
            F.expr("max(latitude) AS north"),
        )
        log_entries = (
            scan.files()
            .select("file_id", "status", "reason")
            .join(file_stats, "file_id", "left")
        )
        run_concurrently(
            output.spark,
            lambda: snapshot.append(CELLS, cells),
            lambda: snapshot.append(
                FILE_LOG, log_entries.fillna(0, ["cells", *class_columns.values()])
            ),
        )

    return start_snapshot_stream(files, output, update_snapshot, trigger)


def start_county_assignment_stream(
    cells: DataFrame,
    counties: ZoneIndex,
    output: OutputFolder,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Assign counties to cells and append them exactly once. See :func:`read_assigned_cells`."""
    writer = create_checkpointed_writer(
        assign_counties(cells, counties), output, trigger
    )
    return writer.start(output.path_of(ASSIGNED), format="parquet")


def read_assigned_cells(output: OutputFolder) -> DataFrame:
    return output.spark.read.schema(tables.ASSIGNED_CELLS_SCHEMA).parquet(
        output.path_of(ASSIGNED)
    )


def start_profile_stream(
    cells: DataFrame, output: OutputFolder, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain the ``profile`` table, deduplicating redelivered cells however late they arrive.

    No watermark can bound that delay, and a state store would keep every cell on the executors
    indefinitely. Processed cells are instead appended to the ``seen`` table, partitioned by mapping
    day. A redelivered cell keeps its ``mapped_at``, so each batch reads only the partitions for its
    own days.
    """

    def update_snapshot(snapshot: Snapshot, batch_df: DataFrame) -> None:
        candidates = batch_df.withColumn("is_new", F.lit(True))
        if snapshot.has(SEEN):
            seen_cells = find_duplicate_candidates(snapshot.read(SEEN), batch_df)
            candidates = candidates.unionByName(
                seen_cells.withColumn("is_new", F.lit(False))
            )
        is_new = F.expr("bool_and(is_new) AS is_new")
        deduplicated_cells = aggregate_in_buckets(
            candidates, ["digest"], lambda df: df.groupBy(*batch_df.columns).agg(is_new)
        )
        new_cells = (
            deduplicated_cells.filter("is_new").drop("is_new").hint("rebalance", "day")
        )
        new_cells = snapshot.append(SEEN, new_cells, partition_by=["day"])

        counts = profile.count_by_county(new_cells)
        counts = _merge_counts(
            snapshot,
            PROFILE,
            counts,
            profile.COUNTY_KEYS,
            profile.summary_count_columns(),
        )
        snapshot.replace(PROFILE, profile.build_summary_profile(counts))

    county_cells = cells.filter("county_name != ''").drop("delivered_on")
    keyed_cells = county_cells.withColumns(
        {
            "day": F.expr(f"nvl({_UTC_DAY_SQL}, 0)"),
            "digest": F.xxhash64(*county_cells.columns),
        }
    )
    return start_snapshot_stream(keyed_cells, output, update_snapshot, trigger)


def find_duplicate_candidates(seen_cells: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Return previously seen rows that match the batch on ``day`` and ``digest``, without a shuffle.

    If there are too many digests to broadcast, return all rows for the batch's days: a join would
    add a shuffle and sort on top of those needed to compare them with the batch.
    """
    batch_keys = LookupTable(batch_df.select("day", "digest"))
    days = [row.day for row in batch_keys.rows.select("day").distinct().collect()]
    same_day_cells = seen_cells.filter(F.col("day").isin(days))
    return (
        batch_keys.join(same_day_cells, ["digest"], "left_semi")
        if batch_keys.is_small
        else same_day_cells
    )


def start_match_rate_stream(
    cells: DataFrame,
    output: OutputFolder,
    trigger: Trigger = AVAILABLE_NOW,
    late_after_days: int = 7,
) -> StreamingQuery:
    """Maintain the ``days`` table of unmatched and late cell counts per UTC mapping day.

    Each batch adds its counts to the stored totals, so no watermark is needed and late rows are
    never dropped.
    """
    dated_cells = cells.filter("mapped_at IS NOT NULL").selectExpr(
        "*", f"date_from_unix_date({_UTC_DAY_SQL}) AS mapped_on"
    )

    def update_snapshot(snapshot: Snapshot, batch_df: DataFrame) -> None:
        counts_by_raw_code = batch_df.groupBy("mapped_on", "county_code").agg(
            F.expr("count(*) AS cells"),
            F.expr(
                f"count_if(datediff(delivered_on, mapped_on) > {late_after_days}) late_cells"
            ),
        )
        unmatched_count = F.when(
            to_number("county_code").isNull(), F.col("cells")
        ).otherwise(0)
        counts = counts_by_raw_code.withColumn("unmatched", unmatched_count)
        daily_counts = _merge_counts(
            snapshot, DAYS, counts, ["mapped_on"], _DAILY_COUNT_COLUMNS
        )
        snapshot.replace(
            DAYS, daily_counts.selectExpr("*", "unmatched / cells AS unmatched_share")
        )

    return start_snapshot_stream(dated_cells, output, update_snapshot, trigger)


def _merge_counts(
    snapshot: Snapshot,
    table: str,
    df: DataFrame,
    keys: Sequence[str],
    count_columns: Sequence[str],
) -> DataFrame:
    """Sum the count columns by key across ``df`` and the stored table, if it exists."""
    df = df.select(*keys, *count_columns)
    if snapshot.has(table):
        df = df.union(snapshot.read(table).select(*keys, *count_columns))
    return df.groupBy(*keys).agg(*profile.sum_columns(count_columns))
