"""Queries that build persisted tables incrementally, in batch or streaming mode, and return them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellgrid.jobs import maintenance
from wellgrid.operators.containment import ZoneIndex
from wellgrid.operators.revisions import CELL_CORRECTIONS, MORTALITY_REVISIONS
from wellgrid.plans.inputs import load_county_class_lookup
from wellgrid.sources.outputs import OutputFolder
from wellgrid.sources.snapshots import Snapshot
from wellgrid.sources.tables import load
from wellgrid.streaming import cells, mortality
from wellgrid.streaming.runner import backfill_stream


def merge_profile_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge weekly deliveries into a stored profile. The last is replayed but applied only once."""
    output = OutputFolder.scratch(spark, "merged-profile")
    cells_df = load(spark, data_dir, "county_cells")
    maintenance.merge_deliveries(output, cells_df)
    latest_date = F.lit(max(Snapshot.latest(output).applied, default=None)).cast("date")
    return maintenance.merge_deliveries(
        output, cells_df.filter(F.col("delivered_on") == latest_date)
    )


def upsert_cell_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest prediction per location and well type, regardless of arrival order."""
    output = OutputFolder.scratch(spark, "current-cells")
    history_df = load(spark, data_dir, "county_cells")
    return maintenance.backfill(output, history_df, CELL_CORRECTIONS, "delivered_on")


def upsert_mortality_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the most recently released mortality record per outcome and county."""
    output = OutputFolder.scratch(spark, "current-mortality")
    history_df = load(spark, data_dir, "mortality")
    current_df = maintenance.backfill(
        output, history_df, MORTALITY_REVISIONS, "released_at"
    )
    return current_df.selectExpr(
        "outcome", "county_code", "* EXCEPT (outcome, county_code)"
    )


def stream_raster_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract cells from a stream of GeoTIFF files and return the per-file extraction log."""
    output = OutputFolder.scratch(spark, "streamed-cells")
    files_df = load(spark, data_dir, "raster_files")
    backfill_stream(
        files_df,
        ["file_id"],
        lambda df: cells.start_raster_extraction_stream(df, output),
    )
    return Snapshot.latest(output).read(cells.FILE_LOG).drop("reason")


def stream_county_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign counties to a stream of grid cells and append them to a table exactly once."""
    output = OutputFolder.scratch(spark, "streamed-assignment")
    county_index = ZoneIndex(load(spark, data_dir, "counties"))
    cells_df = load(spark, data_dir, "grid_cells")
    backfill_stream(
        cells_df,
        ["latitude"],
        lambda df: cells.start_county_assignment_stream(df, county_index, output),
    )
    return cells.read_assigned_cells(output)


def stream_county_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running class counts per county from a cell stream, deduplicating resent rows."""
    output = OutputFolder.scratch(spark, "streamed-profile")
    cells_df = load(spark, data_dir, "county_cells")
    backfill_stream(
        cells_df, ["delivered_on"], lambda df: cells.start_profile_stream(df, output)
    )
    return Snapshot.latest(output).read(cells.PROFILE)


def stream_daily_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the share of cells with no county match per mapping date, including late arrivals."""
    output = OutputFolder.scratch(spark, "streamed-match-rate")
    required_cols = ("county_code", "mapped_at", "delivered_on")
    cells_df = load(spark, data_dir, "county_cells").select(*required_cols)
    backfill_stream(
        cells_df, ["delivered_on"], lambda df: cells.start_match_rate_stream(df, output)
    )
    return Snapshot.latest(output).read(cells.DAYS)


def stream_slope_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each outcome's regression from a stream of mortality records and revisions."""
    output = OutputFolder.scratch(spark, "streamed-slopes")
    county_lookup = load_county_class_lookup(spark, data_dir)
    mortality_df = load(spark, data_dir, "mortality")
    backfill_stream(
        mortality_df,
        ["released_at"],
        lambda df: mortality.start_regression_stream(df, county_lookup, output),
    )
    models_df = Snapshot.latest(output).read(mortality.MODELS_TABLE)
    return models_df.select("outcome", "n", "intercept", "slope")
