"""Queries that assign cells and pixels to counties."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellgrid.functions.numbers import is_finite
from wellgrid.jobs import county_profile
from wellgrid.operators import assignment, cells, polygons
from wellgrid.operators.containment import ZoneIndex
from wellgrid.operators.nearest import find_nearest_zones
from wellgrid.operators.overlap import compute_pixel_weights
from wellgrid.operators.profile import count_cells
from wellgrid.plans.inputs import load_county_shapes
from wellgrid.runtime import ensure_parallelism, run_concurrently
from wellgrid.sources.outputs import OutputFolder
from wellgrid.sources.tables import load, table_path
from wellgrid.storage import checkpoint

SNAP_RADIUS_DEGREES = 0.25
PREVIEW_FRACTION = 0.1


def assign_cells_to_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each cell with coordinates to its containing shapefile county, and write CSV."""
    return county_profile.assign_cells(
        OutputFolder.scratch(spark, "assigned-cells"),
        table_path(data_dir, "grid_cells"),
        table_path(data_dir, "boundary_files"),
    )


def county_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and percentage of cells that match a county."""
    county_index = ZoneIndex(load_county_shapes(spark, data_dir))
    located = county_index.locate(load(spark, data_dir, "grid_cells"))
    return assignment.match_rate(count_cells(located, ["geoid"]), "geoid IS NOT NULL")


def county_area_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cell density per county to identify sparse or missing grid coverage."""
    shapes = load_county_shapes(spark, data_dir)
    county_index, areas = run_concurrently(
        spark,
        lambda: ZoneIndex(shapes),
        lambda: checkpoint(polygons.compute_areas(shapes)),
    )
    located = county_index.locate(load(spark, data_dir, "grid_cells"), "inner")
    cell_counts = shapes.select("geoid").join(
        located.groupBy("geoid").count(), "geoid", "left"
    )
    return cell_counts.join(areas, "geoid", "left").selectExpr(
        "geoid",
        "coalesce(count, 0) AS cells",
        "area_km2",
        "try_divide(cells, area_km2) AS cells_per_km2",
    )


def snap_unmatched_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest county for unmatched locations on coasts, lakes and boundaries."""
    shapes = load_county_shapes(spark, data_dir)
    valid_cells = load(spark, data_dir, "grid_cells").filter(
        is_finite("longitude", "latitude")
    )
    unmatched = ZoneIndex(shapes).locate(valid_cells, "left_anti")
    locations = unmatched.groupBy("longitude", "latitude").agg(
        F.expr("count(*) AS cells")
    )
    return find_nearest_zones(locations, shapes, SNAP_RADIUS_DEGREES)


def boundary_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassign delivered cells using current boundaries, and count changed and unchanged cells."""
    county_index = ZoneIndex(load_county_shapes(spark, data_dir))
    return assignment.count_boundary_changes(
        load(spark, data_dir, "county_cells"), county_index
    )


def sampled_class_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each county's class shares from a deterministic 10% sample of the cells."""
    sample = assignment.sample_rows(
        load(spark, data_dir, "grid_cells"), PREVIEW_FRACTION
    )
    shares = assignment.compute_class_shares(
        sample, ZoneIndex(load_county_shapes(spark, data_dir))
    )
    return shares.withColumnRenamed("cells", "sampled_cells")


def area_weighted_class_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count classes per county, weighting each pixel by its exact overlap fraction."""
    pixels = ensure_parallelism(load(spark, data_dir, "pixels"))
    pixels = cells.join_raster_metadata(pixels, load(spark, data_dir, "rasters"))
    shapes = load_county_shapes(spark, data_dir)
    return compute_pixel_weights(
        cells.classify_pixels(pixels), shapes, ["well_type", "lithium_category"]
    )
