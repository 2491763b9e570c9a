"""Convert raster pixels to georeferenced cells and compute pixel and cell counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellgrid.functions.affine import pixel_centre
from wellgrid.functions.classes import is_valid_pixel
from wellgrid.functions.numbers import is_finite, to_number
from wellgrid.operators.lookup import LookupTable
from wellgrid.operators.profile import with_total_row
from wellgrid.operators.reproject import to_degrees
from wellgrid.scheme import LITHIUM_SCHEME, ClassificationScheme
from wellgrid.storage import checkpoint

CELL_COLUMNS = ["longitude", "latitude", "well_type", "lithium_category"]


def export_order() -> list[Column]:
    """Return the export sort keys: south to north, then west to east, then tiebreaker columns."""
    columns = ("latitude", "longitude", "well_type", "lithium_category")
    return [F.asc_nulls_last(name) for name in columns]


def join_raster_metadata(pixels: DataFrame, rasters: DataFrame) -> DataFrame:
    """Join pixels to their raster metadata, dropping pixels with no matching raster."""
    return LookupTable(rasters).join(pixels, ["raster_id"])


def classify_pixels(pixels: DataFrame) -> DataFrame:
    """Filter to valid pixels and truncate each value to an integer ``lithium_category``."""
    return pixels.filter(is_valid_pixel()).selectExpr(
        "*", "try_cast(pixel_value AS INT) AS lithium_category"
    )


def locate_cells(pixels: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one cell per valid pixel with a known CRS, located at the pixel centre in degrees.

    ``pixels`` must include the raster's ``well_type``, ``affine``, ``crs`` and ``nodata`` columns.
    """
    x, y = pixel_centre("pixel_row", "pixel_col")
    centres = classify_pixels(pixels).withColumns({"longitude": x, "latitude": y})
    return to_degrees(centres, ("longitude", "latitude")).select(
        *passthrough_cols, *CELL_COLUMNS
    )


def class_frequency(cells: DataFrame) -> DataFrame:
    """Count cells for each non-null class present in the data."""
    classified_df = cells.filter("lithium_category IS NOT NULL")
    return classified_df.groupBy("lithium_category").agg(F.expr("count(*) AS cells"))


def count_layer_pixels(pixels: DataFrame, rasters: DataFrame) -> DataFrame:
    """Count rasters and total, valid and masked pixels per well type.

    The row with a null ``well_type`` holds the grand totals.
    """
    joined_df = join_raster_metadata(
        pixels, rasters.select("raster_id", "well_type", "nodata")
    )
    pixel_counts = joined_df.groupBy("well_type").agg(
        F.expr("0L AS raster_count"),
        F.expr("count(*) AS pixel_count"),
        F.count_if(is_valid_pixel()).alias("valid_cells"),
    )
    raster_counts = rasters.selectExpr(
        "well_type", "1L AS raster_count", "0L AS pixel_count", "0L AS valid_cells"
    )
    counts = with_total_row(
        pixel_counts.unionByName(raster_counts), "well_type", pixel_counts.columns[1:]
    )
    return counts.selectExpr("*", "pixel_count - valid_cells AS masked_pixels")


def well_type_agreement(
    cells: DataFrame, scheme: ClassificationScheme = LITHIUM_SCHEME
) -> DataFrame:
    """Count locations by their maximum class per well type, using null for missing well types."""
    well_types = [scope.well_type for scope in scheme.well_types]
    valid_df = (
        cells.filter(is_finite("longitude", "latitude"))
        .filter("lithium_category IS NOT NULL")
        .filter(F.col("well_type").isin(well_types))
    )
    max_class_exprs = {
        f"{name}_category": F.expr(
            f"max(if(well_type = '{name}', lithium_category, NULL))"
        )
        for name in well_types
    }
    locations = valid_df.groupBy("longitude", "latitude").agg(
        *(column.alias(name) for name, column in max_class_exprs.items())
    )
    counts = checkpoint(
        locations.groupBy(*max_class_exprs).agg(F.expr("count(*) AS locations"))
    )
    total = counts.agg(F.sum("locations")).scalar()
    return counts.withColumn("share", F.col("locations") / total)


def approx_distinct_locations(
    assigned_df: DataFrame, sketch_bits: int = 14
) -> DataFrame:
    """Count cells and estimate distinct locations per numeric county code.

    The row with a null ``county_code`` holds the grand totals.

    A theta sketch retains the ``2 ** sketch_bits`` lowest hashes, so duplicates and row order do
    not affect the estimate. The default has a standard error of 0.8%.
    """
    # Adding zero normalizes -0.0 to 0.0.
    location_hash = "xxhash64(longitude + 0D, latitude + 0D)"
    raw_code_sketches = (
        assigned_df.filter(is_finite("longitude", "latitude"))
        .groupBy("county_code")
        .agg(
            F.expr("count(*) AS cells"),
            F.expr(f"theta_sketch_agg({location_hash}, {sketch_bits}) AS sketch"),
        )
    )
    rollup_df = raw_code_sketches.withColumn(
        "code", to_number("county_code")
    ).selectExpr(
        "explode(if(code IS NULL, NULL, array(code, NULL))) AS county_code",
        "cells",
        "sketch",
    )
    zero_total_df = assigned_df.sparkSession.sql("SELECT 0L AS cells")
    estimate = f"theta_sketch_estimate(theta_union_agg(sketch, {sketch_bits}))"
    return (
        rollup_df.unionByName(zero_total_df, allowMissingColumns=True)
        .groupBy("county_code")
        .agg(F.expr("sum(cells) AS cells"), F.expr(f"{estimate} AS approx_locations"))
    )
