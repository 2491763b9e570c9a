"""Map outputs: a class grid mosaicked from all rasters, and a county layer for a web map."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellgrid.functions.numbers import to_number
from wellgrid.jobs.county_profile import build_file_reports
from wellgrid.jobs.study import DISEASE_FILES
from wellgrid.operators.cells import CELL_COLUMNS, export_order
from wellgrid.operators.mosaic import mosaic
from wellgrid.operators.outcomes import parse_death_rates
from wellgrid.operators.profile import dominant_class_by_code
from wellgrid.operators.revisions import MORTALITY_REVISIONS
from wellgrid.runtime import run_concurrently
from wellgrid.sources import geojson
from wellgrid.sources.geotiff import WELL_TYPE_PATTERNS, GeoTiffScan, read_raster_files
from wellgrid.sources.outputs import OutputFolder
from wellgrid.storage import checkpoint, materialize

MOSAIC_FILE = "lithium_mosaic.csv"
COUNTY_LAYER = "county_map"


def mosaic_sheets(
    output: OutputFolder,
    rasters: str,
    well_types: Mapping[str, str] = WELL_TYPE_PATTERNS,
    side: float = 20_000.0,
) -> DataFrame:
    """Mosaic overlapping GeoTIFF sheets into one equal-area class grid per well type.

    Writes the grid as CSV and returns it. ``side`` is the cell size in metres. Rejected files and
    files without a well type are reported and excluded from the mosaic.
    """
    files_df = read_raster_files(output.spark, rasters, well_types)
    typed_files_df = files_df.filter("well_type IS NOT NULL")
    scan = GeoTiffScan(typed_files_df)
    headers_df = (
        scan.files()
        .filter("status = 'ok'")
        .selectExpr(
            "file_id", "width", "height", "crs", "struct(a, b, c, d, e, f) AS affine"
        )
    )
    sheets_df = checkpoint(
        headers_df.join(
            typed_files_df.select("file_id", "well_type", "modified_at"), "file_id"
        )
    )
    grid_df = materialize(mosaic(scan.pixels(), sheets_df, side), "mosaic")
    run_concurrently(
        output.spark,
        lambda: output.write_csv(
            MOSAIC_FILE, grid_df.select(*CELL_COLUMNS), export_order()
        ),
        lambda: output.report(**build_file_reports(files_df, scan)),
    )
    return grid_df


def publish_counties(
    output: OutputFolder,
    counties_df: DataFrame,
    assigned_df: DataFrame,
    mortality_df: DataFrame,
    diseases: Sequence[str] = tuple(DISEASE_FILES),
) -> DataFrame:
    """Write each county's boundary, dominant class and current death rates as a GeoJSON layer.

    Reads the features back and returns them with geometry statistics. Counties without a valid
    shape have a null geometry.
    """
    current_rates_df = parse_death_rates(
        MORTALITY_REVISIONS.winners(
            mortality_df.filter(F.col("outcome").isin(*diseases))
        )
    )
    rate_aggs = (
        F.max(F.when(F.col("outcome") == disease, F.col("crude_rate"))).alias(
            f"{disease}_rate"
        )
        for disease in diseases
    )
    properties_df = (
        counties_df.select(
            "geoid", "county_name", to_number("geoid").alias("county_code")
        )
        .join(dominant_class_by_code(assigned_df), "county_code", "left")
        .join(
            current_rates_df.groupBy("county_code").agg(*rate_aggs),
            "county_code",
            "left",
        )
        .drop("county_code")
    )
    features_df = properties_df.join(
        geojson.build_multipolygons(counties_df), "geoid", "left"
    )
    path = geojson.write_features(output, COUNTY_LAYER, features_df)
    return geojson.with_geometry_stats(
        geojson.read_features(output.spark, path, properties_df.schema)
    )
