"""Queries on raster sheets, pixels and georeferenced cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wellgrid.jobs import county_profile, maps
from wellgrid.operators import cells
from wellgrid.operators.patches import find_class_patches
from wellgrid.operators.raster_probe import find_class_conflicts
from wellgrid.sources.geotiff import GeoTiffScan
from wellgrid.sources.outputs import OutputFolder
from wellgrid.sources.tables import load, table_path


def extract_raster_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract georeferenced cells from both well types' GeoTIFF files into one sorted CSV table."""
    output = OutputFolder.scratch(spark, "extracted-cells")
    return county_profile.extract_cells(output, table_path(data_dir, "raster_files"))


def raster_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each GeoTIFF and list its size, georeferencing, NoData and valid pixel count."""
    scan = GeoTiffScan(load(spark, data_dir, "raster_files"))
    return scan.inventory().drop("file_name", "reason")


def mosaic_raster_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mosaic the GeoTIFF sheets into one 20 km grid per well type; newer sheets take precedence."""
    output = OutputFolder.scratch(spark, "mosaic")
    return maps.mosaic_sheets(output, table_path(data_dir, "raster_files"))


def overlapping_sheet_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find class conflicts in overlapping sheets of one well type, as the profile counts both."""
    return find_class_conflicts(
        load(spark, data_dir, "rasters"), load(spark, data_dir, "pixels")
    )


def raster_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the first band of every uncorrupted GeoTIFF file to raw pixels, including NoData."""
    pixels = GeoTiffScan(load(spark, data_dir, "raster_files")).pixels()
    return pixels.select("file_id", "pixel_row", "pixel_col", "pixel_value")


def pixels_to_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Georeference decoded pixels: drop NoData and convert centres to longitude and latitude."""
    pixels = cells.join_raster_metadata(
        load(spark, data_dir, "pixels"), load(spark, data_dir, "rasters")
    )
    return cells.locate_cells(pixels, "raster_id", "pixel_row", "pixel_col")


def layer_cell_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rasters, pixels, valid cells and masked pixels per well type and overall."""
    return cells.count_layer_pixels(
        load(spark, data_dir, "pixels"), load(spark, data_dir, "rasters")
    )


def raster_class_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous same-class patches in each raster to distinguish zones from pixel noise."""
    rasters = load(spark, data_dir, "rasters").select("raster_id", "nodata")
    pixels = cells.join_raster_metadata(load(spark, data_dir, "pixels"), rasters)
    return find_class_patches(cells.classify_pixels(pixels))


def class_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count georeferenced cells by class."""
    return cells.class_frequency(load(spark, data_dir, "grid_cells"))


def well_type_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the domestic and public well classes at each location."""
    return cells.well_type_agreement(load(spark, data_dir, "grid_cells"))


def sorted_cell_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all cells as CSV, ordered by latitude and longitude, and read them back in order."""
    output = OutputFolder.scratch(spark, "sorted-cells")
    return county_profile.export_cells(output, load(spark, data_dir, "grid_cells"))
