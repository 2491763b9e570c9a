"""The study's Parquet tables and their schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wellgrid import storage

AFFINE_TYPE = "struct<a: double, b: double, c: double, d: double, e: double, f: double>"
RINGS_TYPE = "array<array<struct<x: double, y: double>>>"
CELLS_SCHEMA = (
    "longitude double, latitude double, well_type string, lithium_category int"
)
ASSIGNED_CELLS_SCHEMA = (
    "longitude double, latitude double, well_type string, county_code string, county_name string, "
    "lithium_category int"
)

SCHEMAS = {
    "raster_files": (
        "file_id bigint, file_name string, well_type string, modified_at timestamp, tiff binary"
    ),
    "rasters": (
        f"raster_id bigint, well_type string, width int, height int, affine {AFFINE_TYPE}, crs string, "
        "nodata double"
    ),
    "pixels": "raster_id bigint, pixel_row int, pixel_col int, pixel_value double",
    "counties": f"geoid string, county_name string, rings {RINGS_TYPE}, crs string",
    "boundary_files": (
        "layer_name string, shp binary, shx binary, dbf binary, prj string, cpg string"
    ),
    "grid_cells": CELLS_SCHEMA,
    "county_cells": f"{ASSIGNED_CELLS_SCHEMA}, mapped_at timestamp, delivered_on date",
    "export_files": "file_name string, header_line binary",
    "export_lines": "line_id bigint, file_name string, raw_line binary",
    "mortality": (
        "outcome string, county string, county_code double, deaths bigint, population bigint, "
        "crude_rate string, released_at timestamp"
    ),
    "well_samples": (
        "sample_id bigint, well_id bigint, well_type string, longitude double, latitude double, "
        "depth_m double, aquifer string, rainfall_mm double, sampled_at timestamp, "
        "lithium_ug_l double"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return storage.join_path(data_dir, f"{name}.parquet")


def is_parquet(path: str) -> bool:
    return str(path).rstrip("/").endswith(".parquet")


def read_parquet(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read Parquet from ``path`` using the schema of the table ``name``."""
    storage.require(spark, **{name: path})
    return spark.read.schema(SCHEMAS[name]).parquet(str(path))


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return read_parquet(spark, table_path(data_dir, name), name)
