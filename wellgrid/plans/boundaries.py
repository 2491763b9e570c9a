"""Queries on county boundaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wellgrid.functions.numbers import to_number
from wellgrid.jobs.maps import publish_counties
from wellgrid.operators import polygons
from wellgrid.operators.components import build_regions
from wellgrid.operators.lookup import LookupTable
from wellgrid.operators.profile import dominant_class_by_code
from wellgrid.sources.outputs import OutputFolder
from wellgrid.sources.shapefile import scan_shapefiles
from wellgrid.sources.tables import load

HIGH_CLASS_THRESHOLD = 3


def _join_dominant_class(
    rows: DataFrame, classes: LookupTable, geoid_column: str, name: str
) -> DataFrame:
    joined = classes.join(
        rows.withColumn("county_code", to_number(geoid_column)), ["county_code"], "left"
    )
    return joined.drop("county_code").withColumnRenamed("dominant_category", name)


def boundary_file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read county codes, names, coordinate reference systems and rings from polygon shapefiles."""
    return scan_shapefiles(load(spark, data_dir, "boundary_files"))


def reproject_county_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproject each boundary vertex from its source CRS to longitude and latitude."""
    return polygons.vertices_in_degrees(
        load(spark, data_dir, "counties").drop("county_name")
    )


def boundary_geometry_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check counties for unclosed or degenerate rings, repeated vertices and self-intersections."""
    return polygons.check_geometry(load(spark, data_dir, "counties"))


def county_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """List pairs of adjacent counties, with the dominant class of each."""
    classes = LookupTable(dominant_class_by_code(load(spark, data_dir, "county_cells")))
    pairs = polygons.neighbours(load(spark, data_dir, "counties"))
    for side in ("a", "b"):
        pairs = _join_dominant_class(
            pairs, classes, f"geoid_{side}", f"category_{side}"
        )
    return pairs


def high_class_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group adjacent counties with a high dominant class into contiguous regions."""
    counties = load(spark, data_dir, "counties")
    classes = LookupTable(dominant_class_by_code(load(spark, data_dir, "county_cells")))
    classified = _join_dominant_class(
        counties.select("geoid"), classes, "geoid", "category"
    )
    return build_regions(
        classified.filter(f"category >= {HIGH_CLASS_THRESHOLD}"),
        polygons.neighbours(counties),
    )


def publish_county_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish boundaries, dominant classes and death rates as a GeoJSON layer, and read it back."""
    tables = (
        load(spark, data_dir, name)
        for name in ("counties", "county_cells", "mortality")
    )
    return publish_counties(OutputFolder.scratch(spark, "county-map"), *tables)
