"""Jobs that build county profiles from rasters, either stage by stage or end to end."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellgrid.functions.numbers import nan_to_null
from wellgrid.operators import profile
from wellgrid.operators.assignment import assign_counties, match_rate
from wellgrid.operators.cells import CELL_COLUMNS, export_order
from wellgrid.operators.containment import ZoneIndex
from wellgrid.operators.polygons import find_shapeless_zones
from wellgrid.runtime import ensure_parallelism, run_concurrently
from wellgrid.sources import tables
from wellgrid.sources.csv_files import read_csv, read_source, with_row_number
from wellgrid.sources.exports import ASSIGNED_FILE, CELLS_FILE, PROFILE_FILE
from wellgrid.sources.geotiff import (
    WELL_TYPE_PATTERNS,
    GeoTiffScan,
    read_raster_files,
    find_files_without_well_type,
)
from wellgrid.sources.outputs import OutputFolder
from wellgrid.sources.shapefile import read_boundary_files, scan_shapefiles
from wellgrid.storage import checkpoint, materialize


def extract_cells(
    output: OutputFolder,
    rasters: str,
    well_types: Mapping[str, str] = WELL_TYPE_PATTERNS,
) -> DataFrame:
    """Extract georeferenced cells from GeoTIFF files, write them as sorted CSV and return them.

    Cell coordinates are computed once. Reports rejected files, files without a well type, and cell
    counts per well type and per class.
    """
    files = read_raster_files(output.spark, rasters, well_types)
    scan = GeoTiffScan(files)
    cells = materialize(scan.cells(), "cells")

    def write_reports() -> None:
        counts = checkpoint(cells.groupBy("well_type", "lithium_category").count())
        total = F.expr("sum(count) AS cells")
        output.report(
            **build_file_reports(files, scan),
            cells_per_well_type=counts.groupBy("well_type").agg(total),
            cells_per_class=counts.groupBy("lithium_category").agg(total),
        )

    run_concurrently(
        output.spark,
        lambda: output.write_csv(
            CELLS_FILE, cells.select(*CELL_COLUMNS), export_order()
        ),
        write_reports,
    )
    return cells


def export_cells(output: OutputFolder, cells: DataFrame | str) -> DataFrame:
    """Write cells as globally sorted CSV, then read them back with a ``row_no`` column."""
    cleaned = read_source(output.spark, cells, tables.CELLS_SCHEMA).withColumns(
        {
            "longitude": nan_to_null("longitude"),
            "latitude": nan_to_null("latitude"),
            "well_type": F.expr("nullif(well_type, '')"),
        }
    )
    path = output.write_csv(CELLS_FILE, cleaned, export_order())
    return with_row_number(
        read_csv(output.spark, path, tables.CELLS_SCHEMA, line_breaks=True)
    )


def assign_cells(
    output: OutputFolder, cells: DataFrame | str, boundaries: str
) -> DataFrame:
    """Spatially join cells to county shapefiles, write the result as CSV and return it.

    The join runs once. Reports counties without usable geometry, the match rate and the ten most
    frequent county names.
    """
    cells = read_source(output.spark, cells, tables.CELLS_SCHEMA)
    county_index = _build_county_index(
        output, read_boundary_files(output.spark, boundaries)
    )
    assigned = materialize(
        assign_counties(ensure_parallelism(cells), county_index), "assigned"
    )

    def write_reports() -> None:
        counts = assigned.groupBy(*profile.COUNTY_KEYS).agg(
            F.expr("count(*) AS total_grid_cells")
        )
        counts = checkpoint(counts)
        output.report(
            match_rate=match_rate(counts),
            commonest_names=profile.commonest_names(counts),
        )

    run_concurrently(
        output.spark, lambda: output.write_csv(ASSIGNED_FILE, assigned), write_reports
    )
    return assigned


def aggregate_profile(output: OutputFolder, assigned: DataFrame | str) -> DataFrame:
    """Aggregate assigned cells into the county profile, write it as CSV and return it.

    Reports kept and removed row counts, validation rule violations, totals and the five largest
    counties. All outputs share a single scan of the cells.
    """
    cells = read_source(output.spark, assigned, tables.ASSIGNED_CELLS_SCHEMA)
    counts = checkpoint(profile.count_cells(cells))
    counties = _build_profile(counts)
    run_concurrently(
        output.spark,
        lambda: write_profile(output, counties),
        lambda: output.report(
            rows_kept=profile.audit_removed_cells(counts),
            broken_rules=profile.broken_rules(counties),
            profile_totals=profile.summarize_profile(counties),
            largest_counties=profile.top_counties_by_cells(counties),
        ),
    )
    return counties


def profile_rasters(
    output: OutputFolder,
    rasters: str,
    boundaries: str,
    keep_cells: bool = False,
    well_types: Mapping[str, str] = WELL_TYPE_PATTERNS,
) -> DataFrame:
    """Build the county profile from GeoTIFF files and shapefiles, write it as CSV and return it.

    Cells are georeferenced, assigned and counted in one pass. They are neither shuffled nor
    materialized unless ``keep_cells`` is set, which also writes the extracted and assigned cells as
    CSV. Reports rejected files, files without a well type, counties without usable geometry, the
    extracted cell count and the match rate.
    """
    files = read_raster_files(output.spark, rasters, well_types)
    layers = read_boundary_files(output.spark, boundaries)
    scan, county_index = run_concurrently(
        output.spark,
        lambda: GeoTiffScan(files),
        lambda: _build_county_index(output, layers),
    )
    cells = scan.cells().select(*CELL_COLUMNS)
    if keep_cells:
        cells = materialize(cells, "cells")
        assigned = materialize(assign_counties(cells, county_index), "assigned")
    else:
        assigned = assign_counties(cells, county_index)

    def aggregate_and_write() -> DataFrame:
        counts = checkpoint(profile.count_cells(assigned))
        counties = _build_profile(counts)
        run_concurrently(
            output.spark,
            lambda: write_profile(output, counties),
            lambda: output.report(match_rate=match_rate(counts)),
        )
        return counties

    cell_count = cells.selectExpr("count(*) AS cells")
    writes = [
        lambda: output.report(
            **build_file_reports(files, scan), cells_extracted=cell_count
        )
    ]
    if keep_cells:
        writes.append(lambda: output.write_csv(CELLS_FILE, cells, export_order()))
        writes.append(lambda: output.write_csv(ASSIGNED_FILE, assigned))
    return run_concurrently(output.spark, aggregate_and_write, *writes)[0]


def write_profile(output: OutputFolder, counties: DataFrame) -> None:
    output.write_csv(PROFILE_FILE, counties, profile.COUNTY_KEYS)


def build_file_reports(files: DataFrame, scan: GeoTiffScan) -> dict[str, DataFrame]:
    return {
        "rejected_files": scan.rejected(),
        "files_without_well_type": find_files_without_well_type(files),
    }


def _build_county_index(output: OutputFolder, layers: DataFrame) -> ZoneIndex:
    zones = checkpoint(scan_shapefiles(layers))
    return run_concurrently(
        output.spark,
        lambda: ZoneIndex(zones, labels=["geoid", "county_name"]),
        lambda: output.report(counties_without_shape=find_shapeless_zones(zones)),
    )[0]


def _build_profile(counts: DataFrame) -> DataFrame:
    return checkpoint(profile.profile_from_counts(profile.merge_code_variants(counts)))
