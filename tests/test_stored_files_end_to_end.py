"""Validate the jobs that read the stored GeoTIFF files and shapefiles against DuckDB and numpy.

The decoders are tested separately. Here their output replaces the cell and county tables so that
all downstream steps can be expressed in SQL.
"""

import shutil
from collections import Counter

import numpy as np
import pytest

from tests import brute_force
from tests.compare import assert_matches_sql, assert_same_rows, to_tuples, run_sql
from wellgrid.plans import (
    assignment,
    boundaries,
    exports,
    models,
    profiles,
    rasters,
    shared_sql,
)
from wellgrid.plans.updates_sql import STREAM_COUNTY_ASSIGNMENT as ASSIGNED
from wellgrid.sources.tables import SCHEMAS, table_path

PROFILE_SQL = f"SELECT * FROM {shared_sql.profile_sql(f'({ASSIGNED})')}"


def copy_with_replaced_tables(data_dir, target_dir, **replacements):
    """Copy the stored tables to `target_dir`, replacing the named ones with the given DataFrames."""
    for name in SCHEMAS:
        if name in replacements:
            replacements[name].coalesce(1).write.parquet(str(target_dir / name))
            source_path = next((target_dir / name).glob("part-*"))
        else:
            source_path = table_path(data_dir, name)
        shutil.copyfile(source_path, table_path(target_dir, name))
    return target_dir


@pytest.fixture(scope="module")
def decoded(spark, data_dir, tmp_path_factory):
    return copy_with_replaced_tables(
        data_dir,
        tmp_path_factory.mktemp("decoded"),
        counties=boundaries.boundary_file_scan(spark, data_dir),
        grid_cells=rasters.extract_raster_cells(spark, data_dir),
    )


def test_assign_cells_to_counties(spark, data_dir, tmp_path):
    counties_df = boundaries.boundary_file_scan(spark, data_dir)
    tables_dir = copy_with_replaced_tables(data_dir, tmp_path, counties=counties_df)
    assert_matches_sql(
        assignment.assign_cells_to_counties(spark, data_dir), tables_dir, ASSIGNED
    )


def test_rasters_to_county_profile(spark, data_dir, decoded):
    assert_matches_sql(
        profiles.rasters_to_county_profile(spark, data_dir), decoded, PROFILE_SQL
    )


def test_run_study_from_files(spark, data_dir, decoded):
    class_by_county = dict(
        run_sql(decoded, f"SELECT county_code, dominant_category FROM ({PROFILE_SQL})")[
            1
        ]
    )
    records = exports.mortality_export_scan(spark, data_dir).collect()
    expected = []
    for disease, pattern in models.DISEASE_EXPORTS.items():
        cases = [
            (
                class_by_county.get(row.county_code),
                brute_force.number(row.crude_rate),
                row.population,
            )
            for row in records
            if row.file_name == pattern.replace("*", "")
        ]
        fit = brute_force.fit_weighted_least_squares(
            [c for c in cases if None not in c and c[2] > 0]
        )
        variance = (
            np.linalg.inv(fit.design.T @ fit.design)[1, 1] * fit.ssr / (fit.n - 2)
        )
        expected.append(
            (disease, fit.n, *fit.estimates, 1 - fit.ssr / fit.total, variance**0.5)
        )
    assert_same_rows(
        models.run_study_from_files(spark, data_dir).drop("slope_p_value"), expected
    )


def test_area_weighted_class_profile(spark, data_dir):
    """Check area weights by clipping each simple, single-ring county against nearby pixels."""
    corners_sql = f"""(
        SELECT *, affine.a * across + affine.b * down + affine.c AS x,
                  affine.d * across + affine.e * down + affine.f AS y
        FROM (SELECT *, unnest([1, 2, 3, 4]) AS corner, pixel_row + unnest([0, 0, 1, 1]) AS down,
                     pixel_col + unnest([0, 1, 1, 0]) AS across FROM {shared_sql.VALID_PIXELS}))"""
    _, pixels = run_sql(
        data_dir,
        f"""SELECT well_type, lithium_category, list([x, y] ORDER BY corner)
            FROM {shared_sql.to_degrees_sql(corners_sql)} GROUP BY raster_id, pixel_row, pixel_col, 1, 2""",
    )
    _, rings = run_sql(
        data_dir,
        f"SELECT geoid, list([x, y] ORDER BY vertex_no) FROM {shared_sql.VERTICES} GROUP BY geoid",
    )
    checks_df = boundaries.boundary_geometry_checks(spark, data_dir)
    simple_geoids = {
        row.geoid
        for row in checks_df.filter("ring_count = 1 AND NOT edges_cross").collect()
    }

    footprints = np.array([pixel[2] for pixel in pixels])
    expected = Counter()
    bbox_min = footprints.min(axis=1)
    bbox_max = footprints.max(axis=1)
    for geoid, ring in (county for county in rings if county[0] in simple_geoids):
        overlaps_bbox = (
            (bbox_max > np.min(ring, axis=0)) & (bbox_min < np.max(ring, axis=0))
        ).all(axis=1)
        for well_type, category, footprint in (
            pixels[i] for i in np.flatnonzero(overlaps_bbox)
        ):
            overlap_area = brute_force.intersection_area(ring, footprint)
            expected[geoid, well_type, category] += overlap_area / abs(
                brute_force.signed_area(footprint)
            )

    result_rows = to_tuples(assignment.area_weighted_class_profile(spark, data_dir))
    weights = Counter(
        {row[:3]: row[3] for row in result_rows if row[0] in simple_geoids}
    )
    assert len(weights) > 0
    for key in expected.keys() | weights.keys():
        assert weights[key] == pytest.approx(expected[key], abs=1e-7)
