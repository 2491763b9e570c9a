"""Tests for mosaics, raster class conflicts and the county layer, on synthetic and stored data."""

import json
import math
from collections import Counter, defaultdict
from datetime import UTC, datetime
from itertools import groupby
from pathlib import Path

import numpy as np
import pytest

from tests import brute_force
from tests.builders import (
    NAN,
    NORTH_UP_AFFINE,
    box_ring,
    build_geotiff,
    ring,
    table,
    write_files,
    write_tables,
)
from tests.compare import assert_same_rows, to_tuples, run_sql, read_table_rows
from wellgrid.jobs import maps
from wellgrid.operators.raster_probe import find_class_conflicts
from wellgrid.plans import boundaries, rasters, shared_sql
from wellgrid.sources.tables import table_path

PIXEL_SIZE = 20_000


def build_raster(classes, pixel_size, west=0, north=PIXEL_SIZE):
    return build_geotiff(
        np.array(classes, np.uint8),
        (pixel_size, 0, west, 0, -pixel_size, north),
        5070,
        nodata=0,
    )


@pytest.mark.usefixtures("at_both_scales")
def test_mosaic_uses_latest_raster_with_data_for_each_grid_cell(
    spark, output, tmp_path
):
    def march_timestamp(day):
        return datetime(2024, 3, day, tzinfo=UTC)

    files = [
        (
            1,
            "coarse",
            "public",
            march_timestamp(1),
            build_raster([[4]], 42_000, north=41_000),
        ),
        (
            2,
            "fine",
            "public",
            march_timestamp(3),
            build_raster([[3, 2, 0, 0], [2, 3, 0, 0]], 10_000),
        ),
        (3, "older", "public", march_timestamp(2), build_raster([[1, 5]], PIXEL_SIZE)),
        (
            4,
            "other type",
            "Public ",
            march_timestamp(9),
            build_raster([[1]], PIXEL_SIZE),
        ),
        (5, "damaged on purpose", "public", march_timestamp(9), b"?"),
    ]
    input_dir = write_tables(spark, tmp_path, raster_files=files)
    mosaic_df = maps.mosaic_sheets(output, table_path(input_dir, "raster_files"))
    expected = [
        ("public", 0, 0, 2, 4, 2),
        ("public", 1, 0, 3, 1, 5),
        ("Public ", 0, 0, 4, 1, 1),
    ]
    expected += [("public", x, 1, 1, 1, 4) for x in (0, 1)]
    assert_same_rows(mosaic_df.drop("longitude", "latitude"), expected)
    assert output.read_report("rejected_files").count() == 1


def test_mosaic_applies_well_type_mapping_and_reports_unmapped_files(
    spark, output, tmp_path
):
    input_dir = write_files(
        tmp_path / "in",
        {
            f"{name}.tif": build_raster([[2]], PIXEL_SIZE)
            for name in ("7", "x_dom", "y_pub")
        },
    )
    mosaic_df = maps.mosaic_sheets(
        output, input_dir, {"7.tif": "domestic", "x_*": "public"}
    )
    assert_same_rows(
        mosaic_df.select("well_type", "votes"), [("domestic", 1), ("public", 1)]
    )
    assert to_tuples(
        output.read_report("files_without_well_type").select("file_name")
    ) == [("y_pub.tif",)]
    assert spark.read.csv(output.path_of(maps.MOSAIC_FILE), header=True).count() == 2


def test_mosaic_raster_sheets(spark, data_dir, tmp_path):
    """Compare with a brute-force mosaic that tests each pixel against every nearby grid cell."""
    rasters.extract_raster_cells(spark, data_dir).write.parquet(str(tmp_path / "cells"))
    rasters.raster_file_inventory(spark, data_dir).write.parquet(
        str(tmp_path / "sheets")
    )
    cells_sql = (
        f"(SELECT *, longitude AS x, latitude AS y, 'EPSG:5070' AS crs "
        f"FROM '{tmp_path}/cells/*.parquet')"
    )
    centres_sql = f"""(
        SELECT * EXCLUDE (x, y), floor(x / {PIXEL_SIZE})::INT + dx AS grid_x,
               floor(y / {PIXEL_SIZE})::INT + dy AS grid_y,
               (grid_x + 0.5e0) * {PIXEL_SIZE} AS x, (grid_y + 0.5e0) * {PIXEL_SIZE} AS y
        FROM {shared_sql.from_degrees_sql(cells_sql)}, range(-4, 5) across(dx), range(-4, 5) up(dy))"""
    centres_with_affine_sql = f"""(
        SELECT centres.* EXCLUDE (crs), x AS lon, y AS lat, sheets.crs,
               struct_pack(a, b, c, d, e, f) AS t
        FROM {shared_sql.to_degrees_sql(centres_sql)} centres
        JOIN '{tmp_path}/sheets/*.parquet' sheets USING (file_id))"""
    _, votes = run_sql(
        data_dir,
        f"""SELECT well_type, grid_x, grid_y, lon, lat, file_id, lithium_category
            FROM {shared_sql.from_degrees_sql(centres_with_affine_sql)}
            WHERE dx = 0 AND dy = 0
               OR floor((t.a * (y - t.f) - t.d * (x - t.c)) / (t.a * t.e - t.b * t.d)) = pixel_row
              AND floor((t.e * (x - t.c) - t.b * (y - t.f)) / (t.a * t.e - t.b * t.d)) = pixel_col
        """,
    )
    modified_at = {
        file["file_id"]: file["modified_at"]
        for file in read_table_rows(data_dir, "raster_files")
    }
    votes_by_cell = defaultdict(lambda: defaultdict(Counter))
    for *grid_cell, file_id, category in votes:
        votes_by_cell[tuple(grid_cell)][modified_at[file_id], file_id][category] += 1
    expected = []
    for grid_cell, votes_by_file in votes_by_cell.items():
        class_counts = votes_by_file[latest_key := max(votes_by_file)]
        expected.append(
            (
                *grid_cell,
                latest_key[1],
                class_counts.total(),
                max(sorted(class_counts), key=class_counts.get),
            )
        )
    assert_same_rows(rasters.mosaic_raster_sheets(spark, data_dir), expected)


@pytest.mark.usefixtures("at_both_scales")
def test_conflicts_are_detected_in_both_directions_within_well_type(spark):
    coarse_affine = (2.0, 0.0, -100.25, 0.0, -2.0, 40.25)
    headers = [
        (1, "public", 3, 1, NORTH_UP_AFFINE, None, 0.0),
        (2, "public", 1, 1, coarse_affine, "EPSG:4269"),
    ]
    headers += [
        (3, "domestic", 1, 1, coarse_affine),
        (4, "public", 1, 1, coarse_affine, "LOCAL"),
        (5, "public", 3, 1, NORTH_UP_AFFINE, None, 9.0),
    ]
    pixels = [
        (1, 0, 0, 2.9),
        (1, 0, 1, 3.0),
        (1, 0, 2, 1.0),
        (2, 0, 0, 2.0),
        (3, 0, 0, 4.0),
        (4, 0, 0, 4.0),
    ]
    pixels += [(5, 0, 0, 9.0), (5, 0, 1, NAN), (5, 0, 2, 4.0)]
    assert_same_rows(
        find_class_conflicts(
            table(spark, "rasters", headers), table(spark, "pixels", pixels)
        ),
        [
            (1, 0, 1, "public", -98.5, 39.5, 3, 2, 0, 0, 2),
            (1, 0, 2, "public", -97.5, 39.5, 1, 5, 0, 2, 4),
            (5, 0, 2, "public", -97.5, 39.5, 4, 1, 0, 2, 1),
        ],
    )


def test_finds_all_conflicts_in_multi_block_rasters(spark):
    bands = np.random.default_rng(0).choice([0, 1, 2, -7, 300], (2, 19, 21))
    headers = [(i, "public", 21, 19, NORTH_UP_AFFINE, None, 0.0) for i in range(2)]
    pixels = [(*index, float(value)) for index, value in np.ndenumerate(bands)]
    conflict_indices = np.argwhere((bands[0] != bands[1]) & bands.all(axis=0)).tolist()
    conflicts_df = find_class_conflicts(
        table(spark, "rasters", headers), table(spark, "pixels", pixels)
    )
    assert_same_rows(
        conflicts_df.select("raster_id", "other_row", "other_col", "other_category"),
        [
            (i, row, col, int(bands[1 - i, row, col]))
            for row, col in conflict_indices
            for i in range(2)
        ],
    )


def test_county_layer_is_geojson_with_holes_assigned_to_enclosing_polygons(
    spark, output
):
    outer_shell, outer_hole, inner_shell, inner_hole = (
        box_ring(n, n, 10 - n, 10 - n) for n in range(4)
    )
    counties = [
        (
            "01001",
            'Doña "A"',
            [
                inner_hole,
                outer_shell[::-1],
                ring(1, 1, 2, 2, 1, 1),
                inner_shell[:1] + inner_shell[:-1],
                outer_hole,
            ],
            "EPSG:4326",
        ),
        ("01003", None, [ring(0, 0, 1, 1)], "EPSG:4326"),
        ("01005", "Far", [outer_shell], "LOCAL"),
    ]
    cells = [(0.0, 0.0, None, "1001.0", None, category) for category in (3, 2, 5, 5)]
    deaths = [
        ("ad", "A", 1001.0, 1, 1, "9"),
        ("ad", "A", 1001.0, 2, 1, " 7.5 "),
        ("non_ad", "A", 1003.0, 1, 1, "Suppressed"),
    ]
    input_dfs = (
        table(spark, "counties", counties),
        table(spark, "county_cells", cells),
        table(spark, "mortality", deaths),
    )
    maps.publish_counties(output, *input_dfs)
    empty_metrics = (None, None, None, None, 0, 0, 0, 0.0)
    assert_same_rows(
        maps.publish_counties(output, *input_dfs),
        [
            ("01001", 'Doña "A"', 2, 7.5, None, None, 2, 2, 20, 56.0),
            ("01003", None, *empty_metrics),
            ("01005", "Far", *empty_metrics),
        ],
    )
    (geojson_path,) = Path(output.path_of(maps.COUNTY_LAYER)).glob("*.geojson")
    layer = json.loads(geojson_path.read_text("utf-8"))
    expected = json.loads(
        json.dumps([[outer_shell, outer_hole[::-1]], [inner_shell, inner_hole[::-1]]])
    )
    assert layer["type"] == "FeatureCollection"
    assert [f["geometry"] for f in layer["features"]] == [
        {"type": "MultiPolygon", "coordinates": expected},
        None,
        None,
    ]


def test_publish_county_map(spark, data_dir):
    _, ring_rows = run_sql(
        data_dir,
        f"SELECT geoid, list((x, y) ORDER BY vertex_no) "
        f"FROM {shared_sql.VERTICES} GROUP BY geoid, ring_no",
    )
    rings_by_geoid = brute_force.group_by_first_column(ring_rows)
    expected = []
    for geoid in (county["geoid"] for county in read_table_rows(data_dir, "counties")):
        rings = [
            [v for v, _ in groupby(r + r[:1])]
            for (r,) in rings_by_geoid[geoid]
            if len(set(r)) >= 3
        ]
        hole_flags = [
            sum(
                brute_force.contains([other], *r[0])
                for other in rings
                if other is not r
            )
            % 2
            for r in rings
        ]
        area = math.fsum(
            abs(brute_force.signed_area(r)) * (1 - 2 * is_hole)
            for r, is_hole in zip(rings, hole_flags)
        )
        expected.append(
            (
                geoid,
                hole_flags.count(0),
                hole_flags.count(1),
                sum(map(len, rings)),
                area,
            )
        )
    layer_df = boundaries.publish_county_map(spark, data_dir)
    assert_same_rows(layer_df.select("geoid", *layer_df.columns[-4:]), expected)
