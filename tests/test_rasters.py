import random
from collections import Counter

import numpy as np
import pytest

from tests import brute_force
from tests.builders import (
    NAN,
    NORTH_UP_AFFINE,
    create_df,
    build_geotiff,
    table,
    write_files,
)
from tests.compare import assert_same_rows, to_tuples, run_sql, read_table_rows
from wellgrid.operators.components import connected_components
from wellgrid.operators.patches import find_class_patches
from wellgrid.operators.samples import build_confusion_matrix
from wellgrid.plans import rasters, updates
from wellgrid.plans.shared_sql import VALID_PIXELS
from wellgrid.sources.geotiff import GeoTiffScan, read_raster_files
from wellgrid.sources.tiff_blocks import DECOMPRESSORS

SMALL_BAND = np.array([[1, 2, 255], [4, 255, 3]], np.uint8)
SMALL_BAND_CELLS = [
    (-99.5, 39.5, 1),
    (-98.5, 39.5, 2),
    (-99.5, 38.5, 4),
    (-97.5, 38.5, 3),
]
CELL_COLUMNS = ["longitude", "latitude", "lithium_category"]


def create_scan(spark, files, **options):
    rows = [(i, f"{i}.tif", "public", None, content) for i, content in enumerate(files)]
    return GeoTiffScan(table(spark, "raster_files", rows), **options)


def test_all_tiff_layouts_decode_to_same_pixels(spark):
    band = np.random.default_rng(0).integers(0, 200, (21, 37))
    layouts = [
        {"strip_rows": 4},
        {"strip_rows": 999, "bands": 2},
        {"tile": (16, 16)},
        {"tile": (16, 32), "bands": 3, "planar": True, "big": True},
    ]
    files = [
        build_geotiff(
            band.astype(dtype), order=byte_order, compression=compression, **layout
        )
        for dtype in ("u1", "i2", "f4")
        for byte_order in "<>"
        for compression in (1, 5, 8)
        for layout in layouts
    ]
    files += [
        build_geotiff(
            band.astype(dtype), order=">", compression=5, differenced=True, bands=2
        )
        for dtype in ("u1", "i2", "u4")
    ]
    pixels_df = create_scan(spark, files, pixels_per_batch=1100).pixels()
    counts_df = pixels_df.groupBy("pixel_row", "pixel_col", "pixel_value").count()
    assert_same_rows(
        counts_df, [(*index, float(v), len(files)) for index, v in np.ndenumerate(band)]
    )


def test_decodes_long_lzw_strip_across_code_table_resets(spark):
    band = np.random.default_rng(1).integers(0, 256, (150, 150), np.uint8)
    pixels_df = create_scan(
        spark, [build_geotiff(band, compression=5, strip_rows=150)]
    ).pixels()
    decoded_df = pixels_df.select("pixel_row", "pixel_col", "pixel_value")
    assert_same_rows(
        decoded_df, [(*index, float(value)) for index, value in np.ndenumerate(band)]
    )


def test_cell_coordinates_are_pixel_centres(spark):
    float_band = np.array([[2.9, NAN, -9999.9, -3.4e38, 5]], np.float32)
    files = [
        build_geotiff(SMALL_BAND, nodata=255),
        build_geotiff(
            SMALL_BAND,
            (1.0, 0.0, -99.5, 0.0, -1.0, 39.5),
            None,
            255,
            places_centres=True,
        ),
        build_geotiff(float_band, (1.0, 0.5, 0.0, 0.25, -1.0, 0.0), nodata=-9999.9),
        build_geotiff(SMALL_BAND[:1, :1], (2.0, 0.0, -1.0, 0.0, -2.0, 1.0), epsg=5070),
        build_geotiff(SMALL_BAND, epsg=32767),
        build_geotiff(np.zeros((2, 2), np.uint8), nodata=0),
    ]
    expected = [(file_id, *cell) for file_id in (0, 1) for cell in SMALL_BAND_CELLS]
    expected += [(2, 0.75, -0.375, 2), (2, 4.75, 0.625, 5), (3, -96.0, 23.0, 1)]
    scan = create_scan(spark, files)
    assert_same_rows(scan.cells().select("file_id", *CELL_COLUMNS), expected)
    assert_same_rows(
        scan.inventory().select("file_id", "status", "crs", "nodata", "valid_pixels"),
        [
            (0, "ok", "EPSG:4326", 255.0, 4),
            (1, "ok", None, 255.0, 4),
            (2, "ok", "EPSG:4326", -9999.9, 2),
            (3, "ok", "EPSG:5070", None, 1),
            (4, "unknown_crs", "EPSG:32767", None, 6),
            (5, "ok", "EPSG:4326", 0.0, 0),
        ],
    )


def test_identifies_user_defined_crs_from_projection_parameters(spark):
    geo_keys = [
        1,
        1,
        0,
        10,
        2048,
        0,
        1,
        4269,
        3072,
        0,
        1,
        32767,
        3075,
        0,
        1,
        11,
        3076,
        0,
        1,
        9001,
    ]
    geo_keys += [field for i in range(6) for field in (3078 + i, 34736, 1, i)]
    files = [
        build_geotiff(
            SMALL_BAND,
            extra_tags={
                34735: ("H", geo_keys),
                34736: ("d", [29.5, 45.5, origin_lon, 23, 0, 0]),
            },
        )
        for origin_lon in (-96, -120)
    ]
    crs_df = create_scan(spark, files).files().select("file_id", "crs")
    assert_same_rows(crs_df, [(0, "EPSG:5070"), (1, "EPSG:32767")])


@pytest.mark.usefixtures("at_both_scales")
def test_corrupt_files_are_rejected_and_yield_no_pixels(spark):
    # These files are intentionally corrupted for this test.
    valid_tiff = build_geotiff(np.ones((6, 3), np.uint8), compression=8, nodata=255)
    truncated_tiffs = [valid_tiff[:length] for length in range(len(valid_tiff))]
    bad_strip_tiff = valid_tiff[:10] + b"\xff\xff\xff" + valid_tiff[13:]
    corrupt_files = [*truncated_tiffs, bad_strip_tiff, b"<html></html>"]
    scan = create_scan(spark, [valid_tiff, *corrupt_files], pixels_per_batch=6)
    assert to_tuples(scan.pixels().groupBy("file_id").count()) == [(0, 18)]
    rejected_df = scan.rejected().filter("status = 'damaged' AND reason IS NOT NULL")
    assert rejected_df.count() == len(corrupt_files)


def test_scan_tolerates_corrupt_headers(spark):
    # Each file is intentionally corrupted for this test.
    valid_tiff = build_geotiff(SMALL_BAND, compression=5, nodata=255)
    rng = random.Random(0)
    files = []
    for _ in range(3000):
        corrupt_tiff = bytearray(valid_tiff)
        corrupt_tiff[rng.randrange(len(valid_tiff))] = rng.choice(
            [0, 1, 2, 9, 11, 12, 16, 127, 255]
        )
        files.append(bytes(corrupt_tiff))
    assert create_scan(spark, files).inventory().count() == len(files)


def test_unsupported_encoding_is_not_reported_as_damaged(spark):
    scan = create_scan(
        spark,
        [
            build_geotiff(SMALL_BAND, compression=7),
            build_geotiff(SMALL_BAND, extra_tags={317: ("H", [3])}),
        ],
    )
    assert_same_rows(
        scan.rejected().select("file_id", "status"),
        [(0, "unsupported"), (1, "unsupported")],
    )
    assert scan.pixels().count() == 0


@pytest.mark.parametrize("values", [1, 2, 5, 256])
def test_lzw_decoder_handles_all_code_widths_and_repeated_clear_codes(values):
    band = np.random.default_rng(values).integers(
        values, size=(300, 400), dtype=np.uint8
    )
    tiff = build_geotiff(band, compression=5, strip_rows=300)
    assert DECOMPRESSORS[5](tiff[8:]) == band.tobytes()


def test_reads_small_and_large_rasters_via_hadoop(spark, tmp_path, mounted):
    tiff = build_geotiff(SMALL_BAND, nodata=255)
    write_files(
        tmp_path / "sheets",
        {"small_dom.tif": tiff, "large_pub.tif": tiff + bytes(17 * 2**20)},
    )
    cells_df = GeoTiffScan(read_raster_files(spark, f"{mounted}/sheets")).cells()
    expected = [
        (well_type, *cell)
        for well_type in ("domestic", "public")
        for cell in SMALL_BAND_CELLS
    ]
    assert_same_rows(cells_df.select("well_type", *CELL_COLUMNS), expected)


def test_directory_scan_includes_empty_raster_files(spark, tmp_path):
    tiff = build_geotiff(SMALL_BAND, nodata=255, strip_rows=1)
    files = {
        "a+b 1_dom.tif": tiff,
        "b_pub.tif": tiff,
        "c d_pub.tif": b"",
        "notes.txt": b"x",
    }
    input_dir = write_files(tmp_path / "map sheets", files)
    scan = GeoTiffScan(read_raster_files(spark, input_dir), 3)
    expected = [
        (well_type, *cell)
        for well_type in ("domestic", "public")
        for cell in SMALL_BAND_CELLS
    ]
    assert_same_rows(scan.cells().select("well_type", *CELL_COLUMNS), expected)
    assert_same_rows(
        scan.files().select("file_name", "status"),
        [("a+b 1_dom.tif", "ok"), ("b_pub.tif", "ok"), ("c d_pub.tif", "damaged")],
    )


def test_decoded_rasters_match_java_imageio(spark, data_dir):
    java = spark._jvm.java
    pixels_by_file = brute_force.group_by_first_column(
        sorted(to_tuples(rasters.raster_scan(spark, data_dir)))
    )
    inventory = {
        f.file_id: f for f in rasters.raster_file_inventory(spark, data_dir).collect()
    }
    assert pixels_by_file.keys() == {
        i for i, row in inventory.items() if row.status != "damaged"
    }
    for file in read_table_rows(data_dir, "raster_files"):
        metadata = inventory[file["file_id"]]
        if metadata.status == "damaged":
            continue
        image = spark._jvm.javax.imageio.ImageIO.read(
            java.io.ByteArrayInputStream(file["tiff"])
        )
        assert (image.getWidth(), image.getHeight()) == (
            metadata.width,
            metadata.height,
        )
        pixel_count = metadata.width * metadata.height
        samples = spark.sparkContext._gateway.new_array(spark._jvm.double, pixel_count)
        image.getRaster().getSamples(0, 0, metadata.width, metadata.height, 0, samples)
        expected = np.array(java.util.Arrays.toString(samples)[1:-1].split(","), float)
        np.testing.assert_array_equal(
            [value for *_, value in pixels_by_file[metadata.file_id]], expected
        )
        assert metadata.valid_pixels == np.sum(
            (abs(expected) < 2**31) & (expected != metadata.nodata)
        )


def test_streaming_extraction_log_matches_batch_aggregates(spark, data_dir):
    cells_df = rasters.extract_raster_cells(spark, data_dir).select(
        "file_id", *CELL_COLUMNS
    )
    cells_by_file = brute_force.group_by_first_column(to_tuples(cells_df))
    expected = []
    for file in rasters.raster_file_inventory(spark, data_dir).collect():
        file_cells = cells_by_file[file.file_id]
        assert len(file_cells) == (file.valid_pixels if file.status == "ok" else 0)
        class_counts = Counter(category for *_, category in file_cells)
        bounds = [
            agg((c[axis] for c in file_cells), default=None)
            for axis in (0, 1)
            for agg in (min, max)
        ]
        counts = [len(file_cells), *(class_counts[k] for k in (1, 2, 3, 4))]
        expected.append((file.file_id, file.status, *counts, *bounds))
    assert_same_rows(updates.stream_raster_extraction(spark, data_dir), expected)


@pytest.mark.usefixtures("at_both_scales")
def test_connected_components_of_path_and_star_graphs(spark):
    path_nodes = random.Random(0).sample(range(200), 200)
    edges = [*zip(path_nodes, path_nodes[1:]), *((1000, n) for n in range(1001, 1100))]
    edges += [(2000, 2001), (2001, 2000), (3000, 3000), (None, 4000)]
    components_df = connected_components(create_df(spark, "a long, b long", edges))
    nodes_by_component = brute_force.group_by_first_column(
        to_tuples(components_df.select("component", "node"))
    )
    actual = sorted(
        sorted(node for (node,) in nodes) for nodes in nodes_by_component.values()
    )
    assert actual == [list(range(200)), list(range(1000, 1100)), [2000, 2001]]


@pytest.mark.usefixtures("at_both_scales")
def test_patches_are_merged_across_block_boundaries(spark):
    rng = random.Random(2)
    pixel_keys = [
        (raster_id, row, col)
        for raster_id in (1, 2)
        for row in range(23)
        for col in range(30)
    ]
    class_by_pixel = {
        key: rng.choice([1, 1, 1, 5]) for key in pixel_keys if rng.random() < 0.9
    }
    schema = "raster_id long, pixel_row int, pixel_col int, lithium_category int"
    pixels_df = create_df(
        spark, schema, [(*key, category) for key, category in class_by_pixel.items()]
    )
    assert_same_rows(
        find_class_patches(pixels_df, block_size=4),
        brute_force.flood_fill_patches(class_by_pixel),
    )


def test_stored_raster_patches_match_flood_fill(spark, data_dir):
    _, pixels = run_sql(
        data_dir,
        f"SELECT raster_id, pixel_row, pixel_col, lithium_category FROM {VALID_PIXELS}",
    )
    expected = brute_force.flood_fill_patches({pixel[:3]: pixel[3] for pixel in pixels})
    assert_same_rows(rasters.raster_class_patches(spark, data_dir), expected)


@pytest.mark.usefixtures("at_both_scales")
def test_confusion_matrix_joins_samples_to_all_rasters_of_same_well_type(spark):
    raster_rows = [
        (1, "public", 3, 2, NORTH_UP_AFFINE, "EPSG:4269", 255.0),
        (2, "public", 1, 1, (4e6, 0.0, -2e6, 0.0, -4e6, 4e6), "EPSG:5070"),
        (3, "domestic", 1, 1, (0.001, 0.0, -99.5005, 0.0, -0.001, 39.5005)),
        (4, "domestic", 3, 2, NORTH_UP_AFFINE, "LOCAL"),
    ]
    pixels = [
        (1, 0, 0, 1.0),
        (1, 0, 1, 255.0),
        (2, 0, 0, 4.9),
        (3, 0, 0, 2.0),
        (4, 0, 1, 3.0),
    ]
    wells = [
        (1, "public", -99.5, 39.5, 2.0),
        (1, "public", -99.5, 39.5, 2.0),
        (2, "public", -98.5, 39.5, 12.0),
        (3, "domestic", -99.5, 39.5, 5.0),
        (4, "domestic", -98.5, 39.5, 5.0),
        (5, None, -99.5, 39.5, 50.0),
        (6, "public", 39.5, -99.5, 2.0),
        (7, "public", NAN, 39.5, 2.0),
        (8, "public", -99.5, 39.5, NAN),
    ]
    samples = [
        (i, i, well_type, x, y, None, None, None, None, lithium)
        for i, well_type, x, y, lithium in wells
    ]
    inputs = zip(("well_samples", "rasters", "pixels"), (samples, raster_rows, pixels))
    assert_same_rows(
        build_confusion_matrix(*(table(spark, name, rows) for name, rows in inputs)),
        [
            ("public", 1, 1, 1),
            ("public", 1, 4, 1),
            ("public", 3, 4, 1),
            ("public", 1, None, 1),
            ("domestic", 2, 2, 1),
            ("domestic", 2, None, 1),
            (None, 4, None, 1),
        ],
    )
