"""Look up the mapped class at point locations, across any number of rasters of any size.

Each raster is indexed in a grid whose tiles are just larger than its extent, so it overlaps only a
few tiles. A point then probes one tile per tile size in use instead of scanning every raster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellgrid.functions.affine import CORNER_OFFSETS, grid_to_map, map_to_grid
from wellgrid.functions.projections import GEOGRAPHIC_CRS_CODES, PROJECTIONS
from wellgrid.operators.cells import classify_pixels, locate_cells, join_raster_metadata
from wellgrid.operators.lookup import LookupTable
from wellgrid.operators.reproject import from_degrees, is_supported_crs
from wellgrid.runtime import projection_barrier
from wellgrid.storage import checkpoint

_LOCATION_KEYS = ["well_type", "longitude", "latitude"]
_TILE_KEYS = ["well_type", "crs", "tile_size", "tile_row", "tile_col"]
_PIXEL_KEYS = ["raster_id", "pixel_row", "pixel_col"]
_BLOCK_KEYS = ["raster_id", "block_row", "block_col"]
# A pixel's 8 x 8 block, and its bit index in that block's 64-bit bitmap.
_BLOCK_POSITION_EXPRS = [
    "shiftright(pixel_row, 3) AS block_row",
    "shiftright(pixel_col, 3) AS block_col",
    "(pixel_row & 7) * 8 + (pixel_col & 7) AS bit",
]
_TILE_TOLERANCE = 1e-6


def with_mapped_class(
    points: DataFrame, rasters: DataFrame, pixels: DataFrame
) -> DataFrame:
    """Join each point to the ``mapped_category`` of every valid pixel of its well type covering it.

    Unmatched points appear once, with a null category.
    """
    point_pixels = checkpoint(
        _locate_pixels(points.select(*_LOCATION_KEYS).distinct(), rasters)
    )
    matched_pixels = LookupTable(point_pixels.select(*_PIXEL_KEYS).distinct()).join(
        pixels, _PIXEL_KEYS, "left_semi"
    )
    classified = classify_pixels(
        LookupTable(matched_pixels).join(point_pixels, _PIXEL_KEYS)
    )
    mapped_classes = classified.selectExpr(
        *_LOCATION_KEYS, "lithium_category AS mapped_category"
    )
    return LookupTable(mapped_classes).join(points, _LOCATION_KEYS, "left")


def find_class_conflicts(rasters: DataFrame, pixels: DataFrame) -> DataFrame:
    """Pair each cell with valid pixels of a different class at its location in other rasters.

    Only rasters of the same well type are compared. Cells probe per-class bitmaps, so pairs that
    agree are never materialised. If the bitmaps are too large to broadcast, only cells that
    overlap a second raster are shuffled.
    """
    cells = locate_cells(join_raster_metadata(pixels, rasters), *_PIXEL_KEYS)
    locations = projection_barrier(
        cells.select(
            *_LOCATION_KEYS, F.struct(*_PIXEL_KEYS, "lithium_category").alias("own")
        )
    )
    overlaps = (
        _locate_pixels(locations, rasters)
        .filter("raster_id != own.raster_id")
        .drop("nodata")
    )
    is_conflict = F.expr(
        "lithium_category != own.lithium_category AND getbit(bitmap, bit) = 1"
    )
    conflicts = LookupTable(_build_class_bitmaps(rasters, pixels)).join(
        projection_barrier(overlaps).selectExpr("*", *_BLOCK_POSITION_EXPRS),
        _BLOCK_KEYS,
        where=is_conflict,
    )
    return conflicts.selectExpr(
        *(f"own.{name}" for name in _PIXEL_KEYS),
        *_LOCATION_KEYS,
        "own.lithium_category",
        "raster_id AS other_raster_id",
        "pixel_row AS other_row",
        "pixel_col AS other_col",
        "lithium_category AS other_category",
    )


def _build_class_bitmaps(rasters: DataFrame, pixels: DataFrame) -> DataFrame:
    """Build a ``bitmap`` of valid pixels for each block and class."""
    valid_pixels = classify_pixels(
        join_raster_metadata(pixels, rasters.select("raster_id", "nodata"))
    )
    return (
        valid_pixels.selectExpr("raster_id", "lithium_category", *_BLOCK_POSITION_EXPRS)
        .groupBy(*_BLOCK_KEYS, "lithium_category")
        .agg(F.expr("bit_or(shiftleft(1L, bit)) AS bitmap"))
    )


def _explode_raster_tiles(rasters: DataFrame) -> DataFrame:
    corners = [
        grid_to_map(f"{row_offset} * height", f"{col_offset} * width")
        for row_offset, col_offset in CORNER_OFFSETS
    ]
    xs, ys = zip(*corners)
    is_projected = F.col("crs").isin(*PROJECTIONS)
    raster_bounds = (
        rasters.filter(is_supported_crs())
        .filter("width > 0 AND height > 0")
        .withColumns(
            {
                "crs": F.when(is_projected, F.col("crs")).otherwise(
                    GEOGRAPHIC_CRS_CODES[0]
                ),
                "west": F.least(*xs),
                "east": F.greatest(*xs),
                "south": F.least(*ys),
                "north": F.greatest(*ys),
            }
        )
        .selectExpr(
            "*", "pow(2, ceil(log2(greatest(east - west, north - south)))) AS tile_size"
        )
    )

    def explode_tile_range(start: str, end: str) -> str:
        first = f"{start} / tile_size - {_TILE_TOLERANCE}"
        last = f"{end} / tile_size + {_TILE_TOLERANCE}"
        return f"explode(sequence(floor({first}), floor({last})))"

    return (
        raster_bounds.selectExpr(
            "*", f"{explode_tile_range('south', 'north')} AS tile_row"
        )
        .selectExpr("*", f"{explode_tile_range('west', 'east')} AS tile_col")
        .select(*_TILE_KEYS, "raster_id", "affine", "width", "height", "nodata")
    )


def _locate_pixels(locations: DataFrame, rasters: DataFrame) -> DataFrame:
    tile_index = LookupTable(_explode_raster_tiles(rasters))
    # Tile sizes are powers of two, so each set stays small regardless of the number of rasters.
    tile_sizes = tile_index.rows.groupBy("well_type", "crs").agg(
        F.expr("collect_set(tile_size) AS sizes")
    )
    locations_by_crs = LookupTable(tile_sizes).join(locations, ["well_type"])
    projected = from_degrees(
        locations_by_crs.selectExpr("*", "longitude x", "latitude y"), ("x", "y")
    )
    probes = projected.selectExpr("*", "explode(sizes) AS tile_size").selectExpr(
        "* EXCEPT (sizes)",
        "floor(y / tile_size) AS tile_row",
        "floor(x / tile_size) AS tile_col",
    )
    row, col = map_to_grid("x", "y")
    return (
        tile_index.join(probes, _TILE_KEYS)
        .withColumns({"down": row, "across": col})
        .filter("down >= 0 AND down < height AND across >= 0 AND across < width")
        .selectExpr(
            *locations.columns,
            "raster_id",
            "nodata",
            "int(down) pixel_row",
            "int(across) pixel_col",
        )
    )
