"""Mosaic raster sheets of any CRS and resolution into one classified equal-area grid."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellgrid.functions.affine import grid_to_map, map_to_grid, pixel_centre
from wellgrid.functions.projections import EQUAL_AREA_CRS
from wellgrid.operators.cells import classify_pixels
from wellgrid.operators.lookup import LookupTable
from wellgrid.operators.reproject import from_degrees, to_degrees
from wellgrid.runtime import projection_barrier, repartition_for_fanout

_GRID_KEYS = ["grid_x", "grid_y"]
_PIXEL_KEYS = ["file_id", "pixel_row", "pixel_col"]
# A sheet's outline curves when reprojected. With this many segments per side, the deviation between
# sample points is far smaller than the bounding box margin.
_OUTLINE_STEPS = 64


def mosaic(pixels: DataFrame, sheets: DataFrame, cell_size: float) -> DataFrame:
    """Return the latest sheet's majority class per well type and grid cell of ``cell_size`` metres.

    A valid pixel counts once in each grid cell that contains its centre or whose centre it
    contains. This downsamples fine sheets and upsamples coarse ones without gaps. ``votes`` is the
    pixel count from the latest sheet with data in the cell, ordered by ``modified_at`` and then
    ``file_id``. Ties between classes resolve to the lowest class.

    ``sheets`` needs those two columns plus ``well_type``, ``width``, ``height``, ``affine`` and
    ``crs``.
    """
    classified = classify_pixels(pixels).select(
        *_PIXEL_KEYS, "affine", "crs", "lithium_category"
    )
    centre_pixels = LookupTable(_pixels_at_centres(sheets, cell_size)).join(
        classified, _PIXEL_KEYS
    )
    extra_votes = _with_grid_index(centre_pixels, cell_size).filter(
        "grid_x != other_x OR grid_y != other_y"
    )
    votes = _with_grid_index(classified, cell_size).select(
        "file_id", *_GRID_KEYS, "lithium_category"
    )
    votes = votes.union(
        extra_votes.select("file_id", "other_x", "other_y", "lithium_category")
    )
    majority_classes = (
        votes.groupBy(*votes.columns)
        .count()
        .groupBy("file_id", *_GRID_KEYS)
        .agg(
            F.expr("sum(count) AS votes"),
            F.expr(
                "min(struct(-count, lithium_category)).lithium_category AS lithium_category"
            ),
        )
    )
    latest = (
        LookupTable(sheets.select("file_id", "well_type", "modified_at"))
        .join(majority_classes, ["file_id"])
        .groupBy("well_type", *_GRID_KEYS)
        .agg(
            F.expr(
                "max(struct(modified_at, file_id, votes, lithium_category)) AS newest"
            )
        )
    )
    return _with_grid_centre(latest, cell_size).selectExpr(
        "well_type",
        *_GRID_KEYS,
        "x AS longitude",
        "y AS latitude",
        "newest.* EXCEPT (modified_at)",
    )


def _to_equal_area(points: DataFrame) -> DataFrame:
    """Reproject ``x`` and ``y`` to equal-area metres, keeping exact values if already in that CRS."""
    with_original = points.selectExpr(
        "*", f"if(crs = '{EQUAL_AREA_CRS}', struct(x, y), NULL) AS exact"
    )
    geographic = projection_barrier(to_degrees(with_original, ("x", "y"))).withColumn(
        "crs", F.lit(EQUAL_AREA_CRS)
    )
    exact_coords = {axis: F.coalesce(f"exact.{axis}", axis) for axis in "xy"}
    return from_degrees(geographic, ("x", "y")).withColumns(exact_coords)


def _with_grid_index(pixels: DataFrame, cell_size: float) -> DataFrame:
    centres = pixels.withColumns(
        dict(zip("xy", pixel_centre("pixel_row", "pixel_col")))
    )
    projected = _to_equal_area(centres.drop("affine", "pixel_row", "pixel_col"))
    return projected.selectExpr(
        "*", *(f"int(floor({axis} / {cell_size}D)) AS grid_{axis}" for axis in "xy")
    )


def _with_grid_centre(grid_cells: DataFrame, cell_size: float) -> DataFrame:
    """Add each grid cell's centre in degrees, as ``x`` and ``y``."""
    centre_exprs = (f"(grid_{axis} + 0.5D) * {cell_size}D AS {axis}" for axis in "xy")
    centres = grid_cells.selectExpr("*", *centre_exprs, f"'{EQUAL_AREA_CRS}' AS crs")
    return to_degrees(centres, ("x", "y")).drop("crs")


def _pixels_at_centres(sheets: DataFrame, cell_size: float) -> DataFrame:
    """Return pixels containing a grid cell's centre, with its index as ``other_x``, ``other_y``."""
    side_offsets = f"0, step, {_OUTLINE_STEPS}, step, step, 0, step, {_OUTLINE_STEPS}"
    outline = sheets.selectExpr(
        "*", f"explode(sequence(0, {_OUTLINE_STEPS})) AS step"
    ).selectExpr("*", f"stack(4, {side_offsets}) AS (down, across)")
    points = grid_to_map(
        f"down / {_OUTLINE_STEPS} * height", f"across / {_OUTLINE_STEPS} * width"
    )
    outline = _to_equal_area(
        outline.withColumns(dict(zip("xy", points))).select("file_id", "crs", "x", "y")
    )

    def build_index_range(axis: str) -> str:
        margin = f"greatest(max(x) - min(x), max(y) - min(y)) / {_OUTLINE_STEPS}"
        lower = f"min({axis}) - {margin}"
        upper = f"max({axis}) + {margin}"
        return f"sequence(int(floor(({lower}) / {cell_size}D)), int(floor(({upper}) / {cell_size}D))) AS {axis}s"

    bboxes = outline.groupBy("file_id").agg(
        *(F.expr(build_index_range(axis)) for axis in "xy")
    )
    grid_rows = bboxes.join(sheets, "file_id").selectExpr(
        "file_id",
        "width",
        "height",
        "affine",
        "crs AS own_crs",
        "xs",
        "explode(ys) AS grid_y",
    )
    grid_cells = repartition_for_fanout(grid_rows, "file_id", "grid_y").selectExpr(
        "* EXCEPT (xs)", "explode(xs) AS grid_x"
    )
    centres = from_degrees(
        projection_barrier(_with_grid_centre(grid_cells, cell_size)).withColumnRenamed(
            "own_crs", "crs"
        ),
        ("x", "y"),
    )
    return (
        projection_barrier(centres)
        .withColumns(dict(zip(("down", "across"), map_to_grid("x", "y"))))
        .filter("down >= 0 AND down < height AND across >= 0 AND across < width")
        .selectExpr(
            "file_id",
            "int(down) pixel_row",
            "int(across) pixel_col",
            "grid_x other_x",
            "grid_y other_y",
        )
    )
