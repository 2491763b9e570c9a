"""Compute the exact fraction of each pixel covered by each zone.

Pixels are equi-joined to the zones' trapezoids on the tile key, and each pixel-trapezoid overlap is
computed in closed form.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellgrid.functions import segments
from wellgrid.functions.affine import CORNER_OFFSETS, grid_to_map
from wellgrid.functions.segments import clamp
from wellgrid.operators.lookup import LookupTable
from wellgrid.operators.polygons import label_columns
from wellgrid.operators.reproject import to_degrees
from wellgrid.operators.trapezoids import Grid, decompose_zones
from wellgrid.runtime import projection_barrier

_CORNER_COLUMNS = [(f"x{i}", f"y{i}") for i in range(len(CORNER_OFFSETS))]
# Sums below this are rounding noise from pixels that are near a zone but do not overlap it.
_EPSILON = 1e-9


def compute_pixel_weights(
    pixels: DataFrame,
    zones: DataFrame,
    by: Sequence[str],
    tile_size: float | None = None,
) -> DataFrame:
    """Sum pixel coverage fractions into ``pixel_weight``, grouped by zone and ``by``.

    ``pixels`` must have ``pixel_row``, ``pixel_col``, ``affine`` and ``crs``. A pixel's footprint
    is the quadrilateral formed by its corners in degrees.
    """
    label_cols = label_columns(zones)
    grid, trapezoids = decompose_zones(zones, tile_size)
    # To avoid duplicates, match a run of interior tiles only in the westernmost shared tile.
    bboxes_intersect = F.expr(f"""
        north > low AND south < high AND tile_col = greatest(from_col, floor(west / {grid.side}))
        AND east > least(left_low, left_high) AND west < greatest(right_low, right_high)
    """)
    trapezoid_lookup = LookupTable(_trapezoid_corners(trapezoids, label_cols, grid))
    pairs = trapezoid_lookup.join(
        _pixel_footprints(pixels, by, grid), ["_tile"], where=bboxes_intersect
    )
    weights = (
        _overlap_fractions(pairs)
        .groupBy(*label_cols, *by)
        .agg(F.expr("sum(fraction) AS pixel_weight"))
    )
    return weights.filter(f"pixel_weight > {_EPSILON}")


def _trapezoid_corners(
    trapezoids: DataFrame, label_cols: list[str], grid: Grid
) -> DataFrame:
    """Compute each trapezoid's corner x coordinates. A run of interior tiles is one rectangle."""
    west = f"from_col * {grid.side}"
    east = f"(to_col + 1) * {grid.side}"
    corners = []
    for edge, default_x in (("left", west), ("right", east)):
        for y_bound in ("low", "high"):
            x = f"coalesce({segments.interpolate_x(f'_{edge}', f'_{y_bound}')}, {default_x})"
            corners.append(f"{clamp(x, west, east)} AS {edge}_{y_bound}")
    return trapezoids.selectExpr(
        *label_cols, "_tile", "from_col", "_low low", "_high high", *corners
    )


def _pixel_footprints(pixels: DataFrame, by: Sequence[str], grid: Grid) -> DataFrame:
    """Return each pixel's corners, bounding box and signed area, per tile the box intersects."""
    pixels = pixels.select(*by, "pixel_row", "pixel_col", "affine", "crs")
    for coord_cols, (row_offset, col_offset) in zip(_CORNER_COLUMNS, CORNER_OFFSETS):
        corner = dict(
            zip(
                coord_cols,
                grid_to_map(f"pixel_row + {row_offset}D", f"pixel_col + {col_offset}D"),
            )
        )
        pixels = projection_barrier(to_degrees(pixels.withColumns(corner), coord_cols))
    xs, ys = (", ".join(names) for names in zip(*_CORNER_COLUMNS))
    footprints = pixels.selectExpr(
        *by,
        *chain(*_CORNER_COLUMNS),
        f"least({xs}) AS west",
        f"greatest({xs}) AS east",
        f"least({ys}) AS south",
        f"greatest({ys}) AS north",
        "((x2 - x0) * (y3 - y1) - (x3 - x1) * (y2 - y0)) / 2 AS area",
    )

    def explode_tile_range(start: str, end: str, min_index: int, max_index: int) -> str:
        bounds = (
            clamp(f"floor({v} / {grid.side})", f"{min_index}L", f"{max_index}L")
            for v in (start, end)
        )
        return f"explode(sequence({', '.join(bounds)}))"

    return (
        footprints.selectExpr(
            "*",
            f"{explode_tile_range('south', 'north', grid.first_row, grid.last_row)} tile_row",
        )
        .selectExpr(
            "*",
            f"{explode_tile_range('west', 'east', grid.first_col, grid.last_col)} tile_col",
        )
        .select(*footprints.columns, "tile_col", grid.tile())
    )


def _overlap_fractions(pairs: DataFrame) -> DataFrame:
    """Return rows whose ``fraction`` values sum to each pixel's coverage by each trapezoid.

    By Green's theorem, the overlap is a line integral along the pixel boundary of the trapezoid's
    width west of each point, with respect to y. Each side of the pixel contributes one term. A
    fully contained pixel, the common case on a fine raster, yields a single 1 instead.
    """
    sides = ", ".join(
        f"struct({xa} AS x1, {ya} AS y1, {xb} AS x2, {yb} AS y2)"
        for (xa, ya), (xb, yb) in zip(
            _CORNER_COLUMNS, [*_CORNER_COLUMNS[1:], _CORNER_COLUMNS[0]]
        )
    )
    is_contained = """
        south >= low AND north <= high
        AND west >= greatest(left_low, left_high) AND east <= least(right_low, right_high)"""
    terms = pairs.selectExpr(
        "*", f"explode_outer(if({is_contained}, NULL, array({sides}))) AS side"
    )
    clipped = terms.selectExpr(
        "*",
        f"{clamp('side.y1', 'low', 'high')} AS y_from",
        f"{clamp('side.y2', 'low', 'high')} AS y_to",
    ).filter("side IS NULL OR y_from != y_to")
    # Signed eastward offset of each endpoint from the trapezoid's left and right edges.
    with_offsets = clipped.selectExpr(
        "*",
        *(
            f"{segments.interpolate_x('side', f'y_{end}')} - {edge}_low"
            f" - ({edge}_high - {edge}_low) * (y_{end} - low) / (high - low) AS {edge}_{end}"
            for edge in ("left", "right")
            for end in ("from", "to")
        ),
    )

    def mean_positive_offset(edge: str) -> str:
        """Return SQL for the mean of max(0, d) as d varies linearly between endpoint offsets."""
        a, b = f"{edge}_from", f"{edge}_to"
        numerator = f"pow(greatest({a}, 0D) + greatest({b}, 0D), 2)"
        return f"coalesce(try_divide({numerator}, 2 * (abs({a}) + abs({b}))), 0D)"

    term = f"(y_to - y_from) * ({mean_positive_offset('left')} - {mean_positive_offset('right')})"
    return with_offsets.selectExpr(
        "*", f"if(side IS NULL, 1D, try_divide({term}, area)) AS fraction"
    )
