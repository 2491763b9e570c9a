"""Raster affine transforms: x = a * col + b * row + c and y = d * col + e * row + f."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# (row, column) offsets of the corners of a unit square, in ring order.
CORNER_OFFSETS = ((0, 0), (0, 1), (1, 1), (1, 0))


def grid_to_map(row: str, col: str, affine: str = "affine") -> tuple[Column, Column]:
    """Convert a raster position to map (x, y). Integer positions are upper-left pixel corners."""
    return (
        F.expr(f"{affine}.a * ({col}) + {affine}.b * ({row}) + {affine}.c"),
        F.expr(f"{affine}.d * ({col}) + {affine}.e * ({row}) + {affine}.f"),
    )


def pixel_centre(row: str, col: str, affine: str = "affine") -> tuple[Column, Column]:
    return grid_to_map(f"{row} + 0.5D", f"{col} + 0.5D", affine)


def map_to_grid(x: str, y: str, affine: str = "affine") -> tuple[Column, Column]:
    """Convert map coordinates to a fractional raster (row, column)."""
    dx = f"({x} - {affine}.c)"
    dy = f"({y} - {affine}.f)"
    determinant = f"{affine}.a * {affine}.e - {affine}.b * {affine}.d"
    return (
        F.expr(f"try_divide({affine}.a * {dy} - {affine}.d * {dx}, {determinant})"),
        F.expr(f"try_divide({affine}.e * {dx} - {affine}.b * {dy}, {determinant})"),
    )
