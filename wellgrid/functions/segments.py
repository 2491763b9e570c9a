"""Planar geometry helpers for points and edges that take and return SQL expressions.

An edge is a ``struct<x1, y1, x2, y2>`` oriented upward, so that ``y1 <= y2``.
"""

from __future__ import annotations


def orient_edge_upward(
    x1: str = "x1", y1: str = "y1", x2: str = "x2", y2: str = "y2"
) -> str:
    is_upward = f"{y1} <= {y2}"
    return (
        f"named_struct('x1', if({is_upward}, {x1}, {x2}), 'y1', least({y1}, {y2}), "
        f"'x2', if({is_upward}, {x2}, {x1}), 'y2', greatest({y1}, {y2}))"
    )


def side(edge: str, x: str, y: str) -> str:
    """Return the cross product: positive left of the edge's line, negative right of it, 0 on it."""
    return (
        f"(({edge}.x2 - {edge}.x1) * ({y} - {edge}.y1)"
        f" - ({edge}.y2 - {edge}.y1) * ({x} - {edge}.x1))"
    )


def ray_crossing_factor(edge: str, x: str, y: str) -> str:
    """Return -1 if the point's eastward ray crosses the edge, 0 if the point is on it, else 1.

    The product over all edges of a polygon is -1 if and only if the point is strictly inside it.
    An edge's upper endpoint is not a crossing, so a ray through a vertex is counted once.
    """
    return f"""
        CASE WHEN {y} < {edge}.y1 OR {y} > {edge}.y2 THEN 1D
             WHEN {y} < {edge}.y2 THEN -signum({side(edge, x, y)})
             WHEN {y} > {edge}.y1 THEN if({x} = {edge}.x2, 0D, 1D)
             ELSE if(({x} - {edge}.x1) * ({x} - {edge}.x2) <= 0, 0D, 1D) END"""


def interpolate_x(edge: str, y: str) -> str:
    """Return the x coordinate of the edge's line at ``y``, or null for a horizontal edge."""
    fraction = f"try_divide({y} - {edge}.y1, {edge}.y2 - {edge}.y1)"
    return f"({edge}.x1 + ({edge}.x2 - {edge}.x1) * {fraction})"


def _endpoint_orientations(line: str, edge: str) -> tuple[str, str]:
    return side(line, f"{edge}.x1", f"{edge}.y1"), side(
        line, f"{edge}.x2", f"{edge}.y2"
    )


def edges_cross(a: str, b: str) -> str:
    """Check whether two edges intersect at a single point interior to both."""
    return " AND ".join(
        f"signum({start}) * signum({end}) < 0"
        for start, end in (_endpoint_orientations(a, b), _endpoint_orientations(b, a))
    )


def clamp(value: str, lower: str, upper: str) -> str:
    """Clamp the value to ``[lower, upper]``. Null becomes ``upper``."""
    return f"greatest({lower}, least({upper}, {value}))"


def distance(edge: str, x: str, y: str) -> str:
    """Return the shortest distance from a point to the edge."""
    dx = f"({edge}.x2 - {edge}.x1)"
    dy = f"({edge}.y2 - {edge}.y1)"
    px = f"({x} - {edge}.x1)"
    py = f"({y} - {edge}.y1)"
    t = clamp(
        f"try_divide({px} * {dx} + {py} * {dy}, {dx} * {dx} + {dy} * {dy})", "0D", "1D"
    )
    return f"sqrt(pow({px} - {t} * {dx}, 2) + pow({py} - {t} * {dy}, 2))"
