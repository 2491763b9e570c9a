"""Brute-force reference implementations used to verify the library's results."""

import csv
import math
import re
from collections import defaultdict
from fractions import Fraction
from types import SimpleNamespace

import numpy as np

NULL_MARKERS = {"", "NA", "N/A", "n/a", "#N/A", "NULL", "null", "NaN", "nan", "None"}


def ring_edges(rings):
    return [
        (a, b) for ring in rings or [] for a, b in zip(ring, [*ring[1:], *ring[:1]])
    ]


def contains(rings, x, y):
    """Test point-in-polygon with the even-odd rule in exact arithmetic, excluding the boundary."""
    if x is None or y is None or not math.isfinite(x + y):
        return False
    inside = False
    for (x1, y1), (x2, y2) in ring_edges(rings):
        if not min(y1, y2) <= y <= max(y1, y2):
            continue
        if y1 == y2:
            if min(x1, x2) <= x <= max(x1, x2):
                return False
            continue
        x1, y1, x2, y2 = map(Fraction, (x1, y1, x2, y2))
        crossing_x = x1 + (x2 - x1) * (Fraction(y) - y1) / (y2 - y1)
        if crossing_x == x:
            return False
        inside ^= crossing_x > x and y < max(y1, y2)
    return inside


def distance_to_boundary(rings, x, y):
    point, distances = complex(x, y), []
    for start, end in ring_edges(rings):
        a, b = complex(*start), complex(*end)
        t = 0 if a == b else min(1, max(0, ((point - a) / (b - a)).real))
        distances.append(abs(point - a - t * (b - a)))
    return min(distances, default=math.inf)


def signed_area(polygon):
    return (
        sum((x1 - x2) * (y1 + y2) for (x1, y1), (x2, y2) in ring_edges([polygon])) / 2
    )


def intersection_area(polygon, convex):
    """Return the intersection area of a simple and a convex polygon (Sutherland-Hodgman)."""
    for (ax, ay), (bx, by) in ring_edges(
        [convex if signed_area(convex) > 0 else convex[::-1]]
    ):
        sides = [
            ((bx - ax) * (y - ay) - (by - ay) * (x - ax), (x, y)) for x, y in polygon
        ]
        polygon = []
        for (sp, p), (sq, q) in zip(sides, sides[1:] + sides[:1]):
            if sp >= 0:
                polygon.append(p)
            if sp * sq < 0:
                polygon.append(
                    tuple(u + (v - u) * sp / (sp - sq) for u, v in zip(p, q))
                )
    return abs(signed_area(polygon))


def flood_fill_patches(classes):
    """Return the 4-connected patches in a mapping from (raster, row, column) to class."""
    unvisited, patches = dict(classes), []
    for seed in sorted(classes):
        if unvisited.pop(seed, None) is None:
            continue
        cells = [seed]
        for raster, row, col in cells:
            for d_row, d_col in ((0, 1), (1, 0), (0, -1), (-1, 0)):
                neighbour = (raster, row + d_row, col + d_col)
                if unvisited.get(neighbour) == classes[seed]:
                    del unvisited[neighbour]
                    cells.append(neighbour)
        patches.append((*seed, classes[seed], len(cells)))
    return patches


def group_by_first_column(rows):
    """Group rows by their first column, collecting the remaining columns for each key."""
    groups = defaultdict(list)
    for key, *rest in rows:
        groups[key].append(rest)
    return groups


def fit_weighted_least_squares(observations):
    """Fit a weighted least-squares line to (x, y, w) observations using the design matrix."""
    x, y, w = np.array(observations, float).T
    design = np.column_stack([np.ones_like(x), x]) * np.sqrt(w)[:, None]
    estimates = np.linalg.lstsq(design, y * np.sqrt(w))[0]
    residuals = y * np.sqrt(w) - design @ estimates
    tss = w @ (y - np.average(y, weights=w)) ** 2
    return SimpleNamespace(
        x=x,
        y=y,
        w=w,
        n=len(x),
        design=design,
        estimates=estimates,
        errors=residuals,
        ssr=residuals @ residuals,
        total=tss,
        has_line=np.ptp(x) > 0,
        is_testable=np.ptp(x) > 0
        and np.ptp(y) > 0
        and residuals @ residuals > 1e-9 * tss,
    )


def number(text):
    if text is None or not re.fullmatch(
        r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text, re.A
    ):
        return None
    return float(text) if math.isfinite(float(text)) else None


def integer(text):
    return int(text) if re.fullmatch(r" *[+-]?\d+ *", text or "", re.A) else None


def parse_export(name, header, lines):
    """The headers and the records by line number of one export; None if it cannot be read."""
    raw_lines = [header.removeprefix(b"\xef\xbb\xbf"), *lines.values()]
    try:
        decoded_lines = [line.decode() for line in raw_lines]
    except UnicodeDecodeError:
        if name.endswith(".csv"):
            return None
        decoded_lines = [line.decode("latin-1") for line in raw_lines]
    headers, *rows = csv.reader(
        decoded_lines, delimiter="," if name.endswith(".csv") else "\t"
    )
    if not headers or any(len(row) > len(headers) for row in rows):
        return None
    records = {
        line: [None if v in NULL_MARKERS else v for v in row]
        + [None] * (len(headers) - len(row))
        for line, row in zip(lines, rows)
        if row
    }
    return [header.strip() for header in headers], records
