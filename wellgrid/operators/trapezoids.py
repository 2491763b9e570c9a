"""Decompose zones into small trapezoids, each contained in one grid tile.

This resolves holes, islands, ring orientation and self-intersections once, on the small side of a
spatial join. Each point or pixel then needs only an equi-join on the tile and a test against at
most two edges, regardless of the length of the zone's boundary.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellgrid.operators.polygons import (
    MIN_TILE_SIZE,
    explode_edge_tiles,
    edges_in_degrees,
    label_columns,
)
from wellgrid.operators.slabs import EDGE_FIELDS, Tiles, decompose_into_trapezoids
from wellgrid.runtime import get_parallelism, repartition_for_fanout
from wellgrid.storage import checkpoint_with_metrics

# Target about two tiles per edge over the zones' extent. The lower bound keeps most points out of
# boundary tiles even for simple shapes; the upper bound keeps the index small enough to broadcast.
_FEWEST_TILES, _MOST_TILES = 2**16, 2**21
_EDGES_PER_BATCH = 50_000
_EDGE_TYPE = "struct<x1: double, y1: double, x2: double, y2: double>"
_TRAPEZOID_SCHEMA = (
    "tile_row bigint, from_col bigint, to_col bigint, _low double, _high double, "
    f"_left {_EDGE_TYPE}, _right {_EDGE_TYPE}, _floor array<struct<west: double, east: double>>"
)


@dataclass(frozen=True)
class Grid:
    """Square tiles covering the zones' extent. The size is a power of two, so division is exact."""

    size: float
    first_row: int
    last_row: int
    first_col: int
    last_col: int

    @property
    def side(self) -> str:
        """The tile side length as a SQL literal."""
        return f"{self.size!r}D"

    def tile(self, row: str = "tile_row", col: str = "tile_col") -> Column:
        """Return the ``_tile`` ID for a row and column within the grid bounds."""
        return F.expr(f"{self._number(row, col)} AS _tile")

    def tile_at(self, x: str, y: str) -> Column:
        """Return a point's ``_tile`` ID. Out-of-bounds points get -1, which matches no zone."""
        in_bounds = " AND ".join(
            f"{coord} >= {first * self.size!r}D AND {coord} < {(last + 1) * self.size!r}D"
            for coord, first, last in (
                (y, self.first_row, self.last_row),
                (x, self.first_col, self.last_col),
            )
        )
        tile_id = self._number(
            *(f"floor({coord} * {1 / self.size!r}D)" for coord in (y, x))
        )
        return F.expr(
            f"coalesce(CASE WHEN {in_bounds} THEN {tile_id} END, -1L) AS _tile"
        )

    def _number(self, row: str, col: str) -> str:
        width = self.last_col - self.first_col + 1
        return f"({row} - ({self.first_row}L)) * {width}L + {col} - ({self.first_col}L)"


def decompose_zones(
    zones: DataFrame, tile_size: float | None = None
) -> tuple[Grid, DataFrame]:
    """Return a grid over the zones and their trapezoids. ``tile_size`` only affects performance.

    Each row has its zone's labels and a ``_tile``, and covers the part of that tile with y from
    ``_low`` up to ``_high``, between the upward edges ``_left`` and ``_right``. A null edge means
    the side of the tile. ``_floor`` lists any boundary segments that lie exactly at ``_low``.
    Fully interior tiles are grouped into runs spanning columns ``from_col`` to ``to_col``.
    """
    labels = label_columns(zones)
    edges, metrics = checkpoint_with_metrics(
        edges_in_degrees(repartition_for_fanout(zones, *labels)),
        south="min(edge.y1)",
        north="max(edge.y2)",
        west="min(least(edge.x1, edge.x2))",
        east="max(greatest(edge.x1, edge.x2))",
        edge_count="count(*)",
    )
    grid = _fit_grid(metrics, tile_size)
    # Each (zone, tile row) is independent, so even a single large zone is spread across tasks.
    batch_count = max(
        4 * get_parallelism(zones.sparkSession),
        metrics["edge_count"] // _EDGES_PER_BATCH,
    )
    edge_tiles = explode_edge_tiles(edges, grid.side).selectExpr(
        "* EXCEPT (edge)",
        "edge.*",
        f"pmod(xxhash64({', '.join(labels)}, tile_row), {batch_count}) AS batch",
    )
    trapezoids = (
        repartition_for_fanout(edge_tiles, "batch")
        .groupBy("batch")
        .applyInArrow(
            lambda batch: _decompose_tile_rows(batch, labels, grid.size),
            f"{zones.select(*labels).schema.toDDL()}, {_TRAPEZOID_SCHEMA}",
        )
    )
    exploded = trapezoids.selectExpr(
        "*", "explode(sequence(from_col, to_col)) AS tile_col"
    )
    return grid, exploded.select("*", grid.tile()).drop("tile_row", "tile_col")


def _fit_grid(metrics: dict, tile_size: float | None) -> Grid:
    if not metrics["edge_count"]:
        return Grid(1.0, 0, 0, 0, 0)
    south, north, west, east = extent = [
        metrics[k] for k in ("south", "north", "west", "east")
    ]
    tile_count = min(_MOST_TILES, max(_FEWEST_TILES, 2 * metrics["edge_count"]))
    target_size = tile_size or max(north - south, east - west) / math.sqrt(tile_count)
    size = 2.0 ** round(
        math.log2(max(target_size, max(1.0, *map(abs, extent)) * MIN_TILE_SIZE))
    )
    first_row, last_row, first_col, last_col = (
        math.floor(bound / size) for bound in extent
    )
    # Pad by one column on each side, since rounding can assign an edge to one tile too many.
    return Grid(size, first_row, last_row, first_col - 1, last_col + 1)


def _decompose_tile_rows(batch: pa.Table, labels: list[str], size: float) -> pa.Table:
    """Decompose complete tile rows into trapezoids, given one record per (edge, tile) pair.

    A ray cast east from a point in a tile also crosses edges beyond the tile. Those form chains,
    and a chain is crossed an odd number of times if exactly one endpoint lies above the ray. An
    endpoint above the tile row is above every such ray, and counts towards ``is_inside``. An
    endpoint within the row is a vertex of one of the tile's own edges. It is represented by a
    synthetic vertical edge east of the tile, from the bottom of the row to that endpoint's y.
    """
    keys = [*labels, "tile_row", "tile_col"]
    tile_ids = (
        batch.select(keys).to_pandas().groupby(keys, dropna=False).ngroup().to_numpy()
    )
    first_record_by_tile = np.unique(tile_ids, return_index=True)[1]
    row, col, first_col = (
        batch[c].to_numpy() for c in ("tile_row", "tile_col", "first_col")
    )
    x1, y1, x2, y2 = edges = np.array([batch[name].to_numpy() for name in EDGE_FIELDS])
    south = row * size
    north = (row + 1) * size
    east = (col + 1) * size

    # A closed ring crosses a row's top an even number of times, so counting from the west is valid.
    is_inside = (
        np.bincount(tile_ids, (y2 >= north) & (col == first_col)).cumsum() % 2 == 1
    )
    tile_id_arrays, edge_arrays = [tile_ids], [edges]
    for x, y in ((x1, y1), (x2, y2)):
        needs_vertical_edge = (x >= east) & (y > south) & (y < north)
        tile_id_arrays.append(tile_ids[needs_vertical_edge])
        edge_arrays.append(
            np.array([east + size, south, east + size, y])[:, needs_vertical_edge]
        )
    row = row[first_record_by_tile]
    col = col[first_record_by_tile]
    tiles = Tiles(row * size, col * size, is_inside, size)
    boundary_trapezoids = decompose_into_trapezoids(
        tiles, np.hstack(edge_arrays), np.hstack(tile_id_arrays)
    )
    for name in ("from_col", "to_col"):
        boundary_trapezoids = boundary_trapezoids.append_column(
            name, pa.array(col).take(boundary_trapezoids["tile"])
        )

    # If a boundary tile ends inside the zone, all tiles up to the next boundary tile are interior.
    preceding_tiles = np.flatnonzero(is_inside[:-1] & (np.diff(col) > 1))
    interior_runs = pa.table(
        {
            "tile": preceding_tiles,
            "_low": tiles.south[preceding_tiles],
            "_high": tiles.south[preceding_tiles] + size,
            "from_col": col[preceding_tiles] + 1,
            "to_col": col[preceding_tiles + 1] - 1,
        }
    )
    trapezoids = pa.concat_tables(
        [boundary_trapezoids, interior_runs], promote_options="default"
    )
    record_indices = first_record_by_tile[trapezoids["tile"].to_numpy()]
    for name in (*labels, "tile_row"):
        trapezoids = trapezoids.append_column(name, batch[name].take(record_indices))
    return trapezoids.drop_columns("tile")
