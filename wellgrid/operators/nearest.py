"""Find the nearest zone to each location within a search radius."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wellgrid.functions import segments
from wellgrid.operators.lookup import LookupTable
from wellgrid.operators.polygons import explode_edge_tiles, edges_in_degrees
from wellgrid.runtime import repartition_for_fanout
from wellgrid.storage import checkpoint

_TILE_KEYS = ["tile_row", "tile_col"]


def find_nearest_zones(
    locations: DataFrame,
    zones: DataFrame,
    radius: float,
    key: str = "geoid",
    tolerance: float = 1e-7,
) -> DataFrame:
    """Return distinct locations with the nearest zone's ``key`` and ``distance_deg``.

    ``locations`` must have ``longitude`` and ``latitude``. Distance is planar, in degrees, to the
    zone boundary. Zones within ``tolerance`` of the minimum distance are tied, and ties resolve to
    the lowest key. Both added columns are null if no zone is within ``radius``.
    """
    if radius <= 0:
        raise ValueError("radius must be positive")
    tile_size = radius / 2
    tiled = checkpoint(
        locations.selectExpr(
            "*",
            f"floor(latitude / {tile_size!r}D) AS tile_row",
            f"floor(longitude / {tile_size!r}D) AS tile_col",
        )
    )
    edges = edges_in_degrees(
        repartition_for_fanout(zones.select(key, "rings", "crs"), key)
    )
    candidates = _candidate_edges(
        edges, tiled.select(*_TILE_KEYS).distinct(), tile_size, radius, tolerance
    )

    location_cols = locations.columns
    distance = segments.distance("edge", "longitude", "latitude")
    zone_distances = (
        LookupTable(candidates)
        .join(tiled, _TILE_KEYS, "left")
        .groupBy(*location_cols, key)
        .agg(F.expr(f"min(if(edge IS NULL, NULL, {distance})) AS gap"))
        .withColumn("least_gap", F.min("gap").over(Window.partitionBy(*location_cols)))
    )
    is_nearest = f"gap <= {radius!r}D AND gap <= least_gap + {tolerance!r}D"
    return zone_distances.groupBy(*location_cols).agg(
        F.expr(f"min({key}) FILTER (WHERE {is_nearest}) AS {key}"),
        F.expr(f"min(gap) FILTER (WHERE {is_nearest}) AS distance_deg"),
    )


def _candidate_edges(
    edges: DataFrame,
    tiles: DataFrame,
    tile_size: float,
    radius: float,
    tolerance: float,
) -> DataFrame:
    """Return, for each tile, every edge that could be nearest to some point in it.

    Every point is within half a diagonal of the tile's centre. An edge can therefore be pruned if
    its distance from the centre exceeds the nearest edge's by more than one diagonal.
    """
    nearby_edges = LookupTable(tiles).join(
        explode_edge_tiles(edges, f"{tile_size!r}D", radius), _TILE_KEYS, "left_semi"
    )
    centre = (
        f"({index_col} + 0.5D) * {tile_size!r}D"
        for index_col in ("tile_col", "tile_row")
    )
    return (
        nearby_edges.selectExpr(
            *edges.columns, *_TILE_KEYS, f"{segments.distance('edge', *centre)} AS gap"
        )
        .withColumn("least_gap", F.min("gap").over(Window.partitionBy(*_TILE_KEYS)))
        .filter(f"gap <= least_gap + {tile_size * math.sqrt(2) + 2 * tolerance!r}D")
        .drop("gap", "least_gap")
    )
