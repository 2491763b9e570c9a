"""Point-in-polygon join, implemented as an equi-join of points and trapezoids on a tile grid.

Most tiles lie entirely within one zone, so the equi-join alone resolves their points. Other points
need at most two cross products. The predicate has no loops, so the join stays in generated code.

If the boundaries are too detailed to broadcast, a tile lookup table is broadcast instead. It
resolves all points outside boundary tiles, and only the rest are shuffled for the trapezoid join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellgrid.functions.segments import side
from wellgrid.operators.lookup import LookupTable
from wellgrid.operators.polygons import label_columns
from wellgrid.operators.trapezoids import decompose_zones
from wellgrid.storage import materialize

_GEOMETRY_COLUMNS = ("_tile", "_low", "_high", "_left", "_right", "_floor")
# For each join type, the filter selecting which points outside boundary tiles to keep.
_JOIN_FILTERS = {
    "left": "_on_border IS NOT TRUE",
    "inner": "NOT _on_border",
    "left_anti": "_on_border IS NULL",
}


class ZoneIndex:
    """Reusable spatial index of zones for point-in-polygon joins.

    ``labels`` lists the columns added to matched points and defaults to all non-geometry columns.
    """

    def __init__(
        self,
        zones: DataFrame,
        tile_size: float | None = None,
        labels: Sequence[str] = (),
    ):
        labels = labels or label_columns(zones)
        self._grid, trapezoids = decompose_zones(zones, tile_size)
        self._trapezoids = LookupTable(trapezoids.select(*labels, *_GEOMETRY_COLUMNS))
        self._tile_map = None if self._trapezoids.is_small else self._map_tiles(labels)

    def locate(
        self,
        points: DataFrame,
        how: str = "left",
        x: str = "longitude",
        y: str = "latitude",
    ) -> DataFrame:
        """Join each point to the labels of every zone that strictly contains it.

        Points on a boundary, in a hole or without coordinates are unmatched. An ``inner`` join
        drops them, ``left`` keeps them once with null labels, and ``left_anti`` returns only them.
        """
        tiled_df = points.select("*", self._grid.tile_at(x, y))

        def join_trapezoids(df: DataFrame) -> DataFrame:
            return self._trapezoids.join(df, ["_tile"], how, _is_inside(x, y)).drop(
                *_GEOMETRY_COLUMNS
            )

        if self._tile_map is None:
            return join_trapezoids(tiled_df)
        joined_df = self._tile_map.join(tiled_df, ["_tile"], "left")
        boundary_df = joined_df.filter("_on_border").select(*tiled_df.columns)
        boundary_df = join_trapezoids(
            boundary_df
            if boundary_df.isStreaming
            else materialize(boundary_df, "border-points")
        )
        return (
            joined_df.filter(_JOIN_FILTERS[how])
            .select(*boundary_df.columns)
            .union(boundary_df)
        )

    def _map_tiles(self, labels: Sequence[str]) -> LookupTable:
        """Build a lookup with one row per boundary tile and one per zone for each interior tile."""
        trapezoids = self._trapezoids.rows
        covers_tile = f"""_left IS NULL AND _right IS NULL AND _floor IS NULL
                       AND _high - _low = {self._grid.side}"""
        boundary_tiles = (
            trapezoids.filter(f"NOT ({covers_tile})")
            .selectExpr("_tile", "true _on_border")
            .distinct()
        )
        interior_tiles = trapezoids.join(
            boundary_tiles.hint("merge"), "_tile", "left_anti"
        )
        interior_tiles = interior_tiles.selectExpr(
            *labels, "_tile", "false AS _on_border"
        )
        return LookupTable(
            interior_tiles.unionByName(boundary_tiles, allowMissingColumns=True)
        )


def _is_inside(x: str, y: str) -> Column:
    def count_preceding(endpoints: str, ascending: str) -> str:
        """Build SQL that counts the endpoints sorting before x. Sorting avoids a SQL lambda."""
        return f"array_position(sort_array({endpoints} || array({x}), {ascending}), {x}) - 1"

    return F.expr(f"""
        {y} >= _low AND {y} < _high
        AND (_left IS NULL OR {side("_left", x, y)} < 0)
        AND (_right IS NULL OR {side("_right", x, y)} > 0)
        AND ({y} > _low OR _floor IS NULL
             OR size(_floor) = {count_preceding("_floor.east", "true")} + {count_preceding("_floor.west", "false")})
    """)
