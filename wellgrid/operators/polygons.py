"""Zone boundaries as vertex and edge tables: validation, area and adjacency.

A zone table has ``rings``, ``crs`` and label columns that together form a unique key. Rings are
implicitly closed, and a zone's interior is defined by the even-odd rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellgrid.functions import segments
from wellgrid.functions.numbers import is_finite
from wellgrid.functions.projections import EQUAL_AREA_CRS
from wellgrid.operators.lookup import LookupTable
from wellgrid.operators.reproject import from_degrees, to_degrees
from wellgrid.runtime import (
    prevent_pushdown,
    projection_barrier,
    repartition_for_fanout,
)
from wellgrid.storage import checkpoint

ENDPOINT_COLUMNS = (("x1", "y1"), ("x2", "y2"))
# Minimum tile size as a fraction of the largest coordinate. This keeps tile indices small and
# rounding errors far below ``TILE_TOLERANCE``.
MIN_TILE_SIZE = 2.0**-30

# An edge is also assigned to any tile it misses by at most this fraction of the tile size.
TILE_TOLERANCE = 1e-5
_NEXT_VERTICES = "concat(slice(ring, 2, size(ring)), slice(ring, 1, 1))"
_BANDS_PER_DEGREE = 16
_EDGES_PER_BLOCK = 256


def label_columns(zones: DataFrame) -> list[str]:
    return [name for name in zones.columns if name not in ("rings", "crs")]


def vertices_in_degrees(zones: DataFrame) -> DataFrame:
    """Return one row per stored vertex, with its ring position, longitude and latitude."""
    labels = label_columns(zones)
    rings = zones.selectExpr(*labels, "crs", "posexplode(rings) AS (ring_no, ring)")
    vertices = rings.selectExpr(
        "*", "posexplode(ring) AS (vertex_no, vertex)"
    ).selectExpr(
        *labels,
        "crs",
        "ring_no",
        "vertex_no",
        "vertex.x AS longitude",
        "vertex.y AS latitude",
    )
    return to_degrees(vertices, ("longitude", "latitude")).drop("crs")


def _with_flattened_vertices(zones: DataFrame) -> tuple[DataFrame, Column]:
    """Return the zones with a flat vertex array, and a predicate that it is non-empty and finite."""
    bounds = (f"array_{agg}(_all.{axis})" for agg in ("min", "max") for axis in "xy")
    return zones.withColumn("_all", prevent_pushdown(F.flatten("rings"))), is_finite(
        *bounds
    )


def find_shapeless_zones(zones: DataFrame) -> DataFrame:
    """Return the labels of zones with empty or non-finite geometry, and the ``reason``."""
    flattened, has_geometry = _with_flattened_vertices(zones)
    reason = (
        "if(size(_all) > 0, 'a vertex is not finite', 'it has no vertices') AS reason"
    )
    return flattened.filter(~has_geometry.eqNullSafe(True)).selectExpr(
        *label_columns(zones), reason
    )


def extract_edges(zones: DataFrame) -> DataFrame:
    """Return one row per edge, in its stored direction and coordinates, closing any open rings.

    Zones with a non-finite vertex produce no edges.
    """
    passthrough_cols = [*label_columns(zones), "crs"]
    flattened, has_geometry = _with_flattened_vertices(zones)
    rings = flattened.filter(has_geometry).selectExpr(
        *passthrough_cols, "posexplode(rings) AS (ring_no, ring)"
    )
    vertex_pairs = rings.selectExpr(
        "*", f"inline(arrays_zip(ring, {_NEXT_VERTICES})) AS (tail, head)"
    )
    return vertex_pairs.selectExpr(
        *passthrough_cols,
        "ring_no",
        "tail.x AS x1",
        "tail.y AS y1",
        "head.x AS x2",
        "head.y AS y2",
    )


def edges_in_degrees(zones: DataFrame) -> DataFrame:
    """Return one row per edge, with the zone labels and an upward-oriented ``edge`` in degrees."""
    edges = to_degrees(extract_edges(zones), *ENDPOINT_COLUMNS)
    return edges.selectExpr(
        *label_columns(zones), f"{segments.orient_edge_upward()} AS edge"
    )


def explode_edge_tiles(
    edges: DataFrame, tile_size: str, margin: float = 0.0
) -> DataFrame:
    """Explode each ``edge`` into one row per square tile within ``margin`` of it.

    ``tile_size`` is a SQL expression for the side length. Adds ``tile_row``, ``tile_col`` and
    ``first_col``, the edge's westernmost tile in that row. A long diagonal edge only produces rows
    for the tiles along it, not for its whole bounding box.
    """
    margin_sql = f"{float(margin)!r}D"
    tile_rows = f"sequence(floor((edge.y1 - {margin_sql}) / {tile_size}), floor((edge.y2 + {margin_sql}) / {tile_size}))"
    entry_x = segments.interpolate_x(
        "edge", f"greatest(edge.y1, tile_row * {tile_size} - {margin_sql})"
    )
    exit_x = segments.interpolate_x(
        "edge", f"least(edge.y2, (tile_row + 1) * {tile_size} + {margin_sql})"
    )
    spans = edges.selectExpr("*", f"explode({tile_rows}) AS tile_row").selectExpr(
        "*",
        f"coalesce({entry_x}, edge.x1) AS enters",
        f"coalesce({exit_x}, edge.x2) AS leaves",
        f"floor((least(enters, leaves) - {margin_sql}) / {tile_size} - {TILE_TOLERANCE}) AS first_col",
        f"floor((greatest(enters, leaves) + {margin_sql}) / {tile_size} + {TILE_TOLERANCE}) AS last_col",
    )
    return spans.selectExpr(
        *edges.columns,
        "tile_row",
        "first_col",
        "explode(sequence(first_col, last_col)) tile_col",
    )


def _find_self_intersections(zones: DataFrame, key: str) -> DataFrame:
    """Return the keys of zones with crossing edges, comparing only edges that share a tile.

    Tile sizes are powers of four. Each edge is indexed in the finest grid whose tile size covers
    its length and also probes its zone's coarser grids, so dense runs of short edges do not cause
    skew. Tiles that still hold many long edges are salted into blocks to spread the join across
    tasks.
    """

    def build_tile_size_expr(dx: str, dy: str) -> str:
        return f"pow(4, ceil(log2(greatest(abs({dx}) + abs({dy}), finest)) / 2))"

    max_abs_coord = (
        "array_max(transform(flatten(rings), v -> greatest(abs(v.x), abs(v.y), 1D)))"
    )
    edge_tile_sizes = f"zip_with(ring, {_NEXT_VERTICES}, (a, b) -> {build_tile_size_expr('a.x - b.x', 'a.y - b.y')})"
    zones_with_sizes = (
        repartition_for_fanout(zones, key)
        .select(
            key,
            "rings",
            "crs",
            prevent_pushdown(F.expr(f"{max_abs_coord} * {MIN_TILE_SIZE}")).alias(
                "finest"
            ),
        )
        .selectExpr(
            "*",
            f"array_distinct(flatten(transform(rings, ring -> {edge_tile_sizes}))) AS sizes",
        )
    )
    edge_levels = (
        extract_edges(zones_with_sizes)
        .filter("x1 != x2 OR y1 != y2")
        .selectExpr(
            key,
            "sizes",
            f"{segments.orient_edge_upward()} AS edge",
            f"{build_tile_size_expr('x1 - x2', 'y1 - y2')} AS own",
        )
        .selectExpr(key, "edge", "own", "explode(sizes) AS tile_size")
        .filter("tile_size >= own")
    )
    tile_keys = [key, "tile_size", "tile_row", "tile_col"]
    tiled_edges = checkpoint(
        explode_edge_tiles(edge_levels, "tile_size").selectExpr(
            *tile_keys, "edge", "tile_size = own AS lives"
        )
    )
    block_counts = (
        tiled_edges.filter("lives")
        .groupBy(*tile_keys)
        .agg(F.expr(f"ceil(count(*) / {_EDGES_PER_BLOCK}) AS blocks"))
    )
    tiled_edges = (
        LookupTable(block_counts.filter("blocks > 1"))
        .join(tiled_edges, tile_keys, "left")
        .fillna({"blocks": 1})
    )
    indexed_edges = tiled_edges.filter("lives").selectExpr(
        *tile_keys, "edge", "pmod(xxhash64(edge), blocks) AS block"
    )
    probe_edges = tiled_edges.selectExpr(
        *tile_keys, "edge", "explode(sequence(0, blocks - 1)) AS block"
    )

    same_block = " AND ".join(f"a.{name} = b.{name}" for name in (*tile_keys, "block"))
    join_condition = F.expr(
        f"{same_block} AND {segments.edges_cross('a.edge', 'b.edge')}"
    )
    crossing_edges = probe_edges.alias("a").join(
        indexed_edges.alias("b").hint("merge"), join_condition, "left_semi"
    )
    return crossing_edges.select(key).distinct()


def check_geometry(zones: DataFrame, key: str = "geoid") -> DataFrame:
    """Check stored coordinates for open or degenerate rings, repeated vertices and crossing edges."""
    repeat_count = f"""
        size(filter(
            zip_with(ring, {_NEXT_VERTICES}, (a, b) -> a = b),
            (is_repeat, i) -> is_repeat AND i < size(ring) - 1))"""
    counts = zones.selectExpr(key, "coalesce(rings, array()) AS rings").selectExpr(
        key,
        "size(rings) AS ring_count",
        "size(flatten(rings)) AS vertex_count",
        "size(filter(rings, ring -> get(ring, 0) != try_element_at(ring, -1))) AS open_rings",
        """size(filter(
               transform(rings, ring -> filter(ring, v -> v != ring[0])),
               others -> forall(others, v -> v = others[0]))) AS flat_rings""",
        f"aggregate(rings, 0, (total, ring) -> total + {repeat_count}) AS repeated_vertices",
    )
    self_intersections = _find_self_intersections(zones, key).withColumn(
        "edges_cross", F.lit(True)
    )
    return counts.join(self_intersections, key, "left").fillna({"edges_cross": False})


def find_enclosing_rings(zones: DataFrame, edges: DataFrame, key: str) -> DataFrame:
    """Pair each ``ring_no`` in a zone with every ``other_ring`` strictly containing its first vertex.

    ``edges`` is the output of :func:`extract_edges` for these zones, converted to degrees.
    """
    first_vertices = (
        zones.filter("size(rings) > 1")
        .selectExpr(key, "crs", "posexplode(rings) AS (ring_no, ring)")
        .selectExpr(key, "crs", "ring_no", "get(ring, 0).x AS x", "get(ring, 0).y AS y")
    )
    first_vertices = projection_barrier(
        to_degrees(first_vertices, ("x", "y"))
    ).selectExpr(key, "ring_no", "x", "y", f"floor(y * {_BANDS_PER_DEGREE}) AS band")
    start_band, end_band = (
        f"floor({segments.clamp(y, '-90D', '90D')} * {_BANDS_PER_DEGREE})"
        for y in ("y1", "y2")
    )
    banded_edges = edges.selectExpr(
        key,
        "ring_no AS other_ring",
        f"{segments.orient_edge_upward()} AS edge",
        f"explode(sequence({start_band}, {end_band})) AS band",
    )
    return (
        banded_edges.join(first_vertices, [key, "band"])
        .filter("ring_no != other_ring")
        .groupBy(key, "ring_no", "other_ring")
        .agg(
            F.product(F.expr(segments.ray_crossing_factor("edge", "x", "y"))).alias(
                "factor"
            )
        )
        .filter("factor < 0")
        .drop("factor")
    )


def compute_areas(zones: DataFrame, key: str = "geoid") -> DataFrame:
    """Compute ``area_km2`` per zone with geometry, in the equal-area projection, excluding holes."""
    zones = zones.select(key, "rings", "crs")
    edges = checkpoint(
        to_degrees(extract_edges(repartition_for_fanout(zones, key)), *ENDPOINT_COLUMNS)
    )
    projected_edges = from_degrees(
        edges.withColumn("crs", F.lit(EQUAL_AREA_CRS)), *ENDPOINT_COLUMNS
    )
    # Decimal sums are exact, so a ring that only retraces itself has an area of exactly 0.
    trapezoid_area = "try_cast((x1 - x2) * (y1 + y2) / 2 AS DECIMAL(28, 6))"
    ring_areas = projected_edges.groupBy(key, "ring_no").agg(
        F.expr(f"abs(sum({trapezoid_area})) AS area_m2")
    )
    enclosing_by_ring = find_enclosing_rings(zones, edges, key).groupBy(key, "ring_no")
    flagged_rings = ring_areas.join(
        enclosing_by_ring.agg(F.expr("count(*) & 1 = 1 AS is_hole")),
        [key, "ring_no"],
        "left",
    )
    return flagged_rings.groupBy(key).agg(
        F.expr("double(sum(if(is_hole, -area_m2, area_m2))) / 1e6 AS area_km2")
    )


def neighbours(zones: DataFrame, key: str = "geoid", decimals: int = 6) -> DataFrame:
    """Return adjacent zone pairs (``<key>_a`` < ``<key>_b``) and their distinct shared edge counts.

    Edges match if their endpoints agree to ``decimals`` places of a degree, in either direction.
    """
    start_vertex, end_vertex = (
        f"struct(bigint(rint({x} * 1e{decimals})) AS x, bigint(rint({y} * 1e{decimals})) AS y)"
        for x, y in ENDPOINT_COLUMNS
    )
    edges = to_degrees(
        extract_edges(repartition_for_fanout(zones.select(key, "rings", "crs"), key)),
        *ENDPOINT_COLUMNS,
    )
    endpoints = edges.selectExpr(
        key, f"{start_vertex} AS tail", f"{end_vertex} AS head"
    )
    # Each group collects only the zones sharing one edge: at most two, unless zones overlap.
    zones_by_edge = (
        endpoints.selectExpr(
            key, "least(tail, head) AS low", "greatest(tail, head) AS high"
        )
        .groupBy("low.x", "low.y", "high.x", "high.y")
        .agg(
            F.expr(
                f"sort_array(collect_set({key}) FILTER (WHERE low != high)) AS owners"
            )
        )
    )
    pairs = zones_by_edge.selectExpr(
        "owners", f"posexplode(owners) AS (i, {key}_a)"
    ).selectExpr(f"{key}_a", f"explode(slice(owners, i + 2, size(owners))) AS {key}_b")
    return pairs.groupBy(f"{key}_a", f"{key}_b").agg(F.expr("count(*) AS shared_edges"))
