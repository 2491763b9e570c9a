"""DuckDB reference SQL for the county boundary queries."""

from wellgrid.plans.shared_sql import (
    NEIGHBOURS,
    STORED_VERTICES,
    VERTICES,
    edges_sql,
    number,
)

_DOMINANT_CATEGORIES = f"""(
    SELECT geoid, first(lithium_category ORDER BY cells DESC, lithium_category) AS category
    FROM (SELECT {number("county_code")} AS code, lithium_category, count(*) AS cells
          FROM county_cells WHERE lithium_category BETWEEN 1 AND 4 GROUP BY ALL)
    JOIN counties ON code = {number("geoid")} GROUP BY geoid)"""


def _straddles(a: str, b: str) -> str:
    orientations = (
        f"sign(({a}.x2 - {a}.x1) * ({b}.y{endpoint} - {a}.y1)"
        f" - ({a}.y2 - {a}.y1) * ({b}.x{endpoint} - {a}.x1))"
        for endpoint in (1, 2)
    )
    return " * ".join(orientations) + " < 0"


REPROJECT_COUNTY_BOUNDARIES = f"""
    SELECT geoid, ring_no, vertex_no, x AS longitude, y AS latitude FROM {VERTICES}"""

BOUNDARY_GEOMETRY_CHECKS = f"""
    WITH edges AS MATERIALIZED {edges_sql(STORED_VERTICES)},
    each_ring AS (
        SELECT geoid, count(*) AS vertices, count(DISTINCT (x1, y1)) < 3 AS is_flat,
               last((x1, y1) != (x2, y2) ORDER BY vertex_no) AS is_open,
               count(*) FILTER (x1 = x2 AND y1 = y2) - (NOT is_open)::INT AS repeats
        FROM edges GROUP BY geoid, ring_no),
    crossing AS (
        SELECT DISTINCT geoid FROM edges a JOIN edges b USING (geoid)
        WHERE least(a.x1, a.x2) <= greatest(b.x1, b.x2)
          AND least(b.x1, b.x2) <= greatest(a.x1, a.x2)
          AND {_straddles("a", "b")} AND {_straddles("b", "a")})
    SELECT geoid, coalesce(max(len(rings)), 0)::INT AS ring_count,
           coalesce(sum(vertices), 0)::INT AS vertex_count,
           count(*) FILTER (is_open)::INT AS open_rings,
           (ring_count - count(*) FILTER (NOT is_flat))::INT AS flat_rings,
           coalesce(sum(repeats), 0)::INT AS repeated_vertices,
           geoid IN (SELECT geoid FROM crossing) AS edges_cross
    FROM counties LEFT JOIN each_ring USING (geoid) GROUP BY geoid"""

COUNTY_NEIGHBOURS = f"""
    WITH categories AS {_DOMINANT_CATEGORIES}
    SELECT pairs.*, a.category AS category_a, b.category AS category_b
    FROM {NEIGHBOURS} pairs
    LEFT JOIN categories a ON a.geoid = geoid_a LEFT JOIN categories b ON b.geoid = geoid_b"""

HIGH_CLASS_REGIONS = f"""
    WITH RECURSIVE high AS MATERIALIZED (SELECT geoid FROM {_DOMINANT_CATEGORIES} WHERE category >= 3),
    links AS MATERIALIZED (
        SELECT unnest([geoid_a, geoid_b]) AS here, unnest([geoid_b, geoid_a]) AS there
        FROM {NEIGHBOURS} WHERE geoid_a IN (FROM high) AND geoid_b IN (FROM high)),
    reached AS (
        SELECT geoid, geoid AS here FROM high
        UNION SELECT geoid, there FROM reached JOIN links USING (here))
    SELECT geoid, min(here) AS region_id, count(*) AS region_size FROM reached GROUP BY geoid"""
