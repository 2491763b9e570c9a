"""DuckDB reference SQL for the county assignment queries."""

from wellgrid.plans.shared_sql import (
    EDGES,
    IS_INSIDE,
    VERTICES,
    edges_sql,
    number,
    from_degrees_sql,
    round_sql,
    with_geoid,
)

_ASSIGNED_CELLS = with_geoid("grid_cells")
_EQUAL_AREA_EDGES = edges_sql(
    from_degrees_sql(f"(SELECT * REPLACE ('EPSG:5070' AS crs) FROM {VERTICES})")
)

COUNTY_MATCH_RATE = f"""
    SELECT count(*) AS joined_rows, count(geoid) AS matched, count(*) - count(geoid) AS unmatched,
           {round_sql("count(geoid) / nullif(count(*), 0) * 100", 10)} AS matched_pct,
           {round_sql("unmatched / nullif(count(*), 0) * 100", 10)} AS unmatched_pct
    FROM {_ASSIGNED_CELLS}"""

COUNTY_AREA_COVERAGE = f"""
    WITH borders AS MATERIALIZED {EDGES},
    nested AS (
        SELECT geoid, own AS ring_no
        FROM (SELECT geoid, ring_no AS own, x1 AS longitude, y1 AS latitude
              FROM borders WHERE vertex_no = 0)
        JOIN borders USING (geoid) WHERE borders.ring_no != own
        GROUP BY geoid, own, borders.ring_no HAVING {IS_INSIDE}),
    areas AS (
        SELECT geoid, sum(if(nesting & 1 = 1, -area, area)) / 1e6 AS area_km2
        FROM (SELECT geoid, ring_no, abs(fsum((x1 - x2) * (y1 + y2))) / 2 AS area
              FROM {_EQUAL_AREA_EDGES} GROUP BY ALL)
        LEFT JOIN (SELECT geoid, ring_no, count(*) AS nesting FROM nested GROUP BY ALL)
            USING (geoid, ring_no)
        GROUP BY geoid)
    SELECT geoid, coalesce(found, 0) AS cells, area_km2,
           cells / nullif(area_km2, 0) AS cells_per_km2
    FROM counties LEFT JOIN areas USING (geoid)
    LEFT JOIN (SELECT geoid, count(*) AS found FROM {_ASSIGNED_CELLS} GROUP BY 1) USING (geoid)"""

SNAP_UNMATCHED_CELLS = f"""
    WITH places AS MATERIALIZED (
        SELECT longitude, latitude, count(*) AS cells FROM {_ASSIGNED_CELLS}
        WHERE geoid IS NULL AND isfinite(longitude) AND isfinite(latitude) GROUP BY ALL),
    gaps AS (
        SELECT longitude, latitude, geoid, x2 - x1 AS dx, y2 - y1 AS dy,
               greatest(0, least(1, ((longitude - x1) * dx + (latitude - y1) * dy)
                                    / nullif(dx * dx + dy * dy, 0))) AS along,
               sqrt(pow(longitude - x1 - along * dx, 2) + pow(latitude - y1 - along * dy, 2)) AS gap
        FROM places JOIN {EDGES}
          ON longitude BETWEEN least(x1, x2) - 0.25 AND greatest(x1, x2) + 0.25
         AND latitude BETWEEN least(y1, y2) - 0.25 AND greatest(y1, y2) + 0.25),
    closest AS (
        SELECT * FROM gaps WHERE gap <= 0.25
        QUALIFY gap <= min(gap) OVER (PARTITION BY longitude, latitude) + 1e-7)
    SELECT longitude, latitude, cells, min(geoid) AS geoid, min(gap) AS distance_deg
    FROM places LEFT JOIN closest USING (longitude, latitude) GROUP BY ALL"""

BOUNDARY_CHANGE_AUDIT = f"""
    SELECT *, NOT coalesce(old_code = {number("new_geoid")},
                           old_code IS NULL AND new_geoid IS NULL) AS moved
    FROM (SELECT {number("county_code")} AS old_code, geoid AS new_geoid, count(*) AS cells
          FROM {with_geoid("county_cells")} GROUP BY ALL)"""
