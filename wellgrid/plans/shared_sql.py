"""DuckDB SQL fragments shared by the reference queries.

The queries favour simple formulas over performance and share no code with the Spark operators.
"""

from __future__ import annotations

CLASSES = (1, 2, 3, 4)
SCOPES = {
    "": ("total_grid_cells", "true"),
    "dom_": ("domestic_cells", "well_type = 'domestic'"),
    "pub_": ("public_cells", "well_type = 'public'"),
}
CLASS_COUNTS = ", ".join(f"cells_cat_{k}" for k in CLASSES)
SUMMARY_COUNTS = f"total_grid_cells, domestic_cells, public_cells, {CLASS_COUNTS}"


def number(expr: str) -> str:
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    value = f"try_cast({expr} AS DOUBLE)"
    return f"if(regexp_full_match({expr}, '{pattern}') AND isfinite({value}), {value}, NULL)"


def round_sql(expr: str, scale: int) -> str:
    return f"round_even(({expr}) * {scale}, 0) / {scale}"


def dominant(stem: str) -> str:
    counts = ", ".join(f"{stem}_cat_{k}" for k in CLASSES)
    return f"list_position([{counts}], greatest({counts}))::INT"


def class_weighted_sum(stem: str) -> str:
    return "(" + " + ".join(f"{k} * {stem}_cat_{k}" for k in CLASSES) + ")"


def profile_sql(cells: str) -> str:
    """Build SQL that aggregates county-assigned cells into the 35-column county profile."""
    count_exprs, select_exprs = [], []
    for prefix, (total_col, scope_filter) in SCOPES.items():
        count_exprs.append(f"count(*) FILTER ({scope_filter}) AS {total_col}")
        for k in CLASSES:
            count_col = f"{prefix}cells_cat_{k}"
            count_exprs.append(
                f"count(*) FILTER ({scope_filter} AND lithium_category = {k}) AS {count_col}"
            )
            select_exprs.append(count_col)
        for k in CLASSES:
            percentage = f"{prefix}cells_cat_{k} / nullif({total_col}, 0) * 100"
            select_exprs.append(f"{round_sql(percentage, 100)} AS {prefix}pct_cat_{k}")
        mean = f"{class_weighted_sum(prefix + 'cells')} / nullif({total_col}, 0)"
        select_exprs.append(f"{round_sql(mean, 100)} AS {prefix}avg_category")
        select_exprs.append(
            f"{dominant(prefix + 'cells')} AS {prefix}dominant_category"
        )
    return f"""(
        SELECT code AS county_code, county_name, total_grid_cells, domestic_cells, public_cells,
               {", ".join(select_exprs)}
        FROM (SELECT {number("county_code")} AS code, county_name, {", ".join(count_exprs)}
              FROM {cells} WHERE county_name != '' GROUP BY 1, 2)
        WHERE code IS NOT NULL)"""


def _authalic_q(latitude: str) -> str:
    sine = f"sin({latitude})"
    log = f"ln((1 - ecc * {sine}) / (1 + ecc * {sine}))"
    return (
        f"((1 - ecc * ecc) * ({sine} / (1 - pow(ecc * {sine}, 2)) - {log} / (2 * ecc)))"
    )


# Albers parameters for EPSG:5070: eccentricity, cone constant, C and the radius at the origin.
_ALBERS_PARAMS = f"""(
    SELECT ecc, (m1 - m2) / (q2 - q1) AS cone, m1 + cone * q1 AS big_c,
           6378137 * sqrt(big_c - cone * q0) / cone AS rho0
    FROM (SELECT ecc, {_authalic_q("radians(23)")} AS q0, {_authalic_q("radians(29.5)")} AS q1,
                 {_authalic_q("radians(45.5)")} AS q2,
                 pow(cos(radians(29.5)), 2) / (1 - pow(ecc * sin(radians(29.5)), 2)) AS m1,
                 pow(cos(radians(45.5)), 2) / (1 - pow(ecc * sin(radians(45.5)), 2)) AS m2
          FROM (SELECT sqrt(2 / 298.257222101e0 - pow(298.257222101e0, -2)) AS ecc)))"""
_IS_SUPPORTED_CRS = (
    "coalesce(crs, 'EPSG:4326') IN ('EPSG:4326', 'EPSG:4269', 'EPSG:5070', 'EPSG:3857')"
)


def to_degrees_sql(points: str) -> str:
    """Build SQL that converts ``x`` and ``y`` to degrees, dropping rows in an unsupported CRS."""
    estimate = f"""(
        SELECT *, (big_c - (x * x + pow(rho0 - y, 2)) * pow(cone / 6378137, 2)) / cone AS q,
               CASE WHEN crs = 'EPSG:5070' THEN asin(q / 2) END AS phi
        FROM {points}, {_ALBERS_PARAMS} WHERE {_IS_SUPPORTED_CRS})"""
    correction = f"""pow(1 - pow(ecc * sin(phi), 2), 2) / (2 * cos(phi))
               * (q - {_authalic_q("phi")}) / (1 - ecc * ecc)"""
    for _ in range(4):
        estimate = f"(SELECT * REPLACE (phi + {correction} AS phi) FROM {estimate})"
    return f"""(
        SELECT * EXCLUDE (ecc, cone, big_c, rho0, q, phi) REPLACE (
            CASE crs WHEN 'EPSG:5070' THEN -96 + degrees(atan2(x, rho0 - y)) / cone
                     WHEN 'EPSG:3857' THEN degrees(x / 6378137) ELSE x END AS x,
            CASE crs WHEN 'EPSG:5070' THEN degrees(phi)
                     WHEN 'EPSG:3857' THEN degrees(atan(sinh(y / 6378137))) ELSE y END AS y)
        FROM {estimate})"""


def from_degrees_sql(points: str) -> str:
    """Build SQL that projects ``x`` and ``y`` from degrees to each row's ``crs``.

    Rows in an unsupported CRS are dropped.
    """
    radius = f"6378137 * sqrt(big_c - cone * {_authalic_q('radians(y)')}) / cone"
    tangent = "tan(pi() / 4 + radians(y) / 2)"
    return f"""(
        SELECT * EXCLUDE (ecc, cone, big_c, rho0) REPLACE (
            CASE crs WHEN 'EPSG:5070' THEN {radius} * sin(cone * radians(x + 96))
                     WHEN 'EPSG:3857' THEN 6378137 * radians(x) ELSE x END AS x,
            CASE crs WHEN 'EPSG:5070' THEN rho0 - {radius} * cos(cone * radians(x + 96))
                     WHEN 'EPSG:3857' THEN 6378137 * ln(if({tangent} > 0, {tangent}, NULL))
                     ELSE y END AS y)
        FROM {points}, {_ALBERS_PARAMS} WHERE {_IS_SUPPORTED_CRS})"""


STORED_VERTICES = """(
    SELECT geoid, crs, ring_no, vertex_no, vertex.x AS x, vertex.y AS y
    FROM (SELECT geoid, crs, ring_no, unnest(ring) AS vertex,
                 (generate_subscripts(ring, 1) - 1)::INT AS vertex_no
          FROM (SELECT geoid, crs, unnest(rings) AS ring,
                       (generate_subscripts(rings, 1) - 1)::INT AS ring_no FROM counties)))"""
VERTICES = to_degrees_sql(STORED_VERTICES)


def edges_sql(vertices: str) -> str:
    return f"""(
        SELECT geoid, ring_no, vertex_no, x AS x1, y AS y1,
               coalesce(lead(x) OVER ring, first_value(x) OVER ring) AS x2,
               coalesce(lead(y) OVER ring, first_value(y) OVER ring) AS y2
        FROM {vertices} WINDOW ring AS (PARTITION BY geoid, ring_no ORDER BY vertex_no))"""


EDGES = edges_sql(VERTICES)

_CROSS_PRODUCT = "((x2 - x1) * (latitude - y1) - (y2 - y1) * (longitude - x1))"
# Ray casting over one polygon's edges: a point is inside if an eastward ray crosses an odd number
# of them. Points on the boundary are excluded.
IS_INSIDE = f"""
    count(*) FILTER ((y1 > latitude) != (y2 > latitude) AND ({_CROSS_PRODUCT} > 0) = (y2 > y1)) & 1 = 1
    AND NOT bool_or({_CROSS_PRODUCT} = 0 AND longitude BETWEEN least(x1, x2) AND greatest(x1, x2)
                                AND latitude BETWEEN least(y1, y2) AND greatest(y1, y2))"""


def with_geoid(points: str) -> str:
    """Build a spatial left join: one row per containing county, or a null ``geoid`` if none."""
    return f"""(
        WITH edges AS MATERIALIZED {EDGES},
        points AS MATERIALIZED (SELECT * FROM {points}),
        boxes AS (SELECT geoid, min(x1) AS west, max(x1) AS east, min(y1) AS south, max(y1) AS north
                  FROM edges GROUP BY geoid),
        candidates AS MATERIALIZED (
            SELECT DISTINCT longitude, latitude, geoid FROM points JOIN boxes
            ON longitude BETWEEN west AND east AND latitude BETWEEN south AND north),
        inside AS (
            SELECT longitude, latitude, geoid FROM candidates JOIN edges USING (geoid)
            WHERE latitude BETWEEN least(y1, y2) AND greatest(y1, y2)
            GROUP BY ALL HAVING {IS_INSIDE})
        SELECT * FROM points LEFT JOIN inside USING (longitude, latitude))"""


VALID_PIXELS = """(
    SELECT *, trunc(pixel_value)::INT AS lithium_category
    FROM pixels JOIN rasters USING (raster_id)
    WHERE isfinite(pixel_value) AND pixel_value BETWEEN -2147483648 AND 2147483647
      AND pixel_value IS DISTINCT FROM nodata)"""
_PIXEL_CENTRES = f"""(
    SELECT *, affine.a * (pixel_col + 0.5e0) + affine.b * (pixel_row + 0.5e0) + affine.c AS x,
              affine.d * (pixel_col + 0.5e0) + affine.e * (pixel_row + 0.5e0) + affine.f AS y
    FROM {VALID_PIXELS})"""
PIXEL_CELLS = f"""(
    SELECT raster_id, pixel_row, pixel_col, x AS longitude, y AS latitude, well_type,
           lithium_category
    FROM {to_degrees_sql(_PIXEL_CENTRES)})"""

NEIGHBOURS = f"""(
    WITH sides AS (
        SELECT DISTINCT geoid, least(tail, head) AS low, greatest(tail, head) AS high
        FROM (SELECT geoid, [round(x1 * 1e6), round(y1 * 1e6)] AS tail,
                            [round(x2 * 1e6), round(y2 * 1e6)] AS head FROM {EDGES})
        WHERE tail != head)
    SELECT a.geoid AS geoid_a, b.geoid AS geoid_b, count(*) AS shared_edges
    FROM sides a JOIN sides b USING (low, high) WHERE a.geoid < b.geoid GROUP BY ALL)"""

PROFILE = profile_sql("county_cells")
_MEASURE_NAMES = [
    f"{prefix}{kind}_category" for prefix in SCOPES for kind in ("avg", "dominant")
]
MEASURES = f"""(
    SELECT county_code, county_name, unnest({_MEASURE_NAMES}) AS measure,
           unnest([{", ".join(_MEASURE_NAMES)}]) AS x
    FROM {PROFILE})"""
RATES = f"(SELECT * REPLACE ({number('crude_rate')} AS crude_rate) FROM mortality)"
OUTCOMES = "(SELECT DISTINCT outcome FROM mortality)"


def cases_sql(mortality: str) -> str:
    return f"""(
        SELECT outcome, county_code, county_name, dominant_category AS x,
               {number("crude_rate")} AS y, population AS w
        FROM {PROFILE} JOIN {mortality} USING (county_code) WHERE y IS NOT NULL AND population > 0)"""


def fit_lines_sql(observations: str, group_by: str = "outcome") -> str:
    """Build SQL for a two-pass weighted regression per group; ``ssr`` is null for an exact fit."""
    return f"""(
        SELECT *, if(x_min < x_max, if(y_varies, sxy / sxx, 0), NULL) AS slope,
               y_mean - slope * x_mean AS intercept,
               if(y_varies AND slope * sxy / syy <= 1 - 1e-9, syy - slope * sxy, NULL) AS ssr
        FROM (SELECT {group_by}, count(*) AS n, sum(w)::DOUBLE AS sum_w, sum(ln(w)) AS sum_log_w,
                     min(x) AS x_min, max(x) AS x_max, min(y) < max(y) AS y_varies,
                     max(mx) AS x_mean, max(my) AS y_mean, sum(w * (x - mx) * (x - mx)) AS sxx,
                     sum(w * (x - mx) * (y - my)) AS sxy, sum(w * (y - my) * (y - my)) AS syy
              FROM (SELECT *, sum(w * x) OVER whole / sum(w) OVER whole AS mx,
                              sum(w * y) OVER whole / sum(w) OVER whole AS my
                    FROM {observations} WINDOW whole AS (PARTITION BY {group_by}))
              GROUP BY {group_by}))"""


CASES = cases_sql("mortality")
LINES = fit_lines_sql(CASES)
