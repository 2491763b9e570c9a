"""The county profile queries in DuckDB SQL."""

from wellgrid.plans.shared_sql import (
    CLASS_COUNTS,
    CLASSES,
    SUMMARY_COUNTS,
    MEASURES,
    PROFILE,
    SCOPES,
    class_weighted_sum,
    dominant,
    number,
    round_sql,
)

AGGREGATE_COUNTY_PROFILE = f"SELECT * FROM {PROFILE}"

TOP_COUNTY_NAMES = """
    SELECT (row_number() OVER (ORDER BY count(*) DESC, county_name))::INT AS place, county_name,
           count(*) AS cells
    FROM county_cells WHERE county_name != '' GROUP BY county_name QUALIFY place <= 10"""

UNASSIGNED_CELL_AUDIT = f"""
    SELECT count(*) AS rows_in, count(*) FILTER (is_blank) AS no_code,
           count(*) FILTER (NOT is_blank AND code IS NULL) AS bad_code,
           count(code) FILTER (coalesce(county_name, '') = '') AS no_name,
           count(code) FILTER (county_name != '') AS rows_kept
    FROM (SELECT county_name, coalesce(trim(county_code, ' '), '') = '' AS is_blank,
                 {number("county_code")} AS code FROM county_cells)"""

PROFILE_TOTALS = f"""
    SELECT count(*) AS county_count, coalesce(sum(total_grid_cells), 0)::BIGINT AS total_cells,
           avg(total_grid_cells) AS mean_cells FROM {PROFILE}"""

LARGEST_COUNTIES = f"""
    SELECT (row_number() OVER (ORDER BY total_grid_cells DESC, county_code, county_name))::INT
               AS place, county_code, county_name, total_grid_cells
    FROM {PROFILE} QUALIFY place <= 5"""

_QUALITY_RULES = {
    "well_type_total": "domestic_cells + public_cells != total_grid_cells",
    "dom_empty": "domestic_cells = 0",
    "pub_empty": "public_cells = 0",
} | {
    f"{p}pct_sum": f"abs({' + '.join(f'{p}pct_cat_{k}' for k in CLASSES)} - 100) > 0.025"
    for p in SCOPES
}
PROFILE_QUALITY_CHECKS = f"WITH profile AS {PROFILE} " + " UNION ALL ".join(
    f"SELECT county_code, county_name, '{rule}' AS broken_rule FROM profile WHERE {fail_condition}"
    for rule, fail_condition in _QUALITY_RULES.items()
)

DOMINANT_CLASS_SHARE = f"""
    SELECT dominant_category, county_count, {round_sql("share * 100", 10)} AS pct
    FROM (SELECT dominant_category, count(*) AS county_count,
                 count(*) / sum(count(*)) OVER () AS share FROM {PROFILE} GROUP BY 1)"""

DOMINANT_CLASS_MARGIN = f"""
    SELECT county_code, county_name, dominant_category,
           if(max(cells) > 0, first(k ORDER BY cells DESC, k), NULL) AS runner_up_category,
           most - max(cells) AS lead_cells,
           {round_sql("(most - max(cells)) / total_grid_cells * 100", 100)} AS lead_pct
    FROM (SELECT *, greatest({CLASS_COUNTS}) AS most, unnest([{CLASS_COUNTS}]) AS cells,
                 unnest({list(CLASSES)}) AS k FROM {PROFILE})
    WHERE k != dominant_category GROUP BY 1, 2, 3, most, total_grid_cells"""

BROWSE_PROFILE_PAGE = f"""
    SELECT row_number() OVER (ORDER BY county_code, county_name) AS row_no, *
    FROM {PROFILE} QUALIFY row_no <= 50"""

EXPOSURE_CORRELATION_MATRIX = f"""
    WITH measured AS {MEASURES}
    SELECT a.measure AS measure_a, b.measure AS measure_b, count(a.x + b.x) AS n,
           if(isfinite(corr(a.x, b.x)), corr(a.x, b.x), NULL) AS r
    FROM measured a JOIN measured b USING (county_code, county_name) GROUP BY 1, 2"""

_STATE_SUMS = ", ".join(
    f"sum({name})::BIGINT AS {name}" for name in SUMMARY_COUNTS.split(", ")
)
STATE_CLASS_PROFILE = f"""
    SELECT *, {class_weighted_sum("cells")} / total_grid_cells AS avg_category,
           {dominant("cells")} AS dominant_category
    FROM (SELECT state_code, count(DISTINCT county_code) AS county_count, {_STATE_SUMS}
          FROM (SELECT *, floor(county_code / 1000)::BIGINT AS state_code FROM {PROFILE})
          GROUP BY ROLLUP (state_code))"""
