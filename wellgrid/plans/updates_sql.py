"""DuckDB SQL for the expected final state of the incrementally updated tables."""

from wellgrid.plans.shared_sql import (
    SUMMARY_COUNTS,
    OUTCOMES,
    PROFILE,
    cases_sql,
    fit_lines_sql,
    number,
    profile_sql,
    with_geoid,
)

MERGE_PROFILE_DELIVERIES = f"""
    SELECT county_code, county_name, {SUMMARY_COUNTS}, dominant_category, avg_category,
           last_delivery
    FROM {PROFILE}
    JOIN (SELECT {number("county_code")} AS county_code, county_name,
                 max(delivered_on) AS last_delivery FROM county_cells GROUP BY 1, 2)
    USING (county_code, county_name)"""

UPSERT_CELL_CORRECTIONS = """
    SELECT * FROM county_cells
    WHERE NOT isnan(longitude) AND NOT isnan(latitude) AND well_type IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY longitude, latitude, well_type
        ORDER BY mapped_at DESC NULLS LAST, delivered_on DESC NULLS LAST,
                 lithium_category DESC NULLS LAST, county_code DESC NULLS LAST,
                 county_name DESC NULLS LAST) = 1"""

_LATEST_DEATHS = """
    SELECT outcome, county_code, county, deaths, population, crude_rate, released_at FROM mortality
    QUALIFY row_number() OVER (
        PARTITION BY outcome, county_code
        ORDER BY released_at DESC NULLS LAST, deaths DESC NULLS LAST, population DESC NULLS LAST,
                 crude_rate DESC NULLS LAST, county DESC NULLS LAST) = 1"""

UPSERT_MORTALITY_REVISIONS = f"""
    SELECT * FROM ({_LATEST_DEATHS}) WHERE county_code > 0 AND NOT isnan(county_code)"""

STREAM_COUNTY_ASSIGNMENT = f"""
    SELECT if(isnan(longitude), NULL, longitude) AS longitude,
           if(isnan(latitude), NULL, latitude) AS latitude, well_type,
           coalesce(geoid, '') AS county_code, county_name, lithium_category
    FROM {with_geoid("grid_cells")} LEFT JOIN counties USING (geoid)"""

STREAM_COUNTY_PROFILE = f"""
    SELECT county_code, county_name, {SUMMARY_COUNTS}, dominant_category
    FROM {profile_sql("(SELECT DISTINCT * EXCLUDE (delivered_on) FROM county_cells)")}"""

STREAM_DAILY_MATCH_RATE = f"""
    SELECT mapped_on, count(*) AS cells, count(*) - count({number("county_code")}) AS unmatched,
           count(*) FILTER (delivered_on - mapped_on > 7) AS late_cells,
           unmatched / cells AS unmatched_share
    FROM (SELECT *, make_timestamp(epoch_us(mapped_at))::DATE AS mapped_on FROM county_cells)
    WHERE mapped_on IS NOT NULL GROUP BY mapped_on"""

_LATEST_LINES = fit_lines_sql(cases_sql(f"({_LATEST_DEATHS})"))
STREAM_SLOPE_REFRESH = f"""
    SELECT outcome, coalesce(n, 0) AS n, intercept, slope
    FROM {OUTCOMES} LEFT JOIN {_LATEST_LINES} USING (outcome)"""
