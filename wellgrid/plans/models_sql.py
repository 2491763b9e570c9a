"""The regression queries that need neither the t distribution nor iteration, in DuckDB SQL."""

from wellgrid.plans.shared_sql import (
    CASES,
    LINES,
    MEASURES,
    NEIGHBOURS,
    OUTCOMES,
    RATES,
    fit_lines_sql,
    number,
)

_RESIDUALS = f"""(
    SELECT *, y - intercept - slope * x AS residual
    FROM {CASES} JOIN {LINES} USING (outcome) WHERE ssr IS NOT NULL)"""
_MEASURED_CASES = f"""(
    SELECT outcome, measure, x, crude_rate AS y, population AS w
    FROM {MEASURES} JOIN {RATES} USING (county_code)
    WHERE x + crude_rate IS NOT NULL AND population > 0)"""
_STATE_CASES = f"(SELECT *, floor(county_code / 1000) AS state FROM {CASES})"

MORTALITY_STUDY = f"""
    SELECT outcome, coalesce(n, 0) AS n, intercept, slope,
           printf('slope: %.2f ', slope) || ['↓', '→', '↑'][sign(slope) + 2] AS label
    FROM {OUTCOMES} LEFT JOIN {LINES} USING (outcome)"""

WLS_TREND_LINE = f"""
    SELECT outcome, i::INT AS point_no, x_min + (x_max - x_min) * i / 99 AS class_value,
           intercept + slope * class_value AS predicted_rate
    FROM (SELECT *, unnest(range(100)) AS i FROM {LINES} WHERE slope IS NOT NULL)"""

EXPOSURE_MEASURE_SENSITIVITY = f"""
    SELECT outcome, measure, coalesce(n, 0) AS n, intercept, slope
    FROM (SELECT outcome, unnest((SELECT list(DISTINCT measure) FROM {MEASURES})) AS measure
          FROM {OUTCOMES})
    LEFT JOIN {fit_lines_sql(_MEASURED_CASES, "outcome, measure")} USING (outcome, measure)"""

WITHIN_STATE_SLOPE = f"""
    SELECT outcome, sum(n)::BIGINT AS n, count(*) AS state_count,
           sum(sxy) FILTER (x_min < x_max) / sum(sxx) FILTER (x_min < x_max) AS slope
    FROM {fit_lines_sql(_STATE_CASES, "outcome, state")} GROUP BY outcome"""

INFLUENTIAL_COUNTIES = f"""
    SELECT outcome, county_code, county_name, y AS crude_rate, w AS population,
           w * (1 / sum_w + pow(x - x_mean, 2) / sxx) AS leverage,
           w * pow(residual, 2) * leverage / (2 * ssr / (n - 2) * pow(1 - leverage, 2))
               AS cooks_distance
    FROM {_RESIDUALS} WHERE leverage < 1 - 1e-9 AND cooks_distance > 4 / n"""

RESIDUAL_SPATIAL_AUTOCORRELATION = f"""
    WITH centred AS MATERIALIZED (
        SELECT outcome, geoid, avg(residual) - avg(avg(residual)) OVER (PARTITION BY outcome) AS z
        FROM {_RESIDUALS} JOIN counties ON county_code = {number("geoid")} GROUP BY 1, 2),
    products AS (
        SELECT a.outcome, count(*) AS pairs, avg(a.z * b.z) AS product
        FROM {NEIGHBOURS} JOIN centred a ON a.geoid = geoid_a
        JOIN centred b ON b.geoid = geoid_b AND b.outcome = a.outcome GROUP BY 1)
    SELECT outcome, count(z) AS county_count, coalesce(max(pairs), 0) AS pair_count,
           max(product) / nullif(avg(z * z), 0) AS morans_i
    FROM {LINES} LEFT JOIN centred USING (outcome) LEFT JOIN products USING (outcome)
    WHERE ssr IS NOT NULL GROUP BY outcome"""
