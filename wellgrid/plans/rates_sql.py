"""The death rate queries in DuckDB SQL."""

from wellgrid.plans.assignment_sql import BOUNDARY_CHANGE_AUDIT
from wellgrid.plans.shared_sql import CASES, OUTCOMES, PROFILE, RATES, number
from wellgrid.plans.updates_sql import UPSERT_MORTALITY_REVISIONS

_BINNING_CTES = f"""
    rates AS MATERIALIZED (SELECT outcome, crude_rate FROM {RATES} WHERE crude_rate IS NOT NULL),
    layouts AS (
        SELECT outcome, count(*) AS n, min(crude_rate) AS low, max(crude_rate) AS high,
               stddev_samp(crude_rate) * pow(n, -0.2) AS bandwidth,
               quantile_cont(crude_rate, 0.75) - quantile_cont(crude_rate, 0.25) AS iqr,
               if(low = high, 1, ceil(greatest(log2(n) + 1, least(
                   2 * sqrt(n), (high - low) * cbrt(n) / nullif(2 * iqr, 0)))))::INT AS bins
        FROM rates GROUP BY outcome)"""

BROWSE_MORTALITY_PAGE = """
    SELECT row_number() OVER (ORDER BY outcome, county, county_code, deaths, population, crude_rate)
               AS row_no, * EXCLUDE (released_at)
    FROM mortality WHERE regexp_matches(county, '[Hh][Oo][Ll][Tt]')
    QUALIFY row_no BETWEEN 51 AND 100"""

RATE_HISTOGRAM = f"""
    WITH {_BINNING_CTES},
    every_bin AS (
        SELECT outcome, i::INT AS bin_no, i = bins - 1 AS is_last,
               if(low = high, low - 0.5, low + i * ((high - low) / bins)) AS bin_low,
               CASE WHEN low = high THEN low + 0.5 WHEN is_last THEN high
                    ELSE low + (i + 1) * ((high - low) / bins) END AS bin_high
        FROM (SELECT *, unnest(range(bins)) AS i FROM layouts))
    SELECT outcome, bin_no, bin_low, bin_high,
           count(*) FILTER (crude_rate >= bin_low AND (crude_rate < bin_high OR is_last))
               AS rate_count
    FROM every_bin JOIN rates USING (outcome) GROUP BY ALL"""

RATE_DENSITY_CURVE = f"""
    WITH {_BINNING_CTES}
    SELECT outcome, i::INT AS point_no, low + i * (high - low) / 199 AS rate,
           avg(exp(-pow((crude_rate - low - i * (high - low) / 199) / bandwidth, 2) / 2))
               / (bandwidth * sqrt(2 * pi())) AS density,
           density * n * (high - low) / bins AS scaled_count
    FROM (SELECT *, unnest(range(200)) AS i FROM layouts WHERE low < high)
    JOIN rates USING (outcome) GROUP BY outcome, i, n, low, high, bandwidth, bins"""

COUNTY_OUTCOME_JOIN = f"""
    SELECT outcome, county_code, county_name, dominant_category, population, crude_rate
    FROM (SELECT *, unnest((SELECT list(outcome) FROM {OUTCOMES})) AS outcome FROM {PROFILE})
    LEFT JOIN {RATES} USING (outcome, county_code)"""

POPULATION_SCALED_POINTS = f"""
    SELECT outcome, county_code, county_name, x AS dominant_category, y AS crude_rate,
           w AS population,
           20 + coalesce(180 * (w - min(w) OVER whole)
                         / nullif(max(w) OVER whole - min(w) OVER whole, 0), 0) AS point_size
    FROM {CASES} WINDOW whole AS (PARTITION BY outcome)"""

COMPLETE_CASE_AUDIT = f"""
    WITH codes AS (SELECT DISTINCT county_code AS code FROM {PROFILE})
    SELECT outcome, count(*) AS rows_in, count(*) - count(code) AS no_county,
           count(code) FILTER (crude_rate IS NULL) AS no_rate,
           count(code + crude_rate) FILTER (coalesce(population, 0) <= 0) AS no_population,
           count(code + crude_rate) FILTER (population > 0) AS usable,
           (SELECT count(*) FROM codes) - count(DISTINCT code) AS codes_without_row
    FROM {RATES} LEFT JOIN codes ON code = county_code GROUP BY outcome"""

POOLED_RATE_BY_CLASS = f"""
    SELECT *, pooled_rate / nullif(max(if(dominant_category = 1, pooled_rate, NULL))
                                   OVER (PARTITION BY outcome), 0) AS rate_ratio
    FROM (SELECT outcome, dominant_category, count(*) AS n, sum(deaths)::BIGINT AS deaths,
                 sum(population)::BIGINT AS population,
                 sum(deaths) / sum(population) * 100000 AS pooled_rate
          FROM {PROFILE} JOIN mortality USING (county_code)
          WHERE deaths >= 0 AND population > 0 GROUP BY 1, 2)"""

POPULATION_EXPOSURE_BY_CLASS = f"""
    WITH shares AS (
        SELECT code AS county_code, well_type, lithium_category,
               count(*) / sum(count(*)) OVER (PARTITION BY code, well_type) AS share
        FROM (SELECT {number("county_code")} AS code, well_type, lithium_category FROM county_cells)
        WHERE well_type IN ('domestic', 'public') AND lithium_category BETWEEN 1 AND 4
        GROUP BY 1, 2, 3)
    SELECT outcome, well_type, lithium_category, sum(people * share) AS exposed_population,
           sum(people * share) / sum(sum(people * share)) OVER (PARTITION BY outcome, well_type)
               AS population_share
    FROM (SELECT outcome, county_code, max(population) AS people FROM mortality
          WHERE population > 0 GROUP BY ALL)
    JOIN shares USING (county_code) GROUP BY 1, 2, 3"""

SMOOTHED_COUNTY_RATES = f"""
    WITH counted AS (
        SELECT *, deaths / population AS rate,
               sum(deaths) OVER whole / sum(population) OVER whole AS overall
        FROM ({UPSERT_MORTALITY_REVISIONS})
        WHERE deaths >= 0 AND population > 0 WINDOW whole AS (PARTITION BY outcome)),
    spread AS (
        SELECT *, greatest(0, sum(population * pow(rate - overall, 2)) OVER whole
                              / sum(population) OVER whole
                              - overall / avg(population) OVER whole) AS prior
        FROM counted WINDOW whole AS (PARTITION BY outcome))
    SELECT outcome, county_code, deaths, population, rate * 100000 AS observed_rate,
           if(prior > 0, prior / (prior + overall / population), 0) AS reliability,
           (overall + reliability * (rate - overall)) * 100000 AS smoothed_rate
    FROM spread"""

REALLOCATE_DEATHS_TO_COUNTIES = f"""
    WITH shares AS (
        SELECT old_code, new_geoid, cells / sum(cells) OVER (PARTITION BY old_code) AS share
        FROM ({BOUNDARY_CHANGE_AUDIT}) WHERE old_code IS NOT NULL AND new_geoid IS NOT NULL)
    SELECT *, deaths / population * 100000 AS rate FROM (
        SELECT outcome, new_geoid AS geoid, count(*) AS source_count,
               sum(deaths * coalesce(share, 1)) AS deaths,
               sum(population * coalesce(share, 1)) AS population
        FROM ({UPSERT_MORTALITY_REVISIONS}) LEFT JOIN shares ON county_code = old_code
        WHERE deaths >= 0 AND population > 0 GROUP BY ALL)"""
