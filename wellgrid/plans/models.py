"""Regression queries relating county lithium classes to death rates.

A case is a county joined on county code to a mortality record with a numeric rate and a positive
population. Unless stated otherwise, each outcome is fitted with a population-weighted least
squares (WLS) regression of the rate on the county's dominant class.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wellgrid.functions.numbers import extract_state_code
from wellgrid.jobs import study
from wellgrid.operators import (
    outcomes,
    polygons,
    profile,
    regression,
    residuals,
    strata,
)
from wellgrid.operators.bootstrap import slope_intervals
from wellgrid.operators.lookup import LookupTable
from wellgrid.operators.poisson import fit_poisson_models
from wellgrid.operators.robust import huber_lines
from wellgrid.plans.inputs import (
    load_county_class_lookup,
    load_death_rates,
    load_study_cases,
)
from wellgrid.scheme import LITHIUM_SCHEME
from wellgrid.sources.catalog import Catalog
from wellgrid.sources.outputs import OutputFolder
from wellgrid.sources.tables import load, table_path

DISEASE_EXPORTS = {
    "ad": "County Deaths, 2001-2022*-AD.xls",
    "non_ad": "County Deaths, 2001-2022*-non AD.xls",
    "parkinsons": "County Deaths, 2001-2022*_Parkinsons.xls",
}


def _fit_study_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    joined_df = outcomes.left_join_counties(
        load_death_rates(spark, data_dir), load_county_class_lookup(spark, data_dir)
    )
    return regression.fit_lines(joined_df)


def _load_cases_with_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_study_cases(spark, data_dir).withColumn(
        "state", extract_state_code("county_code")
    )


def mortality_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the county profile and mortality tables in a catalog and run all analyses."""
    catalog = Catalog(
        OutputFolder.scratch(spark, "mortality-study"), "wellgrid_mortality"
    )
    catalog.replace(
        "county_profile", profile.county_profile(load(spark, data_dir, "county_cells"))
    )
    schema = load(spark, data_dir, "mortality").schema
    catalog.register("mortality", table_path(data_dir, "mortality"), schema)
    return study.analyse(catalog, "county_profile", "mortality")


def run_study_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the study end to end for the three diseases from rasters, shapefiles and raw exports."""
    return study.run_study(
        OutputFolder.scratch(spark, "study"),
        rasters=table_path(data_dir, "raster_files"),
        boundaries=table_path(data_dir, "boundary_files"),
        exports=data_dir,
        disease_files=DISEASE_EXPORTS,
    )


def wls_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return standard errors, t-tests and 95% confidence intervals for each intercept and slope."""
    return regression.coefficients(_fit_study_lines(spark, data_dir))


def wls_fit_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return R-squared, the F-test, log-likelihood and information criteria for each model."""
    return regression.fit_quality(_fit_study_lines(spark, data_dir))


def wls_residual_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute residual normality, serial correlation and conditioning diagnostics per model."""
    return residuals.compute_diagnostics(
        load_study_cases(spark, data_dir), study.CASE_SORT_COLUMNS
    )


def wls_trend_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each outcome's death rate at 100 evenly spaced class values."""
    return regression.trend_lines(_fit_study_lines(spark, data_dir))


def exposure_measure_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit each outcome on each of the six exposure measures as a sensitivity analysis."""
    counties = profile.county_profile(load(spark, data_dir, "county_cells"))
    measures = LookupTable(counties.select("county_code", *LITHIUM_SCHEME.measures))
    joined_df = outcomes.left_join_counties(load_death_rates(spark, data_dir), measures)
    models = regression.fit_each_measure(joined_df, LITHIUM_SCHEME.measures)
    return models.select("outcome", "measure", "n", "intercept", "slope")


def within_state_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each slope with state fixed effects to control for state-level confounding."""
    return strata.fit_fixed_effects_slopes(
        _load_cases_with_state(spark, data_dir), "state"
    )


def state_clustered_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each slope using standard errors clustered by state."""
    return strata.clustered_standard_errors(
        _load_cases_with_state(spark, data_dir), "state"
    )


def leave_one_state_out_slopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit each slope excluding one state at a time to check whether one drives the result."""
    return strata.leave_one_out_slopes(_load_cases_with_state(spark, data_dir), "state")


def class_linearity_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a lack-of-fit test to check whether the class can be modelled as a linear term."""
    return strata.lack_of_fit(load_study_cases(spark, data_dir))


def influential_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each model's most influential counties by Cook's distance."""
    return residuals.find_influential_cases(load_study_cases(spark, data_dir)).drop(
        "dominant_category"
    )


def outcome_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the slope of every outcome, and control the false discovery rate across them."""
    return regression.screen_slopes(_fit_study_lines(spark, data_dir))


def residual_spatial_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Moran's I of the county residuals, which the tests assume to be independent."""
    counties = load(spark, data_dir, "counties")
    cases = load_study_cases(spark, data_dir)
    return residuals.spatial_autocorrelation(
        cases, counties, polygons.neighbours(counties)
    )


def poisson_death_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Poisson regression to death counts to estimate the rate ratio per class increment."""
    mortality = load(spark, data_dir, "mortality")
    counties = load_county_class_lookup(spark, data_dir)
    return fit_poisson_models(outcomes.aggregate_deaths_by_class(mortality, counties))


def robust_rate_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit each model with Huber loss to limit the influence of outlier counties."""
    return huber_lines(load_study_cases(spark, data_dir))


def bootstrap_slope_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 95% confidence interval for each slope without assuming normal residuals."""
    return slope_intervals(load_study_cases(spark, data_dir))


def predict_withheld_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each outcome's model and predict the county rates that are suppressed or missing."""
    rates = load_death_rates(spark, data_dir)
    counties = load_county_class_lookup(spark, data_dir)
    return study.predict_missing_rates(
        OutputFolder.scratch(spark, "rate-models"), rates, counties
    )
