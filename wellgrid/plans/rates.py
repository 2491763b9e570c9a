"""Queries on death rates and their joins to the county profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wellgrid.operators import distributions, outcomes, profile
from wellgrid.operators.assignment import count_boundary_changes
from wellgrid.operators.containment import ZoneIndex
from wellgrid.operators.ordering import paginate
from wellgrid.plans.inputs import (
    load_county_class_lookup,
    load_county_shapes,
    load_death_rates,
    load_study_cases,
)
from wellgrid.sources.tables import load

REPORTED_PERCENTILES = (5, 25, 50, 75, 95)


def browse_mortality_page(
    spark: SparkSession,
    data_dir: str,
    county: str = "holt",
    page: int = 2,
    page_size: int = 50,
) -> DataFrame:
    """Return one page of the mortality table, filtered by county and sorted by all columns."""
    mortality = load(spark, data_dir, "mortality").drop("released_at")
    return paginate(mortality, page, page_size, contains={"county": county})


def rate_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each outcome's death rates in automatically chosen equal-width bins."""
    rates = distributions.Distribution(
        load_death_rates(spark, data_dir), ["outcome"], "crude_rate"
    )
    return rates.histogram().withColumnRenamed("frequency", "rate_count")


def rate_density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a kernel density estimate of each outcome's rates, also scaled to histogram counts."""
    rates = distributions.Distribution(
        load_death_rates(spark, data_dir), ["outcome"], "crude_rate"
    )
    return rates.density_curve().withColumnRenamed("value", "rate")


def approx_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate five quantiles of the death rates, per outcome and over all outcomes."""
    quantiles = distributions.approx_quantiles(
        load_death_rates(spark, data_dir), "outcome", "crude_rate", REPORTED_PERCENTILES
    )
    return quantiles.withColumnRenamed("value", "rate")


def county_outcome_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join counties to each outcome's population and rate, keeping unmatched counties."""
    counties = load_county_class_lookup(spark, data_dir)
    return outcomes.join_county_outcomes(load(spark, data_dir, "mortality"), counties)


def population_scaled_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each outcome's complete cases with a point size from 20 to 200, scaled by population."""
    return distributions.with_point_size(
        load_study_cases(spark, data_dir), ["outcome"], "population"
    )


def complete_case_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each outcome's mortality records used for regression and those excluded, by reason."""
    counties = profile.count_by_county(load(spark, data_dir, "county_cells"))
    return outcomes.audit_cases(load_death_rates(spark, data_dir), counties)


def pooled_rate_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pool deaths and population by dominant class, with rate ratios against the lowest class."""
    mortality = load(spark, data_dir, "mortality")
    counties = load_county_class_lookup(spark, data_dir)
    return outcomes.compute_pooled_rates(
        outcomes.aggregate_deaths_by_class(mortality, counties)
    )


def population_exposure_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the population exposed to each class, allocating county population by cell share."""
    counts = profile.count_by_code(load(spark, data_dir, "county_cells"))
    return outcomes.exposed_population(load(spark, data_dir, "mortality"), counts)


def smoothed_county_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stabilise small-county rates with empirical Bayes shrinkage towards the outcome mean."""
    return outcomes.smooth_rates(load(spark, data_dir, "mortality"))


def reallocate_deaths_to_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reallocate deaths and population from historical county codes to the current boundaries."""
    counties = ZoneIndex(load_county_shapes(spark, data_dir))
    boundary_changes = count_boundary_changes(
        load(spark, data_dir, "county_cells"), counties
    )
    return outcomes.reallocate_deaths(
        load(spark, data_dir, "mortality"), boundary_changes
    )
