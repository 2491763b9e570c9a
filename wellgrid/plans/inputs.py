"""Input loaders shared by multiple queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wellgrid.operators import outcomes, profile
from wellgrid.operators.lookup import LookupTable
from wellgrid.sources.tables import load


def load_county_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the current county boundaries with ``geoid`` as their only identifier."""
    return load(spark, data_dir, "counties").select("geoid", "rings", "crs")


def load_death_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load mortality records with the rate parsed as a number, or null if it is not numeric."""
    return outcomes.parse_death_rates(load(spark, data_dir, "mortality"))


def load_county_class_lookup(spark: SparkSession, data_dir: str) -> LookupTable:
    """Build a lookup table of each profiled county's code, name and dominant class."""
    return LookupTable(
        profile.dominant_class_by_county(load(spark, data_dir, "county_cells"))
    )


def load_study_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join counties to mortality records and return the complete cases used for regression."""
    counties = load_county_class_lookup(spark, data_dir)
    return outcomes.complete_cases(load_death_rates(spark, data_dir), counties)
