"""Queries on county class profiles."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from wellgrid.jobs import county_profile
from wellgrid.operators import profile
from wellgrid.operators.cells import approx_distinct_locations
from wellgrid.operators.clusters import cluster_shares
from wellgrid.operators.distributions import correlation_matrix
from wellgrid.operators.ordering import paginate
from wellgrid.scheme import LITHIUM_SCHEME
from wellgrid.sources.outputs import OutputFolder
from wellgrid.sources.tables import load, table_path


def _load_county_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.count_by_county(load(spark, data_dir, "county_cells"))


def aggregate_county_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate assigned cells into the 35-column county profile, validate it and write CSV."""
    output = OutputFolder.scratch(spark, "county-profile")
    return county_profile.aggregate_profile(
        output, table_path(data_dir, "county_cells")
    )


def rasters_to_county_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 35-column county profile from GeoTIFF files and boundary shapefiles in one job."""
    return county_profile.profile_rasters(
        OutputFolder.scratch(spark, "raster-profile"),
        table_path(data_dir, "raster_files"),
        table_path(data_dir, "boundary_files"),
    )


def top_county_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten county names with the most cells."""
    cells = load(spark, data_dir, "county_cells")
    return profile.commonest_names(profile.count_cells(cells, ["county_name"]))


def unassigned_cell_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cells included in the county profile and those dropped, by reason."""
    return profile.audit_removed_cells(
        profile.count_cells(load(spark, data_dir, "county_cells"))
    )


def profile_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of profiled counties, total cell count and mean cells per county."""
    return profile.summarize_profile(_load_county_counts(spark, data_dir))


def largest_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the five counties with the most cells."""
    return profile.top_counties_by_cells(_load_county_counts(spark, data_dir))


def profile_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the counties with inconsistent totals or percentages, or a missing well type."""
    return profile.broken_rules(
        profile.county_profile(load(spark, data_dir, "county_cells"))
    )


def dominant_class_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count counties by dominant class, with each class's share of all counties."""
    return profile.dominant_class_shares(
        profile.dominant_class_by_county(load(spark, data_dir, "county_cells"))
    )


def dominant_class_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each county's dominant class margin over the runner-up to identify near ties."""
    return profile.dominance_margins(_load_county_counts(spark, data_dir))


def browse_profile_page(
    spark: SparkSession,
    data_dir: str,
    contains: Mapping[str, str] | None = None,
    page: int = 1,
    page_size: int = 50,
) -> DataFrame:
    """Return one page of the 35-column county profile, optionally filtered on any columns."""
    counties = profile.county_profile(load(spark, data_dir, "county_cells"))
    return paginate(counties, page, page_size, contains)


def exposure_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the counties' mean and dominant classes, overall and per well type."""
    counties = profile.county_profile(load(spark, data_dir, "county_cells"))
    return correlation_matrix(counties, LITHIUM_SCHEME.measures)


def state_class_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the county counts to state and national level."""
    return profile.build_state_profile(_load_county_counts(spark, data_dir))


def approx_county_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate count of distinct cell locations per county."""
    return approx_distinct_locations(load(spark, data_dir, "county_cells"))


def county_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the counties into six clusters by their class shares."""
    count_cols = LITHIUM_SCHEME.class_columns()
    share_cols = LITHIUM_SCHEME.class_columns(stem="share")
    class_shares = _load_county_counts(spark, data_dir).selectExpr(
        *profile.COUNTY_KEYS,
        *(f"{count_cols[k]} / total_grid_cells AS {share_cols[k]}" for k in share_cols),
    )
    return cluster_shares(class_shares, list(share_cols.values()))
