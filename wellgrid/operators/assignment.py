"""Assign cells to counties and compute match statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellgrid.functions.numbers import (
    format_county_code,
    nan_to_null,
    percent,
    to_number,
)
from wellgrid.operators.containment import ZoneIndex
from wellgrid.runtime import prevent_pushdown
from wellgrid.scheme import LITHIUM_SCHEME, ClassificationScheme

_COPIES_PER_CHUNK = 4096


def assign_counties(cells: DataFrame, county_index: ZoneIndex) -> DataFrame:
    """Return one row per cell and containing county. Unmatched cells get an empty county code.

    The index must include the ``geoid`` and ``county_name`` labels.
    """
    return county_index.locate(cells).select(
        nan_to_null("longitude").alias("longitude"),
        nan_to_null("latitude").alias("latitude"),
        "well_type",
        format_county_code("geoid").alias("county_code"),
        "county_name",
        "lithium_category",
    )


def match_rate(
    counts: DataFrame, match_condition: str = "county_code != ''"
) -> DataFrame:
    """Compute matched and unmatched row counts and percentages from assigned cell counts."""
    return counts.selectExpr(
        "coalesce(sum(total_grid_cells), 0) AS joined_rows",
        f"coalesce(sum(total_grid_cells) FILTER (WHERE {match_condition}), 0) AS matched",
    ).select(
        "*",
        F.expr("joined_rows - matched AS unmatched"),
        percent("matched", "joined_rows", 1).alias("matched_pct"),
        percent("joined_rows - matched", "joined_rows", 1).alias("unmatched_pct"),
    )


def count_boundary_changes(
    assigned_df: DataFrame, county_index: ZoneIndex
) -> DataFrame:
    """Count cells by their original county code and the county that currently contains them."""
    located_df = county_index.locate(
        assigned_df.select("longitude", "latitude", "county_code")
    )
    raw_code_counts = located_df.groupBy("county_code", "geoid").count()
    transition_counts = raw_code_counts.groupBy(
        to_number("county_code").alias("old_code"), F.col("geoid").alias("new_geoid")
    ).agg(F.expr("sum(count) AS cells"))
    is_unchanged = F.coalesce(
        to_number("new_geoid") == F.col("old_code"),
        F.expr("old_code IS NULL AND new_geoid IS NULL"),
    )
    return transition_counts.withColumn("moved", ~is_unchanged)


def sample_rows(df: DataFrame, fraction: float, seed: int = 0) -> DataFrame:
    """Sample rows with probability ``fraction``. Each output row represents ``copies`` rows.

    Duplicate rows are counted, and each copy is sampled by hashing its values and copy index.
    The sample is therefore deterministic regardless of row order, file layout or partitioning.
    """
    is_sampled = (
        f"shiftrightunsigned(xxhash64({seed}, row, copy), 11) < {int(fraction * 2**53)}"
    )
    copy_indices = f"sequence(lot * {_COPIES_PER_CHUNK}, least((lot + 1) * {_COPIES_PER_CHUNK}, count) - 1)"
    return (
        df.groupBy(*df.columns)
        .count()
        .select(F.struct(*df.columns).alias("row"), "count")
        .selectExpr(
            "*", f"explode(sequence(0, (count - 1) DIV {_COPIES_PER_CHUNK})) AS lot"
        )
        .select(
            "row.*",
            prevent_pushdown(
                F.expr(f"size(filter({copy_indices}, copy -> {is_sampled}))")
            ).alias("copies"),
        )
        .filter("copies > 0")
    )


def compute_class_shares(
    sample: DataFrame,
    county_index: ZoneIndex,
    scheme: ClassificationScheme = LITHIUM_SCHEME,
) -> DataFrame:
    """Compute the sampled cell count and the fraction of cells in each class per ``geoid``."""
    share_exprs = (
        F.expr(
            f"sum(if(lithium_category = {category}, copies, 0)) / sum(copies) AS {name}"
        )
        for category, name in scheme.class_columns(stem="share").items()
    )
    return (
        county_index.locate(sample, "inner")
        .groupBy("geoid")
        .agg(F.expr("sum(copies) AS cells"), *share_exprs)
    )
