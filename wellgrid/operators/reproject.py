"""Convert coordinates between degrees and the coordinate system named in each row's ``crs``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellgrid.functions.projections import GEOGRAPHIC_CRS_CODES, PROJECTIONS


def is_supported_crs() -> Column:
    supported_codes = ", ".join(
        f"'{crs}'" for crs in (*GEOGRAPHIC_CRS_CODES, *PROJECTIONS)
    )
    return F.expr(f"crs IS NULL OR crs IN ({supported_codes})")


def _case_by_crs(build_expr: Callable, default_expr: str) -> Column:
    branches = " ".join(
        f"WHEN '{crs}' THEN {build_expr(proj)}" for crs, proj in PROJECTIONS.items()
    )
    return F.expr(f"CASE crs {branches} ELSE {default_expr} END")


def to_degrees(df: DataFrame, *coord_cols: tuple[str, str]) -> DataFrame:
    """Convert each pair of x and y columns to longitude and latitude, keeping the column names.

    Rows with an unsupported CRS cannot be converted and are dropped.
    """
    intermediate_cols, latitude_cols = {}, {}
    for x, y in coord_cols:
        intermediate_cols[x] = _case_by_crs(lambda proj: proj.longitude(x, y), x)
        intermediate_cols[y] = _case_by_crs(lambda proj: proj.auxiliary(x, y), y)
        latitude_cols[y] = _case_by_crs(lambda proj: proj.latitude(y), y)
    return (
        df.filter(is_supported_crs())
        .withColumns(intermediate_cols)
        .withColumns(latitude_cols)
    )


def from_degrees(df: DataFrame, *coord_cols: tuple[str, str]) -> DataFrame:
    """Project longitude and latitude into each row's CRS. The inverse of :func:`to_degrees`."""
    projected_cols = {}
    for x, y in coord_cols:
        projected_cols[x] = _case_by_crs(lambda proj: proj.project(x, y)[0], x)
        projected_cols[y] = _case_by_crs(lambda proj: proj.project(x, y)[1], y)
    return df.filter(is_supported_crs()).withColumns(projected_cols)
