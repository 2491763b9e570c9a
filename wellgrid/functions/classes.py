"""Derive ordinal classes from pixel values, concentrations and per-class counts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from wellgrid.functions.numbers import round_scaled
from wellgrid.scheme import LITHIUM_SCHEME, ClassificationScheme


def is_valid_pixel(value: str = "pixel_value", nodata: str = "nodata") -> Column:
    """Return true unless the value is null, NaN, outside the int32 range or the NoData value."""
    return F.expr(
        f"{value} BETWEEN {-(2**31)}D AND {2**31 - 1}D AND NOT {value} <=> {nodata}"
    )


def classify(
    concentration: str, scheme: ClassificationScheme = LITHIUM_SCHEME
) -> Column:
    """Bin a concentration into its class. Null and NaN map to null."""
    branches = " ".join(
        f"WHEN {concentration} <= {limit!r}D THEN {k}"
        for k, limit in zip(scheme.classes, scheme.upper_limits)
    )
    last_branch = f"WHEN {concentration} <= double('inf') THEN {scheme.classes[-1]}"
    return F.expr(f"CASE {branches} {last_branch} END")


def count_classes(
    columns: Mapping[int, str], category: str = "lithium_category"
) -> list[Column]:
    """Build one row count aggregate per class, including classes with no rows."""
    return [
        F.expr(f"count_if({category} = {k}) AS {name}") for k, name in columns.items()
    ]


def dominant_class(counts: Mapping[int, str]) -> Column:
    """Return the most frequent class. Ties, including all-zero counts, go to the lowest class."""
    max_count = f"greatest({', '.join(counts.values())})"
    branches = " ".join(f"WHEN {counts[k]} THEN {k}" for k in sorted(counts))
    return F.expr(f"CASE {max_count} {branches} END")


def mean_class(
    counts: Mapping[int, str], total: str, decimals: int | None = 2
) -> Column:
    """Return the count-weighted sum of classes divided by ``total``, or null if ``total`` is 0."""
    mean = f"try_divide({' + '.join(f'{k} * {name}' for k, name in counts.items())}, {total})"
    return F.expr(mean) if decimals is None else round_scaled(mean, decimals)
