"""Quantiles, histograms, density curves and correlations, for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from wellgrid.operators.lookup import LookupTable
from wellgrid.operators.ordering import with_running_aggregate
from wellgrid.runtime import repartition_for_fanout
from wellgrid.storage import checkpoint

# Number of curve points evaluated per row in the density aggregation.
_POINTS_PER_ROW = 20


def value_counts(
    rows: DataFrame, by: Sequence[str], value: str, weight: str = "1"
) -> DataFrame:
    """Compute and checkpoint the ``frequency`` of each distinct non-null ``value`` per group."""
    values = rows.selectExpr(*by, f"{value} AS value", f"{weight} AS copies")
    groups = values.filter("value IS NOT NULL").groupBy(*by, "value")
    return checkpoint(groups.agg(F.expr("sum(copies) AS frequency")))


def exact_quantiles(
    counts: DataFrame,
    by: Sequence[str],
    probabilities: Mapping[str, float],
    *extra_aggs: Column,
) -> DataFrame:
    """Compute ``n`` and the named, linearly interpolated quantiles from :func:`value_counts`.

    Spark's ``percentile`` would collect all distinct values of a group in one task. This ranks the
    values per range partition instead, and keeps only those at the target ranks. ``extra_aggs``
    are additional aggregates over ``counts``, computed in the same pass.
    """
    ranked = with_running_aggregate(counts, by, ["value"], "sum", "frequency")

    def value_at_rank(rank: str) -> str:
        return f"max(value) FILTER (WHERE running - frequency <= {rank} AND {rank} < running)"

    quantiles = []
    for name, probability in probabilities.items():
        position = f"(overall - 1) * {float(probability)!r}D"
        lower = value_at_rank(f"floor({position})")
        upper = value_at_rank(f"ceil({position})")
        weight = f"max({position} - floor({position}))"
        quantiles.append(F.expr(f"{lower} + ({upper} - {lower}) * {weight} AS {name}"))
    return ranked.groupBy(*by).agg(F.expr("max(overall) AS n"), *quantiles, *extra_aggs)


def approx_quantiles(
    rows: DataFrame,
    group_col: str,
    value: str,
    percentiles: Sequence[int],
    accuracy: int = 1000,
) -> DataFrame:
    """Compute approximate quantiles per ``group_col``, plus overall ones under a null group.

    The rank error is at most n / ``accuracy``.
    """
    probabilities = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    aggregated = rows.rollup(group_col).agg(
        F.expr(f"count({value}) AS n"),
        F.expr(
            f"approx_percentile({value}, array({probabilities}), {accuracy}) AS quantiles"
        ),
    )
    inline_expr = (
        f"inline(arrays_zip(array({', '.join(map(str, percentiles))}), quantiles))"
    )
    exploded = aggregated.filter("n > 0").selectExpr(
        group_col, "n", f"{inline_expr} AS (pct, value)"
    )
    return exploded.select(group_col, "pct", "n", "value")


class Distribution:
    """Per-group summary of non-null values, computed once for a histogram and a density curve.

    ``num_bins`` defaults to the larger of Sturges' rule and the Freedman-Diaconis rule, with the
    latter capped at 2 * sqrt(n).
    """

    def __init__(
        self,
        rows: DataFrame,
        by: Sequence[str],
        value: str,
        num_bins: int | None = None,
    ):
        self._by = list(by)
        self._counts = value_counts(rows, by, value)
        quartiles = {"lowest": 0, "q1": 0.25, "q3": 0.75, "highest": 1}
        # Derive the sum of squared deviations from covariances to avoid catastrophic cancellation.
        sum_squares = """count(*) * (covar_pop(frequency * value, value)
                     - sum(frequency * value) / sum(frequency) * covar_pop(frequency, value))"""
        stats = exact_quantiles(
            self._counts, by, quartiles, F.expr(f"{sum_squares} AS squares")
        )
        sturges = "length(bin(n - 1)) + 1"
        freedman_diaconis = "try_divide((highest - lowest) * cbrt(n), 2 * (q3 - q1))"
        bins_expr = (
            num_bins
            or f"greatest({sturges}, ceil(least(2 * sqrt(n), {freedman_diaconis})))"
        )
        self._layouts = LookupTable(
            stats.selectExpr(
                *by,
                "n",
                f"int(if(lowest < highest, {bins_expr}, 1)) AS bins",
                "if(lowest < highest, lowest, lowest - 0.5D) AS start",
                "if(lowest < highest, highest, highest + 0.5D) AS stop",
                "(stop - start) / bins AS width",
                "if(lowest < highest, sqrt(squares / (n - 1)) * pow(n, -0.2D), NULL) AS bandwidth",
            )
        )

    def histogram(self) -> DataFrame:
        """Return ``frequency`` per equal-width bin, including empty bins. The last is closed."""
        by = self._by
        # Rounding can put a value on a bin edge into the wrong bin, so check against the edges.
        binned = self._layouts.join(self._counts, by).selectExpr(
            *by,
            "frequency",
            "int(floor((value - start) / width)) AS guess",
            """least(bins - 1, guess - int(value < start + guess * width)
                                     + int(value >= start + (guess + 1) * width)) AS bin_no""",
        )
        bin_counts = binned.groupBy(*by, "bin_no").agg(
            F.expr("sum(frequency) AS frequency")
        )
        all_bins = self._layouts.rows.selectExpr(
            "*", "explode(sequence(0, bins - 1)) AS bin_no"
        )
        return all_bins.join(bin_counts, [*by, "bin_no"], "left").selectExpr(
            *by,
            "bin_no",
            "start + bin_no * width AS bin_low",
            "if(bin_no = bins - 1, stop, start + (bin_no + 1) * width) AS bin_high",
            "coalesce(frequency, 0) AS frequency",
        )

    def density_curve(self, points: int = 200) -> DataFrame:
        """Estimate a Gaussian kernel density with Scott's bandwidth over each group's value range.

        ``scaled_count`` is the density scaled to match the histogram. Constant groups are omitted.
        """
        by = self._by
        step = f"((stop - start) / {points - 1})"
        kernels = self._layouts.join(
            repartition_for_fanout(self._counts, *by, "value"), by
        ).filter("bandwidth > 0")
        scaled = kernels.selectExpr(
            *by,
            "frequency",
            "(value - start) / bandwidth AS z",
            f"{step} / bandwidth AS z_step",
        )
        batch_starts = (
            f"explode(sequence(0, {points - 1}, {_POINTS_PER_ROW})) AS first_point"
        )
        sum_exprs = ", ".join(
            f"sum(frequency * exp(-0.5D * pow(z - (first_point + {i}D) * z_step, 2)))"
            for i in range(_POINTS_PER_ROW)
        )
        kernel_sums = (
            scaled.selectExpr("*", batch_starts)
            .groupBy(*by, "first_point")
            .agg(F.expr(f"array({sum_exprs}) AS sums"))
            .selectExpr("*", "posexplode(sums) AS (i, kernel_sum)")
            .selectExpr(*by, "first_point + i AS point_no", "kernel_sum")
        )
        return self._layouts.join(
            kernel_sums.filter(f"point_no < {points}"), by
        ).selectExpr(
            *by,
            "point_no",
            f"if(point_no = {points - 1}, stop, start + point_no * {step}) AS value",
            "kernel_sum / (n * bandwidth * sqrt(2 * pi())) AS density",
            "density * n * width AS scaled_count",
        )


def numeric_columns(rows: DataFrame, *, without: Sequence[str] = ()) -> list[str]:
    fields = rows.schema.fields
    return [
        f.name
        for f in fields
        if isinstance(f.dataType, NumericType) and f.name not in without
    ]


def correlation_matrix(rows: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute pairwise-complete Pearson's r for each column pair; null if either is constant."""
    pairs = ", ".join(
        f"struct('{a}' AS measure_a, '{b}' AS measure_b, {min(i, j)} AS i, {max(i, j)} AS j)"
        for (i, a), (j, b) in product(enumerate(measures), repeat=2)
    )
    values = rows.selectExpr(
        f"CAST(array({', '.join(measures)}) AS ARRAY<DOUBLE>) AS v"
    )
    # Add a null row so every pair appears in the output, even when the input is empty.
    values = values.union(rows.sparkSession.sql("SELECT NULL"))
    paired = values.selectExpr("v", f"inline(array({pairs}))").selectExpr(
        "*", "if(v[j] IS NULL, NULL, v[i]) AS a", "if(v[i] IS NULL, NULL, v[j]) AS b"
    )
    # Unlike ``corr``, this does not fail on a constant column in ANSI mode.
    r = "try_divide(covar_pop(a, b), sqrt(var_pop(a) * var_pop(b)))"
    return paired.groupBy("measure_a", "measure_b").agg(
        F.expr("count(a) AS n"),
        F.expr(
            f"if(min(a) < max(a) AND min(b) < max(b), greatest(-1, least(1, {r})), NULL) AS r"
        ),
    )


def with_point_size(
    rows: DataFrame,
    by: Sequence[str],
    weight: str,
    min_size: float = 20,
    max_size: float = 200,
) -> DataFrame:
    """Add ``point_size`` by min-max scaling ``weight`` within each group."""
    bounds = rows.groupBy(*by).agg(
        F.min(weight).alias("_least"), F.max(weight).alias("_most")
    )
    size_offset = (
        f"try_divide({max_size - min_size}D * ({weight} - _least), _most - _least)"
    )
    size_expr = f"{min_size}D + coalesce({size_offset}, 0) AS point_size"
    return LookupTable(bounds).join(rows, by).selectExpr(*rows.columns, size_expr)
