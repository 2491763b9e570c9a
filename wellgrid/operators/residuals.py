"""Regression diagnostics that require a second pass over the observations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wellgrid.functions.numbers import to_number
from wellgrid.operators.lookup import LookupTable
from wellgrid.operators.ordering import with_slice_number
from wellgrid.operators.regression import STUDY_SPEC, RegressionSpec, fit_lines, predict
from wellgrid.runtime import get_rows_per_task, run_concurrently
from wellgrid.storage import checkpoint

# Leverage this close to 1 forces the fit through the observation, so Cook's distance is undefined.
_LEVERAGE_TOLERANCE = 1e-9


def _compute_residuals(
    observations: DataFrame, spec: RegressionSpec, lines: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the non-exact fits, and their observations with model columns and a ``residual``."""
    lines = fit_lines(observations, spec) if lines is None else lines
    models = LookupTable(lines.filter("ssr IS NOT NULL"))
    predictions = predict(observations, models, spec)
    return models.rows, predictions.selectExpr(
        "*", f"{spec.y} - predicted_rate AS residual"
    )


def find_influential_cases(
    observations: DataFrame, spec: RegressionSpec = STUDY_SPEC
) -> DataFrame:
    """Return observations whose Cook's distance exceeds 4 / n, with that distance and leverage."""
    _, residuals = _compute_residuals(observations, spec)
    influence_stats = residuals.selectExpr(
        "*",
        f"{spec.w} * (1 / sum_w + pow({spec.x} - x_mean, 2) / sxx) AS leverage",
        f"""try_divide({spec.w} * pow(residual, 2) * leverage,
                       2 * ssr / (n - 2) * pow(1 - leverage, 2)) AS cooks_distance""",
    )
    influential = influence_stats.filter(
        f"leverage < 1 - {_LEVERAGE_TOLERANCE} AND cooks_distance > 4 / n"
    )
    return influential.select(*observations.columns, "leverage", "cooks_distance")


def compute_diagnostics(
    observations: DataFrame,
    order_cols: Sequence[str],
    spec: RegressionSpec = STUDY_SPEC,
    lines: DataFrame | None = None,
) -> DataFrame:
    """Compute weighted-residual normality and autocorrelation, and each model's condition number.

    ``order_cols`` orders the observations for the Durbin-Watson statistic. Pass already fitted
    models as ``lines`` to save a pass over the data.
    """
    group_cols = list(spec.by)
    models, residuals = _compute_residuals(observations, spec, lines)
    weighted_residuals = residuals.selectExpr(
        *group_cols, *order_cols, f"sqrt({spec.w}) * residual AS error"
    )
    if models.filter(f"n > {get_rows_per_task(observations.sparkSession)}").isEmpty():
        sliced_residuals = weighted_residuals.withColumn("slice_no", F.lit(0))
    else:
        sliced_residuals = with_slice_number(
            checkpoint(weighted_residuals), [*group_cols, *order_cols]
        )
    # The residual mean is small relative to the spread, so raw power sums are numerically stable.
    moments = models.join(
        _aggregate_residual_sums(sliced_residuals, group_cols, order_cols), group_cols
    ).selectExpr(
        "*",
        "sum_1 / n AS mean",
        "sum_2 / n - mean * mean AS variance",
        "((sum_3 - 3 * mean * sum_2) / n + 2 * pow(mean, 3)) / pow(variance, 1.5D) AS skew",
        """((sum_4 - 4 * mean * sum_3 + 6 * mean * mean * sum_2) / n - 3 * pow(mean, 4))
           / pow(variance, 2) AS kurtosis""",
    )
    return _with_omnibus_test(moments).selectExpr(
        *group_cols,
        "skew",
        "kurtosis",
        "n / 6 * (pow(skew, 2) + pow(kurtosis - 3, 2) / 4) AS jarque_bera",
        "exp(-jarque_bera / 2) AS jarque_bera_p",
        "omnibus",
        "exp(-omnibus / 2) AS omnibus_p",
        "squared_steps / sum_2 AS durbin_watson",
        # The condition number k satisfies k + 1 / k = trace / sqrt(determinant).
        """exp(acosh(greatest(1D, (sum_w * (1 + pow(x_mean, 2)) + sxx) / sqrt(sum_w * sxx) / 2)))
           AS condition_number""",
    )


def _aggregate_residual_sums(
    sliced_residuals: DataFrame, group_cols: list[str], order_cols: Sequence[str]
) -> DataFrame:
    """Sum the first four powers of the residuals and their squared successive differences.

    Differences are computed within each slice first, then across slice boundaries.
    """
    powers = {f"sum_{k}": " * ".join(["error"] * k) for k in range(1, 5)}
    slice_window = Window.partitionBy(*group_cols, "slice_no").orderBy(*order_cols)
    lagged_residuals = sliced_residuals.withColumns(
        {
            "before": F.lag("error").over(slice_window),
            "after": F.lead("error").over(slice_window),
        }
    )
    slice_sums = lagged_residuals.groupBy(*group_cols, "slice_no").agg(
        *(F.expr(f"sum({power}) AS {name}") for name, power in powers.items()),
        F.expr("coalesce(sum(pow(error - before, 2)), 0) AS inner_steps"),
        F.expr("max(error) FILTER (WHERE before IS NULL) AS first_error"),
        F.expr("max(error) FILTER (WHERE after IS NULL) AS last_error"),
    )
    group_window = Window.partitionBy(*group_cols).orderBy("slice_no")
    lagged_slices = slice_sums.withColumn(
        "before", F.lag("last_error").over(group_window)
    )
    return lagged_slices.groupBy(*group_cols).agg(
        *(F.expr(f"sum({name}) AS {name}") for name in powers),
        F.expr(
            "sum(inner_steps + coalesce(pow(first_error - before, 2), 0)) AS squared_steps"
        ),
    )


def _with_omnibus_test(moments: DataFrame) -> DataFrame:
    """Add the K² statistic of D'Agostino, Belanger and D'Agostino (1990). Requires n >= 8."""
    with_sample_size = moments.selectExpr("*", "if(n >= 8, double(n), NULL) AS m")
    standardised = with_sample_size.selectExpr(
        "*",
        "skew * sqrt((m + 1) * (m + 3) / (6 * (m - 2))) AS skew_score",
        """sqrt(6 * (m * m + 27 * m - 70) * (m + 1) * (m + 3)
                / ((m - 2) * (m + 5) * (m + 7) * (m + 9)) - 2) - 1 AS skew_shape""",
        """(kurtosis - 3 * (m - 1) / (m + 1)) * (m + 1)
           / sqrt(24 * m * (m - 2) * (m - 3) / ((m + 3) * (m + 5))) AS tail_score""",
        """6 * (m * m - 5 * m + 2) / ((m + 7) * (m + 9))
           * sqrt(6 * (m + 3) * (m + 5) / (m * (m - 2) * (m - 3))) AS tail_skew""",
    )
    return standardised.selectExpr(
        *moments.columns,
        "asinh(skew_score * sqrt((skew_shape - 1) / 2)) / sqrt(ln(skew_shape) / 2) AS skew_z",
        "6 + 8 / tail_skew * (2 / tail_skew + sqrt(1 + 4 / pow(tail_skew, 2))) AS a",
        """(1 - 2 / (9 * a) - cbrt(try_divide(1 - 2 / a, 1 + tail_score * sqrt(2 / (a - 4)))))
           / sqrt(2 / (9 * a)) AS tail_z""",
        "pow(skew_z, 2) + pow(tail_z, 2) AS omnibus",
    )


def spatial_autocorrelation(
    observations: DataFrame,
    zones: DataFrame,
    neighbours: DataFrame,
    spec: RegressionSpec = STUDY_SPEC,
) -> DataFrame:
    """Compute Moran's I of county mean residuals over the ``geoid_a``, ``geoid_b`` neighbour pairs."""
    group_cols = list(spec.by)
    (models, residuals), geoid_lookup, neighbour_lookup = run_concurrently(
        observations.sparkSession,
        lambda: _compute_residuals(observations, spec),
        lambda: LookupTable(
            zones.select("geoid", to_number("geoid").alias("county_code"))
        ),
        lambda: LookupTable(neighbours),
    )
    county_residuals = geoid_lookup.join(residuals, ["county_code"])
    county_means = checkpoint(
        county_residuals.groupBy(*group_cols, "geoid").agg(F.expr("avg(residual) AS z"))
    )
    group_stats = county_means.groupBy(*group_cols).agg(
        F.expr("count(*) AS county_count"),
        F.expr("avg(z) AS centre"),
        F.expr("var_pop(z) AS spread"),
    )

    means_a, means_b = (
        county_means.selectExpr(
            *group_cols, f"geoid AS geoid_{suffix}", f"z AS z_{suffix}"
        )
        for suffix in "ab"
    )
    pairs = neighbour_lookup.join(means_a, ["geoid_a"]).join(
        means_b.hint("merge"), [*group_cols, "geoid_b"]
    )
    pair_stats = pairs.groupBy(*group_cols).agg(
        F.expr("count(*) AS pair_count"),
        F.expr("avg(z_a * z_b) AS mean_product"),
        F.expr("avg(z_a + z_b) AS mean_sum"),
    )
    joined = models.join(group_stats, group_cols, "left").join(
        pair_stats, group_cols, "left"
    )
    # Variance within the rates' rounding error means all mean residuals are equal, so return null.
    return joined.selectExpr(
        *group_cols,
        "coalesce(county_count, 0) AS county_count",
        "coalesce(pair_count, 0) AS pair_count",
        """if(spread > pow(1e-12 * y_mean, 2),
              (mean_product - centre * mean_sum + centre * centre) / spread, NULL) AS morans_i""",
    )
