"""Weighted least-squares regression per group, and statistics derived from the fitted models.

All groups are fitted in one aggregation. Weights are precision weights, not frequency weights: a
fit to n observations has n - 2 degrees of freedom regardless of their weights.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellgrid.functions.significance import t_critical_value, t_test_p_value
from wellgrid.operators.lookup import LookupTable
from wellgrid.operators.ordering import with_running_aggregate
from wellgrid.storage import checkpoint

# A fit with less than this fraction of variance unexplained is exact and has no residuals to test.
_EXACT_FIT_TOLERANCE = 1e-9


@dataclass(frozen=True)
class RegressionSpec:
    """Column names for a regression of ``y`` on ``x`` with weights ``w``, grouped by ``by``."""

    by: tuple[str, ...] = ("outcome",)
    x: str = "dominant_category"
    y: str = "crude_rate"
    w: str = "population"


STUDY_SPEC = RegressionSpec()


def fit_lines(df: DataFrame, spec: RegressionSpec = STUDY_SPEC) -> DataFrame:
    """Fit one model per group, returning ``n``, ``intercept``, ``slope`` and moments for inference.

    Rows with a missing x or y, or without a positive weight, are ignored. Groups with fewer than
    two distinct x values have null coefficients. ``ssr``, the weighted sum of squared residuals, is
    also null when the fit is exact, as is every statistic derived from it.
    """
    is_valid = f"nanvl(double({spec.x}) + {spec.y} + {spec.w}, NULL) IS NOT NULL AND {spec.w} > 0"
    masked = df.selectExpr(
        *spec.by,
        f"if({is_valid}, double({spec.w}), NULL) AS _w",
        f"if(_w IS NULL, NULL, double({spec.x})) AS _x",
        f"if(_w IS NULL, NULL, double({spec.y})) AS _y",
    )
    # Spark computes covariances about running means. Deriving the weighted moments from them takes
    # one pass and avoids the catastrophic cancellation of raw sums of squares.
    moment_exprs = (
        "count(_w) AS n",
        "sum(_w) AS sum_w",
        "sum(ln(_w)) AS sum_log_w",
        "min(_x) AS x_min",
        "max(_x) AS x_max",
        "min(_y) AS y_min",
        "max(_y) AS y_max",
        "avg(_x) AS x_plain",
        "avg(_y) AS y_plain",
        "count(_w) * covar_pop(_w, _x) AS wx",
        "count(_w) * covar_pop(_w, _y) AS wy",
        "count(_w) * covar_pop(_w * _x, _x) AS wxx",
        "count(_w) * covar_pop(_w * _x, _y) AS wxy",
        "count(_w) * covar_pop(_w * _y, _y) AS wyy",
    )
    moments = masked.groupBy(*spec.by).agg(*map(F.expr, moment_exprs))
    centred_moments = moments.selectExpr(
        *spec.by,
        "n",
        "sum_w",
        "sum_log_w",
        "x_min",
        "x_max",
        "y_min",
        "y_max",
        "x_plain + wx / sum_w AS x_mean",
        "y_plain + wy / sum_w AS y_mean",
        "if(x_min < x_max, wxx - x_mean * wx, 0D) AS sxx",
        "if(x_min < x_max AND y_min < y_max, wxy - x_mean * wy, 0D) AS sxy",
        "if(y_min < y_max, wyy - y_mean * wy, 0D) AS syy",
    )
    return with_coefficients(centred_moments)


def with_coefficients(moments: DataFrame) -> DataFrame:
    """Add ``slope``, ``intercept`` and ``ssr`` to the weighted means and centred sums."""
    return moments.selectExpr(
        "*",
        "try_divide(sxy, sxx) AS slope",
        "y_mean - slope * x_mean AS intercept",
        f"if(n > 2 AND syy - slope * sxy > {_EXACT_FIT_TOLERANCE} * syy, syy - slope * sxy, NULL) AS ssr",
    )


def slope_label(slope: str = "slope") -> Column:
    """A caption such as ``slope: -3.37 ↓``. The arrow follows the unrounded slope."""
    arrow = f"CASE signum({slope}) WHEN 1 THEN '↑' WHEN -1 THEN '↓' WHEN 0 THEN '→' END"
    # Scaling can turn a near tie such as 2.675 into an exact one. Recover the exact rounding error
    # using sums of powers of two, and break the tie by its sign.
    scaled = f"({slope} * 100)"
    rounding_error = f"{slope} * 64 - {scaled} + {slope} * 32 + {slope} * 4"
    tie_breaker = (
        f"if({scaled} - floor({scaled}) = 0.5D, signum({rounding_error}) / 4, 0)"
    )
    return F.expr(
        f"format_string('slope: %.2f ', rint({scaled} + {tie_breaker}) / 100) || {arrow}"
    )


def with_slope_test(models: DataFrame) -> DataFrame:
    """Add ``r_squared``, ``slope_std_error`` and the two-sided ``slope_p_value``."""
    model_stats = models.selectExpr(
        "*",
        "1 - ssr / syy AS r_squared",
        "sqrt(ssr / (n - 2) / sxx) AS slope_std_error",
    )
    return model_stats.withColumn(
        "slope_p_value", t_test_p_value("slope / slope_std_error", "n - 2")
    )


def coefficients(
    models: DataFrame, spec: RegressionSpec = STUDY_SPEC, confidence: float = 0.95
) -> DataFrame:
    """Return each intercept and slope with its standard error, t-test and confidence interval."""
    terms = models.filter("slope IS NOT NULL").selectExpr(
        *spec.by,
        "n - 2 AS df",
        """stack(2,
               'intercept', intercept, sqrt(ssr / (n - 2) * (1 / sum_w + pow(x_mean, 2) / sxx)),
               'slope', slope, sqrt(ssr / (n - 2) / sxx)) AS (term, estimate, std_error)""",
    )
    term_stats = terms.withColumns(
        {
            "t_value": F.expr("estimate / std_error"),
            "p_value": t_test_p_value("estimate / std_error", "df"),
            "margin": t_critical_value("df", confidence) * F.col("std_error"),
        }
    )
    return term_stats.selectExpr(
        "* EXCEPT (df, margin)",
        "estimate - margin AS ci_low",
        "estimate + margin AS ci_high",
    )


def fit_quality(models: DataFrame, spec: RegressionSpec = STUDY_SPEC) -> DataFrame:
    """Return R², the F-test, log-likelihood, AIC and BIC per model, excluding exact fits."""
    return with_slope_test(models.filter("ssr IS NOT NULL")).selectExpr(
        *spec.by,
        "n",
        "n - 2 AS df_resid",
        "r_squared",
        "1 - ssr / syy * (n - 1) / (n - 2) AS adj_r_squared",
        "pow(slope / slope_std_error, 2) AS f_value",
        "slope_p_value AS f_p_value",
        "sum_log_w / 2 - n / 2 * (ln(2 * pi() * ssr / n) + 1) AS log_likelihood",
        "4 - 2 * log_likelihood AS aic",
        "2 * ln(n) - 2 * log_likelihood AS bic",
    )


def trend_lines(
    models: DataFrame, spec: RegressionSpec = STUDY_SPEC, num_points: int = 100
) -> DataFrame:
    """Evaluate each model at evenly spaced points across its observed x range."""
    sample_points = models.filter("slope IS NOT NULL").selectExpr(
        "*", f"explode(sequence(0, {num_points - 1})) AS point_no"
    )
    return sample_points.selectExpr(
        *spec.by,
        "point_no",
        f"x_min + (x_max - x_min) * point_no / {num_points - 1} AS class_value",
        "intercept + slope * class_value AS predicted_rate",
    )


def predict(
    df: DataFrame, models: LookupTable, spec: RegressionSpec = STUDY_SPEC
) -> DataFrame:
    """Inner-join each row to its group's model and add ``predicted_rate``."""
    joined = models.join(df, spec.by)
    return joined.selectExpr("*", f"intercept + slope * {spec.x} AS predicted_rate")


def fit_each_measure(
    df: DataFrame, measures: Sequence[str], spec: RegressionSpec = STUDY_SPEC
) -> DataFrame:
    """Fit one model per group and ``measure``, using each of the given columns as the predictor."""
    measure_structs = ", ".join(
        f"struct('{name}' AS measure, double({name}) AS measured)" for name in measures
    )
    unpivoted = df.selectExpr(
        *spec.by, spec.y, spec.w, f"inline(array({measure_structs}))"
    )
    return fit_lines(unpivoted, replace(spec, by=(*spec.by, "measure"), x="measured"))


def screen_slopes(
    models: DataFrame,
    spec: RegressionSpec = STUDY_SPEC,
    false_discovery_rate: float = 0.05,
) -> DataFrame:
    """Test every slope and apply the Benjamini-Hochberg correction across all groups."""
    model_stats = with_slope_test(models.filter("ssr IS NOT NULL"))
    slope_tests = checkpoint(
        model_stats.selectExpr(*spec.by, "slope", "slope_p_value AS p_value")
    )
    # In descending order, the first of any tied p-values has the highest rank and the smallest
    # bound, so the running minimum gives all ties the same q-value.
    sort_order = [F.desc("p_value"), *spec.by]
    q_bounds = with_running_aggregate(
        slope_tests, [], sort_order, "sum", "1"
    ).selectExpr(
        *slope_tests.columns, "p_value * overall / (overall - running + 1) AS bound"
    )
    return with_running_aggregate(q_bounds, [], sort_order, "min", "bound").selectExpr(
        *slope_tests.columns,
        "running AS q_value",
        f"running <= {false_discovery_rate}D AS significant",
    )
