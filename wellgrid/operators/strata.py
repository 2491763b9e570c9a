"""Regression diagnostics over a small number of strata, such as states or classes.

Per-stratum moments are computed in a single pass over the cases. All other statistics are derived
from them, using windows with one row per stratum.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellgrid.functions.significance import f_test_p_value, t_test_p_value
from wellgrid.operators.regression import (
    STUDY_SPEC,
    RegressionSpec,
    fit_lines,
    with_coefficients,
)


def _stratum_moments(cases: DataFrame, stratum: str, spec: RegressionSpec) -> DataFrame:
    return fit_lines(cases, replace(spec, by=(*spec.by, stratum))).filter("n > 0")


def _join_strata_with_group_fit(
    cases: DataFrame, stratum: str, spec: RegressionSpec
) -> DataFrame:
    """Return each stratum's moments as the struct ``own``, along with its group's pooled fit.

    ``dx`` and ``dy`` are the stratum's weighted means minus the group's.
    """
    group_window = f"OVER (PARTITION BY {', '.join(spec.by)})"
    with_group_stats = _stratum_moments(cases, stratum, spec).selectExpr(
        *spec.by,
        stratum,
        "struct(n, sum_w, x_min, x_max, x_mean, y_mean, sxx, sxy, syy) AS own",
        f"sum(n) {group_window} AS n",
        f"sum(sum_w) {group_window} AS sum_w",
        f"min(x_min) {group_window} < max(x_max) {group_window} AS x_varies",
        f"min(y_min) {group_window} < max(y_max) {group_window} AS y_varies",
        f"sum(sum_w * x_mean) {group_window} / sum(sum_w) {group_window} AS x_mean",
        f"sum(sum_w * y_mean) {group_window} / sum(sum_w) {group_window} AS y_mean",
    )
    with_deviations = with_group_stats.selectExpr(
        "*",
        "if(x_varies, own.x_mean - x_mean, 0D) AS dx",
        "if(y_varies, own.y_mean - y_mean, 0D) AS dy",
    )
    pooled_moments = (
        f"sum(own.s{a}{b} + own.sum_w * d{a} * d{b}) {group_window} AS s{a}{b}"
        for a, b in ("xx", "xy", "yy")
    )
    return with_coefficients(with_deviations.selectExpr("*", *pooled_moments))


def fit_fixed_effects_slopes(
    cases: DataFrame, stratum: str, spec: RegressionSpec = STUDY_SPEC
) -> DataFrame:
    """Fit a common slope per group, with a separate intercept for each ``stratum``."""
    groups = _stratum_moments(cases, stratum, spec).groupBy(*spec.by)
    return groups.agg(
        F.expr("sum(n) AS n"),
        F.expr(f"count(*) AS {stratum}_count"),
        F.expr("try_divide(sum(sxy), sum(sxx)) AS slope"),
    )


def clustered_standard_errors(
    cases: DataFrame, stratum: str, spec: RegressionSpec = STUDY_SPEC
) -> DataFrame:
    """Compute each slope's conventional and cluster-robust standard errors, clustered by stratum.

    Uses the sandwich estimator of Liang and Zeger (1986) with the usual small-sample correction,
    and a t-test with (number of strata - 1) degrees of freedom. Exact fits are excluded.
    """
    strata = _join_strata_with_group_fit(cases, stratum, spec).filter("ssr IS NOT NULL")
    score = "own.sxy - slope * own.sxx + own.sum_w * dx * (dy - slope * dx)"
    group_stats = strata.groupBy(*spec.by, "n", "slope", "ssr", "sxx").agg(
        F.expr("count(*) AS strata"), F.expr(f"sum(pow({score}, 2)) AS squared_scores")
    )
    std_errors = group_stats.selectExpr(
        *spec.by,
        "n",
        f"strata AS {stratum}_count",
        "slope",
        "sqrt(ssr / (n - 2) / sxx) AS std_error",
        """sqrt(try_divide(strata, strata - 1) * (n - 1) / (n - 2) * squared_scores) / sxx
           AS clustered_std_error""",
    )
    p_value = t_test_p_value(
        "try_divide(slope, clustered_std_error)", f"{stratum}_count - 1"
    )
    return std_errors.withColumn("clustered_p_value", p_value)


def leave_one_out_slopes(
    cases: DataFrame, stratum: str, spec: RegressionSpec = STUDY_SPEC
) -> DataFrame:
    """Return the group's slope with and without each stratum, or null where x would be constant."""
    window_spec = f"PARTITION BY {', '.join(spec.by)} ORDER BY {stratum}"

    def aggregate_other_strata(combine_fn: str, agg_expr: str) -> str:
        preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        windows = (
            f"{window_spec} {direction} {preceding_frame}"
            for direction in ("ASC", "DESC")
        )
        return f"{combine_fn}({', '.join(f'{agg_expr} OVER ({window})' for window in windows)})"

    strata = _join_strata_with_group_fit(cases, stratum, spec).selectExpr(
        "*",
        f"{aggregate_other_strata('least', 'min(own.x_min)')} AS others_min",
        f"{aggregate_other_strata('greatest', 'max(own.x_max)')} AS others_max",
        "try_divide(own.sum_w * sum_w, sum_w - own.sum_w) AS pull",
    )
    leave_one_out_slope = (
        "try_divide(sxy - own.sxy - pull * dx * dy, sxx - own.sxx - pull * dx * dx)"
    )
    return strata.selectExpr(
        *spec.by,
        stratum,
        "own.n AS cases_left_out",
        "slope",
        f"if(others_min < others_max, {leave_one_out_slope}, NULL) AS slope_without",
    )


def lack_of_fit(cases: DataFrame, spec: RegressionSpec = STUDY_SPEC) -> DataFrame:
    """F-test each linear fit against a separate mean per value of x, which must be low-cardinality.

    A small ``p_value`` indicates a nonlinear trend across classes. The test requires at least
    three classes and nonzero within-class variance.
    """
    classes = _join_strata_with_group_fit(cases, spec.x, spec)
    group_stats = classes.groupBy(*spec.by, "n").agg(
        F.expr("count(*) AS class_count"),
        F.expr("sum(own.sum_w * pow(dy - slope * dx, 2)) AS misfit"),
        F.expr("sum(own.syy) AS pure_error"),
    )
    f_statistics = group_stats.filter("class_count > 2 AND pure_error > 0").selectExpr(
        *spec.by,
        "n",
        "class_count",
        "misfit / (class_count - 2) / (pure_error / (n - class_count)) AS f_value",
    )
    return f_statistics.withColumn(
        "p_value", f_test_p_value("f_value", "class_count - 2", "n - class_count")
    )
