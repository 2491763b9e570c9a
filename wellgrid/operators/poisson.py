"""Poisson regression of death counts on the class, with population as the exposure."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellgrid.operators.outcomes import RATE_BASE

# Bisection covers log rate ratios within twice this step of 0, far more than counts can produce.
_INITIAL_STEP = 48
_BISECTION_STEPS = 64


def fit_poisson_models(class_totals: DataFrame) -> DataFrame:
    """Estimate ``base_rate``, ``rate_ratio`` and the log ratio's standard error per outcome.

    ``class_totals`` holds the sufficient statistics: total deaths and population per outcome and
    dominant class. At the maximum-likelihood estimate, fitted and observed deaths have the same
    mean class. The fitted mean increases with the ratio, so the ratio is solved by bisection. If all
    deaths are in the lowest class or all in the highest, no maximum exists and the results are null.
    """
    by_outcome = class_totals.withColumnRenamed("dominant_category", "x").groupBy(
        "outcome"
    )
    outcome_stats = by_outcome.agg(
        F.expr("sum(n) AS n"),
        F.expr("sum(deaths) AS all_deaths"),
        F.expr("collect_list(struct(x, population)) AS classes"),
        F.expr("""
            if(max(x) FILTER (WHERE deaths > 0) > min(x)
               AND min(x) FILTER (WHERE deaths > 0) < max(x),
               try_divide(sum(double(deaths) * x), sum(deaths)), NULL) AS mean_x"""),
    )

    def build_moment_expr(log_ratio: str, power: int) -> str:
        """Return SQL for a class moment about ``mean_x``, weighted by unscaled fitted deaths."""
        term = f"c.population * exp({log_ratio} * (c.x - mean_x)) * pow(c.x - mean_x, {power})"
        return f"aggregate(classes, 0D, (total, c) -> total + {term})"

    bisection_step = (
        f"guess - signum({build_moment_expr('guess', 1)}) * {_INITIAL_STEP} / pow(2, i)"
    )
    estimates = outcome_stats.selectExpr(
        "*",
        f"aggregate(sequence(0, {_BISECTION_STEPS}), 0D, (guess, i) -> {bisection_step}) AS log_ratio",
        f"all_deaths / {build_moment_expr('log_ratio', 0)} AS scale",
    )
    return estimates.selectExpr(
        "outcome",
        "n",
        f"{RATE_BASE} * scale * exp(-log_ratio * mean_x) AS base_rate",
        "exp(log_ratio) AS rate_ratio",
        f"1 / sqrt(scale * {build_moment_expr('log_ratio', 2)}) AS log_ratio_std_error",
    )
