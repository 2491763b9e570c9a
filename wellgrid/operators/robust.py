"""Huber regression: weighted linear fits that are robust to outliers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellgrid.operators.distributions import exact_quantiles, value_counts
from wellgrid.operators.lookup import LookupTable
from wellgrid.operators.regression import STUDY_SPEC, RegressionSpec, fit_lines
from wellgrid.runtime import get_rows_per_task, repartition_for_fanout
from wellgrid.storage import checkpoint

# Median absolute deviation (MAD) of the standard normal distribution.
_NORMAL_MAD = 0.6745
# Factors applied to the outliers' reweighted contribution to the Hessian. A factor of 1 gives an
# iteratively reweighted least squares (IRLS) step, which always descends but converges slowly. Near
# 0 it gives a Newton step, which is exact once the outliers are known but can overshoot until then.
_DAMPING_FACTORS = (1.0, 0.1, 0.003, 1e-9)
_TOLERANCE = 1e-7
_MAX_ITERATIONS = 200
_MODEL_SCHEMA = "n bigint, error_scale double, intercept double, slope double"


def huber_lines(
    cases: DataFrame,
    spec: RegressionSpec = STUDY_SPEC,
    fewest_cases: int = 30,
    tuning: float = 1.345,
) -> DataFrame:
    """Return ``n``, ``error_scale``, ``intercept`` and ``slope`` for each group where x varies.

    A case's error is its residual times the square root of its weight. The scale is estimated from
    the median absolute error of the least-squares fit and then held fixed; the loss is linear
    rather than quadratic for errors above ``tuning`` times the scale.

    Groups whose distinct cases fit in one task are solved locally. Larger groups run the same
    algorithm as distributed aggregations, with one pass over their cases per iteration.
    """
    group_keys = list(spec.by)
    case_columns = [*spec.by, spec.x, spec.y, spec.w]
    initial_fits = LookupTable(
        fit_lines(cases, spec).filter(f"n >= {fewest_cases} AND slope IS NOT NULL")
    )
    fits_in_task = F.col("n") <= get_rows_per_task(cases.sparkSession)

    def fit_small_groups(df: DataFrame) -> DataFrame:
        groups = repartition_for_fanout(
            df.filter(fits_in_task).select(*case_columns, "copies"), *group_keys
        ).groupBy(*group_keys)
        schema = f"{cases.select(*group_keys).schema.toDDL()}, {_MODEL_SCHEMA}"
        return groups.applyInArrow(
            lambda group: _solve_locally(group, spec, tuning), schema
        )

    cases_with_fit = initial_fits.join(cases, group_keys)
    models = fit_small_groups(cases_with_fit.withColumn("copies", F.lit(1)))
    if initial_fits.rows.filter(~fits_in_task).isEmpty():
        return models

    distinct_cases = checkpoint(
        cases_with_fit.filter(~fits_in_task)
        .groupBy(*case_columns)
        .agg(F.expr("count(*) AS copies"))
    )
    group_sizes = LookupTable(
        distinct_cases.groupBy(*group_keys).agg(F.expr("count(*) AS n"))
    )
    cases_with_size = group_sizes.join(distinct_cases, group_keys)
    models = models.unionByName(fit_small_groups(cases_with_size))
    if group_sizes.rows.filter(~fits_in_task).isEmpty():
        return models
    large_groups = checkpoint(cases_with_size.filter(~fits_in_task).drop("n"))
    return models.unionByName(
        _solve_distributed(large_groups, initial_fits, spec, tuning)
    )


def _weighted_median(values: np.ndarray, counts: np.ndarray) -> float:
    order, n = np.argsort(values), counts.sum()
    median_indices = np.searchsorted(
        np.cumsum(counts[order]), [(n - 1) // 2, n // 2], side="right"
    )
    return values[order[median_indices]].mean()


def _solve_locally(group: pa.Table, spec: RegressionSpec, tuning: float) -> pa.Table:
    columns = (spec.x, spec.y, spec.w, "copies")
    x, y, w, counts = (group[name].to_numpy().astype(float) for name in columns)
    x_mean = np.average(x, weights=w * counts)
    design = np.sqrt(w) * [np.ones_like(x), x - x_mean]
    target = np.sqrt(w) * (y - y[0])
    coefs = design * counts @ target / (design * design @ counts)
    scale = _weighted_median(abs(target - coefs @ design), counts) / _NORMAL_MAD
    threshold = tuning * scale
    candidates = coefs[None]
    loss = np.inf
    while threshold > 0:
        errors = target - candidates @ design
        clipped = errors.clip(-threshold, threshold)
        losses = clipped * (errors - clipped / 2) @ counts
        best_idx = losses.argmin()
        if not losses[best_idx] < loss:
            break
        coefs = candidates[best_idx]
        loss = losses[best_idx]
        weights = threshold / np.maximum(abs(errors[best_idx]), threshold)
        damped_weights = counts * np.where(
            weights < 1, np.outer(_DAMPING_FACTORS, weights), 1
        )
        neg_gradient = design * counts @ clipped[best_idx]
        steps = (
            np.linalg.pinv(damped_weights[:, None] * design @ design.T, rtol=0)
            @ neg_gradient
        )
        candidates = coefs + steps
        if abs(steps[-1]).sum() <= _TOLERANCE * abs(coefs).sum():
            coefs = candidates[-1]
            break
    model_values = [
        int(counts.sum()),
        scale,
        y[0] + coefs[0] - coefs[1] * x_mean,
        coefs[1],
    ]
    names = [*spec.by, "n", "error_scale", "intercept", "slope"]
    return pa.table(
        [*group.select(spec.by).slice(0, 1).columns, *([v] for v in model_values)],
        names,
    )


def _solve_distributed(
    cases: DataFrame, initial_fits: LookupTable, spec: RegressionSpec, tuning: float
) -> DataFrame:
    group_keys = list(spec.by)
    error_expr = f"sqrt({spec.w}) * abs({spec.y} - intercept - slope * {spec.x})"
    error_counts = value_counts(
        initial_fits.join(cases, group_keys), group_keys, error_expr, "copies"
    )
    medians = exact_quantiles(error_counts, group_keys, {"median": 0.5})
    # Parameterize each fit by its level at the mean x and its slope to keep steps well conditioned.
    state = LookupTable(
        initial_fits.rows.join(medians.drop("n"), group_keys).selectExpr(
            *group_keys,
            "n",
            "x_mean",
            f"if(syy > 0, median / {_NORMAL_MAD}D, 0D) AS error_scale",
            "array(struct(y_mean AS level, slope AS slope)) AS trials",
            "double('inf') AS loss",
            "error_scale = 0 AS is_done",
        )
    )
    for _ in range(_MAX_ITERATIONS):
        if state.rows.filter("NOT is_done").isEmpty():
            return state.rows.selectExpr(
                *group_keys,
                "n",
                "error_scale",
                "trials[0].level - trials[0].slope * x_mean AS intercept",
                "trials[0].slope AS slope",
            )
        next_state = _generate_next_candidates(
            _select_best_candidates(cases, state, spec, tuning), group_keys
        )
        state = LookupTable(
            next_state.unionByName(state.rows.filter("is_done")).hint("rebalance")
        )
    raise RuntimeError(f"Huber regression did not converge in {_MAX_ITERATIONS} passes")


def _select_best_candidates(
    cases: DataFrame, state: LookupTable, spec: RegressionSpec, tuning: float
) -> DataFrame:
    """Return the lowest-loss candidate per unconverged group, with gradient and Hessian terms."""
    group_columns = [*spec.by, "n", "x_mean", "error_scale", "loss"]
    candidates = (
        state.join(cases, spec.by)
        .filter("NOT is_done")
        .selectExpr("*", "inline(trials)")
    )
    scored = candidates.selectExpr(
        "*",
        f"{spec.x} - x_mean AS dx",
        f"{spec.y} - level - slope * dx AS residual",
        f"sqrt({spec.w}) * abs(residual) AS error",
        f"least(error, {tuning}D * error_scale) AS capped",
        f"if(capped < error, 0D, {spec.w}) AS inlier",
        f"if(capped < error, {spec.w} * capped / error, 0D) AS outlier",
    )
    sum_terms = {
        "new_loss": "capped * (error - capped / 2)",
        "pull_0": "(inlier + outlier) * residual",
        "pull_1": "(inlier + outlier) * residual * dx",
    }
    for kind in ("inlier", "outlier"):
        sum_terms |= {
            f"{kind}_0": kind,
            f"{kind}_1": f"{kind} * dx",
            f"{kind}_2": f"{kind} * dx * dx",
        }
    candidate_stats = scored.groupBy(*group_columns, "level", "slope").agg(
        *(F.expr(f"sum(copies * {term}) AS {name}") for name, term in sum_terms.items())
    )
    best_candidate = F.expr(
        f"min(struct({', '.join(sum_terms)}, level, slope)) AS best"
    )
    return (
        candidate_stats.groupBy(*group_columns)
        .agg(best_candidate)
        .select(*group_columns, "best.*")
    )


def _generate_next_candidates(
    best_candidates: DataFrame, group_keys: list[str]
) -> DataFrame:
    damping_literals = ", ".join(f"{damping}D" for damping in _DAMPING_FACTORS)
    hessian_terms = ", ".join(
        f"inlier_{i} + damping * outlier_{i} AS h{i}" for i in range(3)
    )

    def build_update_expr(coef: str, numerator: str) -> str:
        return (
            f"{coef} + coalesce(try_divide({numerator}, c.h0 * c.h2 - c.h1 * c.h1), 0)"
        )

    with_steps = best_candidates.selectExpr(
        "*",
        f"""transform(
                transform(array({damping_literals}), damping -> struct({hessian_terms})),
                c -> struct({build_update_expr("level", "c.h2 * pull_0 - c.h1 * pull_1")} AS level,
                            {build_update_expr("slope", "c.h0 * pull_1 - c.h1 * pull_0")} AS slope)) steps""",
        "element_at(steps, -1) AS newton",
        f"""abs(newton.level - level) + abs(newton.slope - slope)
            <= {_TOLERANCE} * (abs(level) + abs(slope)) AS has_arrived""",
    )
    # The candidates include the IRLS step, so a loss that stops decreasing is at its minimum.
    return with_steps.selectExpr(
        *group_keys,
        "n",
        "x_mean",
        "error_scale",
        """CASE WHEN has_arrived THEN array(newton)
                WHEN new_loss >= loss THEN array(struct(level, slope))
                ELSE array_distinct(steps) END AS trials""",
        "has_arrived OR new_loss >= loss AS is_done",
        "new_loss AS loss",
    )
