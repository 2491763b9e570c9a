"""Tail probabilities for the t and F distributions, which Spark SQL does not provide.

The UDFs run on one row per model.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

_CONTINUED_FRACTION_DEPTH = 120


def f_test_p_value(f_value: str, numerator_dof: str, denominator_dof: str) -> Column:
    """Return the p-value of an F statistic."""

    def evaluate(f: pd.Series, dfn: pd.Series, dfd: pd.Series) -> pd.Series:
        is_valid = f.notna() & (dfn > 0) & (dfd > 0)
        p = f_survival_function(
            *(values[is_valid].to_numpy(float) for values in (f, dfn, dfd))
        )
        return pd.Series(p, f.index[is_valid]).reindex(f.index)

    arguments = map(F.expr, (f_value, numerator_dof, denominator_dof))
    return F.pandas_udf(evaluate, "double")(*arguments)


def t_test_p_value(t_value: str, dof: str) -> Column:
    """Return the two-sided p-value of a t statistic."""
    return f_test_p_value(f"pow({t_value}, 2)", "1", dof)


def t_critical_value(degrees_of_freedom: str, confidence: float) -> Column:
    """Return the two-sided critical t value for the given confidence level."""

    def evaluate(dof: pd.Series) -> pd.Series:
        unique_dof = dof[dof > 0].unique().astype(float)
        return dof.map(
            dict(zip(unique_dof, solve_t_critical_value(unique_dof, 1 - confidence)))
        ).astype(float)

    return F.pandas_udf(evaluate, "double")(F.expr(degrees_of_freedom))


def _log_beta(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute log B(a, b), using Stirling's series for large a to avoid log-gamma cancellation."""
    log_gamma = np.vectorize(math.lgamma, otypes=[float])
    series = (
        (a - 0.5) * np.log1p(b / a) + b * np.log(a + b) - b - b / (12 * a * (a + b))
    )
    return log_gamma(b) - np.where(a > 500, series, log_gamma(a + b) - log_gamma(a))


def f_survival_function(f: np.ndarray, dfn: np.ndarray, dfd: np.ndarray) -> np.ndarray:
    """Compute P(F > f) using the incomplete beta function's continued fraction (DLMF 8.17.22)."""
    a, b, ratio = dfd / 2, dfn / 2, f * dfn / dfd
    with np.errstate(divide="ignore"):
        log_prefactor = -a * np.log1p(ratio) - b * np.log1p(1 / ratio) - _log_beta(a, b)
    # The continued fraction converges quickly only in the tail, so evaluate the complement near 0.
    in_tail = ratio > (b + 1) / (a + 1)
    a, b = np.where(in_tail, a, b), np.where(in_tail, b, a)
    x = np.where(in_tail, 1, ratio) / (1 + ratio)
    fraction = np.ones_like(x)
    for m in range(_CONTINUED_FRACTION_DEPTH, 0, -1):
        fraction = 1 + m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m)) / fraction
        odd_term = (
            (a + m - 1) * (a + b + m - 1) * x / ((a + 2 * m - 2) * (a + 2 * m - 1))
        )
        fraction = 1 - odd_term / fraction
    incomplete_beta = np.exp(log_prefactor) / (a * fraction)
    return np.where(in_tail, incomplete_beta, 1 - incomplete_beta)


def solve_t_critical_value(dof: np.ndarray, alpha: float) -> np.ndarray:
    """Solve for the t value with two-sided tail probability ``alpha``.

    The tail probability is convex in t, so Newton's method converges from below.
    """
    t, ones = np.zeros_like(dof), np.ones_like(dof)
    log_norm = -_log_beta(dof / 2, ones / 2) - np.log(dof) / 2
    for _ in range(100):
        density = np.exp(log_norm - (dof + 1) / 2 * np.log1p(t * t / dof))
        step = (f_survival_function(t * t, ones, dof) - alpha) / (2 * density)
        t = t + step
        if np.all(np.abs(step) <= 1e-8 * t):
            break
    return t
