"""Validate the statistics against numpy on the stored tables and on small edge-case groups."""

import math
from bisect import bisect_left, bisect_right
from types import SimpleNamespace

import numpy as np
import pytest

from tests import brute_force
from tests.builders import NAN, create_df
from tests.compare import assert_same_rows, to_tuples, run_sql
from tests.conftest import LARGE_INPUT_CONF, configured
from wellgrid.functions.numbers import extract_state_code
from wellgrid.jobs.study import CASE_SORT_COLUMNS
from wellgrid.operators import regression, residuals, strata
from wellgrid.operators.bootstrap import slope_intervals
from wellgrid.operators.distributions import Distribution
from wellgrid.operators.poisson import fit_poisson_models
from wellgrid.operators.robust import huber_lines
from wellgrid.plans import models, rates, rates_sql, shared_sql

CASES_SCHEMA = (
    "outcome string, county_code double, county_name string, dominant_category int, "
    "crude_rate double, population long"
)
EXAMPLE_X = [1, 1, 2, 2, 2, 3, 3, 4, 4, 4]
EXAMPLE_Y = [42.0, 38.5, 36.0, 40.5, 33.0, 31.5, 35.0, 27.0, 30.5, 36.0]
EXAMPLE_WEIGHTS = [1000, 4000, 2500, 500, 8000, 3000, 1500, 6000, 2000, 250]


def outcome(name, x, y, w):
    cases = enumerate(zip(x, y, w))
    return [
        (name, 300.0 * i, "A", int(xi), float(yi), int(wi)) for i, (xi, yi, wi) in cases
    ]


def make_edge_cases():
    rng = np.random.default_rng(0)
    x = rng.integers(1, 5, 400)
    w = rng.lognormal(10, 1.5, 400)
    y = 40 - 2 * x + rng.standard_t(1.5, 400)
    return [
        *outcome("worked", EXAMPLE_X, EXAMPLE_Y, EXAMPLE_WEIGHTS),
        *outcome("twin", EXAMPLE_X, EXAMPLE_Y, EXAMPLE_WEIGHTS),
        *outcome("outliers", x, y, w),
        *outcome("copies", x[:40], y[:40], w[:40]),
        *outcome("copies", [2], [35.0], [9000]) * 20,
        *outcome("few distinct", x[:15], y[:15], w[:15]) * 3,
        *outcome("lone class", [1] * 39 + [4], y[:40], w[:40]),
        *outcome("one x", [2] * 40, y[:40], w[:40]),
        *outcome("one y", x[:40], [12.3] * 40, w[:40]),
        *outcome("exact", [1, 2, 3], [0.1, 0.2, 0.3], [5, 70, 900]),
        *outcome("few", [1, 2, 2, 4], [5.0, 7.0, 6.0, 7.5], [5, 70, 900, 10]),
        *outcome("pair", [1, 3], [5.0, 7.0], [1, 10**7]),
    ]


@pytest.fixture(params=["stored", "awkward", "awkward, large"])
def study(request, spark, data_dir):
    """Yield numpy reference fits per outcome and a callable that runs Spark on the same cases."""
    use_stored = request.param == "stored"
    rows = (
        run_sql(data_dir, f"FROM {shared_sql.CASES}")[1]
        if use_stored
        else make_edge_cases()
    )
    sorted_rows = sorted(
        rows, key=lambda row: (row[1], row[2].encode(), row[4], row[5])
    )
    groups = brute_force.group_by_first_column(
        (row[0], *row[3:]) for row in sorted_rows
    )
    states = brute_force.group_by_first_column(
        (row[0], int(row[1] // 1000)) for row in sorted_rows
    )

    def compute_result(query, operator):
        if use_stored:
            return query(spark, data_dir)
        cases_df = create_df(spark, CASES_SCHEMA, rows)
        return operator(cases_df.withColumn("state", extract_state_code("county_code")))

    with configured(spark, LARGE_INPUT_CONF if "large" in request.param else {}):
        fits = {
            name: brute_force.fit_weighted_least_squares(cases)
            for name, cases in groups.items()
        }
        for name, fit in fits.items():
            fit.state = np.ravel(states[name])
        testable = {name: fit for name, fit in fits.items() if fit.is_testable}
        yield SimpleNamespace(fits=fits, testable=testable, result=compute_result)


def compute_t_tests(spark, fit):
    """Return the standard error, t-statistic, p-value and 95% CI for the intercept and slope."""
    t_dist = spark._jvm.org.apache.commons.math3.distribution.TDistribution(
        fit.n - 2.0, 1e-13
    )
    t_crit = t_dist.inverseCumulativeProbability(0.975)
    std_errors = np.sqrt(
        np.diag(np.linalg.inv(fit.design.T @ fit.design)) * fit.ssr / (fit.n - 2)
    )
    return [
        (
            se,
            b / se,
            2 * t_dist.cumulativeProbability(-abs(b / se)),
            b - t_crit * se,
            b + t_crit * se,
        )
        for b, se in zip(fit.estimates.tolist(), std_errors.tolist())
    ]


def test_coefficients(spark, study):
    expected = []
    for name, fit in study.fits.items():
        if fit.has_line:
            t_tests = (
                compute_t_tests(spark, fit) if fit.is_testable else [[None] * 5] * 2
            )
            terms = zip(("intercept", "slope"), fit.estimates, t_tests)
            expected += [
                (name, term, estimate, *t_test) for term, estimate, t_test in terms
            ]
    result_df = study.result(
        models.wls_coefficients,
        lambda df: regression.coefficients(regression.fit_lines(df)),
    )
    assert_same_rows(result_df, expected, rel=1e-7)


def test_fit_quality(spark, study):
    expected = []
    for name, fit in study.testable.items():
        n, unexplained = fit.n, fit.ssr / fit.total
        variances = fit.ssr / n / fit.w
        log_likelihood = (
            -np.sum(np.log(2 * np.pi * variances) + fit.errors**2 / fit.w / variances)
            / 2
        )
        f_test = (fit.total - fit.ssr) / (fit.ssr / (n - 2)), compute_t_tests(
            spark, fit
        )[1][2]
        r_squared_values = 1 - unexplained, 1 - unexplained * (n - 1) / (n - 2)
        aic_bic = 4 - 2 * log_likelihood, 2 * math.log(n) - 2 * log_likelihood
        expected.append(
            (name, n, n - 2, *r_squared_values, *f_test, log_likelihood, *aic_bic)
        )
    result_df = study.result(
        models.wls_fit_quality,
        lambda df: regression.fit_quality(regression.fit_lines(df)),
    )
    assert_same_rows(result_df, expected, rel=1e-7)


def omnibus(n, skew, kurtosis):
    y = skew * math.sqrt((n + 1) * (n + 3) / (6 * (n - 2)))
    beta2 = (
        3
        * (n * n + 27 * n - 70)
        * (n + 1)
        * (n + 3)
        / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    )
    w2 = math.sqrt(2 * (beta2 - 1)) - 1
    ratio = y / math.sqrt(2 / (w2 - 1))
    z1 = math.log(ratio + math.hypot(ratio, 1)) / math.sqrt(math.log(math.sqrt(w2)))
    variance = 24 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5))
    x = (kurtosis - 3 * (n - 1) / (n + 1)) / math.sqrt(variance)
    sqrt_beta1 = 6 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9))
    sqrt_beta1 *= math.sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    a = 6 + 8 / sqrt_beta1 * (2 / sqrt_beta1 + math.sqrt(1 + 4 / sqrt_beta1**2))
    z2 = 1 - 2 / (9 * a) - math.cbrt((1 - 2 / a) / (1 + x * math.sqrt(2 / (a - 4))))
    return z1**2 + z2**2 / (2 / (9 * a))


def test_residual_diagnostics(study):
    expected = []
    for name, fit in study.testable.items():
        z = (fit.errors - fit.errors.mean()) / fit.errors.std()
        skew, kurtosis = np.mean(z**3), np.mean(z**4)
        jarque_bera = fit.n / 6 * (skew**2 + (kurtosis - 3) ** 2 / 4)
        k2 = omnibus(fit.n, skew, kurtosis) if fit.n >= 8 else None
        normality_tests = (
            jarque_bera,
            math.exp(-jarque_bera / 2),
            k2,
            k2 and math.exp(-k2 / 2),
        )
        durbin_watson = np.sum(np.diff(fit.errors) ** 2) / fit.ssr
        expected.append(
            (
                name,
                skew,
                kurtosis,
                *normality_tests,
                durbin_watson,
                np.linalg.cond(fit.design),
            )
        )
    result_df = study.result(
        models.wls_residual_diagnostics,
        lambda df: residuals.compute_diagnostics(df, CASE_SORT_COLUMNS),
    )
    assert_same_rows(result_df, expected, rel=1e-7)


def test_false_discovery_rates(spark, study):
    p_values = {
        name: compute_t_tests(spark, fit)[1][2] for name, fit in study.testable.items()
    }
    ranked = list(enumerate(sorted(p_values.values()), 1))
    expected = []
    for name, fit in study.testable.items():
        q_value = min(
            p * len(p_values) / rank for rank, p in ranked if p >= p_values[name]
        )
        expected.append(
            (name, fit.estimates[1], p_values[name], q_value, q_value <= 0.05)
        )
    result_df = study.result(
        models.outcome_screening,
        lambda df: regression.screen_slopes(regression.fit_lines(df)),
    )
    assert_same_rows(result_df, expected, rel=1e-7, margin=0)


def test_standard_errors_clustered_by_state(spark, study):
    expected = []
    for name, fit in study.testable.items():
        states = set(fit.state)
        scores = np.array(
            [fit.errors[fit.state == s] @ fit.design[fit.state == s] for s in states]
        )
        clustered_se = p_value = None
        if len(states) > 1:
            bread = np.linalg.inv(fit.design.T @ fit.design)
            correction = len(states) / (len(states) - 1) * (fit.n - 1) / (fit.n - 2)
            clustered_se = math.sqrt(
                correction * (bread @ scores.T @ scores @ bread)[1, 1]
            )
            t_dist = spark._jvm.org.apache.commons.math3.distribution.TDistribution(
                len(states) - 1.0
            )
            p_value = 2 * t_dist.cumulativeProbability(
                -abs(float(fit.estimates[1])) / clustered_se
            )
        unclustered_se = compute_t_tests(spark, fit)[1][0]
        expected.append(
            (
                name,
                fit.n,
                len(states),
                fit.estimates[1],
                unclustered_se,
                clustered_se,
                p_value,
            )
        )
    result_df = study.result(
        models.state_clustered_errors,
        lambda df: strata.clustered_standard_errors(df, "state"),
    )
    assert_same_rows(result_df, expected, rel=1e-7)


def test_leave_one_state_out_slopes(study):
    def fit_slope(fit, mask):
        if len(set(fit.x[mask])) > 1:
            return np.polyfit(fit.x[mask], fit.y[mask], 1, w=np.sqrt(fit.w[mask]))[0]

    expected = [
        (
            name,
            state,
            int(sum(fit.state == state)),
            fit_slope(fit, ...),
            fit_slope(fit, fit.state != state),
        )
        for name, fit in study.fits.items()
        for state in set(fit.state.tolist())
    ]
    result_df = study.result(
        models.leave_one_state_out_slopes,
        lambda df: strata.leave_one_out_slopes(df, "state"),
    )
    assert_same_rows(result_df, expected, rel=1e-7)


def test_lack_of_fit(spark, study):
    expected = []
    for name, fit in study.testable.items():
        means = {
            x: np.average(fit.y[fit.x == x], weights=fit.w[fit.x == x])
            for x in set(fit.x)
        }
        pure_error = fit.w @ (fit.y - [means[x] for x in fit.x]) ** 2
        num_classes = len(means)
        if num_classes > 2 and len(set(zip(fit.x, fit.y))) > num_classes:
            dof = num_classes - 2.0, float(fit.n - num_classes)
            f_stat = float((fit.ssr - pure_error) / dof[0] / (pure_error / dof[1]))
            f_dist = spark._jvm.org.apache.commons.math3.distribution.FDistribution(
                *dof
            )
            expected.append(
                (
                    name,
                    fit.n,
                    num_classes,
                    f_stat,
                    1 - f_dist.cumulativeProbability(f_stat),
                )
            )
    result_df = study.result(models.class_linearity_test, strata.lack_of_fit)
    assert_same_rows(result_df, expected, rel=1e-7)


def test_huber_lines(study):
    expected = []
    for name, fit in study.fits.items():
        if fit.has_line and fit.n >= 30:
            scale = np.median(abs(fit.errors)) / 0.6745
            coefficients = fit.estimates
            for _ in range(2000 * fit.is_testable):
                abs_residuals = abs(np.sqrt(fit.w) * fit.y - fit.design @ coefficients)
                weights = fit.w / np.maximum(1, abs_residuals / (1.345 * scale))
                coefficients = np.polyfit(fit.x, fit.y, 1, w=np.sqrt(weights))[::-1]
            expected.append((name, fit.n, scale, *coefficients))
    assert_same_rows(
        study.result(models.robust_rate_slope, huber_lines), expected, rel=1e-7
    )


def test_bootstrap_bounds_match_tail_percentiles_of_numpy_resamples(study):
    result_rows = to_tuples(
        study.result(models.bootstrap_slope_interval, slope_intervals)
    )
    expected_outcomes = {
        name for name, fit in study.fits.items() if fit.has_line and fit.n >= 30
    }
    assert sorted(row[0] for row in result_rows) == sorted(expected_outcomes)
    for name, n, slope, lower, upper in result_rows:
        fit = study.fits[name]
        assert (n, slope) == (fit.n, pytest.approx(fit.estimates[1], abs=1e-9))
        if not fit.is_testable:
            assert (lower, upper) == pytest.approx((slope, slope), abs=1e-9)
            continue
        indices = np.random.default_rng(1).integers(0, n, (5000, n))
        indices = indices[np.ptp(fit.x[indices], axis=1) > 0]
        w = fit.w[indices]
        dx = fit.x[indices] - np.average(fit.x[indices], 1, w)[:, None]
        slopes = (w * dx * fit.y[indices]).sum(1) / (w * dx * dx).sum(1)
        assert (
            0.005 < np.mean(slopes < lower) < 0.06
            and 0.005 < np.mean(slopes > upper) < 0.06
        )


def test_bootstrap_does_not_depend_on_row_order(spark):
    cases = make_edge_cases()
    reordered_df = create_df(spark, CASES_SCHEMA, cases[::-1]).repartition(3)
    assert_same_rows(
        slope_intervals(create_df(spark, CASES_SCHEMA, cases)),
        slope_intervals(reordered_df),
    )


def test_regression_matches_reference_values(spark):
    incomplete_rows = [
        ("a", 0.0, "A", *c)
        for c in [(None, 1.0, 5), (1, NAN, 5), (1, 1.0, 0), (1, 1.0)]
    ]
    rows = outcome("a", EXAMPLE_X, EXAMPLE_Y, EXAMPLE_WEIGHTS)
    fit_df = regression.fit_lines(
        create_df(spark, CASES_SCHEMA, rows + incomplete_rows)
    )
    stats_df = regression.with_slope_test(fit_df).select(
        "n", "intercept", "slope", "slope_std_error", "slope_p_value", "r_squared"
    )
    expected = (10, 41.637505, -3.371813, 0.651743, 8.494555e-04, 0.769886)
    assert stats_df.first() == pytest.approx(expected, rel=1e-6)
    diagnostics = residuals.compute_diagnostics(
        create_df(spark, CASES_SCHEMA, rows), CASE_SORT_COLUMNS
    ).first()
    assert (diagnostics.durbin_watson, diagnostics.condition_number) == pytest.approx(
        (2.093499, 7.926016)
    )


def test_regression_is_numerically_stable_with_large_offset(spark):
    shifted_rows = outcome(
        "a",
        EXAMPLE_X,
        [y + 1e8 for y in EXAMPLE_Y],
        [w * 10**6 for w in EXAMPLE_WEIGHTS],
    )
    quality_df = regression.fit_quality(
        regression.fit_lines(create_df(spark, CASES_SCHEMA, shifted_rows))
    )
    assert quality_df.first().r_squared == pytest.approx(0.769886, rel=1e-6)


def assert_maximises_likelihood(model_rows, class_totals):
    groups = brute_force.group_by_first_column(class_totals)
    assert len(model_rows) == len(groups)
    for name, n, base_rate, rate_ratio, std_error in model_rows:
        x, case_counts, deaths, population = np.array(
            [row[:4] for row in groups[name]], float
        ).T
        assert n == case_counts.sum()
        if not deaths[x > x.min()].any() or not deaths[x < x.max()].any():
            assert (base_rate, rate_ratio, std_error) == (None, None, None)
            continue
        mean = population / 1e5 * base_rate * rate_ratio**x
        design = np.stack([x**0, x])
        assert design @ mean == pytest.approx(design @ deaths, rel=1e-10)
        assert std_error**2 == pytest.approx(
            np.linalg.inv(design * mean @ design.T)[1, 1]
        )


def test_poisson_models_on_stored_outcomes(spark, data_dir):
    _, class_totals = run_sql(data_dir, rates_sql.POOLED_RATE_BY_CLASS)
    assert_maximises_likelihood(
        to_tuples(models.poisson_death_model(spark, data_dir)), class_totals
    )


def test_poisson_models_handle_degenerate_and_extreme_counts(spark):
    deaths = {
        "none": (0, 0, 0),
        "low": (5, 0, 0),
        "high": (0, 0, 5),
        "middle": (0, 5, 0),
    }
    deaths["steep"] = (10**6, 1, 0)
    rows = [
        (name, x, 1, count, population)
        for name, counts in deaths.items()
        for x, count, population in zip((1, 2, 4), counts, (10**7, 10**9, 300))
    ] + [("one class", 3, 2, 9, 1000)]
    schema = (
        "outcome string, dominant_category int, n long, deaths long, population long"
    )
    assert_maximises_likelihood(
        to_tuples(fit_poisson_models(create_df(spark, schema, rows))), rows
    )


def test_withheld_rates_are_predicted_from_regression(spark, data_dir):
    _, counties = run_sql(
        data_dir,
        f"SELECT county_code, county_name, dominant_category FROM {shared_sql.PROFILE}",
    )
    expected = []
    _, all_cases = run_sql(data_dir, f"FROM {shared_sql.CASES}")
    for name, cases in brute_force.group_by_first_column(all_cases).items():
        fit, observed_codes = brute_force.fit_weighted_least_squares(
            [c[2:] for c in cases]
        ), {c[0] for c in cases}
        missing = [
            county
            for county in counties
            if fit.has_line and county[0] not in observed_codes
        ]
        expected += [
            (name, *county, fit.estimates @ (1, county[2])) for county in missing
        ]
    assert_same_rows(models.predict_withheld_rates(spark, data_dir), expected)


@pytest.mark.usefixtures("at_both_scales")
def test_histograms_and_densities_match_numpy(spark):
    groups = {
        "worked": EXAMPLE_Y,
        "on edges": [n / 10 for n in range(1, 65)],
        "no spread in the middle": [5.0] * 30 + [0.3, 9.9],
        "equal": [7.0] * 3,
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    distribution = Distribution(
        create_df(spark, "g string, v double", [*rows, ("none", None)]), ["g"], "v"
    )
    expected_bins, expected_curves = [], []
    for name, sample in groups.items():
        sample, n = np.array(sample), len(sample)
        counts, edges = np.histogram(sample, "auto")
        expected_bins += [
            (name, i, edges[i], edges[i + 1], int(count))
            for i, count in enumerate(counts)
        ]
        bandwidth = sample.std(ddof=1) * n**-0.2
        for i, x in enumerate(
            np.linspace(edges[0], edges[-1], 33) if bandwidth else []
        ):
            density = np.exp(-(((sample - x) / bandwidth) ** 2) / 2).mean()
            density /= bandwidth * math.sqrt(2 * math.pi)
            expected_curves.append(
                (name, i, x, density, density * n * (edges[1] - edges[0]))
            )
    assert_same_rows(distribution.histogram(), expected_bins)
    assert_same_rows(distribution.density_curve(points=33), expected_curves)


def test_approx_quantiles_are_within_rank_tolerance(spark, data_dir):
    _, rows = run_sql(
        data_dir,
        f"""SELECT outcome, list(crude_rate ORDER BY crude_rate) FROM {shared_sql.RATES}
            WHERE crude_rate IS NOT NULL GROUP BY ROLLUP (outcome)""",
    )
    groups = dict(rows)
    result_rows = to_tuples(rates.approx_rate_quantiles(spark, data_dir))
    assert len(result_rows) == 5 * len(groups)
    for name, pct, n, rate in result_rows:
        min_rank = bisect_left(groups[name], rate) + 1
        max_rank = bisect_right(groups[name], rate)
        assert n == len(groups[name]) and min_rank <= max_rank
        assert min_rank - (0.01 * n + 1) <= n * pct / 100 <= max_rank + (0.01 * n + 1)
