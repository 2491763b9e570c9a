"""End-to-end query tests on six synthetic counties, against values computed by hand or with numpy.

The counties are unit squares in a row from west to east, three in each of two states.
"""

from datetime import UTC, datetime

import numpy as np
import pytest

from tests import brute_force
from tests.builders import NAN, NORTH_UP_AFFINE, box_ring, write_tables
from tests.compare import assert_same_rows
from wellgrid.cli import get_named_queries

COUNTY_CODES = [1001.0, 1003.0, 1005.0, 2001.0, 2003.0, 2005.0]
CLASSES = [1, 3, 4, 1, 2, 3]
RATES = [10.0, 14.0, 21.0, 30.0, 29.0, 37.0]
POPULATIONS = [100_000, 200_000, 100_000, 300_000, 100_000, 500_000]
EXPECTED_FIT = brute_force.fit_weighted_least_squares(
    list(zip(CLASSES, RATES, POPULATIONS))
)


@pytest.fixture(scope="module")
def query(spark, tmp_path_factory):
    """Return a helper that runs a named query on the synthetic tables.

    Each county has two domestic cells of its class and one public cell of class 1.
    """
    cell_rows = [
        (i + 0.5, 0.5, well_type, f"{code:05.0f}", "A", category)
        for i, code in enumerate(COUNTY_CODES)
        for well_type, category in [("domestic", CLASSES[i])] * 2 + [("public", 1)]
    ]
    cell_rows[0] = (1.5, *cell_rows[0][1:])
    cell_rows += [
        (9.0, 9.0, "public", "", None, 2),
        (0.5, 0.5, "public", "NA", None, 2),
    ]
    mortality_rows = [
        ("ad", "A", c, int(r * p / 1e5), p, str(r))
        for c, r, p in zip(COUNTY_CODES, RATES, POPULATIONS)
    ]
    mortality_rows += [
        ("rare", "A", 1001.0, 9, 100, "Unreliable"),
        ("rare", "A", 1003.0, 1, 0, "5"),
        ("rare", "A", None, 7, 100, "5"),
    ]
    mortality_rows += [
        ("rare", "A", 1001.0, 2, 100, "Unreliable", datetime(2024, 1, 1, tzinfo=UTC))
    ] * 2
    grid_rows = [
        (0.0, 0.0, "domestic", 1),
        (0.0, 0.0, "domestic", 3),
        (0.0, 0.0, "public", 2),
        (NAN, 0.0, "public", 2),
    ]
    grid_rows += [(float(x), 1.0, "public", 4) for x in range(3)]
    samples = [(1, 1, 2.0), (2, 1, 6.0), (3, 2, 40.0), (3, 2, 40.0), (4, 3, NAN)]
    tables_dir = write_tables(
        spark,
        tmp_path_factory.mktemp("country"),
        counties=[
            (f"{code:05.0f}", "A", [box_ring(i, 0, i + 1, 1)], "EPSG:4326")
            for i, code in enumerate(COUNTY_CODES)
        ],
        county_cells=cell_rows,
        mortality=mortality_rows,
        grid_cells=grid_rows,
        rasters=[
            (1, "public", 2, 2, NORTH_UP_AFFINE, None, 0.0),
            (2, "domestic", 1, 1, NORTH_UP_AFFINE),
        ],
        pixels=[(1, 0, 0, 0.0), (1, 0, 1, NAN), (1, 1, 0, 2.9), (1, 1, 1, 5.0)],
        well_samples=[
            (i, well_id, "public", 0.5, 0.5, None, None, None, None, value)
            for i, well_id, value in samples
        ],
    )
    return lambda name: get_named_queries()[name](spark, tables_dir)


def test_county_outcome_join(query):
    expected = [
        ("ad", c, "A", k, p, r)
        for c, k, p, r in zip(COUNTY_CODES, CLASSES, POPULATIONS, RATES)
    ]
    expected += [("rare", 1001.0, "A", 1, 100, None)] * 3 + [
        ("rare", 1003.0, "A", 3, 0, 5.0)
    ]
    expected += [
        ("rare", c, "A", k, None, None) for c, k in zip(COUNTY_CODES[2:], CLASSES[2:])
    ]
    assert_same_rows(query("county_outcome_join"), expected)


def test_population_scaled_points(query):
    expected_sizes = [20.0, 65.0, 20.0, 110.0, 20.0, 200.0]
    assert_same_rows(
        query("population_scaled_points").select("county_code", "point_size"),
        zip(COUNTY_CODES, expected_sizes),
    )


def test_wls_trend_line(query):
    trend_df = query("wls_trend_line")
    expected = [
        ("ad", float(x), float(EXPECTED_FIT.estimates @ [1, x]))
        for x in np.linspace(1, 4, 100)
    ]
    assert_same_rows(trend_df.select("outcome", *trend_df.columns[-2:]), expected)


def test_complete_case_audit(query):
    assert_same_rows(
        query("complete_case_audit"),
        [("ad", 6, 0, 0, 0, 6, 0), ("rare", 5, 1, 3, 1, 0, 4)],
    )


def test_pooled_rate_by_class(query):
    expected = [
        ("ad", 1, 2, 100, 400_000, 25.0, 1.0),
        ("ad", 2, 1, 29, 100_000, 29.0, 1.16),
    ]
    expected += [
        ("ad", 3, 2, 213, 700_000, 213 / 7, 213 / 175),
        ("ad", 4, 1, 21, 100_000, 21.0, 0.84),
    ]
    assert_same_rows(
        query("pooled_rate_by_class"),
        [*expected, ("rare", 1, 3, 13, 300, 13_000 / 3, 1.0)],
    )


def test_population_exposure_by_class(query):
    class_populations = [
        ("domestic", 1, 4e5),
        ("domestic", 2, 1e5),
        ("domestic", 3, 7e5),
        ("domestic", 4, 1e5),
        ("public", 1, 13e5),
    ]
    expected = [("ad", *row, row[-1] / 13e5) for row in class_populations]
    expected += [
        ("rare", well_type, 1, 100.0, 1.0) for well_type in ("domestic", "public")
    ]
    assert_same_rows(query("population_exposure_by_class"), expected)


def test_smoothed_county_rates_use_only_latest_row_per_county(query):
    rates = np.array(RATES) / 1e5
    populations = np.array(POPULATIONS)
    prior_mean = np.average(rates, weights=populations)
    prior_var = (
        np.average((rates - prior_mean) ** 2, weights=populations)
        - prior_mean / populations.mean()
    )
    smoothed = (
        prior_mean
        + prior_var / (prior_var + prior_mean / populations) * (rates - prior_mean)
    ) * 1e5
    expected = [
        ("ad", code, rate) for code, rate in zip(COUNTY_CODES, smoothed.tolist())
    ] + [("rare", 1001.0, 2000.0)]
    assert_same_rows(
        query("smoothed_county_rates").select(
            "outcome", "county_code", "smoothed_rate"
        ),
        expected,
    )


def test_dominant_class_share_and_margin(query):
    assert_same_rows(
        query("dominant_class_share"),
        [(1, 2, 33.3), (2, 1, 16.7), (3, 2, 33.3), (4, 1, 16.7)],
    )
    margins = [(None, 3, 100.0) if k == 1 else (1, 1, 33.33) for k in CLASSES]
    assert_same_rows(
        query("dominant_class_margin"),
        [(c, "A", k, *margin) for c, k, margin in zip(COUNTY_CODES, CLASSES, margins)],
    )


def test_well_type_agreement(query):
    assert_same_rows(
        query("well_type_agreement"), [(3, 2, 1, 0.25), (None, 4, 3, 0.75)]
    )


def test_layer_cell_counts(query):
    assert_same_rows(
        query("layer_cell_counts"),
        [("public", 1, 4, 2, 2), ("domestic", 1, 0, 0, 0), (None, 2, 4, 2, 2)],
    )


def test_boundary_change_audit(query):
    expected = [(code, f"{code:05.0f}", 3, False) for code in COUNTY_CODES[1:]] + [
        (1001.0, "01001", 2, False)
    ]
    expected += [
        (1001.0, "01003", 1, True),
        (None, None, 1, False),
        (None, "01001", 1, True),
    ]
    assert_same_rows(query("boundary_change_audit"), expected)


def test_reallocate_deaths_to_counties(query):
    reallocated_df = (
        query("reallocate_deaths_to_counties").filter("geoid <= '01003'").drop("rate")
    )
    expected = [
        ("ad", "01001", 1, 20 / 3, 2e5 / 3),
        ("ad", "01003", 2, 28 + 10 / 3, 7e5 / 3),
    ]
    assert_same_rows(
        reallocated_df,
        [
            *expected,
            ("rare", "01001", 1, 4 / 3, 200 / 3),
            ("rare", "01003", 1, 2 / 3, 100 / 3),
        ],
    )


def test_high_class_regions(query):
    assert_same_rows(
        query("high_class_regions"),
        [("01003", "01003", 2), ("01005", "01003", 2), ("02005", "02005", 1)],
    )


def test_measured_county_profile(query):
    assert_same_rows(
        query("measured_county_profile"), [("01001", 3, 2, 1, 1, 0, 1, 1, 6.0)]
    )


def test_within_state_slope(query):
    design = (
        np.column_stack([CLASSES, np.repeat(np.eye(2), 3, axis=0)])
        * np.sqrt(POPULATIONS)[:, None]
    )
    slope = np.linalg.lstsq(design, RATES * np.sqrt(POPULATIONS))[0][0]
    assert_same_rows(query("within_state_slope"), [("ad", 6, 2, slope)])


def test_influential_counties_exceed_cooks_distance_threshold(query):
    cases = list(zip(CLASSES, RATES, POPULATIONS))
    expected = []
    leverages = np.diag(EXPECTED_FIT.design @ np.linalg.pinv(EXPECTED_FIT.design))
    for i, code in enumerate(COUNTY_CODES):
        leave_one_out_fit = brute_force.fit_weighted_least_squares(
            cases[:i] + cases[i + 1 :]
        )
        fitted_delta = EXPECTED_FIT.design @ (
            EXPECTED_FIT.estimates - leave_one_out_fit.estimates
        )
        if (
            cooks_distance := fitted_delta @ fitted_delta / (2 * EXPECTED_FIT.ssr / 4)
        ) > 4 / 6:
            expected.append(
                (
                    "ad",
                    code,
                    "A",
                    RATES[i],
                    POPULATIONS[i],
                    leverages[i],
                    cooks_distance,
                )
            )
    assert expected
    assert_same_rows(query("influential_counties"), expected)


def test_residual_spatial_autocorrelation(query):
    z = EXPECTED_FIT.errors / np.sqrt(POPULATIONS)
    z -= z.mean()
    assert_same_rows(
        query("residual_spatial_autocorrelation"),
        [("ad", 6, 5, np.mean(z[1:] * z[:-1]) / np.mean(z * z))],
    )


def test_exposure_measure_sensitivity(query):
    avg_category_fit = brute_force.fit_weighted_least_squares(
        list(zip([1.0, 2.33, 3.0, 1.0, 1.67, 2.33], RATES, POPULATIONS))
    )
    estimates_by_measure = dict.fromkeys(
        ["dominant_category", "dom_dominant_category", "dom_avg_category"],
        EXPECTED_FIT.estimates,
    )
    estimates_by_measure |= dict.fromkeys(
        ["pub_dominant_category", "pub_avg_category"], (None, None)
    )
    estimates_by_measure["avg_category"] = avg_category_fit.estimates
    expected = [
        ("ad", measure, 6, *estimates)
        for measure, estimates in estimates_by_measure.items()
    ]
    expected += [("rare", measure, 0, None, None) for measure in estimates_by_measure]
    assert_same_rows(query("exposure_measure_sensitivity"), expected)
