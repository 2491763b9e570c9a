import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import INF, NAN, create_df
from tests.compare import assert_same_rows, to_tuples
from wellgrid.functions import delimited, numbers
from wellgrid.functions.classes import classify, is_valid_pixel
from wellgrid.functions.projections import AlbersEqualArea
from wellgrid.functions.significance import solve_t_critical_value, f_survival_function
from wellgrid.operators.regression import slope_label
from wellgrid.operators.reproject import from_degrees, to_degrees


def check(spark, dtype, expression, cases):
    """Assert that ``expression`` over column ``v`` matches each (input, expected) pair."""
    input_df = create_df(spark, f"v {dtype}", [(value,) for value, _ in cases])
    assert_same_rows(input_df.select("v", expression), cases, rel=0, margin=0)


def test_to_number_parses_only_finite_decimal_literals(spark):
    valid_cases = [
        (" 12.5 ", 12.5),
        ("01001", 1001.0),
        ("-.5", -0.5),
        ("+3.", 3.0),
        ("1E3", 1000.0),
    ]
    invalid_inputs = [
        "1,000",
        "1d",
        "2f",
        "0x10",
        "1_000",
        "NaN",
        "inf",
        "1e999",
        "",
        " ",
        ".",
        "1e",
        "١",
    ]
    invalid_inputs += [
        "12.5 (Unreliable)",
        "12\n",
        "\t12",
        "1 2",
        "--1",
        "9" * 400,
        None,
    ]
    check(
        spark,
        "string",
        numbers.to_number("v"),
        valid_cases + [(text, None) for text in invalid_inputs],
    )


def test_to_integer_parses_only_integer_literals(spark):
    cases = [(" +7 ", 7), ("-007", -7), ("7.0", None), ("1e3", None), ("9" * 20, None)]
    check(spark, "string", numbers.to_integer("v"), cases)


def test_missing_county_codes_become_empty_strings(spark):
    check(
        spark,
        "string",
        numbers.format_county_code("v"),
        [("01001", "01001"), ("nan", ""), (None, "")],
    )


def test_only_infinities_are_replaced(spark):
    cases = [(INF, 0.0), (-INF, 0.0), (NAN, NAN), (None, None), (2.5, 2.5)]
    check(spark, "double", numbers.replace_infinite("v"), cases)


def test_rounding_matches_numpy(spark):
    ratios = [num / denom for denom in (8, 40, 200, 1000) for num in range(4 * denom)]
    cases = [(ratio, float(np.round(ratio, 2))) for ratio in ratios]
    check(spark, "double", numbers.round_scaled("v", 2), cases)


def test_class_upper_bounds_are_inclusive(spark):
    cases = [(-1.0, 1), (4.0, 1), (4.01, 2), (10.0, 2), (30.0, 3), (30.1, 4), (INF, 4)]
    check(spark, "double", classify("v"), [*cases, (NAN, None), (None, None)])


@pytest.mark.parametrize("nodata", ["255D", "double('nan')", "double(NULL)"])
def test_pixel_validity(spark, nodata):
    cases = [
        (2.9, True),
        (255.0, nodata != "255D"),
        (-(2.0**31), True),
        (2.0**31, False),
    ]
    cases += [(NAN, False), (-INF, False), (None, False)]
    check(spark, "double", is_valid_pixel("v", nodata).eqNullSafe(True), cases)


def test_slope_labels_preserve_sign_of_unrounded_slope(spark):
    cases = [
        (-3.3718, "slope: -3.37 ↓"),
        (-0.001, "slope: -0.00 ↓"),
        (0.0, "slope: 0.00 →"),
    ]
    cases += [
        (0.125, "slope: 0.12 ↑"),
        (2.675, "slope: 2.67 ↑"),
        (1234.5, "slope: 1234.50 ↑"),
    ]
    check(spark, "double", slope_label("v"), [*cases, (None, None)])


def test_table_names_are_sanitized(spark):
    cases = [
        ("County Deaths, 1999-2020-non AD.xls", "county_deaths_1999_2020_non_ad"),
        ("2020 rates (v1.2).csv", "_2020_rates__v1_2_"),
        ("región.csv", "regi_n"),
        (",.csv", "table"),
    ]
    check(spark, "string", F.expr(delimited.table_name("v")), cases)


def test_duplicate_names_get_unique_suffixes(spark):
    cases = [(["a", "A", "a_1", "b", "a"], ["a", "A__1", "a_1", "b", "a_4"])]
    check(spark, "array<string>", F.expr(delimited.deduplicate_names("v")), cases)


def test_albers_matches_textbook_example(spark):
    albers = AlbersEqualArea(6378206.4, 294.9786982, (29.5, 45.5), 23.0, -96.0)
    x, y = "1885472.7D", "1535925.0D"
    inverse = albers.longitude(x, y), albers.latitude(f"({albers.auxiliary(x, y)})")
    assert spark.range(1).selectExpr(*inverse).first() == pytest.approx(
        (-75, 35), abs=1e-6
    )
    forward = spark.range(1).selectExpr(*albers.project("-75D", "35D")).first()
    assert forward == pytest.approx((1885472.7, 1535925.0), abs=0.1)


def test_projections_round_trip(spark):
    coords = [
        (-147.0, 12.2),
        (-96.0, 23.0),
        (-68.750123, 48.2),
        (-120.0, 71.0),
        (-80.0, -30.0),
    ]
    supported_points = [
        (crs, *p)
        for crs in ("EPSG:5070", "EPSG:3857", "EPSG:4269", None)
        for p in coords
    ]
    points_df = create_df(
        spark,
        "crs string, x double, y double",
        [*supported_points, ("LOCAL", 1.0, 2.0)],
    )
    round_trip_df = to_degrees(from_degrees(points_df, ("x", "y")), ("x", "y"))
    assert_same_rows(round_trip_df, supported_points, rel=0, margin=1e-11)


def test_web_mercator_extent_converts_to_degrees(spark):
    corner_df = create_df(
        spark, "crs string, x double, y double", [("EPSG:3857", *[20037508.342789] * 2)]
    )
    assert to_tuples(to_degrees(corner_df, ("x", "y")))[0][1:] == pytest.approx(
        (180, 85.0511287798)
    )


@pytest.mark.parametrize("degrees", [1.0, 2.0, 8.0, 45.0, 700.0, 1002.0, 250_000.0])
def test_t_distribution_matches_commons_math(spark, degrees):
    t = np.array([0.0, 0.01, 0.5, 1.0, 1.7, 1.74, 1.8, 2.5, 6.0, 30.0])
    t_dist = spark._jvm.org.apache.commons.math3.distribution.TDistribution(
        degrees, 1e-13
    )
    expected = [2 * t_dist.cumulativeProbability(-float(value)) for value in t]
    p_values = f_survival_function(t * t, np.ones_like(t), np.full_like(t, degrees))
    assert p_values == pytest.approx(expected, rel=1e-8, abs=0)
    critical_value = solve_t_critical_value(np.array([degrees]), 0.05)
    assert critical_value == pytest.approx(
        t_dist.inverseCumulativeProbability(0.975), rel=1e-9
    )


def test_t_distribution_converges_to_normal():
    assert solve_t_critical_value(np.array([1e9]), 0.05) == pytest.approx(
        1.959964, rel=1e-6
    )
