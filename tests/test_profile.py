import math
import random

import numpy as np
import pytest

from tests import brute_force
from tests.builders import create_df, table
from tests.compare import assert_same_rows, get_physical_plan, to_tuples, run_sql
from wellgrid.operators import profile
from wellgrid.operators.cells import approx_distinct_locations
from wellgrid.operators.clusters import cluster_shares
from wellgrid.operators.distributions import correlation_matrix
from wellgrid.plans import profiles
from wellgrid.plans.shared_sql import number
from wellgrid.scheme import ClassificationScheme, Scope


def county(code, name, domestic_counts, public_counts):
    """Build a county's cell rows from per-class counts for domestic and public wells."""
    return [
        (0.0, 0.0, well_type, code, name, category)
        for well_type, counts in (
            ("domestic", domestic_counts),
            ("public", public_counts),
        )
        for category, count in enumerate(counts, 1)
        for _ in range(count)
    ]


CELLS = [
    *county("01001", "Alpha", (3, 1, 0, 0), ()),
    *county(" 1001.0 ", "Alpha", (), (4, 0, 0, 0)),
    *county("01003", "Beta", (0, 2, 1, 0), (0, 1, 2, 0)),
    *county("10001", "Alpha", (), (0, 0, 0, 2)),
    *county("10003", "Gamma", (16, 4, 0, 0), (15, 5, 0, 0)),
    (0.0, 0.0, "Domestic", "10003", "gamma", 255),
    *((0.0, 0.0, "public", code, None, 1) for code in ("", " ", None, "nan", "01001")),
]


@pytest.fixture
def cells(spark):
    return table(spark, "county_cells", CELLS)


def test_profile_rounds_means_half_to_even_and_breaks_ties_by_lowest_class(cells):
    profile_df = profile.county_profile(cells)
    assert len(profile_df.columns) == 35
    assert_same_rows(
        profile_df.select(
            *profile.COUNTY_KEYS, "total_grid_cells", *ClassificationScheme().measures
        ),
        [
            (1001.0, "Alpha", 8, 1.12, 1, 1.25, 1, 1.0, 1),
            (1003.0, "Beta", 6, 2.5, 2, 2.33, 2, 2.67, 3),
            (10001.0, "Alpha", 2, 4.0, 4, None, 1, 4.0, 4),
            (10003.0, "Gamma", 40, 1.23, 1, 1.2, 1, 1.25, 1),
            (10003.0, "gamma", 1, 0.0, 1, None, 1, None, 1),
        ],
    )


def test_dominant_class_can_be_null_for_empty_scope(cells):
    profile_df = profile.profile_from_counts(
        profile.count_by_county(cells), null_without_class=True
    )
    assert profile_df.filter("dom_dominant_category IS NULL").count() == 2


def test_profile_supports_custom_classification_scheme(cells):
    scheme = ClassificationScheme(
        classes=(2, 4), upper_limits=(10.0,), well_types=(Scope("public", "p_"),)
    )
    beta = profile.county_profile(cells, scheme).filter("county_name = 'Beta'").first()
    assert (beta.public_cells, beta.cells_cat_2, beta.cells_cat_4) == (3, 3, 0)
    assert (beta.p_pct_cat_2, beta.p_dominant_category) == (33.33, 2)


def test_reports_removed_cells_and_rule_violations(cells):
    assert to_tuples(profile.audit_removed_cells(profile.count_cells(cells))) == [
        (62, 3, 1, 1, 57)
    ]
    violated_rules = ("well_type_total", "dom_empty", "pub_empty", "pct_sum")
    assert_same_rows(
        profile.broken_rules(profile.county_profile(cells)),
        [
            (10001.0, "Alpha", "dom_empty"),
            *((10003.0, "gamma", rule) for rule in violated_rules),
        ],
    )


def test_summaries_without_counties(cells):
    counts_df = profile.count_by_county(cells.filter("county_name IS NULL"))
    assert to_tuples(profile.summarize_profile(counts_df)) == [(0, 0, None)]
    assert to_tuples(profile.build_state_profile(counts_df)) == [
        (None, *[0] * 8, None, 1)
    ]


def test_plan_parses_codes_after_aggregation_and_prunes_unused_columns(spark, data_dir):
    plan = get_physical_plan(profiles.dominant_class_share(spark, data_dir))
    scan_stage = plan[plan.rindex("HashAggregate") :]
    assert (
        "RLIKE" not in scan_stage
        and "well_type" not in scan_stage
        and "longitude" not in scan_stage
    )


def test_correlations_skip_incomplete_pairs_and_constant_columns(spark):
    rows = [(1.0, 2, 0.1), (2.0, None, 0.1), (3.0, 1, 0.1), (4.0, 4, 0.1)]
    matrix_df = correlation_matrix(
        create_df(spark, "a double, b int, c double", rows), ["a", "b", "c"]
    )
    pairs = {(a, b): (n, r) for a, b, n, r in to_tuples(matrix_df)}
    expected = (3, pytest.approx(np.corrcoef([1, 3, 4], [2, 1, 4])[0, 1]))
    assert pairs["a", "b"] == pairs["b", "a"] == expected
    assert pairs["a", "c"] == pairs["c", "c"] == (4, None)


def test_approx_location_counts_are_within_tolerance(spark, data_dir):
    _, exact_counts = run_sql(
        data_dir,
        f"""SELECT code, count(*), count(DISTINCT (longitude, latitude))
            FROM (SELECT *, {number("county_code")} AS code FROM county_cells)
            WHERE code IS NOT NULL AND isfinite(longitude + latitude) GROUP BY ROLLUP (code)""",
    )
    estimates = brute_force.group_by_first_column(
        to_tuples(profiles.approx_county_locations(spark, data_dir))
    )
    assert len(estimates) == len(exact_counts)
    for code, cell_count, location_count in exact_counts:
        assert estimates[code] == [
            [cell_count, pytest.approx(location_count, rel=0.05, abs=3)]
        ]


def test_approx_location_counts_ignore_duplicates(spark):
    cells_df = spark.range(100_000).selectExpr(
        "id / 7 longitude", "0D latitude", "'1' county_code"
    )
    baseline, with_duplicates = (
        to_tuples(approx_distinct_locations(df).drop("cells"))
        for df in (cells_df.coalesce(1), cells_df.union(cells_df).repartition(5))
    )
    assert_same_rows(baseline, with_duplicates)
    assert baseline[0][1] == pytest.approx(100_000, rel=0.05)


def within_cluster_sum_of_squares(points, labels):
    return sum(
        points[labels == k].var(axis=0).sum() * sum(labels == k) for k in set(labels)
    )


def test_clusters_are_stable_and_at_least_as_compact_as_dominant_class_groups(
    spark, data_dir
):
    rows = to_tuples(profiles.county_profile_clusters(spark, data_dir))
    points = np.array([r[2:6] for r in rows])
    labels = np.array([r[6] for r in rows])
    assert set(labels) == set(range(6))
    centroids = [points[labels == k].mean(0) for k in range(6)]
    for point, label in zip(points, labels):
        assert (
            math.dist(point, centroids[label])
            <= min(math.dist(point, c) for c in centroids) + 0.01
        )
    assert within_cluster_sum_of_squares(
        points, labels
    ) <= within_cluster_sum_of_squares(points, points.argmax(1))

    schema = "code double, name string, a double, b double, c double, d double"
    reordered_df = create_df(
        spark, schema, random.Random(0).sample([r[:6] for r in rows], len(rows))
    )
    assert_same_rows(cluster_shares(reordered_df, list("abcd")), rows)


def test_cluster_count_is_limited_by_distinct_feature_vectors(spark):
    shares_df = create_df(
        spark, "a double, b double", [(1.0, 0.0), (0.9, 0.1), (0.0, 0.0)] * 3
    )
    clustered_rows = to_tuples(cluster_shares(shares_df, ["a", "b"]).distinct())
    assert sorted(cluster for *_, cluster in clustered_rows) == [0, 1, 2]
    assert cluster_shares(shares_df.limit(0), ["a", "b"]).count() == 0
