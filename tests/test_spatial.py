import math
import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute_force
from tests.builders import INF, NAN, box_ring, create_df, ring, table, create_zones_df
from tests.compare import assert_same_rows, get_physical_plan, to_tuples
from tests.conftest import configured
from wellgrid.functions.affine import CORNER_OFFSETS
from wellgrid.operators import polygons
from wellgrid.operators.assignment import assign_counties
from wellgrid.operators.cells import classify_pixels, join_raster_metadata
from wellgrid.operators.containment import ZoneIndex
from wellgrid.operators.nearest import find_nearest_zones
from wellgrid.operators.overlap import compute_pixel_weights
from wellgrid.runtime import BROADCAST_BYTES_KEY

POINTS_SCHEMA = "longitude double, latitude double"
SHAPES = {
    "lake": [box_ring(0, 0, 4, 4), box_ring(1, 1, 2, 2)],
    "enclave": [box_ring(1, 1, 2, 2)[::-1]],
    "open comb": [ring(4, 0, 8, 0, 8, 4, 7, 1, 6, 4, 6, 4, 5, 1, 4, 4)],
    "islands": [box_ring(-3, -3, -2, -2), ring(-1, -1, -0.5, -3, -1.75, -2.5, -1, -1)],
    "bow tie": [ring(0, 5, 4, 8, 4, 5, 0, 8, 0, 5)],
    "district": [ring(3, -1, 6, 2, 3, 6, 2.5, 2)],
    "flat": [ring(-3, 3, -1, 5, -3, 3)],
    "empty": [],
    "absent": None,
}


def expected_matches(shapes, points):
    rows = []
    for x, y in points:
        matches = [
            name for name, rings in shapes.items() if brute_force.contains(rings, x, y)
        ]
        rows += [(x, y, name) for name in matches or [None]]
    return rows


def make_grid_points(step, low=-4, high=9):
    coords = [low + i * step for i in range(int((high - low) / step) + 1)]
    return [(x, y) for x in coords for y in coords]


@pytest.mark.usefixtures("at_both_scales")
@pytest.mark.parametrize("tile_size", [None, 0.5, 16])
def test_containment_is_exact_on_edges_vertices_and_tile_boundaries(spark, tile_size):
    invalid_points = [
        (None, 1.0),
        (3.0, None),
        (NAN, 3.0),
        (3.0, NAN),
        (INF, 0.5),
        (-1e300, 1e300),
    ]
    points = make_grid_points(0.25) + invalid_points + [(3.25, 3.0)] * 500
    located_df = ZoneIndex(create_zones_df(spark, SHAPES), tile_size).locate(
        create_df(spark, POINTS_SCHEMA, points)
    )
    assert_same_rows(located_df, expected_matches(SHAPES, points))


_VERTEX_STRATEGY = st.tuples(*[st.integers(-16, 16).map(lambda n: n / 4)] * 2)
_SHAPE_STRATEGY = st.lists(
    st.lists(_VERTEX_STRATEGY, min_size=1, max_size=9), min_size=1, max_size=3
)


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(
    st.lists(_SHAPE_STRATEGY, min_size=8, max_size=12),
    st.sampled_from([0.125, 0.5, 1, 2]),
)
def test_containment_of_arbitrary_rings(spark, generated_shapes, tile_size):
    shapes = {str(i): rings for i, rings in enumerate(generated_shapes)}
    points = make_grid_points(0.25, -4, 4) + make_grid_points(0.375, -4.125, 4)
    located_df = ZoneIndex(create_zones_df(spark, shapes), tile_size).locate(
        create_df(spark, POINTS_SCHEMA, points)
    )
    assert_same_rows(located_df, expected_matches(shapes, points))


@pytest.mark.parametrize("tile_size", [0.25, 1, 8])
def test_containment_of_many_self_intersecting_zones(spark, tile_size):
    rng, shapes, expected = random.Random(tile_size), {}, []
    for zone_id in range(150):
        dx, dy = (5 * grid_index - 30 for grid_index in divmod(zone_id, 12))
        rings = [
            [
                (dx + rng.randint(0, 6) / 2, dy + rng.randint(0, 6) / 2)
                for _ in range(vertex_count)
            ]
            for vertex_count in rng.choices(range(1, 14), k=rng.randint(1, 3))
        ]
        shapes[str(zone_id)] = rings
        nearby_points = [(dx + x, dy + y) for x, y in make_grid_points(0.25, 0, 3)]
        expected += expected_matches({str(zone_id): rings}, nearby_points)
    points_df = create_df(spark, POINTS_SCHEMA, [row[:2] for row in expected])
    assert_same_rows(
        ZoneIndex(create_zones_df(spark, shapes), tile_size).locate(points_df), expected
    )


def test_spatial_join_uses_broadcast_without_shuffle_or_nested_loop(spark):
    plan = get_physical_plan(
        ZoneIndex(create_zones_df(spark, SHAPES)).locate(
            create_df(spark, POINTS_SCHEMA, make_grid_points(1.0))
        )
    )
    assert "BroadcastHashJoin" in plan
    assert "NestedLoop" not in plan and "hashpartitioning" not in plan


@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_spatial_join_shuffles_only_points_near_detailed_boundaries(spark, how):
    angles = [math.tau * i / 3000 for i in range(3000)]
    shapes = SHAPES | {"disc": [[(4 * math.cos(a), 4 * math.sin(a)) for a in angles]]}
    points_df = create_df(spark, POINTS_SCHEMA, [*make_grid_points(0.25), (None, 1.0)])
    expected_df = ZoneIndex(create_zones_df(spark, shapes), 0.5).locate(points_df, how)
    with configured(spark, {BROADCAST_BYTES_KEY: "100000"}):
        located_df = ZoneIndex(create_zones_df(spark, shapes), 0.5).locate(
            points_df, how
        )
        plan = get_physical_plan(located_df)
        assert "BroadcastHashJoin" in plan[: plan.index("SortMergeJoin")]
        assert_same_rows(located_df, expected_df)


def test_zones_with_unknown_crs_or_invalid_vertices_match_no_points(spark):
    counties = [
        ("01001", "Local", [box_ring(0, 0, 4, 4)], "LOCAL"),
        ("01003", "Broken", [ring(0, 0, 4, 0, NAN, 4, 0, 4)], "EPSG:4326"),
    ]
    cells_df = table(
        spark, "grid_cells", [(1.0, 1.0, "public", 2), (NAN, 1.0, None, None)]
    )
    assigned_df = assign_counties(
        cells_df, ZoneIndex(table(spark, "counties", counties))
    )
    expected = [(1.0, 1.0, "public", "", None, 2), (None, 1.0, None, "", None, None)]
    assert_same_rows(assigned_df, expected)


@pytest.mark.usefixtures("at_both_scales")
def test_finds_nearest_zone_within_radius(spark):
    rng = random.Random(1)
    points = make_grid_points(0.5) + [
        (rng.uniform(-4, 9), rng.uniform(-4, 9)) for _ in range(1500)
    ]
    expected = []
    for x, y in points:
        distances = {
            name: brute_force.distance_to_boundary(rings, x, y)
            for name, rings in SHAPES.items()
        }
        min_distance = min(distances.values())
        nearest_zone = min(
            name
            for name, distance in distances.items()
            if distance <= min_distance + 1e-7
        )
        expected.append(
            (x, y, nearest_zone, min_distance)
            if min_distance <= 0.61
            else (x, y, None, None)
        )
    nearest_df = find_nearest_zones(
        create_df(spark, POINTS_SCHEMA, points),
        create_zones_df(spark, SHAPES),
        radius=0.61,
    )
    assert_same_rows(nearest_df, expected)


@pytest.mark.usefixtures("at_both_scales")
@pytest.mark.parametrize("tile_size", [0.25, 4])
def test_pixel_fractions_equal_clipped_areas(spark, tile_size):
    shapes = SHAPES | {
        "overlapping rings": [box_ring(5, 5, 7, 7), box_ring(6, 5, 8.1, 6.3)]
    }
    # Decompose each zone into simple polygons, each with a signed area multiplier.
    parts_by_zone = {
        name: [(1, part) for part in rings or []] for name, rings in shapes.items()
    }
    parts_by_zone["lake"] = [(1, box_ring(0, 0, 4, 4)), (-1, box_ring(1, 1, 2, 2))]
    parts_by_zone["bow tie"] = [
        (1, ring(0, 5, 2, 6.5, 0, 8)),
        (1, ring(4, 5, 4, 8, 2, 6.5)),
    ]
    parts_by_zone["overlapping rings"].append((-2, box_ring(6, 5, 7, 6.3)))
    transforms = [
        (1, 0, -4, 0, -1, 9),
        (0.7, 0.3, -5, 0.25, -0.8, 7),
        (0.03, 0, 0.8, 0, 0.03, 0.9),
    ]
    rasters = [
        (i, "public", 13, 13, tuple(map(float, affine)))
        for i, affine in enumerate(transforms)
    ]
    pixels = [
        (i, r, c, 200.0 * i + 13 * r + c)
        for i in range(3)
        for r, c in make_grid_points(1, 0, 12)
    ]

    expected = Counter()
    for raster_id, row, col, value in pixels:
        a, b, c, d, e, f = transforms[raster_id]
        corners = [
            (row + row_offset, col + col_offset)
            for row_offset, col_offset in CORNER_OFFSETS
        ]
        footprint = [(a * x + b * y + c, d * x + e * y + f) for y, x in corners]
        for name, parts in parts_by_zone.items():
            area = sum(
                multiplier * brute_force.intersection_area(part, footprint)
                for multiplier, part in parts
            )
            expected[name, int(value)] += area / abs(a * e - b * d)

    joined_df = join_raster_metadata(
        table(spark, "pixels", pixels), table(spark, "rasters", rasters)
    )
    group_cols = ["lithium_category"]
    weights_df = compute_pixel_weights(
        classify_pixels(joined_df),
        create_zones_df(spark, shapes),
        group_cols,
        tile_size,
    )
    assert_same_rows(weights_df, [(*key, w) for key, w in expected.items() if w > 1e-9])


def test_geometry_checks(spark):
    shapes = SHAPES | {
        "touching": [
            box_ring(0, 0, 4, 4),
            ring(2, 0, 3, 1, 1, 1, 2, 0),
            box_ring(4, 1, 5, 2),
        ],
        "crossing rings": [box_ring(0, 0, 2e6, 2e6), box_ring(1e6, 1e6, 3e6, 3e6)],
        "dots": [[], ring(1, 1), ring(1, 1, 1, 1)],
    }
    assert_same_rows(
        polygons.check_geometry(create_zones_df(spark, shapes, crs="LOCAL")),
        [
            ("lake", 2, 10, 0, 0, 0, False),
            ("enclave", 1, 5, 0, 0, 0, False),
            ("open comb", 1, 8, 1, 0, 1, False),
            ("islands", 2, 9, 0, 0, 0, False),
            ("bow tie", 1, 5, 0, 0, 0, True),
            ("district", 1, 4, 1, 0, 0, False),
            ("flat", 1, 3, 0, 1, 0, False),
            ("empty", 0, 0, 0, 0, 0, False),
            ("absent", 0, 0, 0, 0, 0, False),
            ("touching", 3, 14, 0, 0, 0, False),
            ("crossing rings", 2, 10, 0, 0, 0, True),
            ("dots", 3, 3, 0, 3, 1, False),
        ],
    )


def test_neighbours_share_a_whole_edge(spark):
    shapes = SHAPES | {"corner only": [box_ring(-1, -1, 0, 0)]}
    expected = [("enclave", "lake", 4), ("lake", "open comb", 1)]
    assert_same_rows(polygons.neighbours(create_zones_df(spark, shapes)), expected)


def test_areas_exclude_holes_and_include_nested_islands(spark):
    def make_square(inset):
        return box_ring(inset, 1e6 + inset, 10_000 - inset, 1e6 + 10_000 - inset)

    shapes = {
        "nested": [make_square(4000), make_square(0)[::-1], make_square(2000)],
        "flat": [ring(0, 1e6, 5000.1, 1.1e6, 333.3, 1.2e6, 5000.1, 1.1e6)],
        "absent": None,
    }
    areas = dict(
        to_tuples(
            polygons.compute_areas(create_zones_df(spark, shapes, crs="EPSG:5070"))
        )
    )
    assert areas.keys() == {"nested", "flat"}
    assert math.isclose(areas["nested"], 100 - 36 + 4) and areas["flat"] == 0


@pytest.mark.usefixtures("at_both_scales")
def test_detects_crossings_between_edges_of_very_different_lengths(spark):
    short_zigzag = [(50 + i * 1e-6, 1 + i % 2 * 1e-6) for i in range(20_000)]
    tall_zigzag = [(50 + i * 1e-4, 1.0 + i % 2) for i in range(1000)]

    def make_polygon(vertices, overrides=None):
        return [
            [
                (0.0, 0.0),
                *(dict(enumerate(vertices)) | (overrides or {})).values(),
                (100.0, 0.0),
                (100.0, 90.0),
            ]
        ]

    shapes = {
        "coast": make_polygon(short_zigzag),
        "comb": make_polygon(tall_zigzag),
        "short across short": make_polygon(
            short_zigzag, {900: (short_zigzag[897][0] - 5e-7, 1 + 2e-7)}
        ),
        "long across short": make_polygon(short_zigzag)
        + [ring(50.0100005, 0.9, 50.0100005, 3, 50.0100006, 3)],
        "within the comb": make_polygon(tall_zigzag, {501: (50.0508, 1.9)}),
    }
    checks_df = polygons.check_geometry(create_zones_df(spark, shapes)).select(
        "geoid", "edges_cross"
    )
    assert_same_rows(
        checks_df, [(name, name not in ("coast", "comb")) for name in shapes]
    )
