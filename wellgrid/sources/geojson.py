"""Assemble zone rings into polygons, and read and write them as GeoJSON features (RFC 7946)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wellgrid import storage
from wellgrid.functions.projections import GEOGRAPHIC_CRS_CODES
from wellgrid.operators import polygons
from wellgrid.runtime import prevent_pushdown, repartition_for_fanout
from wellgrid.sources.outputs import OutputFolder

_COORDINATES_TYPE = "array<array<array<array<double>>>>"
_TARGET_FILE_BYTES = 2**24
# Rounding error can give a degenerate, zero-area ring a slightly positive or negative area.
_AREA_TOLERANCE = 1e-12


def signed_area_sql(ring: str) -> str:
    """Return SQL for the planar area of a closed ``[x, y]`` ring; positive if counterclockwise."""
    trapezoid = f"(a[0] - b[0]) * (a[1] + b[1] - 2 * {ring}[0][1]) / 2"
    trapezoids = f"zip_with({ring}, slice({ring}, 2, size({ring})), (a, b) -> nvl({trapezoid}, 0D))"
    return f"aggregate({trapezoids}, 0D, (sum, strip) -> sum + strip)"


def build_multipolygons(zones: DataFrame, key: str = "geoid") -> DataFrame:
    """Return ``key`` and MultiPolygon ``coordinates`` in degrees for each zone with a geometry.

    Rings with fewer than three distinct vertices are dropped. The rest are closed and stripped of
    consecutive duplicate vertices; intersections are not repaired. A ring whose first vertex lies
    inside an odd number of other rings is a hole of the smallest enclosing outer ring. Outer rings
    are oriented counterclockwise and holes clockwise.
    """
    rings = _clean_rings(zones.select(key, "rings", "crs"), key)
    cleaned = storage.checkpoint(
        rings.groupBy(key)
        .agg(F.expr("sort_array(collect_list(struct(ring_no, ring))).ring AS rings"))
        .withColumn("crs", F.lit(GEOGRAPHIC_CRS_CODES[0]))
    )
    containment = storage.checkpoint(
        polygons.find_enclosing_rings(cleaned, polygons.extract_edges(cleaned), key)
    )
    rings = storage.checkpoint(
        cleaned.selectExpr(key, "posexplode(rings) AS (ring_no, vertices)")
        .select(
            key,
            "ring_no",
            prevent_pushdown(F.expr("transform(vertices, v -> array(v.x, v.y))")).alias(
                "ring"
            ),
        )
        .join(containment.groupBy(key, "ring_no").count(), [key, "ring_no"], "left")
        .selectExpr(
            key,
            "ring_no",
            "ring",
            f"{signed_area_sql('ring')} AS area",
            "nvl(count, 0) % 2 = 1 AS is_hole",
        )
    )

    outer_rings = rings.filter("NOT is_hole").selectExpr(
        key, "ring_no AS other_ring", "struct(abs(area), ring_no) AS size"
    )
    smallest_enclosing = (
        containment.join(outer_rings, [key, "other_ring"])
        .groupBy(key, "ring_no")
        .agg(F.expr("min(size).ring_no AS around"))
    )
    # If rings intersect, a hole may have no enclosing outer ring. Fall back to the zone's largest.
    largest_outer = outer_rings.groupBy(key).agg(F.expr("max(size).ring_no AS largest"))
    return (
        rings.join(smallest_enclosing, [key, "ring_no"], "left")
        .join(largest_outer, key, "left")
        .withColumn("ring", F.expr("if((area < 0) = is_hole, ring, reverse(ring))"))
        .groupBy(
            key, F.expr("if(is_hole, nvl(around, largest), ring_no) AS polygon_no")
        )
        .agg(
            F.expr(
                "sort_array(collect_list(struct(is_hole, ring_no, ring))).ring AS polygon"
            )
        )
        .groupBy(key)
        .agg(
            F.expr(
                "sort_array(collect_list(struct(polygon_no, polygon))).polygon AS coordinates"
            )
        )
    )


def _clean_rings(zones: DataFrame, key: str) -> DataFrame:
    zones_with_geometry = zones.join(
        polygons.find_shapeless_zones(zones), key, "left_anti"
    )
    closed_ring_sql = (
        "filter(ring || array(ring[0]), (v, i) -> NOT (v <=> get(ring, i - 1)))"
    )
    return (
        polygons.vertices_in_degrees(repartition_for_fanout(zones_with_geometry, key))
        .selectExpr(
            key,
            "ring_no",
            "vertex_no",
            "struct(longitude + 0D AS x, latitude + 0D AS y) AS v",
        )
        .groupBy(key, "ring_no")
        .agg(F.expr("sort_array(collect_list(struct(vertex_no, v))).v AS ring"))
        .filter("size(array_distinct(transform(ring, v -> xxhash64(v)))) >= 3")
        .selectExpr(key, "ring_no", f"{closed_ring_sql} AS ring")
    )


def write_features(output: OutputFolder, name: str, features: DataFrame) -> str:
    """Write ``coordinates``, with all other columns as properties, overwriting any existing layer.

    The layer is a folder of UTF-8 ``.geojson`` files, each a FeatureCollection of about 16 MiB.
    """
    properties = F.struct(*features.drop("coordinates").columns).alias("properties")
    geometry = F.expr(
        "if(coordinates IS NULL, NULL, struct('MultiPolygon' AS type, coordinates)) AS geometry"
    )
    feature = F.to_json(
        F.struct(F.lit("Feature").alias("type"), properties, geometry),
        {"ignoreNullFields": "false"},
    )
    serialized, metrics = storage.checkpoint_with_metrics(
        features.select(feature.alias("text")), size="nvl(sum(octet_length(text)), 0)"
    )
    collection_sql = """'{"type":"FeatureCollection","features":['
        || array_join(sort_array(collect_list(text)), ',\\n') || ']}'"""
    files = serialized.groupBy(
        F.pmod(F.xxhash64("text"), F.lit(metrics["size"] // _TARGET_FILE_BYTES + 1))
    ).agg(F.expr(f"{collection_sql} AS text"))
    path = output.path_of(name)
    files.select("text").write.mode("overwrite").option("maxRecordsPerFile", 1).text(
        path
    )
    storage.change_part_file_suffix(output.spark, path, ".txt", ".geojson")
    return path


def read_features(
    spark: SparkSession, path: str, properties_schema: StructType
) -> DataFrame:
    """Read the given properties and the ``coordinates`` of each GeoJSON MultiPolygon feature."""
    feature_type = (
        f"struct<properties: struct<{properties_schema.toDDL()}>, "
        f"geometry: struct<coordinates: {_COORDINATES_TYPE}>>"
    )
    files = spark.read.json(
        path, f"features array<{feature_type}>", multiLine=True, mode="FAILFAST"
    )
    return files.selectExpr("inline(features)").select(
        "properties.*", "geometry.coordinates"
    )


def with_geometry_stats(features: DataFrame) -> DataFrame:
    """Replace ``coordinates`` with polygon, hole and vertex counts and the signed area."""
    geometries = features.withColumn("coordinates", F.expr("nvl(coordinates, array())"))
    polygons_sql = f"filter(coordinates, polygon -> {signed_area_sql('polygon[0]')} > -{_AREA_TOLERANCE}D)"
    area_sql = signed_area_sql("ring")
    return geometries.selectExpr(
        "* EXCEPT (coordinates)",
        f"size({polygons_sql}) AS polygon_count",
        "size(flatten(coordinates)) - polygon_count AS hole_count",
        "size(flatten(flatten(coordinates))) AS vertex_count",
        f"aggregate(flatten(coordinates), 0D, (total, ring) -> total + {area_sql}) AS area_deg2",
    )
