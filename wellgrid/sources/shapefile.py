"""Read polygon shapefiles as a table of zones.

The first stage reads each layer's index and splits its records into batches, which are shuffled and
decoded in parallel. Attributes and the CRS are parsed with Spark expressions.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wellgrid import storage
from wellgrid.runtime import repartition_for_fanout
from wellgrid.sources import binary_files, tables
from wellgrid.sources.binary_files import BYTE_RANGES_TYPE, ByteReader, read_ranges

_RECORDS_PER_BATCH = 128
_FILE_HEADER_BYTES = 100
_NULL_SHAPE_TYPE = 0
# Polygon, PolygonZ and PolygonM, which share the same x/y layout.
_POLYGON_SHAPE_TYPES = (5, 15, 25)

_LAYER_SCHEMA = (
    "layer_name string, crs string, cpg string, fields map<string, array<int>>"
)
_BATCH_SCHEMA = f"{_LAYER_SCHEMA}, first_record int, shapes {BYTE_RANGES_TYPE}, attributes {BYTE_RANGES_TYPE}"
_RECORD_SCHEMA = (
    f"{_LAYER_SCHEMA}, record_no int, attributes binary, rings {tables.RINGS_TYPE}"
)

# Patterns that a .prj file's WKT must all match for each supported CRS; the first match wins.
# Datums are ignored, so every geographic CRS maps to the same code.
_CRS_PATTERNS = {
    "EPSG:4269": [r"^\s*GEOGCS"],
    "EPSG:5070": [
        r'PROJECTION\["Albers',
        r'"Standard_Parallel_1",\s*29\.50*\]',
        r'"Standard_Parallel_2",\s*45\.50*\]',
        r'"(Central_Meridian|Longitude_Of_Center)",\s*-96(\.0*)?\]',
        r'"Latitude_Of_(Origin|Center)",\s*23(\.0*)?\]',
        r'UNIT\["Met(er|re)"',
        r'^(?!.*"False_(Easting|Northing)",\s*-?[0.]*[1-9])',
    ],
    "EPSG:3857": [r"Mercator_Auxiliary_Sphere|Pseudo.Mercator"],
}


def read_boundary_files(spark: SparkSession, path: str) -> DataFrame:
    """Read boundary layers from a ``.parquet`` table of uploads or a folder of shapefiles."""
    if tables.is_parquet(path):
        return tables.read_parquet(spark, path, "boundary_files")
    storage.require(spark, boundaries=path)
    files = binary_files.read_binary_files(spark, path, "*.{shp,shx,dbf,prj,cpg}")

    def content_sql(suffix: str) -> str:
        return f"first(content) FILTER (WHERE endswith(uri, '.{suffix}'))"

    layers = files.groupBy(F.expr("left(uri, length(uri) - 4) AS stem")).agg(
        F.expr("first(left(file_name, length(file_name) - 4)) AS layer_name"),
        *(
            F.expr(f"{content_sql(suffix)} AS {suffix}")
            for suffix in ("shp", "shx", "dbf")
        ),
        *(
            F.expr(f"string({content_sql(suffix)}) AS {suffix}")
            for suffix in ("prj", "cpg")
        ),
    )
    return layers.where("shp IS NOT NULL").drop("stem")


def scan_shapefiles(
    layers: DataFrame, code_field: str = "GEOID", name_field: str = "NAME"
) -> DataFrame:
    """Return each record's layer, 1-based number, ``geoid``, ``county_name``, ``crs`` and rings.

    Coordinates are not reprojected, and a null shape has null rings. A corrupt layer or unknown CRS
    raises an error, because continuing would leave that layer's cells unmatched.
    """
    batch_schema = to_arrow_schema(StructType.fromDDL(_BATCH_SCHEMA))
    required_fields = (code_field, name_field)
    layers = layers.withColumn("crs", _detect_crs("prj"))
    batches = layers.mapInArrow(
        lambda arrow_batches: _split_layers(
            arrow_batches, batch_schema, required_fields
        ),
        _BATCH_SCHEMA,
    )
    records = repartition_for_fanout(batches, "layer_name", "first_record").mapInArrow(
        _decode_batches, _RECORD_SCHEMA
    )
    # A leading asterisk marks a DBF record as deleted.
    return records.where("substring(attributes, 1, 1) != binary('*')").select(
        "layer_name",
        "record_no",
        _decode_text_field(code_field).alias("geoid"),
        _decode_text_field(name_field).alias("county_name"),
        "crs",
        "rings",
    )


def _decode_text_field(name: str) -> Column:
    raw = f"substring(attributes, fields['{name}'][0] + 1, fields['{name}'][1])"
    is_utf8 = f"coalesce(cpg RLIKE '(?i)utf-?8|65001', is_valid_utf8(string({raw})))"
    text = f"if({is_utf8}, make_valid_utf8(string({raw})), decode({raw}, 'ISO-8859-1'))"
    return F.expr(f"nullif(trim(TRAILING ' \\0' FROM {text}), '')")


def _detect_crs(prj: str) -> Column:
    """Return the CRS code for .prj WKT: null if missing or blank, ``UNKNOWN`` if unrecognized."""
    branches = []
    for crs, patterns in _CRS_PATTERNS.items():
        matches = " AND ".join(f"{prj} RLIKE r'(?is){pattern}'" for pattern in patterns)
        branches.append(f"WHEN {matches} THEN '{crs}'")
    return F.expr(
        f"CASE {' '.join(branches)} WHEN trim({prj}) != '' THEN 'UNKNOWN' END"
    )


def _split_layer(layer: dict, required_fields: tuple[str, ...]) -> Iterator[dict]:
    if layer["crs"] == "UNKNOWN":
        raise ValueError(f"its coordinate system is none of {', '.join(_CRS_PATTERNS)}")
    shp, shx, dbf = (ByteReader(layer[suffix]) for suffix in ("shp", "shx", "dbf"))
    record_count, header_length, row_length = struct.unpack("<IHH", dbf.read(4, 8))
    fields, field_offset = {}, 1
    for descriptor_offset in range(32, header_length - 32, 32):
        name, length = struct.unpack("11s5xB", dbf.read(descriptor_offset, 17))
        fields[name.split(b"\0")[0].decode("latin-1")] = [field_offset, length]
        field_offset += length
    if missing := set(required_fields) - set(fields):
        raise ValueError(f"it has no field {', '.join(sorted(missing))}")

    # Index offsets and lengths are in 16-bit words, and each shape follows an 8-byte record header.
    index = np.frombuffer(
        shx.read(_FILE_HEADER_BYTES, shx.size - _FILE_HEADER_BYTES), ">u4"
    ).astype(np.int64)
    offsets = (index[0::2] * 2 + 8).tolist()
    lengths = (index[1::2] * 2).tolist()
    if len(offsets) != record_count:
        raise ValueError(
            f"it has {len(offsets)} shapes but {record_count} rows of attributes"
        )
    row_offsets = range(
        header_length, header_length + record_count * row_length, row_length
    )
    for start in range(0, record_count, _RECORDS_PER_BATCH):
        batch_slice = slice(start, start + _RECORDS_PER_BATCH)
        yield layer | {
            "fields": fields,
            "first_record": start + 1,
            "shapes": shp.ranges(offsets[batch_slice], lengths[batch_slice]),
            "attributes": dbf.ranges(
                list(row_offsets[batch_slice]),
                [row_length] * len(row_offsets[batch_slice]),
            ),
        }


def _split_layers(
    layers: Iterator[pa.RecordBatch],
    schema: pa.Schema,
    required_fields: tuple[str, ...],
) -> Iterator[pa.RecordBatch]:
    for arrow_batch in layers:
        for layer in arrow_batch.to_pylist():
            try:
                yield pa.RecordBatch.from_pylist(
                    list(_split_layer(layer, required_fields)), schema
                )
            except ValueError as error:
                raise ValueError(
                    f"Cannot read the layer {layer['layer_name']}: {error}"
                ) from error


def _parse_rings(shapes: list[bytes]) -> pa.ListArray:
    ring_counts = []
    ring_sizes = [np.zeros(1, np.int32)]
    points = [np.empty(0)]
    shape_types = [struct.unpack_from("<i", shape)[0] for shape in shapes]
    for shape_type, shape in zip(shape_types, shapes):
        if shape_type == _NULL_SHAPE_TYPE:
            ring_counts.append(0)
            continue
        if shape_type not in _POLYGON_SHAPE_TYPES:
            raise ValueError(f"Shape type {shape_type} is not a polygon")
        ring_count, point_count = struct.unpack_from("<ii", shape, 36)
        ring_counts.append(ring_count)
        ring_sizes.append(
            np.diff(np.frombuffer(shape, "<i4", ring_count, 44), append=point_count)
        )
        points.append(np.frombuffer(shape, "<f8", 2 * point_count, 44 + 4 * ring_count))

    xy = np.concatenate(points)
    vertices = pa.StructArray.from_arrays([xy[0::2], xy[1::2]], ["x", "y"])
    rings = pa.ListArray.from_arrays(
        np.concatenate(ring_sizes).cumsum(dtype=np.int32), vertices
    )
    is_null = pa.array([shape_type == _NULL_SHAPE_TYPE for shape_type in shape_types])
    ring_offsets = np.cumsum([0, *ring_counts], dtype=np.int32)
    return pa.ListArray.from_arrays(ring_offsets, rings, mask=is_null)


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for arrow_batch in batches:
        layers = arrow_batch.select(["layer_name", "crs", "cpg", "fields"])
        for row_index, batch in enumerate(arrow_batch.to_pylist()):
            shapes = list(read_ranges(batch["shapes"]))
            record_numbers = (
                np.arange(len(shapes), dtype=np.int32) + batch["first_record"]
            )
            yield (
                layers.take([row_index] * len(shapes))
                .append_column("record_no", pa.array(record_numbers))
                .append_column("attributes", pa.array(read_ranges(batch["attributes"])))
                .append_column("rings", _parse_rings(shapes))
            )
