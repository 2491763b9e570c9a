"""Read the first band of GeoTIFF files as rows of pixels.

The first stage reads each file's tags and groups its compressed strips or tiles into batches. The
batches are shuffled so that a large raster is decoded in parallel. Decoded pixel runs are
materialized once, then exploded into rows.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator, Mapping
from operator import index

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wellgrid import storage
from wellgrid.functions.classes import is_valid_pixel
from wellgrid.functions.names import first_matching_label
from wellgrid.operators.cells import locate_cells
from wellgrid.operators.lookup import LookupTable
from wellgrid.operators.reproject import is_supported_crs
from wellgrid.runtime import repartition_for_fanout
from wellgrid.sources import binary_files, tables
from wellgrid.sources.binary_files import BYTE_RANGES_TYPE, ByteReader, read_ranges
from wellgrid.sources.tiff_blocks import DECOMPRESSORS, decode_block, read_tags

# Default mapping from raster file name pattern to well type.
WELL_TYPE_PATTERNS = {"*_dom.*": "domestic", "*_pub.*": "public"}

# TIFF and GeoTIFF tags.
_WIDTH = 256
_HEIGHT = 257
_BITS = 258
_COMPRESSION = 259
_STRIP_STARTS = 273
_BANDS = 277
_STRIP_HEIGHT = 278
_STRIP_LENGTHS = 279
_PLANAR, _PREDICTOR = 284, 317
_TILE_WIDTH = 322
_TILE_HEIGHT = 323
_TILE_STARTS = 324
_TILE_LENGTHS = 325
_SAMPLE_FORMAT = 339
_SCALE, _TIE_POINT, _MATRIX = 33550, 33922, 34264
_GEO_KEYS = 34735
_GEO_NUMBERS = 34736
_NODATA = 42113
# GeoTIFF keys.
_RASTER_TYPE = 1025
_GEOGRAPHIC_CODE = 2048
_PROJECTED_CODE = 3072
_METHOD = 3075
_ALBERS = 11
_LINEAR_UNIT = 3076
_METRE = 9001
# Some writers store EPSG:5070 as explicit parameters rather than a code: the standard parallels,
# the origin's longitude and latitude, and the false easting and northing.
_EQUAL_AREA_GEOKEYS = {
    3078: 29.5,
    3079: 45.5,
    3080: -96.0,
    3081: 23.0,
    3082: 0.0,
    3083: 0.0,
}

_PIXELS_PER_BATCH = 2**20
_MAX_BUFFERED_BATCHES = 64
_PIXELS_PER_RUN = 1024
_UNSUPPORTED_FORMAT_MESSAGE = (
    "the compression, predictor or sample size is not supported"
)
# Class values compress to 1-2 bits each, so a default-sized input split would have too many pixels.
_RUNS_PER_FILE = 8192
_HEADER_SCHEMA = (
    "file_id bigint, file_name string, well_type string, width int, height int, band_count int, "
    f"crs string, declared_nodata double, nodata double, affine {tables.AFFINE_TYPE}"
)
_BATCH_SCHEMA = (
    f"{_HEADER_SCHEMA}, problem string, first_block int, ranges {BYTE_RANGES_TYPE}, layout struct<dtype: string, "
    "compression: int, differenced: boolean, interleaved: int, block_width: int, block_height: int>"
)
_RUN_SCHEMA = f"{_HEADER_SCHEMA}, problem string, top int, left int, span int, start bigint, run array<double>"


def read_raster_files(
    spark: SparkSession, path: str, well_types: Mapping[str, str] = WELL_TYPE_PATTERNS
) -> DataFrame:
    """Read raster files from a ``.parquet`` table of uploads or a folder of ``.tif`` files.

    A table already includes each file's well type. For a folder, it comes from the first pattern in
    ``well_types`` that matches the file name, or is null if none does. Patterns may be exact names.
    """
    if tables.is_parquet(path):
        return tables.read_parquet(spark, path, "raster_files")
    storage.require(spark, rasters=path)
    return binary_files.read_binary_files(spark, path, "*.{tif,tiff,TIF,TIFF}").select(
        F.xxhash64("uri").alias("file_id"),
        "file_name",
        first_matching_label("file_name", well_types).alias("well_type"),
        "modified_at",
        F.col("content").alias("tiff"),
    )


def find_files_without_well_type(files: DataFrame) -> DataFrame:
    return files.where("well_type IS NULL").select("file_id", "file_name")


class GeoTiffScan:
    """Decode files with ``file_id``, ``file_name``, ``well_type`` and ``tiff`` once for reuse.

    A file with any corruption yields no pixels and does not fail the scan.
    """

    def __init__(self, files: DataFrame, pixels_per_batch: int = _PIXELS_PER_BATCH):
        batch_schema, run_schema = map(
            to_arrow_schema, map(StructType.fromDDL, (_BATCH_SCHEMA, _RUN_SCHEMA))
        )
        batches = files.select("file_id", "file_name", "well_type", "tiff").mapInArrow(
            lambda arrow_batches: _split_files(
                arrow_batches, batch_schema, pixels_per_batch
            ),
            _BATCH_SCHEMA,
        )
        runs = repartition_for_fanout(batches, "file_id", "first_block").mapInArrow(
            lambda arrow_batches: _decode_batches(arrow_batches, run_schema),
            _RUN_SCHEMA,
        )
        runs = storage.materialize(runs, "pixel-runs", maxRecordsPerFile=_RUNS_PER_FILE)
        failures = runs.where("problem IS NOT NULL").groupBy("file_id", "file_name")
        self._damaged = LookupTable(failures.agg(F.expr("min(problem) AS reason")))
        self._sound_runs = self._damaged.join(runs, ["file_id"], "left_anti")

    def files(self) -> DataFrame:
        """Return one row per file with its ``status``, rejection ``reason`` and header fields.

        ``status`` is ``ok``, ``unknown_crs``, ``damaged``, or ``unsupported`` for an encoding this
        reader cannot decode.
        """
        has_supported_crs = is_supported_crs()
        readable = self._sound_runs.where("top = 0 AND left = 0 AND start = 0").select(
            "file_id",
            "file_name",
            F.when(has_supported_crs, "ok").otherwise("unknown_crs").alias("status"),
            F.when(
                ~has_supported_crs, F.expr("'unknown coordinate system ' || crs")
            ).alias("reason"),
            "width",
            "height",
            "band_count",
            "crs",
            F.col("declared_nodata").alias("nodata"),
            "affine.*",
        )
        status = F.when(
            F.col("reason") == _UNSUPPORTED_FORMAT_MESSAGE, "unsupported"
        ).otherwise("damaged")
        damaged = self._damaged.rows.withColumn("status", status)
        return readable.unionByName(damaged, allowMissingColumns=True)

    def rejected(self) -> DataFrame:
        """Return the rejected files, which yield no cells, with their status and reason."""
        rejected = self.files().where("status != 'ok'")
        return rejected.select("file_id", "file_name", "status", "reason")

    def inventory(self) -> DataFrame:
        """Return :meth:`files` with a valid pixel count for each readable file."""
        valid_count = F.count_if(is_valid_pixel()).alias("valid_pixels")
        return self.files().join(
            self.pixels().groupBy("file_id").agg(valid_count), "file_id", "left"
        )

    def pixels(self) -> DataFrame:
        """Return all pixels of readable files, including NoData, with their georeferencing."""
        values = self._sound_runs.selectExpr(
            "*", "posexplode(run) AS (step, pixel_value)"
        )
        return values.selectExpr(
            "file_id",
            "int(top + (start + step) DIV span) AS pixel_row",
            "int(left + (start + step) % span) AS pixel_col",
            "pixel_value",
            "well_type",
            "affine",
            "crs",
            "nodata",
        )

    def cells(self) -> DataFrame:
        """Return a georeferenced cell for each valid pixel, with its file, row and column."""
        return locate_cells(self.pixels(), "file_id", "pixel_row", "pixel_col")


def _parse_georeference(tags: dict) -> dict:
    directory = tags.get(_GEO_KEYS, ())
    geokeys = dict(zip(directory[4::4], directory[7::4]))
    if _MATRIX in tags:
        a, b, _, c, d, e, _, f = tags[_MATRIX][:8]
    elif _SCALE in tags:
        col, row, _, x, y, _ = tags[_TIE_POINT][:6]
        a = tags[_SCALE][0]
        b = 0.0
        d = 0.0
        e = -tags[_SCALE][1]
        c, f = x - a * col, y - e * row
    else:
        raise ValueError("the file does not say where it lies")
    if geokeys.get(_RASTER_TYPE) == 2:
        # PixelIsPoint rasters reference pixel centres, so shift the origin to the corner.
        c, f = c - (a + b) / 2, f - (d + e) / 2
    epsg_code = geokeys.get(_PROJECTED_CODE, geokeys.get(_GEOGRAPHIC_CODE))
    if geokeys.get(_METHOD) == _ALBERS and geokeys.get(_LINEAR_UNIT) == _METRE:
        params = {
            k: tags[_GEO_NUMBERS][i]
            for k, i in geokeys.items()
            if k in _EQUAL_AREA_GEOKEYS
        }
        if params == _EQUAL_AREA_GEOKEYS and geokeys.get(_GEOGRAPHIC_CODE) in (
            4269,
            4326,
        ):
            epsg_code = 5070
    affine = tuple(map(float, (a, b, c, d, e, f)))
    return {"affine": affine, "crs": None if epsg_code is None else f"EPSG:{epsg_code}"}


def _parse_header(reader: ByteReader) -> tuple[dict, list[int], list[int]]:
    """Return a file's header and the byte offsets and lengths of its first band's blocks."""
    byte_order, tags = read_tags(reader)

    def get_tag(tag: int, default: int = 1) -> int:
        return index(tags.get(tag, (default,))[0])

    width = get_tag(_WIDTH, 0)
    height = get_tag(_HEIGHT, 0)
    bands = get_tag(_BANDS)
    block_width = get_tag(_TILE_WIDTH, width)
    block_height = get_tag(_TILE_HEIGHT, min(get_tag(_STRIP_HEIGHT, height), height))
    sizes = (width, height, bands, block_width, block_height)
    if not all(0 < size < 2**31 for size in sizes):
        raise ValueError("the image has an impossible size")
    dtype_kind = {1: "u", 2: "i", 3: "f"}[get_tag(_SAMPLE_FORMAT)]
    differenced = get_tag(_PREDICTOR) == 2 and dtype_kind != "f"
    predictor_supported = differenced or get_tag(_PREDICTOR) == 1
    if (
        not predictor_supported
        or get_tag(_COMPRESSION) not in DECOMPRESSORS
        or get_tag(_BITS) % 8
    ):
        raise ValueError(_UNSUPPORTED_FORMAT_MESSAGE)
    dtype = np.dtype(f"{byte_order}{dtype_kind}{get_tag(_BITS) // 8}")

    block_count = -(-width // block_width) * -(-height // block_height)
    offsets = list(map(index, tags.get(_TILE_STARTS) or tags[_STRIP_STARTS]))
    lengths = list(map(index, tags.get(_TILE_LENGTHS) or tags[_STRIP_LENGTHS]))
    if min(len(offsets), len(lengths)) < block_count:
        raise ValueError("blocks of pixels are missing")
    for offset, length in zip(offsets, lengths):
        reader.check(offset, length)

    declared_nodata = nodata = (
        float(tags[_NODATA][0].rstrip(b"\0")) if _NODATA in tags else None
    )
    if dtype_kind == "f" and nodata is not None and abs(nodata) <= 2**31:
        # Round NoData to the pixel dtype's precision so it matches the stored values.
        nodata = float(dtype.type(nodata))
    header = {
        "width": width,
        "height": height,
        "band_count": bands,
        "declared_nodata": declared_nodata,
        "nodata": nodata,
        "layout": {
            "dtype": dtype.str,
            "compression": get_tag(_COMPRESSION),
            "differenced": differenced,
            "interleaved": bands if get_tag(_PLANAR) == 1 else 1,
            "block_width": block_width,
            "block_height": block_height,
        },
    }
    return (
        header | _parse_georeference(tags),
        offsets[:block_count],
        lengths[:block_count],
    )


def _split_file(reader: ByteReader, pixels_per_batch: int) -> Iterator[dict]:
    try:
        header, offsets, lengths = _parse_header(reader)
    except ValueError as error:
        yield {"problem": str(error)}
    except (LookupError, TypeError, AttributeError, struct.error):
        yield {"problem": "a required tag is missing or malformed"}
    else:
        layout = header["layout"]
        batch_size = max(
            1, pixels_per_batch // (layout["block_width"] * layout["block_height"])
        )
        for batch_slice in (
            slice(start, start + batch_size)
            for start in range(0, len(offsets), batch_size)
        ):
            yield header | {
                "first_block": batch_slice.start,
                "ranges": reader.ranges(offsets[batch_slice], lengths[batch_slice]),
            }


def _split_files(
    files: Iterator[pa.RecordBatch], schema: pa.Schema, pixels_per_batch: int
) -> Iterator[pa.RecordBatch]:
    for arrow_batch in files:
        batches = []
        for row, tiff in zip(
            arrow_batch.drop_columns("tiff").to_pylist(), arrow_batch["tiff"]
        ):
            for batch in _split_file(ByteReader(tiff.as_buffer()), pixels_per_batch):
                batches.append(row | batch)
                if len(batches) == _MAX_BUFFERED_BATCHES:
                    yield pa.RecordBatch.from_pylist(batches, schema)
                    batches = []
        yield pa.RecordBatch.from_pylist(batches, schema)


def _decode_batch(batch: dict) -> list[dict]:
    """Decode a batch into pixel runs, each at offset ``start`` in a window ``span`` pixels wide."""
    if batch["problem"]:
        return [{"problem": batch["problem"]}]
    layout = batch["layout"]
    blocks_per_row = -(-batch["width"] // layout["block_width"])
    # Merge vertically adjacent blocks, such as strips, into a single window.
    windows: dict[int, tuple[int, list[np.ndarray]]] = {}
    for block_no, data in enumerate(read_ranges(batch["ranges"]), batch["first_block"]):
        block_row, block_col = divmod(block_no, blocks_per_row)
        top = block_row * layout["block_height"]
        left = block_col * layout["block_width"]
        try:
            block = decode_block(
                data, layout, min(layout["block_height"], batch["height"] - top)
            )
        except ValueError as error:
            return [{"problem": str(error)}]
        windows.setdefault(left, (top, []))[1].append(block[:, : batch["width"] - left])

    runs = []
    for left, (top, blocks) in windows.items():
        values = np.concatenate(blocks, dtype=np.float64).ravel()
        window = {"top": top, "left": left, "span": blocks[0].shape[1]}
        for start in range(0, len(values), _PIXELS_PER_RUN):
            runs.append(
                window
                | {"start": start, "run": values[start : start + _PIXELS_PER_RUN]}
            )
    return runs


def _decode_batches(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    header_field_count = schema.get_field_index("problem")
    run_schema = pa.schema(list(schema)[header_field_count:])
    for arrow_batch in batches:
        headers = arrow_batch.select(range(header_field_count))
        decode_inputs = arrow_batch.select(
            ["width", "height", "problem", "first_block", "ranges", "layout"]
        )
        runs, row_indices = [], []
        for row_index, batch in enumerate(decode_inputs.to_pylist()):
            runs += _decode_batch(batch)
            row_indices += [row_index] * (len(runs) - len(row_indices))
            if (
                len(runs) * _PIXELS_PER_RUN >= _PIXELS_PER_BATCH
                or row_index == arrow_batch.num_rows - 1
            ):
                decoded = pa.RecordBatch.from_pylist(runs, run_schema)
                yield pa.record_batch(
                    headers.take(row_indices).columns + decoded.columns, schema.names
                )
                runs, row_indices = [], []
