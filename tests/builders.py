"""Builders for small synthetic test inputs: tables, GeoTIFF files and shapefiles."""

import struct
import zlib

import numpy as np
from pyspark.sql.types import StructType

from wellgrid.sources.tables import SCHEMAS, table_path

NAN, INF = float("nan"), float("inf")
NORTH_UP_AFFINE = (1.0, 0.0, -100.0, 0.0, -1.0, 40.0)
GEOGRAPHIC_PRJ = 'GEOGCS["GCS_North_American_1983",UNIT["Degree",0.0174532925199433]]'
ALBERS_PRJ = (
    f'PROJCS["Albers",{GEOGRAPHIC_PRJ},PROJECTION["Albers"],PARAMETER["False_Easting",0.0],'
    'PARAMETER["Central_Meridian",-96.0],PARAMETER["Standard_Parallel_1",29.5],'
    'PARAMETER["Standard_Parallel_2",45.5],PARAMETER["Latitude_Of_Origin",23.0],UNIT["Meter",1.0]]'
)


def table(spark, name, rows):
    """Create a DataFrame with the named table's schema. Omitted trailing columns are null."""
    return create_df(spark, SCHEMAS[name], rows)


def create_df(spark, ddl, rows):
    schema = StructType.fromDDL(ddl)
    padded_rows = [(*row, *[None] * (len(schema) - len(row))) for row in rows]
    return spark.createDataFrame(padded_rows, schema)


def write_tables(spark, folder, **tables):
    for name, rows in tables.items():
        table(spark, name, rows).coalesce(2).write.parquet(table_path(folder, name))
    return str(folder)


def ring(*coordinates):
    return [(float(x), float(y)) for x, y in zip(coordinates[0::2], coordinates[1::2])]


def box_ring(west, south, east, north):
    return ring(west, south, east, south, east, north, west, north, west, south)


def create_zones_df(spark, shapes, crs="EPSG:4326"):
    rows = [(geoid, None, rings, crs) for geoid, rings in shapes.items()]
    return table(spark, "counties", rows).drop("county_name")


def _lzw_encode(data):
    codes, dictionary, width, prefix = [(256, 9)], {}, 9, b""

    def lookup_code(sequence):
        return sequence[0] if len(sequence) == 1 else dictionary[sequence]

    for byte in data:
        candidate = prefix + bytes([byte])
        if len(candidate) == 1 or candidate in dictionary:
            prefix = candidate
            continue
        codes.append((lookup_code(prefix), width))
        dictionary[candidate] = 258 + len(dictionary)
        width = (258 + len(dictionary)).bit_length()
        if 258 + len(dictionary) == 4094:
            codes.append((256, width))
            dictionary, width = {}, 9
        prefix = bytes([byte])
    codes += [(lookup_code(prefix), width), (257, (259 + len(dictionary)).bit_length())]
    bits = "".join(format(code, f"0{size}b") for code, size in codes)
    bits += "0" * (-len(bits) % 8)
    return int(bits, 2).to_bytes(len(bits) // 8)


_COMPRESSORS = {1: bytes, 5: _lzw_encode, 7: bytes, 8: zlib.compress}


def build_geotiff(
    band,
    affine=NORTH_UP_AFFINE,
    epsg=4326,
    nodata=None,
    order="<",
    compression=1,
    tile=None,
    strip_rows=2,
    bands=1,
    planar=False,
    differenced=False,
    big=False,
    places_centres=False,
    extra_tags=None,
):
    """Build a GeoTIFF whose first band is ``band``, filling other bands and tile padding with 9."""
    height, width = band.shape
    block_height, block_width = tile or (strip_rows, width)
    image = np.dstack([band] + [np.full_like(band, 9)] * (bands - 1))
    blocks = []
    for plane in np.dsplit(image, bands) if planar else [image]:
        for top in range(0, height, block_height):
            for left in range(0, width, block_width):
                block = plane[top : top + block_height, left : left + block_width]
                if tile:
                    padding = [
                        (0, target - actual)
                        for target, actual in zip(tile, block.shape)
                    ]
                    block = np.pad(block, [*padding, (0, 0)], constant_values=9)
                if differenced:
                    block = np.diff(block, axis=1, prepend=block.dtype.type(0))
                raw_bytes = block.astype(band.dtype.newbyteorder(order)).tobytes()
                blocks.append(_COMPRESSORS[compression](raw_bytes))

    offset_fmt, word_size = ("Q", 8) if big else ("I", 4)
    byte_counts = [len(block) for block in blocks]
    offsets = (2 * word_size + np.cumsum([0, *byte_counts[:-1]])).tolist()
    geo_keys = [1025, 0, 1, 2 if places_centres else 1]
    if epsg:
        geo_keys += [2048 if epsg in (4326, 4269) else 3072, 0, 1, epsg]
    a, b, c, d, e, f = affine
    tags = {
        256: ("I", [width]),
        257: ("H", [height]),
        258: ("H", [8 * band.itemsize] * bands),
        259: ("H", [compression]),
        262: ("H", [1]),
        277: ("H", [bands]),
        284: ("H", [2 if planar else 1]),
        317: ("H", [2 if differenced else 1]),
        339: ("H", ["uif".index(band.dtype.kind) + 1] * bands),
        34735: ("H", [1, 1, 0, len(geo_keys) // 4, *geo_keys]),
    }
    if tile:
        tags |= {322: ("H", [block_width]), 323: ("H", [block_height])}
        tags |= {324: (offset_fmt, offsets), 325: (offset_fmt, byte_counts)}
    else:
        tags |= {
            273: (offset_fmt, offsets),
            278: ("H", [strip_rows]),
            279: (offset_fmt, byte_counts),
        }
    if b or d:
        tags[34264] = ("d", [a, b, 0, c, d, e, 0, f, 0, 0, 0, 0, 0, 0, 0, 1])
    else:
        tags |= {33550: ("d", [a, -e, 0]), 33922: ("d", [2, 1, 0, c + 2 * a, f + e, 0])}
    if nodata is not None:
        tags[42113] = ("c", [bytes([byte]) for byte in f"{nodata}\0".encode()])
    tags |= extra_tags or {}

    body, entries = b"".join(blocks), b""
    for tag, (fmt, values) in sorted(tags.items()):
        value = struct.pack(f"{order}{len(values)}{fmt}", *values)
        if len(value) > word_size:
            body, value = body + value, struct.pack(
                order + offset_fmt, 2 * word_size + len(body)
            )
        field_type = {"c": 2, "H": 3, "I": 4, "d": 12, "Q": 16}[fmt]
        entries += struct.pack(
            f"{order}HH{offset_fmt}{word_size}s", tag, field_type, len(values), value
        )
    version = (
        struct.pack(f"{order}HHH", 43, 8, 0) if big else struct.pack(f"{order}H", 42)
    )
    header = (b"II" if order == "<" else b"MM") + version
    ifd = (
        struct.pack(order + ("Q" if big else "H"), len(tags))
        + entries
        + bytes(word_size)
    )
    return (
        header + struct.pack(order + offset_fmt, 2 * word_size + len(body)) + body + ifd
    )


def build_shapefile_row(
    name, records, prj=GEOGRAPHIC_PRJ, encoding="UTF-8", deleted=()
):
    """Build a ``boundary_files`` row from (geoid, county name, rings) records."""
    fields = {"STATEFP": 2, "GEOID": 5, "NAME": 30}
    shp, shx = bytearray(100), bytearray(100)
    dbf = bytearray(
        struct.pack("<B3xIHH20x", 3, len(records), 33 + 32 * len(fields), 38)
    )
    for field, size in fields.items():
        dbf += struct.pack("11sc4xB15x", field.encode(), b"C", size)
    dbf += b"\r"
    for record_number, (geoid, county, rings) in enumerate(records, 1):
        shape = struct.pack("<i", 0)
        if rings is not None:
            points = np.array([point for part in rings for point in part], "<f8")
            part_offsets = np.cumsum([0, *map(len, rings[:-1])]).astype("<i4")
            shape = struct.pack("<i32xii", 5, len(rings), len(points))
            shape += part_offsets.tobytes() + points.tobytes()
        shx += struct.pack(">ii", len(shp) // 2, len(shape) // 2)
        shp += struct.pack(">ii", record_number, len(shape) // 2) + shape
        dbf += b"*" if geoid in deleted else b" "
        for text, size in zip((geoid[:2], geoid, county), fields.values()):
            dbf += text.encode(encoding).ljust(size)
    return name, bytes(shp), bytes(shx), bytes(dbf), prj, encoding


def write_shapefile(folder, layer):
    folder.mkdir(exist_ok=True)
    name, *parts = layer
    for suffix, content in zip(("shp", "shx", "dbf", "prj", "cpg"), parts):
        content = content.encode() if isinstance(content, str) else content
        (folder / f"{name}.{suffix}").write_bytes(content)
    return str(folder)


def write_files(folder, files):
    folder.mkdir(exist_ok=True)
    for name, content in files.items():
        (folder / name).write_bytes(content)
    return str(folder)
