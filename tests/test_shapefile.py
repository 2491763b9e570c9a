import pytest
from pyspark.errors import PythonException

from tests.builders import (
    ALBERS_PRJ,
    box_ring,
    build_shapefile_row,
    table,
    write_shapefile,
)
from tests.compare import assert_same_rows, to_tuples
from wellgrid.sources.shapefile import read_boundary_files, scan_shapefiles

RECORDS = [
    ("01001", " Doña Ana", [box_ring(0, 0, 4.000001, 4), box_ring(1, 1, 2, 2)]),
    ("01003", "", [box_ring(4, 0, 5, 1)]),
    ("01005", "Nowhere", None),
]


def collect_records(records_df):
    rows = records_df.orderBy("record_no").collect()
    return [(row.geoid, row.county_name or "", row.rings) for row in rows]


@pytest.mark.parametrize("encoding", ["UTF-8", "ISO-8859-1"])
def test_records_round_trip(spark, encoding):
    records = RECORDS + [
        (f"02{n:03}", f"Plot {n}", [box_ring(n, 0, n + 1, 1)]) for n in range(300)
    ]
    layers_df = table(
        spark,
        "boundary_files",
        [build_shapefile_row("west", records, encoding=encoding)],
    )
    records_df = scan_shapefiles(layers_df)
    assert collect_records(records_df) == records
    assert to_tuples(records_df.filter("county_name IS NULL").select("record_no")) == [
        (2,)
    ]


@pytest.mark.parametrize("padding", [0, 17 * 2**20])
def test_reads_small_and_large_layers_via_hadoop(spark, tmp_path, mounted, padding):
    name, shp, *sidecars = build_shapefile_row("a b", RECORDS, deleted=["01003"])
    write_shapefile(tmp_path / "borders", (name, shp + bytes(padding), *sidecars))
    records_df = scan_shapefiles(read_boundary_files(spark, f"{mounted}/borders"))
    assert collect_records(records_df) == [RECORDS[0], RECORDS[2]]
    assert to_tuples(records_df.select("layer_name", "crs").distinct()) == [
        ("a b", "EPSG:4269")
    ]


def test_identifies_crs_from_prj(spark):
    expected = {
        ALBERS_PRJ: "EPSG:5070",
        'GEOGCS["GCS_WGS_1984"]': "EPSG:4269",
        'GEOGCS["NAD83",DATUM["D",TOWGS84[0,0,0]],AUTHORITY["EPSG","4269"]]': "EPSG:4269",
        'PROJCS["WGS_1984_Web_Mercator_Auxiliary_Sphere"]': "EPSG:3857",
        "": None,
    }
    layers_df = table(
        spark,
        "boundary_files",
        [build_shapefile_row(prj, RECORDS[:1], prj) for prj in expected],
    )
    assert_same_rows(
        scan_shapefiles(layers_df).select("layer_name", "crs"), expected.items()
    )


@pytest.mark.parametrize(
    "change",
    [("-96.0", "-120.0"), ('Easting",0.0', 'Easting",500.0'), ("Albers", "UTM")],
)
def test_unknown_crs_raises_error_with_layer_name(spark, change):
    layers = [
        build_shapefile_row("west", RECORDS),
        build_shapefile_row("east", RECORDS, ALBERS_PRJ.replace(*change)),
    ]
    with pytest.raises(
        PythonException, match="layer east: its coordinate system is none of"
    ):
        scan_shapefiles(table(spark, "boundary_files", layers)).collect()


def test_truncated_shapefile_raises_error_with_layer_name(spark):
    name, shp, *sidecars = build_shapefile_row("east", RECORDS)
    # The .shp file is intentionally truncated for this test.
    layers_df = table(spark, "boundary_files", [(name, shp[:150], *sidecars)])
    with pytest.raises(PythonException, match="layer east: the file is cut short"):
        scan_shapefiles(layers_df).collect()
