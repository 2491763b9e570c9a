"""End-to-end tests for the batch jobs on a synthetic four-county dataset."""

import csv
import os
import subprocess
import sys
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.builders import (
    NAN,
    NORTH_UP_AFFINE,
    box_ring,
    build_geotiff,
    build_shapefile_row,
    table,
    write_files,
    write_shapefile,
)
from tests.compare import assert_same_rows, get_physical_plan, to_tuples
from tests.conftest import LARGE_INPUT_CONF, configured
from wellgrid import cli
from wellgrid.jobs import county_profile, ingest, study
from wellgrid.jobs.staged_build import StagedProfileBuild
from wellgrid.operators import profile
from wellgrid.plans import assignment
from wellgrid.sources.catalog import Catalog
from wellgrid.sources.exports import ASSIGNED_FILE, CELLS_FILE, PROFILE_FILE
from wellgrid.sources.geotiff import GeoTiffScan
from wellgrid.sources.outputs import OutputFolder

BAND = np.array([[1, 2, 4, 3, 1], [1, 255, 4, 3, 1]], np.uint8)
COUNTIES = [
    ("01001", 'St. "Old", Doña', [box_ring(-100, 38, -99, 40)]),
    ("01003", "Beta", [box_ring(-99, 38, -98, 40)]),
    ("02001", "Beta", [box_ring(-98, 38, -97, 40)]),
    ("02003", "", [box_ring(-97, 38, -96, 40)]),
]
PROFILES = [
    (1001.0, 'St. "Old", Doña', 3, 1),
    (1003.0, "Beta", 2, 2),
    (2001.0, "Beta", 3, 4),
]
SUMMARY_COLUMNS = [
    "county_code",
    "county_name",
    "total_grid_cells",
    "dominant_category",
]
DEATHS_HEADER = b"Notes\tCounty Code\tPopulation\tCrude Rate\n"


@pytest.fixture
def inputs(tmp_path):
    raster_files = {
        "a_dom.tif": build_geotiff(BAND, nodata=255),
        "a_pub.tif": build_geotiff(BAND[:1]),
        "b_pub.tif": b"?",
    }
    export_files = {
        "Deaths-AD.xls": DEATHS_HEADER
        + b"\t01001\t100\t40\n\t1001\t50.5\t 44 \n\t1003\t300\t35\n\t2001\t200\t31\n"
        + b"\t2001\t10\tUnreliable\n\t2001\t0\t9\n\t9999\t5\t9\nTotal\t\t9\t9\n",
        "Deaths-non AD.xls": DEATHS_HEADER + b"\t1001\t1\t2\ttoo\tmany\n",
        "Deaths_Parkinsons.xls": DEATHS_HEADER + b"\t1001\t100\t5\n\t2001\t7\t8\n",
    }
    return SimpleNamespace(
        rasters=write_files(tmp_path / "sheets", raster_files),
        boundaries=write_shapefile(
            tmp_path / "borders", build_shapefile_row("counties", COUNTIES)
        ),
        exports=write_files(tmp_path / "exports", export_files),
    )


def read_csv_output(output, name):
    """Read the records of a CSV output in part-file order."""
    records = []
    for part_file in sorted(Path(output.path_of(name)).glob("part-*")):
        with part_file.open(encoding="utf-8", newline="") as f:
            records += csv.DictReader(f)
    return records


def test_each_stage_reads_upstream_csv_output(output, inputs):
    county_profile.extract_cells(output, inputs.rasters)
    coords = [
        (float(c["latitude"]), float(c["longitude"]))
        for c in read_csv_output(output, CELLS_FILE)
    ]
    assert len(coords) == 14 and coords == sorted(coords)

    county_profile.assign_cells(output, output.path_of(CELLS_FILE), inputs.boundaries)
    assigned_counties = {
        (c["county_code"], c["county_name"])
        for c in read_csv_output(output, ASSIGNED_FILE)
    }
    assert assigned_counties == {(code, name) for code, name, _ in COUNTIES} | {
        ("", "")
    }

    profile_df = county_profile.aggregate_profile(output, output.path_of(ASSIGNED_FILE))
    assert_same_rows(profile_df.select(*SUMMARY_COLUMNS), PROFILES)
    written_rows = read_csv_output(output, PROFILE_FILE)
    assert [county["county_code"] for county in written_rows] == [
        "1001.0",
        "1003.0",
        "2001.0",
    ]
    assert list(written_rows[0]) == profile_df.columns

    reports = {
        name: to_tuples(output.read_report(name)) for name in output.report_names()
    }
    assert reports["rejected_files"][0][1:] == (
        "b_pub.tif",
        "damaged",
        "the file is not a TIFF",
    )
    assert sorted(reports["cells_per_well_type"]) == [("domestic", 9), ("public", 5)]
    assert sorted(reports["cells_per_class"]) == [(1, 6), (2, 2), (3, 3), (4, 3)]
    assert reports["match_rate"] == [(14, 11, 3, 78.6, 21.4)]
    assert reports["commonest_names"][0] == (1, "Beta", 5)
    assert reports["rows_kept"] == [(14, 3, 0, 3, 8)]
    assert reports["profile_totals"] == [(3, 8, 8 / 3)]
    assert [row[1] for row in reports["largest_counties"]] == [1001.0, 2001.0, 1003.0]
    assert reports["broken_rules"] == []


def test_csv_columns_are_resolved_by_name(output, tmp_path):
    header = b"lithium_category,county_name,source,county_code,well_type,latitude,longitude\n"
    files = {
        "a.csv": header + b"3,Beta,x,1003.0,public,1.5,\n",
        "b.csv": b"county_code\n1\n",
    }
    input_dir = write_files(tmp_path / "in", files)
    profile_df = county_profile.aggregate_profile(output, f"{input_dir}/a.csv")
    assert_same_rows(profile_df.select(*SUMMARY_COLUMNS), [(1003.0, "Beta", 1, 3)])
    with pytest.raises(ValueError, match="has no column longitude"):
        county_profile.aggregate_profile(output, f"{input_dir}/b.csv")


def test_single_pass_profile_matches_staged_profile(output, inputs):
    profile_df = county_profile.profile_rasters(
        output, inputs.rasters, inputs.boundaries
    )
    assert_same_rows(profile_df.select(*SUMMARY_COLUMNS), PROFILES)
    assert to_tuples(output.read_report("cells_extracted")) == [(14,)]


def test_run_study_is_idempotent(output, inputs):
    fit = brute_force.fit_weighted_least_squares(
        [(1, 40, 100), (1, 44, 50.5), (2, 35, 300), (4, 31, 200)]
    )
    for _ in range(2):
        result_df = study.run_study(output, **vars(inputs), database="small_study")
        assert_same_rows(
            result_df.select("outcome", "n", "intercept", "slope", "r_squared"),
            [
                ("ad", 4, *fit.estimates, 1 - fit.ssr / fit.total),
                ("non_ad", 0, None, None, None),
                ("parkinsons", 2, 4.0, 1.0, None),
            ],
        )
        row_counts = [
            len(read_csv_output(output, name))
            for name in (CELLS_FILE, ASSIGNED_FILE, PROFILE_FILE)
        ]
        assert row_counts == [14, 14, 3]


def test_jobs_do_not_recompute_cell_extraction_or_assignment(
    spark, output, inputs, monkeypatch
):
    def attach_row_counter(target, name):
        """Patch a transform to count its output rows in an accumulator, including recomputation."""
        transform = getattr(target, name)
        row_count = spark.sparkContext.accumulator(0)
        count_udf = F.udf(
            lambda: row_count.add(1) is None, "boolean"
        ).asNondeterministic()
        monkeypatch.setattr(
            target, name, lambda *args: transform(*args).filter(count_udf())
        )
        return row_count

    extracted_count = attach_row_counter(GeoTiffScan, "cells")
    assigned_count = attach_row_counter(county_profile, "assign_counties")
    cells_df = county_profile.extract_cells(output, inputs.rasters)
    county_profile.assign_cells(output, cells_df, inputs.boundaries).collect()
    assert (extracted_count.value, assigned_count.value) == (14, 14)
    county_profile.profile_rasters(
        output, inputs.rasters, inputs.boundaries, keep_cells=True
    )
    assert (extracted_count.value, assigned_count.value) == (28, 28)


def test_area_weighting_skips_repartition_for_input_with_many_splits(spark, data_dir):
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        plan = get_physical_plan(
            assignment.area_weighted_class_profile(spark, data_dir)
        )
    assert "pixel_value" in plan and "REPARTITION" not in plan


def test_reports_unmapped_well_types_and_invalid_county_geometries(
    output, inputs, tmp_path
):
    invalid_counties = [
        ("09001", "Null", None),
        ("09003", "NaN", [box_ring(0, 0, NAN, 1)]),
    ]
    write_shapefile(tmp_path / "borders", build_shapefile_row("more", invalid_counties))
    profile_df = county_profile.profile_rasters(
        output, inputs.rasters, inputs.boundaries, well_types={"a_dom.tif": "public"}
    )
    assert to_tuples(
        profile_df.selectExpr("sum(domestic_cells)", "sum(public_cells)")
    ) == [(0, 5)]
    assert_same_rows(
        output.read_report("files_without_well_type").select("file_name"),
        [("a_pub.tif",), ("b_pub.tif",)],
    )
    assert_same_rows(
        output.read_report("counties_without_shape").select(
            "layer_name", "geoid", "reason"
        ),
        [
            ("more", 9001, "it has no vertices"),
            ("more", 9003, "a vertex is not finite"),
        ],
    )


def test_stored_catalog_can_be_analysed_in_separate_process(
    spark, output, inputs, tmp_path, capsys
):
    cells = [
        (0.0, 0.0, "public", str(code), name, category)
        for code, name, _, category in PROFILES
    ]
    ingest.rebuild_with_profile(
        output, inputs.exports, table(spark, "county_cells", cells), "stored"
    )
    Catalog(output, "stored").drop("deaths_parkinsons")
    cli_args = [
        "analyse",
        f"--catalog={output.path}",
        f"--output={tmp_path / 'analysis'}",
    ]
    env = os.environ | {"PYTHONPATH": str(Path(cli.__file__).parents[1])}
    subprocess.run(
        [sys.executable, "-m", "wellgrid", *cli_args],
        cwd=tmp_path,
        env=env,
        check=True,
        timeout=600,
    )

    fit = brute_force.fit_weighted_least_squares(
        [(1, 40, 100), (1, 44, 50.5), (2, 35, 300), (4, 31, 200)]
    )
    analysis_output = OutputFolder(spark, str(tmp_path / "analysis"))
    assert_same_rows(
        analysis_output.read_parquet("analysed_tables").select(
            "table_name", "row_count", "column_count", "n", "slope"
        ),
        [
            ("deaths_ad", 7, 3, 4, fit.estimates[1]),
            (study.PROFILE_TABLE, 3, 35, None, None),
        ],
    )
    assert analysis_output.read_report("trend_lines").count() == 100

    page_df = Catalog.open(spark, output.path).page(
        study.PROFILE_TABLE,
        contains={"county_name": "BET", "pub_dominant_category": "4"},
    )
    assert len(page_df.columns) == 36 and to_tuples(
        page_df.select("row_no", "county_code")
    ) == [(1, 2001.0)]
    cli.main(
        [
            "browse",
            "deaths_ad",
            f"--catalog={output.path}",
            "--contains=Crude_Rate=unrel",
        ]
    )
    assert "Unreliable" in capsys.readouterr().out


def test_analysis_requires_catalog_with_profile_table(output, inputs):
    with pytest.raises(FileNotFoundError, match="Input not found: catalog"):
        study.analyse_catalog(output, inputs.exports)
    ingest.ingest_folder(output, inputs.exports, "without_profile")
    with pytest.raises(FileNotFoundError, match=f"has no table {study.PROFILE_TABLE}"):
        study.analyse_catalog(output, output.path)


def test_jobs_fail_fast_on_missing_inputs(output, inputs):
    with pytest.raises(FileNotFoundError, match="boundaries .*exports "):
        study.run_study(
            output, inputs.rasters, inputs.boundaries + "x", inputs.exports + "x"
        )
    with pytest.raises(FileNotFoundError, match="absent.csv"):
        county_profile.aggregate_profile(output, output.path_of("absent.csv"))
    assert not Path(output.path_of(CELLS_FILE)).exists()


def test_cli_runs_jobs_and_queries(spark, inputs, data_dir, tmp_path, capsys):
    output_arg = f"--output={tmp_path / 'results'}"
    cli.main(
        [
            "study",
            *(f"--{k}={v}" for k, v in vars(inputs).items()),
            "--database=cli",
            output_arg,
        ]
    )
    cli.main(["query", "class_frequency", f"--data={data_dir}", output_arg])
    cli.main(["list"])
    stdout = capsys.readouterr().out
    for expected_text in (
        "rejected_files",
        "coefficients",
        "slope_p_value",
        "class_frequency: Count",
    ):
        assert expected_text in stdout
    assert (
        spark.read.parquet(str(tmp_path / "results" / "class_frequency")).count() >= 4
    )
    with pytest.raises(SystemExit, match="Input not found: rasters"):
        cli.main(["extract", f"--rasters={tmp_path / 'absent'}", output_arg])


def test_output_folder_rejects_directory_with_unrelated_files(spark, inputs):
    with pytest.raises(FileExistsError):
        OutputFolder(spark, inputs.exports)


def test_analysis_writes_all_reports(spark, output):
    cells = [(0.0, 0.0, "public", str(code), "A", code) for code in (1, 2, 3)]
    deaths = [
        ("ad", "A", float(code), 1, 10, rate) for code, rate in enumerate("0539", 0)
    ]
    catalog = Catalog(output, "small_analysis")
    catalog.replace(
        "counties", profile.county_profile(table(spark, "county_cells", cells))
    )
    catalog.replace("deaths", table(spark, "mortality", [*deaths, ("rare",)]))
    regression_df = study.analyse(catalog, "counties", "deaths")
    assert_same_rows(
        regression_df,
        [("ad", 3, 5 / 3, 2.0, "slope: 2.00 ↑"), ("rare", 0, None, None, None)],
    )
    assert {
        name: output.read_report(name).count() for name in output.report_names()
    } == {
        "table_sizes": 2,
        "measure_correlations": 36,
        "dominant_classes": 3,
        "rate_histograms": 3,
        "rate_densities": 200,
        "trend_lines": 100,
        "coefficients": 2,
        "fit_quality": 1,
        "residual_diagnostics": 1,
    }


def test_exported_cells_round_trip_in_sorted_order(spark, output):
    well_types = [
        "",
        " padded ",
        'a "quoted", name',
        "two\nlines",
        "#",
        "NA",
        "back\\slash",
    ]
    cells = [(0.1 + 0.2, 5e-324, well_type, 1) for well_type in well_types]
    cells += [(-1e300, -1 / 3, "public", -5)] * 40 + [(NAN, NAN, None, None)] * 2
    expected = (
        cells[7:47]
        + sorted(cells[1:7])
        + [(0.1 + 0.2, 5e-324, None, 1)]
        + [(None,) * 4] * 2
    )
    with configured(spark, LARGE_INPUT_CONF):
        exported_df = county_profile.export_cells(
            output, table(spark, "grid_cells", cells)
        )
        assert sorted(to_tuples(exported_df)) == [
            (i, *cell) for i, cell in enumerate(expected, 1)
        ]
    assert len(list(Path(output.path_of(CELLS_FILE)).glob("part-*"))) > 2


def test_staged_build_resumes_from_last_completed_stage(spark, output):
    rasters_df = table(
        spark, "rasters", [(1, "public", 5, 2, NORTH_UP_AFFINE, None, 255.0)]
    )
    pixels_df = table(
        spark,
        "pixels",
        [(1, *index, float(value)) for index, value in np.ndenumerate(BAND)],
    )
    counties_df = table(
        spark, "counties", [(*county, "EPSG:4269") for county in COUNTIES]
    )
    build = StagedProfileBuild(output, rasters_df, pixels_df, counties_df)
    with pytest.raises(FileNotFoundError, match="cells has not finished"):
        build.run_stage("assigned")

    build.run_stage("cells")
    output.write_parquet(
        "assigned", table(spark, "county_cells", [(0.0, 0.0, None, "9", "Half")])
    )
    with pytest.raises(FileNotFoundError, match="assigned has not finished"):
        build.run_stage("profile")

    # With an empty pixel table, the rerun only succeeds if it reuses the completed cells stage.
    resumed_df = StagedProfileBuild(
        output, rasters_df, pixels_df.limit(0), counties_df
    ).run()
    expected = [(1001.0, 2), (1003.0, 1), (2001.0, 2)]
    assert_same_rows(resumed_df.select("county_code", "public_cells"), expected)
