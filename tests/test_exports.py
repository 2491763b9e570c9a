import csv
import random
import re
from itertools import pairwise

import pytest

from tests import brute_force
from tests.builders import write_files
from tests.compare import (
    assert_same_rows,
    to_tuples,
    run_sql,
    stages_run,
    read_table_rows,
)
from tests.conftest import configured
from wellgrid.jobs.ingest import STATUS_COLUMNS, ingest_exports, rebuild_catalog
from wellgrid.jobs.study import DISEASE_FILES
from wellgrid.plans import exports as queries
from wellgrid.plans.profiles_sql import AGGREGATE_COUNTY_PROFILE
from wellgrid.sources.catalog import Catalog
from wellgrid.sources.exports import EXCLUDED_FILES, ExportScan, parse_csv_records

# Synthetic export files with intentionally invalid encodings and malformed lines.
EXPORT_FILES = {
    "Deaths, 1999-2020.xls": (
        b'" NOTES "\tCounty\t"County Code"\tAge-Adj.Rate\t% of Total\t95% CI\tage adj rate\r\n'
        b'\t"Do\xf1a\tAna"\t"01001"\t1.5\t3\tx\t1\r\n'
        b'\t"The ""Old"" Parish"\t" 1003 "\tNA\t4\r\n'
        b"\r\n"
        b'"Total"\t\t\t2.5\t7\r\n'
        b"\tNone\t0\r\n\tMinus\t-1\r\n\tWord\tnan\r\n"
        b'"A footnote."\r\n'
    ),
    "2020 sites.csv": b'\xef\xbb\xbfCounty Code,Name,Wells\nTotal,"a, b", 7 \n0,"",+8\n',
    "a b.csv": b"x\n1\n",
    "a-b.csv": b"y\n2\n3\n",
    "a_b.csv": b"z\ncaf\xe9\n",
    "wide.xls": b"a\tb\n1\t2\t3\n",
    "empty.csv": b"",
    "header [only].csv": b"a,,notes\n",
    "X.CSV": b"a\n1\n",
    "lithium_categories.csv": b"a\n1\n",
}


@pytest.fixture
def catalog(output, tmp_path):
    return Catalog(output, re.sub(r"\W", "_", tmp_path.name))


@pytest.mark.usefixtures("at_both_scales")
def test_ingest_cleans_exports_and_reports_file_status(spark, tmp_path, catalog):
    status_df = ingest_exports(
        catalog, ExportScan.read(spark, write_files(tmp_path / "in", EXPORT_FILES))
    )
    null_fields = [None] * 4
    assert_same_rows(
        status_df.select(*STATUS_COLUMNS),
        [
            ("Deaths, 1999-2020.xls", "loaded", "deaths_1999_2020", 7, 2, 6),
            ("2020 sites.csv", "loaded", "_2020_sites", 2, 2, 3),
            ("a b.csv", "replaced", "a_b", 1, 1, 1),
            ("a-b.csv", "loaded", "a_b", 2, 2, 1),
            ("header [only].csv", "loaded", "header__only_", 0, 0, 2),
            *(
                (name, "failed", *null_fields)
                for name in ("a_b.csv", "wide.xls", "empty.csv")
            ),
            *(
                (name, "skipped", *null_fields)
                for name in ("X.CSV", "lithium_categories.csv")
            ),
        ],
    )
    deaths_df = catalog.read("deaths_1999_2020")
    sites_df = catalog.read("_2020_sites")
    assert deaths_df.dtypes == [
        ("County", "string"),
        ("County_Code", "double"),
        ("Age_Adj_Rate", "double"),
        ("__of_Total", "double"),
        ("col_4", "string"),
        ("age_adj_rate_5", "double"),
    ]
    assert_same_rows(
        deaths_df,
        [
            ("Doña\tAna", 1001.0, 1.5, 3.0, "x", 1.0),
            ('The "Old" Parish', 1003.0, None, 4.0, None, None),
        ],
    )
    assert sites_df.dtypes == [
        ("County_Code", "string"),
        ("Name", "string"),
        ("Wells", "bigint"),
    ]
    assert_same_rows(sites_df, [("Total", "a, b", 7), ("0", None, 8)])
    assert_same_rows(
        catalog.summary(),
        [
            (
                "deaths_1999_2020",
                2,
                6,
                "County, County_Code, Age_Adj_Rate, __of_Total, col_4...",
            ),
            ("_2020_sites", 2, 3, "County_Code, Name, Wells"),
            ("a_b", 2, 1, "y"),
            ("header__only_", 0, 2, "a, col_1"),
        ],
    )
    assert (
        catalog.output.read_report("ingested_files")
        .filter("reason IS NOT NULL")
        .count()
        == 3
    )


def test_rebuild_overwrites_tables_and_drops_stale_ones(spark, tmp_path, catalog):
    before_dir = write_files(
        tmp_path / "before", {"a.csv": b"x\n1\n", "b.csv": b"x\n1\n"}
    )
    after_dir = write_files(
        tmp_path / "after", {"a.csv": b"y,z\nu,v\n", "c.csv": b"Notes\nonly\n"}
    )
    rebuild_catalog(catalog, ExportScan.read(spark, before_dir))
    rebuild_catalog(catalog, ExportScan.read(spark, after_dir))
    assert catalog.table_names() == ["a"]
    assert to_tuples(catalog.read("a")) == [("u", "v")]
    rebuild_catalog(catalog, ExportScan.read(spark, write_files(tmp_path / "bare", {})))
    assert catalog.summary().count() == 0


def test_ingest_loads_hidden_and_unusually_named_files(spark, tmp_path, catalog):
    table_by_file = {
        "_deaths.csv": "_deaths",
        ".dot.csv": "_dot",
        "Deaths 10:30.csv": "deaths_10_30",
        "ok.csv": "ok",
    }
    table_by_file["n" * 248 + ".csv"] = "n" * 248
    input_dir = write_files(
        tmp_path / "in", dict.fromkeys(table_by_file, b"a\n1\n") | {"_SUCCESS": b""}
    )
    status_df = ingest_exports(catalog, ExportScan.read(spark, input_dir))
    assert_same_rows(
        status_df.select(*STATUS_COLUMNS),
        [(n, "loaded", t, 1, 1, 1) for n, t in table_by_file.items()],
    )
    assert all(
        to_tuples(catalog.read(table)) == [(1,)] for table in table_by_file.values()
    )


def test_read_and_write_failures_are_isolated_per_file(
    spark, tmp_path, catalog, monkeypatch
):
    # The checksums are intentionally invalid so that reading these files raises an error.
    corrupt_checksums = {
        f".{name}.crc": b"crc\0\0\0\2\0oops"
        for name in ("bad.csv", "lithium_categories.csv")
    }
    files = dict.fromkeys(
        ["bad.csv", "full.csv", "lithium_categories.csv", "ok.csv"], b"a\n1\n"
    )

    def failing_replace(self, table, df, original_replace=Catalog.replace):
        original_replace(
            self,
            table,
            df.filter("raise_error('disk full') IS NULL") if table == "full" else df,
        )

    monkeypatch.setattr(Catalog, "replace", failing_replace)
    exports = ExportScan.read(
        spark, write_files(tmp_path / "in", files | corrupt_checksums)
    )
    status_df = ingest_exports(catalog, exports).selectExpr(
        "file_name", "status", "rows_kept", "left(reason, 17)"
    )
    expected_failures = [
        ("bad.csv", "failed", None, "it cannot be read"),
        ("full.csv", "failed", None, "it cannot be stor"),
    ]
    assert_same_rows(
        status_df,
        [
            *expected_failures,
            ("lithium_categories.csv", "skipped", None, None),
            ("ok.csv", "loaded", 1, None),
        ],
    )
    assert catalog.table_names() == ["ok"]
    assert to_tuples(
        exports.files.filter("problem IS NOT NULL").select("file_name")
    ) == [("bad.csv",)]


def test_integers_overflowing_bigint_are_preserved_as_strings(spark, tmp_path, catalog):
    content = (
        b"id,top,real\n12345678901234567890123,9223372036854775807,1e30\n"
        b"1.5,-9223372036854775808,1\n"
    )
    ingest_exports(
        catalog,
        ExportScan.read(spark, write_files(tmp_path / "in", {"ids.csv": content})),
    )
    assert_same_rows(
        catalog.read("ids"),
        [("12345678901234567890123", 2**63 - 1, 1e30), ("1.5", -(2**63), 1.0)],
    )


@pytest.mark.parametrize("split_bytes", ["150", "1m"])
def test_records_split_only_on_unquoted_newlines(spark, tmp_path, catalog, split_bytes):
    rng = random.Random(0)
    tokens = [
        "\n",
        "\r\n",
        "\r",
        '"',
        ",",
        "\t",
        "é",
        '","',
        "\n" + "plain line\n" * 20,
    ]
    records = [
        (
            i,
            "x" + "".join(rng.choices(tokens, [6] * 8 + [1], k=rng.randrange(8))),
            'a 5" pipe',
        )
        for i in range(60)
    ]

    def serialize_records(delimiter, line_ending):
        lines = [
            delimiter.join([str(i), '"' + text.replace('"', '""') + '"', size])
            for i, text, size in records
        ]
        return line_ending.join(
            [delimiter.join(["id", '"two\nlines"', "size"]), *lines]
        )

    files = {
        "a.csv": serialize_records(",", "\n").encode(),
        "b.xls": serialize_records("\t", "\r\n").encode("latin-1"),
    }
    files |= {
        "c.csv": serialize_records(",", "\r").encode(),
        "open.csv": b'a,b\n1,"never closed\n2,3\n',
    }
    with configured(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": split_bytes,
            "spark.sql.files.maxPartitionNum": "8",
        },
    ):
        exports = ExportScan.read(spark, write_files(tmp_path / "in", files))
    status_df = ingest_exports(catalog, exports).select(
        "file_name", "rows_read", "reason"
    )
    assert_same_rows(
        status_df,
        [
            *((name, 60, None) for name in ("a.csv", "b.xls", "c.csv")),
            ("open.csv", None, "a quote never closes"),
        ],
    )
    for table in "abc":
        assert catalog.read(table).columns == ["id", "two_lines", "size"]
        assert_same_rows(catalog.read(table), records)


def test_multiline_records_are_reassembled_with_minimal_shuffle(
    spark, tmp_path, catalog
):
    records = [(i, f"one\n\ntwo,\r\n{i}") for i in range(20_000)]
    text = "id,remark\n" + "".join(f'{i},"{remark}"\n' for i, remark in records)
    input_dir = write_files(tmp_path / "in", {"a.csv": text.encode()})
    with stages_run(spark) as stages:
        ingest_exports(catalog, ExportScan.read(spark, input_dir))
    assert_same_rows(catalog.read("a"), records)
    assert sum(stage.shuffleWriteRecords() for stage in stages) < len(records) / 100
    assert sum(stage.outputRecords() for stage in stages) < 2.1 * len(records)
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None


@pytest.mark.parametrize("block_lines", ["1", "3", "10000"])
def test_records_can_span_arrow_batches(spark, tmp_path, block_lines):
    # Fuzz with random quotes, delimiters and newlines, using Python's csv module as the reference.
    rng = random.Random(1)
    tokens = ["\n", "\r\n", "\r", '"', '""', ",", ',"', "x", "é"]
    contents = {
        f"{i}.csv": "".join(rng.choices(tokens, k=80)) + "\nend\n" for i in range(30)
    }
    expected_files, expected_records = [], []
    for name, text in sorted(contents.items()):
        lines = text.splitlines(keepends=True)
        reader = csv.reader(lines)
        offsets = [0, *(reader.line_num for _ in reader)]
        header, *body = (
            "".join(lines[a:b]).rstrip("\r\n").encode() for a, b in pairwise(offsets)
        )
        quotes_closed = body[-1:] == [b"end"]
        expected_files.append(
            (name, header, None)
            if quotes_closed
            else (name, b"", "a quote never closes")
        )
        expected_records += [(name, record) for record in body if quotes_closed]

    input_dir = write_files(
        tmp_path / "in", {name: text.encode() for name, text in contents.items()}
    )
    with configured(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": block_lines}
    ):
        exports = ExportScan.read(spark, input_dir)
    assert_same_rows(exports.files, expected_files)
    records = sorted(
        to_tuples(exports.lines.select("file_name", "line_id", "raw_line"))
    )
    assert [(name, record) for name, _, record in records] == expected_records
    assert len({line_id for _, line_id, _ in records}) == len(expected_records)


def test_notes_only_file_is_parsed_but_marked_failed(spark, tmp_path):
    exports = ExportScan.read(
        spark, write_files(tmp_path / "in", {"n.csv": b"Notes\nonly\n"})
    )
    assert to_tuples(parse_csv_records(exports).select("field_values")) == [(["only"],)]
    assert to_tuples(exports.describe().select("status")) == [("failed",)]


def test_catalog_rejects_externally_created_database(spark, output):
    spark.sql("CREATE DATABASE IF NOT EXISTS someone_elses")
    with pytest.raises(ValueError, match="not created by this library"):
        Catalog(output, "someone_elses")


def test_parses_quotes_short_rows_and_null_markers(spark, tmp_path):
    content = (
        b'a,b,c\n"x,""y""", 007 ,"NA"\n,\n \n"""",5\'11",N/A \n"'
        + b'ab""' * 9000
        + b'"\n'
    )
    records_df = parse_csv_records(
        ExportScan.read(spark, write_files(tmp_path / "in", {"q.csv": content}))
    )
    assert [row.field_values for row in records_df.orderBy("line_id").collect()] == [
        ['x,"y"', " 007 ", None],
        [None, None, None],
        [" ", None, None],
        ['"', "5'11\"", "N/A "],
        ['ab"' * 9000, None, None],
    ]


@pytest.fixture(scope="module")
def parsed(data_dir):
    """Parse each stored export with Python's csv module, omitting files that ingestion skips."""
    lines_by_file = brute_force.group_by_first_column(
        (line["file_name"], line["line_id"], line["raw_line"])
        for line in read_table_rows(data_dir, "export_lines")
    )
    headers = {
        f["file_name"]: f["header_line"]
        for f in read_table_rows(data_dir, "export_files")
    }
    return {
        name: brute_force.parse_export(name, header, dict(lines_by_file[name]))
        for name, header in sorted(headers.items())
        if name.endswith((".csv", ".xls")) and name not in EXCLUDED_FILES
    }


def filter_readable_files(parsed, suffix=""):
    return [
        (name, *file) for name, file in parsed.items() if file and name.endswith(suffix)
    ]


def find_code_column(file_name, headers):
    indices = [
        i
        for i, h in enumerate(headers)
        if "county" in h.lower() and "code" in h.lower()
    ]
    return indices[0] if indices and file_name.endswith(".xls") else None


def kept(file_name, headers, records):
    code_index = find_code_column(file_name, headers)
    return {
        line_id: values
        for line_id, values in records.items()
        if code_index is None or (brute_force.number(values[code_index]) or 0) > 0
    }


def normalize_headers(headers):
    names = [re.sub(r"\W", "_", h) for h in headers if h.lower() != "notes"]
    return [n if n and not n[0].isdigit() else f"col_{i}" for i, n in enumerate(names)]


def expected_table_name(file_name):
    stem = re.sub(r"\W", "_", file_name[:-4].replace(",", ""), flags=re.ASCII).lower()
    return "_" + stem if stem[0].isdigit() else stem


def test_csv_export_scan(spark, data_dir, parsed):
    expected = [
        (line_id, name, values)
        for name, _, records in filter_readable_files(parsed, ".csv")
        for line_id, values in records.items()
    ]
    assert_same_rows(queries.csv_export_scan(spark, data_dir), expected)


def test_mortality_export_scan(spark, data_dir, parsed):
    expected = []
    for name, headers, records in filter_readable_files(parsed, ".xls"):
        if (code_index := find_code_column(name, headers)) is not None:
            for line_id, values in kept(name, headers, records).items():
                get_field = dict(zip(headers, values)).get
                counts = [
                    brute_force.integer(get_field(h)) for h in ("Deaths", "Population")
                ]
                row = (
                    get_field("County"),
                    float(values[code_index]),
                    *counts,
                    get_field("Crude Rate"),
                )
                expected.append((line_id, name, *row))
    assert_same_rows(queries.mortality_export_scan(spark, data_dir), expected)


def test_stacked_death_rates(spark, data_dir, parsed):
    expected = []
    for disease, pattern in DISEASE_FILES.items():
        for name, headers, records in filter_readable_files(
            parsed, pattern.removeprefix("*")
        ):
            for values in kept(name, headers, records).values():
                record = dict(zip(headers, values))
                raw_values = (
                    record[header]
                    for header in ("County Code", "Population", "Crude Rate")
                )
                expected.append((disease, *map(brute_force.number, raw_values)))
    assert expected
    assert_same_rows(queries.stacked_death_rates(spark, data_dir), expected)


def test_export_column_schema(spark, data_dir, parsed):
    expected = []
    for name, headers, records in filter_readable_files(parsed):
        positions = [i for i, header in enumerate(headers) if header.lower() != "notes"]
        for ordinal, (position, column_name) in enumerate(
            zip(positions, normalize_headers(headers))
        ):
            values, dtype = [record[position] for record in records.values()], "string"
            if values and all(
                v is None or brute_force.number(v) is not None for v in values
            ):
                dtype = (
                    "double" if None in map(brute_force.integer, values) else "bigint"
                )
            expected.append((name, ordinal, column_name, dtype))
    schema_df = queries.export_column_schema(spark, data_dir)
    assert_same_rows(schema_df.drop("stored_name"), expected)
    assert len(
        set(to_tuples(schema_df.selectExpr("file_name", "lower(stored_name)")))
    ) == len(expected)


def test_ingest_export_folder(spark, data_dir, parsed):
    file_by_table = {
        expected_table_name(name): name for name, *_ in filter_readable_files(parsed)
    }
    expected = {
        name: ("failed" if name in parsed else "skipped", None, None, None, None)
        for name in (
            file["file_name"] for file in read_table_rows(data_dir, "export_files")
        )
    }
    for name, headers, records in filter_readable_files(parsed):
        status = (
            "loaded" if file_by_table[expected_table_name(name)] == name else "replaced"
        )
        counts = (
            len(records),
            len(kept(name, headers, records)),
            len(normalize_headers(headers)),
        )
        expected[name] = (status, expected_table_name(name), *counts)
    status = queries.ingest_export_folder(spark, data_dir)
    assert_same_rows(status, [(name, *row) for name, row in expected.items()])


def test_export_file_audit(spark, data_dir, parsed):
    audit_df = queries.export_file_audit(spark, data_dir)
    failed_files = [(name,) for name, file in parsed.items() if file is None]
    assert_same_rows(
        audit_df.filter("reason IS NOT NULL").select("file_name"), failed_files
    )
    assert_same_rows(
        audit_df.filter("rows_read IS NOT NULL").select("file_name", "rows_removed"),
        [
            (n, len(rows) - len(kept(n, headers, rows)))
            for n, headers, rows in filter_readable_files(parsed)
        ],
    )


def test_rebuild_study_catalog(spark, data_dir, parsed):
    tables = {
        expected_table_name(name): (
            normalize_headers(headers),
            kept(name, headers, records),
        )
        for name, headers, records in filter_readable_files(parsed)
    }
    tables["lithium_aggregated_by_county"] = run_sql(data_dir, AGGREGATE_COUNTY_PROFILE)
    expected = [
        (
            name,
            len(rows),
            len(columns),
            ", ".join(columns[:5]) + "..." * (len(columns) > 5),
        )
        for name, (columns, rows) in tables.items()
    ]
    assert_same_rows(queries.rebuild_study_catalog(spark, data_dir), expected)


def test_analyse_stored_catalog(spark, data_dir, parsed):
    columns, counties = run_sql(data_dir, AGGREGATE_COUNTY_PROFILE)
    classes_by_county = brute_force.group_by_first_column(
        (c[0], c[columns.index("dominant_category")]) for c in counties
    )
    expected = {"lithium_aggregated_by_county": (len(counties), 35, None, None, None)}
    for name, headers, records in filter_readable_files(parsed):
        rows, fit_stats = kept(name, headers, records).values(), (None, None, None)
        if {"County_Code", "Crude_Rate", "Population"} <= set(
            normalize_headers(headers)
        ):
            indices = [
                headers.index(header)
                for header in ("County Code", "Crude Rate", "Population")
            ]
            numeric_rows = (
                [brute_force.number(row[i]) for i in indices] for row in rows
            )
            observations = [
                (x, y, w)
                for code, y, w in numeric_rows
                for (x,) in classes_by_county[code]
            ]
            observations = [
                obs for obs in observations if None not in obs and obs[2] > 0
            ]
            can_fit = len({x for x, _, _ in observations}) > 1
            estimates = (
                brute_force.fit_weighted_least_squares(observations).estimates
                if can_fit
                else (None, None)
            )
            fit_stats = len(observations), *estimates
        expected[expected_table_name(name)] = (
            len(rows),
            len(normalize_headers(headers)),
            *fit_stats,
        )
    expected.pop("state_totals", None)
    result_df = queries.analyse_stored_catalog(spark, data_dir)
    assert_same_rows(
        result_df.select(result_df.columns[:6]), [(k, *v) for k, v in expected.items()]
    )
