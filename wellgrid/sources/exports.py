"""Read a folder of external text exports as one row per line.

File-level properties, such as encoding, column types and load status, are computed by aggregating
over lines, so a single large file parallelizes as well as many small ones.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wellgrid import storage
from wellgrid.functions import delimited
from wellgrid.functions.numbers import INTEGER_PATTERN, to_integer, to_number
from wellgrid.operators.lookup import LookupTable
from wellgrid.runtime import prevent_pushdown, ensure_parallelism
from wellgrid.sources import tables
from wellgrid.sources.text_records import read_records

# Files produced by the study. The two cell tables are too large to be worth copying to the catalog.
CELLS_FILE = "lithium_categories.csv"
ASSIGNED_FILE = "lithium_categories_with_counties.csv"
PROFILE_FILE = "lithium_aggregated_by_county.csv"
EXCLUDED_FILES = (CELLS_FILE, ASSIGNED_FILE)

# Maps output column names to their headers in a mortality export.
_DEATH_HEADERS = {
    "county": "County",
    "deaths": "Deaths",
    "population": "Population",
    "crude_rate": "Crude Rate",
}
_NOTES_ONLY_REASON = "it holds only notes"
_BYTE_ORDER_MARK = "X'EFBBBF'"


@dataclass(frozen=True)
class ExportScan:
    """Export metadata in ``files`` (name, header line, ``problem``) and data rows in ``lines``."""

    files: DataFrame
    lines: DataFrame
    excluded: Sequence[str] = EXCLUDED_FILES

    @classmethod
    def read(
        cls, spark: SparkSession, folder: str, excluded: Sequence[str] = EXCLUDED_FILES
    ) -> ExportScan:
        """Read a folder containing either text files or the export_files and export_lines tables.

        Excluded files and files with an unsupported suffix are never opened.
        """
        storage.require(spark, exports=folder)
        if storage.exists(spark, tables.table_path(folder, "export_files")):
            return cls.from_tables(spark, folder, excluded)

        def should_read(name: str) -> bool:
            return name.endswith(tuple(delimited.SEPARATORS)) and name not in excluded

        return cls(
            *read_records(spark, str(folder), lambda name: True, should_read), excluded
        )

    @classmethod
    def from_tables(
        cls,
        spark: SparkSession,
        data_dir: str,
        excluded: Sequence[str] = EXCLUDED_FILES,
    ) -> ExportScan:
        files = tables.load(spark, data_dir, "export_files").selectExpr(
            "*", "string(NULL) AS problem"
        )
        return cls(
            files,
            ensure_parallelism(tables.load(spark, data_dir, "export_lines")),
            excluded,
        )

    def only(self, condition: Column) -> ExportScan:
        """Filter the scan by a condition on ``file_name``."""
        return ExportScan(
            self.files.filter(condition), self.lines.filter(condition), self.excluded
        )

    def of_kind(self, suffix: str) -> ExportScan:
        return self.only(F.col("file_name").endswith(suffix))

    def with_file(self, folder: str, name: str) -> ExportScan:
        """Return a scan with a file from another folder added, replacing any of the same name."""
        others = self.only(F.col("file_name") != name)
        files, lines = read_records(
            self.files.sparkSession, folder, name.__eq__, name.__eq__
        )
        return ExportScan(
            others.files.unionByName(files),
            others.lines.unionByName(lines),
            self.excluded,
        )

    def _is_candidate(self) -> Column:
        suffix = F.expr("right(file_name, 4)")
        return suffix.isin(*delimited.SEPARATORS) & ~F.col("file_name").isin(
            list(self.excluded)
        )

    def split(self) -> DataFrame:
        """Split the records of non-skipped files into ``fields``, leaving quotes in place.

        Quotes, separators and digits have the same bytes in both encodings, so a record can be
        split before its file's encoding is known: as UTF-8 if ``is_utf8``, otherwise as Latin-1.
        """
        line_sql = "if(is_utf8, string(raw_line), decode(raw_line, 'ISO-8859-1'))"
        return self.lines.filter(
            self._is_candidate() & (F.octet_length("raw_line") > 0)
        ).selectExpr(
            "line_id",
            "file_name",
            "is_valid_utf8(string(raw_line)) AS is_utf8",
            f"{delimited.split_line(line_sql)} AS fields",
        )

    def describe(self, records: DataFrame | None = None) -> DataFrame:
        """Return one row per file with its load status, failure reason, counts and columns.

        ``status`` is ``skipped`` for unsupported suffixes and excluded names, ``failed`` for an
        invalid file, ``replaced`` if a later file maps to the same table, and otherwise ``loaded``.
        Metadata the caller does not select, such as column types, is never computed. Pass
        ``records`` to reuse a materialized result of :meth:`split`.
        """
        file_stats = _profile_records(self.split() if records is None else records)
        candidates = self.files.filter(self._is_candidate()).join(
            file_stats, "file_name", "left"
        )
        file_metadata = _with_column_metadata(
            _with_load_status(_with_parsed_header(candidates))
        )
        skipped = self.files.filter(~self._is_candidate())
        return file_metadata.unionByName(
            skipped.selectExpr("file_name", "'skipped' AS status"),
            allowMissingColumns=True,
        )


def field_value_sql(field: str) -> str:
    """Return SQL that parses and decodes a split field. The row needs its file's ``encoding``."""
    value = delimited.parse_field(field)
    return f"if(is_utf8 AND encoding != 'UTF-8', decode(binary({value}), 'ISO-8859-1'), {value})"


def filter_readable_files(file_metadata: DataFrame) -> DataFrame:
    return file_metadata.filter("status IN ('loaded', 'replaced')")


def filter_valid_records(records: DataFrame) -> DataFrame:
    """Keep records with a positive numeric ``county_code`` or from a file with no code column."""
    code = F.expr(delimited.parse_field("get(fields, code_position)"))
    with_codes = records.withColumn("code_text", code)
    with_codes = with_codes.withColumn(
        "county_code", prevent_pushdown(to_number("code_text"))
    )
    return with_codes.filter("code_position IS NULL OR county_code > 0")


def find_mortality_files(exports: ExportScan) -> LookupTable:
    """Return the readable tab-separated files with a county code, and their column positions."""
    file_metadata = exports.of_kind(".xls").describe()
    position_exprs = (
        f"int(array_position(headers, '{header}')) - 1 AS {name}_position"
        for name, header in _DEATH_HEADERS.items()
    )
    mortality_files = filter_readable_files(file_metadata).filter(
        "code_position IS NOT NULL"
    )
    metadata_cols = ("file_name", "encoding", "rows_read", "rows_kept", "code_position")
    return LookupTable(mortality_files.selectExpr(*metadata_cols, *position_exprs))


def parse_mortality_records(exports: ExportScan, files: LookupTable) -> DataFrame:
    """Parse records of :func:`find_mortality_files`, dropping totals, footnotes and bad codes."""
    values = {
        name: F.expr(field_value_sql(f"get(fields, {name}_position)"))
        for name in _DEATH_HEADERS
    }
    return (
        filter_valid_records(files.join(exports.split(), ["file_name"]))
        .withColumns(values)
        .select(
            "line_id",
            "file_name",
            "county",
            "county_code",
            to_integer("deaths").alias("deaths"),
            to_integer("population").alias("population"),
            "crude_rate",
        )
    )


def parse_csv_records(exports: ExportScan) -> DataFrame:
    """Parse the records of readable CSV files, padded to one value per header column."""
    exports = exports.of_kind(".csv")
    # A notes-only file produces no table, but its records are still readable.
    files = exports.describe().filter(
        f"table_name IS NOT NULL OR reason = '{_NOTES_ONLY_REASON}'"
    )
    files = files.selectExpr("file_name", "size(headers) AS width")
    padded_sql = "fields || array_repeat('', width - size(fields))"
    values_sql = f"{delimited.field_values(padded_sql)} AS field_values"
    return (
        LookupTable(files)
        .join(exports.split(), ["file_name"])
        .selectExpr("line_id", "file_name", values_sql)
    )


def _decode_line_sql(line: str) -> str:
    return f"if(encoding = 'UTF-8', string({line}), decode({line}, 'ISO-8859-1'))"


def _profile_records(records: DataFrame) -> DataFrame:
    """Profile each file: record count, max field count, and per-column type and positive counts."""
    values = (
        records.selectExpr(
            "file_name", "is_utf8", "posexplode_outer(fields) AS (position, field)"
        )
        .withColumn("value", F.expr(delimited.parse_field("field")))
        .withColumn("whole", to_integer("value"))
        .withColumn(
            "number", F.coalesce(F.col("whole").cast("double"), to_number("value"))
        )
    )
    # Treat integers that overflow 64 bits as text, because a double would lose precision.
    is_overflow = (
        f"whole IS NULL AND abs(number) >= 9e18D AND value RLIKE r'{INTEGER_PATTERN}'"
    )
    column_stats = values.groupBy("file_name", "position").agg(
        F.expr("count(*) AS records"),
        F.expr("bool_and(is_utf8) AS is_utf8"),
        F.expr("count(whole) AS integers"),
        F.expr(
            f"count_if(value IS NOT NULL AND (number IS NULL OR {is_overflow})) AS texts"
        ),
        F.expr("count_if(number > 0) AS positives"),
    )
    return column_stats.groupBy("file_name").agg(
        F.expr("max(records) AS records"),
        F.expr("max(position) + 1 AS widest"),
        F.expr("bool_and(is_utf8) AS is_utf8"),
        *(
            F.expr(f"map_from_entries(collect_list((position, {name}))) AS {name}")
            for name in ("integers", "texts", "positives")
        ),
    )


def _with_parsed_header(files: DataFrame) -> DataFrame:
    has_bom = f"substring(header_line, 1, 3) = {_BYTE_ORDER_MARK}"
    fields = delimited.split_line(_decode_line_sql("header"))
    is_county_code = "contains(lower(name), 'county') AND contains(lower(name), 'code')"
    code_position = f"nullif(array_position(transform(headers, name -> {is_county_code}), true), 0) - 1"
    return files.selectExpr(
        "*",
        f"if({has_bom}, substring(header_line, 4), header_line) AS header",
        """if(is_valid_utf8(string(header)) AND coalesce(is_utf8, true), 'UTF-8', 'ISO-8859-1')
           AS encoding""",
        f"transform({fields}, field -> trim({delimited.unquote('field')})) AS headers",
        f"if(endswith(file_name, '.xls'), int({code_position}), NULL) AS code_position",
    )


def _with_load_status(files: DataFrame) -> DataFrame:
    validated = files.selectExpr(
        "*",
        f"""CASE WHEN problem IS NOT NULL THEN problem
                WHEN octet_length(header) = 0 THEN 'the header is empty'
                WHEN widest > size(headers) THEN 'a record has more fields than the header'
                WHEN endswith(file_name, '.csv') AND encoding != 'UTF-8' THEN 'it is not UTF-8'
                WHEN forall(headers, name -> lower(name) = 'notes') THEN '{_NOTES_ONLY_REASON}'
           END AS reason""",
        f"if(reason IS NULL, {delimited.table_name('file_name')}, NULL) AS table_name",
    )
    table_window = Window.partitionBy(F.coalesce("table_name", "file_name"))
    return validated.withColumn(
        "last_rival", F.max("file_name").over(table_window)
    ).selectExpr(
        "*",
        """CASE WHEN reason IS NOT NULL THEN 'failed'
                WHEN file_name != last_rival THEN 'replaced'
                ELSE 'loaded' END AS status""",
    )


def _with_column_metadata(files: DataFrame) -> DataFrame:
    column_type = """
        CASE WHEN records IS NULL OR texts[position] > 0 THEN 'string'
             WHEN integers[position] = records THEN 'bigint'
             ELSE 'double' END"""
    with_names = files.selectExpr(
        "*",
        "filter(sequence(0, size(headers) - 1), p -> lower(headers[p]) != 'notes') AS positions",
        f"transform(positions, (p, n) -> {delimited.normalize_column_name('headers[p]', 'n')}) AS names",
        f"{delimited.deduplicate_names('names')} AS stored_names",
    )
    metadata_exprs = {
        "rows_read": "coalesce(records, 0)",
        "rows_kept": "coalesce(if(code_position IS NULL, records, positives[code_position]), 0)",
        "column_count": "size(positions)",
        "columns": f"""
            transform(positions, (position, n) -> struct(
                n AS column_no, position AS position, names[n] AS clean_name,
                stored_names[n] AS stored_name, {column_type} AS column_type))""",
    }
    return with_names.selectExpr(
        "file_name",
        "status",
        "reason",
        "table_name",
        "encoding",
        "headers",
        "code_position",
        *(
            f"if(reason IS NULL, {expr}, NULL) AS {name}"
            for name, expr in metadata_exprs.items()
        ),
    )
