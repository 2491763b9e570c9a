"""Readers for the CSV files passed between pipeline stages, with a header and a known schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wellgrid import storage
from wellgrid.operators.lookup import LookupTable
from wellgrid.sources.tables import is_parquet

# Escape quotes by doubling them, and preserve leading and trailing whitespace.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str, line_breaks: bool = False
) -> DataFrame:
    """Read a CSV file or a folder of part files, failing on a header mismatch or malformed record.

    ``line_breaks`` allows newlines in quoted fields, at the cost of reading each file in one task.
    """
    options = {"mode": "FAILFAST", "enforceSchema": False, "multiLine": line_breaks}
    return spark.read.schema(schema).options(**CSV_OPTIONS, **options).csv(str(path))


def read_source(spark: SparkSession, source: DataFrame | str, schema: str) -> DataFrame:
    """Read the columns in ``schema`` from a DataFrame, a catalog table, a ``.parquet`` path or CSV.

    Specify a catalog table as ``table:<name>``. Columns are matched by name; extras are ignored.
    """
    expected_schema = StructType.fromDDL(schema)
    if isinstance(source, str) and source.startswith("table:"):
        source = spark.table(source.removeprefix("table:"))
    if isinstance(source, DataFrame):
        return source.select(*expected_schema.names)
    storage.require(spark, rows=source)
    if is_parquet(source):
        return spark.read.schema(schema).parquet(str(source))
    header_schema = spark.read.options(**CSV_OPTIONS).csv(str(source)).schema
    if missing_cols := [
        name for name in expected_schema.names if name not in header_schema.names
    ]:
        raise ValueError(f"{source} has no column {', '.join(missing_cols)}")
    read_schema = StructType(
        [
            expected_schema[f.name] if f.name in expected_schema.names else f
            for f in header_schema
        ]
    )
    return read_csv(spark, source, read_schema).select(*expected_schema.names)


def with_row_number(df: DataFrame) -> DataFrame:
    """Add ``row_no``, each row's 1-based position when the part files are read in name order.

    ``df`` must be read directly from files written by Spark. Only the row counts per file split
    are shuffled, not the rows themselves.
    """
    split_keys = ["_part_no", "_offset"]
    indexed_df = storage.checkpoint(
        df.selectExpr(
            "*",
            # Spark names its files part-<task>-<job>-c<file index within the task>.csv.
            """bigint(substring_index(substring(_metadata.file_name, 6), '-', 1)) * 1000000
               + bigint(substring_index(substring_index(_metadata.file_name, '-c', -1), '.', 1))
               AS _part_no""",
            "_metadata.file_block_start AS _offset",
            "monotonically_increasing_id() AS _read_no",
        )
    )
    cumulative_rows = F.sum("_rows").over(Window.orderBy(*split_keys))
    row_offsets_df = (
        indexed_df.groupBy(*split_keys)
        .agg(F.expr("count(*) AS _rows"), F.expr("max(_read_no) AS _last"))
        .select(*split_keys, (cumulative_rows - F.col("_last")).alias("_shift"))
    )
    joined_df = LookupTable(row_offsets_df).join(indexed_df, split_keys)
    return joined_df.select(F.expr("_read_no + _shift AS row_no"), *df.columns)
