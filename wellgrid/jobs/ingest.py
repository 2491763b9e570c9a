"""Load a folder of text exports into cleaned catalog tables, one per file."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from wellgrid import storage
from wellgrid.jobs.county_profile import write_profile
from wellgrid.operators.profile import county_profile
from wellgrid.runtime import (
    SPARK_ERRORS,
    default_setting,
    get_error_message,
    run_concurrently,
)
from wellgrid.sources.catalog import Catalog
from wellgrid.sources.csv_files import read_source
from wellgrid.sources.exports import (
    PROFILE_FILE,
    ExportScan,
    filter_valid_records,
    field_value_sql,
)
from wellgrid.sources.outputs import OutputFolder
from wellgrid.sources.tables import ASSIGNED_CELLS_SCHEMA

log = logging.getLogger(__name__)

STATUS_COLUMNS = [
    "file_name",
    "status",
    "table_name",
    "rows_read",
    "rows_kept",
    "column_count",
]
# Partition by a hash of the file name, since the name itself may be too long or invalid in a path.
_FILE_KEY_EXPR = "xxhash64(file_name) AS file_key"
# Concurrent writers let a task skip the sort by partition key, and the spill it would cause.
_MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters", 16
_RECORD_WRITE_OPTIONS = {"parquet.block.size": 2**23}


def ingest_folder(output: OutputFolder, exports: str, database: str) -> DataFrame:
    """Load a folder of exports into a catalog database and return a summary of its tables."""
    scan = ExportScan.read(output.spark, exports)
    catalog = Catalog(output, database)
    ingest_exports(catalog, scan)
    return catalog.summary()


def ingest_exports(catalog: Catalog, exports: ExportScan) -> DataFrame:
    """Write each loadable file to a table, then report and return the status of every file.

    Types are inferred from all records, notes columns are dropped, names are normalized, and records
    in tab-separated files must have a valid county code. A file that is malformed, or cannot be read
    or written, is reported as failed with the reason and does not block the other files.
    """
    records = _partition_records_by_file(exports)
    file_metadata = storage.checkpoint(exports.describe(records))
    loaded = file_metadata.filter("status = 'loaded'")
    # Collect only one row of schema metadata per table; the records stay on the executors.
    table_specs = loaded.selectExpr(
        "file_name",
        _FILE_KEY_EXPR,
        "table_name",
        "encoding",
        "code_position",
        "columns",
    )

    def write_table(spec: Row) -> tuple[str, str] | None:
        file_records = records.filter(F.col("file_key") == spec.file_key).withColumns(
            {
                "encoding": F.lit(spec.encoding),
                "code_position": F.lit(spec.code_position).cast("int"),
            }
        )
        try:
            catalog.replace(
                spec.table_name,
                filter_valid_records(file_records).selectExpr(
                    *map(_build_cast_expr, spec.columns)
                ),
            )
        except SPARK_ERRORS as error:
            log.warning(
                "Could not store %s: %s", spec.file_name, get_error_message(error)
            )
            return spec.file_name, f"it cannot be stored: {get_error_message(error)}"
        log.info("Loaded %s.%s", catalog.name, spec.table_name)
        return None

    results = run_concurrently(
        catalog.spark, *(partial(write_table, spec) for spec in table_specs.collect())
    )
    status = file_metadata.select(*STATUS_COLUMNS, "encoding", "reason")
    if failures := [(*failure, "failed") for failure in results if failure]:
        failed = catalog.spark.createDataFrame(
            failures, "file_name string, reason string, status string"
        )
        status = status.join(failed, "file_name", "left_anti").unionByName(
            failed, allowMissingColumns=True
        )
    catalog.output.report(ingested_files=status)
    return status


def rebuild_catalog(catalog: Catalog, exports: ExportScan) -> dict[str, str]:
    """Run :func:`ingest_exports`, then drop every catalog table that it did not load.

    Returns a mapping from each loaded file name to its table name.
    """
    status = ingest_exports(catalog, exports)
    loaded = dict(
        status.filter("status = 'loaded'").select("file_name", "table_name").collect()
    )
    for table in set(catalog.table_names()) - set(loaded.values()):
        catalog.drop(table)
    return loaded


def rebuild_with_profile(
    output: OutputFolder, exports: str, assigned: DataFrame | str, database: str
) -> DataFrame:
    """Rebuild a catalog database from the exports and the county profile, and return its summary.

    The profile is written as CSV and then ingested as an additional export. It goes to the output
    folder, so the exports folder is never modified.
    """
    scan = ExportScan.read(output.spark, exports)
    cells = read_source(output.spark, assigned, ASSIGNED_CELLS_SCHEMA)
    catalog = Catalog(output, database)
    write_profile(output, storage.checkpoint(county_profile(cells)))
    rebuild_catalog(catalog, scan.with_file(output.path, PROFILE_FILE))
    return catalog.summary()


def _partition_records_by_file(exports: ExportScan) -> DataFrame:
    """Parse records once and materialize them by file, so each table write scans one partition."""
    records = exports.split().selectExpr(
        "file_name", "is_utf8", "fields", _FILE_KEY_EXPR
    )
    with default_setting(records.sparkSession, *_MAX_WRITERS_CONF):
        return storage.materialize(
            records, "export-records", ["file_key"], **_RECORD_WRITE_OPTIONS
        )


def _build_cast_expr(column: Row) -> str:
    value = field_value_sql(f"get(fields, {column.position})")
    return f"CAST({value} AS {column.column_type}) AS `{column.stored_name}`"
