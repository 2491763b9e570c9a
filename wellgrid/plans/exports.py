"""Queries on the folder of text exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wellgrid.functions.names import first_matching_label
from wellgrid.jobs import ingest, study
from wellgrid.session import create_isolated_session
from wellgrid.sources import exports
from wellgrid.sources.catalog import Catalog
from wellgrid.sources.exports import ExportScan
from wellgrid.sources.outputs import OutputFolder
from wellgrid.sources.tables import load

_RECORD_COUNTS = ("rows_read", "rows_kept", "rows_read - rows_kept AS rows_removed")


def ingest_export_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exports into cleaned catalog tables and return each file's ingestion status."""
    catalog = Catalog(
        OutputFolder.scratch(spark, "ingested-exports"), "wellgrid_exports"
    )
    status = ingest.ingest_exports(catalog, ExportScan.from_tables(spark, data_dir))
    return status.select(*ingest.STATUS_COLUMNS)


def rebuild_study_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the study catalog from the exports and the county profile, and summarise it."""
    output = OutputFolder.scratch(spark, "study-catalog")
    county_cells = load(spark, data_dir, "county_cells")
    return ingest.rebuild_with_profile(
        output, data_dir, county_cells, "wellgrid_catalog"
    )


def analyse_stored_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the study catalog, reopen it from its path alone and analyse each mortality table.

    The ``state_totals`` table is dropped first because it is not at county level.
    """
    output = OutputFolder.scratch(spark, "stored-catalog")
    database = "wellgrid_stored"
    ingest.rebuild_with_profile(
        output, data_dir, load(spark, data_dir, "county_cells"), database
    )
    catalog = Catalog(output, database)
    catalog.drop("state_totals")
    catalog.detach()
    return study.analyse_catalog(
        OutputFolder.scratch(create_isolated_session(spark), "analysis"), output.path
    )


def stacked_death_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exports for the three diseases into the catalog and union their tables."""
    catalog = Catalog(OutputFolder.scratch(spark, "death-tables"), "wellgrid_deaths")
    disease = first_matching_label(
        "file_name", {pattern: name for name, pattern in study.DISEASE_FILES.items()}
    )
    disease_scan = ExportScan.from_tables(spark, data_dir).only(disease.isNotNull())
    return study.union_death_rates(
        catalog, ingest.rebuild_catalog(catalog, disease_scan)
    )


def mortality_export_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the tab-separated mortality exports into typed rows and report per-file row counts."""
    scan = ExportScan.from_tables(spark, data_dir)
    files = exports.find_mortality_files(scan)
    output = OutputFolder.scratch(spark, "death-exports")
    output.report(
        scanned_files=files.rows.selectExpr("file_name", "encoding", *_RECORD_COUNTS)
    )
    return exports.parse_mortality_records(scan, files)


def csv_export_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse external CSV files, handling quoted fields, short rows and missing-value markers."""
    return exports.parse_csv_records(ExportScan.from_tables(spark, data_dir))


def export_column_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalised name and inferred type of each column in every readable export."""
    files = exports.filter_readable_files(
        ExportScan.from_tables(spark, data_dir).describe()
    )
    return files.selectExpr("file_name", "inline(columns)").drop("position")


def export_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run ingestion and return each file's status, failure reason and row counts."""
    file_metadata = ExportScan.from_tables(spark, data_dir).describe()
    return file_metadata.selectExpr(
        "file_name", "status", "reason", "encoding", *_RECORD_COUNTS
    )
