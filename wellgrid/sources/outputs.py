"""Write a job's results and reports to an output folder."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wellgrid import storage
from wellgrid.operators.ordering import SortOrder, sort_globally
from wellgrid.runtime import run_concurrently
from wellgrid.sources.csv_files import CSV_OPTIONS

log = logging.getLogger(__name__)

REPORTS_DIR = "reports"
_OWNER_MARKER = "_WELLGRID_OUTPUT"


class OutputFolder:
    """Named outputs under a base path. Writing to an existing name overwrites that output.

    The folder must be new, be empty, or contain the marker file from an earlier job. This prevents
    a mistyped path from overwriting unrelated files.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        marker = self.path_of(_OWNER_MARKER)
        if not storage.exists(spark, marker):
            names = storage.list_folder(spark, self.path)
            if any(not name.startswith(_OWNER_MARKER) for name in names):
                raise FileExistsError(
                    f"{self.path} holds files that no job of this library wrote"
                )
            storage.write_marker(spark, marker)

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> OutputFolder:
        """Create a scratch output folder under the shared checkpoint directory."""
        return cls(spark, storage.new_scratch_path(spark, label))

    def path_of(self, *names: str) -> str:
        return storage.join_path(self.path, *names)

    def write_csv(self, name: str, df: DataFrame, order: SortOrder = ()) -> str:
        """Write CSV part files with a header and nulls as empty fields; return the output path.

        If ``order`` is given, rows are globally sorted across part files read in file name order.
        """
        path = self.path_of(name)
        if order:
            df = sort_globally(df, order)
        df.write.mode("overwrite").options(**CSV_OPTIONS, emptyValue="").csv(path)
        log.info("Wrote %s", path)
        return path

    def write_parquet(self, name: str, df: DataFrame) -> DataFrame:
        """Write a Parquet table and return a DataFrame backed by the written files."""
        path = self.path_of(name)
        df.write.mode("overwrite").parquet(path)
        log.info("Wrote %s", path)
        return self.spark.read.schema(df.schema).parquet(path)

    def read_parquet(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path_of(name))

    def report(self, **reports: DataFrame) -> None:
        """Write each DataFrame as CSV to ``reports/<name>``."""
        writes = (
            partial(self.write_csv, f"{REPORTS_DIR}/{name}", df)
            for name, df in reports.items()
        )
        run_concurrently(self.spark, *writes)

    def report_names(self) -> list[str]:
        return sorted(storage.list_folder(self.spark, self.path_of(REPORTS_DIR)))

    def read_report(self, name: str) -> DataFrame:
        reader = self.spark.read.options(
            **CSV_OPTIONS, inferSchema=True, multiLine=True
        )
        return reader.csv(self.path_of(REPORTS_DIR, name))
