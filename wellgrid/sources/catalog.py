"""A persistent catalog of named Parquet tables that later processes can reopen from its folder."""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wellgrid import storage
from wellgrid.operators.ordering import paginate
from wellgrid.sources.outputs import OutputFolder

_OWNER_COMMENT = "Tables loaded by wellgrid"
_FOLDER, _MANIFEST = "catalog", "manifest"
_SUMMARY_SCHEMA = (
    "table_name string, row_count bigint, column_count int, first_columns string"
)
_MAX_PREVIEW_COLUMNS = 5


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _short_hash(name: str) -> str:
    return hashlib.sha256(name.encode()).hexdigest()[:16]


class Catalog:
    """A Spark database called ``name`` whose table files are stored in a job's output folder.

    A manifest in that folder holds versioned entries for each table, so no metastore is needed.
    The latest entry records the table's location or marks it as dropped. An existing database with
    the same name is rejected unless this library created it.
    """

    def __init__(self, output: OutputFolder, name: str):
        self.output = output
        self.spark = output.spark
        self.name = name
        self._folder = storage.qualify_path(self.spark, output.path_of(_FOLDER))
        location = self._folder.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(name)} "
            f"COMMENT '{_OWNER_COMMENT}' LOCATION '{location}'"
        )
        if self.spark.catalog.getDatabase(name).description != _OWNER_COMMENT:
            raise ValueError(
                f"The database {name} exists and was not created by this library"
            )
        manifest_dir = storage.join_path(self._folder, _MANIFEST)
        for table_id in storage.list_folder(self.spark, manifest_dir):
            if latest_version := storage.get_max_sequence_number(
                self.spark, storage.join_path(manifest_dir, table_id)
            ):
                entry = storage.read_marker(
                    self.spark,
                    storage.join_path(manifest_dir, table_id, str(latest_version)),
                )
                self._attach(**json.loads(entry))

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> Catalog:
        """Open the catalog in an earlier job's output folder as a separate database."""
        storage.require(spark, catalog=storage.join_path(location, _FOLDER, _MANIFEST))
        name = f"wellgrid_{_short_hash(storage.qualify_path(spark, location))}"
        return cls(OutputFolder(spark, location), name)

    def _qualified(self, table: str) -> str:
        return f"{_quote_identifier(self.name)}.{_quote_identifier(table)}"

    def _attach(
        self, table: str, path: str | None = None, schema: dict | None = None
    ) -> None:
        """Register a table in the session, or unregister it if ``path`` is omitted.

        ``path`` is either a URI or the name of a subfolder of the catalog.
        """
        self.spark.sql(f"DROP TABLE IF EXISTS {self._qualified(table)}")
        if path:
            resolved_path = (
                path if "/" in path else storage.join_path(self._folder, path)
            )
            self.spark.catalog.createTable(
                self._qualified(table),
                resolved_path,
                "parquet",
                StructType.fromJson(schema),
            )

    def _record(self, table: str, **metadata: object) -> None:
        self._attach(table, **metadata)
        entries_dir = storage.join_path(
            self._folder, _MANIFEST, _short_hash(table.lower())
        )
        entry_path = storage.join_path(
            entries_dir,
            str(storage.get_max_sequence_number(self.spark, entries_dir) + 1),
        )
        storage.write_marker(
            self.spark, entry_path, json.dumps({"table": table, **metadata})
        )

    def replace(self, table: str, df: DataFrame) -> None:
        """Create or replace ``table`` from ``df``. A failed write leaves the old table intact."""
        folder = f"table-{uuid.uuid4().hex}"
        df.write.parquet(storage.join_path(self._folder, folder))
        self._record(table, path=folder, schema=df.schema.jsonValue())

    def register(self, table: str, path: str, schema: StructType) -> None:
        """Register external Parquet files as ``table`` without copying them."""
        self._record(
            table,
            path=storage.qualify_path(self.spark, path),
            schema=schema.jsonValue(),
        )

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self._qualified(table))

    def require(self, table: str) -> DataFrame:
        """Like :meth:`read`, but raise ``FileNotFoundError`` if the table does not exist."""
        if table.lower() not in self.table_names():
            raise FileNotFoundError(
                f"The catalog in {self.output.path} has no table {table}"
            )
        return self.read(table)

    def page(
        self, table: str, page: int = 1, contains: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Return a 50-row page, sorted by all columns. ``contains`` filters on any column."""
        return paginate(self.require(table), page, contains=contains)

    def drop(self, table: str) -> None:
        """Drop a table from the session and the stored catalog without deleting its data files."""
        self._record(table)

    def detach(self) -> None:
        """Unregister all tables from the session, leaving the stored catalog unchanged."""
        for table in self.table_names():
            self._attach(table)

    def table_names(self) -> list[str]:
        table_rows = self.spark.sql(
            f"SHOW TABLES IN {_quote_identifier(self.name)}"
        ).collect()
        return sorted(row.tableName for row in table_rows if not row.isTemporary)

    def summary(self, *tables: str) -> DataFrame:
        """Return the row count, column count and first column names of ``tables`` (default: all)."""
        summaries = [self._summarise(table) for table in tables or self.table_names()]
        if not summaries:
            return self.spark.createDataFrame([], _SUMMARY_SCHEMA)
        return reduce(DataFrame.unionByName, summaries)

    def _summarise(self, table: str) -> DataFrame:
        df = self.read(table)
        columns = df.columns
        preview = ", ".join(columns[:_MAX_PREVIEW_COLUMNS]) + (
            "..." if len(columns) > _MAX_PREVIEW_COLUMNS else ""
        )
        return df.agg(
            F.lit(table).alias("table_name"),
            F.count("*").alias("row_count"),
            F.lit(len(columns)).alias("column_count"),
            F.lit(preview).alias("first_columns"),
        )
