"""Corpus table schemas and column expressions shared by all text operators."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wellgrid.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which has at least the columns in ``SCHEMAS``."""
    return spark.read.parquet(table_path(data_dir, name))


def text_or_empty(column: str = "text") -> Column:
    """Cast the column to string and replace nulls with empty strings, keeping its name."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).alias(column)


def text_digest(column: str = "text") -> Column:
    """Return a 16-byte ``digest`` of the text as a join key, since ids may be duplicated or null."""
    return F.unhex(F.substring(F.sha2(text_or_empty(column), 256), 1, 32)).alias(
        "digest"
    )


def with_digest(docs_df: DataFrame) -> DataFrame:
    """Add ``digest`` and nest all input columns in a ``row`` struct to avoid join name collisions."""
    return docs_df.select(text_digest(), F.struct("*").alias("row"))


def unpack_struct(
    df: DataFrame, struct_name: str, new_columns: Mapping[str, Column]
) -> DataFrame:
    """Flatten a struct column and add ``new_columns``, overwriting fields of the same name."""
    struct_col = F.col(struct_name)
    for name, value in new_columns.items():
        struct_col = struct_col.withField(name, value)
    return df.select(struct_col.alias(struct_name)).select(f"{struct_name}.*")
