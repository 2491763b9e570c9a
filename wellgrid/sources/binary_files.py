"""Read binary files and split them into byte ranges that other tasks can decode.

All files, regardless of size, use Spark's ``binaryFile`` reader and so the session's Hadoop
configuration. That reader loads a whole file into one task for splitting, and rejects files of
2 GB or more with an error that names the file.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BYTE_RANGES_TYPE = "struct<payload: binary, lengths: array<bigint>>"


class ByteReader:
    """Bounds-checked random access to a file's content."""

    def __init__(self, content: bytes | pa.Buffer | None):
        self._content = memoryview(b"" if content is None else content)
        self.size = len(self._content)

    def check(self, offset: int, length: int) -> None:
        if offset < 0 or length < 0 or offset + length > self.size:
            raise ValueError("the file is cut short")

    def read(self, offset: int, length: int) -> bytes:
        self.check(offset, length)
        return bytes(self._content[offset : offset + length])

    def ranges(self, offsets: Sequence[int], lengths: Sequence[int]) -> dict:
        """Pack the given byte ranges into a ``BYTE_RANGES_TYPE`` value for another task to read."""
        return {
            "payload": b"".join(map(self.read, offsets, lengths)),
            "lengths": lengths,
        }


def read_ranges(ranges: dict) -> Iterator[bytes]:
    lengths = ranges["lengths"]
    return map(
        ByteReader(ranges["payload"]).read, accumulate(lengths, initial=0), lengths
    )


def file_name_from_uri(uri_col: str) -> Column:
    """Extract the URL-decoded file name from a URI column."""
    return F.expr(
        f"url_decode(replace(substring_index({uri_col}, '/', -1), '+', '%2B'))"
    )


def read_binary_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Read matching files recursively as ``uri``, ``file_name``, ``modified_at`` and ``content``."""
    options = {"pathGlobFilter": pattern, "recursiveFileLookup": True}
    raw_df = spark.read.format("binaryFile").options(**options).load(str(folder))
    files_df = raw_df.selectExpr(
        "_metadata.file_path AS uri", "modificationTime AS modified_at", "content"
    )
    # Spark lists empty files but returns no rows for them. Fetch the listing only if there are any.
    if raw_df.count() < len(raw_df._jdf.inputFiles()):
        normalised_uri = F.regexp_replace("uri", ":///", ":/").alias("uri")
        listing_df = spark.createDataFrame(
            pa.table({"uri": raw_df.inputFiles()})
        ).select(normalised_uri)
        empty_files_df = listing_df.join(
            files_df.select(normalised_uri), "uri", "left_anti"
        )
        files_df = files_df.unionByName(
            empty_files_df.selectExpr("uri", "X'' AS content"), allowMissingColumns=True
        )
    return files_df.withColumn("file_name", file_name_from_uri("uri"))
