"""Write web pages as deduplicated WARC 1.1 archives, read archives, and resolve revisit records.

A payload captured multiple times is stored once, in a ``response`` record. The other captures
become header-only ``revisit`` records. Duplicates are detected by shuffling headers on the
payload digest. All file I/O uses Spark's built-in readers and writers.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wellgrid import storage
from wellgrid.llm.corpus import unpack_struct, text_or_empty
from wellgrid.operators.lookup import LookupTable

# The revisit profile that the WARC 1.1 standard defines for an unchanged payload.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
# Maps column names to WARC header fields. Page-ID is this library's extension field.
_HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "page_id": "Page-ID",
}
_BATCH_BYTES = 2**22


def deduplicate_payloads(pages: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Build one record per row from ``page_id``, ``url`` and ``html``, ignoring other columns.

    Among identical payloads of at least ``min_bytes``, the row with the lowest ``page_id`` (nulls
    last, ties broken by lowest URL) becomes the response. The rest become revisits, including exact
    duplicates of that row. Shorter payloads are always stored. Null HTML is treated as empty.
    """
    payload = text_or_empty("html").cast("binary")
    captures = pages.select(
        F.struct(F.isnull("page_id").alias("unnumbered"), "page_id", "url").alias(
            "capture"
        ),
        F.concat(F.lit("sha256:"), F.sha2(payload, 256)).alias("payload_digest"),
        F.length(payload).alias("payload_bytes"),
        payload.alias("payload"),
    )
    originals = (
        captures.filter(F.col("payload_bytes") >= min_bytes)
        .groupBy("payload_digest")
        .agg(F.min("capture").alias("original"), F.count("*").alias("captures"))
        .filter("captures > 1")
        .selectExpr("payload_digest", "original", "uuid() AS original_id")
    )
    joined_df = LookupTable(originals).join(captures, ["payload_digest"], "left")
    is_original = F.col("capture").eqNullSafe(F.col("original"))
    other_captures = joined_df.filter(~is_original).withColumn(
        "revisit", F.isnotnull("original_id")
    )
    original_captures = (
        joined_df.filter(is_original)
        .groupBy(*joined_df.columns)
        .count()
        .selectExpr("*", "explode(sequence(0, (count - 1) div 4096)) AS lot")
        .selectExpr(
            "*",
            "explode(sequence(lot * 4096, least(lot * 4096 + 4095, count - 1))) AS copy",
        )
        .selectExpr(*joined_df.columns, "copy > 0 AS revisit")
    )
    return other_captures.unionByName(original_captures).selectExpr(
        "capture.page_id",
        "capture.url",
        "if(revisit, 'revisit', 'response') AS record_type",
        "'<urn:uuid:' || coalesce(if(revisit, NULL, original_id), uuid()) || '>' AS record_id",
        "if(revisit, '<urn:uuid:' || original_id || '>', NULL) AS refers_to",
        "if(revisit, original.url, NULL) AS refers_to_url",
        "payload_digest",
        "payload_bytes",
        "if(revisit, X'', payload) AS payload",
    )


def write_archives(
    records: DataFrame,
    folder: str,
    date: datetime | None = None,
    records_per_file: int = 10_000,
) -> None:
    """Write the output of :func:`deduplicate_payloads` to a new folder as ``.warc.gz`` files.

    Each record is a separate gzip member with new headers, dated ``date`` (default: now). Spaces
    and line breaks in URLs are percent-encoded, and null URLs are written as ``about:blank``.
    """
    timestamp = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    members = records.select(_serialize_record(timestamp)).mapInArrow(
        _compress_gzip_members, "member binary"
    )
    writer = members.select(F.col("member").cast("string")).write
    writer.option("maxRecordsPerFile", records_per_file).text(folder, lineSep="\0")
    storage.change_part_file_suffix(records.sparkSession, folder, ".txt", ".warc.gz")


def _serialize_record(date: str) -> Column:
    def encode_uri(column: str) -> Column:
        value = F.coalesce(column, F.lit("about:blank"))
        for character in " \t\r\n":
            value = F.replace(value, F.lit(character), F.lit(f"%{ord(character):02X}"))
        return value

    prefix = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
    )
    http_headers = F.concat(
        F.lit(prefix), F.col("payload_bytes").cast("string"), F.lit("\r\n\r\n")
    )
    is_revisit = F.col("record_type") == "revisit"
    fields = {name: F.col(column) for column, name in _HEADER_FIELDS.items()} | {
        "WARC-Date": F.lit(date),
        "WARC-Target-URI": encode_uri("url"),
        "WARC-Profile": F.when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, encode_uri("refers_to_url")),
        "WARC-Refers-To-Date": F.when(is_revisit, date),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length(http_headers) + F.length("payload"),
    }
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    headers = F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, F.lit(""), http_headers)
    return F.concat(headers.cast("binary"), "payload", F.lit(b"\r\n\r\n")).alias(
        "record"
    )


def _compress_gzip_members(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Gzip each record and strip the trailing zero byte, which the writer's ``lineSep`` restores.

    A gzip member ends with the high byte of its uncompressed size. If that byte is nonzero, an
    empty member is appended so that the output still ends in zero.
    """

    def compress_record(record: bytes) -> bytes:
        compressed = gzip.compress(record, compresslevel=3, mtime=0)
        return (
            compressed + gzip.compress(b"", mtime=0) if compressed[-1] else compressed
        )[:-1]

    for batch in batches:
        members = [compress_record(record.as_py()) for record in batch["record"]]
        yield pa.record_batch({"member": pa.array(members, pa.binary())})


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's ``.warc`` and ``.warc.gz`` files (each under 2 GB) as one row per record.

    Returns ``file``, the header columns (null for missing fields) and ``payload``, the record's
    content block without HTTP headers. A corrupt file fails the job with an error naming the file.
    """
    columns = ["file", *_HEADER_FIELDS]
    arrow_schema = pa.schema(
        [*((name, pa.string()) for name in columns), ("payload", pa.binary())]
    )

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                for row in _parse_warc_file(path, content.as_buffer()):
                    rows.append(row)
                    buffered_bytes += len(row["payload"]) + 512
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(folder)
    )
    spark_schema = ", ".join(f"{name} string" for name in columns) + ", payload binary"
    records = files.select("path", "content").mapInArrow(parse_batches, spark_schema)
    return records.withColumn("page_id", F.col("page_id").try_cast("bigint"))


def _parse_warc_file(path: str, content: pa.Buffer) -> Iterator[dict]:
    raw_stream = pa.BufferReader(content)
    stream = io.BufferedReader(
        pa.CompressedInputStream(raw_stream, "gzip")
        if path.endswith(".gz")
        else raw_stream
    )
    try:
        for line in stream:
            if line.startswith(b"WARC/"):
                yield {"file": path, **_read_next_record(stream)}
            elif line.strip():
                raise ValueError("a record does not start with its version")
    except (OSError, KeyError, ValueError) as error:
        raise ValueError(f"Damaged archive {path}: {error}") from error


def _read_next_record(stream: BinaryIO) -> dict:
    fields, name = {}, None
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t":
            fields[name] += " " + line.strip()
        else:
            raw_name, _, value = line.partition(":")
            fields[name := raw_name.lower()] = value.strip(" \t")
    length = int(fields["content-length"])
    block = stream.read(length)
    if len(block) != length:
        raise ValueError("the last record is cut off")
    if fields.get("content-type", "").startswith("application/http"):
        block = block.partition(b"\r\n\r\n")[2]
    return {
        column: fields.get(name.lower()) for column, name in _HEADER_FIELDS.items()
    } | {"payload": block}


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add ``original``, a struct of ``columns`` from the response storing each record's payload.

    Non-revisit records resolve to themselves. Revisits are joined on ``payload_digest`` to the
    response that sorts first by ``columns``, and get null if there is no match. Pass only narrow
    columns to avoid shuffling payloads. ``records`` is scanned multiple times.
    """
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    keyed_df = records.select(
        F.struct("*").alias("row"),
        "record_type",
        "payload_digest",
        F.struct(*columns).alias("own"),
    )
    revisit_digests = LookupTable(
        keyed_df.filter(is_revisit).select("payload_digest").distinct()
    )
    responses = revisit_digests.join(
        keyed_df.filter("record_type = 'response'"), ["payload_digest"], "left_semi"
    )
    originals = LookupTable(
        responses.groupBy("payload_digest").agg(F.min("own").alias("own"))
    )
    resolved_df = originals.join(
        keyed_df.filter(is_revisit).drop("own"), ["payload_digest"], "left"
    )
    combined_df = keyed_df.filter(~is_revisit).unionByName(resolved_df)
    return unpack_struct(combined_df, "row", {"original": F.col("own")})
