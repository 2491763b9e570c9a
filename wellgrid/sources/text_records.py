"""Read delimited text files as records, splitting only on line breaks outside quotes.

Tasks read the splits of a file in parallel and store them as blocks of lines. Whether a block
starts inside quotes depends on all preceding blocks, but each block can only preserve, toggle or
set that state. Blocks are therefore scanned for both initial states, and one small metadata row per
block is used to resolve the actual state. The only text shuffled is headers and records that span
blocks.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from wellgrid import storage
from wellgrid.functions import delimited
from wellgrid.operators.lookup import LookupTable
from wellgrid.runtime import SPARK_ERRORS, get_error_message
from wellgrid.sources.binary_files import file_name_from_uri

# Marker, checksum and temporary files that Spark, Hadoop and this library write next to their output.
_MARKER_FILE_PATTERN = re.compile(
    r"_SUCCESS|_FINISHED|_temporary|_WELLGRID_OUTPUT.*|\..*\.crc"
)
# Names that Spark's reader skips, or that Hadoop parses as a URI.
_UNREADABLE_NAME_PATTERN = re.compile(r"^[_.]|:")
_SPLIT_KEYS = ["part", "offset"]
_BLOCK_KEYS = ["part", "line_id"]
_BLOCK_BYTES = 2**18
_BLOCK_SCHEMA = "file_name string, part long, offset long, line_no long, line_count long, text binary"
# Cap the row group size: a reader may buffer a whole row group, however well its blocks compress.
_BLOCK_WRITE_OPTIONS = {"compression": "zstd", "parquet.block.row.count.limit": 32}


def read_records(
    spark: SparkSession,
    folder: str,
    should_list: Callable[[str], bool],
    should_read: Callable[[str], bool],
) -> tuple[DataFrame, DataFrame]:
    """Return the files matching ``should_list`` and the records of those matching ``should_read``.

    Files have ``file_name``, ``header_line`` and, if unreadable, a ``problem``. Records exclude the
    header and have ``line_id``, ``file_name`` and ``raw_line``. A folder named like a file, such as
    Spark's CSV output, is treated as one file whose part files each have a header.
    """
    entries = {
        name: is_folder
        for name, is_folder in storage.list_folder(spark, folder).items()
        if should_list(name) and not _MARKER_FILE_PATTERN.fullmatch(name)
    }
    read_errors: dict[str, str] = {}

    def materialize_blocks(names: list[str]) -> DataFrame:
        """Materialize all files in one pass; on error, bisect to isolate the unreadable ones."""
        try:
            blocks = _blocks(_read_lines(spark, folder, {n: entries[n] for n in names}))
            return storage.materialize(blocks, "text-blocks", **_BLOCK_WRITE_OPTIONS)
        except SPARK_ERRORS as error:
            if not names:
                raise
            if len(names) == 1:
                read_errors[names[0]] = f"it cannot be read: {get_error_message(error)}"
                return materialize_blocks([])
            return materialize_blocks(names[::2]).union(materialize_blocks(names[1::2]))

    blocks = materialize_blocks([name for name in entries if should_read(name)])
    boundaries = LookupTable(_find_record_boundaries(blocks))
    unclosed_quote_files = (
        boundaries.rows.filter("unclosed").select("file_name").distinct()
    )
    blocks = boundaries.join(blocks, ["file_name", *_BLOCK_KEYS]).filter("NOT unclosed")
    merged_records = storage.materialize(
        _merge_record_fragments(blocks), "joined-records"
    )
    header_lines = merged_records.filter("line_id IS NULL").groupBy("file_name")

    file_listing = pa.table(
        {"file_name": list(entries), "problem": list(map(read_errors.get, entries))}
    )
    files = (
        spark.createDataFrame(file_listing, "file_name string, problem string")
        .join(header_lines.agg(F.expr("max(raw_line) AS line")), "file_name", "left")
        .join(
            unclosed_quote_files.selectExpr(
                "file_name", "'a quote never closes' AS open"
            ),
            "file_name",
            "left",
        )
        .selectExpr(
            "file_name",
            "coalesce(line, X'') AS header_line",
            "nvl(problem, open) AS problem",
        )
    )
    records = _extract_complete_records(blocks).unionByName(
        merged_records.filter("line_id IS NOT NULL")
    )
    return storage.checkpoint(files), records


def _read_lines(
    spark: SparkSession, folder: str, entries: dict[str, bool]
) -> DataFrame:
    """Read each line as bytes with a trailing line feed, preserving order within each split."""

    def scan_files(names: list[str], file_name: Column) -> DataFrame:
        paths = (storage.join_path(folder, name) for name in names)
        if any(map(_UNREADABLE_NAME_PATTERN.search, names)):
            paths = (storage.copy_to_scratch(spark, path) for path in paths)
        escaped_paths = [re.sub(r"([\\*?\[\]{}])", r"\\\1", path) for path in paths]
        return spark.read.text(escaped_paths, lineSep="\n").select(
            file_name.alias("file_name"),
            F.expr("xxhash64(_metadata.file_path) AS part"),
            F.expr("_metadata.file_block_start AS offset"),
            F.expr("binary(value) || X'0A' AS line"),
        )

    separate_scan_names = [
        name
        for name, is_folder in entries.items()
        if is_folder or _UNREADABLE_NAME_PATTERN.search(name)
    ]
    scans = [scan_files([name], F.lit(name)) for name in separate_scan_names]
    scans.append(
        scan_files(
            sorted(entries.keys() - separate_scan_names),
            file_name_from_uri("_metadata.file_path"),
        )
    )
    return reduce(DataFrame.union, scans)


def _blocks(lines: DataFrame) -> DataFrame:
    """Group lines into blocks and find where each block's first and last records end.

    The positions are computed for both initial states: outside and inside quotes. A block's
    ``line_id`` is that of its first line.
    """

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        line_no = 0
        for batch in batches:
            block_ids = (
                np.cumsum(pc.binary_length(batch["line"]).to_numpy()) // _BLOCK_BYTES
            )
            is_boundary = np.diff(
                [block_ids, *(batch[name].to_numpy() for name in _SPLIT_KEYS)]
            ).any(axis=0)
            starts = [0, *(np.flatnonzero(is_boundary) + 1).tolist()]
            block_lines = pa.ListArray.from_arrays([*starts, len(batch)], batch["line"])
            texts = pc.binary_join(block_lines, pa.scalar(b"", batch["line"].type))
            # A bare carriage return also counts as a line terminator.
            line_counts = [
                t.count(b"\n") + t.count(b"\r") - t.count(b"\r\n")
                for t in texts.to_pylist()
            ]
            *line_numbers, line_no = accumulate(line_counts, initial=line_no)
            split_columns = {
                name: batch[name].take(starts) for name in ("file_name", *_SPLIT_KEYS)
            }
            yield pa.record_batch(
                split_columns
                | dict(line_no=line_numbers, line_count=line_counts, text=texts)
            )

    unquoted_sql = _decode_latin1_sql("text")
    quoted_sql = f"""('"' || {unquoted_sql})"""
    return lines.mapInArrow(build_blocks, _BLOCK_SCHEMA).selectExpr(
        "* EXCEPT (line_no)",
        "shiftleft(bigint(spark_partition_id()), 33) + line_no AS line_id",
        "length(text) AS size",
        f"{delimited.find_record_end(unquoted_sql)} AS first_out",
        f"{delimited.find_record_end(unquoted_sql, last=True)} AS last_out",
        f"{delimited.find_record_end(quoted_sql)} - 1 AS first_in",
        f"{delimited.find_record_end(quoted_sql, last=True)} - 1 AS last_in",
    )


def _decode_latin1_sql(binary_sql: str) -> str:
    """Build SQL to decode bytes as Latin-1: one character per byte, whatever the real encoding."""
    return f"decode({binary_sql}, 'ISO-8859-1')"


def _accumulate_quote_state(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Convert ``opens`` and ``stays`` from per-block to cumulative quote state transitions.

    They indicate whether the text ends inside quotes when it starts outside them (``opens``) or
    inside them (``stays``).
    """
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    flipped = F.count_if(F.expr("opens AND NOT stays")).over(running_window) % 2 == 1
    anchor = F.last(
        F.expr("if(opens = stays, opens != flipped, NULL)"), ignorenulls=True
    ).over(running_window)
    end_states = {
        "opens": F.expr("nvl(anchor, false) != flipped"),
        "stays": F.expr("nvl(anchor, true) != flipped"),
    }
    cumulative_df = (
        transitions.withColumn("flipped", flipped)
        .withColumn("anchor", anchor)
        .withColumns(end_states)
    )
    return cumulative_df.drop("flipped", "anchor")


def _find_record_boundaries(blocks: DataFrame) -> DataFrame:
    """Find the ``start`` and ``stop`` offsets of the complete records in each block.

    Bytes after ``stop`` begin the record with ID ``begun``. Bytes before ``start`` continue the
    record with ID ``carried``, or the header if that is null. ``unclosed`` flags part files that
    end inside quotes.
    """
    part_window = Window.partitionBy("part").orderBy("offset", "line_id")
    preceding_window = part_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = part_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    transitions = blocks.selectExpr(
        "* EXCEPT (text)",
        "NOT last_out <=> size AS opens",
        "NOT last_in <=> size AS stays",
    )
    start_sql = (
        "CASE WHEN inside IS NULL THEN first_out WHEN inside THEN first_in ELSE 0 END"
    )
    return (
        _accumulate_quote_state(transitions, part_window)
        .withColumn("inside", F.lag("opens").over(part_window))
        .withColumn("start", F.expr(f"nvl({start_sql}, size)"))
        .withColumn("stop", F.expr("greatest(start, if(inside, last_in, last_out))"))
        .withColumn("begun", F.expr("if(stop < size, line_id + line_count - 1, NULL)"))
        .withColumn("carried", F.last("begun", ignorenulls=True).over(preceding_window))
        .withColumn("unclosed", F.last("opens").over(full_window))
        .select(
            "file_name", *_BLOCK_KEYS, "start", "stop", "begun", "carried", "unclosed"
        )
    )


def _extract_complete_records(blocks: DataFrame) -> DataFrame:
    """Extract the records that are fully contained in a single block."""
    records_sql = delimited.split_records(
        _decode_latin1_sql("substring(text, start + 1, stop - start)")
    )
    exploded_df = blocks.selectExpr(
        "line_id", "file_name", f"posexplode({records_sql}) AS (n, record)"
    )
    return exploded_df.selectExpr(
        "line_id + n AS line_id",
        "file_name",
        "encode(record, 'ISO-8859-1') AS raw_line",
    )


def _merge_record_fragments(blocks: DataFrame) -> DataFrame:
    """Reassemble records that span blocks, and each part file's header with a null ``line_id``."""
    fragments_sql = (
        "carried, substring(text, 1, start), begun, substring(text, stop + 1)"
    )
    sorted_fragments_sql = (
        "sort_array(collect_list(struct(offset, line_id, piece))).piece"
    )
    eol_length_sql = r"if(endswith(line, '\r\n'), 2, 1)"
    raw_line_sql = (
        f"encode(left(line, length(line) - {eol_length_sql}), 'ISO-8859-1') AS raw_line"
    )
    return (
        blocks.selectExpr(
            "file_name",
            "offset",
            *_BLOCK_KEYS,
            f"stack(2, {fragments_sql}) AS (record_id, piece)",
        )
        .filter("length(piece) > 0")
        .withColumn("piece", F.expr(_decode_latin1_sql("piece")))
        .groupBy("file_name", "part", "record_id")
        .agg(F.expr(f"array_join({sorted_fragments_sql}, '') AS line"))
        .selectExpr("record_id AS line_id", "file_name", raw_line_sql)
    )
