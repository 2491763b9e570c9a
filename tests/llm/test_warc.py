import gzip
import hashlib
import zlib
from datetime import UTC, datetime

import pytest

from tests.compare import assert_same_rows, read_table_rows
from tests.llm.texts import with_conflicting_columns
from wellgrid.llm import queries, warc
from wellgrid.llm.corpus import SCHEMAS

# Synthetic payloads. FORGED mimics the boundary between two WARC records.
COMMON = "é" * 50
FORGED = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00" * 4


def round_trip_archives(spark, rows, tmp_path, **options):
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMAS["pages"]), "payload", "record_type"
    )
    warc.write_archives(
        warc.deduplicate_payloads(pages_df), str(tmp_path / "archives"), **options
    )
    return warc.read_archives(spark, str(tmp_path / "archives"))


@pytest.mark.usefixtures("at_both_scales")
def test_round_trip_deduplicates_and_restores_payloads(spark, tmp_path):
    cases = [
        ((3, "http://a/3", COMMON), "response", 3),
        ((3, "http://a/3", COMMON), "revisit", 3),
        ((None, "http://a/0", COMMON), "revisit", 3),
        *(((i, f"http://a/{i}", COMMON), "revisit", 3) for i in range(100, 160)),
        *(((i, None, COMMON[:-1] + "e"), "response", i) for i in (4, 4, 5)),
        ((6, "http://a/6", None), "response", 6),
        ((7, "http://a/7", ""), "response", 7),
        ((8, "http://a/8\r\nWARC-Type: revisit", FORGED), "response", 8),
        ((9, "http://a/9", FORGED), "revisit", 8),
        ((10, "http://a/10", "x" * (2**24 + 1)), "response", 10),
    ]
    records_df = round_trip_archives(
        spark, [row for row, *_ in cases], tmp_path, records_per_file=25
    )
    resolved_df = warc.resolve_revisits(records_df, "page_id", "record_id", "payload")
    expected = [
        (
            i,
            record_type,
            original_id,
            hashlib.md5((html or "").encode()).hexdigest(),
            True,
        )
        for (i, _, html), record_type, original_id in cases
    ]
    valid_reference_expr = (
        "if(record_type = 'revisit', refers_to = original.record_id AND length(payload) = 0, "
        "refers_to IS NULL)"
    )
    assert_same_rows(
        resolved_df.selectExpr(
            "page_id",
            "record_type",
            "original.page_id",
            "md5(original.payload)",
            valid_reference_expr,
        ),
        expected,
    )
    assert records_df.select("record_id").distinct().count() == len(cases)


def test_each_record_is_a_gzip_member_with_standard_headers(spark, tmp_path):
    rows = [(1, "http://a/x y", COMMON), (2, "http://a/2", COMMON)]
    round_trip_archives(spark, rows, tmp_path, date=datetime(2024, 3, 1, tzinfo=UTC))
    headers_by_type = {}
    for file in (tmp_path / "archives").glob("*.warc.gz"):
        remaining = file.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            header, _, block = decompressor.decompress(remaining).partition(b"\r\n\r\n")
            version, *lines = header.decode().split("\r\n")
            fields = dict(line.split(": ", 1) for line in lines)
            remaining = decompressor.unused_data
            assert (
                version == "WARC/1.1"
                and block[int(fields["Content-Length"]) :] == b"\r\n\r\n"
            )
            headers_by_type[fields["WARC-Type"]] = fields
    response = headers_by_type["response"]
    revisit = headers_by_type["revisit"]
    assert (
        response["WARC-Target-URI"]
        == revisit["WARC-Refers-To-Target-URI"]
        == "http://a/x%20y"
    )
    assert (
        response["WARC-Date"]
        == revisit["WARC-Refers-To-Date"]
        == "2024-03-01T00:00:00Z"
    )
    assert (
        revisit["WARC-Payload-Digest"]
        == f"sha256:{hashlib.sha256(COMMON.encode()).hexdigest()}"
    )
    assert (
        revisit["WARC-Profile"].endswith("identical-payload-digest")
        and "WARC-Profile" not in response
    )


def test_handles_external_archives_orphan_revisits_and_truncated_files(spark, tmp_path):
    warcinfo_record = (
        b"WARC/1.0\r\nwarc-type: warcinfo\r\nWARC-Record-ID: <a\r\n b>\r\n"
        b"content-length: 2\r\n\r\nhi\r\n\r\n"
    )
    orphan_revisit = (
        b"WARC/1.0\r\nWARC-Type: revisit\r\nWARC-Payload-Digest: sha1:X\r\n"
        b"Content-Length: 0\r\n\r\n\r\n\r\n"
    )
    (tmp_path / "plain.warc").write_bytes(warcinfo_record)
    (tmp_path / "packed.warc.gz").write_bytes(gzip.compress(orphan_revisit))
    resolved_df = warc.resolve_revisits(
        warc.read_archives(spark, str(tmp_path)), "payload"
    )
    expected = [("warcinfo", "<a b>", b"hi"), ("revisit", None, None)]
    assert_same_rows(
        resolved_df.select("record_type", "record_id", "original.payload"), expected
    )

    # This file is deliberately truncated.
    (tmp_path / "cut.warc").write_bytes(warcinfo_record[:-5])
    with pytest.raises(Exception, match="Damaged archive .*cut.warc"):
        warc.read_archives(spark, str(tmp_path)).collect()


def test_empty_input_produces_no_records(spark, tmp_path):
    assert (
        warc.resolve_revisits(
            round_trip_archives(spark, [], tmp_path), "page_id"
        ).collect()
        == []
    )


def test_query_lists_all_pages_and_marks_duplicates_as_revisits(
    spark, data_dir, tmp_path
):
    pages = [
        (row["page_id"], row["url"], row["html"])
        for row in read_table_rows(data_dir, "pages")
    ]
    pages += [(-1 - i, url, html) for i, url, html in pages[:20]]
    spark.createDataFrame(pages, SCHEMAS["pages"]).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    first_id_by_payload, expected = {}, []
    for i, _, html in sorted(pages):
        payload = (html or "").encode()
        original_id = (
            first_id_by_payload.setdefault(payload, i) if len(payload) >= 100 else i
        )
        type_and_reference = (
            ("response", None) if original_id == i else ("revisit", original_id)
        )
        expected.append(
            (i, len(payload), hashlib.sha256(payload).hexdigest(), *type_and_reference)
        )
    assert_same_rows(queries.archived_pages(spark, str(tmp_path)), expected)
