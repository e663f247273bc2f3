"""Tests for WARC reading and writing. The archives are synthetic, some deliberately corrupted."""

import gzip
import hashlib

from pyspark.sql.functions import col, lit, sha1

from tests.support import to_multiset, create_df
from tierload.llm import warc

PAGES_SCHEMA = "page_id long, url string, html string"


def record(record_type, record_id, block=b"", *extra_headers):
    content_type = "warc-fields" if record_type == "metadata" else "http"
    headers = [
        f"WARC-Type: {record_type}",
        f"warc-record-id: <{record_id}>",
        *extra_headers,
    ]
    headers += [
        f"Content-Type: application/{content_type}",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(["WARC/1.0", *headers, "", ""]).encode() + block + b"\r\n\r\n"


def load_captures(spark, warc_dir):
    return warc.assemble_captures(warc.read_records(spark, str(warc_dir)))


def test_pages_round_trip_and_large_duplicates_become_revisits(spark, tmp_path):
    large_html = "é" * 500
    small_html = "é" * 499 + "x"
    warc_like_payload = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\0"
    pages = [
        *((n, f"http://a.example/{n}", large_html) for n in (1, 3, 3, 2)),
        *((n, "http://a.example/a b\r\nWARC-Type: x", small_html) for n in (4, 5)),
        (6, None, None),
        (7, "", warc_like_payload),
        (8, "urn:long", "long " * 4_000_000),
        (None, "http://a.example/", "no id"),
    ]
    input_df = create_df(spark, PAGES_SCHEMA, pages).withColumn("digest", lit("own"))
    warc.write_warc(input_df, str(tmp_path / "out"))

    result = load_captures(spark, tmp_path / "out").select(
        col("metadata.headers")["page-id"].cast("long"),
        "record_type",
        col("original.metadata.headers")["page-id"].cast("long"),
        "payload_bytes",
        "payload_digest",
        sha1("response.payload"),
        col("request.first_line").startswith("GET "),
    )

    def build_expected_row(page_id, html):
        payload = (html or "").encode()
        is_revisit = page_id in (1, 2)
        digest = hashlib.sha1(payload).hexdigest()
        stored_digest = hashlib.sha1().hexdigest() if is_revisit else digest
        record_type, original_page_id = (
            ("revisit", 3) if is_revisit else ("response", None)
        )
        return (
            page_id,
            record_type,
            original_page_id,
            len(payload),
            digest,
            stored_digest,
            True,
        )

    assert to_multiset(result) == to_multiset(
        {build_expected_row(page_id, html) for page_id, _, html in pages}
    )
    warc.add_warc_extensions(spark, str(tmp_path / "out"))
    files = list((tmp_path / "out").glob("*.warc.gz"))
    decompressed = b"".join(gzip.decompress(file.read_bytes()) for file in files)
    assert decompressed.startswith(b"WARC/1.1\r\n") and decompressed.count(
        b"WARC-Record-ID"
    ) == 3 * len(pages)


def test_joins_records_across_files_regardless_of_reference_direction(spark, tmp_path):
    chunked_response = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n2\r\nab\r\n1\r\nc\r\n0\r\n\r\n"
    concurrent_ids = "nothing", "two"
    (tmp_path / "a.warc").write_bytes(
        record("warcinfo", "info")
        + record("response", "one", chunked_response, "WARC-Concurrent-To:\r\n <ask>")
        + record("request", "stray", b"GET /stray", "WARC-Concurrent-To: <nothing>")
        + record("revisit", "lost", b"", "WARC-Refers-To: <elsewhere>")
    )
    (tmp_path / "b.warc.gz").write_bytes(
        gzip.compress(
            record("request", "ask", b"GET /one")
            + record("metadata", "note", b"via: link\r\n", "WARC-Concurrent-To: <ask>")
            + record("revisit", "two", b"", "WARC-Refers-To: <one>")
            + record("request", "z", b"GET /z", "WARC-Concurrent-To: <two>")
            + record(
                "request",
                "y",
                b"GET /y",
                *(f"WARC-Concurrent-To: <{record_id}>" for record_id in concurrent_ids),
            )
        )
    )
    columns = (
        "capture_id",
        "request.first_line",
        "metadata.headers.via",
        "payload_bytes",
    )
    assert to_multiset(load_captures(spark, tmp_path), *columns) == to_multiset(
        [
            ("<one>", "GET /one", "link", 3),
            ("<two>", "GET /y", None, 3),
            ("<lost>", *[None] * 3),
        ]
    )


def test_reports_corruption_and_skips_only_rest_of_file(spark, tmp_path):
    valid_record = record("response", "one", b"HTTP/1.1 200 OK\r\n\r\nbody")
    (tmp_path / "cut.warc").write_bytes(valid_record + valid_record[:-9])
    (tmp_path / "cut.warc.gz").write_bytes(gzip.compress(valid_record)[:40])
    (tmp_path / "junk").write_bytes(b"no archive")
    record_type_counts = to_multiset(
        warc.read_records(spark, str(tmp_path)), "record_type"
    )
    assert record_type_counts == {("response",): 1, ("damaged",): 3}


def test_empty_input_produces_no_captures(spark, tmp_path):
    warc.write_warc(create_df(spark, PAGES_SCHEMA, []), str(tmp_path / "out"))
    assert load_captures(spark, tmp_path / "out").isEmpty()
