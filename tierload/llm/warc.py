"""Write pages to WARC archives, read their records, and assemble the records into captures.

A crawler logs a capture as several records, possibly in different files: the request, the response
or a revisit of an earlier one, and metadata. The records are linked by WARC-Concurrent-To.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    lit,
    map_entries,
    map_from_entries,
    md5,
    octet_length,
    sha1,
    struct,
    when,
)

from tierload.functions.columns import column
from tierload.llm import warc_format
from tierload.llm.runtime import (
    CHUNK_BYTES,
    broadcast_if_small,
    chunk_bounds,
    map_batches,
)
from tierload.llm.warc_format import (
    CRLF,
    CorruptArchiveError,
    Record,
    format_fields,
    format_record,
)
from tierload.storage import Staging, Storage

CAPTURE_TYPES = ("response", "revisit", "resource")
DAMAGED = "damaged"
PAGE_ID_FIELD = "page-id"

CHUNKS_PER_FILE = 32
UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f]")
HOST_AND_PATH = re.compile(r"(?:[^:/?#]+://([^/?#]*))?([^#]*)")

RECORD_SCHEMA = (
    "file string, record_id string, record_type string, target_uri string, date string, "
    "concurrent_to array<string>, refers_to string, first_line string, "
    "headers map<string, string>, payload_bytes long, payload_digest string, payload binary"
)


def write_warc(
    pages: DataFrame,
    output_dir: str,
    *,
    id_column: str = "page_id",
    url: str = "url",
    payload: str = "html",
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
) -> None:
    """Write each page as a request, a response or revisit, and metadata with the page's id.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the highest
    id gets the response and the others get revisit records. A null payload is written as empty, a
    null URL becomes `about:blank`, and a null id omits `page-id`. Record ids are derived from the
    page, so duplicate rows write duplicate records that are read back as one capture. Other columns
    are ignored.

    `output_dir` must not exist. The gzipped archives use Spark's commit protocol, so task retries
    do not duplicate output. Files keep Spark's names until `add_warc_extensions` is called.
    """
    content = coalesce(column(payload).cast("binary"), lit(b""))
    df = pages.select(
        column(id_column).alias("page_id"),
        coalesce(column(url).cast("string"), lit("about:blank")).alias("url"),
        content.alias("payload"),
    ).withColumn("digest", sha1("payload"))
    df = df.withColumn("seed", md5(concat_ws(" ", "page_id", "digest", "url")))
    is_large = octet_length("payload") >= min_revisit_bytes
    originals = (
        df.filter(is_large)
        .groupBy("digest")
        .agg(
            F.max(struct("page_id", "seed")).alias("original"),
            count("*").alias("copies"),
        )
        .filter("copies > 1")
        .select("digest", col("original.seed").alias("original_seed"))
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def encode_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            sizes = pc.binary_length(batch["payload"]).to_numpy()
            for start, end in chunk_bounds(sizes):
                chunk = batch.slice(start, end - start).to_pylist()
                yield [
                    [
                        _strip_trailing_zero(
                            [_format_page_records(date, **page) for page in chunk]
                        )
                    ]
                ]

    with Staging(pages.sparkSession) as staging:
        joined_df = df.join(
            broadcast_if_small(staging.keep(originals)), "digest", "left"
        )
        is_revisit = col("original_seed") != col("seed")
        joined_df = joined_df.select(
            col("page_id").cast("string"),
            col("url").cast("binary"),
            when(is_revisit, lit(b"")).otherwise(col("payload")).alias("payload"),
            octet_length("payload").alias("size"),
            "digest",
            "seed",
            when(is_revisit, col("original_seed")).alias("original_seed"),
        )
        gzip_members = map_batches(joined_df, "value binary", encode_pages).select(
            col("value").cast("string")
        )
        writer = gzip_members.write.option("maxRecordsPerFile", CHUNKS_PER_FILE)
        writer.text(output_dir, compression="none", lineSep="\0")


def add_warc_extensions(spark: SparkSession, output_dir: str) -> None:
    """Rename written archives to end in `.warc.gz`, for tools that rely on the extension.

    Files are renamed sequentially. On an object store, each rename copies the file.
    """
    storage = Storage(spark)
    for path in storage.glob(f"{output_dir}/part-*.txt"):
        file_system, location = storage.locate(path)
        if not file_system.rename(location, storage.locate(f"{path[:-4]}.warc.gz")[1]):
            raise OSError(f"{path} could not be renamed")


def read_records(spark: SparkSession, path: str, *, payloads: bool = True) -> DataFrame:
    """Read the plain or gzipped archives under `path`, returning one row per record.

    `first_line` and `headers` come from the HTTP message, or from a metadata record's fields. The
    payload length and SHA-1 are computed from the stored bytes, even if `payloads` is false and the
    payload column is null. A corrupt file yields the records before the corruption, followed by a
    `damaged` record with the error in `first_line`. The format is detected from file content, not
    the extension. Each task reads whole files, and Spark rejects files over 2 GB.
    """

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        rows, buffered_bytes = [], 0
        for batch in batches:
            for file, content in zip(batch["path"].to_pylist(), batch["content"]):
                for row, record_bytes in _rows(file, content.as_py(), payloads):
                    rows.append(row)
                    buffered_bytes += record_bytes
                    if buffered_bytes > 4 * CHUNK_BYTES:
                        yield list(zip(*rows))
                        rows, buffered_bytes = [], 0
        if rows:
            yield list(zip(*rows))

    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return map_batches(files.select("path", "content"), RECORD_SCHEMA, parse_files)


def assemble_captures(records: DataFrame) -> DataFrame:
    """Join the output of `read_records` into one nested row per response, revisit or resource.

    Each capture gets `request` and `metadata` structs, which are null if there is no match. With
    several matches, the lowest record id is used. Matching follows WARC-Concurrent-To in either
    direction, and metadata can also match through the request. A revisit gets the referenced
    response as `original`, along with its payload length and digest; these are null if the response
    is missing. Records are deduplicated by id, and those without an id are dropped.

    `records` is scanned several times, so write it to storage first. Each join key is unique on one
    side, and adaptive query execution handles skew from heavily referenced responses.
    """
    records = records.filter(col("record_id").isNotNull())
    record_type = col("record_type")
    concurrent_refs = records.select(
        "record_id", "record_type", explode("concurrent_to").alias("other")
    )
    links = concurrent_refs.select(col("other").alias("capture_id"), "record_id").union(
        concurrent_refs.filter(record_type.isin(*CAPTURE_TYPES)).select(
            "record_id", "other"
        )
    )

    def get_linked_records(type_name: str, links_df: DataFrame) -> DataFrame:
        record_struct = struct(
            "record_id", "first_line", map_entries("headers").alias("headers")
        )
        candidates = records.filter(record_type == type_name).select(
            "record_id", record_struct.alias(type_name)
        )
        return (
            links_df.join(candidates, "record_id")
            .groupBy("capture_id")
            .agg(F.min(type_name).alias(type_name))
        )

    request_links = links.join(
        records.filter(record_type == "request"), "record_id", "left_semi"
    )
    indirect_links = request_links.toDF("other", "capture_id").join(
        concurrent_refs, "other"
    )
    requests = get_linked_records("request", links)
    metadata = get_linked_records(
        "metadata", links.union(indirect_links.select("capture_id", "record_id"))
    )

    captures = records.filter(record_type.isin(*CAPTURE_TYPES)).withColumnRenamed(
        "record_id", "capture_id"
    )
    captures = captures.dropDuplicates(["capture_id"])
    captures = captures.join(requests, "capture_id", "left").join(
        metadata, "capture_id", "left"
    )
    captures = captures.withColumn("request", _with_header_map("request"))
    captures = captures.withColumn("metadata", _with_header_map("metadata"))

    original = struct("capture_id", "target_uri", "date", "metadata")
    responses = captures.filter(record_type != "revisit").select(
        col("capture_id").alias("referred"),
        original.alias("original"),
        struct("payload_bytes", "payload_digest").alias("full"),
    )
    # Give captures without a reference a unique join key to avoid skew from null keys.
    reference = when(record_type == "revisit", col("refers_to"))
    join_key = coalesce(reference, concat(lit(" "), "capture_id"))
    stored_payload_info = struct("payload_bytes", "payload_digest")
    payload_info = when(record_type == "revisit", col("full")).otherwise(
        stored_payload_info
    )
    return captures.join(
        responses, join_key.eqNullSafe(col("referred")), "left"
    ).select(
        "capture_id",
        "record_type",
        "target_uri",
        "date",
        "file",
        payload_info["payload_bytes"].alias("payload_bytes"),
        payload_info["payload_digest"].alias("payload_digest"),
        "request",
        struct("first_line", "headers", "payload").alias("response"),
        "metadata",
        "original",
    )


def _with_header_map(name: str) -> Column:
    return col(name).withField("headers", map_from_entries(f"{name}.headers"))


def _record_id(seed: str, record_index: int) -> str:
    """Build a version 8 (custom) UUID from the page hash and the record index."""
    return f"<urn:uuid:{seed[:8]}-{seed[8:12]}-8{seed[12:15]}-a{record_index:03}-{seed[15:27]}>"


def _format_page_records(
    date: str,
    page_id: str | None,
    url: bytes,
    payload: bytes,
    size: int,
    digest: str,
    seed: str,
    original_seed: str | None,
) -> bytes:
    uri = UNSAFE_IN_URI.sub(lambda match: quote(match[0]), url.decode(errors="replace"))
    host, path = HOST_AND_PATH.match(uri).groups()
    capture_id = _record_id(seed, 0)

    def build_record(
        index: int,
        record_type: str,
        content_type: str,
        block: bytes,
        *extra_fields: tuple,
    ) -> bytes:
        fields = [
            ("WARC-Type", record_type),
            ("WARC-Record-ID", _record_id(seed, index)),
            ("WARC-Date", date),
            ("WARC-Target-URI", uri),
            ("Content-Type", content_type),
        ]
        return format_record([*fields, *extra_fields], block)

    headers = [("Content-Type", "text/html; charset=utf-8"), ("Content-Length", size)]
    response = b"".join([b"HTTP/1.1 200 OK\r\n", format_fields(headers), CRLF, payload])
    request = f"GET {path or '/'} HTTP/1.1\r\nHost: {host or ''}\r\n\r\n".encode()
    payload_fields = [("WARC-Payload-Digest", f"sha1:{digest}")]
    if original_seed:
        payload_fields.append(("WARC-Profile", warc_format.REVISIT_PROFILE))
        payload_fields.append(("WARC-Refers-To", _record_id(original_seed, 0)))
    record_type = "revisit" if original_seed else "response"
    link = ("WARC-Concurrent-To", capture_id)
    metadata = format_fields([(PAGE_ID_FIELD, page_id)])
    return (
        build_record(
            0,
            record_type,
            "application/http; msgtype=response",
            response,
            *payload_fields,
        )
        + build_record(1, "request", "application/http; msgtype=request", request, link)
        + build_record(2, "metadata", "application/warc-fields", metadata, link)
    )


def _strip_trailing_zero(transactions: list[bytes]) -> bytes:
    """Concatenate gzip members and strip the final zero byte, which Spark's text writer restores.

    The writer is configured to end each row with a zero byte. A gzip member ends with its length,
    whose last byte is zero for a small record; if it is not, an empty member is appended first.
    """
    gzip_members = b"".join(transactions)
    if gzip_members[-1]:
        gzip_members += zlib.compress(b"", wbits=warc_format.GZIP_WINDOW)
    return gzip_members[:-1]


def _rows(file: str, content: bytes, payloads: bool) -> Iterator[tuple[tuple, int]]:
    """Yield a row and its estimated size in bytes for each record in an archive."""
    try:
        for record in warc_format.parse_archive(content):
            yield _record_to_row(file, record, payloads), len(record.block) + 500
    except CorruptArchiveError as error:
        yield (
            file,
            None,
            DAMAGED,
            None,
            None,
            [],
            None,
            str(error),
            [],
            None,
            None,
            None,
        ), 0


def _record_to_row(file: str, record: Record, payloads: bool) -> tuple:
    fields = dict(record.fields)
    content_type = fields.get("content-type", "").lower()
    first_line = None
    headers = {}
    payload = record.block
    if content_type.startswith("application/http"):
        first_line, headers, payload = warc_format.split_http(record.block)
    elif content_type.startswith("application/warc-fields"):
        headers = dict(warc_format.parse_fields(record.block))
        payload = b""
    return (
        file,
        fields.get("warc-record-id"),
        fields.get("warc-type"),
        fields.get("warc-target-uri"),
        fields.get("warc-date"),
        [value for name, value in record.fields if name == "warc-concurrent-to"],
        fields.get("warc-refers-to"),
        first_line,
        list(headers.items()),
        len(payload),
        hashlib.sha1(payload).hexdigest(),
        payload if payloads else None,
    )
