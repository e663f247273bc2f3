"""Serialise and parse WARC 1.1 (ISO 28500) records."""

from __future__ import annotations

import gzip
import io
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

CRLF = b"\r\n"
GZIP_MAGIC = b"\x1f\x8b"
GZIP_WINDOW = 31
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisits/identical-payload-digest"


class CorruptArchiveError(ValueError):
    """Raised when the input is truncated or is not a valid WARC archive."""


class Record(NamedTuple):
    """A parsed WARC record. Field names are lowercase and may repeat."""

    fields: list[tuple[str, str]]
    block: bytes


def format_fields(fields: Iterable[tuple[str, object]]) -> bytes:
    return "".join(
        f"{name}: {value}\r\n" for name, value in fields if value is not None
    ).encode()


def parse_fields(lines: bytes) -> list[tuple[str, str]]:
    """Parse `name: value` fields, unfolding continuation lines and skipping lines with no colon."""
    text = lines.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    pairs = (line.partition(":") for line in text.split("\n"))
    return [
        (name.strip().lower(), value.strip()) for name, colon, value in pairs if colon
    ]


def format_record(fields: Iterable[tuple[str, object]], block: bytes) -> bytes:
    """Serialise a record as a separate gzip member, so that readers can seek to any record."""
    header = format_fields([*fields, ("Content-Length", len(block))])
    return zlib.compress(
        b"".join([b"WARC/1.1\r\n", header, CRLF, block, CRLF, CRLF]), 1, GZIP_WINDOW
    )


def parse_archive(content: bytes) -> Iterator[Record]:
    """Yield the records of a plain or gzipped archive, decompressing one at a time."""
    stream = io.BytesIO(content)
    if content.startswith(GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        while line := stream.readline():
            if not line.strip():
                continue
            if not line.startswith(b"WARC/"):
                raise CorruptArchiveError(f"a record begins with {line[:20]!r}")
            header_lines = []
            while (line := stream.readline()).strip():
                header_lines.append(line)
            fields = parse_fields(b"".join(header_lines))
            length = dict(fields).get("content-length", "")
            if not length.isdecimal() or len(block := stream.read(int(length))) < int(
                length
            ):
                raise CorruptArchiveError("a record is cut off or has no length")
            yield Record(fields, block)
    except (EOFError, OSError, zlib.error) as error:
        raise CorruptArchiveError(str(error)) from error


def split_http(block: bytes) -> tuple[str, dict[str, str], bytes]:
    """Split an HTTP message into its start line, headers and payload, decoding a chunked body."""
    head, _, body = block.partition(CRLF + CRLF)
    first_line, _, header_lines = head.partition(CRLF)
    headers = dict(parse_fields(header_lines))
    if headers.get("transfer-encoding", "").lower() == "chunked":
        body = _decode_chunked_body(body)
    return first_line.decode(errors="replace"), headers, body


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode chunked transfer encoding, returning the body unchanged if it cannot be parsed.

    Some crawlers decode the body but keep the Transfer-Encoding header.
    """
    stream, chunks = io.BytesIO(body), []
    try:
        while size := int(stream.readline().split(b";")[0], 16):
            chunks.append(stream.read(size))
            stream.readline()
    except (ValueError, OverflowError):
        return body
    return b"".join(chunks)
