"""Serialize and parse individual WARC records (ISO 28500) and their CDXJ index lines."""

from __future__ import annotations

import base64
import hashlib
import json
import zlib
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

from reachcast.llm.zip_layout import ArchiveError

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_GZIP_WBITS = zlib.MAX_WBITS | 16
_GZIP_SIGNATURE = b"\x1f\x8b"
_BLANK_LINE = b"\r\n\r\n"
_LINE_BREAK_ESCAPES = {ord("\r"): "%0D", ord("\n"): "%0A"}


class Record(NamedTuple):
    """A parsed WARC record, with header fields keyed by lowercase name."""

    fields: dict[str, str]
    status: int | None
    content_type: str | None
    payload: bytes


def payload_digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest used by web archives."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def pack_record(fields: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Serialize a record as an independently readable gzip member, omitting null fields."""
    fields = {**fields, "Content-Length": len(block)}
    non_null_fields = (
        (name, value) for name, value in fields.items() if value is not None
    )
    lines = (
        f"{name}: {value}".translate(_LINE_BREAK_ESCAPES)
        for name, value in non_null_fields
    )
    header = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(
        b"".join([header, _BLANK_LINE, block, _BLANK_LINE]), level, _GZIP_WBITS
    )


def parse_record(data: bytes) -> Record:
    """Parse one optionally gzipped record, splitting an HTTP response into headers and payload."""
    if data.startswith(_GZIP_SIGNATURE):
        data = zlib.decompress(data, _GZIP_WBITS)
    version, fields, remainder = _split_message(data)
    length = fields.get("content-length", "")
    if (
        not version.startswith("WARC/")
        or not length.isdecimal()
        or int(length) > len(remainder)
    ):
        raise ArchiveError("there is no whole WARC record")
    block = remainder[: int(length)]
    content_type = fields.get("content-type")
    if not block.startswith(b"HTTP/") or not (content_type or "").startswith(
        "application/http"
    ):
        return Record(fields, None, content_type, block)
    status_line, headers, body = _split_message(block)
    status = status_line.partition(" ")[2][:3]
    if "chunked" in headers.get("transfer-encoding", "").lower():
        body = b"".join(_decode_chunked_body(body))
    status_code = int(status) if status.isdecimal() else None
    return Record(fields, status_code, headers.get("content-type"), body)


def format_index_line(
    key: str, timestamp: str, metadata: Mapping[str, object]
) -> bytes:
    """Format one CDXJ index line."""
    return f"{key} {timestamp} {json.dumps(metadata)}\n".encode()


def parse_index_entries(chunks: Iterable[bytes], is_compressed: bool) -> Iterator[dict]:
    """Yield the JSON metadata of each entry in a CDXJ index streamed as byte chunks."""
    for line in _iter_lines(_decompress_stream(chunks) if is_compressed else chunks):
        if line.strip() and not line.startswith(b"!"):
            yield json.loads(line.split(b" ", 2)[-1])


def _split_message(data: bytes) -> tuple[str, dict[str, str], bytes]:
    header, _, body = data.partition(_BLANK_LINE)
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    start_line, *lines = unfolded.split("\r\n")
    pairs = (line.partition(":") for line in lines)
    return (
        start_line,
        {name.lower(): value.strip(" \t") for name, _, value in pairs},
        body,
    )


def _decode_chunked_body(body: bytes) -> Iterator[bytes]:
    offset = 0
    while (end := body.find(b"\r\n", offset)) > offset:
        if (size := int(body[offset:end].split(b";")[0], 16)) <= 0:
            return
        yield body[end + 2 : end + 2 + size]
        offset = end + size + 4


def _decompress_stream(chunks: Iterable[bytes]) -> Iterator[bytes]:
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    for chunk in chunks:
        while chunk:
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
            if decompressor.eof:
                decompressor = zlib.decompressobj(_GZIP_WBITS)


def _iter_lines(chunks: Iterable[bytes]) -> Iterator[bytes]:
    remainder = b""
    for chunk in chunks:
        *lines, remainder = (remainder + chunk).split(b"\n")
        yield from lines
    yield remainder
