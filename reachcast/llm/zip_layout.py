"""Locate the members of a ZIP file using byte-range reads, as supported by object stores.

Only the end of the file, its central directory and a few local headers are read. Both the classic
and ZIP64 formats are supported.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

ReadRange = Callable[[int, int], bytes]

STORED, DEFLATED = 0, 8


class ArchiveError(ValueError):
    """Raised when an archive is invalid or unsupported."""


class _RecordLayout(NamedTuple):
    signature: bytes
    layout: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.layout)

    def unpack(self, data: bytes, offset: int = 0) -> tuple[int, ...]:
        if not data.startswith(self.signature, offset) or offset + self.size > len(
            data
        ):
            raise ArchiveError(
                f"a ZIP record {self.signature!r} is missing or cut short"
            )
        return struct.unpack_from(self.layout, data, offset)


# ZIP record signatures and struct layouts; unused fields are skipped.
_END_OF_CENTRAL_DIRECTORY = _RecordLayout(b"PK\x05\x06", "<10xHIIH")
_ZIP64_LOCATOR = _RecordLayout(b"PK\x06\x07", "<8xQ4x")
_ZIP64_END = _RecordLayout(b"PK\x06\x06", "<32xQQQ")
_DIRECTORY_ENTRY = _RecordLayout(b"PK\x01\x02", "<8xHH4xIIIHHH8xI")
_LOCAL_HEADER = _RecordLayout(b"PK\x03\x04", "<26xHH")

_ZIP64_FIELD = 0x0001
_ZIP64_SENTINEL = 0xFFFFFFFF
_IS_ENCRYPTED, _HAS_UTF8_NAME = 0x0001, 0x0800
_MAX_COMMENT_BYTES = 0xFFFF
_STREAM_BYTES = 1 << 20


class Member(NamedTuple):
    """A central directory entry."""

    name: str
    method: int
    crc: int
    size: int
    stored_size: int
    header_offset: int


def list_members(read_range: ReadRange, file_size: int) -> list[Member]:
    """List the central directory entries. ``read_range(offset, length)`` returns file bytes."""
    n_entries, size, offset = _locate_central_directory(read_range, file_size)
    if offset + size > file_size:
        raise ArchiveError("the ZIP directory lies beyond the end of the file")
    directory = read_range(offset, size)
    pos = 0
    members = []
    for _ in range(n_entries):
        flags, method, crc, stored_size, size, *lengths, header_offset = (
            _DIRECTORY_ENTRY.unpack(directory, pos)
        )
        name_start = pos + _DIRECTORY_ENTRY.size
        extra_start = name_start + lengths[0]
        pos = name_start + sum(lengths)
        name = directory[name_start:extra_start].decode(
            "utf-8" if flags & _HAS_UTF8_NAME else "cp437"
        )
        if flags & _IS_ENCRYPTED:
            raise ArchiveError(f"{name} is encrypted")
        extra = directory[extra_start : extra_start + lengths[1]]
        members.append(
            Member(
                name,
                method,
                crc,
                *_apply_zip64_extra([size, stored_size, header_offset], extra),
            )
        )
    return members


def get_data_offset(read_range: ReadRange, member: Member) -> int:
    """Return a member's data offset. Its local header and directory entry may differ in length."""
    header_size = _LOCAL_HEADER.size
    return (
        member.header_offset
        + header_size
        + sum(_LOCAL_HEADER.unpack(read_range(member.header_offset, header_size)))
    )


def stream_member(read_range: ReadRange, member: Member) -> Iterator[bytes]:
    """Yield a stored or deflated member's content in chunks, then verify its CRC."""
    if member.method not in (STORED, DEFLATED):
        raise ArchiveError(
            f"{member.name} has the unknown compression method {member.method}"
        )
    start = get_data_offset(read_range, member)
    decompressor = zlib.decompressobj(-zlib.MAX_WBITS)
    crc = 0
    for offset in range(0, member.stored_size, _STREAM_BYTES):
        chunk = read_range(
            start + offset, min(_STREAM_BYTES, member.stored_size - offset)
        )
        chunk = decompressor.decompress(chunk) if member.method == DEFLATED else chunk
        crc = zlib.crc32(chunk, crc)
        yield chunk
    if crc != member.crc:
        raise ArchiveError(f"{member.name} fails its CRC check")


def _locate_central_directory(read_range: ReadRange, file_size: int) -> tuple[int, ...]:
    """Read the central directory's entry count, size and offset from its end record."""
    end_size = _END_OF_CENTRAL_DIRECTORY.size
    locator_size = _ZIP64_LOCATOR.size
    tail_size = min(file_size, locator_size + end_size + _MAX_COMMENT_BYTES)
    tail = read_range(file_size - tail_size, tail_size)
    # The trailing archive comment may also contain the signature.
    pos = max(len(tail) - end_size + len(_END_OF_CENTRAL_DIRECTORY[0]), 0)
    while (pos := tail.rfind(_END_OF_CENTRAL_DIRECTORY[0], 0, pos)) >= 0:
        *directory_info, comment_length = _END_OF_CENTRAL_DIRECTORY.unpack(tail, pos)
        if pos + end_size + comment_length == len(tail):
            break
    else:
        raise ArchiveError("there is no ZIP directory")
    if pos < locator_size or not tail.startswith(_ZIP64_LOCATOR[0], pos - locator_size):
        return tuple(directory_info)
    [offset] = _ZIP64_LOCATOR.unpack(tail, pos - locator_size)
    return _ZIP64_END.unpack(read_range(offset, _ZIP64_END.size))


def _apply_zip64_extra(values: list[int], extra: bytes) -> list[int]:
    """Replace each 32-bit overflow sentinel with the next value from the ZIP64 extra field."""
    zip64_values, pos = [], 0
    while pos + 4 <= len(extra):
        header_id, length = struct.unpack_from("<HH", extra, pos)
        if header_id == _ZIP64_FIELD:
            field = extra[pos + 4 : pos + 4 + length]
            zip64_values = list(struct.unpack_from(f"<{len(field) // 8}Q", field))
        pos += 4 + length
    if values.count(_ZIP64_SENTINEL) > len(zip64_values):
        raise ArchiveError("a ZIP64 field is missing or cut short")
    return [
        zip64_values.pop(0) if value == _ZIP64_SENTINEL else value for value in values
    ]
