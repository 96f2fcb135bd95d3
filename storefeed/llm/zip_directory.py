"""Locate and read ZIP archive members using a few small range reads (PKWARE APPNOTE, section 4.3)."""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from struct import calcsize, unpack_from
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8


class _Layout(NamedTuple):
    """A ZIP record's signature and the struct format of its fixed-size part, skipping unused fields."""

    signature: bytes
    fields: str

    @property
    def size(self) -> int:
        return calcsize(self.fields)


_END = _Layout(b"PK\x05\x06", "<4x H 4x H I I H")
_LOCATOR_64 = _Layout(b"PK\x06\x07", "<8x Q 4x")
_END_64 = _Layout(b"PK\x06\x06", "<16x I 12x Q Q Q")
_ENTRY = _Layout(b"PK\x01\x02", "<8x H H 8x I I H H H 8x I")
_LOCAL_HEADER = _Layout(b"PK\x03\x04", "<26x H H")

_MAX_COMMENT_LENGTH = 0xFFFF
_SEE_ZIP64, _ZIP64_FIELD = 0xFFFFFFFF, 1
_ENCRYPTED, _UTF8_NAME = 0x1, 0x800
_CHUNK_BYTES = 2**20


class ArchiveError(ValueError):
    """Raised when an archive or one of its records is corrupt or cannot be read in place."""


class ZipMember(NamedTuple):
    """A ZIP entry whose ``size`` compressed bytes follow the local header at offset ``header``."""

    name: str
    method: int
    header: int
    size: int


def read_directory(file: pa.NativeFile) -> dict[str, ZipMember]:
    """Parse the central directory, including any ZIP64 records, and return the members by name."""
    entry_count, size, start = _locate_directory(file)
    directory = file.read_at(size, start)
    offset = 0
    members = {}
    for _ in range(entry_count):
        (
            flags,
            method,
            compressed_size,
            raw_size,
            name_size,
            extra_size,
            comment_size,
            header,
        ) = _unpack(_ENTRY, directory, offset)
        offset += _ENTRY.size + name_size
        name = directory[offset - name_size : offset].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise ArchiveError(f"{name} is encrypted")
        _, compressed_size, header = _apply_zip64_extra(
            [raw_size, compressed_size, header], directory[offset : offset + extra_size]
        )
        members[name] = ZipMember(name, method, header, compressed_size)
        offset += extra_size + comment_size
    return members


def get_data_offset(file: pa.NativeFile, member: ZipMember) -> int:
    """Return a member's data offset. Its local header may be longer than the directory entry suggests."""
    fixed_size = _LOCAL_HEADER.size
    return (
        member.header
        + fixed_size
        + sum(_unpack(_LOCAL_HEADER, file.read_at(fixed_size, member.header)))
    )


def read_member(
    file: pa.NativeFile, member: ZipMember, skip_bytes: int = 0
) -> Iterator[bytes]:
    """Stream a member's content in chunks. Only uncompressed (stored) members support ``skip_bytes``."""
    if member.method not in (STORED, DEFLATED):
        raise ArchiveError(
            f"{member.name} has the unknown compression method {member.method}"
        )
    start = get_data_offset(file, member)
    offsets = range(skip_bytes, member.size, _CHUNK_BYTES)
    chunks = (
        file.read_at(min(_CHUNK_BYTES, member.size - offset), start + offset)
        for offset in offsets
    )
    return inflate(chunks, -zlib.MAX_WBITS) if member.method == DEFLATED else chunks


def inflate(chunks: Iterable[bytes], wbits: int) -> Iterator[bytes]:
    """Decompress one or more concatenated streams. ``wbits`` selects the format, as in zlib."""
    pending_stream = None
    for chunk in chunks:
        while chunk:
            stream = pending_stream or zlib.decompressobj(wbits)
            try:
                yield stream.decompress(chunk)
            except zlib.error as error:
                raise ArchiveError(
                    f"a compressed member is damaged ({error})"
                ) from error
            chunk = stream.unused_data
            pending_stream = None if stream.eof else stream
    if pending_stream:
        raise ArchiveError("a compressed member is cut short")


def _unpack(layout: _Layout, buffer: bytes, offset: int = 0) -> tuple[int, ...]:
    if (
        not buffer.startswith(layout.signature, offset)
        or len(buffer) < offset + layout.size
    ):
        raise ArchiveError(
            f"the ZIP record {layout.signature!r} is not where it should be"
        )
    return unpack_from(layout.fields, buffer, offset)


def _locate_directory(file: pa.NativeFile) -> tuple[int, int, int]:
    """Return the central directory's entry count, size and offset."""
    tail_size = min(file.size(), _LOCATOR_64.size + _END.size + _MAX_COMMENT_LENGTH)
    tail = file.read_at(tail_size, file.size() - tail_size)
    # The archive comment may also contain the signature, so find the record whose comment ends at EOF.
    offset = max(tail_size - _END.size + len(_END.signature), 0)
    while (offset := tail.rfind(_END.signature, 0, offset)) >= 0:
        disk_number, *directory_info, comment_size = _unpack(_END, tail, offset)
        if offset + _END.size + comment_size == tail_size:
            break
    else:
        raise ArchiveError("it is cut short or no ZIP file")
    if (locator_offset := offset - _LOCATOR_64.size) >= 0 and tail.startswith(
        _LOCATOR_64.signature, locator_offset
    ):
        (end_record_offset,) = _unpack(_LOCATOR_64, tail, locator_offset)
        disk_number, *directory_info = _unpack(
            _END_64, file.read_at(_END_64.size, end_record_offset)
        )
    if disk_number:
        raise ArchiveError("it is split over several files")
    return tuple(directory_info)


def _apply_zip64_extra(values: list[int], extra: bytes) -> list[int]:
    """Return an entry's sizes and offset, reading any that overflow 32 bits from its ZIP64 extra field."""
    offset = 0
    overflow_count = values.count(_SEE_ZIP64)
    while overflow_count and offset + 4 <= len(extra):
        header_id, size = unpack_from("<HH", extra, offset)
        if header_id == _ZIP64_FIELD:
            zip64_values = iter(unpack_from(f"<{overflow_count}Q", extra, offset + 4))
            return [
                next(zip64_values) if value == _SEE_ZIP64 else value for value in values
            ]
        offset += 4 + size
    return values
