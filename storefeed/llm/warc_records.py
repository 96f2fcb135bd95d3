"""Encode and decode individually compressed WARC 1.1 (ISO 28500) records."""

from __future__ import annotations

import hashlib
import zlib
from base64 import b32encode
from collections.abc import Mapping
from typing import NamedTuple

from storefeed.llm.zip_directory import ArchiveError

GZIP = 16 + zlib.MAX_WBITS

_GZIP_MAGIC = b"\x1f\x8b"
_BLANK_LINE = b"\r\n\r\n"

RECORD_SCHEMA = (
    "record_id string, record_type string, url string, date string, page_id long, "
    "refers_to string, payload_digest string, payload binary"
)


class Record(NamedTuple):
    """A WARC record matching ``RECORD_SCHEMA``. For a revisit, ``refers_to`` is the original's ``record_id``."""

    record_id: str | None
    record_type: str | None
    url: str | None
    date: str | None
    page_id: int | None
    refers_to: str | None
    payload_digest: str | None
    payload: bytes | None


def sha1_base32(payload: bytes) -> str:
    """Return the Base32 SHA-1 digest that web archives use to identify a payload."""
    return b32encode(hashlib.sha1(payload).digest()).decode()


def encode_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize the headers and content block as a WARC record in a single gzip member."""
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items()),
        f"Content-Length: {len(block)}",
    ]
    return zlib.compress(
        b"".join(["\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE]),
        1,
        GZIP,
    )


def decode_record(data: bytes) -> Record:
    """Parse a gzipped or uncompressed record, validating its length and any declared SHA-1 payload digest.

    The payload of an HTTP message is its raw body, as transmitted. A revisit record has no payload
    and reports its declared digest.
    """
    try:
        content = zlib.decompress(data, GZIP) if data.startswith(_GZIP_MAGIC) else data
    except zlib.error as error:
        raise ArchiveError(f"the record is damaged ({error})") from error
    raw_headers, _, body = content.partition(_BLANK_LINE)
    version, *lines = (
        raw_headers.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")
    )
    headers = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    length = headers.get("content-length", "")
    if (
        not version.startswith("WARC/")
        or not length.isdecimal()
        or int(length) > len(body)
    ):
        raise ArchiveError("there is no whole WARC record")

    payload = body[: int(length)]
    if headers.get("content-type", "").startswith("application/http"):
        payload = payload.partition(_BLANK_LINE)[2]
    algorithm, _, declared_digest = (
        headers.get("warc-payload-digest", "").upper().partition(":")
    )
    declared_digest = (
        declared_digest if algorithm == "SHA1" and len(declared_digest) == 32 else None
    )
    if headers.get("warc-type") == "revisit":
        payload, digest = None, declared_digest
    elif (digest := sha1_base32(payload)) != (declared_digest or digest):
        raise ArchiveError("the payload doesn't match its digest")
    page_id = headers.get("warc-page-id", "")
    return Record(
        *map(
            headers.get, ("warc-record-id", "warc-type", "warc-target-uri", "warc-date")
        ),
        int(page_id) if page_id.removeprefix("-").isdecimal() else None,
        headers.get("warc-refers-to"),
        digest,
        payload,
    )
