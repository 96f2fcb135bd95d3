"""Write web pages as ZIP packages of indexed WARC records, using the WACZ 1.1 layout."""

from __future__ import annotations

import hashlib
import json
import posixpath
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from string import punctuation
from typing import NamedTuple
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5
from zipfile import ZipFile

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefeed.llm.batches import Batches, Columns, map_batches, slices
from storefeed.llm.corpus import deduplicate_by_id, coalesce_to_empty
from storefeed.llm.warc_records import encode_record, sha1_base32
from storefeed.operators.joins import broadcast_if_small, prepare_for_skew_join
from storefeed.storage.files import qualify_path
from storefeed.storage.scratch import materialize
from storefeed.storage.task_files import create_file

_RECORDS = "archive/data.warc.gz"
_INDEX = "indexes/index.cdxj"
_PAGES = "pages/pages.jsonl"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


class _Capture(NamedTuple):
    url: str
    mime: str
    digest: str
    stored: bytes


def write_packages(
    pages_df: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    package_bytes: int = 2**28,
) -> DataFrame:
    """Write one WARC record per page and return each package's ``path`` and number of ``records``.

    The payload is the UTF-8 encoded ``html``. Identical payloads of at least ``min_revisit_bytes``
    bytes are deduplicated: the page with the largest ``page_id`` becomes the response record and
    the others become revisit records. A task rolls over to a new package after ``package_bytes``.
    Packages are written atomically, and a retried task overwrites its own output. Existing
    packages in the directory are left unchanged.

    Null HTML becomes an empty payload, and a null URL is written as ``about:blank``. Null and
    duplicate IDs are handled by ``deduplicate_by_id``. Other columns are ignored, and empty input
    writes nothing.
    """
    payload = coalesce_to_empty("html").cast("binary").alias("payload")
    deduped_df = deduplicate_by_id(
        pages_df.select(
            F.col("page_id").cast("long"), payload, F.col("url").cast("string")
        ),
        "page_id",
    )
    annotated_df = deduped_df.join(
        broadcast_if_small(_find_revisits(deduped_df, min_revisit_bytes)),
        "page_id",
        "left",
    )
    capture_time = (captured_at or datetime.now(UTC)).astimezone(UTC)
    prefix = f"{qualify_path(pages_df.sparkSession, output_dir)}/{uuid4().hex}"
    partition_writer = partial(_write_partition, prefix, capture_time, package_bytes)
    return materialize(
        map_batches(annotated_df, partition_writer, "path string, records long")
    )


def _find_revisits(pages_df: DataFrame, min_bytes: int) -> DataFrame:
    # SHA-1 is vulnerable to collision attacks, so compare payloads by SHA-256.
    digest = F.unhex(F.sha2("payload", 256)).alias("digest")
    digests_df = materialize(
        pages_df.filter(F.length("payload") >= min_bytes).select("page_id", digest)
    )
    originals_df = digests_df.groupBy("digest").agg(
        F.max("page_id").alias("original"), F.count("*").alias("copies")
    )
    duplicates_df = digests_df.join(
        prepare_for_skew_join(originals_df.filter("copies > 1")), "digest"
    )
    return duplicates_df.filter("page_id != original").select("page_id", "original")


def _build_captures(warc_date: str, batches: Batches) -> Iterator[_Capture]:
    def build_record_id(page_id: int) -> str:
        return f"<{uuid5(NAMESPACE_URL, f'{warc_date}/{page_id}').urn}>"

    for batch in slices(batches, "payload"):
        for page in batch.to_pylist():
            url = quote(page["url"] or "about:blank", punctuation)
            digest = f"sha1:{sha1_base32(page['payload'])}"
            warc_headers = {
                "WARC-Type": "response",
                "WARC-Record-ID": build_record_id(page["page_id"]),
                "WARC-Date": warc_date,
                "WARC-Target-URI": url,
                "WARC-Page-ID": page["page_id"],
                "WARC-Payload-Digest": digest,
                "Content-Type": "application/http; msgtype=response",
            }
            http_headers = _HTTP_HEAD % len(page["payload"])
            if page["original"] is None:
                yield _Capture(
                    url,
                    "text/html",
                    digest,
                    encode_record(warc_headers, http_headers + page["payload"]),
                )
            else:
                warc_headers |= {
                    "WARC-Type": "revisit",
                    "WARC-Profile": _REVISIT_PROFILE,
                }
                warc_headers["WARC-Refers-To"] = build_record_id(page["original"])
                yield _Capture(
                    url,
                    "warc/revisit",
                    digest,
                    encode_record(warc_headers, http_headers),
                )


def _write_partition(
    prefix: str, moment: datetime, package_bytes: int, batches: Batches
) -> Columns:
    warc_date = f"{moment:%Y-%m-%dT%H:%M:%SZ}"
    captures = _build_captures(warc_date, batches)
    for package_number, first_capture in enumerate(captures):
        path = f"{prefix}-{TaskContext.get().partitionId():05}-{package_number:03}.wacz"
        yield [path], [
            _write_package(
                path, warc_date, package_bytes, chain([first_capture], captures)
            )
        ]


def _write_package(
    path: str, warc_date: str, target_bytes: int, captures: Iterator[_Capture]
) -> int:
    """Write captures until the WARC data reaches ``target_bytes``, and return the number written."""
    index_lines = []
    page_lines = [
        b'{"format": "json-pages-1.0", "id": "pages", "title": "All Pages"}\n'
    ]
    timestamp = "".join(filter(str.isdigit, warc_date))

    def iter_records() -> Iterator[bytes]:
        offset = 0
        for url, mime, digest, record_bytes in captures:
            location = {
                "filename": posixpath.basename(_RECORDS),
                "offset": offset,
                "length": len(record_bytes),
            }
            entry = json.dumps(
                {"url": url, "mime": mime, "status": 200, "digest": digest, **location}
            )
            index_lines.append(f"{_surt_key(url)} {timestamp} {entry}\n".encode())
            page_lines.append(f"{json.dumps({'url': url, 'ts': warc_date})}\n".encode())
            yield record_bytes
            if (offset := offset + len(record_bytes)) >= target_bytes:
                break

    with create_file(path) as stream, ZipFile(stream, "w") as package:
        resources = [_write_zip_member(package, _RECORDS, iter_records())]
        resources += [
            _write_zip_member(package, _INDEX, [b"".join(sorted(index_lines))]),
            _write_zip_member(package, _PAGES, [b"".join(page_lines)]),
        ]
        manifest = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "created": warc_date,
            "resources": resources,
        }
        _write_zip_member(
            package, "datapackage.json", [json.dumps(manifest, indent=1).encode()]
        )
    return len(index_lines)


def _write_zip_member(
    package: ZipFile, name: str, chunks: Iterable[bytes]
) -> dict[str, object]:
    """Write a member uncompressed to allow random access, and return its manifest entry."""
    digest = hashlib.sha256()
    with package.open(name, "w", force_zip64=True) as member:
        for chunk in chunks:
            member.write(chunk)
            digest.update(chunk)
    size = package.getinfo(name).file_size
    return {
        "name": posixpath.basename(name),
        "path": name,
        "hash": f"sha256:{digest.hexdigest()}",
        "bytes": size,
    }


def _surt_key(url: str) -> str:
    """Return the SURT sort key used by web archives: the URL with its host labels reversed."""
    host, _, path = url.lower().partition("#")[0].split("://", 1)[-1].partition("/")
    return f"{','.join(reversed(host.removeprefix('www.').split('.')))})/{path}"
