"""Tests for writing and reading ZIP packages of WARC records. All pages and corrupt data are synthetic."""

import gzip
import hashlib
import io
import json
import zipfile
from base64 import b32encode

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from storefeed.llm.archive_reader import list_packages, locate_records, read_records
from storefeed.llm.archive_writer import write_packages
from storefeed.llm.corpus import read_table
from storefeed.llm.queries import archived_pages
from storefeed.llm.warc_records import GZIP, decode_record, encode_record
from storefeed.llm.zip_directory import (
    ArchiveError,
    inflate,
    read_directory,
    read_member,
)
from tests.comparing import to_local_path, values
from tests.llm.texts import LONG_TEXT, with_clashing_columns

PAGES_SCHEMA = "page_id long, url string, html string"


def expected_report(pages):
    max_id_by_html = {html or "": page_id for page_id, html in sorted(pages.items())}
    for page_id, html in sorted(pages.items()):
        payload = (html or "").encode()
        original_id = max_id_by_html[html or ""]
        type_and_ref = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        yield page_id, len(payload), b32encode(
            hashlib.sha1(payload).digest()
        ).decode(), *type_and_ref


def write_third_party_package(path, record_compression=zipfile.ZIP_STORED):
    """Write a package as another tool might, with non-gzipped records in two members and compressed indexes."""
    with zipfile.ZipFile(path, "w") as package:
        for name in "ab":
            record = f"WARC/1.0\r\nwarc-type: resource\r\nContent-Length: 1\r\n\r\n{name}\r\n\r\n"
            entry = {
                "url": name,
                "filename": f"{name}.warc",
                "offset": "3",
                "length": str(len(record)),
            }
            package.writestr(f"archive/{name}.warc", f"...{record}", record_compression)
            index = f"!meta 0 {{}}\n{name} 2024 {json.dumps(entry)}".encode()
            if name == "a":
                package.writestr("indexes/a.cdx", index, zipfile.ZIP_DEFLATED)
            else:
                package.writestr(
                    "indexes/b.cdx.gz",
                    gzip.compress(index[:20]) + gzip.compress(index[20:]),
                )


@pytest.mark.parametrize("zip64_from", [zipfile.ZIP64_LIMIT, 100, 0])
def test_read_directory_locates_members_written_by_zipfile(monkeypatch, zip64_from):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", zip64_from)
    contents = {
        "first": b"1" * 300,
        "año/empty": b"",
        "small": b"PK\x05\x06",
        "packed": b"3" * 999,
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as package:
        package.comment = (
            b"PK\x05\x06" + b"a comment that looks like the end" + b"PK\x05\x06"
        )
        for name, content in contents.items():
            package.writestr(
                name,
                content,
                zipfile.ZIP_DEFLATED if name == "packed" else zipfile.ZIP_STORED,
            )
    file = pa.BufferReader(buffer.getvalue())
    assert (b"PK\x06\x06" in buffer.getvalue()) == (zip64_from <= 100)
    assert {
        name: b"".join(read_member(file, member))
        for name, member in read_directory(file).items()
    } == contents
    for truncated_size in (0, 10, file.size() - 1):
        with pytest.raises(ArchiveError, match="cut short"):
            read_directory(pa.BufferReader(buffer.getvalue()[:truncated_size]))


@pytest.mark.parametrize(
    "stored",
    [
        encode_record({}, b"payload")[:-1],
        encode_record({"WARC-Payload-Digest": "sha1:" + "A" * 32}, b"payload"),
        b"WARC/1.1\r\nContent-Length: 9\r\n\r\nshort",
        b"",
    ],
    ids=["cut", "digest", "length", "nothing"],
)
def test_rejects_corrupt_record(stored):
    with pytest.raises(ArchiveError):
        decode_record(stored)


def test_sample_pages_round_trip(spark, sample):
    pages = dict(values(read_table(spark, sample, "pages"), "page_id", "html"))
    assert values(archived_pages(spark, sample)) == list(expected_report(pages))


def test_packages_are_interoperable_and_split_indexes_preserve_all_records(spark, root):
    rows = [
        (n, f"https://a.example/{n}", f"<p>página {n}\r\n\r\nWARC/1.1")
        for n in range(40)
    ]
    packages = write_packages(
        spark.createDataFrame(rows, PAGES_SCHEMA).coalesce(1), root, package_bytes=5000
    ).collect()
    assert len(packages) > 1
    for path, record_count in packages:
        with zipfile.ZipFile(to_local_path(path)) as package:
            assert (
                gzip.decompress(package.read("archive/data.warc.gz")).count(
                    b"WARC-Type: response"
                )
                == record_count
            )
            for resource in json.loads(package.read("datapackage.json"))["resources"]:
                assert (
                    resource["hash"]
                    == f"sha256:{hashlib.sha256(package.read(resource['path'])).hexdigest()}"
                )

    locations = locate_records(list_packages(spark, root), index_bytes_per_task=113)
    assert values(read_records(locations), "page_id", "url", "payload") == [
        (n, u, h.encode()) for n, u, h in rows
    ]
    assert values(read_records(locations.filter("url LIKE '%/17'")), "page_id") == [17]


def test_reads_third_party_packages_and_reports_unsupported_ones(spark, tmp_path):
    write_third_party_package(tmp_path / "good.wacz")
    packages = list_packages(spark, str(tmp_path))
    assert values(
        read_records(locate_records(packages.union(packages))), "payload"
    ) == [b"a", b"b"]
    write_third_party_package(tmp_path / "packed.wacz", zipfile.ZIP_DEFLATED)
    with pytest.raises(PythonException, match="packed.wacz.*not stored"):
        locate_records(list_packages(spark, str(tmp_path)))


def test_handles_edge_case_rows_and_duplicates(spark, tmp_path):
    pages = {
        -1: None,
        2: "",
        3: "copy",
        9: "copy",
        4: "copy",
        5: LONG_TEXT,
        6: "\x00\U0001f34e",
    }
    urls = (None, "http://a.example/ñ x\r\nWARC-Type: no")
    rows = [(page_id, urls[page_id % 2], html) for page_id, html in pages.items()]
    pages_df = with_clashing_columns(
        spark.createDataFrame([*rows, rows[3], (None, None, "copy")], PAGES_SCHEMA)
    )
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    assert values(archived_pages(spark, str(tmp_path))) == list(expected_report(pages))

    packages = write_packages(pages_df, f"{tmp_path}/large", min_revisit_bytes=1)
    assert values(
        read_records(locate_records(packages)).filter("record_type = 'revisit'"),
        "page_id",
    ) == [3, 4]


def test_handles_empty_table(spark, tmp_path):
    spark.createDataFrame([], PAGES_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    assert archived_pages(spark, str(tmp_path)).isEmpty()


def test_inflate_rejects_truncated_or_corrupt_index():
    compressed = gzip.compress(b"one\n") + gzip.compress(b"two\n")
    assert (
        b"".join(inflate((compressed[i : i + 1] for i in range(len(compressed))), GZIP))
        == b"one\ntwo\n"
    )
    # The corruption is synthetic. Truncation falls on a line boundary, so no partial line would reveal it.
    with pytest.raises(ArchiveError, match="cut short"):
        list(inflate([compressed[: len(compressed) // 2 + 4]], GZIP))
    with pytest.raises(ArchiveError, match="damaged"):
        list(inflate([compressed[:-8] + bytes(8)], GZIP))
