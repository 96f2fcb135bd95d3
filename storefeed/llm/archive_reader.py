"""Read WARC records directly from ZIP packages (WACZ) without extracting them.

A package's ZIP directory locates its indexes and WARC members, and each index locates records
within a member. Together they give byte ranges in the package file. The ranges form a DataFrame
that can be filtered before any record is read and is partitioned evenly across tasks, regardless
of the size of individual packages.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import cache
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefeed.llm.batches import SLICE_BYTES, Batches, Columns, map_batches
from storefeed.llm.warc_records import GZIP, RECORD_SCHEMA, decode_record
from storefeed.llm.zip_directory import (
    STORED,
    ArchiveError,
    get_data_offset,
    inflate,
    read_directory,
    read_member,
)
from storefeed.operators.joins import union_all
from storefeed.storage.scratch import materialize
from storefeed.storage.task_files import open_file

INDEX_BYTES_PER_TASK = 32 * 2**20
RECORD_BYTES_PER_TASK = 64 * 2**20

_INDEX_NAME = re.compile(r"indexes/.*\.cdxj?(\.gz)?")
_MAX_OFFSET = 2**63 - 1


def list_packages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively list the ``path`` of every ``.wacz`` file in a directory, without reading its content."""
    files_df = spark.read.format("binaryFile").load(
        input_dir, pathGlobFilter="*.wacz", recursiveFileLookup=True
    )
    return files_df.select("path")


def locate_records(
    packages_df: DataFrame, index_bytes_per_task: int = INDEX_BYTES_PER_TASK
) -> DataFrame:
    """Return the ``url``, ``path``, ``offset`` and ``length`` of each record in the package indexes.

    Indexes are plain or compressed CDXJ. Null paths are dropped and duplicate paths are read once.
    The job fails with the package's path if a package is corrupt, has no index, or has a
    ZIP-compressed WARC member, which prevents random access.
    """

    def split_indexes(batches: Batches) -> Columns:
        for path in (row["path"] for row in _iter_rows(batches)):
            with _opened(path) as file:
                indexes = [
                    member
                    for name, member in read_directory(file).items()
                    if _INDEX_NAME.fullmatch(name)
                ]
                if not indexes:
                    raise ArchiveError("it has no index")
            for index in indexes:
                is_splittable = index.method == STORED and not index.name.endswith(
                    ".gz"
                )
                starts = list(
                    range(0, max(index.size * is_splittable, 1), index_bytes_per_task)
                )
                yield [path] * len(starts), [index.name] * len(starts), starts, [
                    *starts[1:],
                    _MAX_OFFSET,
                ]

    paths_df = _repartition_listing(
        materialize(packages_df.select("path").dropna().distinct())
    )
    splits_df = _repartition_listing(
        materialize(
            map_batches(
                paths_df,
                split_indexes,
                "path string, index string, start long, end long",
            )
        )
    )
    return materialize(
        map_batches(
            splits_df,
            _read_indexes,
            "url string, path string, offset long, length long",
        )
    )


def read_records(locations_df: DataFrame) -> DataFrame:
    """Read the records found by ``locate_records``, returning the columns of ``warc_records.Record``.

    An invalid checksum, length or digest fails the job with the record's package and offset.
    Records are read in full regardless of size. Empty input returns no rows.
    """
    (total_bytes,) = locations_df.select(F.coalesce(F.sum("length"), F.lit(0))).first()
    num_partitions = max(
        locations_df.sparkSession.sparkContext.defaultParallelism,
        total_bytes // RECORD_BYTES_PER_TASK,
    )
    ranges_df = locations_df.select("path", "offset", "length").repartitionByRange(
        num_partitions, "path", "offset"
    )
    return map_batches(
        ranges_df.sortWithinPartitions("path", "offset"), _read_ranges, RECORD_SCHEMA
    )


def resolve_revisits(records_df: DataFrame, *original_cols: str) -> DataFrame:
    """Add an ``original`` struct with the ``original_cols`` of the record each revisit refers to, or null.

    ``records_df`` is scanned more than once, so it should be materialized. Adaptive query execution
    handles the join skew caused by heavily duplicated pages.
    """
    original_struct = F.struct(*original_cols).alias("original")
    originals_df = records_df.filter("refers_to IS NULL").select(
        F.col("record_id").alias("refers_to"), original_struct
    )
    revisits_df = records_df.filter("refers_to IS NOT NULL").join(
        originals_df, "refers_to", "left"
    )
    return union_all([records_df.filter("refers_to IS NULL"), revisits_df])


def _repartition_listing(listing_df: DataFrame) -> DataFrame:
    """Repartition to a few rows per task, since each row is small but triggers file I/O."""
    return listing_df.repartition(
        max(
            listing_df.sparkSession.sparkContext.defaultParallelism,
            listing_df.count() // 8,
        )
    )


def _iter_rows(batches: Batches) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


@contextmanager
def _opened(path: str) -> Iterator[pa.NativeFile]:
    try:
        with open_file(path) as file:
            yield file
    except (KeyError, ValueError) as error:
        raise ArchiveError(f"cannot read {path}: {error!r}") from error


def _iter_split_lines(chunks: Iterable[bytes], start: int, end: int) -> Iterator[bytes]:
    """Yield the lines that begin in the byte range ``(start, end]``, given chunks read from ``start``.

    The split that starts at 0 also includes the first line of the file.
    """
    offset, partial_line = start, b""
    for chunk in chunks:
        *complete_lines, partial_line = (partial_line + chunk).split(b"\n")
        for line in complete_lines:
            if offset > start or start == 0:
                yield line
            if (offset := offset + len(line) + 1) > end:
                return
    if offset > start or start == 0:
        yield partial_line


def _read_indexes(batches: Batches) -> Columns:
    for split in _iter_rows(batches):
        with _opened(split["path"]) as file:
            for entries in batched(_iter_index_entries(file, **split), 10_000):
                yield [list(column) for column in zip(*entries)]


def _iter_index_entries(
    file: pa.NativeFile, path: str, index: str, start: int, end: int
) -> Iterator[tuple[str, str, int, int]]:
    members = read_directory(file)

    @cache
    def locate_member(filename: str) -> tuple[int, int]:
        member = members[f"archive/{filename}"]
        if member.method != STORED:
            raise ArchiveError(f"{member.name} is not stored as it is")
        return get_data_offset(file, member), member.size

    chunks = read_member(file, members[index], start)
    for line in _iter_split_lines(
        inflate(chunks, GZIP) if index.endswith(".gz") else chunks, start, end
    ):
        if line.strip() and not line.startswith(b"!"):
            entry = json.loads(line.split(b" ", 2)[-1].decode())
            (member_offset, member_size), offset, length = (
                locate_member(entry["filename"]),
                int(entry["offset"]),
                int(entry["length"]),
            )
            if not 0 <= offset < offset + length <= member_size:
                raise ArchiveError(f"the index points outside of {entry['filename']}")
            yield entry.get("url"), path, member_offset + offset, length


def _read_ranges(batches: Batches) -> Columns:
    for path, ranges in groupby(_iter_rows(batches), itemgetter("path")):
        with _opened(path) as file:
            # Coalesce nearby byte ranges into a single read request.
            for _, nearby_ranges in groupby(
                ranges, lambda row: row["offset"] // SLICE_BYTES
            ):
                spans = [
                    (row["offset"], row["offset"] + row["length"])
                    for row in nearby_ranges
                ]
                base_offset, records = spans[0][0], []
                content = file.read_at(
                    max(end for _, end in spans) - base_offset, base_offset
                )
                for start, end in spans:
                    try:
                        records.append(
                            decode_record(
                                content[start - base_offset : end - base_offset]
                            )
                        )
                    except ArchiveError as error:
                        raise ArchiveError(f"at byte {start}, {error}") from error
                yield [list(column) for column in zip(*records)]
