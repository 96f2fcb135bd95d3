"""Per-file operations, such as uploads, distributed across the executors."""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

import storefeed

Record = dict[str, Any]

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def map_files(
    files_df: DataFrame, func: Callable[[Record], Record], schema: str
) -> DataFrame:
    """Apply ``func`` on the executors to each row of ``files_df``, which has one row per file."""
    # Pickle this package's code by value, so executors don't need it installed. `func` must
    # reference functions and classes directly: a whole module can't be serialized this way.
    cloudpickle.register_pickle_by_value(storefeed)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [func(row) for row in batch.to_pylist()], arrow_schema
            )

    return files_df.mapInArrow(map_batches, schema)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
    )


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reads. ``path`` must include its URI scheme."""
    filesystem, fs_path = _resolve_filesystem(path)
    return filesystem.open_input_file(fs_path)


def read_bytes(path: str) -> bytes:
    """Read a small file into memory."""
    with open_file(path) as stream:
        return stream.read()


@contextmanager
def create_file(path: str) -> Iterator[pa.NativeFile]:
    """Yield an output stream to a temporary file, moved to ``path`` only if the block succeeds."""
    filesystem, fs_path = _resolve_filesystem(path)
    folder = posixpath.dirname(fs_path)
    filesystem.create_dir(folder)
    temp_path = f"{folder}/_draft-{uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    filesystem.move(temp_path, fs_path)


def write_bytes(path: str, content: bytes) -> None:
    """Write a small file atomically."""
    with create_file(path) as stream:
        stream.write(content)


def read_parquet_schema(path: str) -> StructType:
    """Read the schema from a Parquet file's footer and convert it to Spark types."""
    filesystem, fs_path = _resolve_filesystem(path)
    return from_arrow_schema(
        pq.read_schema(fs_path, filesystem=filesystem), prefer_timestamp_ntz=True
    )
