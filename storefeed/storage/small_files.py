"""Writer for large numbers of small Parquet files on a mounted file system.

On such mounts, Spark's writer spends far longer creating and committing a small file than writing its rows.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

LOCAL_FILE_SCHEME = "file:"


def write_small_files(df: DataFrame, folder: str) -> None:
    """Write each row to its ``_file`` in a new ``LOCAL_FILE_SCHEME`` folder. A file's rows must be contiguous.

    Each file is staged in ``<folder>/_writing`` and then renamed, so task retries leave no partial
    or duplicate files in the output.
    """
    output_folder = folder.removeprefix(LOCAL_FILE_SCHEME)

    def split_by_file(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, pa.Schema, pa.RecordBatch]]:
        for batch in batches:
            runs = pc.run_end_encode(batch["_file"])
            data = batch.drop_columns("_file")
            start = 0
            for file, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
                yield f"{output_folder}/{file}", data.schema, data.slice(
                    start, end - start
                )
                start = end

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.makedirs(f"{output_folder}/_writing", exist_ok=True)
        temp_path = f"{output_folder}/_writing/{uuid4().hex}"
        for (path, schema), slices in groupby(split_by_file(batches), itemgetter(0, 1)):
            with open(temp_path, "wb") as sink, pq.ParquetWriter(
                sink, schema, store_decimal_as_integer=True
            ) as writer:
                for *_, batch_slice in slices:
                    writer.write_batch(batch_slice)
            os.makedirs(os.path.dirname(path), exist_ok=True)
            os.replace(temp_path, path)
        yield from ()

    df.mapInArrow(write_partition, "nothing int").collect()
