"""Run vectorized Python on executors over size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import storefeed

Batches = Iterable[pa.RecordBatch]
Columns = Iterator[Sequence[Any]]

SLICE_BYTES = 2 * 2**20


def map_batches(
    df: DataFrame, func: Callable[[Batches], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's batches. It must yield columns in ``schema`` order."""
    # Pickle the package code that `func` uses by value, so executors don't need it installed.
    cloudpickle.register_pickle_by_value(storefeed)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def slices(
    batches: Batches, text_col: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices of at most ``limit`` bytes of text plus one row."""
    for batch in batches:
        sizes = pc.binary_length(batch[text_col]).to_numpy().astype(np.int64)
        starts = np.flatnonzero(
            np.diff((np.cumsum(sizes) - sizes) // limit, prepend=-1)
        )
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)
            # Workers are reused across tasks, and Arrow's allocator would otherwise retain the freed memory.
            pa.default_memory_pool().release_unused()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_group_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the group index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[starts[i], starts[i] + sizes[i])`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def as_lists(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an array column whose row ``i`` contains ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def as_structs(**fields: np.ndarray) -> pa.StructArray:
    """Build a struct column from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
