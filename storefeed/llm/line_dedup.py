"""Remove boilerplate lines shared by many documents, such as notices and menus, without shuffling text.

Lines are hashed to 128 bits and range-partitioned by hash, document and position, which avoids
skew even when a line appears in a third of all documents. Each task streams through its sorted
partition and emits only candidates for removal. The result is one run-length encoded bitmap per
document, which ``apply_bitmaps`` applies to the texts.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from storefeed.llm.batches import (
    Batches,
    Columns,
    as_lists,
    as_structs,
    map_batches,
    sizes_to_offsets,
    concat_ranges,
    slices,
)
from storefeed.llm.corpus import select_document_texts, coalesce_to_empty
from storefeed.operators.joins import broadcast_if_small
from storefeed.settings import require_at_least
from storefeed.storage.scratch import materialize

_HASHED_LINES_SCHEMA = "doc_id long, n_lines long, lines array<struct<high: long, low: long, position: long>>"
_DROP_CANDIDATES_SCHEMA = (
    "high long, low long, doc_id long, position long, settled boolean"
)


def build_keep_bitmaps(
    documents: DataFrame, min_length: int = 40, min_documents: int = 5
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_lines``, ``n_dropped`` and ``keep_runs`` bitmap.

    Text is split on line feeds. A line's deduplication key is the line trimmed of ASCII whitespace
    and ASCII-lowercased. If a key has at least ``min_length`` code points and appears in at least
    ``min_documents`` documents, all its occurrences are kept in the document with the largest id
    and dropped from the others.

    ``keep_runs`` alternates counts of kept and dropped lines: [0, 2, 5] drops two lines and keeps five.

    Null or empty text counts as one empty line, and text is never truncated. Null and duplicate ids are
    handled as in ``deduplicate_by_id``. Other columns are ignored, and empty input returns no rows.
    """
    require_at_least("min_documents", min_documents, 2)
    hashed = materialize(
        map_batches(
            select_document_texts(documents),
            partial(_hash_lines, min_length),
            _HASHED_LINES_SCHEMA,
        )
    )
    sort_keys = ["high", "low", F.desc("doc_id"), "position"]
    lines = hashed.select("doc_id", F.inline("lines")).select(
        "high", "low", "doc_id", "position"
    )
    sorted_lines = lines.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    candidates = materialize(
        map_batches(
            sorted_lines,
            partial(_scan_sorted_partition, min_documents),
            _DROP_CANDIDATES_SCHEMA,
        )
    )
    dropped = candidates.filter("settled").unionByName(
        _resolve_boundary_lines(candidates.filter("NOT settled"), min_documents)
    )
    dropped_by_doc = dropped.groupBy("doc_id").agg(
        F.collect_list("position").alias("positions")
    )
    positions = F.coalesce("positions", F.array())
    return hashed.join(dropped_by_doc, "doc_id", "left").select(
        "doc_id",
        "n_lines",
        F.size(positions).cast("long").alias("n_dropped"),
        _run_length_encode(positions, F.col("n_lines")).alias("keep_runs"),
    )


def apply_bitmaps(documents: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Remove the dropped lines from ``text``, preserving all other columns. Null text becomes empty.

    Rows that share an id get the same bitmap, so they must have the same text. Rows with a null id keep all lines.
    """
    changes = bitmaps.filter("n_dropped > 0").select("doc_id", "keep_runs")
    rows = documents.select(
        "doc_id", coalesce_to_empty("text"), F.struct("*").alias("row")
    )
    keep_mask = F.flatten(
        F.transform(
            "keep_runs", lambda run_length, i: F.array_repeat(i % 2 == 0, run_length)
        )
    )
    filtered_text = F.array_join(
        F.zip_with(
            F.split("text", "\n"), keep_mask, lambda line, keep: F.when(keep, line)
        ),
        "\n",
    )
    text = F.when(F.col("keep_runs").isNull(), F.col("text")).otherwise(filtered_text)
    joined = rows.join(broadcast_if_small(changes), "doc_id", "left")
    return joined.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _hash_lines(min_length: int, batches: Batches) -> Columns:
    for batch in slices(batches):
        lines = pc.split_pattern(batch["text"], "\n")
        line_counts = pc.list_value_length(lines).to_numpy()
        keys = pc.ascii_lower(pc.ascii_trim_whitespace(lines.flatten()))
        eligible_indices = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_length)
        digests = b"".join(
            map(
                xxh3_128_digest,
                keys.take(eligible_indices).cast(pa.binary()).to_pylist(),
            )
        )
        high, low = np.frombuffer(digests, np.int64).reshape(-1, 2).T
        hashed = as_structs(
            high=high, low=low, position=concat_ranges(0, line_counts)[eligible_indices]
        )
        yield batch["doc_id"], line_counts, as_lists(
            np.searchsorted(eligible_indices, sizes_to_offsets(line_counts)), hashed
        )


def _scan_sorted_partition(min_documents: int, batches: Batches) -> Columns:
    """Yield a sorted partition's lines to drop (``settled``), and those that depend on other partitions.

    Lines after a hash's first ``min_documents`` documents are always dropped. Only those first
    documents are therefore carried between batches, or left unresolved at the two partition boundaries.
    """
    carryover = np.empty((4, 0), np.int64)
    first_hash = None
    for batch in filter(len, batches):
        rows = np.hstack([carryover, [column.to_numpy() for column in batch.columns]])
        first_hash = rows[:2, :1].copy() if first_hash is None else first_hash
        changed = np.hstack([np.ones((3, 1), bool), rows[:3, 1:] != rows[:3, :-1]])
        is_new_hash = changed[:2].any(axis=0)
        running_doc_count = np.cumsum(changed.any(axis=0))
        group_ids = np.cumsum(is_new_hash) - 1
        rank = running_doc_count - running_doc_count[is_new_hash][group_ids] + 1
        is_frequent = (
            np.maximum.reduceat(rank, np.flatnonzero(is_new_hash))[group_ids]
            >= min_documents
        )
        carry_mask = (group_ids == group_ids[-1]) & (rank <= min_documents)
        is_unresolved = (rows[:2] == first_hash).all(axis=0) & (rank <= min_documents)
        emit_mask = ~carry_mask & (is_unresolved | is_frequent & (rank > 1))
        yield *rows[:, emit_mask], ~is_unresolved[emit_mask]
        carryover = rows[:, carry_mask]
    yield *carryover, np.zeros(carryover.shape[1], bool)


def _resolve_boundary_lines(lines: DataFrame, min_documents: int) -> DataFrame:
    """Return the unresolved lines to drop. Each partition contributes at most ``min_documents`` documents per hash."""
    window = Window.partitionBy("high", "low").orderBy(F.desc("doc_id"))
    ranked = lines.withColumn("rank", F.dense_rank().over(window))
    with_doc_counts = ranked.withColumn(
        "documents", F.max("rank").over(Window.partitionBy("high", "low"))
    )
    return with_doc_counts.filter(
        (F.col("rank") > 1) & (F.col("documents") >= min_documents)
    ).select(*lines.columns)


def _run_length_encode(drop_positions: Column, n_lines: Column) -> Column:
    next_positions = F.transform(drop_positions, lambda position: position + 1)
    boundaries = F.sort_array(
        F.concat(
            F.array_except(drop_positions, next_positions),
            F.array_except(next_positions, drop_positions),
        )
    )
    run_lengths = F.zip_with(
        F.array_prepend(boundaries, 0),
        F.array_append(boundaries, n_lines),
        lambda start, end: end - start,
    )
    return run_lengths.cast("array<int>")
