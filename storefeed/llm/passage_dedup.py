"""Deduplicate passages by hashing lines or paragraphs, keeping only the earliest occurrence.

Each unit is normalized and hashed, and units are grouped by digest across the corpus. All but the
first-ranked occurrence are then removed from the original texts by offset.

A passage pasted into the middle of a line shares no complete unit with its source, so n-grams of
``min_words`` words also count as units. Their start positions depend only on content (winnowing:
Schleimer, Wilkerson and Aiken, 2003), so the same n-grams are selected in every copy of a passage.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storefeed.llm.batches import (
    Batches,
    Columns,
    as_lists,
    as_structs,
    map_batches,
    sizes_to_offsets,
    offsets_to_group_ids,
    slices,
)
from storefeed.llm.corpus import select_document_texts
from storefeed.llm.words import Words, hash_runs, split_words
from storefeed.operators.joins import broadcast_if_small
from storefeed.settings import require_at_least
from storefeed.storage.scratch import materialize

LINES = rb"\n"
PARAGRAPHS = rb"\n[^\S\n]*\n"

_UNITS_SCHEMA = "high long, low long, rank long, doc_id long, first long, words long, outranked boolean"
_WORD_SPANS_SCHEMA = "doc_id long, stretches array<array<long>>"
_RESULT_SCHEMA = "doc_id long, n_removed_chars long, removed array<struct<start: long, end: long>>, text string"
_WORD = re.compile(r"\S+", re.ASCII)


@dataclass(frozen=True)
class PassageDedupConfig:
    """Settings for the unit of comparison and the minimum length of a duplicate.

    ``separator`` delimits units: ``LINES`` or ``PARAGRAPHS``. A duplicate unit is removed if it has
    at least ``min_words`` words, along with any adjacent shorter duplicates. A duplicate of
    ``pasted_words`` words is detected regardless of line boundaries, though fewer than
    ``pasted_words - min_words + 1`` words may remain at each end. Set it to None to compare whole units only.
    """

    separator: bytes = LINES
    min_words: int = 32
    pasted_words: int | None = 50

    def __post_init__(self) -> None:
        require_at_least("min_words", self.min_words, 1)
        if self.pasted_words is not None:
            require_at_least("pasted_words", self.pasted_words, self.min_words)


def deduplicate_passages(
    documents: DataFrame,
    units: PassageDedupConfig = PassageDedupConfig(),
    rank: Column | None = None,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_removed_chars``, ``removed`` spans and remaining ``text``.

    Units are compared by their words, ignoring case and the whitespace between them. The occurrence
    with the lowest ``rank`` (an integer, nulls last) is kept, with ties broken by lowest id and then
    earliest position in the text. Spans are zero-based code point offsets into the original text,
    with ``end`` exclusive, and include the whitespace after their last word.

    Null text is treated as empty, and text is never truncated. Null and duplicate ids are handled as
    in ``deduplicate_by_id``. Other columns are ignored, and empty input returns no rows.
    """
    rank_column = (
        F.lit(0) if rank is None else F.coalesce(rank.cast("long"), F.lit(2**63 - 1))
    )
    texts = select_document_texts(documents, rank_column.cast("long").alias("rank"))
    occurrences = map_batches(texts, partial(_hash_units, units), _UNITS_SCHEMA)
    # To avoid hot keys, only each batch's earliest occurrence is ranked by digest. The others are salted with doc_id.
    window = Window.partitionBy(
        "high", "low", F.when(F.col("outranked"), F.col("doc_id"))
    )
    ranked = occurrences.withColumn(
        "place", F.row_number().over(window.orderBy("rank", "doc_id", "first"))
    )
    duplicates_by_doc = ranked.filter("outranked OR place > 1").groupBy("doc_id")
    duplicates = duplicates_by_doc.agg(
        F.collect_list(F.struct("first", "words")).alias("repeats"),
        F.max("words").alias("longest"),
    )
    duplicates = duplicates.filter(F.col("longest") >= units.min_words)
    word_spans = materialize(
        map_batches(
            duplicates,
            partial(_merge_duplicate_spans, units.min_words),
            _WORD_SPANS_SCHEMA,
        )
    )
    return map_batches(
        texts.drop("rank").join(broadcast_if_small(word_spans), "doc_id", "left"),
        _remove_spans,
        _RESULT_SCHEMA,
    )


def _hash_units(units: PassageDedupConfig, batches: Batches) -> Columns:
    """Yield each unit once, flagged as ``outranked`` if its batch contains an earlier occurrence."""
    for batch in slices(batches, limit=32 * 2**20):
        rows = np.hstack([_extract_units(chunk, units) for chunk in slices([batch])])
        rows = rows[:, np.lexsort(rows[::-1])]
        matches_previous = np.hstack(
            [np.zeros((len(rows), 1), bool), rows[:, 1:] == rows[:, :-1]]
        )[:, : rows.shape[1]]
        # A line of exactly min_words words may also have been selected as an n-gram.
        is_distinct = ~matches_previous.all(axis=0)
        yield *rows[:, is_distinct], matches_previous[:2, is_distinct].all(axis=0)


def _extract_units(batch: pa.RecordBatch, units: PassageDedupConfig) -> np.ndarray:
    """Return a matrix with one column per unit: both digest halves, document rank and id, first word index and word count."""
    words = split_words(pc.utf8_lower(batch["text"]))
    separator_offsets = [
        match.start() for match in re.finditer(units.separator, words.utf8)
    ]
    bounds = np.union1d(
        words.offsets,
        np.searchsorted(words.starts, np.array(separator_offsets, np.int64)),
    )
    anchors = _select_anchors(words, units)
    starts = np.append(bounds[:-1], anchors)
    ends = np.append(bounds[1:], anchors + units.min_words)
    doc_indices = offsets_to_group_ids(words.offsets)[starts]
    digests = (
        hash_runs(words.hashes, starts, ends, seed).view(np.int64) for seed in (1, 2)
    )
    doc_columns = (batch[name].to_numpy()[doc_indices] for name in ("rank", "doc_id"))
    return np.array(
        [*digests, *doc_columns, starts - words.offsets[doc_indices], ends - starts]
    )


def _select_anchors(words: Words, units: PassageDedupConfig) -> np.ndarray:
    """Return the start of the minimum-hash ``min_words``-gram in each ``pasted_words``-word window of a text."""
    if units.pasted_words is None or len(words.hashes) < units.pasted_words:
        return np.empty(0, np.int64)
    starts = np.arange(len(words.hashes) - units.min_words + 1)
    ngram_hashes = hash_runs(words.hashes, starts, starts + units.min_words)
    min_hash_offsets = sliding_window_view(
        ngram_hashes, units.pasted_words - units.min_words + 1
    ).argmin(axis=1)
    doc_indices = offsets_to_group_ids(words.offsets)
    valid_window_starts = np.flatnonzero(
        doc_indices[: len(min_hash_offsets)] == doc_indices[units.pasted_words - 1 :]
    )
    anchors = valid_window_starts + min_hash_offsets[valid_window_starts]
    return anchors[np.diff(anchors, prepend=-1) > 0]


def _merge_duplicate_spans(min_words: int, batches: Batches) -> Columns:
    """Merge each text's overlapping or adjacent duplicates into word spans, keeping those with a unit of at least ``min_words``."""

    def merge_spans(duplicates: pa.ListScalar) -> list[list[int]]:
        starts, lengths = (
            field.to_numpy() for field in duplicates.values.sort(by="first").flatten()
        )
        max_ends = np.maximum.accumulate(starts + lengths)
        group_starts = np.flatnonzero(starts > np.append(-1, max_ends[:-1]))
        meets_min_words = np.maximum.reduceat(lengths, group_starts) >= min_words
        return np.column_stack(
            [starts[group_starts], np.maximum.reduceat(max_ends, group_starts)]
        )[meets_min_words].tolist()

    for batch in batches:
        yield batch["doc_id"], list(map(merge_spans, batch["repeats"]))


def _remove_spans(batches: Batches) -> Columns:
    for batch in slices(batches):
        texts, spans = batch["text"].to_pylist(), []
        for i, word_spans in enumerate(batch["stretches"].to_pylist()):
            spans.append(_to_char_spans(texts[i], word_spans) if word_spans else [])
            boundaries = [0, *(offset for span in spans[i] for offset in span), None]
            texts[i] = "".join(
                texts[i][start:end]
                for start, end in zip(boundaries[::2], boundaries[1::2])
            )
        start, end = (
            np.array([span for doc_spans in spans for span in doc_spans], np.int64)
            .reshape(-1, 2)
            .T
        )
        offsets = sizes_to_offsets([len(doc_spans) for doc_spans in spans])
        removed = as_lists(offsets, as_structs(start=start, end=end))
        yield batch["doc_id"], np.diff(
            sizes_to_offsets(end - start)[offsets]
        ), removed, pa.array(texts)


def _to_char_spans(text: str, word_spans: list[list[int]]) -> list[tuple[int, int]]:
    """Convert word spans to character offsets."""
    offsets = [match.start() for match in _WORD.finditer(text)] + [len(text)]
    return [(offsets[start], offsets[end]) for start, end in word_spans]
