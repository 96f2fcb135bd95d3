"""Pack examples into training sequences subject to three capacity limits.

Instruction data is uneven: prompts are excluded from the loss, and short examples use up a
sequence's segments. Each example is therefore modeled as a vector of tokens, segments and loss
tokens, and sequences are filled with the dot-product heuristic for vector bin packing (Panigrahy,
Talwar, Uyeda and Wieder, 2011): of the examples that fit, pick the one whose vector best matches
the remaining capacity.

Each task tokenizes and packs its own partition, one bounded window at a time, so there is no
shuffle. Shuffle the rows first if the sequences should not reflect the input order.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import astuple, dataclass, fields
from functools import partial
from itertools import accumulate, batched, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefeed.llm.batches import Batches, Columns, map_batches, slices
from storefeed.llm.corpus import select_document_texts, coalesce_to_empty
from storefeed.llm.tokenization import BatchEncoder, read_tokenizer
from storefeed.settings import require_at_least

WINDOW_PIECES = 2048

_SLICE_BYTES = 3 * 2**20
_PIECES = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, "
    "sequence_id long, offset long, loss_tokens long"
)


@dataclass(frozen=True)
class Capacity:
    """Capacity limits for a single sequence."""

    tokens: int = 4096
    segments: int = 64
    loss_tokens: int = 4096

    def __post_init__(self) -> None:
        for field in fields(self):
            require_at_least(field.name, getattr(self, field.name), 1)


class _Piece(NamedTuple):
    partition: int
    doc_id: int
    doc_tokens: int
    start: int
    ids: np.ndarray
    loss_tokens: int


def pack_examples(
    examples: DataFrame,
    tokenizer: str | os.PathLike,
    end_id: int,
    capacity: Capacity = Capacity(),
    prompt: str | None = None,
) -> DataFrame:
    """Pack examples into sequences, returning one row per piece of an example with its position.

    An example's token ids are those of the optional ``prompt`` column, followed by those of ``text``
    and then ``end_id``. All but the prompt tokens count toward the loss. An example is split only if
    it exceeds a sequence's capacity, in which case maximum-size pieces are taken from its start.

    Each piece has ``doc_id``, ``start`` (token offset in the example), ``length``, ``ids`` (unsigned
    32-bit, little-endian), ``doc_tokens``, ``sequence_id``, ``offset`` (in the sequence, zero-based
    and contiguous) and ``loss_tokens`` (the number of trailing tokens that count toward the loss).
    Sequence ids are unique but not consecutive. Ties between examples are broken by input order.

    Null or empty text is encoded as just the end id. Null and duplicate ids are handled as in
    ``deduplicate_by_id``. Other columns are ignored, and empty input returns no rows.
    """
    prompts = (coalesce_to_empty(prompt) if prompt else F.lit("")).alias("prompt")
    rows = select_document_texts(examples, prompts).withColumn(
        "partition", F.spark_partition_id()
    )
    definition = examples.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))
    return map_batches(
        rows, partial(_pack_partition, definition, end_id, capacity), _PIECES
    )


def pack_bins(demands: np.ndarray, capacity: Capacity) -> Iterator[list[int]]:
    """Yield the item indices of each bin. ``demands`` has one row per limit and one column per item.

    In the dot product, each limit is weighted by the fraction of it that an average item uses, so
    the scarcest resource dominates.
    """
    limits = np.array(astuple(capacity))
    normalized_demands = demands / limits[:, None]
    weighted_demands = normalized_demands * normalized_demands.mean(
        axis=1, keepdims=True
    )
    is_pending = np.ones(demands.shape[1], bool)
    while is_pending.any():
        remaining_capacity = limits.copy()
        items = []
        candidates = np.flatnonzero(is_pending)
        while len(candidates):
            best = candidates[
                np.argmax(
                    (remaining_capacity / limits) @ weighted_demands[:, candidates]
                )
            ]
            items.append(best)
            remaining_capacity -= demands[:, best]
            is_pending[best] = False
            candidates = np.flatnonzero(
                is_pending & (demands <= remaining_capacity[:, None]).all(axis=0)
            )
        yield items


def _pack_partition(
    definition: Broadcast, end_id: int, capacity: Capacity, batches: Batches
) -> Columns:
    sequence_counter = count()
    for sequences in batched(
        _pack_sequences(_pieces(definition, end_id, capacity, batches), capacity), 256
    ):
        rows = [
            (
                piece.doc_id,
                piece.start,
                len(piece.ids),
                piece.ids.tobytes(),
                piece.doc_tokens,
            )
            + (piece.partition << 32 | sequence_number, offset, piece.loss_tokens)
            for sequence, sequence_number in zip(sequences, sequence_counter)
            for piece, offset in zip(
                sequence, accumulate((len(piece.ids) for piece in sequence), initial=0)
            )
        ]
        yield [pa.array(column) for column in zip(*rows)]


def _pieces(
    definition: Broadcast, end_id: int, capacity: Capacity, batches: Batches
) -> Iterator[_Piece]:
    encoder = None
    end_token = np.array([end_id], np.uint32)
    for batch in slices(slices(batches, "prompt", _SLICE_BYTES), "text", _SLICE_BYTES):
        encoder = encoder or BatchEncoder(definition.value)
        all_ids, offsets = encoder.encode(
            pa.concat_arrays([batch["prompt"], batch["text"]])
        )
        encodings = np.split(all_ids, offsets[1:-1])
        prompts = encodings[: len(batch)]
        texts = encodings[len(batch) :]
        for *source_keys, prompt, text in zip(
            batch["partition"].tolist(), batch["doc_id"].tolist(), prompts, texts
        ):
            ids = np.concatenate([prompt, text, end_token], dtype="<u4")
            start = 0
            while start < len(ids):
                loss_start = max(start, len(prompt))
                stop = min(
                    len(ids), start + capacity.tokens, loss_start + capacity.loss_tokens
                )
                yield _Piece(
                    *source_keys,
                    len(ids),
                    start,
                    ids[start:stop],
                    max(stop - loss_start, 0),
                )
                start = stop


def _pack_sequences(
    pieces: Iterator[_Piece], capacity: Capacity
) -> Iterator[list[_Piece]]:
    """Pack one window of pieces at a time. The last bin is rarely full, so it carries over to the next window."""
    carryover: list[_Piece] = []
    for new_pieces in batched(pieces, WINDOW_PIECES):
        window = [*carryover, *new_pieces]
        demands = np.array(
            [(len(piece.ids), 1, piece.loss_tokens) for piece in window]
        ).T.copy()
        *completed, carryover = (
            [window[item] for item in items] for items in pack_bins(demands, capacity)
        )
        yield from completed
    if carryover:
        yield carryover
