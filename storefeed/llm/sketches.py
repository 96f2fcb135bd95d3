"""Shingle sets, fast similarity sketches, and exact Jaccard comparison of a bounded number of sets."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from storefeed.llm.batches import sizes_to_offsets, offsets_to_group_ids
from storefeed.llm.words import GOLDEN_RATIO_64, mix64, shingles, split_words
from storefeed.settings import require_at_least

_EMPTY = np.uint64(2**64 - 1)


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if their sets of ``width``-word shingles have a Jaccard similarity of at least ``percent``.

    Two texts are only guaranteed to be compared if their sketches collide in one of ``bands`` LSH bands
    of ``rows`` coordinates. With the defaults, the false negative rate is one in seven million at 80%
    similarity and one in fifteen billion at 85%. A lower ``percent`` needs fewer rows or more bands.
    """

    width: int = 5
    percent: int = 80
    bands: int = 40
    rows: int = 5

    def __post_init__(self) -> None:
        for name in ("width", "percent", "bands", "rows"):
            require_at_least(name, getattr(self, name), 1)


def shingle_sets(texts: pa.StringArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct shingle hashes of each ASCII-lowercased text, and the per-text offsets."""
    hashes, offsets = shingles(split_words(pc.ascii_lower(texts)), width)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[offsets] = True
    distinct_indices = np.flatnonzero(is_first[:-1])
    return hashes[distinct_indices], np.searchsorted(distinct_indices, offsets)


def fast_sketches(elements: np.ndarray, offsets: np.ndarray, size: int) -> np.ndarray:
    """Sketch each set as ``size`` coordinates (Dahlgaard, Knudsen and Thorup, "Fast similarity sketching", 2017).

    Each round hashes every element to a bin and a value, and each bin keeps the minimum value from
    its earliest round. A set is done once all its bins are filled, which takes one round for a large
    set. Rounds ``size`` to ``2 * size - 1`` each assign all elements to a single bin, so a non-empty
    set has no empty bins. Two sketches agree in a coordinate with probability equal to the sets'
    Jaccard similarity, and the number of agreements obeys Chernoff bounds.
    """
    sketches = np.full((len(offsets) - 1, size), _EMPTY)
    set_ids = offsets_to_group_ids(offsets)
    is_unfilled = np.diff(offsets) > 0
    round_bits = (2 * size).bit_length()
    for round_index, salt in enumerate(
        np.arange(1, 2 * size + 1, dtype=np.uint64) * GOLDEN_RATIO_64
    ):
        if not len(elements):
            break
        hashes = mix64(elements + salt)
        bins = (
            (hashes.view(np.int64) & 2**32 - 1) * size >> 32
            if round_index < size
            else round_index - size
        )
        values = hashes >> np.uint64(round_bits) | np.uint64(
            round_index << 64 - round_bits
        )
        np.minimum.at(sketches.reshape(-1), set_ids * size + bins, values)
        is_unfilled[is_unfilled] = (sketches[is_unfilled] == _EMPTY).any(axis=1)
        is_active = is_unfilled[set_ids]
        elements = elements[is_active]
        set_ids = set_ids[is_active]
    return sketches


def band_keys(sketches: np.ndarray, bands: int) -> np.ndarray:
    """Return an LSH bucket key for each band of each sketch. Keys are not shared across bands."""
    keys = np.arange(bands, dtype=np.uint64)
    for coordinates in np.moveaxis(sketches.reshape(len(sketches), bands, -1), 2, 0):
        keys = mix64(keys * GOLDEN_RATIO_64 + coordinates)
    return keys.view(np.int64)


def merge_similar(
    sets: list[np.ndarray], labels: np.ndarray, threshold_percent: int
) -> np.ndarray:
    """Return the labels after merging the components of every pair of similar sets under the smaller label.

    Intersections are exact, computed from bitmaps of the elements that occur in more than one set.
    Sets that already share a label are not compared, so a group of duplicates takes a single pass.
    """
    sizes = np.array([len(elements) for elements in sets])
    _, codes, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = counts[codes] > 1
    bit_indices = np.cumsum(counts > 1)[codes[is_shared]]
    bitmap_width = np.count_nonzero(counts > 1) // 64 + 1
    bitmaps = np.zeros((len(sets), bitmap_width), np.uint64)
    flat_indices = offsets_to_group_ids(sizes_to_offsets(sizes))[
        is_shared
    ] * bitmap_width + (bit_indices >> 6)
    np.add.at(
        bitmaps.reshape(-1),
        flat_indices,
        np.uint64(1) << (bit_indices & 63).view(np.uint64),
    )

    labels = labels.copy()
    for i in range(len(sets) - 1):
        candidates = i + 1 + np.flatnonzero(labels[i + 1 :] != labels[i])
        intersections = np.bitwise_count(bitmaps[candidates] & bitmaps[i]).sum(
            axis=1, dtype=np.int64
        )
        matches = candidates[
            100 * intersections
            >= threshold_percent * (sizes[i] + sizes[candidates] - intersections)
        ]
        if len(matches):
            labels_to_merge = np.append(labels[matches], labels[i])
            labels[(labels[:, None] == labels_to_merge).any(axis=1)] = (
                labels_to_merge.min()
            )
    return labels
