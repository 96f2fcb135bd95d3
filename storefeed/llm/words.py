"""Vectorized 64-bit hashing of the words and word n-grams in a batch of texts.

A word is a run of characters other than ASCII whitespace.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from storefeed.llm.batches import sizes_to_offsets, concat_ranges

# The constants of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_BYTE_MASKS = np.array([2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64)


class Words(NamedTuple):
    """The flattened words of a batch of texts. Text ``i`` spans words ``offsets[i]:offsets[i + 1]``."""

    hashes: np.ndarray
    offsets: np.ndarray
    utf8: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= _MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def split_words(texts: pa.StringArray) -> Words:
    """Split texts into words, with each word's hash and byte range in ``utf8``. Texts must not be null."""
    # The padding separates adjacent texts and keeps 8-byte reads in bounds from any position in a word.
    padded = pc.binary_join_element_wise(
        texts, pa.scalar("", texts.type), pa.scalar(" " * 8, texts.type)
    )
    byte_offsets = sizes_to_offsets(pc.binary_length(padded).to_numpy())
    utf8 = np.frombuffer(padded.buffers()[2], np.uint8, byte_offsets[-1])
    is_word_byte = (utf8 != 32) & (utf8 - np.uint8(9) > 4)
    starts, ends = (
        np.flatnonzero(np.diff(is_word_byte, prepend=False)).reshape(-1, 2).T.copy()
    )
    return Words(
        _hash_spans(utf8, starts, ends - starts),
        np.searchsorted(starts, byte_offsets),
        utf8,
        starts,
        ends,
    )


def _hash_spans(utf8: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    uint64_view = np.ndarray(len(utf8) - 7, "<u8", utf8, strides=1)

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return (
            mix64(uint64_view[positions] & _BYTE_MASKS[np.minimum(remaining, 8)])
            + remaining.view(np.uint64) * GOLDEN_RATIO_64
        )

    hashes = hash_chunks(starts, sizes)
    long_word_indices = np.flatnonzero(sizes > 8)
    tail_chunk_counts = (sizes[long_word_indices] - 1) // 8
    word_indices = np.repeat(long_word_indices, tail_chunk_counts)
    chunk_offsets = 8 * concat_ranges(1, tail_chunk_counts)
    tail_hashes = mix64(
        hash_chunks(
            starts[word_indices] + chunk_offsets, sizes[word_indices] - chunk_offsets
        )
    )
    hashes[long_word_indices] += np.add.reduceat(
        tail_hashes, sizes_to_offsets(tail_chunk_counts)[:-1]
    )
    return hashes


def hash_runs(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Hash each word span ``hashes[start:end]`` in constant time per span.

    Uses a polynomial rolling hash, computed as the difference of two prefix sums.
    """
    base = int(mix64(np.array([seed + 1], np.uint64) * GOLDEN_RATIO_64)[0]) & ~7 | 5
    powers, inverse_powers = (
        np.cumprod(np.broadcast_to(np.uint64(factor), len(hashes)))
        for factor in (base, pow(base, -1, 2**64))
    )
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(mix64(hashes) * powers, out=prefix_sums[1:])
    return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts])


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every ``width``-word shingle, and the per-text offsets.

    A text with fewer than ``width`` words yields one shingle of all its words; a text without words yields none.
    """
    word_counts = np.diff(words.offsets)
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    starts = concat_ranges(words.offsets[:-1], shingle_counts)
    ends = starts + np.repeat(np.minimum(word_counts, width), shingle_counts)
    return hash_runs(words.hashes, starts, ends), sizes_to_offsets(shingle_counts)
