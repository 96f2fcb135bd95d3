"""Scaled forward-backward algorithm for hidden Markov models (Rabiner, 1989).

A task's sequences are processed as one batch, longest first, so each time step is one small matrix product.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from storefeed.llm.batches import sizes_to_offsets, offsets_to_group_ids, concat_ranges


class HmmParameters(NamedTuple):
    """Probabilities or expected counts, indexed by state, (state, next state) and (symbol, state) respectively."""

    start: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray


def log10_likelihoods(
    model: HmmParameters, symbols: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the exact log10 probability of each sequence, summed over all state paths."""
    indices, steps = _order_by_time_step(offsets)
    _, scales = _forward(model, symbols[indices], steps, remember=False)
    return np.bincount(
        offsets_to_group_ids(offsets)[indices], np.log10(scales), len(offsets) - 1
    )


def expected_counts(
    model: HmmParameters, symbols: np.ndarray, offsets: np.ndarray
) -> HmmParameters:
    """Return the expected start, transition and emission counts over all sequences."""
    indices, steps = _order_by_time_step(offsets)
    symbols = symbols[indices]
    state_probs, scales = _forward(model, symbols, steps, remember=True)
    transitions = np.zeros(model.transitions.shape)
    weighted_beta = state_probs[:0]
    for start, end in reversed(steps):
        beta = np.ones_like(state_probs[start:end])
        beta[: len(weighted_beta)] = weighted_beta @ model.transitions.T
        transitions += state_probs[start : start + len(weighted_beta)].T @ weighted_beta
        state_probs[start:end] *= beta
        weighted_beta = (
            model.emissions.take(symbols[start:end], axis=0)
            * beta
            / scales[start:end, None]
        )
    emissions = np.stack(
        [
            np.bincount(symbols, weights, len(model.emissions))
            for weights in state_probs.T
        ],
        axis=1,
    )
    return HmmParameters(
        state_probs[: steps[0][1]].sum(axis=0),
        transitions * model.transitions,
        emissions,
    )


def _order_by_time_step(
    offsets: np.ndarray,
) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Return the indices that put symbols in time-major order, and each time step's range in that order."""
    lengths = np.diff(offsets)
    active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    step_offsets = sizes_to_offsets(active_counts)
    sorted_starts = offsets[np.argsort(-lengths, kind="stable")]
    return sorted_starts[concat_ranges(0, active_counts)] + offsets_to_group_ids(
        step_offsets
    ), list(pairwise(step_offsets.tolist()))


def _forward(
    model: HmmParameters,
    symbols: np.ndarray,
    steps: list[tuple[int, int]],
    remember: bool,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the state distribution after each symbol (if ``remember``) and each symbol's probability given its prefix."""
    dtype = model.emissions.dtype
    n_states = len(model.start)
    alphas = np.empty((len(symbols) * remember, n_states), dtype)
    scales = np.empty(len(symbols), dtype)
    prior = model.start[None, :]
    ones = np.ones(n_states, dtype)
    for start, end in steps:
        alpha = model.emissions.take(symbols[start:end], axis=0)
        alpha *= prior[: end - start]
        alpha /= np.dot(alpha, ones, out=scales[start:end])[:, None]
        prior = np.dot(alpha, model.transitions)
        if remember:
            alphas[start:end] = alpha
    return alphas, scales
