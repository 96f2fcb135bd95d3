"""Score texts with a hidden Markov model (HMM) language model trained on the corpus itself.

Tokens are ASCII-lowercased words, plus one end token per text. States emit the most frequent
tokens directly. Any other token is emitted as a class derived from its last two bytes, with a
within-class probability based on add-one smoothed training counts. This keeps the HMM at a fixed
size, while the token count table grows with the corpus and stays in Spark.

Training uses Baum-Welch: on each pass, every task accumulates the expected counts for its texts,
and Spark sums them across tasks.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from math import log10
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefeed.llm.batches import (
    Batches,
    Columns,
    as_lists,
    map_batches,
    sizes_to_offsets,
    concat_ranges,
    slices,
)
from storefeed.llm.corpus import select_document_texts, coalesce_to_empty
from storefeed.llm.markov import HmmParameters, expected_counts, log10_likelihoods
from storefeed.llm.words import split_words
from storefeed.settings import require_at_least
from storefeed.storage.scratch import materialize

# A token is a 64-bit hash whose lowest byte is its class.
CLASSES = 256
END = 0

# Training restarts the Markov chain after this many tokens to bound memory use. Scoring never restarts it.
SEGMENT_TOKENS = 512

# Maximum number of frequent tokens sent to every task with their counts (4 MB). The rest are looked up with a join.
FREQUENT_TOKENS = 2**18

_MIN_EMITTED_COUNT = 4
_STAY = 0.95
_UNIGRAM_WEIGHT = 0.05
_SCORED = (
    "doc_id long, n_tokens long, log_counts double, score double, rare array<long>"
)


class Vocabulary(NamedTuple):
    """The top ``tokens`` and their ``counts``, most frequent first. States emit the first ``emitted`` directly."""

    tokens: pd.Index
    counts: np.ndarray
    emitted: int

    def look_up(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's vocabulary index (-1 if out of vocabulary) and its emission symbol."""
        indices = self.tokens.get_indexer(tokens)
        return indices, np.where(
            (indices >= 0) & (indices < self.emitted),
            CLASSES + indices,
            tokens & CLASSES - 1,
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``counts`` holds every training ``token`` with its ``count``."""

    markov: HmmParameters
    vocabulary: Vocabulary
    class_sizes: np.ndarray
    counts: DataFrame
    train_tokens: int
    distinct_tokens: int


def train_language_model(
    documents: DataFrame,
    states: int = 8,
    passes: int = 4,
    emitted_tokens: int = 2**15,
    seed: int = 0,
) -> LanguageModel:
    """Train on the full ``text`` of every row, including duplicate rows. Null text is treated as empty.

    States directly emit up to ``emitted_tokens`` tokens, chosen from those seen at least four times.
    With empty input, the model assigns every class the same probability.
    """
    require_at_least("states", states, 1)
    texts = documents.select(coalesce_to_empty("text"))
    partial_counts = map_batches(texts, _count_tokens, "token long, count long")
    counts = materialize(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
    )
    tokens, frequencies = _get_top_tokens(counts, max(FREQUENT_TOKENS, emitted_tokens))
    n_eligible = int((frequencies >= _MIN_EMITTED_COUNT).sum())
    vocabulary = Vocabulary(
        pd.Index(tokens), frequencies, min(emitted_tokens, n_eligible)
    )

    class_stats = np.zeros((CLASSES, 2), np.int64)
    for class_id, *stats in (
        counts.groupBy(F.pmod("token", F.lit(CLASSES)))
        .agg(F.sum("count"), F.count("*"))
        .collect()
    ):
        class_stats[class_id] = stats
    emitted_sizes = frequencies[: vocabulary.emitted] + 1
    emitted_by_class = np.bincount(
        tokens[: vocabulary.emitted] % CLASSES, emitted_sizes, CLASSES
    )
    class_sizes = class_stats.sum(axis=1) + 1 - emitted_by_class
    symbol_counts = np.concatenate([class_sizes, emitted_sizes])
    unigram = symbol_counts / symbol_counts.sum()

    markov = _initialize_model(unigram, states, seed)
    for _ in range(passes):
        markov = _maximization_step(
            _aggregate_expected_counts(texts, vocabulary, markov), unigram
        )
    return LanguageModel(
        markov, vocabulary, class_sizes, counts, *class_stats.sum(axis=0).tolist()
    )


def score_texts(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each document's ``doc_id``, token counts and log10 probability under the model (``score``).

    ``n_tokens`` includes the end token, ``n_known`` counts tokens seen in training, and
    ``train_tokens`` is the size of the training data. ``base_score`` is the log10 probability under
    an add-one smoothed unigram model, a baseline that shows what the hidden states contribute.

    Null or empty text is scored as just the end token. Scaling keeps the score exact at any length. Null and
    duplicate ids are handled as in ``deduplicate_by_id``. Other columns are ignored, and empty input returns no rows.
    """
    score_fn = partial(
        _score_batches, model.vocabulary, model.markov, model.class_sizes
    )
    scored = materialize(
        map_batches(select_document_texts(documents), score_fn, _SCORED)
    )
    # A token that was rare in training may be a skewed join key here. Adaptive query execution then splits its rows.
    rare_tokens = scored.select("doc_id", F.explode("rare").alias("token")).join(
        model.counts, "token"
    )
    rare_stats = rare_tokens.groupBy("doc_id").agg(
        F.count("*").alias("known"), F.sum(F.log10(F.col("count") + 1)).alias("logs")
    )
    rare_log_counts = F.coalesce("logs", F.lit(0.0))
    smoothed_total = model.train_tokens + model.distinct_tokens + 1
    return (
        scored.withColumn("rare", F.size("rare"))
        .join(rare_stats, "doc_id", "left")
        .select(
            "doc_id",
            "n_tokens",
            (F.col("n_tokens") - F.col("rare") + F.coalesce("known", F.lit(0))).alias(
                "n_known"
            ),
            F.lit(model.train_tokens).cast("long").alias("train_tokens"),
            (
                F.col("log_counts")
                + rare_log_counts
                - F.col("n_tokens") * log10(smoothed_total)
            ).alias("base_score"),
            (F.col("score") + rare_log_counts).alias("score"),
        )
    )


def tokenize_texts(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the tokens of all texts as one flat array, and each text's offset into it."""
    words = split_words(pc.ascii_lower(texts))
    last_byte = words.utf8[words.ends - 1]
    prev_byte = words.utf8[np.maximum(words.ends - 2, words.starts)]
    tokens = (
        words.hashes.view(np.int64) & -CLASSES | last_byte + np.uint8(37) * prev_byte
    )
    return np.insert(tokens, words.offsets[1:], END), words.offsets + np.arange(
        len(words.offsets)
    )


def _count_tokens(batches: Batches) -> Columns:
    for batch in slices(batches, limit=32 * 2**20):
        tokens = np.concatenate(
            [tokenize_texts(chunk["text"])[0] for chunk in slices([batch])]
        )
        yield np.unique(tokens, return_counts=True)


def _get_top_tokens(
    counts: DataFrame, max_tokens: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return close to (at most) ``max_tokens`` tokens with their counts, sorted descending by count, then token.

    The cutoff comes from a histogram, because a top-k query would send every partition's top k to a single task.
    """
    level = F.col("count") * 256 + F.shiftright("token", 56)
    histogram = counts.groupBy(level.alias("level")).agg(F.count("*").alias("tokens"))
    levels, sizes = (
        column.to_numpy()
        for column in histogram.orderBy(F.desc("level"))
        .limit(max_tokens)
        .toArrow()
        .columns
    )
    top_tokens = counts.where(
        level >= min(levels[np.cumsum(sizes) <= max_tokens].tolist(), default=None)
    ).toArrow()
    tokens, frequencies = top_tokens.sort_by(
        [("count", "descending"), ("token", "descending")]
    ).columns
    return tokens.to_numpy(), frequencies.to_numpy()


def _initialize_model(unigram: np.ndarray, n_states: int, seed: int) -> HmmParameters:
    """Initialize with high self-transition probabilities and randomized emissions, so states diverge in a few passes."""
    emissions = unigram[:, None] * np.random.default_rng(seed).lognormal(
        size=(len(unigram), n_states)
    )
    transitions = _STAY * np.eye(n_states) + (1 - _STAY) / n_states
    return HmmParameters(
        np.full(n_states, 1 / n_states), transitions, emissions / emissions.sum(axis=0)
    )


def _maximization_step(counts: HmmParameters, unigram: np.ndarray) -> HmmParameters:
    """Re-estimate the parameters from expected counts, with smoothing so that no text has zero probability."""
    start = counts.start + 1
    transitions = counts.transitions + 1
    emissions = counts.emissions + unigram[:, None]
    emissions = (1 - _UNIGRAM_WEIGHT) * emissions / emissions.sum(
        axis=0
    ) + _UNIGRAM_WEIGHT * unigram[:, None]
    return HmmParameters(
        start / start.sum(),
        transitions / transitions.sum(axis=1, keepdims=True),
        emissions,
    )


def _aggregate_expected_counts(
    texts: DataFrame, vocabulary: Vocabulary, markov: HmmParameters
) -> HmmParameters:
    """Sum the expected counts over all texts. They are shuffled as rows of one matrix with a column per state."""
    state_columns = [f"state_{i}" for i in range(len(markov.start))]
    schema = ", ".join(["line int", *(f"{name} float" for name in state_columns)])
    n_emitted = vocabulary.emitted
    emitted_vocabulary = Vocabulary(
        vocabulary.tokens[:n_emitted], vocabulary.counts[:n_emitted], n_emitted
    )
    partial_counts = map_batches(
        texts, partial(_expectation_step, emitted_vocabulary, markov), schema
    )
    row_indices, *columns = (
        partial_counts.groupBy("line").sum(*state_columns).toArrow().columns
    )
    total = np.zeros_like(np.vstack(markov))
    total[row_indices.to_numpy()] = np.column_stack(
        [column.to_numpy() for column in columns]
    )
    return HmmParameters(
        total[0], total[1 : len(state_columns) + 1], total[len(state_columns) + 1 :]
    )


def _expectation_step(
    vocabulary: Vocabulary, markov: HmmParameters, batches: Batches
) -> Columns:
    markov = HmmParameters(*(param.astype(np.float32) for param in markov))
    total = np.zeros(np.vstack(markov).shape)
    for batch in slices(batches):
        tokens, offsets = tokenize_texts(batch["text"])
        segment_counts = -(-np.diff(offsets) // SEGMENT_TOKENS)
        starts = np.repeat(
            offsets[:-1], segment_counts
        ) + SEGMENT_TOKENS * concat_ranges(0, segment_counts)
        total += np.vstack(
            expected_counts(
                markov, vocabulary.look_up(tokens)[1], np.append(starts, len(tokens))
            )
        )
    row_indices = np.flatnonzero(total.any(axis=1))
    yield row_indices, *total[row_indices].astype(np.float32).T


def _score_batches(
    vocabulary: Vocabulary,
    markov: HmmParameters,
    class_sizes: np.ndarray,
    batches: Batches,
) -> Columns:
    """Yield scores that treat out-of-vocabulary tokens as unseen, along with those tokens."""
    log_counts = np.log10(np.append(vocabulary.counts, 0) + 1)
    log_class_sizes = np.log10(class_sizes)
    for batch in slices(batches, limit=4 * 2**20):
        tokens, offsets = tokenize_texts(batch["text"])
        indices, symbols = vocabulary.look_up(tokens)
        token_log_counts = log_counts[indices]
        is_rare = indices < 0
        within_class_log_probs = np.where(
            symbols < CLASSES,
            token_log_counts - log_class_sizes[tokens & CLASSES - 1],
            0,
        )
        scores = log10_likelihoods(markov, symbols, offsets) + np.add.reduceat(
            within_class_log_probs, offsets[:-1]
        )
        rare_tokens = as_lists(sizes_to_offsets(is_rare)[offsets], tokens[is_rare])
        yield batch["doc_id"], np.diff(offsets), np.add.reduceat(
            token_log_counts, offsets[:-1]
        ), scores, rare_tokens
