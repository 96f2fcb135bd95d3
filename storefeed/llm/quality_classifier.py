"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

The update rule follows McMahan et al., "Ad click prediction: a view from the trenches", 2013. Updates
are sequential, so each shard trains independently, and Spark averages each feature's optimizer state
across the shards that contain it (parameter mixing). The examples are shuffled once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from math import ceil, tanh
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefeed.llm.batches import (
    Batches,
    Columns,
    map_batches,
    offsets_to_group_ids,
    slices,
)
from storefeed.llm.corpus import (
    select_document_texts,
    deduplicate_by_id,
    coalesce_to_empty,
)
from storefeed.llm.words import GOLDEN_RATIO_64, mix64, split_words

# A shard buffers examples up to about this many features (64 MB) and runs all epochs on them before reading more.
WINDOW_FEATURES = 4_000_000

# Maximum number of labels (16 bytes each) to broadcast. Joining a larger sample needs an extra shuffle.
BROADCAST_LABELS = 2_000_000

_STATE = "feature int, gradient float, square float"

# Character class of each byte: 1 digit, 2 uppercase letter, 3 other letter, 4 period or comma, otherwise 0.
_KINDS = np.zeros(256, np.uint64)
_KINDS[list(digits.encode())] = 1
_KINDS[list(ascii_uppercase.encode())] = 2
_KINDS[[*ascii_lowercase.encode(), *range(128, 256)]] = 3
_KINDS[list(b".,")] = 4


@dataclass(frozen=True)
class FeatureHasher:
    """Hashes n-grams of up to ``order`` words into ``2**bits`` features; feature 0 is the bias.

    N-grams are extracted from both words and word shapes. A shape encodes the classes of a word's
    first and last character, and whether it repeats the previous word. Shapes help the model
    generalize to out-of-vocabulary words.
    """

    order: int = 2
    bits: int = 20

    def of(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the texts as a CSR matrix: row offsets, feature indices and square roots of term frequencies."""
        words = split_words(texts)
        text_ids = offsets_to_group_ids(words.offsets)
        word_counts = np.diff(words.offsets)
        is_repeat = np.zeros(len(text_ids), bool)
        is_repeat[1:] = (words.hashes[1:] == words.hashes[:-1]) & (
            text_ids[1:] == text_ids[:-1]
        )
        shapes = (
            16 * _KINDS[words.utf8[words.starts]]
            + 2 * _KINDS[words.utf8[words.ends - 1]]
            + is_repeat
        )
        flat_indices = [np.arange(len(texts)) << self.bits]
        for tokens in (words.hashes, shapes):
            ngrams = np.ones(len(tokens) + 1, np.uint64)
            for shift in range(self.order):
                ngrams = mix64(ngrams[:-1] * GOLDEN_RATIO_64 + tokens[shift:])
                features = np.maximum(
                    (ngrams >> np.uint64(64 - self.bits)).view(np.int64), 1
                )
                flat_indices.append(
                    (text_ids[shift:] << self.bits | features)[
                        text_ids[shift:] == text_ids[: len(ngrams)]
                    ]
                )
        flat_indices, counts = np.unique(
            np.concatenate(flat_indices), return_counts=True
        )
        rows = flat_indices >> self.bits
        features = flat_indices & (1 << self.bits) - 1
        values = np.where(
            features > 0, np.sqrt(counts / np.maximum(word_counts, 1)[rows]), 1
        )
        return np.searchsorted(rows, np.arange(len(texts) + 1)), features, values


@dataclass(frozen=True)
class TrainingConfig:
    """FTRL learning rate (``alpha``, ``beta``), regularization (``l1``, ``l2``) and sharding settings.

    About ``max_examples`` labelled documents are sampled by id hash, or all of them if there are
    fewer. Each shard holds about ``shard_examples`` examples.
    """

    alpha: float = 1.0
    beta: float = 0.2
    l1: float = 0.01
    l2: float = 0.01
    passes: int = 3
    shard_examples: int = 4000
    max_examples: int = 1_000_000

    def weights(
        self, gradient_sums: np.ndarray, squared_sums: np.ndarray
    ) -> np.ndarray:
        """Compute the FTRL weights from the sums of adjusted gradients and of squared gradients."""
        soft_thresholded = gradient_sums - np.minimum(
            np.maximum(gradient_sums, -self.l1), self.l1
        )
        return -soft_thresholded / (
            (self.beta + np.sqrt(squared_sums)) / self.alpha + self.l2
        )


class Classifier(NamedTuple):
    """A trained model: one weight per feature."""

    features: FeatureHasher
    weights: np.ndarray


def sharded_examples(
    documents: DataFrame, labels: DataFrame, label: str, training: TrainingConfig
) -> DataFrame:
    """Return the sample's ``doc_id``, ``text``, ``label`` and ``shard``, partitioned by shard in deterministic order."""
    labels_df = labels.select(
        F.col("doc_id").cast("long"), F.col(label).cast("double").alias("label")
    )
    labels_df = deduplicate_by_id(labels_df.filter("label IN (0, 1)"), "doc_id")
    num_labels = max(labels_df.count(), 1)
    sampled_df = labels_df.filter(
        F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(num_labels))
        < training.max_examples
    )
    num_shards = ceil(min(num_labels, training.max_examples) / training.shard_examples)
    can_broadcast = (
        num_labels <= BROADCAST_LABELS or sampled_df.count() <= BROADCAST_LABELS
    )
    examples_df = select_document_texts(documents).join(
        F.broadcast(sampled_df) if can_broadcast else sampled_df, "doc_id"
    )
    examples_df = examples_df.withColumn(
        "shard", F.pmod(F.xxhash64("doc_id", F.lit("shard")), F.lit(num_shards))
    )
    return examples_df.repartition("shard").sortWithinPartitions(
        "shard", F.xxhash64("doc_id"), "doc_id"
    )


def train_classifier(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    features: FeatureHasher = FeatureHasher(),
    training: TrainingConfig = TrainingConfig(),
) -> Classifier:
    """Train a binary classifier on document ``text`` and a 0/1 column of ``labels``, joined on ``doc_id``.

    Other label values, including null, and labels without a document are ignored. Null and duplicate
    ids follow ``deduplicate_by_id`` in both tables. With no examples, all weights are 0 and every score is 0.5.
    Shard assignment and order depend only on the ids, so input partitioning doesn't affect the model.
    """
    examples_df = sharded_examples(documents, labels, label, training)
    shard_states_df = map_batches(
        examples_df, partial(_train_shards, features, training), _STATE
    )
    averaged = shard_states_df.groupBy("feature").avg("gradient", "square").toArrow()
    active_indices, *state = (column.to_numpy() for column in averaged.columns)
    weights = np.zeros(1 << features.bits)
    weights[active_indices] = training.weights(*state)
    return Classifier(features, weights)


def classify_texts(documents: DataFrame, model: Classifier) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability of label 1 given only its full text.

    Every row is scored, even if its id is null or duplicated. A null or empty text is scored on the
    bias alone. Other columns are ignored, and empty input produces no rows.
    """
    texts_df = documents.select(F.col("doc_id").cast("long"), coalesce_to_empty("text"))
    weights = documents.sparkSession.sparkContext.broadcast(model.weights)
    return map_batches(
        texts_df,
        partial(_classify_batches, model.features, weights),
        "doc_id long, score double",
    )


class _Example(NamedTuple):
    shard: int
    label: float
    features: np.ndarray
    values: np.ndarray


def _featurize_examples(
    features: FeatureHasher, batches: Batches
) -> Iterator[_Example]:
    for batch in slices(batches, limit=2**19):
        offsets, indices, values = features.of(batch["text"])
        for shard, label, (start, end) in zip(
            batch["shard"].tolist(), batch["label"].tolist(), pairwise(offsets)
        ):
            yield _Example(shard, label, indices[start:end], values[start:end])


def _repeat_for_epochs(examples: Iterator[_Example], passes: int) -> Iterator[_Example]:
    buffer, num_features = [], 0
    for example in examples:
        buffer.append(example)
        if (num_features := num_features + len(example.features)) >= WINDOW_FEATURES:
            yield from buffer * passes
            buffer, num_features = [], 0
    yield from buffer * passes


def _train_shards(
    features: FeatureHasher, training: TrainingConfig, batches: Batches
) -> Columns:
    """Train each shard and yield the two FTRL accumulators for every feature in its examples."""
    for _, shard in groupby(
        _featurize_examples(features, batches), key=lambda example: example.shard
    ):
        gradient_sums, squared_sums = state = np.zeros((2, 1 << features.bits))
        for _, label, indices, values in _repeat_for_epochs(shard, training.passes):
            old_squared = squared_sums[indices]
            weights = training.weights(gradient_sums[indices], old_squared)
            gradient = ((1 + tanh(weights @ values / 2)) / 2 - label) * values
            squared_sums[indices] = new_squared = old_squared + gradient * gradient
            gradient_sums[indices] += (
                gradient
                - (np.sqrt(new_squared) - np.sqrt(old_squared))
                / training.alpha
                * weights
            )
        active_indices = np.flatnonzero(squared_sums)
        yield active_indices, *state[:, active_indices].astype(np.float32)


def _classify_batches(
    features: FeatureHasher, weights: Broadcast, batches: Batches
) -> Columns:
    for batch in slices(batches, limit=2**19):
        offsets, indices, values = features.of(batch["text"])
        margins = np.add.reduceat(weights.value[indices] * values, offsets[:-1])
        yield batch["doc_id"], (1 + np.tanh(margins / 2)) / 2
