"""Tests for the hashed n-gram quality classifier."""

import zlib
from collections import defaultdict
from itertools import pairwise
from math import copysign, exp, sqrt

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from storefeed.llm import quality_classifier
from storefeed.llm.corpus import read_table
from storefeed.llm.quality_classifier import (
    FeatureHasher,
    TrainingConfig,
    classify_texts,
    sharded_examples,
    train_classifier,
)
from storefeed.llm.queries import quality_scores
from storefeed.operators import joins
from storefeed.session import session_setting
from tests.comparing import get_physical_plan, values
from tests.llm.texts import EDGE_CASE_ROWS, generate_prose

SMALL_FEATURES = FeatureHasher(bits=12)
TEXTS = [generate_prose(30, n, ("es", "en")[n % 2]) for n in range(60)]


@pytest.fixture(scope="module")
def labels(spark):
    return spark.range(len(TEXTS)).selectExpr("id AS doc_id", "id % 2 AS quality")


def test_classifies_held_out_sample_documents(spark, sample, sample_texts):
    scores = quality_scores(spark, sample).checkpoint()
    assert values(scores, "doc_id", "held_out") == [
        (i, zlib.crc32(b"%d" % i) % 4 == 2) for i in sorted(sample_texts)
    ]
    labelled = scores.filter("held_out").join(
        read_table(spark, sample, "labels"), "doc_id"
    )
    positive_rates = dict(labelled.groupBy("quality").avg("predicted").collect())
    assert positive_rates[1] > 0.95 and positive_rates[0] < 0.15


def test_single_shard_matches_reference_ftrl_updates(documents_of, labels):
    config = TrainingConfig(alpha=0.5, beta=1, l1=0.1, l2=0.2, passes=2)
    z, n = defaultdict(float), defaultdict(float)

    def compute_weight(i):
        thresholded_z = z[i] - copysign(config.l1, z[i]) if abs(z[i]) > config.l1 else 0
        return -thresholded_z / ((config.beta + sqrt(n[i])) / config.alpha + config.l2)

    offsets, feature_indices, feature_values = SMALL_FEATURES.of(pa.array(TEXTS))
    vectors = [
        dict(zip(feature_indices[start:end], feature_values[start:end]))
        for start, end in pairwise(offsets)
    ]
    for doc_id, label in labels.orderBy(F.xxhash64("doc_id")).collect() * config.passes:
        error = (
            1
            / (1 + exp(-sum(compute_weight(i) * x for i, x in vectors[doc_id].items())))
            - label
        )
        for i, x in vectors[doc_id].items():
            z[i] += error * x - (
                sqrt(n[i] + (error * x) ** 2) - sqrt(n[i])
            ) / config.alpha * compute_weight(i)
            n[i] += (error * x) ** 2

    model = train_classifier(
        documents_of(TEXTS), labels, features=SMALL_FEATURES, training=config
    )
    np.testing.assert_allclose(
        model.weights,
        [compute_weight(i) for i in range(2**SMALL_FEATURES.bits)],
        atol=1e-5,
    )


def test_sharded_training_is_independent_of_partitioning(documents_of, labels):
    config = TrainingConfig(passes=2, shard_examples=10, max_examples=40)
    documents = documents_of(TEXTS)
    input_dfs = (documents, documents.repartition(7))
    model, repartitioned_model = (
        train_classifier(df, labels, "quality", SMALL_FEATURES, config)
        for df in input_dfs
    )
    np.testing.assert_allclose(model.weights, repartitioned_model.weights, atol=1e-9)
    test_df = documents_of([generate_prose(40, 100, "es"), generate_prose(40, 101)])
    (_, spanish_score), (_, english_score) = values(classify_texts(test_df, model))
    assert spanish_score < 0.2 and english_score > 0.8


def test_broadcasts_bounded_label_sample_regardless_of_table_size(
    spark, documents_of, labels, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(quality_classifier, "BROADCAST_LABELS", 40)
    documents = documents_of(TEXTS)
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        sampled_df, full_df = (
            sharded_examples(
                documents, labels, "quality", TrainingConfig(max_examples=n)
            )
            for n in (20, 60)
        )
        assert "BroadcastHashJoin" in get_physical_plan(
            sampled_df
        ) and "BroadcastHashJoin" not in get_physical_plan(full_df)
        assert set(values(sampled_df)) < set(
            values(full_df)
        ) and full_df.count() == len(TEXTS)


def test_handles_edge_case_rows(spark, odd_documents):
    rows = [
        (5, 1),
        (7, 1),
        (7, 0),
        (1, 0),
        (6, 0),
        (4, None),
        (3, 5),
        (None, 0),
        (99, 1),
    ]
    labels = spark.createDataFrame(rows, "doc_id long, quality int").coalesce(1)
    scores = values(
        classify_texts(
            odd_documents,
            train_classifier(odd_documents, labels, features=SMALL_FEATURES),
        )
    )
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scores
    )
    scores_by_id = dict(scores)
    assert scores_by_id[1] == scores_by_id[2] == scores_by_id[3] < 0.5 < scores_by_id[7]


def test_handles_empty_table(no_documents, documents_of, labels):
    model = train_classifier(no_documents, labels.limit(0), features=SMALL_FEATURES)
    assert classify_texts(no_documents, model).isEmpty()
    assert values(classify_texts(documents_of([None, "one"]), model), "score") == [
        0.5,
        0.5,
    ]
