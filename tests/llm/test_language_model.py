"""Tests for the hidden Markov language model."""

import zlib
from itertools import pairwise, product
from math import isfinite, log10, prod

import numpy as np
import pytest

from storefeed.llm import language_model
from storefeed.llm.batches import sizes_to_offsets
from storefeed.llm.language_model import CLASSES, score_texts, train_language_model
from storefeed.llm.markov import HmmParameters, expected_counts, log10_likelihoods
from storefeed.llm.queries import language_model_scores
from tests.comparing import values
from tests.llm.brute_force import unigram_scores
from tests.llm.texts import EDGE_CASE_ROWS, EDGE_CASE_TEXTS, generate_prose

BASE_SCORE_COLUMNS = ("doc_id", "n_tokens", "n_known", "train_tokens", "base_score")


def assert_base_scores(scores, texts, training_texts):
    expected = [
        (doc_id, *metrics)
        for doc_id, metrics in sorted(unigram_scores(texts, training_texts).items())
    ]
    np.testing.assert_allclose(
        values(scores, *BASE_SCORE_COLUMNS), expected, rtol=1e-10
    )


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    model = HmmParameters(
        rng.dirichlet([1] * 3), rng.dirichlet([1] * 3, 3), rng.dirichlet([1] * 4, 3).T
    )
    sequences = [[2], [0, 3, 3, 1, 2], [1, 1], [3, 0, 2, 2, 0]]
    likelihoods = []
    counts = HmmParameters(*map(np.zeros_like, model))
    for symbols in sequences:
        path_probs = {
            path: model.start[path[0]]
            * prod(model.transitions[transition] for transition in pairwise(path))
            * prod(model.emissions[symbols, path])
            for path in product(range(3), repeat=len(symbols))
        }
        likelihoods.append(sum(path_probs.values()))
        for path, prob in path_probs.items():
            for table, indices in zip(
                counts, (path[:1], pairwise(path), zip(symbols, path))
            ):
                for index in indices:
                    table[index] += prob / likelihoods[-1]

    batch = np.concatenate(sequences), sizes_to_offsets(list(map(len, sequences)))
    np.testing.assert_allclose(log10_likelihoods(model, *batch), np.log10(likelihoods))
    np.testing.assert_allclose(
        np.vstack(expected_counts(model, *batch)), np.vstack(counts)
    )


def test_scaling_prevents_underflow_on_long_sequences():
    model = HmmParameters(
        np.array([0.5, 0.5]), np.array([[0.9, 0.1], [0.3, 0.7]]), np.full((2, 2), 0.5)
    )
    assert log10_likelihoods(
        model, np.zeros(9000, int), np.array([0, 9000])
    ) == pytest.approx(9000 * log10(0.5))


def test_sample_base_scores_are_exact_and_model_beats_baseline_on_held_out_texts(
    spark, sample, sample_texts
):
    scores = language_model_scores(spark, sample).checkpoint()
    held_out_ids = sorted(
        doc_id for doc_id in sample_texts if zlib.crc32(b"%d" % doc_id) % 7 == 2
    )
    assert_base_scores(
        scores,
        sample_texts,
        [text for i, text in sample_texts.items() if i not in held_out_ids],
    )
    assert values(scores.filter("held_out"), "doc_id") == held_out_ids
    (gain_per_token,) = (
        scores.filter("held_out")
        .selectExpr("sum(score - base_score) / sum(n_tokens)")
        .first()
    )
    assert gain_per_token > 0.3


def test_hidden_states_learn_to_penalize_language_switches(documents_of, monkeypatch):
    train_df = documents_of(
        [generate_prose(150, n, ("en", "es")[n % 2]) for n in range(60)]
    )
    english = generate_prose(40, 100).split()
    spanish = generate_prose(40, 101, "es").split()
    test_df = documents_of(
        [" ".join(english + spanish), " ".join(map(" ".join, zip(english, spanish)))]
    )
    model = train_language_model(train_df, emitted_tokens=50)
    concatenated, interleaved = values(
        score_texts(test_df, model), "doc_id", "base_score", "score"
    )
    assert (
        concatenated[1] == pytest.approx(interleaved[1])
        and concatenated[2] > interleaved[2] + 20
    )
    assert (
        sum(model.class_sizes) + sum(model.vocabulary.counts[:50] + 1)
        == 60 * 151 + model.distinct_tokens + CLASSES
    )

    # Scores must not depend on the partitioning or on how many token counts are sent to the tasks.
    monkeypatch.setattr(language_model, "FREQUENT_TOKENS", 60)
    rescored = score_texts(
        test_df, train_language_model(train_df.repartition(5), emitted_tokens=50)
    )
    np.testing.assert_allclose(
        values(rescored, "doc_id", "base_score", "score"),
        [concatenated, interleaved],
        rtol=1e-5,
    )


def test_handles_edge_case_rows(odd_documents):
    scores = score_texts(
        odd_documents, train_language_model(odd_documents, passes=1)
    ).checkpoint()
    assert_base_scores(scores, EDGE_CASE_TEXTS, [text for _, text in EDGE_CASE_ROWS])
    assert all(isfinite(score) and score < 0 for score in values(scores, "score"))


def test_handles_empty_table(no_documents, documents_of):
    model = train_language_model(no_documents, passes=1)
    assert score_texts(no_documents, model).isEmpty()
    assert values(score_texts(documents_of(["new"]), model)) == [
        (0, 2, 0, 0, 0, pytest.approx(-2 * log10(CLASSES)))
    ]
