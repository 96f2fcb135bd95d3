"""Tests for quality rules based on divergence from reference language profiles."""

import random
from math import log2, sqrt

import pytest
from pyspark.sql import functions as F

from storefeed.llm.corpus import read_table
from storefeed.llm.quality_rules import (
    LanguageProfile,
    evaluate_document_quality,
    filter_by_quality,
    build_language_profiles,
)
from storefeed.llm.queries import quality_verdicts
from tests.comparing import nulls_first, get_physical_plan, values
from tests.llm.brute_force import compute_text_metrics
from tests.llm.texts import COMMON_WORDS, EDGE_CASE_ROWS, generate_prose, generate_words

METRIC_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)

# Synthetic low-quality texts: symbol noise, all caps, a keyword list and a table of numbers.
LOW_QUALITY_TEXTS = [
    " ".join(f"{word}###" for word in generate_words(90, 1)),
    generate_prose(90, 2).upper(),
    " | ".join(word for word in generate_words(200, 3) if len(word) > 4),
    " ".join(map(str, range(1000, 1090))),
]


@pytest.fixture(scope="module")
def references(documents_of):
    texts = [generate_prose(200, n, "es" if n < 12 else "en") for n in range(30)]
    documents = documents_of([*texts, *LOW_QUALITY_TEXTS, None, " "])
    return build_language_profiles(
        documents.withColumn("lang", F.expr("if(doc_id < 12, 'es', 'en')")),
        common_words=8,
    )


def test_sample_metrics_are_exact_and_verdicts_match_labels(
    spark, sample, sample_texts
):
    verdicts = quality_verdicts(spark, sample)
    assert not any(
        operator in get_physical_plan(verdicts)
        for operator in ("Python", "Arrow", "Exchange")
    )
    verdicts = verdicts.checkpoint()
    assert values(verdicts, *METRIC_COLUMNS) == sorted(
        (i, *compute_text_metrics(text)) for i, text in sample_texts.items()
    )
    assert verdicts.filter("kept AND base_failed").isEmpty()
    labelled = verdicts.filter("NOT base_failed").join(
        read_table(spark, sample, "labels"), "doc_id"
    )
    pass_rates = dict(
        labelled.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.995 and pass_rates[0] < 0.05


def test_low_quality_texts_do_not_skew_language_profiles(references):
    assert [profile.language for profile in references] == ["en", "es"]
    for profile in references:
        assert sorted(profile.words) == sorted(COMMON_WORDS[profile.language])
        assert (
            sum(profile.word_shares)
            == sum(profile.character_shares[:2])
            == pytest.approx(1)
        )


def test_rejects_low_quality_texts_and_keeps_prose_regardless_of_language_label(
    documents_of, references
):
    documents = documents_of(
        [
            generate_prose(50, 50),
            generate_prose(300, 51, "es"),
            generate_prose(49, 52),
            *LOW_QUALITY_TEXTS,
        ]
    )
    verdicts = values(
        evaluate_document_quality(documents, references),
        "doc_id",
        "kept",
        "base_failed",
        "language",
    )
    assert verdicts[:3] == [
        (0, True, False, "en"),
        (1, True, False, "es"),
        (2, False, True, None),
    ]
    assert [verdict[1:3] for verdict in verdicts[3:]] == [(False, False)] * len(
        LOW_QUALITY_TEXTS
    )


def test_distances_are_jensen_shannon(documents_of):
    def compute_js_distance(p_dist, q_dist):
        pairs = [*zip(p_dist, q_dist), *zip(q_dist, p_dist)]
        return sqrt(sum(p * log2(2 * p / (p + q)) for p, q in pairs if p) / 2)

    profile = LanguageProfile(
        "en", (0.2, 0.7, 0.1, 0.0, 0.0, 0.0), ("of", "to"), (0.1, 0.3, 0.6)
    )
    text = "".join(f"of É{n}é.# " for n in range(10, 40))
    (actual,) = values(
        evaluate_document_quality(documents_of([text]), [profile]),
        "character_distance",
        "word_distance",
    )
    character_distance = compute_js_distance(
        (0.2, 0.3, 0.1, 0.1, 0.2, 0.1), profile.character_shares
    )
    assert actual == pytest.approx(
        (character_distance, compute_js_distance((0.5, 0, 0.5), profile.word_shares))
    )


def test_allows_up_to_half_of_words_to_repeat(documents_of):
    texts = [
        " ".join(["ha"] * repeats + [f"w{n}" for n in range(60 - repeats)])
        for repeats in (3, 4, 30, 31)
    ]
    verdicts = evaluate_document_quality(documents_of(texts), [])
    assert values(verdicts, "n_repeat_words", "kept") == [
        (0, True),
        (4, True),
        (30, True),
        (31, False),
    ]


def test_repeat_counts_are_exact_for_small_vocabularies(documents_of):
    rng = random.Random(1)
    texts = [
        " ".join(rng.choices("abcdef"[:vocab_size], k=length))
        for vocab_size in range(1, 7)
        for length in range(60)
    ]
    expected = [
        (doc_id, *compute_text_metrics(text)) for doc_id, text in enumerate(texts)
    ]
    assert (
        values(evaluate_document_quality(documents_of(texts), []), *METRIC_COLUMNS)
        == expected
    )


def test_handles_edge_case_rows(odd_documents, references):
    assert build_language_profiles(odd_documents) == []
    expected = sorted(
        ((doc_id, *compute_text_metrics(text)) for doc_id, text in EDGE_CASE_ROWS),
        key=nulls_first,
    )
    assert (
        values(evaluate_document_quality(odd_documents, references), *METRIC_COLUMNS)
        == expected
    )
    valid_df = odd_documents.filter("doc_id IS NULL OR doc_id IN (5, 7)")
    assert values(filter_by_quality(odd_documents, references)) == values(valid_df)


def test_handles_empty_table(no_documents):
    assert evaluate_document_quality(
        no_documents, build_language_profiles(no_documents)
    ).isEmpty()
