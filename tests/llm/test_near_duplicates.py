"""Tests for fast similarity sketches and near-duplicate grouping."""

import random

import numpy as np
import pytest

from storefeed.llm.batches import sizes_to_offsets
from storefeed.llm.near_duplicates import BlockingConfig, near_duplicate_groups
from storefeed.llm.queries import near_duplicate_components
from storefeed.llm.sketches import SimilarityConfig, fast_sketches
from tests.comparing import values
from tests.llm.brute_force import find_similar_groups
from tests.llm.texts import EDGE_CASE_TEXTS, generate_prose, generate_words

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id")


@pytest.mark.parametrize("size", [3, 30, 3000])
def test_sketches_fill_all_bins_and_estimate_jaccard_similarity(size):
    elements = np.random.default_rng(size).integers(0, 2**63, (100, size), np.uint64)
    subsets = elements[:, : size * 2 // 3]
    full_sketches, subset_sketches = (
        fast_sketches(rows.ravel(), sizes_to_offsets([rows.shape[1]] * 100), 200)
        for rows in (elements, subsets)
    )
    similarities = (full_sketches == subset_sketches).mean(axis=1)
    assert subset_sketches.max() < 2**64 - 1
    assert similarities.mean() == pytest.approx(2 / 3, abs=0.015)
    assert similarities.std() < 1.2 * np.sqrt(2 / 9 / 200)
    assert (
        fast_sketches(elements[7], np.array([0, 0, size]), 200)[1] == full_sketches[7]
    ).all()


def test_sample_matches_brute_force(spark, sample, sample_texts):
    groups = near_duplicate_components(spark, sample)
    assert values(groups) == [
        (*row, row[0] == row[2]) for row in find_similar_groups(sample_texts, 4)
    ]


def test_threshold_is_exact_and_grouping_is_transitive(documents_of):
    def make_text(start, end):
        return " ".join(f"w{n}" for n in range(start, end))

    chain = {20 - i: make_text(1000 + 8 * i, 1100 + 8 * i) for i in range(9)}
    texts = {
        1: make_text(0, 104),
        2: make_text(0, 84),
        3: make_text(200, 304),
        4: make_text(200, 283),
        **chain,
    }
    texts |= {5: "Two words", 6: " two\tWORDS\n", 7: "two words more", 8: "É", 9: "é"}
    component_ids = dict(
        values(near_duplicate_groups(documents_of(texts)), "doc_id", "component_id")
    )
    assert component_ids == {
        1: 1,
        2: 1,
        3: 3,
        4: 4,
        5: 5,
        6: 5,
        7: 7,
        8: 8,
        9: 9,
    } | dict.fromkeys(chain, 12)


@pytest.mark.parametrize(
    "blocks",
    [
        BlockingConfig(documents=6, sifted_from=2),
        BlockingConfig(text_bytes=9000, sifted_from=99),
    ],
)
def test_blocking_preserves_connectivity_in_dense_clusters(documents_of, blocks):
    rng = random.Random(3)

    def mutate_words(words, n_changes):
        positions = set(rng.sample(range(len(words)), n_changes))
        return [
            f"x{rng.random()}" if i in positions else word
            for i, word in enumerate(words)
        ]

    # Near duplicates of one text at varying distances, near duplicates of those, and texts that share a passage.
    variants = [mutate_words(generate_words(100, 0), n % 7) for n in range(90)]
    texts = [
        " ".join(words)
        for words in variants + [mutate_words(words, 1) for words in variants[::2]]
    ]
    texts += [
        f"{generate_prose(70, 1)} {generate_prose(n % 40, -1 - n % 50)} {n}"
        for n in range(70)
    ]
    rng.shuffle(texts)
    groups = near_duplicate_groups(documents_of(texts), SimilarityConfig(), blocks)
    assert values(groups, *RESULT_COLUMNS) == find_similar_groups(
        dict(enumerate(texts)), 5
    )


def test_handles_edge_case_rows(odd_documents):
    assert values(
        near_duplicate_groups(odd_documents), *RESULT_COLUMNS
    ) == find_similar_groups(EDGE_CASE_TEXTS, 5)


def test_handles_empty_table_and_empty_texts(no_documents, documents_of):
    assert near_duplicate_groups(no_documents).isEmpty()
    assert values(near_duplicate_groups(documents_of([None, ""]))) == [
        (0, 0, 0, True),
        (1, 0, 1, True),
    ]
