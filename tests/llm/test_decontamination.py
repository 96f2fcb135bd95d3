"""Tests for detecting benchmark contamination in documents."""

import random

import pytest

from storefeed.llm.corpus import read_table
from storefeed.llm.decontamination import (
    SpacedSeeds,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)
from storefeed.llm.queries import benchmark_contamination
from storefeed.operators import joins
from tests.comparing import get_physical_plan, values
from tests.llm import brute_force
from tests.llm.texts import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    PLAIN_TEXT,
    generate_prose,
    generate_words,
    with_clashing_columns,
)


@pytest.fixture
def benchmark_of(spark):
    return lambda *items: spark.createDataFrame(
        list(items), "item_id long, text string"
    ).coalesce(1)


def test_mutated_and_truncated_items_match_brute_force(
    documents_of, benchmark_of, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    rng = random.Random(4)
    items = [
        generate_words(length, length) for length in (6, 7, 10, 11, 12, 13, 14, 30)
    ]
    texts = []
    for doc_id in range(400):
        mutation_rate, item = rng.choice([0, 0.1, 0.2, 0.3]), rng.choice(items)
        mutated = [
            "other" if rng.random() < mutation_rate else word
            for word in item[rng.choice([0, 0, 2]) :]
        ]
        texts.append(
            " ".join(
                [
                    *generate_words(rng.randrange(3), -doc_id),
                    *mutated,
                    *["end"] * rng.randrange(2),
                ]
            )
        )
    items = list(enumerate(map(" ".join, items)))
    expected = [
        (n, i)
        for n, text in enumerate(texts)
        for i, item in items
        if brute_force.overlaps(text, item)
    ]
    overlaps = find_overlaps(documents_of(texts), benchmark_of(*items))
    assert values(overlaps.select("doc_id", "item_id").distinct()) == expected
    assert 100 < len(expected) < 300


def test_overlap_positions_ignore_case_and_punctuation(documents_of, benchmark_of):
    item = [f"ñ{n}" for n in range(30)]
    text = f"Three words before: {', '.join([*item[5:12], 'swapped', *item[13:25]]).upper()}! And after."
    overlaps = find_overlaps(documents_of([text]), benchmark_of((9, " ".join(item))))
    assert values(overlaps, "item_id", "first_token", "last_token", "item_token") == [
        (9, 3, 22, 5)
    ]


def test_flags_contaminated_sample_documents_without_python_udfs(
    spark, sample, sample_texts
):
    flags = benchmark_contamination(spark, sample)
    assert not any(
        operator in get_physical_plan(flags)
        for operator in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )
    items = dict(read_table(spark, sample, "benchmark").collect())
    rows = values(flags, "doc_id", "contaminated", "item_id")
    assert len(rows) == len(sample_texts) and any(flagged for _, flagged, _ in rows)
    for doc_id, flagged, item_id in rows:
        text = sample_texts[doc_id]
        assert (
            brute_force.overlaps(text, items[item_id])
            if flagged
            else all(i not in text for i in items.values())
        )


@pytest.mark.parametrize("masks", [("1111111",), ("0111",), (), ("1" * 14,)])
def test_rejects_masks_that_could_miss_an_overlap(masks):
    with pytest.raises(ValueError, match="mask"):
        SpacedSeeds(masks)


def test_handles_edge_case_rows(odd_documents, benchmark_of):
    suffix = " ".join(LONG_TEXT.split()[-20:])
    items = [
        (None, suffix),
        (1, PLAIN_TEXT),
        (1, PLAIN_TEXT),
        (2, PLAIN_TEXT),
        (3, None),
        (4, ""),
    ]
    benchmark = with_clashing_columns(
        benchmark_of(*items, (5, generate_prose(60, "nameless")))
    )
    expected = {doc_id: (doc_id, False, 0, 0, None) for doc_id in EDGE_CASE_TEXTS}
    expected |= {5: (5, True, 1, 20, None), 7: (7, True, 2, 80, 2)}
    assert values(flag_contaminated(odd_documents, benchmark)) == sorted(
        expected.values()
    )
    assert values(drop_contaminated(odd_documents, benchmark)) == values(
        odd_documents.filter("doc_id NOT IN (5, 7)")
    )


def test_handles_empty_tables(documents_of, no_documents, benchmark_of):
    assert flag_contaminated(no_documents, benchmark_of((1, PLAIN_TEXT))).isEmpty()
    assert values(
        flag_contaminated(documents_of([PLAIN_TEXT]), benchmark_of()), "contaminated"
    ) == [False]
