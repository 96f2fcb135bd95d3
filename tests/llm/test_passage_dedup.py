"""Tests for deduplicating lines, paragraphs and copied passages."""

import random

from pyspark.sql import functions as F

from storefeed.llm.passage_dedup import (
    PARAGRAPHS,
    PassageDedupConfig,
    deduplicate_passages,
)
from storefeed.llm.queries import repeated_passage_removal
from tests.comparing import values
from tests.llm import brute_force
from tests.llm.texts import EDGE_CASE_TEXTS, generate_prose

WHOLE_LINES = PassageDedupConfig(min_words=1, pasted_words=None)


def test_whole_line_dedup_matches_brute_force(documents_of):
    rng, seen, expected = random.Random(1), set(), []
    line_templates = ["ñu {}\n", "ÑU \t {}\n"]
    texts = [
        [rng.choice(line_templates).format(rng.randrange(70)) for _ in range(5)]
        for _ in range(30)
    ]
    for lines in texts:
        expected.append("")
        for line in lines:
            expected[-1] += line * (line.split()[1] not in seen)
            seen.add(line.split()[1])
    deduplicated = deduplicate_passages(
        documents_of(list(map("".join, texts))), WHOLE_LINES
    )
    assert values(deduplicated, "doc_id", "text") == list(enumerate(expected))


def test_keeps_lowest_rank_paragraph_and_reports_code_point_offsets(documents_of):
    documents = documents_of(
        ["\U0001f34e\n\none\ntwo\n \nend", "One two", "one  two", "one"]
    )
    rank = F.when(F.col("doc_id") > 0, 7)
    assert values(
        deduplicate_passages(documents, PassageDedupConfig(PARAGRAPHS, 1, None), rank)
    ) == [
        (0, 10, [(3, 13)], "\U0001f34e\n\nend"),
        (1, 0, [], "One two"),
        (2, 8, [(0, 8)], ""),
        (3, 0, [], "one"),
    ]


def test_removes_inline_duplicate_passages_and_keeps_short_repeats(documents_of):
    texts = [
        f"All rights reserved.\n{generate_prose(n % 7, n)} <{n} {generate_prose(50 if n < 60 else 31, -1 - n // 2)} {n}> {generate_prose(9, n)}"
        for n in range(80)
    ]
    for doc_id, removed_chars, _, text in values(
        deduplicate_passages(documents_of(texts))
    ):
        assert (removed_chars > 0) == (doc_id < 60 and doc_id % 2 == 1)
        assert text.startswith(texts[doc_id].partition("<")[0])
        assert text.endswith(texts[doc_id].partition(">")[2])


def test_removes_all_and_only_long_duplicates_from_sample(spark, sample, sample_texts):
    seen = set()
    for doc_id, removed_chars, spans, text in values(
        repeated_passage_removal(spark, sample)
    ):
        original = sample_texts[doc_id]
        has_duplicate = {32: False, 50: False}
        for width in has_duplicate:
            for window_hash in map(
                hash,
                brute_force.sliding_windows(brute_force.words(original.lower()), width),
            ):
                has_duplicate[width] |= window_hash in seen
                seen.add(window_hash)
        assert has_duplicate[50] <= (removed_chars > 0) <= has_duplicate[32]
        for start, end in reversed(spans):
            original = original[:start] + original[end:]
        assert text == original


def test_handles_edge_case_rows(odd_documents):
    assert values(deduplicate_passages(odd_documents)) == sorted(
        (i, 0, [], text or "") for i, text in EDGE_CASE_TEXTS.items()
    )


def test_handles_empty_table_and_null_text(no_documents, documents_of):
    assert deduplicate_passages(no_documents).isEmpty()
    assert values(deduplicate_passages(documents_of([None]))) == [(0, 0, [], "")]
