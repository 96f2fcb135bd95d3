"""Tests for line deduplication across documents."""

import random
from hashlib import sha256

import pytest

from storefeed.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from storefeed.llm.queries import shared_line_removal
from storefeed.session import session_setting
from tests.comparing import values
from tests.llm.brute_force import remove_shared_lines
from tests.llm.texts import EDGE_CASE_TEXTS

NOTICE = "This notice is exactly forty characters."


def test_sample_matches_brute_force(spark, sample, sample_texts):
    expected = []
    for doc_id, kept_lines in sorted(remove_shared_lines(sample_texts).items()):
        line_count = sample_texts[doc_id].count("\n") + 1
        expected.append(
            (
                doc_id,
                line_count,
                line_count - len(kept_lines),
                sha256("\n".join(kept_lines).encode()).hexdigest(),
            )
        )
    assert values(shared_line_removal(spark, sample).drop("keep_runs")) == expected


def test_lines_meeting_length_and_frequency_thresholds_are_kept_only_in_last_document(
    documents_of,
):
    short_line = "é" * 39
    rare_line = f"Only four have this. {NOTICE}"
    texts = [f"{NOTICE}\n{short_line}\n{rare_line}\n{rare_line}"] * 3 + [
        f"{short_line}\n\t{NOTICE.upper()} \r\n{NOTICE}\n{rare_line}"
    ]
    documents = documents_of([*texts, f"{NOTICE}\n{short_line}\n{NOTICE}"])
    bitmaps = build_keep_bitmaps(documents)
    assert values(bitmaps, "doc_id", "keep_runs") == list(
        enumerate([[0, 1, 3]] * 3 + [[1, 2, 1], [3]])
    )
    assert values(apply_bitmaps(documents, bitmaps), "doc_id", "text")[3] == (
        3,
        f"{short_line}\n{rare_line}",
    )


@pytest.mark.parametrize("ranges, batch_rows", [(1, 3), (40, 4)])
def test_counts_lines_across_partition_and_batch_boundaries(
    spark, documents_of, ranges, batch_rows
):
    rng = random.Random(ranges)
    texts = {
        n: "\n".join(f"line {int(rng.paretovariate(0.5))}" for _ in range(6))
        for n in range(60)
    }
    documents = documents_of(texts)
    with (
        session_setting(spark, "spark.sql.shuffle.partitions", str(ranges)),
        session_setting(
            spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
        ),
        session_setting(
            spark, "spark.sql.execution.arrow.maxRecordsPerBatch", str(batch_rows)
        ),
    ):
        bitmaps = build_keep_bitmaps(documents, min_length=1, min_documents=4)
    expected = [
        (n, "\n".join(kept_lines))
        for n, kept_lines in remove_shared_lines(texts, 1, 4).items()
    ]
    assert values(apply_bitmaps(documents, bitmaps), "doc_id", "text") == expected


def test_handles_edge_case_rows(odd_documents):
    bitmaps = build_keep_bitmaps(odd_documents, min_documents=2)
    line_counts = {
        doc_id: (text or "").count("\n") + 1 for doc_id, text in EDGE_CASE_TEXTS.items()
    }
    assert values(bitmaps) == sorted(
        (doc_id, count, 0, [count]) for doc_id, count in line_counts.items()
    )
    assert values(apply_bitmaps(odd_documents, bitmaps)) == values(
        odd_documents.fillna({"text": ""})
    )


def test_handles_empty_table(no_documents):
    assert build_keep_bitmaps(no_documents).isEmpty()
