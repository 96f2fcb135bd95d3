"""Tests for the pipeline stages from raw documents to packed sequences."""

import pytest

from corpus_pipeline import DOCUMENT_COLUMNS, STAGES, run
from storefeed.llm.packing import pack_examples
from storefeed.llm.queries import END_ID, TOKENIZER
from tests.comparing import values
from tests.llm.texts import EDGE_CASE_TEXTS, generate_prose

ITEM = generate_prose(20, "item")
NOTICE = generate_prose(12, "notice")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_each_stage_applies_to_previous_stage_output(spark, folder, documents_of):
    clean_texts = {n: generate_prose(120, n) for n in range(10, 30)}
    # Synthetic cases: low-quality text, a near duplicate, a benchmark item, and a notice shared by six documents.
    texts = clean_texts | {n: f"{NOTICE}\n{clean_texts[n]}" for n in range(10, 15)}
    texts |= {
        40: f"{NOTICE}\ntoo short",
        41: generate_prose(90, 41).upper(),
        42: f"{clean_texts[20]} and more",
    }
    texts[43] = f"{generate_prose(60, 43)} {ITEM} {generate_prose(60, 44)}"
    documents_of(texts).write.parquet(f"{folder}/documents.parquet")

    expected = pack_examples(
        documents_of(clean_texts | {14: texts[14]}), TOKENIZER, END_ID
    )
    assert values(run(spark, folder), "doc_id", "ids") == values(
        expected, "doc_id", "ids"
    )


@pytest.mark.parametrize("name, stage", STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_table(
    spark, folder, odd_documents, no_documents, name, stage
):
    result = stage(spark, odd_documents, folder)
    if name == "packing":
        result = result.filter("start = 0")
    else:
        assert result.dtypes == odd_documents.select(*DOCUMENT_COLUMNS).dtypes
    assert values(result, "doc_id") == (
        [5, 7] if name == "quality_rules" else sorted(EDGE_CASE_TEXTS)
    )
    assert stage(spark, no_documents, folder).isEmpty()
