"""Fixtures for small test corpora. All texts are synthetic."""

import pytest

from storefeed.llm.corpus import read_table
from tests.llm.texts import EDGE_CASE_ROWS, with_clashing_columns

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents_of(spark):
    """Return a factory that builds a documents table from texts (numbered from 0) or an ID-to-text dict."""

    def make_documents(texts):
        pairs = texts.items() if isinstance(texts, dict) else enumerate(texts)
        rows = [(doc_id, text, "en", "web", len(text or "")) for doc_id, text in pairs]
        return spark.createDataFrame(rows, SCHEMA).coalesce(2).checkpoint()

    return make_documents


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Return edge-case documents with null metadata and extra columns that collide with internal names."""
    rows = [(doc_id, text, None, None, None) for doc_id, text in EDGE_CASE_ROWS]
    return with_clashing_columns(
        spark.createDataFrame(rows, SCHEMA).coalesce(2).checkpoint()
    )


@pytest.fixture(scope="session")
def no_documents(documents_of):
    return documents_of([])


@pytest.fixture(scope="session")
def sample_texts(spark, sample):
    """Return the sample document texts, keyed by ID."""
    return dict(
        read_table(spark, sample, "documents").select("doc_id", "text").collect()
    )
