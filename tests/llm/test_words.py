"""Tests for batched hashing of words and shingles."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from storefeed.llm.batches import slices
from storefeed.llm.corpus import select_document_texts
from storefeed.llm.words import shingles, split_words
from tests.comparing import values
from tests.llm import brute_force
from tests.llm.texts import EDGE_CASE_TEXTS

TEXTS = st.lists(
    st.sampled_from(["a", "b", "é", "\x00", "a" * 8, " ", "\n", "\v", " "])
).map("".join)


@settings(deadline=None)
@given(st.lists(st.lists(TEXTS, min_size=1), min_size=1), st.integers(1, 4))
def test_shingle_hashes_are_consistent_and_collision_free_across_batches(
    batches, width
):
    pairs = set()
    for texts in batches:
        hashes, offsets = shingles(
            split_words(pa.array(["skipped", *texts])[1:]), width
        )
        for text, text_hashes in zip(texts, np.split(hashes, offsets[1:-1])):
            words = brute_force.words(text)
            expected = (
                brute_force.sliding_windows(words, min(width, len(words)))
                if words
                else []
            )
            pairs.update(zip(expected, text_hashes.tolist(), strict=True))
    assert len(pairs) == len(dict(pairs)) == len({digest for _, digest in pairs})


def test_slices_are_bounded_and_preserve_all_rows():
    texts = ["", "aaaa", "bb", "c" * 30, "", "dddd", "ee"]
    batches = [
        batch["text"].tolist()
        for batch in slices([pa.record_batch({"text": texts})], limit=5)
    ]
    assert [text for batch in batches for text in batch] == texts
    assert all(len("".join(batch[:-1])) <= 5 for batch in batches)


def test_selects_one_text_per_doc_id(odd_documents):
    assert values(select_document_texts(odd_documents)) == sorted(
        (i, text or "") for i, text in EDGE_CASE_TEXTS.items()
    )
