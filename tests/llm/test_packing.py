"""Tests for tokenization and vector bin packing."""

import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from storefeed.llm import packing, tokenization
from storefeed.llm.packing import Capacity, pack_bins, pack_examples
from storefeed.llm.queries import END_ID, TOKENIZER, packed_pieces
from storefeed.llm.tokenization import BatchEncoder, read_tokenizer
from tests.comparing import get_physical_plan
from tests.llm.texts import EDGE_CASE_TEXTS, generate_prose


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_str(read_tokenizer(TOKENIZER))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def group_contiguous_pieces(pieces, group_col, position_col):
    """Group pieces by document or sequence in position order, asserting each group is contiguous from 0."""
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[position_col]):
        groups[piece[group_col]].append(piece)
    for group in groups.values():
        assert [piece[position_col] for piece in group] == [
            0,
            *accumulate(piece.length for piece in group),
        ][:-1]
    return groups


def unpack_token_ids(pieces):
    by_document = group_contiguous_pieces(pieces, "doc_id", "start").items()
    return {
        i: np.frombuffer(b"".join(piece.ids for piece in group), "<u4").tolist()
        for i, group in by_document
    }


@pytest.mark.parametrize("name", [TOKENIZER, "byte_bpe_50k.json"])
def test_batch_encoder_matches_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokenization, "REMEMBERED_WORDS", 20)
    encoder = BatchEncoder(read_tokenizer(name))
    tokenizer = Tokenizer.from_str(read_tokenizer(name))
    for texts in (
        [""],
        [generate_prose(50, 1), " it's ́é ΟΔΟΣ 12,5\x1c's ", ""],
        [EDGE_CASE_TEXTS[4], generate_prose(60, 1)],
    ):
        ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected


def test_dot_product_heuristic_pairs_complementary_examples():
    # Packing by token count alone would put the two examples without loss tokens in one bin and need a bin for each of the rest.
    demands = np.array([(5, 1, 0), (5, 1, 0), (5, 1, 5), (5, 1, 5)]).T
    assert list(pack_bins(demands, Capacity(10, 3, 5))) == [[2, 0], [3, 1]]


def test_packs_all_sample_tokens_with_little_padding(
    spark, sample, sample_texts, ids_of
):
    packed = packed_pieces(spark, sample)
    assert "Exchange" not in get_physical_plan(packed)
    pieces = packed.collect()
    by_document = group_contiguous_pieces(pieces, "doc_id", "start")
    for doc_id, text in sample_texts.items():
        ids = np.array([*ids_of(text), END_ID], "<u4")
        assert sum(piece.length for piece in by_document[doc_id]) == len(ids)
        for piece in by_document[doc_id]:
            assert (piece.ids_crc32, piece.doc_tokens) == (
                zlib.crc32(ids[piece.start :][: piece.length]),
                len(ids),
            )
    lengths = [
        sum(piece.length for piece in group)
        for group in group_contiguous_pieces(pieces, "sequence_id", "offset").values()
    ]
    assert max(lengths) <= 4096 and sum(lengths) > 0.99 * 4096 * len(lengths)


def test_instruction_packing_respects_all_capacity_limits_across_windows(
    spark, ids_of, monkeypatch
):
    # The prompts and answers are synthetic.
    monkeypatch.setattr(packing, "WINDOW_PIECES", 50)
    rows = [
        (
            n,
            generate_prose(n * 7 % 31, n) if n % 9 else None,
            generate_prose(n * 5 % 13, -n),
        )
        for n in range(200)
    ]
    examples = spark.createDataFrame(
        rows, "doc_id long, question string, text string"
    ).coalesce(2)
    pieces = pack_examples(
        examples, TOKENIZER, END_ID, Capacity(64, 3, 20), prompt="question"
    ).collect()

    assert unpack_token_ids(pieces) == {
        n: [*ids_of(question), *ids_of(answer), END_ID] for n, question, answer in rows
    }
    for doc_id, doc_pieces in group_contiguous_pieces(
        pieces, "doc_id", "start"
    ).items():
        loss_tokens = len(ids_of(rows[doc_id][2])) + 1
        assert sum(piece.loss_tokens for piece in doc_pieces) == loss_tokens
        assert (len(doc_pieces) == 1) == (
            doc_pieces[0].doc_tokens <= 64 and loss_tokens <= 20
        )
    sequences = group_contiguous_pieces(pieces, "sequence_id", "offset").values()
    bin_loads = [
        np.sum([(piece.length, 1, piece.loss_tokens) for piece in sequence], axis=0)
        for sequence in sequences
    ]
    assert np.max(bin_loads, axis=0).tolist() == [64, 3, 20]

    next_fit_bins, load = 1, np.zeros(3)
    for piece in sorted(pieces):
        load += (demand := np.array([piece.length, 1, piece.loss_tokens]))
        if (load > [64, 3, 20]).any():
            next_fit_bins, load = next_fit_bins + 1, demand
    assert len(bin_loads) < 0.85 * next_fit_bins


def test_handles_edge_case_rows(odd_documents, ids_of):
    pieces = pack_examples(odd_documents, TOKENIZER, END_ID).collect()
    assert unpack_token_ids(pieces) == {
        doc_id: [*ids_of(text), END_ID] for doc_id, text in EDGE_CASE_TEXTS.items()
    }


def test_handles_empty_table(no_documents):
    assert pack_examples(no_documents, TOKENIZER, END_ID).isEmpty()
