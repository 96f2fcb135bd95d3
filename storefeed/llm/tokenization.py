"""Encode batches of texts as token ids, using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import os
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from storefeed.llm.batches import as_lists, sizes_to_offsets

REMEMBERED_WORDS = 1_000_000
_WORDS_PER_CALL = 1024
_PROBE = "It's  A Test, isn't.it:\n12\t café - (two) words.\r\n\v\f, end "


def read_tokenizer(path: str | os.PathLike) -> str:
    """Read a tokenizer definition. Relative paths are resolved against ``TOKENIZER_DIR``, if set."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), path).read_text(encoding="utf-8")


class BatchEncoder:
    """Produces the same ids as the tokenizer, without special tokens, padding or truncation.

    A tokenizer that ignores case and whitespace encodes a word the same way in any context, so ids
    can be cached per word, which is about five times faster. A probe text checks that this produces
    the same ids; if not, the encoder falls back to tokenizing full texts.
    """

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._words = pa.array([], pa.string())
        self._ids = _as_id_lists([])
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = pa.array([_PROBE, *added_tokens])
        self._by_word = np.array_equal(
            self._encode_by_word(probe)[0], self._encode_whole(probe)[0]
        )

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the per-text offsets."""
        return (
            self._encode_by_word(texts) if self._by_word else self._encode_whole(texts)
        )

    def _encode_whole(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        encoded = _as_id_lists(
            [
                self._tokenizer.encode(text, add_special_tokens=False).ids
                for text in texts.tolist()
            ]
        )
        return encoded.flatten().to_numpy(), encoded.offsets.to_numpy()

    def _encode_by_word(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        if len(self._words) > REMEMBERED_WORDS:
            # Frequent words tend to appear early, so keep the oldest cache entries.
            self._words, self._ids = (
                self._words[: REMEMBERED_WORDS // 2],
                self._ids[: REMEMBERED_WORDS // 2],
            )
        spaced_texts = pc.replace_substring_regex(
            texts.cast(pa.string()), "([a-z])([.,])", r"\1 \2"
        )
        words = pc.ascii_split_whitespace(spaced_texts)
        num_cached = len(self._words)
        dict_encoded = pa.concat_arrays(
            [self._words, words.flatten()]
        ).dictionary_encode()
        self._words = dict_encoded.dictionary
        uncached_batches = (
            self._words[i : i + _WORDS_PER_CALL]
            for i in range(num_cached, len(self._words), _WORDS_PER_CALL)
        )
        self._ids = pa.concat_arrays(
            [self._ids, *map(self._encode_words, uncached_batches)]
        )
        encoded = self._ids.take(dict_encoded.indices[num_cached:])
        return (
            encoded.flatten().to_numpy(),
            encoded.offsets.to_numpy()[words.offsets.to_numpy()],
        )

    def _encode_words(self, words: pa.StringArray) -> pa.ListArray:
        """Encode each word. ASCII-alphabetic words don't need the normalizer or pre-tokenizer and bypass them."""
        is_alpha = pc.ascii_is_alpha(words).to_numpy(zero_copy_only=False)
        tokenized = map(
            self._tokenizer.model.tokenize,
            pc.ascii_lower(words.filter(is_alpha)).tolist(),
        )
        alpha_ids = _as_id_lists(
            [[token.id for token in tokens] for tokens in tokenized]
        )
        other_words = words.filter(~is_alpha).tolist()
        encoding = self._tokenizer.encode(
            other_words, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(
            np.array(encoding.word_ids, np.int64), np.arange(len(other_words) + 1)
        )
        all_ids = pa.concat_arrays(
            [alpha_ids, as_lists(offsets, np.array(encoding.ids, np.uint32))]
        )
        return all_ids.take(
            np.where(
                is_alpha, np.cumsum(is_alpha), len(alpha_ids) + np.cumsum(~is_alpha)
            )
            - 1
        )


def _as_id_lists(ids: list[list[int]]) -> pa.ListArray:
    return as_lists(
        sizes_to_offsets([len(id_list) for id_list in ids]),
        np.fromiter(chain.from_iterable(ids), np.uint32),
    )
