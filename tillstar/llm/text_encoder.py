"""Batch text encoding with the ``tokenizers`` library.

The library spends most of its time computing offsets and pre-tokenizing repeated words. A
byte-level tokenizer never merges across certain boundaries, so texts are split there and each
distinct word is encoded once and cached. The ids are identical to those from encoding the full text.
"""

from __future__ import annotations

import json
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tillstar.llm.arrays import RaggedArray, lengths_to_offsets
from tillstar.llm.memo import TokenCache

_WORDS_PER_PHRASE = 64


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 byte offsets where the byte-level pre-tokenizer always splits.

    These are a space or line feed after a visible character, and a period or comma after a letter.
    A non-ASCII character counts as visible only if its leading byte rules out whitespace.
    """
    is_visible = data - ord("!") < 94
    is_visible[1:] |= data[:-1] - 0xC3 < 29
    is_visible[2:] |= data[:-2] - 0xE4 < 12
    is_letter = (data | 0x20) - ord("a") < 26
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = ((data == ord(" ")) | (data == ord("\n")))[1:] & is_visible[:-1]
    is_split[1:-1] |= ((data == ord(".")) | (data == ord(",")))[1:] & is_letter[:-1]
    return is_split


def _supports_safe_splitting(config: dict) -> bool:
    """Return whether the tokenizer is plain byte-level BPE with no added token spanning a split point."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(
            token["content"].isascii()
            and not set(token["content"]) & set(" \n.,")
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in config["added_tokens"]
        )
    )


class TextEncoder:
    """A tokenizer that can be broadcast. It adds no special tokens, padding or truncation.

    A special token that appears literally in a text maps to its id, unless ``specials_as_text`` is set.
    """

    def __init__(self, tokenizer_json: str, specials_as_text: bool = False):
        self._json = tokenizer_json
        self._specials_as_text = specials_as_text
        self._by_words = _supports_safe_splitting(json.loads(tokenizer_json))
        self._memo = TokenCache()

    @classmethod
    def from_file(cls, path: str, specials_as_text: bool = False) -> TextEncoder:
        return cls(Path(path).read_text(encoding="utf-8"), specials_as_text)

    def __reduce__(self):
        """Pickle only the config. Each worker loads the tokenizer and builds its own cache."""
        return TextEncoder, (self._json, self._specials_as_text)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._json)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        tokenizer.encode_special_tokens = self._specials_as_text
        return tokenizer

    @cached_property
    def _token_sizes(self) -> np.ndarray:
        """Byte length of each token, indexed by id. Byte-level tokens have one character per byte."""
        vocabulary = self._tokenizer.get_vocab()
        sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        sizes[list(vocabulary.values())] = list(map(len, vocabulary))
        return sizes

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text in a non-empty batch."""
        if not self._by_words:
            text_list = texts.to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                text_list, add_special_tokens=False
            )
            return RaggedArray.of_rows(
                [np.array(encoding.ids, np.int32) for encoding in encodings]
            )

        data = RaggedArray.of_bytes(texts)
        is_split = _find_safe_split_points(data.values)
        is_split[data.bounds] = True
        word_offsets = np.flatnonzero(is_split)
        ids = self._memo.look_up(
            RaggedArray(data.values, word_offsets).to_binary(), self._encode_words
        )
        return RaggedArray(
            ids.values, ids.bounds[np.searchsorted(word_offsets, data.bounds)]
        )

    def _encode_words(self, words: pa.Array) -> RaggedArray:
        """Join words into phrases at safe split points, encode them, and regroup the ids by byte length."""
        data = RaggedArray.of_bytes(words)
        is_boundary = ~_find_safe_split_points(data.values)[data.bounds]
        is_boundary[::_WORDS_PER_PHRASE] = True
        phrases = (
            RaggedArray(data.values, data.bounds[is_boundary])
            .to_binary()
            .cast(pa.large_string())
        )
        id_list: list[int] = []
        for phrase in phrases.to_pylist():
            id_list += self._tokenizer.encode_batch_fast(
                [phrase], add_special_tokens=False
            )[0].ids
        ids = np.array(id_list, np.int32)
        return RaggedArray(
            ids,
            np.searchsorted(lengths_to_offsets(self._token_sizes[ids]), data.bounds),
        )
