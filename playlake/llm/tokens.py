"""Tokenize text using a `tokenizers` definition file, encoding each distinct word only once."""

import os
import re
import string
from functools import cached_property
from operator import attrgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from playlake.llm.arrays import (
    WordCache,
    pack_bytes,
    pack_lists,
    unpack_bytes,
    unpack_lists,
)

_PROBE_TEXT = "It's one  line.\nAnd\tone more: déjà vu, 12 345!"

# Latin, Greek and Cyrillic letters. Each takes at most two UTF-8 bytes and never combines with the preceding letter.
_LETTERS = [letter for letter in map(chr, range(0x530)) if letter.isalpha()]

# Lookup table of bytes that can start a whitespace character; the four high values are lead bytes of non-ASCII spaces.
_MAY_BE_SPACE = (np.arange(256) <= 0x20) | np.isin(
    np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3]
)


def get_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Pass the folder that holds {name}, or set TOKENIZER_DIR")
    return Path(folder, name)


class DocumentTokenizer:
    """Encodes each text to the ids of `Tokenizer.encode(text, add_special_tokens=False)`, followed by `end_id`.

    Supports tokenizers that start a new token at the whitespace before a word and at the punctuation after it, such
    as byte-level and word-level BPE, and rejects others. Broadcast the instance so that the file is read only on the
    driver and each Python worker reuses its word cache across tasks.
    """

    def __init__(self, path: str | Path, end_id: int):
        self._tokenizer = Tokenizer.from_file(str(path))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        self.vocabulary_size = max(self._tokenizer.get_vocab_size(), end_id + 1)

        # Normalisation and pre-tokenization are slower than the model itself. For words of plain letters they reduce
        # to a per-character mapping, so those words are joined with newlines and translated in bulk.
        char_map = {letter: self._spelling("a", letter) for letter in _LETTERS}
        letters = "".join(filter(char_map.get, _LETTERS))
        char_map |= {" ": self._spelling("", " "), "\n": "\n"}
        self._translation = [
            char_map.get(chr(code)) for code in range(ord(_LETTERS[-1]) + 1)
        ]
        self._plain_word = f"^ ?[a{letters}]+$"

        # Lookup tables for plain letters (indexed by the last two bytes) and word-ending punctuation (indexed by byte).
        self._ends_letter = np.zeros((256, 256), bool)
        for *lead_bytes, last_byte in map(str.encode, letters):
            self._ends_letter[lead_bytes or slice(None), last_byte] = True
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        punctuation = set(string.punctuation).difference("'", *added_tokens)
        self._is_stop = np.isin(
            np.arange(256),
            [ord(char) for char in punctuation if self._spelling("a", char) is None],
        )

        expected_ids = self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        per_word_ids = (
            self._encode_words(self._cut_into_words(pa.array([_PROBE_TEXT]))[0])
            .flatten()
            .to_pylist()
        )
        if per_word_ids != expected_ids or any(
            text.isalpha() or re.search(r"\s", text) for text in added_tokens
        ):
            raise ValueError(
                f"The tokenizer in {path} does not treat each word on its own"
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids as little-endian 32-bit integers, and the offsets of each text."""
        words, text_offsets = self._cut_into_words(texts)
        ids, word_offsets = unpack_lists(self._memo(words))
        offsets = word_offsets[text_offsets]
        return np.insert(ids, offsets[1:], self._end_id).astype(
            "<u4", copy=False
        ), offsets + np.arange(len(offsets))

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache(self._encode_words)

    def _spelling(self, prefix: str, char: str) -> str | None:
        """Return `char` as normalised and pre-tokenized between `prefix` and "a", or None if the word splits there."""
        normalizer, pre_tokenizer, word = (
            self._tokenizer.normalizer,
            self._tokenizer.pre_tokenizer,
            f"{prefix}{char}a",
        )
        word = normalizer.normalize_str(word) if normalizer else word
        parts = (
            [part for part, _ in pre_tokenizer.pre_tokenize_str(word)]
            if pre_tokenizer
            else []
        )
        match = re.fullmatch(f"{prefix}(.*)a", parts[0]) if len(parts) == 1 else None
        return match and match[1]

    def _encode_words(self, words: pa.Array) -> pa.Array:
        is_plain = pc.match_substring_regex(words, self._plain_word).to_numpy(
            zero_copy_only=False
        )
        plain_words, other_words = (
            words.filter(mask).to_numpy(zero_copy_only=False)
            for mask in (is_plain, ~is_plain)
        )
        pre_tokenized = (
            "\n".join(plain_words)
            .translate(self._translation)
            .split("\n")[: len(plain_words)]
        )
        ids, offsets, get_id = [], [0], attrgetter("id")
        for tokens in map(self._tokenizer.model.tokenize, pre_tokenized):
            ids += map(get_id, tokens)
            offsets.append(len(ids))
        for word in other_words:
            ids += self._tokenizer.encode(word, add_special_tokens=False).ids
            offsets.append(len(ids))
        result_indices = (
            np.where(
                is_plain, np.cumsum(is_plain), len(plain_words) + np.cumsum(~is_plain)
            )
            - 1
        )
        return pack_lists(np.array(ids, np.uint32), np.array(offsets)).take(
            result_indices
        )

    def _cut_into_words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts losslessly at whitespace and punctuation boundaries, returning the words and per-text offsets."""
        data, offsets = unpack_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True

        candidates = np.flatnonzero(data[2:-1] < ord("A")) + 2
        codes = data[candidates]
        whitespace_pos = candidates[(codes == ord(" ")) | (codes == ord("\n"))]
        punct_pos = candidates[self._is_stop[codes]]
        prev_bytes = data[whitespace_pos - 1]
        is_space = data[whitespace_pos] == ord(" ")
        ends_word = (prev_bytes > 0x20) & (prev_bytes < 0x7F)
        precedes_word = (
            ~_MAY_BE_SPACE[data[whitespace_pos + 1]] & ~is_boundary[whitespace_pos + 1]
        )
        is_boundary[whitespace_pos[ends_word | (precedes_word & is_space)]] = True
        is_boundary[whitespace_pos[ends_word & precedes_word & ~is_space] + 1] = True
        is_boundary[
            punct_pos[self._ends_letter[data[punct_pos - 2], data[punct_pos - 1]]]
        ] = True
        boundaries = np.flatnonzero(is_boundary)
        return pack_bytes(data, boundaries).view(pa.string()), np.searchsorted(
            boundaries, offsets
        )
