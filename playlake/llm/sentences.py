"""Split texts into sentences of lowercase words, normalizing common obfuscations of toxic language."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playlake.llm.arrays import (
    run_start_mask,
    lengths_to_offsets,
    pack_lists,
    positions_in_runs,
    offsets_to_row_indices,
    split_words,
)

# Longer words and sentences are split rather than truncated, which bounds their size without losing data.
MAX_WORD_LENGTH = 48
MAX_SENTENCE_LENGTH = 32


@dataclass(frozen=True)
class Sentences:
    """Dictionary-encoded sentences, each stored as a sequence of indices into a vocabulary of distinct words."""

    vocabulary: pa.Array
    words: np.ndarray
    offsets: np.ndarray
    # Index of each sentence's source text.
    owners: np.ndarray

    def spell(self, sentence_indices: np.ndarray | pa.Array) -> pa.Array:
        encoded = pack_lists(self.words, self.offsets).take(sentence_indices)
        decoded = pa.ListArray.from_arrays(
            encoded.offsets,
            self.vocabulary.take(encoded.values),
            mask=encoded.is_null(),
        )
        return pc.binary_join(decoded, " ")


def split_sentences(
    texts: pa.Array, merge_pairs: Sequence[tuple[str, str]] = ()
) -> Sentences:
    """Split texts into sentences at line breaks and after `.`, `!` or `?`.

    Non-letter characters are stripped, and words are deduplicated within each sentence. Space-separated letters are
    merged into one word, as are adjacent tokens in a sentence that match one of the `merge_pairs`.
    """
    wrapped_texts = pc.replace_substring_regex(
        texts, rf"\S{{{MAX_WORD_LENGTH}}}", r"\0 "
    )
    lines = pc.split_pattern(wrapped_texts, "\n")
    tokens, line_offsets = split_words(lines.flatten())
    tokens = tokens.dictionary_encode()
    normalized_vocab = pc.replace_substring_regex(
        pc.utf8_lower(tokens.dictionary), r"[^\pL\pM]+", ""
    )
    ends_sentence = pc.match_substring_regex(tokens.dictionary, r"[.!?]$").to_numpy(
        zero_copy_only=False
    )

    tokens = tokens.indices.to_numpy()
    line_ids = offsets_to_row_indices(line_offsets)
    sentence_ids = line_ids + lengths_to_offsets(ends_sentence[tokens])[:-1]
    lengths = pc.utf8_length(normalized_vocab).to_numpy()[tokens]
    non_empty = np.flatnonzero(lengths)
    tokens = tokens[non_empty]
    line_ids = line_ids[non_empty]
    sentence_ids = sentence_ids[non_empty]
    is_single_letter = lengths[non_empty] == 1

    # Merge consecutive single-letter tokens on the same line.
    is_continuation = (
        is_single_letter & ~run_start_mask(is_single_letter) & ~run_start_mask(line_ids)
    )
    is_continuation |= _completes_word_pair(
        normalized_vocab, tokens, merge_pairs
    ) & ~run_start_mask(sentence_ids)
    is_continuation &= positions_in_runs(~is_continuation) % MAX_WORD_LENGTH > 0
    fragment_indices = np.flatnonzero(is_continuation | np.roll(is_continuation, -1))
    word_starts = np.flatnonzero(~is_continuation[fragment_indices])
    merged_words = pc.binary_join(
        pack_lists(
            normalized_vocab.take(tokens[fragment_indices]),
            np.append(word_starts, len(fragment_indices)),
        ),
        "",
    )
    tokens[fragment_indices[word_starts]] = len(normalized_vocab) + np.arange(
        len(merged_words)
    )
    vocabulary = pa.concat_arrays([normalized_vocab, merged_words]).dictionary_encode()
    word_ids = vocabulary.indices.to_numpy()[tokens[~is_continuation]]
    line_ids = line_ids[~is_continuation]
    sentence_ids = sentence_ids[~is_continuation]

    sentence_ids = np.cumsum(
        positions_in_runs(run_start_mask(sentence_ids)) % MAX_SENTENCE_LENGTH == 0
    )
    unique_indices = np.sort(
        np.unique(sentence_ids * len(vocabulary) + word_ids, return_index=True)[1]
    )
    word_ids = word_ids[unique_indices]
    line_ids = line_ids[unique_indices]
    starts = np.flatnonzero(run_start_mask(sentence_ids[unique_indices]))
    text_indices = offsets_to_row_indices(lines.offsets.to_numpy())[line_ids[starts]]
    is_used = np.bincount(word_ids, minlength=len(vocabulary.dictionary)) > 0
    word_ids = lengths_to_offsets(is_used)[word_ids]
    return Sentences(
        vocabulary.dictionary.filter(is_used),
        word_ids,
        np.append(starts, len(word_ids)),
        text_indices,
    )


def _completes_word_pair(
    vocabulary: pa.Array, word_ids: np.ndarray, pairs: Sequence[tuple[str, str]]
) -> np.ndarray:
    """Return a mask of the words that form one of `pairs` with the preceding word."""
    parts = pa.array(
        [part for pair in pairs for part in pair], pa.string()
    ).dictionary_encode()
    left_ids, right_ids = parts.indices.to_numpy().astype(np.int64).reshape(-1, 2).T
    part_ids = (
        pc.index_in(vocabulary, parts.dictionary)
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)[word_ids]
    )
    candidates = np.flatnonzero((part_ids[:-1] >= 0) & (part_ids[1:] >= 0)) + 1
    is_match = np.zeros(len(word_ids), bool)
    is_match[candidates] = np.isin(
        part_ids[candidates - 1] * len(parts) + part_ids[candidates],
        left_ids * len(parts) + right_ids,
    )
    return is_match
