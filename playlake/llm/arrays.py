"""Utilities for ragged arrays within a task, stored as flat NumPy values plus row boundary offsets."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each flattened value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def positions_in_runs(is_run_start: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run, given a mask of run starts."""
    positions = np.arange(len(is_run_start))
    return positions - np.maximum.accumulate(positions * is_run_start)


def sum_rows(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row's values in double precision. Empty rows sum to zero."""
    is_nonempty = np.diff(offsets) > 0
    sums = np.zeros((len(is_nonempty), *values.shape[1:]))
    sums[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=np.float64
    )
    return sums


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective mixing function to 64-bit values. Use `mix_hashes(a) + b` to hash a pair."""
    mixed = hashes * _ODD_MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    return mixed


def unpack_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string array's bytes, and its row offsets. The array must not contain nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return pc.list_flatten(lists).to_numpy(), lengths_to_offsets(
        pc.list_value_length(lists).to_numpy()
    )


def pack_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened non-empty words with each text's offsets."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    return (
        words.filter(is_nonempty),
        lengths_to_offsets(is_nonempty)[word_lists.offsets.to_numpy()],
    )


class WordCache:
    """Memoizes an expensive vectorized function per distinct word, caching roughly `capacity` results."""

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], capacity: int = 750_000
    ):
        self._compute = compute
        self._capacity = capacity
        self._words = pa.array([], pa.string())
        self._values = compute(self._words)

    def __call__(self, words: pa.Array) -> pa.Array:
        if len(self._words) > self._capacity:
            # Evict the newest entries: frequent words tend to appear early, so the older half gets more cache hits.
            self._words, self._values = (
                self._words[: self._capacity // 2],
                self._values[: self._capacity // 2],
            )
        encoded = words.dictionary_encode()
        dictionary_indices = (
            pc.index_in(self._words, encoded.dictionary).fill_null(-1).to_numpy()
        )
        hit_indices = np.flatnonzero(dictionary_indices >= 0)
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[dictionary_indices[hit_indices]] = hit_indices

        is_miss = cache_indices < 0
        new_words = encoded.dictionary.filter(is_miss)
        cache_indices[is_miss] = len(self._words) + np.arange(len(new_words))
        self._values = pa.concat_arrays([self._values, self._compute(new_words)])
        self._words = pa.concat_arrays([self._words, new_words])
        return self._values.take(cache_indices).take(encoded.indices)
