"""Build a shard's suffix array by induced sorting (SA-IS), and its permuted longest-common-prefix (PLCP) array.

See Nong, Zhang and Chan, "Two Efficient Algorithms for Linear Time Suffix Array Construction" (2011), and
Kärkkäinen, Manzini and Puglisi, "Permuted Longest-Common-Prefix Array" (2009).
"""

import numpy as np

from playlake.llm.arrays import (
    run_start_mask,
    lengths_to_offsets,
    positions_in_runs,
    ranges,
)

_EMPTY = -1
# Below this many slots, a plain loop is faster than vectorised operations.
_SHORT_RUN_LENGTH = 128


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the suffix array of `text`, which must hold positive signed integers followed by a single 0 sentinel."""
    if len(text) == 1:
        return np.zeros(1, np.int32)
    is_s_type = _classify_suffixes(text)
    lms_positions = np.flatnonzero(is_s_type[1:] & ~is_s_type[:-1]) + 1

    # Inducing from the leftmost S-type (LMS) suffixes in any order sorts the LMS substrings.
    lms_index = np.full(len(text), _EMPTY, np.int32)
    lms_index[lms_positions] = np.arange(len(lms_positions))
    order = lms_index[
        _induced_sort(
            text,
            is_s_type,
            lms_positions[np.argsort(text[lms_positions], kind="stable")],
        )
    ]
    order = order[order != _EMPTY]

    names = _name_lms_substrings(text, lms_positions, order)
    if names[order[-1]] < len(order) - 1:
        order = build_suffix_array(names)
    return _induced_sort(text, is_s_type, lms_positions[order])


def compute_permuted_lcp(
    text: np.ndarray, suffix_array: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, in text order, each suffix's predecessor in `suffix_array` and the length of their common prefix."""
    predecessors = np.empty_like(suffix_array)
    predecessors[suffix_array] = np.roll(suffix_array, 1)

    # If the same symbol precedes both suffixes, the LCP is reducible: the match ends where the previous position's does.
    match_ends = np.arange(len(text), dtype=suffix_array.dtype)
    starts = np.flatnonzero(np.roll(text, 1) != text[predecessors - 1])
    suffix_pos = starts
    predecessor_pos = predecessors[starts]
    while len(starts):
        match_ends[starts] = suffix_pos
        matching = np.flatnonzero(text[suffix_pos] == text[predecessor_pos])
        starts = starts[matching]
        suffix_pos = suffix_pos[matching] + 1
        predecessor_pos = predecessor_pos[matching] + 1
    return predecessors, np.maximum.accumulate(match_ends) - np.arange(
        len(text), dtype=suffix_array.dtype
    )


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes (those smaller than the next). A run of equal symbols takes the type of its last suffix."""
    run_ends = np.flatnonzero(text[:-1] != text[1:])
    return np.append(
        np.repeat(text[run_ends] < text[run_ends + 1], np.diff(run_ends, prepend=-1)),
        True,
    )


def _name_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Name each LMS substring by its dense rank in `order`, so that equal substrings share a name."""
    starts = lms_positions[order]
    lengths = np.diff(lms_positions, append=lms_positions[-1])[order] + 1
    is_new = run_start_mask(lengths)
    ties = np.flatnonzero(~is_new)
    differs = (
        text[ranges(starts[ties], lengths[ties])]
        != text[ranges(starts[ties - 1], lengths[ties])]
    )
    is_new[ties] = np.logical_or.reduceat(
        differs, lengths_to_offsets(lengths[ties])[:-1]
    )
    names = np.empty(len(order), np.int32)
    names[order] = np.cumsum(is_new) - 1
    return names


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Induce the order of L-type suffixes from the ascending `sorted_lms`, then of S-type suffixes from the L-type."""
    bucket_sizes = np.bincount(text)
    l_type_sizes = np.bincount(text[~is_s_type], minlength=len(bucket_sizes))
    l_type_offsets = lengths_to_offsets(l_type_sizes)

    heads = (
        l_type_offsets
        + lengths_to_offsets(np.bincount(text[sorted_lms], minlength=len(bucket_sizes)))
    )[:-1]
    ascending = np.full(l_type_offsets[-1] + len(sorted_lms), _EMPTY, np.int32)
    ascending[l_type_offsets[1:][text[sorted_lms]] + np.arange(len(sorted_lms))] = (
        sorted_lms
    )
    _scan(ascending, heads.copy(), np.where(is_s_type, _EMPTY, text))

    offsets = lengths_to_offsets(bucket_sizes)
    descending = np.full(len(text), _EMPTY, np.int32)
    descending[::-1][ranges(offsets[:-1], l_type_sizes)] = ascending[
        ranges(heads, l_type_sizes)
    ]
    descending[-1] = len(text) - 1
    _scan(
        descending,
        len(text) - offsets[1:],
        np.where(is_s_type & (text > 0), text, _EMPTY),
    )
    return descending[::-1]


def _scan(slots: np.ndarray, next_free: np.ndarray, bucket_ids: np.ndarray) -> None:
    """Scan `slots` once and, for each suffix i, put suffix i - 1 in the next free slot of its bucket, if it has one.

    All slots up to the next empty one are final, so a long run of filled slots is processed in one vectorised step.
    """
    slots_view, next_free_view, bucket_ids_view = map(
        memoryview, (slots, next_free, bucket_ids)
    )
    cursor, lookahead = 0, _SHORT_RUN_LENGTH
    while cursor < len(slots):
        window = slots[cursor : cursor + lookahead]
        min_index = window.argmin()
        run = window[:min_index] if window[min_index] == _EMPTY else window
        if len(run) < _SHORT_RUN_LENGTH:
            for suffix in slots_view[cursor : cursor + _SHORT_RUN_LENGTH]:
                bucket = bucket_ids_view[suffix - 1]
                if bucket != _EMPTY:
                    slots_view[next_free_view[bucket]] = suffix - 1
                    next_free_view[bucket] += 1
        else:
            buckets = bucket_ids.take(run - 1)
            indices = np.flatnonzero(buckets != _EMPTY)
            packed_keys = np.sort(
                buckets.take(indices).astype(np.int64) << 32 | indices
            )
            buckets = packed_keys >> 32
            indices = packed_keys & 0xFFFFFFFF
            target_slots = next_free.take(buckets) + positions_in_runs(
                run_start_mask(buckets)
            )
            slots[target_slots] = run.take(indices) - 1
            next_free[buckets] = target_slots + 1
        cursor = cursor + max(len(run), _SHORT_RUN_LENGTH)
        lookahead = 4 * len(run) + 1024
