"""Subword segmentation lattices over a fixed vocabulary, scored with the forward algorithm."""

import base64
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa

from playlake.llm.arrays import (
    run_start_mask,
    lengths_to_offsets,
    positions_in_runs,
    offsets_to_row_indices,
    sum_rows,
    unpack_bytes,
)


class Vocabulary:
    """A trie of byte-string pieces. All single bytes are included as a fallback, so any text can be segmented."""

    def __init__(self, pieces: list[bytes]):
        self.pieces = list(
            dict.fromkeys([*pieces, *(bytes([byte]) for byte in range(256))])
        )
        # Transitions are keyed by 256 * node + byte; the transition at index i leads to node i + 1.
        transitions: dict[int, int] = {}
        terminal_nodes = []
        for piece in self.pieces:
            node = 0
            for byte in piece:
                node = transitions.setdefault(256 * node + byte, len(transitions) + 1)
            terminal_nodes.append(node)
        self._steps = pd.Index(list(transitions))
        self._piece_at = np.full(len(transitions) + 1, -1)
        self._piece_at[terminal_nodes] = np.arange(len(terminal_nodes))

    @classmethod
    def from_rank_file(cls, path: str | Path) -> "Vocabulary":
        """Load a vocabulary from a tiktoken file, where each line holds a base64-encoded piece and its rank."""
        return cls(
            [
                base64.b64decode(line.split()[0])
                for line in Path(path).read_bytes().splitlines()
                if line
            ]
        )

    def find(
        self, data: np.ndarray, limits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and id of every piece in `data` that ends at or before `limits[start]`."""
        starts = np.arange(len(data))
        ends = starts
        nodes = np.zeros_like(starts)
        matches = [(starts[:0],) * 3]
        while len(starts):
            nodes = self._steps.get_indexer(256 * nodes + data[ends]) + 1
            ends = ends + 1
            terminal = np.flatnonzero((nodes > 0) & (self._piece_at[nodes] >= 0))
            matches.append(
                (starts[terminal], ends[terminal], self._piece_at[nodes[terminal]])
            )
            active = np.flatnonzero((nodes > 0) & (ends < limits[starts]))
            starts = starts[active]
            ends = ends[active]
            nodes = nodes[active]
        return tuple(np.concatenate(arrays) for arrays in zip(*matches))


class Lattice:
    """A segmentation lattice for a batch of words, with vocabulary pieces as edges between byte positions.

    A position that no edge spans is a cut point, which every path passes through. Cut points split the words into
    short segments whose sums are independent and can be computed in one vectorised pass.
    """

    def __init__(self, vocabulary: Vocabulary, words: pa.Array):
        data, offsets = unpack_bytes(words)
        word_indices = offsets_to_row_indices(offsets)
        self._starts, self._ends, self.pieces = vocabulary.find(
            data, offsets[1:][word_indices]
        )
        self.words = word_indices[self._starts]

        size = len(data) + 1
        n_spanning = np.cumsum(
            np.bincount(self._starts + 1, minlength=size)
            - np.bincount(self._ends, minlength=size)
        )
        self._is_cut = n_spanning == 0
        self._depths = positions_in_runs(self._is_cut)
        self._segment_ends = np.flatnonzero(self._is_cut)[1:]
        self._word_offsets = np.searchsorted(self._segment_ends, offsets, side="right")

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood over all segmentations, for each column of a piece-by-model matrix."""
        return sum_rows(
            self._forward(log_probabilities[self.pieces])[self._segment_ends],
            self._word_offsets,
        )

    def edge_probabilities(self, weights: np.ndarray) -> np.ndarray:
        """Compute each edge's posterior probability by forward-backward, given the edge log-probabilities."""
        forward = self._forward(weights[:, None])[:, 0]
        backward = self._sweep(
            self._ends, self._starts, -self._depths[self._starts], weights[:, None]
        )[:, 0]
        totals = forward[
            self._segment_ends[np.searchsorted(self._segment_ends, self._ends)]
        ]
        forward[self._is_cut] = backward[self._is_cut] = 0
        return np.exp(forward[self._starts] + weights + backward[self._ends] - totals)

    def _forward(self, weights: np.ndarray) -> np.ndarray:
        return self._sweep(
            self._starts, self._ends, self._depths[self._ends - 1], weights
        )

    def _sweep(
        self,
        sources: np.ndarray,
        targets: np.ndarray,
        levels: np.ndarray,
        weights: np.ndarray,
    ) -> np.ndarray:
        """Compute the log-sum-exp of path weights from a cut point to each target, processing edges level by level."""
        size = len(self._is_cut)
        # Paths start from a sentinel last row, which stays at log(1) = 0.
        log_sums = np.zeros((size + 1, weights.shape[1]), weights.dtype)
        sources = np.where(self._is_cut[sources], size, sources)
        # Edges with the same level and length never share a target, so they can be processed together.
        lengths = self._ends - self._starts
        group_keys = levels * (lengths.max(initial=0) + 1) + lengths
        order = np.argsort(group_keys, kind="stable")
        log_sums[targets] = -np.inf
        for edges in np.split(
            order, np.flatnonzero(run_start_mask(group_keys[order]))[1:]
        ):
            dst = targets[edges]
            log_sums[dst] = _logaddexp(
                log_sums.take(dst, 0),
                log_sums.take(sources[edges], 0) + weights.take(edges, 0),
            )
        return log_sums[:-1]


def _logaddexp(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Compute `np.logaddexp` using functions that numpy vectorises. `y` must be finite."""
    return np.maximum(x, y) + np.log(1 + np.exp(np.maximum(-np.abs(x - y), -50)))


def slice_by_bytes(words: pa.Array, chunk_bytes: int) -> list[slice]:
    """Split `words` into consecutive slices of about `chunk_bytes` each. Always returns at least one slice."""
    chunk_ids = unpack_bytes(words)[1][:-1] // chunk_bytes
    boundaries = lengths_to_offsets(np.bincount(chunk_ids, minlength=1)).tolist()
    return [slice(start, end) for start, end in zip(boundaries, boundaries[1:])]
