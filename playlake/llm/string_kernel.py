"""A support vector machine with a gap-weighted subsequence kernel, linearised using Nyström landmarks.

See Lodhi et al., "Text Classification using String Kernels" (2002), and Williams and Seeger, "Using the Nyström
Method to Speed Up Kernel Machines" (2001).
"""

import math
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np

from playlake.llm.arrays import run_start_mask, lengths_to_offsets, positions_in_runs

_CELLS_PER_BATCH = 2_000_000


class _CharOccurrences:
    """The occurrences of one character in the landmarks, with their left and right context weights.

    Occurrences are stored in layers: every landmark's first occurrence, then its second, and so on. Each layer lists
    landmarks by descending occurrence count, so later layers align with a prefix of the first and can be added to it.
    """

    def __init__(
        self,
        landmark_ids: np.ndarray,
        left_weights: np.ndarray,
        right_weights: np.ndarray,
        n_landmarks: int,
    ):
        layer = positions_in_runs(run_start_mask(landmark_ids))
        order = np.lexsort(
            (landmark_ids, -np.bincount(landmark_ids)[landmark_ids], layer)
        )
        self._edges = lengths_to_offsets(np.bincount(layer))[1:].tolist()
        # Append a column of zeros for landmarks that do not contain the character.
        self._lefts, self._rights = (
            np.pad(side[order], ((0, 1), (0, 0))).T.copy()
            for side in (left_weights, right_weights)
        )
        self._columns = np.full(n_landmarks, len(landmark_ids))
        self._columns[landmark_ids[order[: self._edges[0]]]] = np.arange(self._edges[0])

    def match(self, left_weights: np.ndarray, right_weights: np.ndarray) -> np.ndarray:
        """Return, per landmark, the weight of shared subsequences centred on each query occurrence of the character."""
        scores = left_weights @ self._lefts
        scores *= right_weights @ self._rights
        for start, end in pairwise(self._edges):
            scores[:, : end - start] += scores[:, start:end]
        return scores.take(self._columns, axis=1, mode="clip")


class SubsequenceKernel:
    """A string kernel that measures the similarity of words to fixed landmark words.

    Similarity is based on shared three-character subsequences, including a boundary marker at each end of a word.
    Each occurrence is weighted by `decay` to the power of the distance it spans, so an inserted character weakens a
    match without breaking it. The sum is normalised to 1 for identical words and raised to the power `degree`.
    """

    def __init__(self, landmarks: Sequence[str], decay: float = 0.8, degree: int = 4):
        self.landmarks = list(landmarks)
        self.decay = decay
        self.degree = degree
        self._alphabet = np.unique(
            [ord(character) for character in " " + "".join(landmarks)]
        )

        # A subsequence consists of a middle character, one before it and one after it. For every landmark position,
        # store the weights of the characters to its left and right, indexed by the middle character.
        batches = [
            (indices.repeat(codes.shape[1] - 2), *self._contexts(codes))
            for indices, codes in self._coded(landmarks)
        ]
        landmark_ids, middle_codes, left_weights, right_weights = (
            np.concatenate(arrays) for arrays in zip(*batches)
        )
        self._by_middle = {
            code: _CharOccurrences(
                *(
                    array[middle_codes == code]
                    for array in (landmark_ids, left_weights, right_weights)
                ),
                len(landmarks),
            )
            for code in np.unique(middle_codes).tolist()
        }

    def project(self, words: Sequence[str], weights: np.ndarray) -> np.ndarray:
        """Multiply the word-by-landmark kernel matrix by `weights`, batched to save memory. Words must be non-empty."""
        result = np.empty((len(words), *weights.shape[1:]), weights.dtype)
        for indices, codes in self._coded(words):
            middle_codes, left_weights, right_weights = self._contexts(codes)
            matches = np.zeros((len(middle_codes), len(self.landmarks)), np.float32)
            for code in self._by_middle.keys() & np.unique(middle_codes).tolist():
                positions = np.flatnonzero(middle_codes == code)
                matches[positions] = self._by_middle[code].match(
                    left_weights[positions], right_weights[positions]
                )
            similarities = matches.reshape(len(indices), -1, len(self.landmarks)).sum(
                axis=1
            )
            # Repeated multiplication is much faster than np.power for small exponents.
            result[indices] = math.prod([similarities] * self.degree) @ weights
        return result

    def whitening(self) -> np.ndarray:
        """Return the whitening matrix, with which `project` gives vectors whose dot products approximate the kernel."""
        eigenvalues, eigenvectors = np.linalg.eigh(
            self.project(self.landmarks, np.eye(len(self.landmarks)))
        )
        is_stable = eigenvalues > 1e-4
        return (eigenvectors[:, is_stable] / np.sqrt(eigenvalues[is_stable])).astype(
            np.float32
        )

    def _coded(self, words: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (indices, code points) for batches of equal-length words, padded with a space at each end."""
        lengths = np.fromiter(map(len, words), int, len(words)) + 2
        for length in np.unique(lengths).tolist():
            indices = np.flatnonzero(lengths == length)
            batch_size = max(
                _CELLS_PER_BATCH
                // (length * max(len(self._alphabet), len(self.landmarks), length)),
                1,
            )
            for batch_indices in np.split(
                indices, range(batch_size, len(indices), batch_size)
            ):
                padded = "".join([f" {words[i]} " for i in batch_indices.tolist()])
                yield batch_indices, np.frombuffer(
                    padded.encode("utf-32-le"), "<u4"
                ).reshape(-1, length)

    def _contexts(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the code point and normalised left and right context weights for each letter of the words."""
        distances = np.subtract.outer(
            np.arange(1, codes.shape[1] - 1), np.arange(codes.shape[1])
        )
        left_decay = np.where(distances > 0, self.decay ** np.abs(distances), 0).astype(
            np.float32
        )
        right_decay = np.where(
            distances < 0, self.decay ** np.abs(distances), 0
        ).astype(np.float32)

        equal = (codes[:, :, None] == codes[:, None, :]).astype(np.float32)
        self_similarity = (
            equal[:, 1:-1, 1:-1]
            * (left_decay @ equal @ left_decay.T)
            * (right_decay @ equal @ right_decay.T)
        )
        one_hot = (codes[:, :, None] == self._alphabet).astype(np.float32)
        left_weights = (
            left_decay
            @ one_hot
            / np.sqrt(self_similarity.sum(axis=(1, 2), keepdims=True))
        )
        shape = (-1, len(self._alphabet))
        return (
            codes[:, 1:-1].ravel(),
            left_weights.reshape(shape),
            (right_decay @ one_hot).reshape(shape),
        )


def fit_svm(
    features: np.ndarray, labels: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise half their squared L2 norm plus `cost` times the squared hinge loss.

    Uses Newton's method in the primal; see Keerthi and DeCoste, "A Modified Finite Newton Method" (2005).
    `labels` must be +1 or -1.
    """
    signed_features = (
        np.column_stack([features, np.ones(len(features))]) * labels[:, None]
    )

    def objective(weights: np.ndarray) -> float:
        return (
            weights @ weights / 2
            + cost * np.square(np.maximum(1 - signed_features @ weights, 0)).sum()
        )

    weights = np.zeros(signed_features.shape[1])
    while True:
        support = signed_features[signed_features @ weights < 1]
        step = (
            np.linalg.solve(
                support.T @ support + np.eye(len(weights)) / (2 * cost),
                support.sum(axis=0),
            )
            - weights
        )
        next_weights = min(
            (weights + step / 2**halvings for halvings in range(10)), key=objective
        )
        if objective(next_weights) > objective(weights) * (1 - 1e-12):
            return weights[:-1], float(weights[-1])
        weights = next_weights
