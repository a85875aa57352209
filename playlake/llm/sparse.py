"""NumPy routines for computing one tile of a sparse matrix product."""

import numpy as np

from playlake.llm.arrays import lengths_to_offsets, ranges, offsets_to_row_indices

# A binary matrix in CSR format: the column indices of the nonzero entries, and the row offsets.
Incidence = tuple[np.ndarray, np.ndarray]

# Enumerating one row pair costs about as much as this many operations in a dense product.
_DENSE_SPEEDUP = 500
_COLUMNS_PER_BATCH = 1024


def count_overlaps(left: Incidence, right: Incidence) -> np.ndarray:
    """Count the columns that each row of `left` shares with each row of `right`.

    High-density columns are multiplied as dense panels. For sparse columns, row pairs are enumerated and counted.
    """
    height = len(left[1]) - 1
    width = len(right[1]) - 1
    unique_columns, columns = np.unique(
        np.concatenate([left[0], right[0]]), return_inverse=True
    )
    left_rows, left_starts, left_counts = _to_csc(
        columns[: len(left[0])], left[1], len(unique_columns)
    )
    right_rows, right_starts, right_counts = _to_csc(
        columns[len(left[0]) :], right[1], len(unique_columns)
    )
    pair_counts = left_counts * right_counts
    is_dense = pair_counts * _DENSE_SPEEDUP > height * width

    product = np.zeros((height, width), np.int64)
    for batch in _batch_columns(np.flatnonzero(is_dense)):
        left_panel = _build_dense_panel(
            left_rows, left_starts[batch], left_counts[batch], height
        )
        product += (
            left_panel.T
            @ _build_dense_panel(
                right_rows, right_starts[batch], right_counts[batch], width
            )
        ).astype(np.int64)
    for batch in _batch_columns(np.flatnonzero(~is_dense & (pair_counts > 0))):
        entry_columns = np.repeat(batch, left_counts[batch])
        left_indices = np.repeat(
            left_rows[ranges(left_starts[batch], left_counts[batch])],
            right_counts[entry_columns],
        )
        right_indices = right_rows[
            ranges(right_starts[entry_columns], right_counts[entry_columns])
        ]
        np.add.at(product.reshape(-1), left_indices * width + right_indices, 1)
    return product


def label_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the smallest zero-based node id in its connected component, given edges (`src`, `dst`)."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots


def _to_csc(
    columns: np.ndarray, offsets: np.ndarray, n_columns: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert CSR to CSC, returning the row indices, column offsets and nonzero count per column."""
    counts = np.bincount(columns, minlength=n_columns)
    return (
        offsets_to_row_indices(offsets)[np.argsort(columns)],
        lengths_to_offsets(counts),
        counts,
    )


def _build_dense_panel(
    rows: np.ndarray, starts: np.ndarray, counts: np.ndarray, n_rows: int
) -> np.ndarray:
    panel = np.zeros((len(counts), n_rows), np.float32)
    panel[
        offsets_to_row_indices(lengths_to_offsets(counts)), rows[ranges(starts, counts)]
    ] = 1
    return panel


def _batch_columns(columns: np.ndarray) -> list[np.ndarray]:
    return [
        columns[start : start + _COLUMNS_PER_BATCH]
        for start in range(0, len(columns), _COLUMNS_PER_BATCH)
    ]
