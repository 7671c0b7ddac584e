"""Conversions between Arrow columns and NumPy matrices, for use on executors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Approximate number of score matrix cells a task processes at a time: 8 MB of doubles.
MAX_MATRIX_CELLS = 1 << 20


def to_matrix(
    lists: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    return np.asarray(pc.list_flatten(lists), dtype).reshape(len(lists), -1)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    num_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def explode_lists(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, pa.Array | pa.ChunkedArray]:
    """Flatten a list column, returning the parent row indices and the elements."""
    return np.asarray(pc.list_parent_indices(lists)), pc.list_flatten(lists)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_run_lengths(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its position within that run."""
    run_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        run_indices,
        np.arange(len(run_indices)) - counts_to_offsets(counts)[run_indices],
    )


def slice_batch(batch: pa.RecordBatch, cells_per_row: int) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices of at most ``MAX_MATRIX_CELLS`` cells, but always at least one row."""
    rows_per_slice = max(1, MAX_MATRIX_CELLS // max(1, cells_per_row))
    return (
        batch.slice(start, rows_per_slice)
        for start in range(0, batch.num_rows, rows_per_slice)
    )


def top_k_per_row(
    scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, column index and 1-based rank of each row's top ``k`` scores.

    Ties are broken by lowest column index. Scores of ``-inf`` are excluded.
    """
    remaining = scores.copy()
    rows = np.arange(len(scores))
    columns = np.empty((len(scores), min(k, scores.shape[1])), np.int64)
    is_valid = np.empty(columns.shape, bool)
    for rank in range(columns.shape[1]):
        columns[:, rank] = best_columns = remaining.argmax(axis=1)
        is_valid[:, rank] = remaining[rows, best_columns] != -np.inf
        remaining[rows, best_columns] = -np.inf
    row, rank = np.nonzero(is_valid)
    return row, columns[is_valid], rank + 1


def variable_top_k_per_row(
    scores: np.ndarray, k_per_row: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Like :func:`top_k_per_row` for finite scores, with a positive k per row that is capped at the column count."""
    k_per_row = np.minimum(k_per_row, scores.shape[1])
    columns = []
    for row, k in zip(scores, k_per_row.tolist()):
        candidates = np.flatnonzero(row >= np.partition(row, -k)[-k])
        columns.append(candidates[np.argsort(-row[candidates], kind="stable")[:k]])
    rows, ranks = expand_run_lengths(k_per_row)
    return rows, np.concatenate(columns), ranks + 1


def count_above(
    scores: np.ndarray, rows: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Count the scores in row ``rows[i]`` strictly above ``thresholds[i]``. ``rows`` must be sorted ascending."""
    row_cutoffs = np.split(thresholds, np.searchsorted(rows, np.arange(1, len(scores))))
    num_at_most = [
        np.searchsorted(row, cutoffs, side="right")
        for row, cutoffs in zip(np.sort(scores), row_cutoffs)
    ]
    return scores.shape[1] - np.concatenate(num_at_most)
