"""Per-partition sums over batches of numeric rows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa


def to_matrix(rows: pa.Array, n_cols: int) -> np.ndarray:
    """Convert an Arrow column of equal-length arrays to a (len(rows), n_cols) matrix; nulls become NaN."""
    return rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), n_cols)


def center_rows(rows: pa.Array, centres: np.ndarray) -> np.ndarray:
    """Subtract each column's center. Missing values become 0, which is equivalent to imputing the center."""
    centered = to_matrix(rows, len(centres)) - centres
    centered[np.isnan(centered)] = 0
    return centered


def cross_products(
    batches: Iterable[pa.RecordBatch], centres: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Compute a partition's Gram matrix of centered rows plus a trailing ones column, one record per matrix row."""
    gram = np.zeros((len(centres) + 1, len(centres) + 1))
    for batch in batches:
        design_matrix = np.column_stack(
            [center_rows(batch.column(0), centres), np.ones(len(batch))]
        )
        gram += design_matrix.T @ design_matrix
    yield pa.record_batch(
        {"i": pa.array(range(len(gram)), pa.int32()), "products": list(gram)}
    )


def flag_sums(
    batches: Iterable[pa.RecordBatch], n_flags: int
) -> Iterator[pa.RecordBatch]:
    """Aggregate (y, 0/1 flags) rows into the count and sum of y where each flag is set, and the overall sum of y^2."""
    sums, yy_sum = np.zeros((2, n_flags)), 0.0
    for batch in batches:
        y = batch.column(0).to_numpy()
        sums += np.array([np.ones(len(y)), y]) @ to_matrix(batch.column(1), n_flags)
        yy_sum += y @ y
    columns = [np.arange(n_flags, dtype=np.int32), *sums, np.full(n_flags, yy_sum)]
    yield pa.record_batch(columns, ["position", "ones", "y_sum", "yy_sum"])


def _grid_rank(values: np.ndarray, grid: np.ndarray) -> np.ndarray:
    """Return the number of grid points below each value minus the number above it."""
    points, counts = np.unique(grid, return_counts=True)
    indices = np.searchsorted(points, values)
    n_below = np.append(0, counts.cumsum())
    is_tied = np.append(points, np.inf)[indices] == values
    return (n_below[indices] + n_below[indices + is_tied] - len(grid)).astype(float)


def grid_rank_sums(
    batches: Iterable[pa.RecordBatch], grids: Sequence[tuple[np.ndarray, np.ndarray]]
) -> Iterator[pa.RecordBatch]:
    """Rank (target, values) rows against each column's two grids and sum n, x, y, xx, yy and xy per column."""
    sums = np.zeros((len(grids), 6))
    for batch in batches:
        order = np.argsort(batch.column(0).to_numpy())
        target = batch.column(0).to_numpy()[order]
        columns = to_matrix(batch.column(1), len(grids))[order].T
        for column_sums, values, (x_grid, y_grid) in zip(sums, columns, grids):
            is_valid = ~np.isnan(values)
            x = _grid_rank(values[is_valid], x_grid)
            y = _grid_rank(target[is_valid], y_grid)
            column_sums += len(x), x.sum(), y.sum(), x @ x, y @ y, x @ y
    yield pa.record_batch(
        [pa.array(range(len(grids)), pa.int32()), *map(pa.array, sums.T)],
        ["position", "n", "x", "y", "xx", "yy", "xy"],
    )
