"""Per-partition moments of all column pairs, computed as matrix products over Arrow batches.

A table of k columns needs about 3k^2 running sums. Beyond a few columns, that is too many for
Spark's generated aggregation code, while three matrix products per batch remain fast.
"""

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value, so executors need NumPy and Arrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _Moments(NamedTuple):
    """Pairwise moments. Entry [i, j] describes column i over the rows where columns i and j are both present."""

    n: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    products: np.ndarray


def _compute_batch_moments(values: np.ndarray) -> _Moments:
    """Compute the moments of an array of shape (columns, rows), treating non-finite values as missing.

    Each pair is centred on a row where both values are present. This avoids catastrophic cancellation
    and gives constant columns exactly zero variance. Usually one complete row covers every pair.
    """
    is_present = np.isfinite(values)
    values = np.where(is_present, values, 0.0)
    weights = is_present.astype(float)
    n = weights @ weights.T
    moments = _Moments(n, *np.zeros((3, *n.shape)))
    pending_pairs = n > 0
    while pending_pairs.any():
        i, j = np.argwhere(pending_pairs)[0]
        reference_row = np.argmax(weights.sum(axis=0) * weights[i] * weights[j])
        shifted = (values - values[:, [reference_row]]) * weights
        sums = shifted @ weights.T
        shifted_means = sums / np.maximum(n, 1)
        covered_pairs = pending_pairs & np.outer(
            is_present[:, reference_row], is_present[:, reference_row]
        )
        np.copyto(
            moments.mean,
            values[:, [reference_row]] + shifted_means,
            where=covered_pairs,
        )
        np.copyto(
            moments.squares,
            shifted**2 @ weights.T - sums * shifted_means,
            where=covered_pairs,
        )
        np.copyto(
            moments.products,
            shifted @ shifted.T - sums * shifted_means.T,
            where=covered_pairs,
        )
        pending_pairs &= ~covered_pairs
    return moments


def _merge_moments(left: _Moments, right: _Moments) -> _Moments:
    """Combine the moments of two sets of rows (Chan, Golub and LeVeque, 1979)."""
    n = left.n + right.n
    right_weight = right.n / np.maximum(n, 1)
    delta = right.mean - left.mean
    return _Moments(
        n,
        left.mean + delta * right_weight,
        left.squares + right.squares + left.n * right_weight * delta * delta,
        left.products + right.products + left.n * right_weight * delta * delta.T,
    )


def partition_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce batches of double columns to one row of moments per column pair i <= j."""
    total = None
    for batch in batches:
        batch_moments = _compute_batch_moments(
            np.stack(
                [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            )
        )
        total = batch_moments if total is None else _merge_moments(total, batch_moments)
    if total is not None:
        i, j = np.triu_indices(len(total.n))
        yield pa.RecordBatch.from_pydict(
            {
                "i": i.astype(np.int32),
                "j": j.astype(np.int32),
                "n": total.n[i, j].astype(np.int64),
                "x_mean": total.mean[i, j],
                "y_mean": total.mean[j, i],
                "xx": total.squares[i, j],
                "yy": total.squares[j, i],
                "xy": total.products[i, j],
            }
        )
