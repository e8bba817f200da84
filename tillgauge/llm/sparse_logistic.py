"""Logistic regression on sparse hashed word features and a few dense inputs."""

from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillgauge.llm.arrays import parent_indices, run_offsets
from tillgauge.llm.words import ALPHANUMERIC, Words

N_FEATURES = 1 << 21

# Feature selection keeps the top-ranked words whose G statistic is significant.
MAX_WORDS = 4096
MIN_G_STATISTIC = 10.0

PENALTY = 0.001
MAX_ITERATIONS = 60
LBFGS_HISTORY_SIZE = 10


@dataclass(frozen=True)
class Bags:
    """Bag-of-words vectors: each text's distinct hashed words and the square roots of their relative frequencies."""

    sizes: np.ndarray
    features: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Bags":
        """Build L2-normalised vectors, so that scores reflect relative word frequency rather than text length."""
        words = Words.of(texts, ALPHANUMERIC)
        entries = np.sort(
            parent_indices(words.counts) * N_FEATURES
            + (words.hashes() % N_FEATURES).astype(np.int64)
        )
        offsets = run_offsets(entries)
        rows, features = np.divmod(entries[offsets[:-1]], N_FEATURES)
        values = np.sqrt(np.diff(offsets) / words.counts[rows])
        return cls(
            np.bincount(rows, minlength=len(texts)),
            features.astype(np.int32),
            values.astype(np.float32),
        )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], point: np.ndarray
) -> np.ndarray:
    """Minimise a strictly convex objective using L-BFGS with a backtracking line search."""
    history = deque(maxlen=LBFGS_HISTORY_SIZE)
    loss, gradient = objective(point)
    for _ in range(MAX_ITERATIONS):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction = direction + step * (
                alpha - grad_diff @ direction / (step @ grad_diff)
            )
        while (trial := objective(point + direction))[
            0
        ] > loss + 1e-4 * gradient @ direction:
            direction = direction / 2
        if loss - trial[0] <= 1e-7 * max(loss, 1):
            break
        history.append((direction, trial[1] - gradient))
        point, (loss, gradient) = point + direction, trial
    return point


def _select_features(
    blocks: Sequence[Bags], labels: Sequence[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Select the top features by G statistic, returning their sorted indices and absolute log odds ratios."""
    doc_freqs = np.zeros((2, N_FEATURES), np.int32)
    for bags, block_labels in zip(blocks, labels):
        for label in (0, 1):
            np.add.at(
                doc_freqs[label],
                bags.features[np.repeat(block_labels == label, bags.sizes)],
                np.int32(1),
            )
    class_counts = np.array(
        [[sum((block == label).sum() for block in labels)] for label in (0, 1)]
    )
    features = np.flatnonzero(doc_freqs[0] + doc_freqs[1] > 1)
    # Smooth with one pseudocount, split in proportion to class size, to keep every cell positive.
    observed = (
        np.array([doc_freqs[:, features], class_counts - doc_freqs[:, features]])
        + class_counts / class_counts.sum()
    )
    expected = observed.sum(axis=1, keepdims=True) * (class_counts / class_counts.sum())
    g_stats = 2 * (observed * np.log(observed / expected)).sum(axis=(0, 1))
    selected = np.argsort(-g_stats, kind="stable")[:MAX_WORDS]
    selected = np.sort(
        selected[g_stats[selected] >= min(MIN_G_STATISTIC, g_stats.max(initial=0) / 2)]
    )
    odds = observed[0][:, selected] / observed[1][:, selected]
    return features[selected], np.abs(np.log(odds[1] / odds[0]))


def _to_sparse_entries(
    bags: Bags, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return COO ``(rows, cols, values)`` for the given sorted features, with ``cols`` indexing into ``features``."""
    is_selected = np.zeros(N_FEATURES, bool)
    is_selected[features] = True
    selected = np.flatnonzero(is_selected[bags.features])
    return (
        parent_indices(bags.sizes)[selected],
        np.searchsorted(features, bags.features[selected]),
        bags.values[selected],
    )


@dataclass(frozen=True)
class LinearModel:
    """A logistic regression model with weights for selected hashed words and dense inputs, plus an intercept."""

    features: np.ndarray
    word_weights: np.ndarray
    input_weights: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls, blocks: Sequence[Bags], inputs: np.ndarray, labels: np.ndarray
    ) -> "LinearModel":
        """Fit on rows labelled 0 or 1. With a single class the model always predicts it; with none it predicts 0.

        Word features are scaled by their log odds ratio, so that the L2 penalty shrinks informative ones less
        (Wang and Manning, 2012).
        """
        is_labelled = np.isin(labels, (0, 1))
        if not (labels == 0).any() or not (labels == 1).any():
            intercept = np.inf if (labels == 1).any() else -np.inf
            return cls(
                np.zeros(0, np.int64), np.zeros(0), np.zeros(inputs.shape[1]), intercept
            )
        block_ends = np.cumsum([len(bags.sizes) for bags in blocks])[:-1]
        features, scales = _select_features(blocks, np.split(labels, block_ends))
        entries = [_to_sparse_entries(bags, features) for bags in blocks]
        dense = np.column_stack((inputs, np.ones(len(labels))))
        targets = labels == 1

        def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
            word_weights = weights[: len(features)] * scales
            word_margins = [
                np.bincount(rows, word_weights[cols] * values, len(bags.sizes))
                for bags, (rows, cols, values) in zip(blocks, entries)
            ]
            margins = np.concatenate(word_margins) + dense @ weights[len(features) :]
            errors = (sigmoid(margins) - targets) * is_labelled
            word_gradient = sum(
                np.bincount(cols, block_errors[rows] * values, len(features))
                for block_errors, (rows, cols, values) in zip(
                    np.split(errors, block_ends), entries
                )
            )
            loss = (
                np.logaddexp(0, margins) - targets * margins
            ) @ is_labelled + PENALTY / 2 * weights @ weights
            return (
                loss,
                np.concatenate((word_gradient * scales, errors @ dense))
                + PENALTY * weights,
            )

        weights = _minimise_lbfgs(objective, np.zeros(len(features) + dense.shape[1]))
        return cls(
            features,
            weights[: len(features)] * scales,
            weights[len(features) : -1],
            weights[-1],
        )

    def probabilities(self, blocks: Sequence[Bags], inputs: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row."""
        word_margins = [np.zeros(0)]
        for bags in blocks:
            rows, cols, values = _to_sparse_entries(bags, self.features)
            word_margins.append(
                np.bincount(rows, self.word_weights[cols] * values, len(bags.sizes))
            )
        return sigmoid(
            np.concatenate(word_margins) + inputs @ self.input_weights + self.intercept
        )
