"""Word shingling, MinHash signatures and Bayesian early pruning of candidate pairs.

Pruning follows Satuluri and Parthasarathy (2012), "Bayesian locality sensitive hashing".
"""

from dataclasses import dataclass
from functools import cached_property
from math import comb

import numpy as np
import pyarrow as pa

from tillgauge.llm.arrays import (
    mix64,
    lengths_to_offsets,
    concat_ranges,
    slice_by_weight,
)
from tillgauge.llm.words import Words, window_hashes

# Signatures store 16 bits per MinHash value, enough to make collisions negligible.
VALUE_BYTES = 2

# Sized so that a batch of shingles stays in the CPU cache across all permutations.
SHINGLE_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair is a candidate if its signatures match on an entire band. Signatures are then compared ``step``
    values at a time, and the pair is pruned once its probability of reaching the threshold falls below
    ``tolerance``. With the defaults, the false negative rate is about 1 in 100,000 for pairs exactly at the
    threshold, and far lower above it. A lower threshold needs more or narrower bands.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_values: int = 5
    step: int = 32
    tolerance: float = 1e-6

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1.")
        if (1 - self.threshold**self.band_values) ** self.bands > 1e-3:
            raise ValueError(
                "These bands would miss pairs at the threshold; use more or narrower ones."
            )

    @property
    def n_values(self) -> int:
        """The length of a signature."""
        return self.bands * self.band_values

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened 64-bit shingle hashes and the shingle count per text."""
        words = Words.of(texts, lower=True)
        widths = np.minimum(words.counts, self.shingle_words)
        counts = np.where(widths > 0, words.counts - widths + 1, 0)
        return (
            window_hashes(
                words.hashes(),
                concat_ranges(words.offsets[:-1], counts),
                np.repeat(widths, counts),
            ),
            counts,
        )

    def signatures(self, shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return one row of MinHash values per text, or zeros for a text with no shingles."""
        multipliers = mix64(np.arange(1, self.n_values + 1)).astype(np.uint32) | 1
        shingles = mix64(shingles).astype(np.uint32)
        non_empty = np.flatnonzero(counts)
        offsets = lengths_to_offsets(counts[non_empty])
        min_hashes = np.zeros((len(counts), self.n_values), np.uint32)
        for rows in slice_by_weight(counts[non_empty], SHINGLE_BATCH_SIZE):
            batch, starts = (
                shingles[offsets[rows.start] : offsets[rows.stop]],
                offsets[rows] - offsets[rows.start],
            )
            min_hashes[non_empty[rows]] = np.array(
                [np.minimum.reduceat(batch * factor, starts) for factor in multipliers]
            ).T
        return (min_hashes ^ (min_hashes >> 16)).astype(np.uint16)

    def posterior(self, n_matches: int, n_compared: int) -> float:
        """Return the probability that the similarity reaches the threshold, under a uniform prior.

        This is the upper tail of Beta(matches + 1, mismatches + 1), computed as the equivalent binomial lower tail.
        """
        n, p = n_compared + 1, self.threshold
        return sum(comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n_matches + 1))

    @cached_property
    def fewest_matches(self) -> list[int]:
        """The minimum cumulative match count a pair needs after each step to avoid being pruned."""
        ends = [
            min(start + self.step, self.n_values)
            for start in range(0, self.n_values, self.step)
        ]
        return [
            next(
                (m for m in range(end) if self.posterior(m, end) >= self.tolerance), end
            )
            for end in ends
        ]

    def prune(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairs of signature row indices that pass the Bayesian test at every step."""
        n_matches = np.zeros(len(left), np.int16)
        for step_idx, min_matches in enumerate(self.fewest_matches):
            values = signatures[:, step_idx * self.step : (step_idx + 1) * self.step]
            n_matches += (values[left] == values[right]).sum(axis=1, dtype=np.int16)
            keep_mask = n_matches >= min_matches
            left = left[keep_mask]
            right = right[keep_mask]
            n_matches = n_matches[keep_mask]
        return left, right
