"""Wu-Manber multi-pattern search (Wu and Manber, 1994) over sequences of word IDs."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tillgauge.llm.arrays import mix64, concat_ranges, slice_by_weight
from tillgauge.llm.words import HASH_BASE

MAX_BLOCK_SIZE = 3
MAX_TABLE_BITS = 24

# The text is split into segments with one cursor each, so all cursors advance in a single NumPy operation.
SCAN_SEGMENT_LENGTH = 256
COMPARISON_BATCH_SIZE = 1 << 17


def _block_hashes(
    symbols: np.ndarray, ends: np.ndarray, block_size: int, bits: int
) -> np.ndarray:
    """Hash the ``block_size`` symbols preceding each end position to ``bits`` bits."""
    hashes = np.zeros(len(ends), np.uint64)
    for offset in range(1, block_size + 1):
        hashes = hashes * np.uint64(HASH_BASE) + symbols[ends - offset].astype(
            np.uint64
        )
    return (mix64(hashes) >> (64 - bits)).astype(np.int64)


@dataclass(frozen=True)
class Matcher:
    """Search tables for equal-length patterns. Each length gets its own matcher, as short patterns limit the shift.

    ``shifts`` maps a block hash to the distance a cursor can safely advance. ``buckets`` holds pattern indices
    sorted by the hash of the last block, then by the hash of the prefix; ``keys`` holds those combined hashes.
    """

    patterns: np.ndarray
    block: int
    bits: int
    shifts: np.ndarray
    keys: np.ndarray
    buckets: np.ndarray

    @classmethod
    def build(cls, patterns: np.ndarray) -> "Matcher":
        """Build a matcher from a matrix with one pattern per row."""
        length = patterns.shape[1]
        block_size = min(MAX_BLOCK_SIZE, (length + 1) // 2)
        bits = min(patterns.size.bit_length() + 4, MAX_TABLE_BITS)
        symbols = patterns.ravel()
        ends = np.arange(1, len(patterns) + 1) * length
        shifts = np.full(1 << bits, length - block_size + 1, np.min_scalar_type(length))
        for shift in range(length - block_size, -1, -1):
            shifts[_block_hashes(symbols, ends - shift, block_size, bits)] = shift
        keys = cls._bucket_keys(symbols, ends, length, block_size, bits)
        buckets = np.argsort(keys)
        return cls(patterns, block_size, bits, shifts, keys[buckets], buckets)

    @staticmethod
    def _bucket_keys(
        symbols: np.ndarray, ends: np.ndarray, length: int, block_size: int, bits: int
    ) -> np.ndarray:
        suffix_hashes = _block_hashes(symbols, ends, block_size, bits)
        return suffix_hashes << 32 | _block_hashes(
            symbols, ends - block_size, length - block_size, 32
        )

    def stops(self, symbols: np.ndarray) -> np.ndarray:
        """Return candidate end positions, where the shift is zero. Every match ends at one of them."""
        cursors = np.arange(
            self.patterns.shape[1], len(symbols) + 1, SCAN_SEGMENT_LENGTH
        )
        limits = np.minimum(cursors + SCAN_SEGMENT_LENGTH, len(symbols) + 1)
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[_block_hashes(symbols, cursors, self.block, self.bits)]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            in_bounds = cursors < limits
            cursors = cursors[in_bounds]
            limits = limits[in_bounds]
        return np.concatenate(candidates)

    def find(self, symbols: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of start positions and pattern indices for all matches, including overlapping ones."""
        length = self.patterns.shape[1]
        ends = self.stops(symbols)
        keys = self._bucket_keys(symbols, ends, length, self.block, self.bits)
        offsets = np.searchsorted(self.keys, keys)
        sizes = np.searchsorted(self.keys, keys, "right") - offsets
        for batch in slice_by_weight(sizes, COMPARISON_BATCH_SIZE):
            starts = np.repeat(ends[batch] - length, sizes[batch])
            pattern_ids = self.buckets[concat_ranges(offsets[batch], sizes[batch])]
            is_match = (
                symbols[starts[:, None] + np.arange(length)]
                == self.patterns[pattern_ids]
            ).all(axis=1)
            yield starts[is_match], pattern_ids[is_match]
