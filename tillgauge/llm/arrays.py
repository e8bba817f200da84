"""NumPy idioms for the ragged data that tasks work on: many rows laid end to end in one array."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each row begins, and where the last one ends."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """The row of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The whole numbers of several ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """True where any key differs from the element before."""
    first = np.ones(len(keys[0]), bool)
    first[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return first


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys begins, and where the last one ends."""
    return np.append(np.flatnonzero(run_starts(*keys)), len(keys[0]))


def ranks_in_runs(keys: np.ndarray) -> np.ndarray:
    """Each element's place from 0 in its run of equal keys."""
    return concat_ranges(0, np.diff(run_offsets(keys)))


def slice_by_weight(weights: np.ndarray, budget: int) -> Iterator[slice]:
    """Consecutive slices that each weigh at most the budget, or hold one heavier row."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + budget, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def mix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser: a permutation of 64-bit values that spreads every bit over all others."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def find_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """For each node, the smallest node that the edges connect it with."""
    root = np.arange(n_nodes)
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(above := root[root], root):
            root = above
        left, right = root[left], root[right]
        apart = left != right
        left, right = left[apart], right[apart]
    return root


def to_list_array(lengths: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Ragged values as an Arrow list for each row."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def records(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Equally long arrays as an Arrow struct for each row."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def merge_intervals(
    n_rows: int, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.ListArray:
    """For each row the maximal spans that its intervals cover. Ends are exclusive; touching intervals merge."""
    rows = rows.astype(np.int64) << 32
    starts = np.sort(rows + starts)
    ends = np.sort(rows + ends)
    opens = np.ones(len(starts), bool)
    opens[1:] = starts[1:] > ends[:-1]
    starts = starts[opens]
    ends = ends[np.roll(opens, -1)]
    spans = records(start=starts.astype(np.int32), end=ends.astype(np.int32))
    return to_list_array(np.bincount(starts >> 32, minlength=n_rows), spans)
