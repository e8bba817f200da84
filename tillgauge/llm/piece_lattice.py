"""SentencePiece segmentation lattice with forward Viterbi scoring and backward A* search."""

from bisect import insort
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tillgauge.llm.arrays import to_list_array, lengths_to_offsets, parent_indices
from tillgauge.llm.words import get_bytes_and_offsets

# As in SentencePiece, an out-of-vocabulary character scores this much below the lowest-scoring piece.
UNKNOWN_PENALTY = 10.0

# Longer segments are too rare to benefit from batching.
MAX_BATCHED_LENGTH = 48

PieceIds = tuple[int, ...]


@dataclass(frozen=True)
class Lattice:
    """Segmentation lattice. ``pieces`` maps piece text to (id, score); ``byte_ids`` maps fallback bytes to ids."""

    pieces: Mapping[str, tuple[int, float]]
    byte_ids: Sequence[int]

    @cached_property
    def unknown_score(self) -> float:
        """The score of a character encoded with byte fallback."""
        return min(score for _, score in self.pieces.values()) - UNKNOWN_PENALTY

    @cached_property
    def _endings(self) -> dict[str, int]:
        """Mapping from each piece suffix to its node id in a trie of reversed pieces."""
        suffixes = dict.fromkeys(
            piece[start:] for piece in self.pieces for start in range(len(piece))
        )
        return {suffix: node_id for node_id, suffix in enumerate(suffixes)}

    @cached_property
    def _trie(self) -> tuple[pd.Index, np.ndarray, np.ndarray]:
        """Each node's packed (parent, character) key, plus its piece id and score if it is a complete piece."""
        keys = [
            self._endings.get(suffix[1:], -1) << 32 | ord(suffix[0])
            for suffix in self._endings
        ]
        ids, scores = zip(
            *[self.pieces.get(suffix, (-1, -np.inf)) for suffix in self._endings]
        )
        return pd.Index(keys), np.array(ids, np.int32), np.array(scores)

    @cached_property
    def _can_part(self) -> np.ndarray:
        can_split = np.ones((256, 256), bool)
        can_split[:, 0x80:0xC0] = False
        byte_pairs = {
            pair
            for piece in map(str.encode, self.pieces)
            for pair in zip(piece, piece[1:])
        }
        for before, after in byte_pairs:
            can_split[before, after] = False
        return can_split.ravel()

    def segment_offsets(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets that no piece can span. Every path visits them, so segments are independent."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._can_part[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _arrivals(
        self, segment: str, end: int
    ) -> Iterator[tuple[int, PieceIds, float]]:
        """Yield the start, ids and score of each incoming edge at character offset ``end``."""
        if segment[end - 1] not in self.pieces:
            yield end - 1, tuple(
                self.byte_ids[byte] for byte in segment[end - 1].encode()
            ), self.unknown_score
        for start in range(end - 1, -1, -1):
            suffix = segment[start:end]
            if piece := self.pieces.get(suffix):
                yield start, piece[:1], piece[1]
            elif suffix not in self._endings:
                return

    def viterbi(self, segment: str) -> list[float]:
        """Return the score of the best path to each offset in the segment."""
        best = [0.0]
        for end in range(1, len(segment) + 1):
            best.append(
                max(
                    best[start] + score
                    for start, _, score in self._arrivals(segment, end)
                )
            )
        return best

    def n_best(
        self, segments: Sequence[str], n: int
    ) -> Iterator[tuple[float, list[list[int]]]]:
        """Yield the ``n`` best paths through consecutive segments as (score gap to the best path, ids per segment).

        Runs A* backwards with the forward Viterbi score as its heuristic. The heuristic is exact, so paths
        complete in score order and the queue can be truncated to the number of paths still needed.
        Ties go to the entry closest to the start, which keeps them from widening the search.
        """
        forward_scores = {segment: self.viterbi(segment) for segment in set(segments)}
        queue = [(0.0, len(segments), 0, 0, None)]
        tie_breaker = count(1)
        while queue and n:
            cost, segment_idx, end, _, tail = queue.pop(0)
            if not end and segment_idx:
                segment_idx, end = segment_idx - 1, len(segments[segment_idx - 1])
            if end:
                best = forward_scores[segments[segment_idx]]
                for start, ids, score in self._arrivals(segments[segment_idx], end):
                    edge_cost = best[end] - (best[start] + score)
                    insort(
                        queue,
                        (
                            cost + edge_cost,
                            segment_idx,
                            start,
                            next(tie_breaker),
                            (segment_idx, ids, tail),
                        ),
                    )
                del queue[n:]
                continue
            path = [[] for _ in segments]
            while tail:
                segment_idx, ids, tail = tail
                path[segment_idx] += ids
            n -= 1
            yield cost, path

    def _batched_viterbi(
        self, code_points: np.ndarray, lengths: np.ndarray
    ) -> tuple[pa.ListArray, np.ndarray, np.ndarray]:
        """Compute ``best_paths`` for short segments of in-vocabulary characters, vectorised across segments."""
        keys, ids, scores = self._trie
        # Each segment has one slot per offset. Offset 0 is its start state and holds no character.
        start_states = lengths_to_offsets(lengths + 1)[:-1]
        code_points = np.insert(code_points, lengths_to_offsets(lengths)[:-1], 0)
        best, second_best = np.full((2, len(code_points)), -np.inf)
        piece_ids = np.zeros(len(code_points), np.int32)
        piece_lengths = np.zeros(len(code_points), np.int8)
        best[start_states] = 0
        for offset in range(1, lengths.max(initial=0) + 1):
            ends = start_states[lengths >= offset] + offset
            nodes = np.full(len(ends), -1)
            for depth in range(1, offset + 1):
                nodes = keys.get_indexer(nodes << 32 | code_points[ends - depth + 1])
                ends, nodes = ends[nodes >= 0], nodes[nodes >= 0]
                if not len(ends):
                    break
                starts = ends - depth
                score = scores[nodes]
                current_best = best[ends]
                new_scores = best[starts] + score
                second_best[ends] = np.maximum(
                    np.maximum(second_best[ends], second_best[starts] + score),
                    np.minimum(current_best, new_scores),
                )
                improved = np.flatnonzero(new_scores > current_best)
                improved_ends = ends[improved]
                (
                    best[improved_ends],
                    piece_ids[improved_ends],
                    piece_lengths[improved_ends],
                ) = (new_scores[improved], ids[nodes[improved]], depth)

        final_states = cursors = start_states + lengths
        on_path = np.zeros(len(code_points), bool)
        while len(cursors := cursors[piece_lengths[cursors] > 0]):
            on_path[cursors] = True
            cursors = cursors - piece_lengths[cursors]
        n_pieces = np.diff(
            np.searchsorted(
                np.flatnonzero(on_path), np.append(start_states, len(code_points))
            )
        )
        return (
            to_list_array(n_pieces, piece_ids[on_path]),
            best[final_states],
            best[final_states] - second_best[final_states],
        )

    def best_paths(
        self, segments: pa.Array
    ) -> tuple[pa.ListArray, np.ndarray, np.ndarray]:
        """Return the ids and score of each segment's best path, and its margin over the second best (inf if none)."""
        keys, ids, _ = self._trie
        code_points = np.frombuffer(
            get_bytes_and_offsets(segments)[0].tobytes().decode().encode("utf-32-le"),
            np.int32,
        )
        lengths = pc.utf8_length(segments).to_numpy()
        nodes = keys.get_indexer(np.int64(-1) << 32 | code_points)
        is_batchable = lengths <= MAX_BATCHED_LENGTH
        is_batchable[parent_indices(lengths)[(nodes < 0) | (ids[nodes] < 0)]] = False

        scores = np.zeros(len(segments))
        margins = np.full(len(segments), np.inf)
        batched_results = self._batched_viterbi(
            code_points[np.repeat(is_batchable, lengths)], lengths[is_batchable]
        )
        batched_paths, scores[is_batchable], margins[is_batchable] = batched_results
        unbatched_indices = np.flatnonzero(~is_batchable)
        unbatched_paths = []
        for segment_idx, segment in zip(
            unbatched_indices, segments.take(unbatched_indices).to_pylist()
        ):
            (_, [path]), *second_best = self.n_best([segment], 2)
            unbatched_paths.append(path)
            scores[segment_idx] = self.viterbi(segment)[-1]
            margins[segment_idx] = second_best[0][0] if second_best else np.inf
        paths = pa.concat_arrays(
            [batched_paths, pa.array(unbatched_paths, batched_paths.type)]
        )
        return (
            paths.take(
                np.argsort(
                    np.concatenate((np.flatnonzero(is_batchable), unbatched_indices))
                )
            ),
            scores,
            margins,
        )
