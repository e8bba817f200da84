"""A hierarchical navigable small-world (HNSW) index for one shard (Malkov and Yashunin, 2018).

Insertions and searches are vectorised over a batch, so that each step is a single NumPy operation.
"""

from dataclasses import dataclass

import numpy as np

from tillgauge.llm.arrays import parent_indices, ranks_in_runs, run_offsets, run_starts

BATCH_SIZE = 256
NO_NODE = -1

# Expanding several nodes per step costs a few more comparisons, and saves most of the bookkeeping.
EXPANSION_BATCH_SIZE = 6

# Limit the vector components gathered at once so that they fit in the CPU cache.
MAX_GATHER_FLOATS = 1 << 16


def _pack_beam_entries(nodes: np.ndarray, similarities: np.ndarray) -> np.ndarray:
    """Pack each node and its distance into an int64 that sorts nearest first. The lowest bit means unexpanded."""
    # Positive floats sort in the same order as their bit patterns.
    distances = (2 - similarities).astype(np.float32).view(np.int32)
    return (
        distances.astype(np.int64) << 32
        | (nodes.astype(np.int64) + 1) << 1
        | (nodes != NO_NODE)
    )


def _unpack_nodes(entries: np.ndarray) -> np.ndarray:
    return (entries.astype(np.int32) >> 1) - 1


def _unpack_similarities(entries: np.ndarray) -> np.ndarray:
    return 2 - (entries >> 32).astype(np.int32).view(np.float32)


_NO_ENTRY = _pack_beam_entries(np.array([NO_NODE]), np.array([-np.inf]))[0]


def _take_along_rows(indices: np.ndarray, *arrays: np.ndarray) -> list[np.ndarray]:
    """Gather the elements at ``indices`` from each row of equally shaped arrays."""
    flat_indices = indices + np.arange(len(indices))[:, None] * arrays[0].shape[1]
    return [array.ravel()[flat_indices] for array in arrays]


@dataclass
class Graph:
    """Unit vectors and their adjacency lists, ordered from the sparsest layer to the base layer.

    The vectors arrive in random order, so node levels need no sampling: each layer holds a prefix of them.
    """

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam_width: int) -> "Graph":
        """Link each vector to ``degree`` neighbours per layer. A node keeps at most twice as many links."""
        sizes = [len(vectors)]
        while sizes[-1] > degree:
            sizes.append(sizes[-1] // degree)
        graph = cls(vectors, [])
        for size in reversed(sizes):
            graph.layers.append(graph._new_layer(size, degree, beam_width))
        return graph

    def search(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ``beam_width`` approximate nearest neighbours per query and their similarities, padded with -inf."""
        return self._search_layer(
            self.layers[-1],
            queries,
            self._descend(self.layers[:-1], queries),
            beam_width,
        )

    def _similarities(
        self, queries: np.ndarray, rows: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        similarities = np.empty(len(rows), np.float32)
        chunk_size = max(MAX_GATHER_FLOATS // queries.shape[1], 1)
        for start in range(0, len(rows), chunk_size):
            chunk = slice(start, start + chunk_size)
            np.vecdot(
                queries.take(rows[chunk], axis=0),
                self.vectors.take(nodes[chunk], axis=0),
                similarities[chunk],
            )
        return similarities

    def _descend(self, layers: list[np.ndarray], queries: np.ndarray) -> np.ndarray:
        entry_points = np.zeros(len(queries), np.int32)
        for links in layers:
            entry_points = self._search_layer(links, queries, entry_points, 1)[0][:, 0]
        return entry_points

    def _search_layer(
        self,
        links: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam_width: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run beam search on one layer, expanding each query's nearest unexpanded nodes until none remain."""
        active = np.arange(len(queries))
        stride = len(links) + 1
        beams = np.full((len(queries), beam_width), _NO_ENTRY)
        beams[:, 0] = _pack_beam_entries(
            entry_points, self._similarities(queries, active, entry_points)
        )
        unvisited = np.ones((len(queries), stride), bool)
        unvisited[:, NO_NODE] = unvisited[active, entry_points] = False
        while len(active):
            active_beams = beams[active]
            rows, cols = np.nonzero(active_beams.astype(np.int8) & 1)
            should_expand = ranks_in_runs(rows) < EXPANSION_BATCH_SIZE
            rows = rows[should_expand]
            cols = cols[should_expand]
            active_beams[rows, cols] -= 1
            frontier = (
                active[rows, None] * stride
                + links[_unpack_nodes(active_beams[rows, cols])]
            ).ravel()
            frontier = np.sort(frontier.compress(unvisited.take(frontier)))
            frontier = frontier.compress(run_starts(frontier))
            unvisited.put(frontier, False)

            query_ids = frontier // stride
            nodes = frontier - query_ids * stride
            candidates = _pack_beam_entries(
                nodes, self._similarities(queries, query_ids, nodes)
            )
            accepted = np.flatnonzero(candidates < beams[:, -1].take(query_ids))
            rows = np.searchsorted(active, query_ids[accepted])
            cols = ranks_in_runs(rows)
            new_entries = np.full((len(active), cols.max(initial=0) + 1), _NO_ENTRY)
            new_entries[rows, cols] = candidates[accepted]
            beams[active] = active_beams = np.sort(
                np.hstack((active_beams, new_entries)), axis=1
            )[:, :beam_width]
            active = active[np.bitwise_or.reduce(active_beams, axis=1) & 1 > 0]
        return _unpack_nodes(beams), _unpack_similarities(beams)

    def _diverse(
        self,
        nodes: np.ndarray,
        similarities: np.ndarray,
        pool_size: int,
        n_neighbours: int,
    ) -> np.ndarray:
        """Select neighbours from each row's ``pool_size`` nearest candidates using the HNSW diversity heuristic.

        Candidates closer to an already selected neighbour than to the query only fill the remaining slots.
        """
        nodes, similarities = _take_along_rows(
            np.argsort(-similarities, axis=1)[:, :pool_size], nodes, similarities
        )
        nodes[similarities == -np.inf] = NO_NODE
        is_pruned = nodes == NO_NODE
        chunk_size = max(MAX_GATHER_FLOATS // (pool_size * self.vectors.shape[1]), 1)
        chunks = (
            self.vectors[nodes[start : start + chunk_size]]
            for start in range(0, len(nodes), chunk_size)
        )
        is_closer = (
            np.concatenate([chunk @ chunk.mT.copy() for chunk in chunks])
            > similarities[:, None, :]
        )
        for rank in range(nodes.shape[1] - 1):
            is_pruned[:, rank + 1 :] |= (
                is_closer[:, rank, rank + 1 :] > is_pruned[:, rank, None]
            )
        return _take_along_rows(
            np.argsort(is_pruned, axis=1, kind="stable")[:, :n_neighbours], nodes
        )[0]

    def _link_back(
        self, links: np.ndarray, sources: np.ndarray, targets: np.ndarray
    ) -> None:
        """Add reverse links from targets to sources, pruning adjacency lists that exceed the maximum degree."""
        max_degree = links.shape[1]
        is_new = (targets != NO_NODE) & (links[targets] != sources[:, None]).all(axis=1)
        order = np.flatnonzero(is_new)[np.argsort(targets[is_new], kind="stable")]
        offsets = run_offsets(targets[order])
        rows = parent_indices(np.diff(offsets))
        targets = targets[order[offsets[:-1]]]
        reverse_links = np.full((len(targets), max_degree // 2), NO_NODE, np.int32)
        reverse_links[rows, ranks_in_runs(rows) % (max_degree // 2)] = sources[order]
        merged = np.sort(np.hstack((links[targets], reverse_links)), axis=1)[:, ::-1]
        links[targets] = merged[:, :max_degree]
        overflow_rows = np.flatnonzero(merged[:, max_degree] != NO_NODE)
        for start in range(0, len(overflow_rows), BATCH_SIZE):
            batch = overflow_rows[start : start + BATCH_SIZE]
            nodes = merged[batch]
            similarities = self._similarities(
                self.vectors, np.repeat(targets[batch], nodes.shape[1]), nodes.ravel()
            )
            similarities = np.where(
                nodes == NO_NODE, -np.inf, similarities.reshape(nodes.shape)
            )
            links[targets[batch]] = self._diverse(
                nodes, similarities, nodes.shape[1], max_degree
            )

    def _new_layer(self, size: int, degree: int, beam_width: int) -> np.ndarray:
        links = np.full((size, 2 * degree), NO_NODE, np.int32)
        n_inserted = 1
        while n_inserted < size:
            batch = np.arange(
                n_inserted,
                min(n_inserted + min(n_inserted, BATCH_SIZE), size),
                dtype=np.int32,
            )
            vectors = self.vectors[batch]
            entry_points = self._descend(
                [layer for layer in self.layers if len(layer) <= n_inserted], vectors
            )
            nodes, similarities = self._search_layer(
                links, vectors, entry_points, beam_width
            )
            # The batch is not in the graph yet, so add its vectors as candidates for each other explicitly.
            batch_similarities = vectors @ vectors.T
            np.fill_diagonal(batch_similarities, -np.inf)
            nodes = np.hstack((nodes, np.broadcast_to(batch, batch_similarities.shape)))
            neighbours = self._diverse(
                nodes, np.hstack((similarities, batch_similarities)), beam_width, degree
            )
            links[batch, : neighbours.shape[1]] = neighbours
            self._link_back(
                links, np.repeat(batch, neighbours.shape[1]), neighbours.ravel()
            )
            n_inserted += len(batch)
        return links
