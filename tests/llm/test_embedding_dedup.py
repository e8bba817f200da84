"""Test HNSW search and embedding deduplication against all-pairs cosine similarity."""

import numpy as np
import pytest

from tests.llm.corpus import collect_by_id, reference_components
from tillgauge.llm.embedding_dedup import SearchConfig, cluster_embeddings
from tillgauge.llm.hnsw import Graph

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_clustered_embeddings():
    """Generate singletons, near-threshold pairs, a cluster far larger than the beam width, and a chain along an arc."""
    rng = np.random.default_rng(0)
    base_vectors = unit(rng.normal(size=(500, 24)))
    near_duplicates = unit(base_vectors[:200] + rng.normal(size=(200, 24)) * 0.08)
    dense_cluster = unit(base_vectors[-1] + rng.normal(size=(300, 24)) * 0.05)
    angles = np.arange(40)[:, None] * 0.06
    chain = np.cos(angles) * np.eye(24)[0] + np.sin(angles) * np.eye(24)[1]
    return np.vstack(
        (
            base_vectors,
            near_duplicates,
            dense_cluster,
            chain,
            base_vectors[:30],
            3 * base_vectors[:10],
        )
    )


def test_recall_increases_with_beam_width():
    vectors, queries = np.split(
        unit(np.random.default_rng(1).normal(size=(3200, 32))).astype(np.float32),
        [3000],
    )
    graph = Graph.build(vectors, 12, 48)
    true_neighbours = np.argsort(-queries @ vectors.T, axis=1)[:, :5]
    assert [len(layer) for layer in graph.layers] == [1, 20, 250, 3000]
    results = [graph.search(queries, beam_width)[0] for beam_width in (5, 128)]
    narrow_recall, wide_recall = (
        np.mean([np.isin(*rows) for rows in zip(true_neighbours, nodes)])
        for nodes in results
    )
    assert narrow_recall < 0.8 and wide_recall > 0.98


@pytest.mark.parametrize(
    "search", [SearchConfig(), SearchConfig(shard_rows=200, degree=8, first_beam=1)]
)
def test_degrees_and_components_match_brute_force(table, search):
    vectors = make_clustered_embeddings()
    labels = np.arange(len(vectors)) % 2
    rows = [
        (vec_id, vector.tolist(), int(labels[vec_id]))
        for vec_id, vector in enumerate(vectors)
    ]
    actual = collect_by_id(
        cluster_embeddings(table(EMBEDDINGS_SCHEMA, rows), 0.93, search=search),
        "vec_id",
    )
    adjacency = (
        (unit(vectors) @ unit(vectors).T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(rows), dtype=bool)
    )
    assert {vec_id: row.n_links for vec_id, row in actual.items()} == dict(
        enumerate(adjacency.sum(axis=1))
    )
    assert {
        vec_id: row.component_id for vec_id, row in actual.items()
    } == reference_components(actual, np.argwhere(adjacency))
    assert all(
        row.kept == (vec_id == row.component_id) and row.audited_recall >= 0.95
        for vec_id, row in actual.items()
    )


def test_handles_edge_case_vectors_duplicate_rows_and_column_collisions(table):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    singleton_rows = [
        (vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)
    ]
    singleton_rows += [
        (20, [1.0, 1.0], None),
        (21, [1.0, 1.0], None),
        (22, [1.0, 1.0], 2),
        (23, [1.0, 1.0, 0.0], 1),
    ]
    cluster_rows = [
        (31, [1.0, 1.0], 1),
        (31, [1.0, 1.0], 1),
        (30, [1e300, 1e300], 1),
        (None, [1e-300, 1e-300], 1),
    ]
    embeddings_df = table(EMBEDDINGS_SCHEMA, singleton_rows + cluster_rows).selectExpr(
        "*", "1 AS node", "2 AS work", "3 AS kept"
    )
    result_df = cluster_embeddings(embeddings_df, 0.93).select(
        "vec_id", "n_links", "component_id", "kept", "node", "work"
    )
    expected = [(vec_id, 0, vec_id, True, 1, 2) for vec_id, *_ in singleton_rows] + [
        (vec_id, 3, 30, vec_id == 30, 1, 2) for vec_id, *_ in cluster_rows
    ]
    assert sorted(map(tuple, result_df.collect()), key=str) == sorted(expected, key=str)


def test_empty_table(table):
    assert cluster_embeddings(table(EMBEDDINGS_SCHEMA), 0.93).collect() == []
