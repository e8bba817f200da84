"""Near-duplicate embedding detection using one HNSW index per shard, with matches verified in double precision.

1. Deduplicate identical vectors and hash-partition each label's vectors into shards of bounded size.
2. Build an index for each shard. Graph edges that meet the similarity threshold group its vectors into
   local clusters (stored as ``clumps``).
3. For each pair of shards with the same label, query each shard with every vector of the other. The beam
   width is first increased until a sample of the queries reaches the target recall against brute-force search.
4. Expand each hit to its whole cluster, so the beam can be narrower than a group of near-duplicates.
   Tasks return link counts and one edge per cluster pair rather than individual vector pairs.
5. Merge the clusters with connected components.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exists,
    expr,
    first,
    forall,
    least,
    lit,
    size,
    struct,
    to_json,
    when,
)

from tillgauge.llm.arrays import to_list_array, lengths_to_offsets, find_component_roots
from tillgauge.llm.components import connected_components
from tillgauge.llm.frames import (
    column,
    digest,
    lookup_join,
    skew_join,
    unique_column_name,
)
from tillgauge.llm.hnsw import BATCH_SIZE, NO_NODE, Graph
from tillgauge.storage import checkpoint

log = logging.getLogger(__name__)

# Searches run in single precision, so candidates up to this far below the threshold are still verified.
ROUNDING_TOLERANCE = 1e-4

_SHARD_SCHEMA = (
    "space binary, shard bigint, n_shards bigint, nodes array<binary>, copies array<bigint>, "
    "unit binary, layers array<binary>, clumps binary"
)
_MATCH_SCHEMA = "node binary, other binary, n_links bigint, beam bigint, recall double"


@dataclass(frozen=True)
class SearchConfig:
    """Configuration for indexing and searching shards.

    A shard holds about ``shard_rows`` vectors, or fewer if they would exceed ``shard_bytes``. A recall audit
    samples ``audit_queries`` queries. It passes if the search reaches ``recall`` both on their links and on
    their ``audit_neighbours`` nearest neighbours. The latter is needed because a sample may contain no links.
    """

    shard_rows: int = 20_000
    shard_bytes: int = 32 << 20
    degree: int = 16
    build_beam: int = 64
    first_beam: int = 32
    recall: float = 0.95
    audit_queries: int = 200
    audit_neighbours: int = 5

    def __post_init__(self) -> None:
        if self.degree < 2 or self.first_beam < 1:
            raise ValueError(
                "A graph needs a degree of at least 2 and a beam of at least 1."
            )


@dataclass(frozen=True)
class _Shard:
    nodes: pa.Array
    copies: np.ndarray
    unit: np.ndarray
    graph: Graph
    clumps: np.ndarray

    @classmethod
    def read(cls, row: pa.StructScalar, search: SearchConfig) -> "_Shard":
        unit_vectors = np.frombuffer(row["unit"].as_py()).reshape(len(row["nodes"]), -1)
        layers = [
            np.frombuffer(layer, np.int32).reshape(-1, 2 * search.degree)
            for layer in row["layers"].as_py()
        ]
        graph = Graph(unit_vectors.astype(np.float32), layers)
        cluster_ids = np.frombuffer(row["clumps"].as_py(), np.int64)
        return cls(
            row["nodes"].values,
            row["copies"].values.to_numpy(),
            unit_vectors,
            graph,
            cluster_ids,
        )

    def members(self) -> list[np.ndarray]:
        """Return the vector indices of each cluster, indexed by cluster id (its smallest vector index)."""
        sizes = np.bincount(self.clumps, minlength=len(self.clumps))
        return np.split(
            np.argsort(self.clumps, kind="stable"), lengths_to_offsets(sizes)[1:-1]
        )

    def nearest(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate nearest neighbours of each query and their similarities.

        Falls back to brute force once the beam covers the shard. This includes unreachable nodes,
        so increasing the beam width always leads to an exact result.
        """
        if beam_width < len(self.unit):
            return self.graph.search(queries, beam_width)
        similarities = queries @ self.graph.vectors.T
        return (
            np.broadcast_to(np.arange(len(self.unit)), similarities.shape),
            similarities,
        )


def _build_shard_index(
    table: pa.Table, threshold: float, search: SearchConfig
) -> pa.Table:
    """Build a shard's index as a single row. Digest order is pseudorandom but deterministic across task retries."""
    table = table.sort_by("node")
    vectors = (
        table["vector"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    )
    # Scale before normalising, so that squaring very large or small components does not overflow or underflow.
    unit_vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    graph = Graph.build(
        unit_vectors.astype(np.float32), search.degree, search.build_beam
    )
    adjacency = graph.layers[-1]
    similarities = np.column_stack(
        [
            np.einsum("ij,ij->i", unit_vectors, unit_vectors[neighbours])
            for neighbours in adjacency.T
        ]
    )
    sources, slots = np.nonzero((adjacency != NO_NODE) & (similarities >= threshold))
    return pa.table(
        {
            **{name: table[name][:1] for name in ("space", "shard", "n_shards")},
            "nodes": to_list_array([len(table)], table["node"].combine_chunks()),
            "copies": to_list_array([len(table)], table["copies"].combine_chunks()),
            "unit": [unit_vectors.tobytes()],
            "layers": [[layer.tobytes() for layer in graph.layers]],
            "clumps": [
                find_component_roots(
                    len(table), sources, adjacency[sources, slots]
                ).tobytes()
            ],
        }
    )


def _tune_beam_width(
    queries: np.ndarray, shard: _Shard, threshold: float, search: SearchConfig
) -> tuple[int, float]:
    """Double the beam width until the queries reach the target recall. Return the width and the measured recall."""
    exact_similarities = queries @ shard.graph.vectors.T
    rows = np.arange(len(queries))[:, None]
    k = min(search.audit_neighbours, exact_similarities.shape[1])
    top_k_cutoff = (
        np.partition(exact_similarities, -k, axis=1)[:, -k, None] - ROUNDING_TOLERANCE
    )
    is_link = exact_similarities >= threshold
    beam_width = search.first_beam
    while True:
        nodes, similarities = shard.nearest(queries, beam_width)
        is_cluster_hit = np.zeros((len(queries), exact_similarities.shape[1] + 1), bool)
        is_cluster_hit[
            rows,
            np.where(
                similarities >= threshold - ROUNDING_TOLERANCE,
                shard.clumps[nodes],
                NO_NODE,
            ),
        ] = True
        is_retrieved = is_cluster_hit[:, np.append(shard.clumps, NO_NODE)]
        is_retrieved[rows, nodes] = True
        is_retrieved = is_retrieved[:, :-1]
        recall_at_k = (
            np.minimum(
                (is_retrieved & (exact_similarities >= top_k_cutoff)).sum(axis=1), k
            ).mean()
            / k
        )
        recall = min(
            recall_at_k, is_retrieved[is_link].mean() if is_link.any() else 1.0
        )
        if recall >= search.recall or beam_width >= exact_similarities.shape[1]:
            return beam_width, float(recall)
        beam_width *= 2


def _find_matching_clusters(
    query_shard: _Shard, target_shard: _Shard, beam_width: int, threshold: float
) -> np.ndarray:
    """Return the (query cluster, target cluster) pairs that have at least one candidate match."""
    pairs = []
    for start in range(0, len(query_shard.unit), BATCH_SIZE):
        nodes, similarities = target_shard.nearest(
            query_shard.graph.vectors[start : start + BATCH_SIZE], beam_width
        )
        rows, slots = np.nonzero(similarities >= threshold - ROUNDING_TOLERANCE)
        batch_pairs = np.column_stack(
            (query_shard.clumps[start + rows], target_shard.clumps[nodes[rows, slots]])
        )
        pairs.append(np.unique(batch_pairs, axis=0))
    return np.concatenate(pairs)


def _compare_shards(
    left: _Shard, right: _Shard, threshold: float, search: SearchConfig
) -> Iterator[pa.RecordBatch]:
    """Find links between two shards, or within one. A link found in either direction counts for both endpoints."""
    tuning_results, candidates = [], []
    for query_shard, target_shard in (
        [(left, left)] if left is right else [(left, right), (right, left)]
    ):
        tuning_results.append(
            _tune_beam_width(
                query_shard.graph.vectors[-search.audit_queries :],
                target_shard,
                threshold,
                search,
            )
        )
        candidates.append(
            _find_matching_clusters(
                query_shard, target_shard, tuning_results[-1][0], threshold
            )
        )
    pairs = np.unique(
        (
            np.sort(candidates[0], axis=1)
            if left is right
            else np.vstack((candidates[0], candidates[1][:, ::-1]))
        ),
        axis=0,
    )

    left_members = left.members()
    right_members = right.members()
    left_link_counts = np.zeros_like(left.copies)
    right_link_counts = np.zeros_like(right.copies)
    is_edge = np.zeros(len(pairs), bool)
    for pair_index, (left_cluster, right_cluster) in enumerate(pairs):
        right_indices = right_members[right_cluster]
        for start in range(0, len(left_members[left_cluster]), BATCH_SIZE):
            left_indices = left_members[left_cluster][start : start + BATCH_SIZE]
            is_link = left.unit[left_indices] @ right.unit[right_indices].T >= threshold
            if left is right and left_cluster == right_cluster:
                is_link &= left_indices[:, None] < right_indices
            if is_link.any():
                is_edge[pair_index] = True
                left_link_counts[left_indices] += is_link @ right.copies[right_indices]
                right_link_counts[right_indices] += left.copies[left_indices] @ is_link

    def build_match_batch(
        nodes: pa.Array, other_nodes: pa.Array, n_links: np.ndarray
    ) -> pa.RecordBatch:
        beam_widths, recalls = zip(*tuning_results)
        audit_metrics = {
            "beam": np.full(len(nodes), max(beam_widths)),
            "recall": np.full(len(nodes), min(recalls)),
        }
        return pa.record_batch(
            {"node": nodes, "other": other_nodes, "n_links": n_links, **audit_metrics}
        )

    if left is right:
        yield build_match_batch(
            left.nodes,
            left.nodes.take(left.clumps),
            left_link_counts + right_link_counts,
        )
    else:
        for shard, n_links in ((left, left_link_counts), (right, right_link_counts)):
            # Always emit the first node, so audit metrics are reported even for shard pairs with no links.
            output_indices = np.union1d(np.flatnonzero(n_links), [0])
            yield build_match_batch(
                shard.nodes.take(output_indices),
                shard.nodes.take(output_indices),
                n_links[output_indices],
            )
    edges = pairs[is_edge]
    yield build_match_batch(
        left.nodes.take(edges[:, 0]),
        right.nodes.take(edges[:, 1]),
        np.zeros(len(edges), np.int64),
    )


def _build_indexes(
    distinct_df: DataFrame, threshold: float, search: SearchConfig
) -> DataFrame:
    rows_per_shard = least(
        lit(search.shard_rows), ceil(search.shard_bytes / (8 * F.max(size("vector"))))
    )
    shard_counts_df = distinct_df.groupBy("space").agg(
        ceil(count("*") / rows_per_shard).alias("n_shards")
    )
    n_shards = shard_counts_df.agg(F.sum("n_shards")).first()[0] or 1
    sharded_df = skew_join(distinct_df, shard_counts_df, ["space"]).withColumn(
        "shard", expr("pmod(xxhash64(node), n_shards)")
    )
    # Indexing is expensive relative to its input size, so set the partition count to prevent size-based coalescing.
    shard_groups = (
        sharded_df.drop("first_id")
        .repartition(2 * n_shards, "space", "shard")
        .groupBy("space", "shard")
    )
    return checkpoint(
        shard_groups.applyInArrow(
            lambda table: _build_shard_index(table, threshold, search), _SHARD_SCHEMA
        )
    )


def _search_shard_pairs(
    indexes_df: DataFrame, threshold: float, search: SearchConfig
) -> DataFrame:
    def compare_pair(table: pa.Table) -> pa.Table:
        shards = [
            _Shard.read(row, search) for row in table.sort_by("shard").to_struct_array()
        ]
        return pa.Table.from_batches(
            list(_compare_shards(shards[0], shards[-1], threshold, search))
        )

    n_pairs = indexes_df.agg(F.sum(col("shard") + 1)).first()[0] or 1
    n_partitions = min(
        2 * n_pairs, 64 * indexes_df.sparkSession.sparkContext.defaultParallelism
    )
    pairs_df = indexes_df.withColumn(
        "partner", expr("explode(sequence(0, n_shards - 1))")
    ).selectExpr(
        "*", "least(shard, partner) AS low", "greatest(shard, partner) AS high"
    )
    pair_groups = pairs_df.repartition(n_partitions, "space", "low", "high").groupBy(
        "space", "low", "high"
    )
    return checkpoint(pair_groups.applyInArrow(compare_pair, _MATCH_SCHEMA))


def cluster_embeddings(
    embeddings_df: DataFrame,
    threshold: float,
    key_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | None = "label",
    search: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Cluster rows by linking those with the same label and a cosine similarity of at least ``threshold``.

    If ``label_col`` is None, any two rows can be linked. Adds ``n_links`` (number of other rows linked directly),
    ``component_id`` (smallest key in the connected component), ``kept`` (whether the row has that key) and
    ``audited_recall`` (lowest recall measured by any audit).

    A row has no links if its label is null, or its vector is null, empty, zero or has a null or non-finite
    element. Vectors of different lengths are never linked. Duplicate rows are linked to each other and get the
    same result. A row with a null key is linked as usual, but is kept only if no row in its component has a key.
    """
    vector = column(vector_col).cast("array<double>")
    label = column(label_col) if label_col else lit(0)
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    is_valid = label.isNotNull() & is_finite & exists(vector, lambda value: value != 0)
    node_id = when(
        is_valid,
        digest(
            to_json(struct(label.alias("label"), column(vector_col).alias("vector")))
        ),
    )
    blocking_key = digest(
        to_json(struct(label.alias("label"), size(vector).alias("length")))
    )

    valid_df = (
        embeddings_df.filter(is_valid)
        .select(node_id, blocking_key, vector, column(key_col))
        .toDF("node", "space", "vector", "id")
    )
    agg_exprs = [
        F.min("id").alias("first_id"),
        count("*").alias("copies"),
        first("vector").alias("vector"),
    ]
    distinct_df = checkpoint(valid_df.groupBy("node", "space").agg(*agg_exprs))
    matches_df = _search_shard_pairs(
        _build_indexes(distinct_df, threshold, search), threshold, search
    )
    max_beam_width, min_recall = matches_df.agg(F.max("beam"), F.min("recall")).first()
    log.info("Widest beam %s, lowest audited recall %s", max_beam_width, min_recall)

    components_df = connected_components(
        matches_df.filter("node <> other").select("node", "other")
    )
    link_counts_df = matches_df.groupBy("node").agg(F.sum("n_links").alias("n_near"))
    nodes_df = (
        distinct_df.join(link_counts_df, "node")
        .join(components_df, "node", "left")
        .selectExpr(
            "node",
            "first_id",
            "n_near + copies - 1 AS n_links",
            "coalesce(root, node) AS root",
        )
    )
    linked_df = checkpoint(nodes_df.filter("n_links > 0"))
    linked_df = skew_join(
        linked_df,
        linked_df.groupBy("root").agg(F.min("first_id").alias("component_id")),
        ["root"],
    )

    lookup_col = unique_column_name(embeddings_df)
    node_col = unique_column_name(embeddings_df, "node")
    component_id = coalesce(col(lookup_col)["component_id"], column(key_col))
    output_columns = {
        "n_links": coalesce(col(lookup_col)["n_links"], lit(0)),
        "component_id": component_id,
        "kept": component_id.eqNullSafe(column(key_col)),
        "audited_recall": lit(min_recall).cast("double"),
    }
    keyed_df = embeddings_df.withColumn(node_col, node_id)
    return (
        lookup_join(keyed_df, [col(node_col)], linked_df, lookup_col)
        .withColumns(output_columns)
        .drop(lookup_col, node_col)
    )
