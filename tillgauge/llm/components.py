"""Distributed connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from tillgauge.llm.arrays import find_component_roots
from tillgauge.llm.frames import skew_join
from tillgauge.llm.tasks import coalesce_batches
from tillgauge.storage import checkpoint

EDGE_BATCH_SIZE = 500_000


def _contract_local_edges(edges_df: DataFrame, batch_size: int) -> DataFrame:
    """Contract each partition's edges into star graphs. This needs no shuffle and eliminates most iterations."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches, batch_size):
            endpoints = pa.concat_arrays(batch.columns)
            nodes = pc.unique(endpoints).sort()
            roots = find_component_roots(
                len(nodes), *np.split(pc.index_in(endpoints, nodes).to_numpy(), 2)
            )
            leaves = np.flatnonzero(roots != np.arange(len(nodes)))
            yield pa.record_batch(
                {"node": nodes.take(leaves), "parent": nodes.take(roots[leaves])}
            )

    node_type = edges_df.schema["node"].dataType.simpleString()
    return checkpoint(
        edges_df.mapInArrow(contract_partition, f"node {node_type}, parent {node_type}")
    )


def _get_min_parents(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    joined_df = skew_join(
        edges_df,
        _get_min_parents(edges_df).withColumnRenamed("node", "parent"),
        ["parent"],
        "left",
    )
    return joined_df.select("node", coalesce("lowest", "parent").alias("parent"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    joined_df = skew_join(edges_df, _get_min_parents(edges_df), ["node"])
    return joined_df.selectExpr(
        "if(parent = lowest, node, parent) AS node", "lowest AS parent"
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check that every node has a single parent, treating each parent node as its own parent."""
    parents_df = edges_df.selectExpr("explode(array(node, parent)) AS node", "parent")
    return (
        parents_df.groupBy("node")
        .agg(expr("min(parent) <> max(parent) AS torn"))
        .filter("torn")
        .count()
        == 0
    )


def connected_components(
    edges_df: DataFrame, batch_size: int = EDGE_BATCH_SIZE
) -> DataFrame:
    """Return ``node, root`` for each non-root node, where ``root`` is the smallest node in its component.

    ``edges_df`` must have two non-null columns of the same orderable type. Self-loops and duplicate edges are allowed.
    A node's neighbours are aggregated without being collected into a list, and every iteration is checkpointed.
    """
    contracted_df = _contract_local_edges(edges_df.toDF("node", "parent"), batch_size)
    while not _is_star_forest(contracted_df):
        contracted_df = _contract_local_edges(
            _small_star(_large_star(contracted_df)), batch_size
        )
    return contracted_df.distinct().withColumnRenamed("parent", "root")
