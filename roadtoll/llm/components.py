"""Connected components of a document graph."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from roadtoll.llm.tasks import OutputSchema
from roadtoll.operators.joins import join_to_parents
from roadtoll.sources.scratch import materialize_and_clean_shuffle

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Find the connected component of every `doc_id` that appears at either end of an edge.

    `component_id` is the component's smallest id and `component_size` its node count. Both include the document itself.

    Each iteration contracts every node into the neighbor with the minimum hash, which shrinks any graph, including
    chains, by a constant factor (Łącki et al., "Connected components at scale via local contractions", 2018).
    Once at most `links_per_task` edges remain, the contracted graph is solved in memory.

    Args:
        edges: undirected edges as `doc_id` and `other_id`. Should be cheap to read repeatedly.
    """
    return _compute_components(
        edges.select("doc_id", "other_id"), links_per_task, depth=0
    )


def _compute_components(edges: DataFrame, links_per_task: int, depth: int) -> DataFrame:
    if edges.count() <= links_per_task:
        return materialize_and_clean_shuffle(_solve_in_memory(edges))

    endpoints = array("doc_id", "other_id")
    neighbors = edges.select(
        explode(endpoints).alias("doc_id"), endpoints.alias("ends")
    )
    neighbors = neighbors.select("doc_id", explode("ends").alias("leader"))
    min_hash_neighbor = min_by("leader", xxhash64("leader", lit(depth)))
    leaders = materialize_and_clean_shuffle(
        neighbors.groupBy("doc_id").agg(min_hash_neighbor.alias("leader"))
    )

    contracted = edges
    for _ in range(2):
        edges_with_leader = join_to_parents(
            contracted, leaders, ["doc_id"], spread_by="other_id"
        )
        contracted = materialize_and_clean_shuffle(
            edges_with_leader.select(
                col("other_id").alias("doc_id"), col("leader").alias("other_id")
            )
        )
    contracted = contracted.filter("doc_id != other_id").select(
        least("doc_id", "other_id").alias("doc_id"),
        greatest("doc_id", "other_id").alias("other_id"),
    )

    leader_roots = _compute_components(
        materialize_and_clean_shuffle(contracted.distinct()), links_per_task, depth + 1
    )
    leader_roots = leader_roots.selectExpr("doc_id AS leader", "component_id AS root")
    doc_roots = join_to_parents(
        leaders, leader_roots, ["leader"], "left", spread_by="doc_id"
    )
    doc_roots = materialize_and_clean_shuffle(
        doc_roots.select("doc_id", coalesce("root", "leader").alias("root"))
    )
    components = doc_roots.groupBy("root").agg(
        F.min("doc_id").alias("component_id"), count("*").alias("component_size")
    )
    return materialize_and_clean_shuffle(
        join_to_parents(doc_roots, components, ["root"], spread_by="doc_id").drop(
            "root"
        )
    )


def _solve_in_memory(edges: DataFrame) -> DataFrame:
    output = OutputSchema(
        edges.sparkSession, "doc_id long, component_id long, component_size long"
    )

    def label_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        endpoints = [
            np.stack([column.to_numpy() for column in batch.columns])
            for batch in batches
        ]
        if endpoints:
            doc_ids, node_indices = np.unique(
                np.concatenate(endpoints, axis=1), return_inverse=True
            )
            roots = find_component_roots(*node_indices.reshape(2, -1), len(doc_ids))
            yield output.batch([doc_ids, doc_ids[roots], np.bincount(roots)[roots]])

    return edges.coalesce(1).mapInArrow(label_components, output.schema)


def find_component_roots(
    left: np.ndarray, right: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Return each node's root, the smallest node in its component, using union-find with path compression."""
    roots = np.arange(n_nodes)
    while (left != right).any():
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        left, right = roots[left], roots[right]
    return roots
