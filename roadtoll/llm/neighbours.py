"""Nearest-neighbour search over embeddings, using one vantage-point tree per shard."""

import math
import pickle
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, forall, pmod, size

from roadtoll.llm.tasks import OutputSchema
from roadtoll.llm.vantage_tree import Neighbours, VantageTree
from roadtoll.operators.ranking import top_n
from roadtoll.session import get_shuffle_partitions
from roadtoll.sources.scratch import (
    materialize,
    materialized,
    materialize_and_clean_shuffle,
    temporary_steps,
)

SHARD_BYTES = 16 << 20

_NEIGHBOURS_SCHEMA = "query_id long, vec_id long, distance double"


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    *,
    relaxation: float = 1.25,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return each query's `k` nearest vectors as `query_id`, 1-based `rank`, `vec_id` and Euclidean `distance`.

    Both inputs have `vec_id` and `embedding` columns. Vectors are hash-partitioned into shards and queries into
    blocks, each up to about `shard_bytes`. The vectors are shuffled once, and each shard's tree is built once and
    materialized. Each query block is then broadcast in turn to a scan of the trees, keeping the top `k` across shards.

    A query skips vectors with the same id or a different dimension. Ties are broken by the smaller id, and duplicate
    input vectors can appear more than once in the results. Rows with a null id are ignored, as are vectors that are
    null, all zero, or contain a null or non-finite value.

    Args:
        relaxation: the approximation factor, where 1 gives exact results. A larger factor prunes more, and each
            returned distance is at most that factor times the true distance at the same rank.
    """
    if relaxation < 1 or k < 1:
        raise ValueError("relaxation and k must be 1 or more.")
    with temporary_steps(), materialized(
        _build_shard_trees(_filter_valid_vectors(vectors), shard_bytes), rows_per_file=1
    ) as trees:
        queries = materialize_and_clean_shuffle(
            _filter_valid_vectors(queries).distinct()
        )
        n_blocks = math.ceil(_estimate_size_bytes(queries) / shard_bytes)
        blocks = (
            queries.filter(_hash_partition_id(n_blocks) == block_id)
            for block_id in range(n_blocks)
        )
        neighbours = reduce(
            DataFrame.union, [_search(trees, block, k, relaxation) for block in blocks]
        )
        return materialize(
            _best(neighbours, k).select(
                "query_id", col("rang").alias("rank"), "vec_id", "distance"
            )
        )


def _build_shard_trees(vectors: DataFrame, shard_bytes: int) -> DataFrame:
    """Build one pickled `tree` per shard and vector `length`."""
    n_bytes = _estimate_size_bytes(vectors)
    output = OutputSchema(vectors.sparkSession, "length int, tree binary")
    n_tasks = min(
        get_shuffle_partitions(vectors.sparkSession),
        math.ceil(64 * n_bytes / shard_bytes),
    )

    def build_tree(shard: pa.Table) -> pa.Table:
        return output.table(
            [shard["length"][:1], [pickle.dumps(VantageTree(*_as_matrix(shard)))]]
        )

    shards = vectors.withColumn(
        "shard", _hash_partition_id(max(math.ceil(n_bytes / shard_bytes), n_tasks))
    )
    return (
        shards.repartitionById(n_tasks, "shard")
        .groupBy("shard", "length")
        .applyInArrow(build_tree, output.schema)
    )


def _search(
    trees: DataFrame, query_block: DataFrame, k: int, relaxation: float
) -> DataFrame:
    output = OutputSchema(trees.sparkSession, _NEIGHBOURS_SCHEMA)
    broadcast_queries = trees.sparkSession.sparkContext.broadcast(query_block.toArrow())

    def search_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for length, tree in (row for batch in batches for row in zip(*batch.columns)):
            if len(
                queries := broadcast_queries.value.filter(
                    pc.equal(broadcast_queries.value["length"], length)
                )
            ):
                neighbours = Neighbours(*_as_matrix(queries), k)
                pickle.loads(tree.as_buffer()).search(neighbours, relaxation)
                rows, cols = np.nonzero(np.isfinite(neighbours.distances))
                yield output.batch(
                    [
                        neighbours.query_ids[rows],
                        neighbours.ids[rows, cols],
                        neighbours.distances[rows, cols],
                    ]
                )

    try:
        return materialize_and_clean_shuffle(
            _best(trees.mapInArrow(search_trees, output.schema), k).drop("rang")
        )
    finally:
        broadcast_queries.destroy()


def _best(neighbours: DataFrame, k: int) -> DataFrame:
    return top_n(neighbours, k, ["distance", "vec_id"], per=["query_id"])


def _estimate_size_bytes(df: DataFrame) -> int:
    return 8 * (df.agg(F.sum("length")).first()[0] or 1)


def _hash_partition_id(n_partitions: int) -> Column:
    """Hash both the id and the embedding, to avoid skew when many vectors share one id."""
    return pmod(F.hash("vec_id", "embedding"), n_partitions)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    df = df.select(col("vec_id").cast("long"), col("embedding").cast("array<double>"))
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = (
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    return df.filter(is_valid).withColumn("length", size("embedding"))


def _as_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and the embedding matrix, sorted by id so that the tree doesn't depend on input row order."""
    table = table.sort_by("vec_id")
    return table["vec_id"].to_numpy(), table[
        "embedding"
    ].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
