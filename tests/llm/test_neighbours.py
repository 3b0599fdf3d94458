import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from roadtoll.llm.neighbours import find_nearest_neighbours
from roadtoll.llm.queries import embedding_neighbours
from roadtoll.llm.vantage_tree import Neighbours, VantageTree
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.executions import recorded

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force(vectors: list, queries: list, k: int = 10) -> list[tuple]:
    rows = []
    for query_id, query in queries:
        candidates = (
            (vec_id, vector)
            for vec_id, vector in vectors
            if vec_id != query_id and len(vector) == len(query)
        )
        nearest = sorted(
            (math.dist(query, vector), vec_id) for vec_id, vector in candidates
        )[:k]
        rows += [
            (query_id, rank, vec_id, distance)
            for rank, (distance, vec_id) in enumerate(nearest, 1)
        ]
    return rows


def test_higher_relaxation_prunes_more_within_approximation_bound():
    points = np.random.default_rng(0).normal(size=(20_000, 4))
    ids, results = np.arange(len(points)), {}
    tree = VantageTree(ids, points)
    for relaxation in (1, 1.25, 3):
        results[relaxation] = Neighbours(ids[:200], points[:200], k=10)
        tree.search(results[relaxation], relaxation)
    exact = np.sort(np.linalg.norm(points[:200, None] - points, axis=2), axis=1)[
        :, 1:11
    ]
    assert results[1].distances == pytest.approx(exact)
    assert (
        results[3].n_compared
        < results[1.25].n_compared
        < results[1].n_compared
        < 0.2 * 200 * len(points)
    )
    assert (results[3].distances <= 3 * exact + 1e-12).all()
    assert np.mean(results[1.25].distances <= exact[:, -1:] + 1e-12) > 0.97


def test_relaxation_one_is_exact_with_ties_duplicates_and_invalid_vectors(spark):
    rng = np.random.default_rng(1)
    points = [
        *rng.integers(1, 6, size=(600, 3)).astype(float).tolist(),
        *[[2.0, 2.0, 2.0]] * 300,
    ]
    points += [[1.0], [4.0], [1.0] * 5]
    valid_rows = list(zip(rng.permutation(len(points)).tolist(), points))
    valid_rows.append(valid_rows[0])
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0, 0.0],
        [1.0, None, 1.0],
        [1.0, math.nan, 1.0],
        [math.inf] * 3,
    ]
    invalid_rows = [*enumerate(invalid_vectors, 2000), (None, [1.0, 1.0, 1.0])]
    query_rows = [*valid_rows[:-1:9], *valid_rows[-3:-1]]
    vectors_df, queries_df = (
        spark.createDataFrame(rows + invalid_rows, VECTORS_SCHEMA).selectExpr(
            "*", "0 AS shard", "0 AS length", "0 AS rank"
        )
        for rows in (valid_rows, query_rows + query_rows[:1])
    )
    actual_df = find_nearest_neighbours(
        vectors_df, queries_df, relaxation=1, shard_bytes=1500
    )
    assert_same_rows(
        collect_sorted_rows(actual_df), brute_force(valid_rows, query_rows)
    )


def test_shuffles_each_vector_once_regardless_of_query_block_count(spark):
    rows = list(enumerate(np.random.default_rng(2).normal(size=(1000, 5)).tolist()))
    vectors_df = spark.createDataFrame(rows, VECTORS_SCHEMA)
    with recorded(spark) as executions:
        actual = collect_sorted_rows(
            find_nearest_neighbours(
                vectors_df,
                vectors_df.filter("vec_id < 300"),
                relaxation=1,
                shard_bytes=4000,
            )
        )
    assert_same_rows(actual, brute_force(rows, rows[:300]))
    assert [
        count for execution in executions for count in execution.shuffled_rows("shard")
    ] == [len(rows)]
    assert sum(bool(execution.matching("MapInArrow")) for execution in executions) == 3


def test_empty_tables(spark):
    empty_df, single_row_df = (
        spark.createDataFrame(rows, VECTORS_SCHEMA) for rows in ([], [(1, [1.0])])
    )
    assert [
        collect_sorted_rows(find_nearest_neighbours(*pair))
        for pair in (
            (empty_df, single_row_df),
            (single_row_df, empty_df),
            (single_row_df, single_row_df),
        )
    ] == [[], [], []]


def test_query_has_high_recall_against_brute_force(spark, data_root):
    table = pq.read_table(data_root / "sf0.1" / "embeddings.parquet")
    vectors = list(zip(table["vec_id"].to_pylist(), table["embedding"].to_pylist()))
    expected = {
        (q, v): d
        for q, _, v, d in brute_force(
            vectors, [row for row in vectors if row[0] % 100 == 0]
        )
    }
    actual = {
        (q, v): d
        for q, _, v, d in embedding_neighbours(
            spark, str(data_root / "sf0.1")
        ).collect()
    }
    assert len(actual) == len(expected)
    hits = [
        actual.get(pair) == pytest.approx(distance, rel=1e-12)
        for pair, distance in expected.items()
    ]
    assert np.mean(hits) >= 0.99
