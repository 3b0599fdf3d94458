"""Test range partitioning with bounds sampled from another DataFrame, and joins ordered by key hash."""

from datetime import date
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from roadtoll.functions.dates import date_key
from roadtoll.operators import ranges
from roadtoll.operators.joins import join_by_hash
from roadtoll.schemas import FAIT_USAGERS
from roadtoll.tables.facts import with_accident_date
from roadtoll.tables.layout import clustered
from tests.comparison import collect_sorted_rows


@pytest.fixture(autouse=True)
def seven_ranges(configure, monkeypatch):
    configure(
        {
            "spark.sql.shuffle.partitions": "7",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    monkeypatch.setattr(ranges, "MOST_ROWS", ranges.FEWEST_ROWS)


def test_range_partitions_are_balanced_disjoint_and_cover_values_outside_sample(spark):
    partitioned_df = ranges.repartition_by_sampled_range(
        spark.range(-500, 200_500), col("id"), like=spark.range(200_000)
    )
    partition_stats = collect_sorted_rows(
        partitioned_df.groupBy(spark_partition_id().alias("task")).agg(
            F.min("id"), F.max("id"), F.count("*")
        )
    )
    assert (
        partitioned_df.columns == ["id"]
        and len(partition_stats) == 7
        and sum(count for *_, count in partition_stats) == 201_000
    )
    assert all(
        prev_max + 1 == next_min
        for (_, _, prev_max, _), (_, next_min, _, _) in pairwise(partition_stats)
    )
    assert max(count for *_, count in partition_stats) < 1.25 * 201_000 / 7


def test_repartition_with_empty_sample_preserves_all_rows(spark):
    assert (
        ranges.repartition_by_sampled_range(
            spark.range(10), col("id"), like=spark.range(0)
        ).count()
        == 10
    )


@pytest.mark.parametrize("day", ["20160309", "int(NULL)"])
def test_clustering_balances_partitions_for_single_date_and_commune(spark, day):
    persons_df = spark.range(200_000).selectExpr(
        "id AS usager_id", f"{day} AS date_id", "3 AS geo_id"
    )
    clustered_df = clustered(
        FAIT_USAGERS, persons_df, 10, places=persons_df.drop("usager_id")
    )
    partition_sizes = [
        count
        for _, count in clustered_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 200_000 and max(partition_sizes) < 1.25 * 200_000 / 7


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_by_hash_matches_plain_join_with_null_duplicate_and_mixed_width_keys(
    spark, how
):
    child_df = spark.range(60).selectExpr(
        "id", "int(id % 2) AS part", "string(nullif(id % 9, 0)) AS key"
    )
    parent_df = spark.range(20).selectExpr(
        "string(nullif(id % 7, 0)) AS key", "id % 2 AS part", "id AS parent"
    )
    actual_df = join_by_hash(child_df, parent_df, ["key", "part"], how)
    expected_df = child_df.join(parent_df, ["key", "part"], how)
    assert (
        actual_df.dtypes == expected_df.dtypes
        and collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df) != []
    )


def test_date_key_round_trips(spark):
    dates_df = spark.createDataFrame(
        [(date(2016, 2, 29),), (date(999, 12, 31),), (None,)], "day date"
    )
    result_df = with_accident_date(dates_df.withColumn("date_id", date_key("day")))
    assert result_df.filter("date_accident <=> day").count() == 3
