"""Test skew handling with auto-broadcast and AQE skew joins off. One accident or location has a third of the rows."""

import shutil
from contextlib import suppress

import pytest
from pyspark.errors import ArrayIndexOutOfBoundsException
from pyspark.sql import SparkSession

from roadtoll.models.severity import labelled_persons
from roadtoll.operators import joins
from roadtoll.operators.joins import join_to_parents
from roadtoll.queries import catalogue
from roadtoll.schemas import (
    BRONZE,
    SCHOOLS,
    STORED_ACCIDENTS,
    STORED_LIEUX,
    STORED_USAGERS,
    STORED_VEHICULES,
    Table,
)
from roadtoll.sources.inputs import Inputs
from roadtoll.tables.facts import rejected_vehicles
from tests.comparison import collect_sorted_rows
from tests.test_queries import assert_query_matches_its_statement

NUM_PARTITIONS = 24
LARGE_SHUFFLE_BYTES = 300_000


@pytest.fixture(autouse=True)
def unaided(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.enabled": "false",
            "spark.sql.shuffle.partitions": str(NUM_PARTITIONS),
        }
    )


@pytest.fixture(scope="module")
def flooded_dir(spark, odd_dir, tmp_path_factory) -> str:
    input_dir = tmp_path_factory.mktemp("flooded")

    def write_table(table: Table, **column_exprs: str) -> None:
        select_exprs = (
            f"{column_exprs.get(column, 'NULL')} AS `{column}`"
            for column in table.columns
        )
        df = spark.range(0, 60_000, numPartitions=2).selectExpr(*select_exprs)
        table.conform(df).write.parquet(f"{input_dir}/{table.name}.parquet")

    unique_key = "md5(string(id))"
    skewed_key = "md5(string(IF(id % 3 = 0, 0, id)))"
    write_table(
        BRONZE,
        row_id="xxhash64(id)",
        num_acc=skewed_key,
        date="'2016-01-01'",
        lat=unique_key,
    )
    uniform_coords = {
        "latitude": "40 + pmod(xxhash64(id), 1000000) / 1e5",
        "longitude": "pmod(hash(id), 1000000) / 1e5",
    }
    skewed_coords = {
        axis: f"IF(id % 3 = 1, 5 + ({degrees}) / 1e6, {degrees})"
        for axis, degrees in uniform_coords.items()
    }
    write_table(
        STORED_ACCIDENTS,
        num_acc=unique_key,
        date_accident="DATE '2020-01-01'",
        **skewed_coords,
    )
    write_table(
        SCHOOLS,
        school_id="id",
        **{
            axis: f"IF(id = 0, 5, {degrees})"
            for axis, degrees in uniform_coords.items()
        },
    )
    write_table(STORED_LIEUX, num_acc=unique_key)
    write_table(STORED_VEHICULES, num_acc=skewed_key, num_veh=unique_key)
    write_table(
        STORED_USAGERS,
        id_usager="xxhash64(id)",
        num_acc=skewed_key,
        num_veh=skewed_key,
        gravite="2",
        categorie_usager="1",
    )
    shutil.copy(f"{odd_dir}/vehicle_categories.parquet", input_dir)
    return str(input_dir)


def shuffles(spark: SparkSession) -> dict:
    """Return the status of each registered shuffle, keyed by shuffle ID."""
    statuses = (
        spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker().shuffleStatuses()
    )
    return dict(
        spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(statuses.clone())
    )


def get_partition_sizes(shuffle_status) -> list[int]:
    """Return partition sizes in bytes. The partition count is not exposed, and a global aggregation has only one."""
    map_statuses = [status for status in shuffle_status.mapStatuses() if status]
    sizes = []
    with suppress(ArrayIndexOutOfBoundsException):
        for partition in range(NUM_PARTITIONS):
            sizes.append(
                sum(status.getSizeForBlock(partition) for status in map_statuses)
            )
    return sizes


def max_partition_fraction(spark: SparkSession, build_df) -> float:
    """Run the query and return the largest fraction of bytes held by one partition in any of its large shuffles."""
    last_shuffle_id = max(shuffles(spark), default=-1)
    df = build_df()
    df.toArrow()
    new_shuffle_sizes = (
        get_partition_sizes(status)
        for shuffle_id, status in shuffles(spark).items()
        if shuffle_id > last_shuffle_id
    )
    return max(
        max(sizes) / sum(sizes)
        for sizes in new_shuffle_sizes
        if sum(sizes) > LARGE_SHUFFLE_BYTES
    )


@pytest.mark.parametrize(
    "name",
    [
        "silver_row_triage",
        "coordinate_validity_rates",
        "duplicate_deliveries",
        "mart_weekly_stats",
        "death_rate_age_sex",
        "department_deaths_normalised",
        "department_victims_by_grain",
        "vehicle_pair_outcomes",
        "rejected_persons",
        "orphan_rows",
        "silver_key_integrity",
        "school_proximity_flag",
        "fatal_site_history",
    ],
)
def test_query_partitions_stay_below_twice_mean_size(spark, flooded_dir, name):
    assert (
        max_partition_fraction(spark, lambda: catalogue()[name](spark, flooded_dir))
        < 2 / NUM_PARTITIONS
    )


@pytest.mark.parametrize("build", [labelled_persons, rejected_vehicles])
def test_job_join_partitions_stay_below_twice_mean_size(spark, flooded_dir, build):
    assert (
        max_partition_fraction(spark, lambda: build(Inputs(spark, flooded_dir).silver))
        < 2 / NUM_PARTITIONS
    )


def test_unsalted_join_produces_skewed_partition(spark, flooded_dir):
    silver = Inputs(spark, flooded_dir).silver
    assert (
        max_partition_fraction(
            spark, lambda: silver.vehicules.join(silver.accidents, "num_acc")
        )
        > 4 / NUM_PARTITIONS
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    child_key = "elt(int(id % 4) + 1, 'hot', 'hot orphan', NULL, string(id)) AS key"
    parent_key = "CASE id WHEN 0 THEN 'hot' WHEN 3 THEN NULL ELSE string(id) END AS key"
    child_df = spark.range(40_000).selectExpr("id", child_key)
    parent_df = spark.range(0, 40_000, 3).selectExpr(parent_key)
    salted_df = join_to_parents(child_df, parent_df, ["key"], how, spread_by="id")
    assert "_salt" in salted_df._jdf.queryExecution().analyzed().toString()
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        child_df.join(parent_df, "key", how)
    )


def test_detects_all_hot_keys_above_half_mean_partition_size(
    spark, configure, monkeypatch
):
    monkeypatch.setattr(joins, "SAMPLED_SHARE", 1.0)
    configure({"spark.sql.shuffle.partitions": "1500"})
    df = spark.range(0, 200_000, numPartitions=2).selectExpr(
        "IF(id < 150000, id % 1500, id) AS key"
    )
    assert len(joins._find_hot_key_hashes(df, ["key"])) == 1500


def test_salted_join_matches_int_and_bigint_keys(spark):
    child_df = spark.range(20_000).selectExpr("id", "int(id % 2) AS key")
    assert (
        join_to_parents(
            child_df, spark.range(2).toDF("key"), ["key"], spread_by="id"
        ).count()
        == 20_000
    )


@pytest.mark.parametrize(
    "name",
    [
        "silver_row_triage",
        "duplicate_deliveries",
        "fait_usagers",
        "rejected_persons",
        "orphan_rows",
        "silver_cascade_delete",
        "silver_incremental_load",
        "school_proximity_flag",
        "fatal_site_history",
    ],
)
def test_salted_query_matches_reference_sql(spark, odd_dir, monkeypatch, name):
    monkeypatch.setattr("roadtoll.operators.joins.SAMPLED_SHARE", 1.0)
    assert_query_matches_its_statement(spark, name, odd_dir)
