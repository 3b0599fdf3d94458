"""Tests for physical plan properties that determine whether a query scales to large and skewed tables."""

import re
from itertools import product

import pytest
from pyspark.sql import DataFrame

from roadtoll.queries import catalogue
from roadtoll.schemas import BRONZE
from roadtoll.sources.scratch import materialize
from roadtoll.tables.staging import build_person_vehicle_candidates
from roadtoll.tables.triage import get_accepted_rows
from tests.datasets import make_df

QUERIES = catalogue()
JIT_LIMIT_BYTES = 8_000
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final AQE plan if the DataFrame has been collected."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.mark.parametrize(
    ("name", "shuffles"),
    {
        "parse_date_time": 0,
        "staging_accidents": 0,
        "staging_vehicules": 0,
        "silver_accidents": 1,
        "silver_lieux": 1,
        "silver_vehicules": 1,
        "silver_usagers": 1,
        "victims_by_hour": 3,
        "mart_weekly_stats": 4,
        "mart_condition_risk": 4,
    }.items(),
)
def test_shuffle_count_with_broadcast_disabled(
    spark, sample_dir, configure, name, shuffles
):
    configure(NO_BROADCAST_CONF)
    plan = get_physical_plan(QUERIES[name](spark, sample_dir))
    assert plan.count("Exchange ") == shuffles
    assert not re.search("Broadcast|Cartesian|Python", plan)


@pytest.mark.parametrize(
    "name",
    [
        "dim_conditions_grid",
        "fait_accidents",
        "marts_validation_summary",
        "high_risk_conditions",
        "department_monthly_trend",
        "fatal_site_history",
        "hotspot_grid",
        "vehicle_pair_outcomes",
    ],
)
def test_no_cartesian_joins_or_forced_broadcasts(spark, sample_dir, configure, name):
    configure(NO_BROADCAST_CONF)
    assert not re.search(
        "Broadcast|Cartesian", get_physical_plan(QUERIES[name](spark, sample_dir))
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, sample_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_physical_plan(QUERIES["period_zone_severity"](spark, sample_dir))
    assert set(re.findall(r"ReadSchema: struct<(.*)>", plan)) == {
        "num_acc:string,date_accident:date,com_code:string",
        "num_acc:string,gravite:int",
        "com_code:string",
    }
    assert "GreaterThanOrEqual(date_accident,2015-07-01)" in plan
    assert "In(gravite, [2,3,4])" in plan


def test_duplicates_are_dropped_before_shuffle(spark, sample_dir):
    pre_shuffle_plan = get_physical_plan(
        QUERIES["silver_usagers"](spark, sample_dir)
    ).split("Exchange ")[1]
    assert re.search("WindowGroupLimit .* Partial", pre_shuffle_plan)


@pytest.mark.parametrize(
    "name",
    [
        "silver_accidents",
        "silver_lieux",
        "silver_vehicules",
        "silver_usagers",
        "staging_accidents",
    ],
)
def test_codegen_methods_stay_under_jit_size_limit(
    spark, sample_dir, configure, capsys, name
):
    configure({"spark.sql.adaptive.enabled": "false"})
    QUERIES[name](spark, sample_dir).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < JIT_LIMIT_BYTES
    )


def test_skewed_accident_is_spread_across_tasks_and_bronze_is_shuffled_once(spark):
    list_sizes = {"pile-up": 30, "ordinary": 2}
    delimited_lists = {
        num_acc: ",".join(map(str, range(size))) for num_acc, size in list_sizes.items()
    }
    rows = (
        {"num_acc": num_acc, "date": "2016-01-01", "an_nais": items, "num_veh": items}
        for num_acc, items in delimited_lists.items()
    )
    pairs_df = build_person_vehicle_candidates(
        get_accepted_rows(materialize(make_df(spark, BRONZE, rows))), pile_up_above=100
    )
    pairs_with_task_df = pairs_df.selectExpr("*", "spark_partition_id() AS task")
    actual = pairs_with_task_df.collect()

    expected = [
        (num_acc, *pair)
        for num_acc, size in list_sizes.items()
        for pair in product(range(size), repeat=2)
    ]
    assert sorted(row[:3] for row in actual) == sorted(expected)
    assert len({row.task for row in actual if row.num_acc == "pile-up"}) > 4
    assert get_physical_plan(pairs_with_task_df).count("FileScan") == 1
    assert get_physical_plan(pairs_with_task_df).count("- Exchange ") == 2
