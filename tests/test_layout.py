"""Tests for read-optimized table layouts: bucketed Silver tables and Hilbert-clustered fact tables."""

from datetime import date
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, input_file_name

from roadtoll import schemas
from roadtoll.analyses import grains
from roadtoll.analyses.gold import fetch_accidents
from roadtoll.operators.curves import hilbert_index
from roadtoll.plans.colocation import ColocatedSilver, colocate, join_in_buckets
from roadtoll.plans.gold import build_gold
from roadtoll.sources import layer as layers
from roadtoll.sources.inputs import Inputs
from roadtoll.sources.layer import Layer, Snapshot
from roadtoll.tables.layout import FACTS_CONSISTENT_KEY, AccidentFilter
from tests.comparison import collect_sorted_rows
from tests.datasets import make_silver
from tests.executions import recorded
from tests.test_plans import NO_BROADCAST_CONF, get_physical_plan

JUNE_2021 = date(2021, 6, 1), date(2021, 6, 30)


@pytest.fixture(scope="module")
def colocated(spark, odd, tmp_path_factory) -> Layer:
    layer = Layer(spark, str(tmp_path_factory.mktemp("colocated")))
    colocate(odd.silver, layer, n_buckets=5)
    return layer


@pytest.mark.parametrize(
    "compute", [grains.persons_in_context, grains.accident_totals_by_link]
)
def test_bucketed_join_and_aggregation_avoid_shuffle_in_later_session(
    spark, colocated, configure, compute
):
    configure(NO_BROADCAST_CONF)
    for table in spark.catalog.listTables(pattern="bucketed_*"):
        spark.sql(f"DROP TABLE {table.name}")
    (bucketed,) = ColocatedSilver(colocated.snapshot()).bucketed
    df = compute(bucketed, join_in_buckets)
    assert (
        df.collect()
        and "Join" in get_physical_plan(df)
        and "Exchange" not in get_physical_plan(df)
    )


def test_skewed_accident_is_fully_excluded_from_buckets(odd, colocated):
    colocated_silver = ColocatedSilver(colocated.snapshot())
    for skewed_df, source_df in zip(
        colocated_silver.crowded.by_table().values(), odd.silver.by_table().values()
    ):
        assert (
            skewed_df.count()
            == source_df.filter("num_acc = '20' OR num_acc IS NULL").count()
            > 0
        )
    bucket_sizes = [
        count
        for _, count in colocated_silver.bucketed[0]
        .usagers.groupBy(input_file_name())
        .count()
        .collect()
    ]
    assert len(bucket_sizes) == 5 and max(bucket_sizes) < 1.5 * min(bucket_sizes)


@pytest.mark.parametrize("step", [1, 16, 1024])
def test_consecutive_hilbert_cells_are_adjacent(spark, step):
    cells_df = spark.range(64 * 64).selectExpr(
        f"id DIV 64 * {step} AS x", f"id % 64 * {step} AS y"
    )
    path = collect_sorted_rows(
        cells_df.select(hilbert_index(col("x"), col("y")).alias("index"), "x", "y")
    )
    assert [index // step**2 for index, *_ in path] == list(range(64 * 64))
    assert all(
        abs(x - next_x) + abs(y - next_y) == step
        for (_, x, y), (_, next_x, next_y) in pairwise(path)
    )


@pytest.fixture(scope="module")
def gold_layer(spark, data_root, tmp_path_factory) -> Layer:
    """Build a Gold layer with small row groups to match the row-group-to-table ratio of a large warehouse."""
    inputs = Inputs(spark, str(data_root / "sf0.1"))
    layer = Layer(spark, str(tmp_path_factory.mktemp("gold")))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(layers, "SEARCHED_ROW_GROUP_ROWS", 100)
        build_gold(inputs.silver, inputs, layer, inputs.bronze)
    return layer


@pytest.fixture
def gold(gold_layer, configure) -> Snapshot:
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    return gold_layer.snapshot(1)


def get_scan_fractions(gold: Snapshot, accident_filter: AccidentFilter) -> list[float]:
    with recorded(gold.spark) as executions:
        assert fetch_accidents(gold, accident_filter).collect()
    scanned_counts = [
        sum(sum(execution.scanned_rows(f"/{fact.name}/")) for execution in executions)
        for fact in schemas.FACTS
    ]
    return [
        count / gold.run_log[fact.name]["nb_rows"]
        for count, fact in zip(scanned_counts, schemas.FACTS)
    ]


@pytest.mark.parametrize(
    ("selection", "share"),
    [
        (AccidentFilter("79001"), 0.35),
        (AccidentFilter(period=JUNE_2021), 0.04),
        (AccidentFilter("58001", JUNE_2021), 0.015),
    ],
)
def test_commune_or_period_filter_skips_most_row_groups_including_default_partition(
    gold, selection, share
):
    assert all(0 < fraction < share for fraction in get_scan_fractions(gold, selection))


def test_accident_number_filter_skips_most_row_groups_in_each_fact_table(gold):
    accident_numbers = [
        row.num_acc
        for row in gold.read(schemas.FAIT_USAGERS).orderBy(F.hash("num_acc")).take(30)
    ]
    assert len(set(accident_numbers)) > 10
    assert all(
        0 < fraction < 0.1
        for fraction in get_scan_fractions(
            gold, AccidentFilter(numbers=accident_numbers)
        )
    )


def test_vehicles_and_persons_are_fetched_by_accident_when_facts_may_be_inconsistent(
    gold,
):
    expected = collect_sorted_rows(
        fetch_accidents(gold, AccidentFilter("58001", JUNE_2021))
    )
    del gold.notes[FACTS_CONSISTENT_KEY]
    assert (
        collect_sorted_rows(fetch_accidents(gold, AccidentFilter("58001", JUNE_2021)))
        == expected
    )


def test_unmatched_filters_return_no_rows(gold):
    for accident_filter in (
        AccidentFilter("no such commune"),
        AccidentFilter(numbers=[]),
        AccidentFilter(period=JUNE_2021[::-1]),
    ):
        assert fetch_accidents(gold, accident_filter).isEmpty()


def test_rebuild_without_bronze_preserves_epci_and_districts(
    spark, data_root, gold, gold_layer
):
    build_gold(make_silver(spark), Inputs(spark, str(data_root / "sf0.1")), gold_layer)
    before_df, after_df = (
        source.read(schemas.DIM_GEOGRAPHIE).dropna(subset="epci_code")
        for source in (gold, gold_layer)
    )
    assert collect_sorted_rows(after_df) == collect_sorted_rows(before_df) != []
