"""Tests for building Gold from bucketed Silver tables. The accidents created by `load` are synthetic."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod

from roadtoll import schemas
from roadtoll.analyses.grains import join_persons_on_surrogate_keys
from roadtoll.cli import main
from roadtoll.errors import IntegrityError
from roadtoll.operators.keys import with_id_ranges
from roadtoll.plans.colocation import colocate, update_colocated
from roadtoll.plans.gold import (
    LAST_IDS,
    REJECTED_TABLE_BY_FACT,
    build_gold,
    build_bucketed_facts,
)
from roadtoll.plans.medallion import run_medallion
from roadtoll.session import run_concurrently
from roadtoll.sources.inputs import Inputs, Silver
from roadtoll.sources.layer import Layer
from roadtoll.sources.scratch import materialize
from roadtoll.tables import dimensions, facts
from roadtoll.tables.layout import CLUSTERED
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.datasets import generate_bronze_rows, generate_edge_case_tables, write_inputs
from tests.executions import recorded
from tests.test_colocation import load
from tests.test_plans import NO_BROADCAST_CONF

FACT_ID_COLUMNS = ("accident_id", "accident_fk", "vehicule_id", "vehicule_fk")


def test_reserved_id_ranges_are_contiguous_and_disjoint(spark):
    rows = with_id_ranges(
        spark.range(500), ["id"], few=col("id") % 4, one=lit(1)
    ).collect()
    assert sorted(row.one for row in rows) == list(range(500))
    assert sorted(
        row.few + offset for row in rows for offset in range(row.id % 4)
    ) == list(range(750))


def test_colocated_gold_matches_baseline_with_two_generations_and_skewed_accidents(
    spark, odd, tmp_path
):
    bucketed_layer, baseline_gold, colocated_gold = (
        Layer(spark, str(tmp_path / name)) for name in ("buckets", "plain", "direct")
    )
    is_late = pmod(F.hash("num_acc"), 9) == 0
    tables = odd.silver.by_table()
    colocate(
        Silver(lambda table: tables[table].filter(~is_late)),
        bucketed_layer,
        n_buckets=3,
        crowded_from=8,
    )
    colocated = update_colocated(
        Silver(lambda table: tables[table].filter(is_late)),
        bucketed_layer,
        crowded_from=8,
    )
    assert len(colocated.generations) == 2 and not colocated.crowded.accidents.isEmpty()

    builds = [
        lambda: build_gold(odd.silver, odd, baseline_gold),
        lambda: build_gold(odd.silver, odd, colocated_gold, colocated=colocated),
    ]
    expected_report, report = run_concurrently(spark, builds)
    assert collect_sorted_rows(report) == collect_sorted_rows(expected_report)
    for table in (*CLUSTERED.values(), *REJECTED_TABLE_BY_FACT.values()):
        assert_same_rows(
            *(
                collect_sorted_rows(layer.read(table).drop(*FACT_ID_COLUMNS))
                for layer in (colocated_gold, baseline_gold)
            )
        )
    assert collect_sorted_rows(
        join_persons_on_surrogate_keys(colocated_gold.snapshot())
    ) == collect_sorted_rows(join_persons_on_surrogate_keys(baseline_gold.snapshot()))
    for fact in (schemas.FAIT_ACCIDENTS, schemas.FAIT_VEHICULES):
        last_id = colocated_gold.snapshot().notes[LAST_IDS][fact.name]
        assert collect_sorted_rows(colocated_gold.read(fact), *fact.key) == [
            (fact_id,) for fact_id in range(1, last_id + 1)
        ]


def test_bucketed_fact_build_shuffles_only_reserved_keys(
    spark, sample_dir, layer, configure
):
    inputs = Inputs(spark, sample_dir)
    (generation,) = colocate(inputs.silver, layer, n_buckets=3).bucketed
    accident_dims = facts.AccidentDimensions.derived(inputs.silver, inputs.communes)
    *broadcast_dims, categories_df = (
        broadcast(materialize(df))
        for df in (
            *accident_dims,
            dimensions.build_reference_vehicles(inputs.vehicle_categories),
        )
    )
    reserved_keys_df = materialize(
        facts.reserve_surrogate_keys(generation, broadcast_dims[0], 0, 0)
    )
    configure(NO_BROADCAST_CONF)
    with recorded(spark) as executions:
        for df in build_bucketed_facts(
            generation,
            reserved_keys_df,
            facts.AccidentDimensions(*broadcast_dims),
            categories_df,
        ).values():
            df.write.format("noop").mode("append").save()
    assert [
        execution.shuffled_rows()
        for execution in executions
        if execution.scanned_rows()
    ] == [[reserved_keys_df.count()]] * 5


def test_medallion_syncs_existing_buckets_and_builds_gold_from_them(
    spark, tmp_path, monkeypatch
):
    warehouse_dir = write_inputs(
        tmp_path / "home",
        generate_edge_case_tables()
        | {schemas.BRONZE: generate_bronze_rows(random.Random(4), 60)},
    )
    main(["silver", "--source", warehouse_dir])
    main(["colocate", "--source", warehouse_dir])
    linked_counts = []
    original_link = facts.link_in_buckets
    monkeypatch.setattr(
        facts,
        "link_in_buckets",
        lambda *tables: linked_counts.append(tables[1].count())
        or original_link(*tables),
    )
    warehouse = run_medallion(spark, warehouse_dir, warehouse_dir)
    accident_numbers = collect_sorted_rows(
        warehouse.silver.read(schemas.ACCIDENTS), "num_acc"
    )
    assert (
        collect_sorted_rows(warehouse.gold.read(schemas.FAIT_ACCIDENTS), "num_acc")
        == accident_numbers
        and sum(linked_counts) > 0
    )


def test_stale_colocated_copy_fails_integrity_check_and_publishes_nothing(
    spark, odd, layer, tmp_path
):
    stale = colocate(
        load(spark, {1: 2}), Layer(spark, str(tmp_path / "buckets")), n_buckets=1
    )
    with pytest.raises(IntegrityError, match="but Silver has"):
        build_gold(load(spark, {1: 2, 2: 1}), odd, layer, colocated=stale)
    assert layer.snapshot().version == 0
