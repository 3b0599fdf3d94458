"""Test compaction and reclustering of Gold fact table loads. The ingested CSV lines are synthetic."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from roadtoll import schemas
from roadtoll.analyses.grains import accident_totals_by_link
from roadtoll.cli import main
from roadtoll.errors import IntegrityError
from roadtoll.plans import reclustering
from roadtoll.plans.colocation import ColocatedSilver
from roadtoll.plans.gold import build_gold
from roadtoll.plans.marts import mart_builders_from_gold, refresh_marts
from roadtoll.plans.medallion import run_corrections, run_medallion, run_nightly
from roadtoll.plans.reclustering import recluster_facts
from roadtoll.queries import reports
from roadtoll.sources import layer as layers
from roadtoll.sources.inputs import Inputs, Silver
from roadtoll.tables.layout import CLUSTERED, AccidentFilter, clustered
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.datasets import generate_bronze_rows, generate_edge_case_tables, write_inputs
from tests.executions import recorded
from tests.test_nightly import make_csv_delivery


def read_commune(layer) -> tuple[list, int]:
    """Return the person rows for one commune and the number of rows scanned to find them."""
    persons_df = AccidentFilter("79001").read(layer.snapshot())[schemas.FAIT_USAGERS]
    with recorded(layer.spark) as executions:
        rows = collect_sorted_rows(persons_df)
    return rows, sum(sum(execution.scanned_rows()) for execution in executions)


def test_reclustering_compacts_only_small_loads_and_improves_data_skipping(
    spark, data_root, layer, monkeypatch
):
    monkeypatch.setattr(layers, "SEARCHED_ROW_GROUP_ROWS", 100)
    inputs = Inputs(spark, str(data_root / "sf0.1"))
    fact = CLUSTERED[schemas.FAIT_USAGERS]
    build_gold(inputs.silver, inputs, layer)
    _, scanned_baseline = read_commune(layer)
    persons_df = layer.read(fact)
    n_communes = inputs.communes.count()
    is_recent = col("date_id") >= 20200101
    batch_col = pmod(F.hash("num_acc"), 8)
    with layer.update() as txn:
        n_historical = txn.replace(
            fact, clustered(fact, persons_df.filter(~is_recent), n_communes)
        )
        (historical_path,) = txn.locations(fact)
        for batch_id in range(8):
            txn.append(
                fact,
                clustered(
                    fact,
                    persons_df.filter(is_recent & (batch_col == batch_id)),
                    n_communes,
                ),
            )
    rows_before, scanned_before = read_commune(layer)

    with monkeypatch.context() as patch, pytest.raises(IntegrityError, match=fact.name):
        patch.setattr(
            reclustering, "clustered", lambda _, df, __: df.withColumn("geo_id", lit(1))
        )
        recluster_facts(layer)
    assert layer.snapshot().version == 2

    report = {
        name: tuple(metrics) for name, *metrics in recluster_facts(layer).collect()
    }
    assert report[fact.name] == (
        9,
        8,
        persons_df.count(),
        persons_df.count() - n_historical,
    )
    assert report["fait_accidents"][:2] == (1, 0)
    assert collect_sorted_rows(layer.read(fact)) == collect_sorted_rows(persons_df)
    assert (
        len(locations := layer.snapshot().locations(fact)) == 2
        and historical_path in locations
    )
    rows_after, scanned_after = read_commune(layer)
    assert (
        rows_after == rows_before
        and scanned_after < (scanned_before + scanned_baseline) / 2 < scanned_before
    )

    assert (
        recluster_facts(layer).filter("nb_loads_merged > 0").isEmpty()
        and layer.snapshot().version == 3
    )


def test_query_reads_from_compacted_loads(spark, data_root, layer, monkeypatch):
    monkeypatch.setattr(reports, "new_layer", lambda *_: layer)
    reports.gold_reclustered_reads(spark, str(data_root / "sf0.001"))
    assert all(
        "load=v3-" in path
        for fact in schemas.FACTS
        for path in layer.snapshot(3).locations(fact)
    )


def test_reclustering_empty_layer_is_noop(layer):
    assert (
        collect_sorted_rows(recluster_facts(layer), "nb_loads") == [(0,)] * 3
        and layer.snapshot().version == 0
    )


def test_marts_and_bucketed_tables_stay_in_sync_after_maintenance(
    spark, tmp_path, layer
):
    tables = generate_edge_case_tables()
    warehouse_dir = write_inputs(
        tmp_path / "home",
        tables | {schemas.BRONZE: generate_bronze_rows(random.Random(4), 30)},
    )
    warehouse = run_medallion(spark, warehouse_dir, warehouse_dir)
    main(["colocate", "--source", warehouse_dir])
    run_nightly(
        make_csv_delivery(spark, generate_bronze_rows(random.Random(5), 600)),
        "monday",
        warehouse_dir,
        warehouse_dir,
    )

    main(["maintain", "--source", warehouse_dir])
    gold = warehouse.gold.snapshot()
    assert all(
        len({path.split("load=")[1][:2] for path in gold.locations(fact)}) == 1
        for fact in schemas.FACTS
    )
    assert warehouse.marts.snapshot().notes["built_from"][0] == gold.version == 3

    delete_keys_df = spark.createDataFrame(
        gold.read(schemas.FAIT_ACCIDENTS).select("num_acc").take(5)
    )
    run_corrections(
        schemas.BRONZE.empty(spark), delete_keys_df, warehouse_dir, warehouse_dir
    )
    refresh_marts(mart_builders_from_gold(warehouse.gold.snapshot()), layer)
    for mart in schemas.MARTS:
        assert_same_rows(
            collect_sorted_rows(warehouse.marts.read(mart)),
            collect_sorted_rows(layer.read(mart)),
        )
    totals_df = ColocatedSilver(warehouse.colocated.snapshot()).per_accident(
        accident_totals_by_link
    )
    assert collect_sorted_rows(totals_df) == collect_sorted_rows(
        accident_totals_by_link(Silver(warehouse.silver.read))
    )
