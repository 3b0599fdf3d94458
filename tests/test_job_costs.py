"""Check each job's scans, shuffles and file rewrites with automatic broadcast joins disabled."""

from collections import Counter
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from roadtoll.operators import bitmaps
from roadtoll.plans import marts as mart_jobs
from roadtoll.plans import silver as silver_jobs
from roadtoll.plans.removal import remove_accidents
from roadtoll.queries import catalogue
from roadtoll.schemas import BRONZE, SILVER_TABLES, STORED_ACCIDENTS, USAGERS, Table
from roadtoll.sources.inputs import Inputs
from roadtoll.sources.scratch import materialize
from roadtoll.streaming import reports
from roadtoll.streaming.runner import read_file_stream
from roadtoll.tables import triage
from roadtoll.tables.loads import split_by_load_time
from tests.comparison import collect_sorted_rows
from tests.datasets import make_df, write_file
from tests.executions import recorded


@pytest.fixture
def inputs(spark, sample_dir, configure) -> Inputs:
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )
    return Inputs(spark, sample_dir)


def test_full_refresh_scans_bronze_three_times_without_shuffling_wide_rows(
    spark, inputs, layer
):
    with recorded(spark) as executions:
        silver_jobs.refresh_silver(inputs.bronze, inputs.codebook, layer)
    assert (
        sum(len(plan.matching("FileScan.*raw_accidents")) for plan in executions) == 3
    )
    wide_scans = [
        plan for plan in executions if plan.matching("FileScan.*(adr|num_veh)#")
    ]
    assert len(wide_scans) >= 6 and not any(plan.shuffled_rows() for plan in wide_scans)


def test_grouped_bitmaps_apply_only_to_their_source_files(
    spark, inputs, tmp_path, monkeypatch
):
    monkeypatch.setattr(bitmaps, "BLOCKS_PER_GROUP", 12)
    inputs.bronze.repartitionByRange(12, "row_id").write.parquet(
        str(tmp_path / "raw_accidents.parquet")
    )
    bronze_df = Inputs(spark, str(tmp_path)).bronze
    triage_split = triage.TriageSplit(bronze_df, materialize)
    with recorded(spark) as executions:
        rejected_df = triage_split.rejected()
    assert len(executions) > 1 and not any(plan.shuffled_rows() for plan in executions)
    assert (
        sum(sum(plan.scanned_rows("adr#")) for plan in executions) == bronze_df.count()
    )
    expected_df = triage_split.verdicts.filter("status != 'accepted'")
    assert collect_sorted_rows(rejected_df, "row_id", "status") == collect_sorted_rows(
        expected_df, "row_id", "status"
    )


@pytest.mark.parametrize(
    ("name", "shuffles"), {"fait_vehicules": 7, "fait_usagers": 0}.items()
)
def test_child_facts_scan_their_source_tables_once(
    spark, inputs, sample_dir, name, shuffles
):
    with recorded(spark) as executions:
        catalogue()[name](spark, sample_dir).toArrow()
    full_scans = [plan for plan in executions if not plan.matching("^Sample")]
    for table in ("vehicules", "usagers"):
        assert (
            sum(len(plan.matching(f"FileScan.*stored_{table}")) for plan in full_scans)
            == 1
        )
    assert not executions[-1].matching("FileScan.*stored_accidents")
    assert len(executions[-1].shuffled_rows("hashpartitioning")) == shuffles


def test_replacing_orphan_rows_rewrites_only_affected_files(spark, inputs, layer):
    silver_jobs.import_silver(inputs.silver, datetime(2016, 1, 1), layer)
    persons = layer.read(USAGERS)
    orphan_key = (
        persons.dropna(subset="num_acc")
        .join(inputs.silver.accidents, "num_acc", "left_anti")
        .first()
        .num_acc
    )
    files_before = {
        table: set(layer.read(table).inputFiles()) for table in SILVER_TABLES
    }
    row = {"row_id": 1, "num_acc": orphan_key, "date": "2016-05-01", "an_nais": "1801"}
    row["load_timestamp"] = datetime(2020, 1, 1)
    assert (
        silver_jobs.load_increment(
            make_df(spark, BRONZE, [row]), inputs.codebook, layer
        )
        == 1
    )

    assert all(
        len(files_before[table] - set(layer.read(table).inputFiles()))
        <= 2
        < len(files_before[table]) / 2
        for table in files_before
    )
    is_other_accident = f"NOT num_acc <=> '{orphan_key}'"
    assert collect_sorted_rows(
        layer.read(USAGERS).filter(is_other_accident)
    ) == collect_sorted_rows(persons.filter(is_other_accident))
    assert collect_sorted_rows(
        layer.read(USAGERS).filter(f"NOT {is_other_accident}"), "annee_naissance"
    ) == [(1801,)]


@pytest.mark.parametrize(
    ("partition_by", "blocks_per_group"), [(None, 1000), ("year", 12)]
)
def test_bulk_delete_rewrites_each_file_once_and_preserves_row_order(
    spark, inputs, layer, request, monkeypatch, partition_by, blocks_per_group
):
    def read_ids_by_file() -> list[list[int]]:
        files = (
            pq.ParquetFile(path.removeprefix("file:"))
            for path in layer.read(table).inputFiles()
        )
        return sorted(
            file.read()["id"].to_pylist() for file in files if file.metadata.num_rows
        )

    monkeypatch.setattr(bitmaps, "BLOCKS_PER_GROUP", blocks_per_group)
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    request.addfinalizer(lambda: spark.conf.unset("spark.sql.files.minPartitionNum"))
    table = Table(
        "fact",
        "id bigint, num_acc string, year string",
        ("id",),
        partition_by,
        searched_by="num_acc",
    )
    num_acc_expr = "IF(id % 1000 = 0, NULL, string(id % 4000)) AS num_acc"
    with layer.update() as update:
        update.replace(
            table,
            spark.range(0, 12_000, numPartitions=6).selectExpr(
                "id", num_acc_expr, "id DIV 6000 AS year"
            ),
        )
    ids_before = read_ids_by_file()
    with recorded(spark) as executions, layer.update() as update:
        remove_accidents(
            spark.range(0, 4000, 5).selectExpr("string(id) AS num_acc"), [table], update
        )
    assert read_ids_by_file() == [
        [row_id for row_id in ids if row_id % 5 or row_id % 1000 == 0]
        for ids in ids_before
    ]
    rewrite_plans = [plan for plan in executions if plan.scanned_rows(r"\[id#")]
    assert sum(sum(plan.scanned_rows(r"\[id#")) for plan in rewrite_plans) == 12_000
    assert not any(plan.shuffled_rows() for plan in rewrite_plans)


def test_reading_split_loads_does_not_reshuffle(spark, inputs):
    loads = split_by_load_time(
        inputs.silver, [datetime(2015, 1, 1), datetime(2019, 1, 1)]
    )
    with recorded(spark) as executions:
        persons_by_load = [collect_sorted_rows(load.usagers) for load in loads]
    assert all(persons_by_load) and not any(plan.shuffled_rows() for plan in executions)
    assert Counter(row for rows in persons_by_load for row in rows) == Counter(
        collect_sorted_rows(inputs.silver.usagers)
    )


def test_late_arriving_accident_reaggregates_only_its_week(spark, inputs, layer):
    late_df = make_df(spark, STORED_ACCIDENTS, [("late", date(2016, 3, 9))])
    with recorded(spark) as executions:
        mart_jobs.refresh_weekly_mart(inputs.silver, late_df, layer)
    (aggregation_plan,) = (
        plan for plan in executions if plan.matching("FileScan.*stored_usagers")
    )
    assert aggregation_plan.matching(
        r"stored_accidents.*PushedFilters: \[In\(date_accident, \[2016-03-07,"
    )
    assert (
        0
        < max(aggregation_plan.shuffled_rows())
        < inputs.silver.accidents.count() / 100
    )


def test_weekly_stream_uses_session_shuffle_partitions_and_joins_only_its_micro_batch(
    spark, inputs, layer, configure, tmp_path
):
    configure({"spark.sql.shuffle.partitions": "64"})
    batch_rows = (
        row.asDict() for row in inputs.silver.accidents.sample(0.02, seed=0).collect()
    )
    write_file(tmp_path / "inbox" / "one.parquet", STORED_ACCIDENTS, batch_rows)
    accident_stream = read_file_stream(spark, STORED_ACCIDENTS, str(tmp_path / "inbox"))
    with recorded(spark) as executions:
        reports.count_department_weeks(
            accident_stream, inputs.silver.usagers, layer
        ).awaitTermination()
    (join_plan,) = (plan for plan in executions if plan.matching("Join"))
    shuffle_row_counts = join_plan.shuffled_rows(r"hashpartitioning\(num_acc#\d+, 64\)")
    assert (
        len(shuffle_row_counts) == 2
        and max(shuffle_row_counts) < inputs.silver.accidents.count() / 20
    )
    assert len(layer.read(reports.DEPARTMENT_WEEKS).inputFiles()) == 1
