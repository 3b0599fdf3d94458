"""Streaming output must match the batch result despite a restart after each micro-batch and one crash after publish."""

import random
from itertools import batched

import pytest
from pyspark.errors import StreamingQueryException

from roadtoll import schemas
from roadtoll.plans.silver import append_deliveries
from roadtoll.queries import silver_sql
from roadtoll.schemas import BRONZE, STORED_ACCIDENTS, STORED_USAGERS
from roadtoll.sources.inputs import Inputs
from roadtoll.sources.layer import Transaction
from roadtoll.streaming import reports, reports_sql
from roadtoll.streaming.runner import read_latest_rows, read_file_stream
from roadtoll.streaming.silver import stream_to_silver
from tests.comparison import assert_matches_sql
from tests.datasets import generate_edge_case_tables, write_file
from tests.executions import recorded

NUM_MICRO_BATCHES = 3
ROWS_BY_TABLE = generate_edge_case_tables()


def get_shuffled_rows(table: schemas.Table) -> list[dict]:
    return random.Random(4).sample(ROWS_BY_TABLE[table], len(ROWS_BY_TABLE[table]))


@pytest.fixture
def replay(spark, tmp_path, monkeypatch):
    original_publish = Transaction.publish

    def publish_and_crash(transaction: Transaction) -> None:
        original_publish(transaction)
        raise InterruptedError("stopped before the checkpoint")

    def run_micro_batches(table_rows: dict, start_query) -> None:
        table_batches = {
            table: batched(rows, len(rows) // NUM_MICRO_BATCHES + 1)
            for table, rows in table_rows.items()
        }
        for batch_index in range(NUM_MICRO_BATCHES):
            for table, batches in table_batches.items():
                write_file(
                    tmp_path / table.name / f"{batch_index}.parquet",
                    table,
                    next(batches),
                )
            streams = [
                read_file_stream(spark, table, str(tmp_path / table.name))
                for table in table_rows
            ]
            if batch_index == 1:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="stopped before"
                ):
                    patch.setattr(Transaction, "publish", publish_and_crash)
                    start_query(*streams).awaitTermination()
            start_query(*streams).awaitTermination()

    return run_micro_batches


def test_streamed_silver_matches_full_refresh(replay, codebook, layer, odd_dir):
    sorted_rows = sorted(ROWS_BY_TABLE[BRONZE], key=lambda row: row["row_id"])
    replay(
        {BRONZE: sorted_rows},
        lambda bronze_df: stream_to_silver(bronze_df, codebook, layer),
    )

    assert_matches_sql(
        layer.read(schemas.ACCIDENTS),
        silver_sql.SILVER_ACCIDENTS,
        odd_dir,
        ("date_chargement",),
    )
    assert_matches_sql(layer.read(schemas.LIEUX), silver_sql.SILVER_LIEUX, odd_dir)
    assert_matches_sql(
        layer.read(schemas.VEHICULES), silver_sql.SILVER_VEHICULES, odd_dir
    )
    usagers_df = layer.read(schemas.USAGERS)
    assert_matches_sql(usagers_df, silver_sql.SILVER_USAGERS, odd_dir, ("id_usager",))
    assert usagers_df.select("id_usager").distinct().count() == usagers_df.count()
    rejected_sql = f"SELECT row_id, status FROM ({silver_sql.SILVER_ROW_TRIAGE}) WHERE status != 'accepted'"
    assert_matches_sql(
        layer.read(schemas.QUARANTINE).select("row_id", "status"), rejected_sql, odd_dir
    )


def test_load_monitor(replay, layer, odd_dir, configure):
    configure(
        {
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.shuffle.partitions": "5000",
        }
    )
    replay(
        {BRONZE: get_shuffled_rows(BRONZE)},
        lambda bronze_df: reports.monitor_loads(bronze_df, layer),
    )
    assert_matches_sql(
        layer.read(reports.LOAD_MONITOR), reports_sql.LOAD_MONITOR, odd_dir
    )
    assert len(layer.read(reports.LOAD_MONITOR).inputFiles()) == 1
    assert layer.spark.conf.get("spark.sql.shuffle.partitions") == "5000"


def test_department_weeks(replay, layer, odd, odd_dir):
    table_rows = {STORED_ACCIDENTS: get_shuffled_rows(STORED_ACCIDENTS)}
    replay(
        table_rows,
        lambda accidents_df: reports.count_department_weeks(
            accidents_df, odd.silver.usagers, layer
        ),
    )
    assert_matches_sql(
        layer.read(reports.DEPARTMENT_WEEKS), reports_sql.DEPARTMENT_WEEKS, odd_dir
    )


def test_weekly_stream_avoids_broadcast_and_single_partition_coalesce(
    spark, sample_dir, layer, configure, tmp_path
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "64k"})
    silver = Inputs(spark, sample_dir).silver
    source_dir = str(tmp_path / "inbox")
    silver.accidents.write.parquet(source_dir)
    accidents_df = read_file_stream(spark, STORED_ACCIDENTS, source_dir)
    with recorded(spark) as executions:
        reports.count_department_weeks(
            accidents_df, silver.usagers, layer
        ).awaitTermination()
    assert not any(
        execution.matching("^BroadcastExchange|^Coalesce 1") for execution in executions
    )
    assert_matches_sql(
        layer.read(reports.DEPARTMENT_WEEKS), reports_sql.DEPARTMENT_WEEKS, sample_dir
    )


def test_severe_accidents(replay, layer, odd_dir, monkeypatch):
    monkeypatch.setattr("roadtoll.streaming.runner.BATCHES_PER_COMPACTION", 2)
    table_rows = {
        table: get_shuffled_rows(table) for table in (STORED_ACCIDENTS, STORED_USAGERS)
    }
    replay(
        table_rows,
        lambda accidents_df, usagers_df: reports.list_severe_accidents(
            accidents_df, usagers_df, layer
        ),
    )
    assert_matches_sql(
        read_latest_rows(layer, reports.SEVERE_ACCIDENTS),
        reports_sql.SEVERE_ACCIDENTS,
        odd_dir,
    )


def test_accidents_only_append_uses_three_scans_and_prunes_list_columns(
    spark, odd, odd_dir, layer, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    with recorded(spark) as executions, layer.update() as transaction:
        append_deliveries(odd.bronze, odd.codebook, transaction, [schemas.ACCIDENTS])
    scans = [
        scan
        for execution in executions
        for scan in execution.matching("FileScan.*raw_accidents")
    ]
    # Only the quarantine table stores full rows, so the other scans can prune columns.
    assert len(scans) == 3 and sum("num_veh#" in scan for scan in scans) == 1
    assert_matches_sql(
        layer.read(schemas.ACCIDENTS).drop("date_chargement"),
        silver_sql.SILVER_ACCIDENTS,
        odd_dir,
    )
