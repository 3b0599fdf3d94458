import shutil
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from roadtoll.errors import ConcurrentUpdateError, SchemaError
from roadtoll.schemas import COMMUNES, Table
from roadtoll.sources.inputs import Inputs
from roadtoll.sources.layer import Layer
from roadtoll.sources.scratch import (
    materialize,
    materialized,
    new_workspace,
    materialize_and_clean_shuffle,
    temporary_steps,
)
from tests.comparison import collect_sorted_rows
from tests.datasets import make_df, write_file

UNPARTITIONED_TABLE = Table("plain", "key string, amount int", key=("key",))
PARTITIONED_TABLE = Table(
    "yearly", "annee int, key string, amount int", key=("key",), partition_by="annee"
)


def overwrite_table(layer: Layer, table: Table, rows: list[tuple]) -> None:
    with layer.update() as txn:
        txn.replace(table, make_df(layer.spark, table, rows))


def test_unwritten_table_reads_as_empty_with_declared_schema(layer):
    assert layer.read(PARTITIONED_TABLE).dtypes == list(PARTITIONED_TABLE.types.items())
    assert layer.read(PARTITIONED_TABLE).count() == 0


def test_readers_see_previous_snapshot_until_commit(spark, layer):
    overwrite_table(layer, UNPARTITIONED_TABLE, [("old", 1)])
    old_snapshot_df = layer.read(UNPARTITIONED_TABLE)
    with layer.update() as txn:
        assert (
            txn.replace(
                UNPARTITIONED_TABLE,
                make_df(spark, UNPARTITIONED_TABLE, [("new", 2), ("new too", 3)]),
            )
            == 2
        )
        assert collect_sorted_rows(layer.read(UNPARTITIONED_TABLE)) == [("old", 1)]
    assert collect_sorted_rows(layer.read(UNPARTITIONED_TABLE)) == [
        ("new", 2),
        ("new too", 3),
    ]
    assert collect_sorted_rows(old_snapshot_df) == [("old", 1)]


def test_failed_write_commits_no_tables_or_metadata(spark, layer):
    overwrite_table(layer, UNPARTITIONED_TABLE, [("old", 1)])
    failing_df = spark.range(1).selectExpr(
        "1 AS annee", "raise_error('disk full') AS key", "1 AS amount"
    )
    with pytest.raises(Exception, match="disk full"), layer.update() as txn:
        txn.notes["mark"] = "moved"
        txn.replace_all(
            {
                UNPARTITIONED_TABLE: make_df(spark, UNPARTITIONED_TABLE, [("new", 2)]),
                PARTITIONED_TABLE: failing_df,
            }
        )
    assert collect_sorted_rows(layer.read(UNPARTITIONED_TABLE)) == [("old", 1)]
    assert layer.snapshot().notes == {}


def test_snapshot_returns_latest_version(layer):
    for version in range(1, 31):
        with layer.update() as txn:
            txn.notes["number"] = version
        assert (layer.snapshot().version, layer.snapshot().notes) == (
            version,
            {"number": version},
        )


def test_ignores_partial_manifest_from_interrupted_commit(spark, layer, tmp_path):
    (tmp_path / "layer" / "versions").mkdir(parents=True)
    (tmp_path / "layer" / "versions" / ".draft-1").write_text('{"version": 1, "tab')
    assert layer.snapshot().version == 0
    overwrite_table(layer, UNPARTITIONED_TABLE, [("a", 1)])
    assert collect_sorted_rows(layer.read(UNPARTITIONED_TABLE)) == [("a", 1)]


def test_second_concurrent_commit_fails(spark, layer):
    with pytest.raises(ConcurrentUpdateError), layer.update() as slower_txn:
        slower_txn.replace(
            UNPARTITIONED_TABLE, make_df(spark, UNPARTITIONED_TABLE, [("slower", 1)])
        )
        overwrite_table(layer, UNPARTITIONED_TABLE, [("faster", 1)])
    assert collect_sorted_rows(layer.read(UNPARTITIONED_TABLE)) == [("faster", 1)]


def test_insert_absent_preserves_existing_rows(spark, layer):
    overwrite_table(layer, UNPARTITIONED_TABLE, [("a", 1), (None, 1)])
    with layer.update() as txn:
        assert (
            txn.insert_absent(
                UNPARTITIONED_TABLE,
                make_df(spark, UNPARTITIONED_TABLE, [("a", 2), (None, 2), ("b", 2)]),
            )
            == 1
        )
    assert collect_sorted_rows(layer.read(UNPARTITIONED_TABLE)) == [
        (None, 1),
        ("a", 1),
        ("b", 2),
    ]


def test_upsert_replaces_by_key(spark, layer):
    overwrite_table(layer, UNPARTITIONED_TABLE, [("a", 1), ("b", 1), (None, 1)])
    with layer.update() as txn:
        txn.upsert(
            UNPARTITIONED_TABLE,
            make_df(spark, UNPARTITIONED_TABLE, [("b", 2), ("c", 2), (None, 2)]),
        )
    assert collect_sorted_rows(layer.read(UNPARTITIONED_TABLE)) == [
        (None, 2),
        ("a", 1),
        ("b", 2),
        ("c", 2),
    ]


def test_partition_overwrite_with_no_matching_rows_clears_partition(spark, layer):
    overwrite_table(layer, PARTITIONED_TABLE, [(2015, "a", 1), (2016, "b", 1)])
    with layer.update() as txn:
        txn.replace_partitions(
            PARTITIONED_TABLE,
            ["2016"],
            make_df(spark, PARTITIONED_TABLE, [(2015, "ignored", 2)]),
        )
    assert collect_sorted_rows(layer.read(PARTITIONED_TABLE)) == [(2015, "a", 1)]


def test_copied_layer_reads_from_new_location(spark, layer, tmp_path):
    overwrite_table(layer, UNPARTITIONED_TABLE, [("a", 1)])
    copied_df = Layer(
        spark, str(shutil.copytree(tmp_path / "layer", tmp_path / "a copy"))
    ).read(UNPARTITIONED_TABLE)
    assert collect_sorted_rows(copied_df) == [("a", 1)]
    assert all("copy" in file for file in copied_df.inputFiles())


def test_schema_error_lists_all_mismatches(spark):
    df = make_df(spark, "amount string, extra int", [])
    with pytest.raises(
        SchemaError,
        match="missing columns key; mistyped columns amount; undeclared columns extra",
    ):
        UNPARTITIONED_TABLE.verify(df)


def test_input_validation_rejects_table_with_missing_column(spark, tmp_path):
    write_file(tmp_path / "communes.parquet", Table("communes", "com_code string"), [])
    with pytest.raises(SchemaError, match="population"):
        Inputs(spark, str(tmp_path), verify=True).read(COMMUNES)


def test_materialize_writes_to_checkpoint_dir(spark):
    df = materialize(spark.range(3))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert collect_sorted_rows(df) == [(0,), (1,), (2,)]
    assert all(checkpoint_dir.removeprefix("file:") in file for file in df.inputFiles())


def test_materialized_deletes_files_on_context_exit(spark):
    with materialized(spark.range(3)) as df:
        files = [Path(file.removeprefix("file:")) for file in df.inputFiles()]
        assert df.count() == 3 and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)


def test_new_workspace_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_workspace(cluster_session, "anything")


def test_compacting_small_appends_limits_directory_count_and_preserves_rows(
    spark, layer, monkeypatch
):
    monkeypatch.setattr("roadtoll.sources.layer.MAX_FOLDERS", 4)
    table = Table("numbers", "id bigint")
    for row_id in range(11):
        with layer.update() as txn:
            txn.append(table, spark.range(row_id, row_id + 1, numPartitions=1))
            txn.compact(table)
        assert layer.snapshot().version == row_id + 1
        assert len(layer.snapshot().locations(table)) <= 4
    assert collect_sorted_rows(layer.read(table)) == [(row_id,) for row_id in range(11)]


def test_temporary_steps_deletes_intermediate_files_and_preserves_result(spark):
    with temporary_steps():
        intermediate_df = materialize_and_clean_shuffle(spark.range(3))
        result_df = materialize(intermediate_df)
        files = intermediate_df.inputFiles()
    assert not any(Path(urlparse(file).path).exists() for file in files)
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        materialize_and_clean_shuffle(spark.range(3))
    )
