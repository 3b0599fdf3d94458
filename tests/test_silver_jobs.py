from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from roadtoll.errors import IntegrityError, SchemaError
from roadtoll.plans import silver as jobs
from roadtoll.queries.silver import silver_full_refresh
from roadtoll.schemas import ACCIDENTS, BRONZE, QUARANTINE, SILVER_TABLES, USAGERS
from roadtoll.sources.inputs import Silver
from roadtoll.sources.layer import Layer, Transaction
from roadtoll.tables import silver as tables
from tests.comparison import collect_sorted_rows
from tests.datasets import make_df, make_silver, write_inputs


def delivered(
    row_id: int, num_acc: str | None, load_year: int = 2020, **overrides: str
) -> dict:
    return {
        "row_id": row_id,
        "num_acc": num_acc,
        "date": "2016-05-01",
        "num_veh": "A01,B01",
        "an_nais": "1990,2000,1950",
        "load_timestamp": datetime(load_year, 1, 1),
        **overrides,
    }


def snapshot_silver_tables(layer: Layer) -> list:
    return [collect_sorted_rows(df) for df in map(layer.read, SILVER_TABLES)]


def stop(*_):
    raise InterruptedError


def test_full_refresh_reconciles_row_counts_and_is_idempotent(spark, codebook, layer):
    rows = [
        delivered(1, " 1 ", num_veh="A01,A01,"),
        delivered(2, "1"),
        delivered(3, "nan"),
        delivered(4, "2", date="junk"),
        delivered(5, "2"),
        delivered(6, "3", date="2004-12-31"),
    ]
    bronze_df = make_df(spark, BRONZE, rows)
    for _ in range(2):
        assert collect_sorted_rows(jobs.refresh_silver(bronze_df, codebook, layer)) == [
            ("accidents", 6, 1, 5, 0),
            ("lieux", 6, 1, 5, 0),
            ("usagers", 3, 3, 0, 1),
            ("vehicules", 3, 2, 1, 1),
        ]

    snapshot = layer.snapshot()
    statuses = [
        status
        for _, status in collect_sorted_rows(
            snapshot.read(QUARANTINE), "row_id", "status"
        )
    ]
    assert statuses == [
        "repeat",
        "no_num_acc",
        "no_date",
        "repeat",
        "year_out_of_range",
    ]
    assert collect_sorted_rows(
        snapshot.read(QUARANTINE).drop("status")
    ) == collect_sorted_rows(bronze_df.filter("row_id > 1"))
    assert all(snapshot.run_log[table.name]["seconds"] > 0 for table in SILVER_TABLES)
    for table in SILVER_TABLES:
        table.verify(spark.read.parquet(*snapshot.locations(table)))


def test_load_with_missing_rows_is_not_published(spark, codebook, layer, monkeypatch):
    original_usagers = tables.usagers
    monkeypatch.setattr(
        tables,
        "usagers",
        lambda *args: original_usagers(*args).filter("list_position > 0"),
    )
    with pytest.raises(IntegrityError, match="usagers: read back 2 rows"):
        jobs.refresh_silver(
            make_df(spark, BRONZE, [delivered(1, "1")]), codebook, layer
        )
    assert layer.snapshot().version == 0


def test_missing_input_column_raises_schema_error(spark, tmp_path):
    input_dir = write_inputs(tmp_path, {})
    path = tmp_path / "raw_accidents.parquet"
    pq.write_table(pq.read_table(path).drop_columns("grav"), path)
    with pytest.raises(SchemaError, match="missing columns grav"):
        silver_full_refresh(spark, input_dir)


def test_incremental_load_is_idempotent_replaces_orphans_and_recovers_from_interruption(
    spark, codebook, layer, monkeypatch
):
    existing_silver = make_silver(
        spark,
        accidents=[{"num_acc": "stored", "date_accident": date(2015, 1, 1)}],
        vehicules=[("new", "Z99"), ("still orphaned", "A01")],
        usagers=[
            {"id_usager": 7, "num_acc": "stored", "annee_naissance": 2000},
            {"id_usager": 500, "num_acc": "new"},
        ],
    )
    jobs.import_silver(existing_silver, datetime(2016, 1, 1), layer)
    rows = [
        delivered(1, "on the mark", 2016),
        delivered(2, "stored"),
        delivered(3, "new"),
        delivered(4, None, 2021),
    ]
    bronze_df = make_df(spark, BRONZE, rows)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Transaction, "publish", stop)
        jobs.load_increment(bronze_df, codebook, layer)
    assert layer.snapshot().notes[jobs.WATERMARK] == "2016-01-01 00:00:00"

    assert jobs.load_increment(bronze_df, codebook, layer) == 1
    assert layer.snapshot().notes[jobs.WATERMARK] == "2021-01-01 00:00:00"
    accidents_df, lieux_df, vehicules_df, usagers_df = map(layer.read, SILVER_TABLES)
    assert collect_sorted_rows(accidents_df, "num_acc", "annee", "source_row_id") == [
        ("new", 2016, 3),
        ("stored", 2015, None),
    ]
    assert collect_sorted_rows(lieux_df, "num_acc") == [("new",)]
    assert collect_sorted_rows(vehicules_df, "num_acc", "num_veh") == [
        ("new", "A01"),
        ("new", "B01"),
        ("still orphaned", "A01"),
    ]
    existing_row, *inserted_rows = collect_sorted_rows(
        usagers_df, "id_usager", "age_au_moment_accident"
    )
    assert existing_row == (7, 15)
    assert (
        len({person_id for person_id, _ in inserted_rows if person_id > 500})
        == len(inserted_rows)
        == 3
    )
    assert collect_sorted_rows(layer.read(QUARANTINE), "row_id", "status") == [
        (4, "no_num_acc")
    ]

    after_first_run = snapshot_silver_tables(layer)
    assert jobs.load_increment(bronze_df, codebook, layer) == 0
    assert snapshot_silver_tables(layer) == after_first_run


def test_accident_delete_cascades_and_allows_reload(spark, codebook, layer):
    first_batch = [delivered(1, "kept"), delivered(2, "amended")]
    second_batch = [delivered(3, "amended", 2021, an_nais="1970")]
    jobs.load_increment(make_df(spark, BRONZE, first_batch), codebook, layer)
    assigned_ids = collect_sorted_rows(layer.read(USAGERS), "id_usager")

    delete_keys_df = jobs.get_delivered_accident_numbers(
        make_df(spark, BRONZE, second_batch)
    )
    report_df = jobs.delete_accidents(
        delete_keys_df, Silver(layer.snapshot().read), layer
    )
    assert [counts for _, *counts in collect_sorted_rows(report_df)] == [
        [2, 1, 1],
        [2, 1, 1],
        [6, 3, 3],
        [4, 2, 2],
    ]
    after_delete = snapshot_silver_tables(layer)
    assert collect_sorted_rows(
        jobs.delete_accidents(delete_keys_df, Silver(layer.snapshot().read), layer),
        "nb_deleted",
    ) == 4 * [(0,)]
    assert snapshot_silver_tables(layer) == after_delete

    jobs.load_increment(
        make_df(spark, BRONZE, first_batch + second_batch), codebook, layer
    )
    assert collect_sorted_rows(layer.read(ACCIDENTS), "num_acc", "source_row_id") == [
        ("amended", 3),
        ("kept", 1),
    ]
    (new_id,) = collect_sorted_rows(
        layer.read(USAGERS).filter("num_acc = 'amended'"), "id_usager"
    )
    assert new_id > max(assigned_ids)
