"""Silver layer jobs: full refresh, incremental load and cascading delete of accidents.

The four tables, the quarantine and the watermark are always committed atomically. A failed job leaves the
layer unchanged and is safe to rerun.
"""

from collections.abc import Sequence
from contextlib import ExitStack
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count_if,
    expr,
    isnull,
    size,
    transform,
)

from roadtoll.errors import IntegrityError
from roadtoll.functions.dates import is_after
from roadtoll.functions.text import clean
from roadtoll.operators.codebook import Codebook
from roadtoll.operators.joins import join_to_parents
from roadtoll.operators.keys import highest
from roadtoll.operators.membership import prefilter_by_keys, split_exact_by_keys
from roadtoll.operators.meters import MetricsCollector
from roadtoll.operators.packed import item_count, items
from roadtoll.plans.removal import remove_accidents
from roadtoll.quality.integrity import SILVER_FOREIGN_KEYS, row_counts, verify_keys
from roadtoll.schemas import (
    ACCIDENTS,
    AMENDMENTS,
    LIEUX,
    QUARANTINE,
    SILVER_TABLES,
    USAGERS,
    VEHICULES,
    Table,
)
from roadtoll.session import get_shuffle_partitions
from roadtoll.sources.constants import create_literal_df
from roadtoll.sources.inputs import Silver
from roadtoll.sources.layer import Layer, Snapshot, Transaction
from roadtoll.sources.scratch import materialize, materialized
from roadtoll.tables import triage
from roadtoll.tables.facts import VEHICLE_KEY, compute_accident_measures
from roadtoll.tables.silver import (
    ACCIDENT_SOURCE_COLUMNS,
    SOURCE_COLUMNS,
    UNPACKED_VEHICLES,
    normalise,
    with_derived_columns,
)
from roadtoll.tables.silver import accidents as decoded_accidents

# Layer metadata keys: the latest Bronze load timestamp processed, the highest person id ever assigned, and the input
# and output row counts of each step of the last full refresh.
WATERMARK = "mark"
LAST_PERSON_ID = "last_id_usager"
ROW_RECONCILIATION = "row_accounts"

REFRESH_REPORT = """table_name string, nb_candidates bigint, nb_loaded bigint, nb_dropped bigint,
    nb_without_num_veh bigint"""
DELETION_REPORT = (
    "table_name string, nb_before bigint, nb_deleted bigint, nb_after bigint"
)


def refresh_quarantine(bronze: DataFrame, layer: Layer) -> DataFrame:
    """Overwrite the quarantine with the raw rejected Bronze rows and their status. Return every row's status."""
    triage_split = triage.TriageSplit(bronze, materialize)
    with layer.update() as txn:
        txn.replace(QUARANTINE, triage_split.rejected())
    return triage_split.verdicts


def refresh_silver(
    bronze: DataFrame, codebook: Codebook, layer: Layer, **notes: Any
) -> DataFrame:
    """Rebuild the four tables and the quarantine from Bronze, and reconcile the row counts.

    Counts are collected during the writes, so reconciliation needs no extra scan. Returns the candidate, loaded,
    dropped and null `num_veh` row counts per table. The new version also records `row_accounts`, and
    the row count and duration of each write in its `run_log`.

    Raises:
        IntegrityError: if a written table's row count differs from the count expected from Bronze.
    """
    metrics = MetricsCollector()
    accepted, rejected = triage.TriageSplit(
        bronze, materialize, meter=metrics
    ).accepted_and_rejected(
        SOURCE_COLUMNS,
        vehicles=F.sum(item_count("num_veh")),
        marks=F.sum(size(array_distinct(transform(items("num_veh"), clean)))),
        persons=F.sum(item_count("an_nais")),
    )
    n_delivered = metrics.total(triage.DELIVERED)
    n_accidents, n_vehicles, n_distinct_vehicles, n_persons = (
        metrics.total(triage.ACCEPTED, metric)
        for metric in ("nb_rows", "vehicles", "marks", "persons")
    )
    expected_counts = dict(
        zip(SILVER_TABLES, (n_accidents, n_accidents, n_distinct_vehicles, n_persons))
    ) | {QUARANTINE: n_delivered - n_accidents}

    table_dfs = normalise(accepted, codebook, meter=metrics).by_table()
    for table in (VEHICULES, USAGERS):
        table_dfs[table] = metrics(
            table_dfs[table], table.name, unmarked=count_if(isnull("num_veh"))
        )
    with layer.update() as txn:
        loaded_counts = txn.replace_all({**table_dfs, QUARANTINE: rejected})
        for table, count in loaded_counts.items():
            if count != expected_counts[table]:
                raise IntegrityError(
                    f"{table.name}: read back {count} rows, but Bronze gives {expected_counts[table]}"
                )
        watermark = max(metrics.readings(triage.DELIVERED, "latest_load"), default=None)
        txn.notes = {
            WATERMARK: watermark,
            ROW_RECONCILIATION: _reconcile_row_counts(metrics),
            **notes,
        }

    report = (
        (
            table.name,
            count,
            loaded_counts[table],
            count - loaded_counts[table],
            metrics.total(table.name, "unmarked"),
        )
        for table, count in zip(
            SILVER_TABLES, (n_delivered, n_delivered, n_vehicles, n_persons)
        )
    )
    return create_literal_df(layer.spark, report, REFRESH_REPORT)


def _reconcile_row_counts(metrics: MetricsCollector) -> list[tuple[str, int, int]]:
    steps = {
        "triage": (triage.DELIVERED, triage.ACCEPTED),
        "unpack_vehicules": (triage.ACCEPTED, UNPACKED_VEHICLES),
        "deduplicate_vehicules": (UNPACKED_VEHICLES, VEHICULES.name),
        "unpack_usagers": (triage.ACCEPTED, USAGERS.name),
    }
    return [
        (step, metrics.total(before), metrics.total(after))
        for step, (before, after) in steps.items()
    ]


def row_accounts(silver: Snapshot) -> DataFrame:
    """Return the input and output row counts of each step of the last full refresh that changes the row count."""
    ddl = "step string, nb_rows_in bigint, nb_rows_out bigint"
    return create_literal_df(
        silver.spark, silver.notes.get(ROW_RECONCILIATION, []), ddl
    )


def _max_load_timestamp() -> Column:
    return expr("string(max(load_timestamp)) AS mark")


def import_silver(source: Silver, watermark: datetime, layer: Layer) -> None:
    """Bootstrap a layer by copying externally built tables that cover Bronze up to `watermark`.

    Files are range-partitioned by accident number, so an incremental load can skip those outside its key range.
    """
    n_files = get_shuffle_partitions(layer.spark)
    table_dfs = {}
    for table, df in with_derived_columns(source).by_table().items():
        table_dfs[table] = df.repartitionByRange(n_files, "num_acc", table.key[-1])
    with layer.update() as txn:
        txn.replace_all(table_dfs)
        txn.notes = {WATERMARK: str(watermark)}


def load_increment(bronze: DataFrame, codebook: Codebook, layer: Layer) -> int:
    """Insert new accidents from the Bronze rows loaded after the watermark, and advance the watermark.

    The batch is triaged in isolation, and rejected rows are appended to the quarantine. Rows without a load
    timestamp are only picked up by a full refresh. Returns the number of accidents inserted.
    """
    batch_df = bronze.filter(
        is_after("load_timestamp", layer.snapshot().notes.get(WATERMARK))
    )
    new_watermark = batch_df.agg(_max_load_timestamp()).first().mark
    if new_watermark is None:
        return 0
    accepted, rejected = triage.TriageSplit(
        batch_df, materialize
    ).accepted_and_rejected(SOURCE_COLUMNS)
    with layer.update() as txn:
        existing_keys = materialize(
            prefilter_by_keys(
                txn.read(ACCIDENTS).select("num_acc"), accepted, "num_acc"
            )
        )
        new_accidents = materialize(
            split_exact_by_keys(accepted, existing_keys, "num_acc", spread_by="row_id")[
                1
            ]
        )
        n_inserted = _insert_accidents(
            new_accidents, rejected, codebook, txn, SILVER_TABLES
        )
        txn.notes[WATERMARK] = new_watermark
    return n_inserted


def load_deliveries(
    batch_df: DataFrame, codebook: Codebook, layer: Layer, **notes: Any
) -> int:
    """Run `append_deliveries` and advance the watermark past the batch in one transaction."""
    with layer.update() as txn:
        n_inserted = append_deliveries(batch_df, codebook, txn)
        watermarks = (
            txn.notes.get(WATERMARK),
            batch_df.agg(_max_load_timestamp()).first().mark,
        )
        txn.notes.update(
            {WATERMARK: max(filter(None, watermarks), default=None), **notes}
        )
    return n_inserted


def append_deliveries(
    batch_df: DataFrame,
    codebook: Codebook,
    txn: Transaction,
    tables: Sequence[Table] = SILVER_TABLES,
) -> int:
    """Append Bronze rows newer than everything in Silver, producing the same result as a full refresh.

    A previously delivered accident number is not inserted, even if it was rejected or later withdrawn. Returns the
    number of accidents inserted.
    """
    with ExitStack() as stack:

        def materialize_scoped(df: DataFrame, rows_per_file: int = 0) -> DataFrame:
            return stack.enter_context(materialized(df, rows_per_file))

        invalid_date_df = txn.read(QUARANTINE).filter(
            col("status").isin(triage.NO_DATE, triage.YEAR_OUT_OF_RANGE)
        )
        withdrawn = txn.read(AMENDMENTS).filter("row_id IS NULL").select("num_acc")
        seen = (
            txn.read(ACCIDENTS)
            .select("num_acc")
            .union(invalid_date_df.select(clean("num_acc")))
            .union(withdrawn)
        )
        triage_split = triage.TriageSplit(
            batch_df, materialize_scoped, delivered_before=seen
        )
        columns = (
            ACCIDENT_SOURCE_COLUMNS if set(tables) == {ACCIDENTS} else SOURCE_COLUMNS
        )
        return _insert_accidents(
            *triage_split.accepted_and_rejected(columns), codebook, txn, tables
        )


def _insert_accidents(
    accepted: DataFrame,
    rejected: DataFrame,
    codebook: Codebook,
    txn: Transaction,
    tables: Sequence[Table],
) -> int:
    """Append new accidents and their road, vehicle and person rows, replacing any orphans with the same `num_acc`."""
    first_person_id = (
        record_last_person_id(txn, txn.read(USAGERS)) + 1 if USAGERS in txn else 1
    )
    if child_tables := [table for table in tables if table != ACCIDENTS]:
        remove_accidents(accepted, child_tables, txn)
        table_dfs = normalise(accepted, codebook, first_person_id).by_table()
    else:
        table_dfs = {ACCIDENTS: decoded_accidents(accepted, codebook)}
    return txn.append_all(
        {table: table_dfs[table] for table in tables} | {QUARANTINE: rejected}
    )[ACCIDENTS]


def record_last_person_id(txn: Transaction, usagers: DataFrame) -> int:
    """Record the highest person id before any delete, so that ids are never reused."""
    last_id = txn.notes.get(LAST_PERSON_ID, 0)
    # The filter lets the scan skip files that already existed when the id was last recorded.
    txn.notes[LAST_PERSON_ID] = max(
        highest(usagers.filter(col("id_usager") > last_id), "id_usager"), last_id
    )
    return txn.notes[LAST_PERSON_ID]


def accident_source_report(silver: Silver) -> DataFrame:
    """Return each accident with its source Bronze row id, if any, and its vehicle and person counts."""
    return compute_accident_measures(silver).selectExpr(
        "num_acc",
        "IF(source_row_id IS NULL, 'stored', 'inserted') AS origin",
        "source_row_id",
        "date_accident",
        "departement_code",
        "nb_vehicules",
        "nb_usagers_total AS nb_usagers",
    )


def get_delivered_accident_numbers(bronze: DataFrame) -> DataFrame:
    """Return the distinct `num_acc` values in Bronze, including those of invalid rows."""
    return bronze.select(clean("num_acc").alias("num_acc")).distinct()


def delete_accidents(
    keys_df: DataFrame,
    silver: Silver,
    layer: Layer,
    tables: Sequence[Table] = SILVER_TABLES,
) -> DataFrame:
    """Write `silver` to the layer, excluding the accidents in `keys_df` and any orphan rows.

    `silver` may be read from the same layer, and `tables` holds its four table definitions. Returns the
    before, deleted and after row counts per table.
    """
    before = row_counts(dict(zip(tables, silver.by_table().values())))
    accident_table, *child_tables = tables
    with layer.update() as txn:
        record_last_person_id(txn, silver.usagers)
        after = txn.replace_all(
            {accident_table: silver.accidents.join(keys_df, "num_acc", "left_anti")}
        )
        child_dfs = _get_child_rows(txn.read(accident_table), silver)
        after |= txn.replace_all(dict(zip(child_tables, child_dfs)))
        verify_keys(Silver.of(*map(txn.read, tables)).by_table(), SILVER_FOREIGN_KEYS)
    report = (
        (table.name, before[table], before[table] - after[table], after[table])
        for table in tables
    )
    return create_literal_df(layer.spark, report, DELETION_REPORT)


def _get_child_rows(accidents: DataFrame, silver: Silver) -> list[DataFrame]:
    """Return the road, vehicle and person rows of `accidents`, dropping persons that reference a missing vehicle."""
    child_dfs = {
        LIEUX: silver.lieux,
        VEHICULES: silver.vehicules,
        USAGERS: silver.usagers,
    }
    lieux, vehicules, usagers = (
        join_to_parents(
            df,
            accidents.select("num_acc"),
            ["num_acc"],
            "left_semi",
            spread_by=table.key[-1],
        )
        for table, df in child_dfs.items()
    )
    vehicle_keys = silver.vehicules.selectExpr(*VEHICLE_KEY, "true AS has_vehicle")
    usagers = join_to_parents(
        usagers,
        vehicle_keys,
        VEHICLE_KEY,
        "left",
        spread_by="id_usager",
        sample_from=silver.usagers,
    )
    return [lieux, vehicules, usagers.filter("num_veh IS NULL OR has_vehicle")]
