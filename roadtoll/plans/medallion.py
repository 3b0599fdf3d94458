"""Resumable Bronze-to-marts pipelines: full builds, incremental loads and corrections."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, size, zeroifnull

from roadtoll import schemas
from roadtoll.operators.joins import join_by_hash, join_to_parents
from roadtoll.plans import colocation, marts, upkeep
from roadtoll.plans.corrections import (
    reapply_corrections,
    apply_corrections,
    get_changes_since,
)
from roadtoll.plans.gold import build_gold, extend_gold
from roadtoll.plans.ingest import LANDED_DELIVERIES, land, open_bronze
from roadtoll.plans.reclustering import recluster_facts
from roadtoll.plans.silver import load_deliveries, refresh_silver
from roadtoll.quality.indicators import QUALITY_KPIS
from roadtoll.schemas import (
    AMENDMENTS,
    BRONZE,
    CODE_LABELS,
    COMMUNES,
    FAIT_ACCIDENTS,
    VEHICLE_CATEGORIES,
    WEEKLY_MART,
)
from roadtoll.sources.deliveries import IngestBatch
from roadtoll.sources.inputs import Inputs, Silver
from roadtoll.sources.layer import Layer, Snapshot
from roadtoll.tables.marts import year_week_columns
from roadtoll.tables.tallies import COMMUNE_YEARS

log = logging.getLogger(__name__)

# Gold metadata key: the Bronze version that supplied the communes' intercommunal unions and districts.
BRONZE_VERSION = "bronze_version"


class LayerLineage(NamedTuple):
    """The upstream layer version and the fingerprint of the other inputs used to build a layer."""

    version: int
    inputs: str = ""


class Warehouse(NamedTuple):
    bronze: Layer
    silver: Layer
    gold: Layer
    marts: Layer

    @classmethod
    def open(cls, inputs: Inputs, path: str) -> "Warehouse":
        """Open the layers under `path`. Bronze contains the initial inputs plus all batches ingested since."""
        derived_layers = (
            Layer(inputs.spark, f"{path}/{name}")
            for name in ("silver", "gold", "marts")
        )
        return cls(open_bronze(inputs, f"{path}/bronze"), *derived_layers)

    @property
    def colocated(self) -> Layer:
        """Optional bucketed copy of Silver. If it exists, these jobs keep it in sync and rebuild Gold from it."""
        return Layer(
            self.silver.spark, f"{self.silver.path.rpartition('/')[0]}/colocated"
        )

    def create_views(self) -> None:
        """Register the current version of each table as a Spark SQL temporary view with the same name."""
        tables_by_layer = {
            self.bronze: (schemas.LANDED, schemas.CORRUPT_RECORDS),
            self.silver: (*schemas.SILVER_TABLES, schemas.QUARANTINE, AMENDMENTS),
            self.gold: (
                *schemas.DIMENSIONS,
                *schemas.FACTS,
                schemas.REJECTED_VEHICULES,
                schemas.REJECTED_USAGERS,
            ),
            self.marts: (*schemas.MARTS, QUALITY_KPIS),
        }
        for layer, tables in tables_by_layer.items():
            for table, df in layer.snapshot().read_all(tables).items():
                df.createOrReplaceTempView(table.name)


def run_medallion(spark: SparkSession, source: str, target: str) -> Warehouse:
    """Build Silver, Gold, the marts and the quality KPIs under `target`, each from its upstream layer.

    Missing layers and tables are created with their declared schemas.

    Each layer commits its lineage atomically with its data and row counts. Later runs skip layers whose
    lineage is up to date, so an interrupted run resumes, and a new batch or a changed lookup rebuilds only
    the affected layers. Corrections and withdrawals are preserved.
    """
    inputs = Inputs(spark, source, verify=True)
    warehouse = Warehouse.open(inputs, target)

    bronze = warehouse.bronze.snapshot()
    lineage = LayerLineage(bronze.version, inputs.fingerprint(BRONZE, CODE_LABELS))
    if _needs_refresh(warehouse.silver, lineage):
        if warehouse.silver.snapshot().locations(AMENDMENTS):
            refresh_silver(bronze.read(BRONZE), inputs.codebook, warehouse.silver)
            reapply_corrections(
                bronze.read(BRONZE),
                inputs.codebook,
                warehouse.silver,
                built_from=lineage,
            )
        else:
            refresh_silver(
                bronze.read(BRONZE),
                inputs.codebook,
                warehouse.silver,
                built_from=lineage,
            )

    silver = warehouse.silver.snapshot()
    colocated = _sync_colocated(warehouse)
    lineage = LayerLineage(
        silver.version, inputs.fingerprint(COMMUNES, VEHICLE_CATEGORIES)
    )
    if _needs_refresh(warehouse.gold, lineage):
        metadata = {"built_from": lineage, BRONZE_VERSION: bronze.version}
        build_gold(
            Silver(silver.read),
            inputs,
            warehouse.gold,
            bronze.read(BRONZE),
            colocated=colocated,
            **metadata,
        )

    gold = warehouse.gold.snapshot()
    if _needs_refresh(warehouse.marts, LayerLineage(gold.version)):
        _rebuild_marts(gold, warehouse.marts)
    return warehouse


def run_nightly(
    delivery: IngestBatch, name: str, source: str, target: str
) -> Warehouse:
    """Ingest a batch under `target` and propagate it incrementally through Silver, Gold and the marts.

    The result matches a full rebuild, except that existing keys are preserved. Existing fact files are not read.
    Each layer applies the upstream inserts and deletes since the version recorded in its lineage, so an interrupted
    run resumes and rerunning a completed one is a no-op. If Gold doesn't exist yet, a full build runs first. Lookup
    changes are applied to existing rows by the next `run_medallion`.

    Raises:
        RebuildNeededError: if another job has rewritten Bronze since Silver was built.
    """
    inputs, warehouse = _open_built_warehouse(
        delivery.records.sparkSession, source, target
    )
    land(delivery, name, warehouse.bronze)
    _sync_silver_from_bronze(inputs, warehouse)
    _sync_gold_from_silver(inputs, warehouse)
    _sync_marts_from_gold(inputs, warehouse)
    _sync_colocated(warehouse)
    return warehouse


def run_corrections(
    corrections_df: DataFrame, withdrawn_df: DataFrame, source: str, target: str
) -> Warehouse:
    """Propagate accident corrections and withdrawals through Silver, Gold and the marts under `target`.

    The result matches a rebuild from the rows still in effect. Only files containing an affected accident are
    rewritten. Corrected accidents keep their IDs, and all other accidents and all dimension rows keep their keys.
    The job is resumable like `run_nightly`, and later jobs in this module preserve its changes.

    Args:
        corrections_df: rows from the warehouse's Bronze layer, such as its `redeliveries`. See `apply_corrections`.
        withdrawn_df: the `num_acc` values of the accidents to delete.
    """
    inputs, warehouse = _open_built_warehouse(
        corrections_df.sparkSession, source, target
    )
    _sync_silver_from_bronze(inputs, warehouse)
    apply_corrections(corrections_df, withdrawn_df, inputs.codebook, warehouse.silver)
    _sync_gold_from_silver(inputs, warehouse)
    _sync_marts_from_gold(inputs, warehouse)
    _sync_colocated(warehouse)
    return warehouse


def run_maintenance(warehouse: Warehouse) -> DataFrame:
    """Compact the small fact loads and daily mart deltas left by nightly runs.

    No values change, so marts that were up to date are marked as such without reading the fact tables. If the job
    is interrupted between the two layers, the next nightly run determines from the compacted files that nothing
    changed. Returns the report from `recluster_facts`.
    """
    marts_were_current = _get_lineage(warehouse.marts) == LayerLineage(
        warehouse.gold.snapshot().version
    )
    report_df = recluster_facts(warehouse.gold)
    if marts_were_current and _needs_refresh(
        warehouse.marts, lineage := LayerLineage(warehouse.gold.snapshot().version)
    ):
        with warehouse.marts.update() as txn:
            upkeep.compact_daily_deltas(txn)
            txn.notes["built_from"] = lineage
    return report_df


def _open_built_warehouse(
    spark: SparkSession, source: str, target: str
) -> tuple[Inputs, Warehouse]:
    inputs = Inputs(spark, source, verify=True)
    warehouse = Warehouse.open(inputs, target)
    if not (_get_lineage(warehouse.silver) and _get_lineage(warehouse.gold)):
        run_medallion(spark, source, target)
    return inputs, warehouse


def _sync_silver_from_bronze(inputs: Inputs, warehouse: Warehouse) -> None:
    bronze = warehouse.bronze.snapshot()
    prev_lineage = _get_lineage(warehouse.silver)
    if _needs_refresh(
        warehouse.silver, lineage := prev_lineage._replace(version=bronze.version)
    ):
        load_deliveries(
            bronze.read_added(BRONZE, prev_lineage.version),
            inputs.codebook,
            warehouse.silver,
            built_from=lineage,
        )


def _sync_gold_from_silver(inputs: Inputs, warehouse: Warehouse) -> None:
    bronze = warehouse.bronze.snapshot()
    silver = warehouse.silver.snapshot()
    prev_lineage = _get_lineage(warehouse.gold)
    if _needs_refresh(
        warehouse.gold, lineage := prev_lineage._replace(version=silver.version)
    ):
        added, retracted = get_changes_since(silver, prev_lineage.version)
        synced_version = warehouse.gold.snapshot().notes.get(BRONZE_VERSION, 0)
        new_bronze_df = (
            bronze.read_added(BRONZE, synced_version)
            if synced_version < bronze.version
            else None
        )
        metadata = {"built_from": lineage, BRONZE_VERSION: bronze.version}
        extend_gold(
            added,
            inputs.codebook,
            warehouse.gold,
            retracted=retracted,
            bronze=new_bronze_df,
            are_absent=True,
            **metadata,
        )


def _sync_marts_from_gold(inputs: Inputs, warehouse: Warehouse) -> None:
    gold = warehouse.gold.snapshot()
    prev_lineage = _get_lineage(warehouse.marts)
    if not prev_lineage or COMMUNE_YEARS not in warehouse.marts.snapshot():
        _rebuild_marts(gold, warehouse.marts)
    elif _needs_refresh(warehouse.marts, lineage := LayerLineage(gold.version)):
        with warehouse.marts.update() as txn:
            upkeep.sync_from_gold(
                warehouse.gold.snapshot(prev_lineage.version), gold, inputs, txn
            )
            txn.notes["built_from"] = lineage


def _sync_colocated(warehouse: Warehouse) -> colocation.ColocatedSilver | None:
    if not warehouse.colocated.snapshot().version:
        return None
    return colocation.sync_from_silver(warehouse.silver.snapshot(), warehouse.colocated)


def _rebuild_marts(gold: Snapshot, layer: Layer) -> None:
    statuses = marts.refresh_marts(marts.mart_builders_from_gold(gold), layer)
    marts.raise_on_failure(statuses)
    with layer.update() as txn:
        upkeep.rebuild_aggregates(gold, txn)
        txn.notes = {
            "built_from": LayerLineage(gold.version),
            "nb_rows": {status.vue_name: status.nb_rows for status in statuses},
        }


def _get_lineage(layer: Layer) -> LayerLineage | None:
    raw_lineage = layer.snapshot().notes.get("built_from")
    return LayerLineage(*raw_lineage) if isinstance(raw_lineage, list) else None


def _needs_refresh(layer: Layer, expected_lineage: LayerLineage) -> bool:
    is_stale = _get_lineage(layer) != expected_lineage
    log.info("%s: %s", layer.path, "building" if is_stale else "up to date")
    return is_stale


def accident_lineage(warehouse: Warehouse) -> DataFrame:
    """Return each accident's source Bronze row, load number, totals, linked person count and weekly mart count.

    Loads are numbered from 1 in ingestion order. The initial Bronze data is load 0.
    """
    gold = warehouse.gold.snapshot()
    batches = warehouse.bronze.snapshot().notes.get(LANDED_DELIVERIES, {})
    first_row_ids = lit([batch["first_row_id"] for batch in batches.values()]).cast(
        "array<bigint>"
    )
    sources_df = warehouse.silver.read(schemas.ACCIDENTS).select(
        "num_acc", "source_row_id", *year_week_columns()
    )
    person_counts_df = (
        gold.read(schemas.FAIT_USAGERS)
        .groupBy(col("accident_fk").alias("accident_id"))
        .count()
    )
    weekly_df = warehouse.marts.read(WEEKLY_MART).selectExpr(
        *WEEKLY_MART.key, "nb_accidents AS nb_accidents_semaine"
    )
    return (
        join_by_hash(gold.read(FAIT_ACCIDENTS), sources_df, ["num_acc"])
        .join(person_counts_df, "accident_id", "left")
        .join(weekly_df, list(WEEKLY_MART.key), "left")
        .select(
            "accident_id",
            "num_acc",
            size(
                F.filter(
                    first_row_ids, lambda first_id: first_id <= col("source_row_id")
                )
            ).alias("load_no"),
            *(
                "source_row_id",
                "date_id",
                "nb_vehicules",
                "nb_usagers_total",
                "nb_tues_total",
                "score_gravite_total",
            ),
            zeroifnull("count").alias("nb_usagers_lies"),
            "nb_accidents_semaine",
        )
    )


def correction_report(warehouse: Warehouse, gold_before: Snapshot) -> DataFrame:
    """Report the `action` applied to each accident in an earlier Gold snapshot and its current values per layer."""
    silver, gold, marts_snapshot = (layer.snapshot() for layer in warehouse[1:])
    action = expr("IF(count(row_id) < count(*), 'deleted', 'corrected') AS action")
    report_df = gold_before.read(FAIT_ACCIDENTS).selectExpr(
        "num_acc", "accident_id AS accident_id_before"
    )
    for details_df in (
        silver.read(AMENDMENTS).groupBy("num_acc").agg(action),
        silver.read(schemas.ACCIDENTS).select(
            "num_acc", "source_row_id", "com_code", *year_week_columns()
        ),
        gold.read(FAIT_ACCIDENTS),
        gold.read(schemas.FAIT_VEHICULES)
        .groupBy("num_acc")
        .agg(count("*").alias("nb_vehicules_lies")),
        gold.read(schemas.FAIT_USAGERS)
        .groupBy("num_acc")
        .agg(count("*").alias("nb_usagers_lies")),
    ):
        report_df = report_df.join(details_df, "num_acc", "left")
    metric_exprs = {
        WEEKLY_MART: "nb_tues AS nb_tues_semaine",
        schemas.ZONE_MART: "gravite_max AS gravite_max_commune",
    }
    for mart, metric_expr in metric_exprs.items():
        metric_df = marts_snapshot.read(mart).selectExpr(*mart.key, metric_expr)
        report_df = join_to_parents(
            report_df, metric_df, mart.key, "left", spread_by="num_acc"
        )
    return report_df.fillna(
        {"action": "unchanged", "nb_vehicules_lies": 0, "nb_usagers_lies": 0}
    ).select(
        *(
            "num_acc",
            "action",
            "accident_id_before",
            "accident_id",
            "source_row_id",
            "date_id",
            "heure",
        ),
        *(
            "score_gravite_total",
            "nb_tues_semaine",
            "gravite_max_commune",
            "nb_vehicules_lies",
            "nb_usagers_lies",
        ),
    )
