"""Incremental maintenance of the four marts from each load's inserts and deletes, without rescanning earlier facts.

The mart layer also stores their partial aggregates (see `tables.tallies`). Aggregates, marts and load-tracking
metadata are committed atomically, so readers see one consistent version of all four marts and reruns are idempotent.
"""

import logging
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_join, col, lit

from roadtoll.quality.indicators import QUALITY_KPIS, accident_fact_kpis, update_kpis
from roadtoll.quality.integrity import verify_keys
from roadtoll.schemas import FAIT_ACCIDENTS, FAIT_VEHICULES, MARTS, Table
from roadtoll.session import run_concurrently
from roadtoll.sources.inputs import Inputs, Silver
from roadtoll.sources.layer import Layer, Snapshot, Transaction
from roadtoll.sources.scratch import materialized
from roadtoll.tables import facts, marts, tallies
from roadtoll.tables.tallies import (
    BY_COMMUNE_AND_DAY,
    COMMUNE_YEARS,
    SMALL_AGGREGATE_TABLES,
    PartialAggregates,
)

log = logging.getLogger(__name__)

APPLIED_LOADS = "counted_loads"

MART_DIGEST = Table(
    "mart_digest",
    """vue_name string, cle string, nb_accidents bigint, nb_tues bigint, gravite_moyenne double,
    ecart_type_gravite double, gravite_max bigint, nb_annees_observees bigint, score_risque_composite double,
    manoeuvre_la_plus_frequente int""",
)
_DIGEST_COLUMN_ALIASES = {
    "nb_accidents_total": "nb_accidents",
    "nb_accidents_impliques": "nb_accidents",
    "nb_tues_total": "nb_tues",
}


def apply_load(load: Silver, load_name: str, lookups: Inputs, layer: Layer) -> Snapshot:
    """Merge a load of new accidents, each with its road, vehicle and person rows, into the stored marts.

    Each `load_name` is applied only once, so a failed job is safe to rerun. Returns the resulting layer snapshot.
    """
    if load_name in layer.snapshot().notes.get(APPLIED_LOADS, []):
        log.info("%s was counted before", load_name)
        return layer.snapshot()
    vehicles = facts.compute_vehicle_measures(
        facts.join_vehicles_to_accidents(load.vehicules, load.accidents), load.usagers
    )
    measures = facts.compute_accident_measures(load).select(*marts.ACCIDENT_COLUMNS)
    with layer.update() as txn, materialized(measures) as accidents:
        _apply_delta(
            tallies.aggregate_from_measures(accidents, load.lieux, vehicles), txn
        )
        _write_marts(txn, lookups)
        txn.notes.setdefault(APPLIED_LOADS, []).append(load_name)
    return txn


def rebuild_aggregates(gold: Snapshot, txn: Transaction) -> None:
    """Recompute the partial aggregates and quality KPIs from the full Gold snapshot."""
    accidents = gold.read(FAIT_ACCIDENTS)
    aggregates = tallies.aggregate_from_facts(
        accidents, gold.read(FAIT_VEHICULES), gold
    )
    txn.replace_all({**aggregates, QUALITY_KPIS: accident_fact_kpis(accidents)})
    years = tallies.commune_years(
        COMMUNE_YEARS.empty(gold.spark), txn.read(BY_COMMUNE_AND_DAY)
    )
    txn.replace(COMMUNE_YEARS, years)


def sync_from_gold(
    previous_gold: Snapshot, gold: Snapshot, lookups: Inputs, txn: Transaction
) -> None:
    """Update the marts and quality KPIs from `previous_gold`, the last version aggregated, to the later `gold`.

    Only the fact files added or removed between the two versions are read.
    """
    removed, added = zip(
        *(
            gold.read_changes(fact, previous_gold.version)
            for fact in (FAIT_ACCIDENTS, FAIT_VEHICULES)
        )
    )
    delta = tallies.aggregate_from_facts(*added, gold)
    if has_deletes := not all(df.isEmpty() for df in removed):
        delta = tallies.compute_delta(
            delta, tallies.aggregate_from_facts(*removed, previous_gold)
        )
    kpis = update_kpis(txn.read(QUALITY_KPIS), gained=added[0], lost=removed[0])
    run_concurrently(
        gold.spark,
        [
            lambda: _apply_delta(delta, txn, has_deletes),
            lambda: txn.replace(QUALITY_KPIS, kpis),
        ],
    )
    _write_marts(txn, lookups)


def compact_daily_deltas(txn: Transaction) -> None:
    """Compact the deltas appended by each load by summing them per commune and day."""
    txn.replace(
        BY_COMMUNE_AND_DAY,
        tallies.total(BY_COMMUNE_AND_DAY, txn.read(BY_COMMUNE_AND_DAY)),
    )


def _apply_delta(
    delta: PartialAggregates, txn: Transaction, has_deletes: bool = False
) -> None:
    merged = {
        table: tallies.total(table, txn.read(table), delta[table])
        for table in SMALL_AGGREGATE_TABLES
    }
    steps = [
        lambda: txn.replace_all(merged),
        lambda: _append_daily_deltas(delta[BY_COMMUNE_AND_DAY], txn, has_deletes),
    ]
    run_concurrently(txn.spark, steps)


def _append_daily_deltas(delta: DataFrame, txn: Transaction, has_deletes: bool) -> None:
    """Append deltas by commune and day, re-aggregating history only for commune-years with a removed accident."""
    txn.append(BY_COMMUNE_AND_DAY, delta)
    years_df = txn.read(COMMUNE_YEARS)
    daily_df = txn.read_added(BY_COMMUNE_AND_DAY, txn.version - 1)
    if has_deletes:
        join_key = list(COMMUNE_YEARS.key)
        year = F.year("date_accident").alias("annee")
        stale = daily_df.filter("nb_accidents < 0").select("com_code", year).distinct()
        history = (
            txn.read(BY_COMMUNE_AND_DAY)
            .select("*", year)
            .join(stale, join_key, "left_semi")
        )
        years_df = years_df.join(stale, join_key, "left_anti")
        daily_df = daily_df.union(tallies.total(BY_COMMUNE_AND_DAY, history))
    txn.replace(COMMUNE_YEARS, tallies.commune_years(years_df, daily_df))


def _write_marts(txn: Transaction, lookups: Inputs) -> None:
    counts = txn.replace_all(tallies.build_marts_from_aggregates(txn, lookups))
    verify_keys(txn.read_all(MARTS))
    txn.notes["nb_rows"] = {mart.name: count for mart, count in counts.items()}


def mart_digest(snapshot: Snapshot) -> DataFrame:
    """Union the main metrics of the four marts, identifying each row by its key columns concatenated with '/'."""
    digests = []
    for mart, df in snapshot.read_all(MARTS).items():
        key = array_join(
            array(*(col(column).cast("string") for column in mart.key)), "/", ""
        )
        renamed_df = df.withColumns(
            {"vue_name": lit(mart.name), "cle": key}
        ).withColumnsRenamed(_DIGEST_COLUMN_ALIASES)
        missing_columns = dict.fromkeys(
            sorted(set(MART_DIGEST.columns) - set(renamed_df.columns)), lit(None)
        )
        digests.append(MART_DIGEST.conform(renamed_df.withColumns(missing_columns)))
    return reduce(DataFrame.union, digests)
