"""Refresh the stored data marts without blocking readers."""

import logging
import time
from calendar import isleap
from collections.abc import Callable, Mapping
from datetime import date, timedelta
from functools import cache
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, isnull, when

from roadtoll import schemas
from roadtoll.errors import RefreshError
from roadtoll.operators.membership import KeyFilter
from roadtoll.quality.integrity import verify_keys
from roadtoll.schemas import CONDITION_MART, VEHICLE_MART, WEEKLY_MART, ZONE_MART, Table
from roadtoll.sources.constants import create_literal_df
from roadtoll.sources.inputs import Inputs, Silver
from roadtoll.sources.layer import Layer, Snapshot
from roadtoll.sources.scratch import materialize
from roadtoll.tables import dimensions, facts, marts

log = logging.getLogger(__name__)

MartBuilders = Mapping[Table, Callable[[], DataFrame]]
OK = "OK"


class RefreshStatus(NamedTuple):
    vue_name: str
    refresh_order: int
    statut: str
    nb_rows: int | None = None
    duree_secondes: float | None = None


def mart_builders_from_gold(gold: Snapshot) -> MartBuilders:
    """Return builders that compute the marts by joining Gold fact tables to their dimensions."""
    fact_df = gold.read(schemas.FAIT_ACCIDENTS)
    dated_df = fact_df.join(
        gold.read(schemas.DIM_DATE).selectExpr(
            "date_id", "date_complete AS date_accident"
        ),
        "date_id",
    )
    categories_df = gold.read(schemas.DIM_VEHICULE).withColumnRenamed(
        "vehicule_id", "vehicule_type_id"
    )
    return {
        WEEKLY_MART: lambda: marts.compute_weekly_stats(dated_df),
        ZONE_MART: lambda: marts.risk_zones(
            dated_df, gold.read(schemas.DIM_GEOGRAPHIE), on="geo_id"
        ),
        CONDITION_MART: lambda: marts.compute_condition_risk_from_fact(
            fact_df, gold.read(schemas.DIM_CONDITIONS), gold.read(schemas.DIM_ROUTE)
        ),
        VEHICLE_MART: lambda: marts.compute_vehicle_risk(
            gold.read(schemas.FAIT_VEHICULES), categories_df, on="vehicule_type_id"
        ),
    }


def mart_builders_from_silver(silver: Silver, lookups: Inputs) -> MartBuilders:
    """Return builders that read Silver directly. Accident measures are computed once and shared by three marts."""

    @cache
    def get_accident_measures() -> DataFrame:
        return materialize(
            facts.compute_accident_measures(silver).select(*marts.ACCIDENT_COLUMNS)
        )

    def get_vehicle_measures() -> DataFrame:
        return facts.compute_vehicle_measures(
            facts.join_vehicles_to_accidents(silver.vehicules, silver.accidents),
            silver.usagers,
        )

    return {
        WEEKLY_MART: lambda: marts.compute_weekly_stats(get_accident_measures()),
        ZONE_MART: lambda: marts.risk_zones(
            get_accident_measures(), dimensions.enrich_communes(lookups.communes)
        ),
        CONDITION_MART: lambda: marts.compute_condition_risk(
            get_accident_measures(), silver.lieux, lookups.codebook
        ),
        VEHICLE_MART: lambda: marts.compute_vehicle_risk(
            get_vehicle_measures(),
            dimensions.build_category_lookup(lookups.vehicle_categories),
        ),
    }


def refresh_marts(builders: MartBuilders, layer: Layer) -> list[RefreshStatus]:
    """Rebuild the marts in order, committing each one after validating its key.

    Stops at the first failure. The error is reported in that mart's status rather than raised, and the mart
    keeps its previous data.
    """
    statuses = []
    for order, (mart, build) in enumerate(builders.items(), start=1):
        start_time = time.monotonic()
        try:
            with layer.update() as txn:
                n_rows = txn.replace(mart, build())
                verify_keys({mart: txn.read(mart)})
        except Exception as error:
            log.exception("%s was not refreshed", mart.name)
            return [*statuses, RefreshStatus(mart.name, order, f"ERREUR: {error}")]
        statuses.append(
            RefreshStatus(mart.name, order, OK, n_rows, time.monotonic() - start_time)
        )
    return statuses


def raise_on_failure(statuses: list[RefreshStatus]) -> None:
    for status in statuses:
        if status.statut != OK:
            raise RefreshError(f"{status.vue_name}: {status.statut}")


def status_report(spark: SparkSession, statuses: list[RefreshStatus]) -> DataFrame:
    ddl = "vue_name string, refresh_order int, statut string, nb_rows bigint, duree_secondes double"
    return create_literal_df(spark, statuses, ddl)


def refresh_weekly_mart(
    silver: Silver, new_accidents_df: DataFrame, layer: Layer
) -> DataFrame:
    """Incrementally refresh the weekly mart after `new_accidents_df` has been added to Silver.

    All affected weeks are recomputed and upserted, including old weeks with late-arriving data, so the refresh
    is idempotent and matches a full rebuild. Returns the stored mart with each week's previous accident count
    (`nb_accidents_before`) and its `refresh_action`.
    """
    week_key = list(WEEKLY_MART.key)
    affected_weeks_df = materialize(
        new_accidents_df.groupBy(*marts.year_week_columns()).agg(
            count("*").alias("nb_arrivals")
        )
    )
    recomputed_df = materialize(
        marts.compute_weekly_stats(
            facts.compute_accident_measures(
                _filter_to_weeks(silver, affected_weeks_df.select(*week_key))
            )
        )
    )
    with layer.update() as txn:
        txn.upsert(WEEKLY_MART, recomputed_df)

    action = (
        when(isnull("nb_arrivals"), "unchanged")
        .when(col("nb_accidents_before") == 0, "inserted")
        .otherwise("updated")
    )
    return (
        txn.read(WEEKLY_MART)
        .join(affected_weeks_df, week_key, "left")
        .withColumn(
            "nb_accidents_before", expr("nb_accidents - coalesce(nb_arrivals, 0)")
        )
        .withColumn("refresh_action", action)
        .drop("nb_arrivals")
    )


def _filter_to_weeks(silver: Silver, weeks_df: DataFrame) -> Silver:
    """Filter Silver to the accidents in the given weeks.

    Child tables use an approximate key filter and may retain a few false positives. Collecting `weeks_df` is
    safe because its size is bounded by the number of calendar weeks.
    """
    year_weeks = set(map(tuple, weeks_df.collect()))
    candidate_days = (
        date(year, 1, 1) + timedelta(offset)
        for year in dict(year_weeks)
        for offset in range(365 + isleap(year))
    )
    days = sorted(
        day
        for day in candidate_days
        if (day.year, day.isocalendar().week) in year_weeks
    )
    date_literals = ", ".join(f"DATE '{day}'" for day in days) or "NULL"
    accidents_df = silver.accidents.filter(f"date_accident IN ({date_literals})")
    key_predicate = KeyFilter(accidents_df, "num_acc").may_hold("num_acc")
    return Silver.of(
        accidents_df,
        *(
            df.filter(key_predicate)
            for df in (silver.lieux, silver.vehicules, silver.usagers)
        ),
    )
