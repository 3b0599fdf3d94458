"""The Gold dimensions and facts, and the jobs that load them."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from roadtoll import schemas
from roadtoll.analyses.conditions import count_accidents_by_conditions
from roadtoll.analyses.grains import join_persons_on_surrogate_keys
from roadtoll.analyses.schools import count_accidents_by_zone_and_day
from roadtoll.functions.dates import is_before
from roadtoll.plans import dimensions as dimension_jobs
from roadtoll.plans import gold as jobs
from roadtoll.plans.colocation import colocate
from roadtoll.schemas import Table
from roadtoll.sources.inputs import Inputs
from roadtoll.sources.layer import Layer
from roadtoll.sources.scratch import new_layer
from roadtoll.tables import dimensions, facts

log = logging.getLogger(__name__)


def _reload_dimension(
    spark: SparkSession, data_dir: str, dimension: Table
) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    layer = new_layer(spark, "dimensions")
    dimension_jobs.reload_observed_dimensions(inputs.bronze, inputs, layer, [dimension])
    return layer.read(dimension)


def _quarantine_rows(rejected_df: DataFrame, table: Table, target: str | None) -> None:
    layer = (
        Layer(rejected_df.sparkSession, target)
        if target
        else new_layer(rejected_df.sparkSession, "gold")
    )
    with layer.update() as update:
        log.info(
            "%d rows set aside as %s in %s",
            update.replace(table, rejected_df),
            table.name,
            layer.path,
        )


def dim_date_observed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the date dimension from the dates in Bronze, with French names, holidays and seasons."""
    return _reload_dimension(spark, data_dir, schemas.DIM_DATE).drop("periode_vacances")


def dim_date_calendar_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the full calendar into the date dimension, then insert any missing Bronze and Silver dates."""
    inputs = Inputs(spark, data_dir)
    layer = new_layer(spark, "dimensions")
    dimension_jobs.load_calendar(layer)
    dates = dimensions.extract_observed_dates(inputs.bronze).union(
        dimensions.accident_days(inputs.silver.accidents)
    )
    dimension_jobs.insert_missing_dates(dates, "observed", layer)
    return layer.read(dimension_jobs.INCREMENTAL_DIM_DATE).drop("periode_vacances")


def dim_date_school_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the date dimension and each zone's school holidays, then count accidents by zone and day."""
    inputs = Inputs(spark, data_dir)
    layer = new_layer(spark, "dimensions")
    accidents = inputs.silver.accidents
    zones = inputs.read(schemas.SCHOOL_ZONES)
    dimension_jobs.insert_missing_dates(
        dimensions.build_dimension_dates(accidents), "calendar", layer
    )
    dimension_jobs.store_school_periods(
        zones, inputs.read(schemas.SCHOOL_CALENDAR), layer
    )
    dates = layer.read(schemas.DIM_DATE).select("date_id", "date_complete")
    return count_accidents_by_zone_and_day(
        dates.join(layer.read(schemas.SCHOOL_PERIODS), "date_id"), zones, accidents
    )


def dim_geographie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the geography dimension from the communes in Bronze, with population, density and zone type."""
    return _reload_dimension(spark, data_dir, schemas.DIM_GEOGRAPHIE)


def dim_geographie_incremental(
    spark: SparkSession,
    data_dir: str,
    second_load_from: datetime = datetime(2017, 1, 1),
) -> DataFrame:
    """Load the geography dimension incrementally from two Bronze batches, preserving existing surrogate keys."""
    bronze = Inputs(spark, data_dir).bronze
    layer = new_layer(spark, "dimensions")
    in_first_load = is_before("load_timestamp", second_load_from)
    dimension_jobs.insert_missing_communes(bronze.filter(in_first_load), 1, layer)
    dimension_jobs.insert_missing_communes(bronze.filter(~in_first_load), 2, layer)
    return layer.read(dimension_jobs.INCREMENTAL_DIM_GEOGRAPHIE)


def dim_conditions_observed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the conditions dimension from the distinct light and weather pairs in Bronze."""
    return _reload_dimension(spark, data_dir, schemas.DIM_CONDITIONS)


def dim_conditions_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross join the reference light and weather codes, and count the accidents for each pair."""
    inputs = Inputs(spark, data_dir)
    return count_accidents_by_conditions(
        dimensions.build_reference_conditions(inputs.code_documents),
        inputs.silver.accidents,
    )


def dim_route_observed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the road dimension from the road code combinations in Bronze, with a five-level risk rating."""
    return _reload_dimension(spark, data_dir, schemas.DIM_ROUTE)


def dim_route_from_lieux(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the road dimension referenced by the accident fact from the Silver `lieux` table."""
    inputs = Inputs(spark, data_dir)
    roads = dimensions.enrich_roads(
        dimensions.build_silver_roads(inputs.silver.lieux), inputs.codebook
    )
    return schemas.DIM_ROUTE.conform(roads)


def dim_vehicule_observed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the vehicle dimension from the categories in Bronze, with their occurrence counts."""
    return _reload_dimension(
        spark, data_dir, schemas.DIM_VEHICULE.extended("nb_mentions bigint")
    )


def fait_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the accident fact: dimension keys, context flags, casualty counts and severity score."""
    inputs = Inputs(spark, data_dir)
    dims = facts.AccidentDimensions.derived(inputs.silver, inputs.communes)
    return facts.fait_accidents(
        facts.assign_accident_ids(inputs.silver), inputs.silver, dims
    ).drop("partition_name")


def fait_vehicules(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the vehicle fact: category, casualties and collision flags. Quarantine orphan vehicles in `target`."""
    inputs = Inputs(spark, data_dir)
    silver = inputs.silver
    vehicles = facts.link_vehicles(
        silver.vehicules, facts.select_accident_keys(facts.assign_accident_ids(silver))
    )
    _quarantine_rows(vehicles.rejected, schemas.REJECTED_VEHICULES, target)
    categories = dimensions.build_reference_vehicles(inputs.vehicle_categories)
    return facts.fait_vehicules(vehicles.kept, silver.usagers, categories)


def fait_usagers(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the person fact: age band, equipment, score and flags. Quarantine rejected rows in `target`."""
    silver = Inputs(spark, data_dir).silver
    accidents = facts.select_accident_keys(facts.assign_accident_ids(silver))
    vehicles = facts.link_vehicles(
        silver.vehicules.select(*facts.VEHICLE_KEY), accidents
    )
    persons = facts.link_persons(silver.usagers, vehicles.kept, silver.accidents)
    _quarantine_rows(persons.rejected, schemas.REJECTED_USAGERS, target)
    return facts.fait_usagers(persons.kept)


def fait_accidents_year_partitions(
    spark: SparkSession, data_dir: str, reloaded_year: int = 2016
) -> DataFrame:
    """Write the accident fact partitioned by year, reload a single year, and summarise each partition."""
    inputs = Inputs(spark, data_dir)
    layer = new_layer(spark, "gold")
    silver = inputs.silver
    dims = facts.AccidentDimensions.derived(inputs.silver, inputs.communes)
    jobs.store_accident_fact(silver, dims, layer)
    jobs.reload_year_partitions(silver, dims, [reloaded_year], layer)
    return jobs.partition_report(layer.read(schemas.FAIT_ACCIDENTS))


def gold_constellation_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and validate the five dimensions and three facts, and report their row counts."""
    inputs = Inputs(spark, data_dir, verify=True)
    return jobs.build_gold(inputs.silver, inputs, new_layer(spark, "gold"))


def colocated_gold_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Gold from bucketed Silver, then join persons to their vehicle, accident and commune on surrogate keys."""
    inputs = Inputs(spark, data_dir, verify=True)
    layer = new_layer(spark, "gold")
    jobs.build_gold(
        inputs.silver,
        inputs,
        layer,
        colocated=colocate(inputs.silver, new_layer(spark, "colocated")),
    )
    return join_persons_on_surrogate_keys(layer.snapshot())
