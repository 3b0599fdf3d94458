"""The four marts, and the jobs that refresh them."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from roadtoll.analyses.conditions import rank_by_composite_risk
from roadtoll.functions.dates import is_before
from roadtoll.plans import marts as jobs
from roadtoll.plans import upkeep
from roadtoll.plans.corrections import redeliveries
from roadtoll.plans.ingest import land
from roadtoll.plans.medallion import (
    Warehouse,
    accident_lineage,
    correction_report,
    run_corrections,
    run_medallion,
    run_nightly,
)
from roadtoll.plans.removal import filter_by_accidents
from roadtoll.quality.indicators import marts_summary
from roadtoll.schemas import API_PAGES, CSV_LINES, EXPORT, VEHICLE_MART, WEEKLY_MART
from roadtoll.session import run_concurrently
from roadtoll.sources import deliveries
from roadtoll.sources.inputs import Inputs, Silver
from roadtoll.sources.scratch import materialize, new_layer, new_workspace
from roadtoll.tables import dimensions, facts, marts


def mart_weekly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate accidents, casualties, severity and mortality by calendar year and week number."""
    return marts.compute_weekly_stats(
        facts.compute_accident_measures(Inputs(spark, data_dir).silver)
    )


def mart_iso_weekly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly mart in chronological order, grouped by ISO year so weeks spanning New Year are not split."""
    weeks = marts.compute_weekly_stats(
        facts.compute_accident_measures(Inputs(spark, data_dir).silver), iso_year=True
    )
    return weeks.orderBy(*WEEKLY_MART.key)


def mart_risk_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accident counts and per capita rates for each commune with at least three accidents."""
    inputs = Inputs(spark, data_dir)
    return marts.risk_zones(
        facts.compute_accident_measures(inputs.silver),
        dimensions.enrich_communes(inputs.communes),
    )


def mart_condition_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the risk profile of each light, weather and road combination with at least ten accidents."""
    inputs = Inputs(spark, data_dir)
    return marts.compute_condition_risk(
        facts.compute_accident_measures(inputs.silver),
        inputs.silver.lieux,
        inputs.codebook,
    )


def mart_vehicle_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report casualties, obstacles and the most frequent manoeuvre for each category with at least five vehicles."""
    inputs = Inputs(spark, data_dir)
    return jobs.mart_builders_from_silver(inputs.silver, inputs)[VEHICLE_MART]()


def top_composite_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten light, weather and road combinations by composite risk score."""
    return rank_by_composite_risk(mart_condition_risk(spark, data_dir))


def marts_validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the row counts and totals of the weekly, zone and conditions marts in one row."""
    inputs = Inputs(spark, data_dir)
    accidents = facts.compute_accident_measures(inputs.silver)
    return marts_summary(
        marts.compute_weekly_stats(accidents),
        marts.risk_zones(accidents, dimensions.enrich_communes(inputs.communes)),
        marts.compute_condition_risk(accidents, inputs.silver.lieux, inputs.codebook),
    )


def marts_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the four marts sequentially and return a status row for each."""
    inputs = Inputs(spark, data_dir, verify=True)
    statuses = jobs.refresh_marts(
        jobs.mart_builders_from_silver(inputs.silver, inputs), new_layer(spark, "marts")
    )
    return jobs.status_report(spark, statuses)


def mart_weekly_late_refresh(
    spark: SparkSession,
    data_dir: str,
    second_load_from: datetime = datetime(2020, 1, 1),
) -> DataFrame:
    """Write the weekly mart from an initial load, then upsert the weeks affected by a second load."""
    silver = Inputs(spark, data_dir).silver
    layer = new_layer(spark, "marts")
    in_first_load = is_before("date_chargement", second_load_from)
    first_load = silver.with_accidents(silver.accidents.filter(in_first_load))
    with layer.update() as update:
        update.replace(
            WEEKLY_MART,
            marts.compute_weekly_stats(facts.compute_accident_measures(first_load)),
        )
    return jobs.refresh_weekly_mart(
        silver, silver.accidents.filter(~in_first_load), layer
    )


def _materialize_load(silver: Silver, accidents: DataFrame) -> Silver:
    _, *child_tables = silver.by_table().items()
    batch_dfs = [
        accidents,
        *(filter_by_accidents(table, df, accidents) for table, df in child_tables),
    ]
    return Silver.of(
        *run_concurrently(
            accidents.sparkSession, (partial(materialize, df) for df in batch_dfs)
        )
    )


def marts_incremental_upkeep(
    spark: SparkSession,
    data_dir: str,
    cuts: Sequence[datetime] = (datetime(2016, 7, 1), datetime(2021, 7, 1)),
) -> DataFrame:
    """Update the four marts incrementally and return their key metrics after each load."""
    inputs = Inputs(spark, data_dir, verify=True)
    layer = new_layer(spark, "marts")
    summaries = []
    load_no_col = sum(
        ((~is_before("date_chargement", cutoff)).cast("int") for cutoff in cuts), lit(1)
    )
    batches = (
        inputs.silver.accidents.filter(load_no_col == load_no)
        for load_no in range(1, len(cuts) + 2)
    )
    for load_no, load in enumerate(
        run_concurrently(
            spark,
            (partial(_materialize_load, inputs.silver, batch) for batch in batches),
        ),
        1,
    ):
        updated_marts = upkeep.apply_load(load, f"load {load_no}", inputs, layer)
        summaries.append(
            upkeep.mart_digest(updated_marts).select(lit(load_no).alias("load_no"), "*")
        )
    return reduce(DataFrame.union, summaries)


def medallion_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver, Gold and the marts from Bronze, and return the weekly mart."""
    return run_medallion(spark, data_dir, new_workspace(spark, "warehouse")).marts.read(
        WEEKLY_MART
    )


def medallion_nightly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warehouse, load the CSV and then the API delivery, and return each accident's lineage across layers."""
    inputs = Inputs(spark, data_dir, verify=True)
    target = new_workspace(spark, "warehouse")
    warehouse = run_medallion(spark, data_dir, target)
    for table, parse in (
        (CSV_LINES, deliveries.csv_lines),
        (API_PAGES, deliveries.api_pages),
    ):
        run_nightly(
            parse(inputs.read(table)), inputs.fingerprint(table), data_dir, target
        )
    return accident_lineage(warehouse)


def medallion_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warehouse, apply redeliveries as corrections, delete the export's accidents, and report each outcome."""
    inputs = Inputs(spark, data_dir, verify=True)
    target = new_workspace(spark, "warehouse")
    warehouse = Warehouse.open(inputs, target)
    land(
        deliveries.csv_lines(inputs.read(CSV_LINES)),
        inputs.fingerprint(CSV_LINES),
        warehouse.bronze,
    )
    gold_before = run_medallion(spark, data_dir, target).gold.snapshot()
    run_corrections(
        redeliveries(warehouse.silver.snapshot()), inputs.read(EXPORT), data_dir, target
    )
    return correction_report(warehouse, gold_before)
