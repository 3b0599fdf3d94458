"""Query entry points for the Silver tables and their load jobs."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from roadtoll.analyses import grains
from roadtoll.functions.dates import is_before
from roadtoll.operators.membership import split_exact_by_keys
from roadtoll.plans import silver as jobs
from roadtoll.plans.colocation import ColocatedSilver, colocate, update_colocated
from roadtoll.plans.constraints import load_with_constraints, get_row_statuses
from roadtoll.plans.migration import alter_table, append_converted
from roadtoll.schemas import STORED_TABLES, STORED_USAGERS, STORED_VEHICULES
from roadtoll.sources.alterations import Add, Rename, Retype
from roadtoll.sources.inputs import Inputs, Silver
from roadtoll.sources.scratch import materialize, new_layer, new_workspace
from roadtoll.tables import silver
from roadtoll.tables.loads import split_by_load_time
from roadtoll.tables.triage import get_accepted_rows

_MIGRATION = {
    STORED_VEHICULES: [
        Rename("nb_occupants_tc", "nb_occupants"),
        Retype("nb_occupants", "bigint"),
        Retype("sens_circulation", "string"),
        Add("load_no", "int"),
    ],
    STORED_USAGERS: [Retype("equipement_securite", "int"), Add("load_no", "int")],
}


def _build_colocated_silver(spark: SparkSession, data_dir: str) -> ColocatedSilver:
    return colocate(
        Inputs(spark, data_dir, verify=True).silver, new_layer(spark, "colocated")
    )


def silver_row_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each Bronze row for Silver and quarantine rejected rows with their rejection reason."""
    return jobs.refresh_quarantine(
        Inputs(spark, data_dir, verify=True).bronze, new_layer(spark, "silver")
    )


def silver_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed and decoded row per accident."""
    inputs = Inputs(spark, data_dir)
    return silver.accidents(get_accepted_rows(inputs.bronze), inputs.codebook)


def silver_lieux(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed and decoded road attributes of each accident."""
    inputs = Inputs(spark, data_dir)
    return silver.lieux(get_accepted_rows(inputs.bronze), inputs.codebook)


def silver_vehicules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each accident's list columns into one row per vehicle."""
    inputs = Inputs(spark, data_dir)
    return silver.vehicules(get_accepted_rows(inputs.bronze), inputs.codebook)


def silver_usagers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each accident's list columns into one row per person and derive their age."""
    inputs = Inputs(spark, data_dir)
    return silver.usagers(get_accepted_rows(inputs.bronze), inputs.codebook)


def silver_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the four Silver tables and the quarantine from Bronze and return a row count reconciliation."""
    inputs = Inputs(spark, data_dir, verify=True)
    return jobs.refresh_silver(
        inputs.bronze, inputs.codebook, new_layer(spark, "silver")
    )


def silver_row_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh Silver and return the input and output row counts recorded at each explode and deduplication step."""
    inputs = Inputs(spark, data_dir, verify=True)
    layer = new_layer(spark, "silver")
    jobs.refresh_silver(inputs.bronze, inputs.codebook, layer)
    return jobs.row_accounts(layer.snapshot())


def silver_incremental_load(
    spark: SparkSession, data_dir: str, watermark: datetime = datetime(2016, 1, 1)
) -> DataFrame:
    """Append new accidents loaded after `watermark` to a copy of Silver and report each accident's origin."""
    inputs = Inputs(spark, data_dir, verify=True)
    layer = new_layer(spark, "silver")
    jobs.import_silver(inputs.silver, watermark, layer)
    jobs.load_increment(inputs.bronze, inputs.codebook, layer)
    return jobs.accident_source_report(Silver(layer.snapshot().read))


def silver_cascade_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the stored tables, excluding orphan rows and accidents redelivered in Bronze."""
    inputs = Inputs(spark, data_dir, verify=True)
    delivered_keys_df = jobs.get_delivered_accident_numbers(inputs.bronze)
    return jobs.delete_accidents(
        delivered_keys_df, inputs.silver, new_layer(spark, "silver"), STORED_TABLES
    )


def silver_constrained_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored rows that satisfy the range and foreign key constraints and return every row's status."""
    return get_row_statuses(
        load_with_constraints(spark, data_dir, new_workspace(spark, "silver"))
    )


def silver_schema_migration(
    spark: SparkSession,
    data_dir: str,
    second_load_from: datetime = datetime(2020, 1, 1),
) -> DataFrame:
    """Write vehicles and persons in two loads, migrate the schema in between, and read both with the new schema."""
    stored_silver = Inputs(spark, data_dir, verify=True).silver
    layer = new_layer(spark, "silver")
    first_load_keys_df = materialize(
        stored_silver.accidents.filter(
            is_before("date_chargement", second_load_from)
        ).select("num_acc")
    )
    first_load, second_load = {}, {}
    for table, df in zip(_MIGRATION, (stored_silver.vehicules, stored_silver.usagers)):
        first_load[table], second_load[table] = split_exact_by_keys(
            df, first_load_keys_df, "num_acc", spread_by=table.key[-1]
        )

    with layer.update() as update:
        update.replace_all(first_load)
    altered_tables = [
        alter_table(layer, table, changes) for table, changes in _MIGRATION.items()
    ]
    append_converted(layer, second_load, load_no=lit(2))

    table_dfs = (
        layer.read(table).withColumn("table_name", lit(table.name))
        for table in altered_tables
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), table_dfs
    ).select(
        *("table_name", "num_acc", "num_veh", "id_usager"),
        *("load_no", "sens_circulation", "nb_occupants", "equipement_securite"),
    )


def colocated_person_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket the Silver tables and join each person to their vehicle, accident and road without a shuffle."""
    return _build_colocated_silver(spark, data_dir).per_accident(
        grains.persons_in_context
    )


def colocated_accident_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket the Silver tables and aggregate persons by vehicle, then both by accident, without a shuffle."""
    return _build_colocated_silver(spark, data_dir).per_accident(
        grains.accident_totals_by_link
    )


def colocated_department_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket and join the Silver tables, then count persons, vehicles, accidents and deaths per department."""
    return grains.linked_totals_by_department(
        colocated_accident_totals(spark, data_dir)
    )


def colocated_incremental_totals(
    spark: SparkSession,
    data_dir: str,
    cuts: Sequence[datetime] = (datetime(2021, 1, 1),),
) -> DataFrame:
    """Load bucketed Silver incrementally, delete accidents redelivered in Bronze, and return per-accident totals."""
    inputs = Inputs(spark, data_dir, verify=True)
    layer = new_layer(spark, "colocated")
    initial_load, *incremental_loads = split_by_load_time(inputs.silver, cuts)
    colocate(initial_load, layer)
    for load in incremental_loads:
        update_colocated(load, layer)
    empty_load = Silver(lambda table: table.empty(spark))
    redelivered_keys_df = materialize(
        jobs.get_delivered_accident_numbers(inputs.bronze)
    )
    return update_colocated(empty_load, layer, redelivered_keys_df).per_accident(
        grains.accident_totals_by_link
    )
