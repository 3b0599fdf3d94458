"""Load dimensions from Bronze, either as a full refresh or by inserting missing rows."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, shiftright

from roadtoll import schemas
from roadtoll.operators.keys import highest, with_dense_id
from roadtoll.schemas import Table
from roadtoll.session import run_concurrently
from roadtoll.sources.inputs import Inputs
from roadtoll.sources.layer import Layer
from roadtoll.sources.scratch import materialize
from roadtoll.tables import dimensions

# Incrementally loaded dimensions also carry lineage columns.
INCREMENTAL_DIM_DATE = schemas.DIM_DATE.extended("origin string")
INCREMENTAL_DIM_GEOGRAPHIE = Table(
    schemas.DIM_GEOGRAPHIE.name,
    "geo_id int, com_code string, com_name string, departement_code string, load_no int, source_row_id bigint",
    key=("geo_id",),
)


def reload_observed_dimensions(
    bronze: DataFrame,
    lookups: Inputs,
    layer: Layer,
    tables: Sequence[Table] = schemas.DIMENSIONS,
) -> None:
    """Overwrite dimensions with the values observed in Bronze. Existing rows are discarded and ids restart at 1."""
    builders = {
        "dim_date": lambda: dimensions.build_date_dimension(
            dimensions.extract_observed_dates(bronze)
        ),
        "dim_geographie": lambda: dimensions.build_observed_geography(
            materialize(dimensions.get_first_commune_mentions(bronze)), lookups.communes
        ),
        "dim_conditions": lambda: dimensions.build_observed_conditions(
            bronze, lookups.code_documents
        ),
        "dim_route": lambda: dimensions.build_observed_roads(bronze, lookups.codebook),
        "dim_vehicule": lambda: dimensions.build_observed_vehicles(
            bronze, lookups.vehicle_categories
        ),
    }
    with layer.update() as txn:

        def reload_dimension(table: Table) -> None:
            txn.replace(table, builders[table.name]())

        run_concurrently(
            layer.spark, (partial(reload_dimension, table) for table in tables)
        )


def load_calendar(layer: Layer) -> None:
    """Insert the standard calendar dates that are missing from the date dimension."""
    insert_missing_dates(
        dimensions.generate_calendar_dates(layer.spark), "calendar", layer
    )


def insert_missing_dates(dates: DataFrame, origin: str, layer: Layer) -> int:
    """Insert each distinct `date_complete` missing from the date dimension, and return the number inserted."""
    candidates = dimensions.build_date_dimension(dates.distinct()).withColumn(
        "origin", lit(origin)
    )
    with layer.update() as txn:
        return txn.insert_absent(INCREMENTAL_DIM_DATE, candidates)


def store_school_periods(zones: DataFrame, calendar: DataFrame, layer: Layer) -> None:
    """Overwrite the table of school holidays by zone that accompanies the layer's date dimension."""
    with layer.update() as txn:
        periods = dimensions.build_school_periods(
            txn.read(schemas.DIM_DATE), zones, calendar
        )
        txn.replace(schemas.SCHOOL_PERIODS, periods)


def insert_missing_communes(bronze: DataFrame, load_no: int, layer: Layer) -> int:
    """Insert the communes missing from the geography dimension, and return the number inserted.

    New communes get the next surrogate keys in arrival order. Existing rows are never updated, even if a
    commune has been renamed, because facts reference them.
    """
    with layer.update() as txn:
        existing = txn.read(INCREMENTAL_DIM_GEOGRAPHIE)
        missing = materialize(
            dimensions.get_first_commune_mentions(bronze).join(
                existing, "com_code", "left_anti"
            )
        )
        new_communes = with_dense_id(
            missing,
            "geo_id",
            ["source_row_id"],
            after=highest(existing, "geo_id"),
            block=shiftright("source_row_id", 20),
        )
        return txn.append(
            INCREMENTAL_DIM_GEOGRAPHIE, new_communes.withColumn("load_no", lit(load_no))
        )
