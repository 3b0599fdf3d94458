"""Bronze ingestion and row-level parsing queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from roadtoll.plans import ingest
from roadtoll.schemas import API_PAGES, CSV_LINES, EXPORT, LANDED, Table
from roadtoll.sources import deliveries
from roadtoll.sources.inputs import Inputs
from roadtoll.sources.scratch import new_layer, new_workspace
from roadtoll.tables import staging
from roadtoll.tables.triage import get_accepted_rows


def _land_delivery(
    inputs: Inputs, table: Table, delivery: deliveries.IngestBatch
) -> DataFrame:
    bronze = ingest.open_bronze(inputs, new_workspace(inputs.spark, "bronze"))
    previous_version = bronze.snapshot().version
    ingest.land(delivery, inputs.fingerprint(table), bronze)
    return bronze.snapshot().read_added(LANDED, previous_version)


def bronze_ingest_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the publisher's Parquet export to Bronze and return the ingested rows."""
    inputs = Inputs(spark, data_dir)
    return _land_delivery(
        inputs, EXPORT, deliveries.parquet_export(spark, inputs.path(EXPORT))
    )


def bronze_ingest_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the parseable lines of the source CSV files to Bronze and return the ingested rows."""
    inputs = Inputs(spark, data_dir, verify=True)
    return _land_delivery(
        inputs, CSV_LINES, deliveries.csv_lines(inputs.read(CSV_LINES))
    )


def bronze_ingest_api(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append deduplicated records from the saved API pages to Bronze and return the ingested rows."""
    inputs = Inputs(spark, data_dir, verify=True)
    return _land_delivery(
        inputs, API_PAGES, deliveries.api_pages(inputs.read(API_PAGES))
    )


def api_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the nested records in the saved API pages, including their page, ID and geometry."""
    return deliveries.api_pages(Inputs(spark, data_dir).read(API_PAGES)).records.drop(
        "source_file"
    )


def api_field_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten and store the API records regardless of their schema, and report every field discovered."""
    return ingest.discover_fields(
        Inputs(spark, data_dir, verify=True).read(API_PAGES), new_layer(spark, "bronze")
    )


def unreadable_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the CSV lines and API pages that yield no records, with the reason, so they can be requested again."""
    inputs = Inputs(spark, data_dir)
    csv_batch = deliveries.csv_lines(inputs.read(CSV_LINES))
    api_batch = deliveries.api_pages(inputs.read(API_PAGES))
    return csv_batch.unreadable.union(api_batch.unreadable)


def bronze_new_loads(
    spark: SparkSession, data_dir: str, mark: datetime = datetime(2021, 6, 15, 2, 30)
) -> DataFrame:
    """Write Bronze partitioned by load month, then count all rows and rows after the watermark `mark` per load day."""
    bronze = new_layer(spark, "bronze")
    ingest.import_bronze(Inputs(spark, data_dir, verify=True).bronze, bronze)
    return ingest.daily_load_report(bronze.snapshot(), mark)


def bronze_to_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the export into Bronze, reload the five dimensions from it, and count their rows and keys."""
    return ingest.ingest(spark, data_dir, new_workspace(spark, "ingest"))


def parse_date_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the date, hour and minute of each Bronze row."""
    return staging.parse_dates_and_times(Inputs(spark, data_dir).bronze)


def parse_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the coordinates of each Bronze row and report whether they are valid."""
    return staging.coordinates(Inputs(spark, data_dir).bronze)


def harmonise_communes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each Bronze row's full commune code and name, and validate the code against the commune register."""
    inputs = Inputs(spark, data_dir)
    return staging.resolve_commune_codes(inputs.bronze, inputs.communes)


def staging_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each Bronze row and apply the Gold column names, without rejecting any rows."""
    inputs = Inputs(spark, data_dir)
    return staging.accidents(inputs.bronze, inputs.codebook)


def staging_vehicules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the vehicle lists of each Bronze row into rows of string values."""
    return staging.vehicules(Inputs(spark, data_dir).bronze)


def staging_person_vehicle_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each person with the candidate vehicles from the same accident."""
    return staging.build_person_vehicle_candidates(
        get_accepted_rows(Inputs(spark, data_dir).bronze)
    )
