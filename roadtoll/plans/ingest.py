"""Ingest source batches into the Bronze layer."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, zeroifnull

from roadtoll.errors import IntegrityError
from roadtoll.functions.dates import is_after
from roadtoll.functions.text import clean
from roadtoll.operators.keys import highest
from roadtoll.plans.dimensions import reload_observed_dimensions
from roadtoll.quality.integrity import key_report
from roadtoll.schemas import (
    BRONZE,
    CSV_RECORDS,
    DIMENSIONS,
    EXPORT,
    LANDED,
    UNKNOWN_MONTH,
    CORRUPT_RECORDS,
)
from roadtoll.sources.deliveries import (
    IngestBatch,
    parse_headerless_csv_lines,
    parquet_export,
)
from roadtoll.sources.inputs import Inputs
from roadtoll.sources.layer import Layer, Snapshot
from roadtoll.sources.nested import ENTRY_VALUES, flatten_entries, profile_fields
from roadtoll.sources.quoted_lines import join_quoted_lines
from roadtoll.sources.scratch import materialize
from roadtoll.tables.bronze import to_bronze_schema, build_landed_rows

log = logging.getLogger(__name__)

LANDED_DELIVERIES = "landed_deliveries"
LAST_ROW_ID = "last_row_id"


def open_bronze(inputs: Inputs, path: str) -> Layer:
    """Open the Bronze layer at `path`. A new layer references the input Bronze data without copying it."""
    bronze = Layer(inputs.spark, path)
    if LANDED not in bronze.snapshot() and (locations := inputs.bronze_locations()):
        with bronze.update() as txn:
            txn.attach(LANDED, locations)
    return bronze


def import_bronze(df: DataFrame, bronze: Layer) -> int:
    """Overwrite Bronze with `df`, partitioned by load month. `df` may be read from the same layer."""
    with bronze.update() as txn:
        txn.notes.pop(LAST_ROW_ID, None)
        return txn.replace(LANDED if "source_file" in df.columns else BRONZE, df)


def land(batch: IngestBatch, batch_name: str, bronze: Layer) -> int:
    """Append a batch to Bronze, store its corrupt records separately, and return the number of rows added.

    Each batch name is ingested only once, so an interrupted job is safe to rerun.
    """
    if batch_name in bronze.snapshot().notes.get(LANDED_DELIVERIES, {}):
        log.info("%s has landed before", batch_name)
        return 0
    with bronze.update() as txn:
        last_row_id = txn.notes.get(LAST_ROW_ID) or highest(txn.read(LANDED), "row_id")
        row_counts = txn.append_all(
            {
                LANDED: build_landed_rows(batch, last_row_id),
                CORRUPT_RECORDS: batch.unreadable,
            }
        )
        batch_metadata = {
            "first_row_id": last_row_id + 1,
            "nb_rows": row_counts[LANDED],
        }
        txn.notes.setdefault(LANDED_DELIVERIES, {})[batch_name] = batch_metadata
        txn.notes[LAST_ROW_ID] = last_row_id + row_counts[LANDED]
    return row_counts[LANDED]


def stage_csv_records(lines_df: DataFrame, layer: Layer) -> Snapshot:
    """Stage headerless CSV records, reassembling multiline records and storing rejected lines separately.

    Raises:
        IntegrityError: if the written records and rejected lines don't add up to the input line count.
    """
    batch = parse_headerless_csv_lines(
        materialize(join_quoted_lines(lines_df)), keep=["nb_lines"]
    )
    records_df = to_bronze_schema(batch.records).withColumnRenamed(
        "position", "first_line"
    )
    with layer.update() as txn:
        n_rejected = txn.replace_all(
            {CSV_RECORDS: records_df, CORRUPT_RECORDS: batch.unreadable}
        )[CORRUPT_RECORDS]
        (n_parsed,) = txn.read(CSV_RECORDS).agg(zeroifnull(F.sum("nb_lines"))).first()
        if n_parsed + n_rejected != (n_input := lines_df.count()):
            raise IntegrityError(
                f"{CSV_RECORDS.name}: stored {n_parsed + n_rejected} lines of {n_input}"
            )
    return txn


def csv_record_report(staged: Snapshot) -> DataFrame:
    """List the records from `stage_csv_records` (line span, accident number, location) and the rejected lines."""
    line_cols = ["source_file", "first_line", "nb_lines"]
    landed_df = staged.read(CSV_RECORDS).selectExpr(
        *line_cols, "'landed' AS status", "num_acc", "adr", "coordonnees"
    )
    rejected_df = (
        staged.read(CORRUPT_RECORDS)
        .selectExpr("source_file", "position", "1L", "'rejected'")
        .toDF(*line_cols, "status")
    )
    return landed_df.unionByName(rejected_df, allowMissingColumns=True)


def discover_fields(pages_df: DataFrame, layer: Layer) -> DataFrame:
    """Store the saved pages' entries as path/value rows and profile every field path, including undeclared ones."""
    with layer.update() as txn:
        txn.replace(ENTRY_VALUES, flatten_entries(pages_df))
    return profile_fields(txn.read(ENTRY_VALUES))


def read_loaded_after(bronze: Snapshot, watermark: datetime | str | None) -> DataFrame:
    """Read rows loaded after `watermark` (all timestamped rows if None), pruning earlier month partitions."""
    first_month = str(watermark or "")[:7]
    pruned_df = bronze.read_partitions(
        BRONZE, lambda month: month != UNKNOWN_MONTH and month >= first_month
    )
    return pruned_df.filter(is_after("load_timestamp", watermark))


def daily_load_report(bronze: Snapshot, watermark: datetime) -> DataFrame:
    """Report each load day's row count and row ID range, plus its row and accident counts after `watermark`."""
    load_day = col("load_timestamp").cast("date").alias("load_day")
    totals_df = bronze.read(BRONZE).groupBy(load_day)
    totals_df = totals_df.agg(
        *map(
            expr,
            ("count(*) nb_rows", "min(row_id) first_row_id", "max(row_id) last_row_id"),
        )
    )
    new_df = read_loaded_after(bronze, watermark).groupBy(load_day)
    new_df = new_df.agg(
        count("*").alias("nb_new_rows"),
        count_distinct(clean("num_acc")).alias("nb_new_num_acc"),
    )
    return totals_df.join(new_df, "load_day", "left").fillna(
        0, ["nb_new_rows", "nb_new_num_acc"]
    )


def ingest(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Ingest the export into `<target>/bronze`, then reload the dimensions in `<target>/dimensions` from it.

    Returns the row and distinct key counts of Bronze and each dimension, read back from storage.
    """
    inputs = Inputs(spark, source, verify=True)
    bronze = open_bronze(inputs, f"{target}/bronze")
    dimensions = Layer(spark, f"{target}/dimensions")
    land(parquet_export(spark, inputs.path(EXPORT)), inputs.fingerprint(EXPORT), bronze)
    landed_df = bronze.read(LANDED)
    reload_observed_dimensions(landed_df, inputs, dimensions)
    return key_report(
        {LANDED: landed_df, **dimensions.snapshot().read_all(DIMENSIONS)}
    ).drop("nb_dangling")
