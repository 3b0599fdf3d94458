"""Bronze layer: every ingested record, stored as strings in arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, localtimestamp

from roadtoll.operators.keys import with_dense_id
from roadtoll.schemas import BRONZE_TEXT_COLUMNS, LANDED, SOURCE_COLUMN_NAMES
from roadtoll.sources.deliveries import IngestBatch


def to_bronze_schema(df: DataFrame) -> DataFrame:
    """Rename source columns to their Bronze names and add missing columns as nulls. Values are unchanged."""
    df = df.withColumnsRenamed(
        {
            source_name: bronze_name
            for bronze_name, source_name in SOURCE_COLUMN_NAMES.items()
        }
    )
    return df.withColumns(
        dict.fromkeys(set(BRONZE_TEXT_COLUMNS) - set(df.columns), lit(None))
    )


def build_landed_rows(batch: IngestBatch, after_row_id: int) -> DataFrame:
    """Convert an ingest batch to the Bronze schema, adding row IDs in arrival order and a load timestamp."""
    numbered_df = with_dense_id(
        batch.records, "row_id", batch.order, after=after_row_id, block=batch.block
    )
    return LANDED.conform(
        to_bronze_schema(numbered_df).withColumn("load_timestamp", localtimestamp())
    )
