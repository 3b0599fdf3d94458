"""Stream Bronze files into Silver as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from roadtoll.operators.codebook import Codebook
from roadtoll.plans.silver import append_deliveries
from roadtoll.schemas import ACCIDENTS, QUARANTINE, SILVER_TABLES
from roadtoll.sources.layer import Layer, Transaction
from roadtoll.streaming.runner import start


def stream_to_silver(
    bronze: DataFrame,
    codebook: Codebook,
    layer: Layer,
    trigger_interval: str | None = None,
    *,
    accidents_only: bool = False
) -> StreamingQuery:
    """Insert the first occurrence of each accident in a Bronze stream, and quarantine all other rows.

    If files arrive in `row_id` order, the result matches a full refresh. Duplicates can arrive arbitrarily late,
    so no watermark could bound the deduplication state; rows are deduplicated against the stored tables instead.
    The small folders written by each batch are compacted periodically.
    """
    tables = (ACCIDENTS,) if accidents_only else SILVER_TABLES

    def write_batch(
        batch_df: DataFrame, _batch_id: int, transaction: Transaction
    ) -> None:
        append_deliveries(batch_df, codebook, transaction, tables)
        for table in (*tables, QUARANTINE):
            transaction.compact(table)

    return start(bronze, "append", write_batch, "silver", layer, trigger_interval)
