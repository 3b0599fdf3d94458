"""Read file streams and commit each micro-batch as one version of a layer."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import desc, lit
from pyspark.sql.streaming import StreamingQuery

from roadtoll.functions.values import sum_columns
from roadtoll.operators.dedup import deduplicate_by_key
from roadtoll.schemas import Table
from roadtoll.sources.layer import Layer, Snapshot, Transaction

BATCHES_PER_COMPACTION = 100


def read_file_stream(
    spark: SparkSession,
    table: Table,
    input_path: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a folder using the table's declared schema."""
    reader = spark.readStream.schema(table.ddl)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(input_path)


def start(
    stream_df: DataFrame,
    output_mode: str,
    write_batch: Callable[[DataFrame, int, Transaction], None],
    name: str,
    layer: Layer,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query that writes each batch exactly once, at `trigger_interval` or else with `availableNow`.

    The batch ID is committed together with the output of `write_batch`, so a batch that Spark replays after a
    restart is detected. The checkpoint is stored inside the layer, so the two are kept or lost together.
    """
    last_batch_key = f"last_batch_of_{name}"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= layer.snapshot().notes.get(last_batch_key, -1):
            # The batch is already committed, but it must still be evaluated for the streaming state to advance.
            batch_df.write.format("noop").mode("append").save()
            return
        with layer.update() as transaction:
            write_batch(batch_df, batch_id, transaction)
            transaction.notes[last_batch_key] = batch_id

    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{layer.path}/checkpoints/{name}")
        .trigger(
            **(
                {"processingTime": trigger_interval}
                if trigger_interval
                else {"availableNow": True}
            )
        )
        .foreachBatch(commit_batch)
        .start()
    )


def accumulate_each_batch(
    stream_df: DataFrame,
    aggregate_batch: Callable[[DataFrame], DataFrame],
    table: Table,
    layer: Layer,
    trigger_interval: str | None,
    **derived_cols: Column,
) -> StreamingQuery:
    """Add the sums from `aggregate_batch` to the stored running totals by key, and recompute the derived columns.

    Intended for reports whose size is bounded by the date range. The stored table is the stream's only state, so
    each batch is aggregated at the session's full parallelism while the report remains a single file.
    """

    def write_batch(
        batch_df: DataFrame, _batch_id: int, transaction: Transaction
    ) -> None:
        batch_totals_df = aggregate_batch(batch_df)
        combined_df = batch_totals_df.unionByName(
            transaction.read(table).select(*batch_totals_df.columns)
        )
        totals_df = combined_df.groupBy(*table.key).agg(
            *sum_columns(*batch_totals_df.drop(*table.key).columns)
        )
        # Without this extra shuffle, the single writer task would also run the entire final aggregation.
        transaction.replace(table, totals_df.withColumns(derived_cols).repartition(1))

    return start(stream_df, "append", write_batch, table.name, layer, trigger_interval)


def upsert_each_batch(
    totals_df: DataFrame, table: Table, layer: Layer, trigger_interval: str | None
) -> StreamingQuery:
    """Upsert only the changed rows of a streaming aggregation. Read the table with `read_latest_rows`.

    Changed rows are appended and supersede their earlier versions (merge-on-read), so write cost depends on batch
    size rather than table size. Periodic compaction removes the superseded versions.
    """
    versioned_table = _with_batch_id(table)

    def write_batch(
        batch_df: DataFrame, batch_id: int, transaction: Transaction
    ) -> None:
        transaction.append(
            versioned_table, batch_df.withColumn("batch_id", lit(batch_id))
        )
        if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
            transaction.replace(
                versioned_table, _deduplicate_by_latest_batch(transaction, table)
            )

    return start(totals_df, "update", write_batch, table.name, layer, trigger_interval)


def read_latest_rows(layer: Layer, table: Table) -> DataFrame:
    """Return the latest row for each key of a table maintained by `upsert_each_batch`."""
    return _deduplicate_by_latest_batch(layer.snapshot(), table).drop("batch_id")


def _with_batch_id(table: Table) -> Table:
    return table.extended("batch_id bigint")


def _deduplicate_by_latest_batch(snapshot: Snapshot, table: Table) -> DataFrame:
    return deduplicate_by_key(
        snapshot.read(_with_batch_id(table)), table.key, [desc("batch_id")]
    )
