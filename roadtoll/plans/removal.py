"""Delete accidents from stored tables using copy-on-write, rewriting only the affected files."""

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, lit

from roadtoll.operators.bitmaps import flag_rows, origin
from roadtoll.operators.joins import join_to_parents
from roadtoll.operators.membership import KeyFilter, filter_by_keys
from roadtoll.schemas import Table
from roadtoll.session import run_concurrently, is_broadcastable, setting
from roadtoll.sources.layer import Transaction
from roadtoll.sources.scratch import materialized

_ROW, _IS_REMOVED = "_row", "_is_removed"


def filter_by_accidents(table: Table, df: DataFrame, accidents: DataFrame) -> DataFrame:
    """Filter a table's rows to those whose `num_acc` appears in `accidents`."""
    return filter_by_keys(df, accidents, "num_acc", spread_by=table.key[-1])


def remove_accidents(
    accidents: DataFrame, tables: Sequence[Table], update: Transaction
) -> None:
    """Delete all rows for the given accidents, rewriting only the files that contain them.

    Rows are located by accident number alone and deleted by file position. Each file is copied in a single pass
    in its original order, and retained rows are never shuffled, regardless of how many accidents are deleted.

    Args:
        accidents: the `num_acc` values to delete. This DataFrame is evaluated multiple times.
    """
    spark = update.spark
    stored_tables = [table for table in tables if update.locations(table)]
    if not stored_tables:
        return
    with ExitStack() as stack:

        def materialize_scoped(df: DataFrame) -> DataFrame:
            return stack.enter_context(materialized(df))

        positions_df = materialize_scoped(
            _locate_rows(
                accidents.select("num_acc"), stored_tables, update, materialize_scoped
            )
        )
        files_by_table = dict(
            positions_df.groupBy("table_name").agg(collect_set("file_name")).collect()
        )

        def drop_deleted_rows(table: Table, df: DataFrame) -> list[DataFrame]:
            deletes_df = positions_df.filter(
                col("table_name") == table.name
            ).withColumn(_IS_REMOVED, lit(True))
            flagged_parts = flag_rows(
                _with_row_index(df), deletes_df, _ROW, [_IS_REMOVED], materialize_scoped
            )
            retained_parts = [part.filter(~col(_IS_REMOVED)) for part in flagged_parts]
            if table.partition_by in table.columns:
                # Otherwise the writer sorts by the partition column only, which may not preserve row order.
                return [
                    part.sortWithinPartitions(table.partition_by, _ROW)
                    for part in retained_parts
                ]
            return retained_parts

        def delete_from_table(table: Table) -> None:
            update.rewrite_files(
                table,
                set(files_by_table[table.name]),
                partial(drop_deleted_rows, table),
            )

        # Use one task per file. Combining files would widen the min/max ranges that data skipping relies on.
        with setting(
            spark,
            "spark.sql.files.openCostInBytes",
            spark.conf.get("spark.sql.files.maxPartitionBytes"),
        ):
            run_concurrently(
                spark,
                (
                    partial(delete_from_table, table)
                    for table in stored_tables
                    if table.name in files_by_table
                ),
            )


def _with_row_index(df: DataFrame) -> DataFrame:
    return df.withColumn(_ROW, col("_metadata.row_index"))


def _locate_rows(
    keys_df: DataFrame,
    tables: Sequence[Table],
    update: Transaction,
    materialize_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the `table_name`, `file_name` and position of rows matching `keys_df`. All tables share one key filter."""

    def read_row_positions(table: Table) -> DataFrame:
        df = _with_row_index(update.read(table))
        table_name_col = lit(table.name).alias("table_name")
        return df.select(
            "num_acc", table_name_col, "_metadata.file_name", origin(df, _ROW), _ROW
        )

    candidates_df = reduce(DataFrame.union, map(read_row_positions, tables)).filter(
        KeyFilter(keys_df, "num_acc").may_hold("num_acc")
    )
    if is_broadcastable(keys_df):
        return candidates_df.join(keys_df, "num_acc", "left_semi")
    return join_to_parents(
        materialize_fn(candidates_df),
        keys_df,
        ["num_acc"],
        "left_semi",
        spread_by=_ROW,
        many_parents=True,
    )
