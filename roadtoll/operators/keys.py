"""Gap-free surrogate keys, generated without moving all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, row_number, xxhash64

from roadtoll.session import get_shuffle_partitions

BLOCKS_PER_PARTITION = 16


def with_dense_id(
    df: DataFrame,
    id_col: str,
    key: Sequence[str],
    *,
    after: int = 0,
    block: Column | None = None,
) -> DataFrame:
    """Add consecutive ids starting at `after + 1` as the first column.

    Rows are partitioned into blocks. Each block is numbered independently in `key` order, then offset by
    the total size of the preceding blocks; only the block sizes go to a single partition. Ids depend only
    on the data, so they are stable across task retries.

    Args:
        df: must be deterministic, since block sizes are computed in a separate pass.
        key: columns that uniquely identify a row.
        block: defaults to a hash of the key, which gives balanced blocks and ids in no particular order.
            An expression that is non-decreasing in the key gives ids in key order.
    """
    with_block = df.withColumn(
        "_block", _hashed_block(df, key) if block is None else block
    )
    offsets = (
        with_block.groupBy("_block")
        .count()
        .selectExpr("_block", "sum(count) OVER (ORDER BY _block) - count AS _offset")
    )
    return (
        with_block.withColumn(
            "_rank", row_number().over(Window.partitionBy("_block").orderBy(*key))
        )
        .join(offsets, "_block", "left")
        .selectExpr(f"{after} + _offset + _rank AS `{id_col}`", "*")
        .drop("_block", "_rank", "_offset")
    )


def with_id_ranges(df: DataFrame, key: Sequence[str], **sizes: Column) -> DataFrame:
    """Allocate each row a contiguous id range for each of `sizes`, without gaps and in no particular order.

    Each keyword names a new column holding the range's zero-based offset. Rows are partitioned as in `with_dense_id`.
    """
    with_block = df.withColumn("_block", _hashed_block(df, key))
    totals = with_block.groupBy("_block").agg(
        *(F.sum(size).alias(f"_{name}") for name, size in sizes.items())
    )
    offset_exprs = (
        f"sum(_{name}) OVER (ORDER BY _block) - _{name} AS _{name}" for name in sizes
    )
    window = (
        Window.partitionBy("_block")
        .orderBy(*key)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        with_block.withColumns(
            {name: F.sum(size).over(window) - size for name, size in sizes.items()}
        )
        .join(totals.selectExpr("_block", *offset_exprs), "_block", "left")
        .selectExpr(*df.columns, *(f"_{name} + {name} AS {name}" for name in sizes))
    )


def _hashed_block(df: DataFrame, key: Sequence[str]) -> Column:
    return pmod(
        xxhash64(*key),
        lit(BLOCKS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)),
    )


def with_lookup_id(df: DataFrame, id_col: str, key: Sequence[str]) -> DataFrame:
    """Number the rows of a lookup table from 1 in key order. Uses a single partition, so the input must be bounded."""
    return df.select(row_number().over(Window.orderBy(*key)).alias(id_col), "*")


def highest(df: DataFrame, id_col: str) -> int:
    """Return the maximum id in use, or 0 for an empty table. New ids start after this value."""
    return df.agg(F.max(id_col)).first()[0] or 0
