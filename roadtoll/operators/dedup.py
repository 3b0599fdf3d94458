"""Deterministic deduplication."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import row_number


def deduplicate_by_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the first row per key according to `order_by`. Null key values are treated as equal.

    Spark plans this as a window group limit before and after the shuffle, so each input split shuffles at
    most one row per key, regardless of the number of duplicates.
    """
    rank = row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")
