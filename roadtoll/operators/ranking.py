"""Top-N ranking."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number


def top_n(
    df: DataFrame, n: int, order_by: Sequence[Column | str], per: Sequence[str] = ()
) -> DataFrame:
    """Return the top `n` rows according to `order_by`, overall or `per` group, with a 1-based rank in `rang`.

    Each task emits only its local top `n` rows per group.
    """
    rank = row_number().over(Window.partitionBy(*per).orderBy(*order_by))
    return df.withColumn("rang", rank).filter(col("rang") <= n)
