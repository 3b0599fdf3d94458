"""DataFrames built from driver-side literals, such as a list of rules or a job report."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Embed `rows` as a literal in the query plan. Unlike `createDataFrame`, this needs no Python workers."""
    columns = [column.split()[0] for column in ddl.split(",")]
    rows_json = json.dumps(
        [dict(zip(columns, row, strict=True)) for row in rows], default=str
    )
    return spark.range(0, 1, numPartitions=1).select(
        inline(from_json(lit(rows_json), f"array<struct<{ddl}>>"))
    )
