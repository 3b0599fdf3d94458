"""Approximate metrics from mergeable sketches, for aggregates that are too expensive to maintain exactly."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
)

from roadtoll.functions.text import clean
from roadtoll.schemas import Table
from roadtoll.sources.constants import create_literal_df

DISTINCT_SKETCHES = Table(
    "distinct_sketches",
    "column_name string, load_year string, nb_values bigint, sketch binary",
    key=("column_name", "load_year"),
)
SKETCHED_COLUMNS = ("num_acc", "com_code", "adr")
# 2^14 HyperLogLog registers give a standard error of about 0.8%.
SKETCH_PRECISION = 14

DELAY_PERCENTILES = (50, 75, 95)
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000


def distinct_sketches(
    bronze: DataFrame, columns: Sequence[str] = SKETCHED_COLUMNS
) -> DataFrame:
    """Build a HyperLogLog sketch of each column's cleaned values per load year."""
    load_year = expr("coalesce(string(year(load_timestamp)), 'unknown') AS load_year")
    sketch_aggs = (
        expr(
            f"(count({column}) AS nb_values, hll_sketch_agg({column}, {SKETCH_PRECISION}) AS sketch) AS {column}"
        )
        for column in columns
    )
    return (
        bronze.select(load_year, *(clean(column).alias(column) for column in columns))
        .groupBy("load_year")
        .agg(*sketch_aggs)
        .unpivot("load_year", list(columns), "column_name", "summary")
        .select("column_name", "load_year", "summary.*")
    )


def estimate_distinct_counts(
    sketches: DataFrame, columns: Sequence[str] = SKETCHED_COLUMNS
) -> DataFrame:
    """Estimate each column's distinct count per load year and across 'all' years, using only the sketches.

    Sketches from later loads can simply be appended, since sketches for the same year are merged here.
    """
    default_rows = ((column, "all", 0, None) for column in columns)
    return (
        sketches.withColumn("load_year", expr("explode(array(load_year, 'all'))"))
        .unionByName(
            create_literal_df(
                sketches.sparkSession, default_rows, DISTINCT_SKETCHES.ddl
            )
        )
        .groupBy("column_name", "load_year")
        .agg(
            F.sum("nb_values").alias("nb_values"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_distinct"),
        )
    )


def load_delay_quantiles(accidents: DataFrame) -> DataFrame:
    """Compute approximate quantiles and the exact maximum of the Silver load delay in days, per department."""
    quantiles = percentile_approx(
        "delay", [p / 100 for p in DELAY_PERCENTILES], QUANTILE_ACCURACY
    )
    quantile_exprs = (
        f"quantiles[{index}] AS delay_p{p}" for index, p in enumerate(DELAY_PERCENTILES)
    )
    return (
        accidents.filter("date_chargement IS NOT NULL")
        .withColumn(
            "delay", expr("datediff(CAST(date_chargement AS date), date_accident)")
        )
        .groupBy("departement_code")
        .agg(
            count("*").alias("nb_accidents"),
            quantiles.alias("quantiles"),
            F.max("delay").alias("max_delay"),
        )
        .selectExpr("departement_code", "nb_accidents", *quantile_exprs, "max_delay")
    )
