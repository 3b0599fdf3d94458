"""Range partitioning without evaluating the input twice."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    from_json,
    get,
    lit,
    percentile_approx,
    when,
)

from roadtoll.session import get_shuffle_partitions

# Target rows per range. The maximum is exceeded only when the shuffle partition count caps the number of ranges.
FEWEST_ROWS, MOST_ROWS = 20_000, 1_000_000
SAMPLED_SHARE = 0.02
QUANTILES_PER_RANGE = 32


def repartition_by_sampled_range(
    df: DataFrame, value: Column, like: DataFrame
) -> DataFrame:
    """Range-partition `df` by a non-null integer `value`, using bounds from a sample of `like`.

    `df.repartitionByRange(value)` samples full rows of `df` itself, which runs the upstream sorts and joins twice.

    Args:
        like: a DataFrame that is cheap to read and has a similar distribution. It only affects partition balance.
    """
    bounds = _compute_range_bounds(
        like.sample(SAMPLED_SHARE, seed=0).select(value.alias("value"))
    )
    bounds_array = from_json(lit(str(bounds)), "array<bigint>")
    with_range = df.withColumns({"_value": value, "_range": lit(0)})
    range_id = col("_range")
    # Binary search for the number of bounds below the value.
    for step in (1 << bit for bit in reversed(range(len(bounds).bit_length()))):
        exceeds_bound = get(bounds_array, range_id + (step - 1)) < col("_value")
        with_range = with_range.withColumn(
            "_range", range_id + when(exceeds_bound, step).otherwise(0)
        )
    return (
        with_range.drop("_value")
        .repartitionById(len(bounds) + 1, range_id)
        .drop("_range")
    )


def _compute_range_bounds(sample: DataFrame) -> list[int]:
    """Compute partition bounds, aiming for an equal number of ranges per core.

    A single pass gives both the number of ranges and the fine-grained quantiles that the bounds are chosen from.
    """
    spark = sample.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    max_ranges = get_shuffle_partitions(spark)
    n_quantiles = QUANTILES_PER_RANGE * max_ranges
    fractions = from_json(
        lit(str([i / n_quantiles for i in range(n_quantiles)])), "array<double>"
    )
    n_sampled, quantiles = sample.agg(
        count("value"), percentile_approx("value", fractions, 2 * n_quantiles)
    ).first()
    estimated_rows = round(n_sampled / SAMPLED_SHARE)
    n_ranges = min(
        (estimated_rows // (n_cores * MOST_ROWS) + 1) * n_cores,
        estimated_rows // FEWEST_ROWS,
        max_ranges,
    )
    if (
        n_sampled
        and spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled").lower()
        == "false"
    ):
        n_ranges = max_ranges
    return [quantiles[i * n_quantiles // n_ranges] for i in range(1, n_ranges)]
