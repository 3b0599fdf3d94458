"""Cluster communes into segments by accident profile, to help target prevention."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, collect_list, count, expr, struct

from roadtoll.functions.dates import is_weekend
from roadtoll.functions.risk import is_night
from roadtoll.functions.values import null_as_false
from roadtoll.schemas import Table
from roadtoll.sources.constants import create_literal_df
from roadtoll.sources.inputs import Silver
from roadtoll.tables.casualties import IS_SEVERE, with_casualties
from roadtoll.tables.marts import MIN_ZONE_ACCIDENTS

SHARE_COLUMNS = ("share_severe", "share_night", "share_weekend", "share_built_up")
SEGMENT_CENTRES = Table(
    "segment_centres",
    ", ".join(["segment int", *(f"{column} double" for column in SHARE_COLUMNS)]),
    key=("segment",),
)

# Spark samples the initial centres per partition, so reproducible segments need fixed partitioning as well as a seed.
SEED = 7
TRAINING_PARTITIONS = 4
MAX_ITERATIONS = 100


def build_commune_profiles(silver: Silver, communes: DataFrame) -> DataFrame:
    """Compute the shares of severe, night, weekend and built-up accidents for each commune with enough accidents."""
    flags = (
        col("is_severe"),
        is_night(col("luminosite")),
        is_weekend("date_accident"),
        null_as_false("en_agglomeration"),
    )
    shares = (
        avg(flag.cast("int")).alias(column)
        for column, flag in zip(SHARE_COLUMNS, flags)
    )
    return (
        with_casualties(silver.accidents, silver.usagers, is_severe=IS_SEVERE)
        .groupBy("com_code")
        .agg(count("*").alias("nb_accidents"), *shares)
        .filter(col("nb_accidents") >= MIN_ZONE_ACCIDENTS)
        .join(communes.select("com_code"), "com_code")
    )


def fit_segment_centres(profiles: DataFrame, n_segments: int = 5) -> DataFrame:
    """Fit up to `n_segments` cluster centres with k-means. The result is deterministic for the same profiles."""
    centres = []
    if not profiles.isEmpty():
        repartitioned = profiles.repartition(
            TRAINING_PARTITIONS, "com_code"
        ).sortWithinPartitions("com_code")
        features = repartitioned.select(
            array_to_vector(array(*SHARE_COLUMNS)).alias("features")
        )
        # Only the row solver handles having fewer distinct profiles than segments.
        centres = (
            KMeans(k=n_segments, seed=SEED, maxIter=MAX_ITERATIONS, solver="row")
            .fit(features)
            .clusterCenters()
        )
    centre_rows = (
        (segment, *centre)
        for segment, centre in enumerate(sorted(c.tolist() for c in centres))
    )
    return create_literal_df(profiles.sparkSession, centre_rows, SEGMENT_CENTRES.ddl)


def assign_segments(profiles: DataFrame, centres: DataFrame) -> DataFrame:
    """Add the `segment` whose centre is nearest to each profile."""
    squared_distance = " + ".join(
        f"pow({column} - centre.{column}, 2)" for column in SHARE_COLUMNS
    )
    nearest = expr(
        f"array_min(transform(centres, centre -> ({squared_distance}, centre.segment AS segment))).segment"
    )
    all_centres = centres.agg(collect_list(struct("*"))).scalar()
    return (
        profiles.withColumn("centres", all_centres)
        .withColumn("segment", nearest)
        .drop("centres")
    )
