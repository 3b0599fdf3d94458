"""Helpers for building the Spark session, reading its limits and running actions concurrently."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# These settings don't affect results. Master, memory and shuffle partitions are left to the cluster config.
SPARK_CONFIG = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Without this, Spark averages block sizes above 2,000 shuffle partitions and can no longer detect skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Prefer a shuffled hash join to a sort-merge join when every build-side partition is within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE_STORE,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}
# The in-memory size can exceed Spark's file-based estimate by this factor.
_SIZE_ESTIMATE_ERROR_FACTOR = 64
# Approximate in-memory size of a number, a short key or a row header.
_FIELD_BYTES = 16


def session_builder(app_name: str = "roadtoll") -> SparkSession.Builder:
    return SparkSession.builder.appName(app_name).config(map=SPARK_CONFIG)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for `df` is within the session's broadcast threshold."""
    return _estimate_size_bytes(df) <= _get_broadcast_threshold(df.sparkSession)


def is_broadcastable(df: DataFrame) -> bool:
    """Like `estimate_fits_broadcast`, but fall back to a row count when the estimate is inconclusive.

    The estimate is the compressed file size, apportioned to columns by data type, so millions of keys from a wide
    table can be estimated at a few megabytes. Spark's planner uses the same estimate, so join with a `merge` hint
    when this returns False.
    """
    threshold = _get_broadcast_threshold(df.sparkSession)
    estimate = _estimate_size_bytes(df)
    if estimate > threshold:
        return False
    return (
        estimate * _SIZE_ESTIMATE_ERROR_FACTOR <= threshold
        or df.count() * (len(df.columns) + 1) * _FIELD_BYTES <= threshold
    )


def _get_broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def _estimate_size_bytes(df: DataFrame) -> int:
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


@contextmanager
def setting(spark: SparkSession, key: str, value: int | str) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]], max_workers: int = 32
) -> list[T]:
    """Run independent Spark actions concurrently so that straggler tasks don't leave the cluster idle.

    All actions finish before the first failure is raised.
    """
    actions = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = [pool.submit(action) for action in actions]
    return [future.result() for future in futures]
