"""Capture the plans and metrics of the queries run in a block from Spark's SQL status store."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession


class ExecutedPlan(NamedTuple):
    """The operators of a final physical plan, as (description, row counts by metric name) pairs."""

    operators: list[tuple[str, dict[str, int]]]

    def matching(self, pattern: str) -> list[str]:
        return [
            description
            for description, _ in self.operators
            if re.search(pattern, description)
        ]

    def shuffled_rows(self, pattern: str = "") -> list[int]:
        exchanges = (
            metrics
            for description, metrics in self.operators
            if re.match(f"Exchange .*{pattern}", description)
        )
        return [metrics.get("shuffle records written", 0) for metrics in exchanges]

    def broadcast_rows(self) -> list[int]:
        broadcasts = (
            metrics
            for description, metrics in self.operators
            if description.startswith("BroadcastExchange")
        )
        return [metrics.get("number of output rows", 0) for metrics in broadcasts]

    def scanned_rows(self, pattern: str = "") -> list[int]:
        scans = (
            metrics
            for description, metrics in self.operators
            if re.match(f"FileScan .*{pattern}", description)
        )
        return [metrics.get("number of output rows", 0) for metrics in scans]


@contextmanager
def recorded(spark: SparkSession) -> Iterator[list[ExecutedPlan]]:
    """Yield a list that is populated with the block's executed plans when the block exits."""
    store = spark._jsparkSession.sharedState().statusStore()
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters

    def get_latest_id() -> int:
        spark.range(1).collect()
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return store.executionsList(store.executionsCount() - 1, 1).head().executionId()

    def load_plan(execution_id: int) -> ExecutedPlan:
        raw_metrics = store.executionMetrics(execution_id).mkString("\0")
        counts = {
            int(key): int(n.replace(",", ""))
            for key, n in re.findall(r"(\d+) -> ([\d,]+)(?=\0|$)", raw_metrics)
        }
        operators = []
        for node in as_java.asJava(store.planGraph(execution_id).allNodes()):
            metrics = re.findall(
                r"SQLPlanMetric\(([^,]*),(\d+),sum\)", node.metrics().mkString()
            )
            operators.append(
                (node.desc(), {name: counts.get(int(key), 0) for name, key in metrics})
            )
        return ExecutedPlan(operators)

    plans, start_id = [], get_latest_id()
    yield plans
    plans += [
        load_plan(i)
        for i in range(start_id + 1, get_latest_id())
        if store.execution(i).isDefined()
    ]
