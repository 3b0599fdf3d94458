"""Row counts and other metrics collected with Spark observations, without an extra scan."""

from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import count

# Takes a DataFrame, a pipeline step name and additional aggregates, and returns the same rows.
MetricObserver = Callable[..., DataFrame]


def unmetered(rows: DataFrame, _step: str, **_measures: Column) -> DataFrame:
    return rows


class MetricsCollector:
    """A `MetricObserver` that stores its metrics. They are available once the observed rows have been written.

    Spark counts each task in a job's final stage once, even if it is retried. Upstream of a shuffle, a task rerun
    after executor loss is counted again, so don't base decisions on metrics observed there.
    """

    def __init__(self):
        self._observations: dict[str, list[Observation]] = defaultdict(list)

    def __call__(self, rows: DataFrame, step: str, **metrics: Column) -> DataFrame:
        self._observations[step].append(observation := Observation())
        metrics = {"nb_rows": count("*"), **metrics}
        return rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )

    def readings(self, step: str, metric: str) -> list:
        """Return the metric's value from each observation of `step`, skipping missing and null values."""
        values = (
            observation.get.get(metric) for observation in self._observations[step]
        )
        return [value for value in values if value is not None]

    def total(self, step: str, metric: str = "nb_rows") -> int:
        return sum(self.readings(step, metric))
