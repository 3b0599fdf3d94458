"""Entry points for every table, analysis, report and job. Each takes a SparkSession and an input directory.

Queries that write output use a new directory under `spark.checkpoint.dir`. To maintain your own warehouse or
change a threshold, call the underlying functions directly.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    "bronze",
    "silver",
    "gold",
    "marts",
    "reports",
    "analyses",
    "quality",
    "models",
)


def catalogue() -> dict[str, Query]:
    """Return the public query functions from all topic modules, keyed by name."""
    modules = (importlib.import_module(f"{__name__}.{topic}") for topic in TOPICS)
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
