"""Split the Silver tables into loads by accident load timestamp."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from roadtoll.functions.dates import is_before
from roadtoll.operators.joins import join_to_parents
from roadtoll.schemas import Table
from roadtoll.session import run_concurrently, is_broadcastable
from roadtoll.sources.inputs import Silver
from roadtoll.sources.scratch import materialize

_LOAD_COLUMN = "_load"


def split_by_load_time(silver: Silver, cutoffs: Sequence[datetime]) -> list[Silver]:
    """Split accidents and their child rows into one load before the first cutoff and one starting at each cutoff.

    Every row is in exactly one load. Orphan rows go in the first, and accidents with a null load time in the last.
    Each table is joined to the load assignments once and materialized, so rereading a load does not repeat a shuffle.
    """
    if not cutoffs:
        return [silver]
    load_index = sum(
        (~is_before("date_chargement", cutoff)).cast("int") for cutoff in cutoffs
    )
    later_loads = materialize(
        silver.accidents.filter(load_index > 0)
        .groupBy("num_acc")
        .agg(F.max(load_index).alias(_LOAD_COLUMN))
    )

    def with_load_index(table: Table, df: DataFrame) -> DataFrame:
        joined = join_to_parents(
            df,
            later_loads,
            ["num_acc"],
            "left",
            spread_by=table.key[-1],
            many_parents=exceeds_broadcast_limit,
        )
        return materialize(
            joined.select(*df.columns, zeroifnull(_LOAD_COLUMN).alias(_LOAD_COLUMN))
        )

    exceeds_broadcast_limit = not is_broadcastable(later_loads)
    tables = run_concurrently(
        later_loads.sparkSession,
        (partial(with_load_index, *entry) for entry in silver.by_table().items()),
    )
    return [
        Silver.of(
            *(df.filter(col(_LOAD_COLUMN) == index).drop(_LOAD_COLUMN) for df in tables)
        )
        for index in range(len(cutoffs) + 1)
    ]
