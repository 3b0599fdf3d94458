"""Fact table file layout, optimized for data skipping by commune, date range or accident number.

Within each year, rows are clustered along a Hilbert curve over date and commune. Each row group then has narrow
min/max ranges for both `date_id` and `geo_id`, which Parquet uses for pruning. These two accident keys are
denormalized onto vehicles and persons, so one filter prunes all three fact tables. Accident numbers are not
clustered, so lookups use a Bloom filter in each row group.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    zeroifnull,
)

from roadtoll.functions.dates import date_key
from roadtoll.operators.curves import GRID_SIZE, hilbert_index
from roadtoll.operators.joins import join_to_parents
from roadtoll.operators.ranges import repartition_by_sampled_range
from roadtoll.schemas import (
    DIM_GEOGRAPHIE,
    FAIT_ACCIDENTS,
    FAIT_USAGERS,
    FAIT_VEHICULES,
    Table,
)
from roadtoll.sources.layer import Snapshot
from roadtoll.tables.facts import read_accidents_between

# Table definitions used to write each fact. The base definitions can read the same files.
CLUSTERED = {
    FAIT_ACCIDENTS: replace(FAIT_ACCIDENTS, searched_by="num_acc"),
    FAIT_VEHICULES: FAIT_VEHICULES.extended(
        "date_id int, geo_id int", searched_by="num_acc"
    ),
    FAIT_USAGERS: FAIT_USAGERS.extended(
        "date_id int, geo_id int", searched_by="num_acc"
    ),
}
# Layer metadata key, present as long as every vehicle and person has the current date and commune of its accident.
FACTS_CONSISTENT_KEY = "facts_agree"
# Treat every month as 31 days to preserve date order without calendar arithmetic.
_DAY_SLOTS_PER_YEAR = 12 * 31
# Salt buckets: rows with the same date and commune can be spread across this many tasks.
_NUM_BUCKETS = 256


def clustered(
    table: Table, df: DataFrame, max_geo_id: int, places: DataFrame | None = None
) -> DataFrame:
    """Range-partition and sort by year and Hilbert index. The key breaks ties, so even one accident can span tasks.

    Args:
        places: the rows' `date_id` and `geo_id` from a table that is cheaper to sample, so `df` is computed only once.
    """
    day_coord = expr(
        f"(pmod(date_id DIV 100, 100) * 31 + pmod(date_id, 100) - 32) * {GRID_SIZE} DIV {_DAY_SLOTS_PER_YEAR}"
    )
    geo_coord = expr(f"bigint(geo_id) * {GRID_SIZE} DIV {max_geo_id + 1}")
    grid_coords = (
        pmod(zeroifnull(coord), lit(GRID_SIZE)) for coord in (day_coord, geo_coord)
    )
    cluster_key = expr("date_id DIV 10000") * GRID_SIZE**2 + hilbert_index(*grid_coords)
    keyed_df = df.withColumn("_place", cluster_key)
    sort_cols = ["_place", *table.key]
    if places is None:
        partitioned = keyed_df.repartitionByRange(*sort_cols)
    else:
        sample_source = places.select(
            cluster_key.alias("_place"),
            *(monotonically_increasing_id().alias(key) for key in table.key),
        )
        partitioned = repartition_by_sampled_range(
            keyed_df,
            zeroifnull("_place") * _NUM_BUCKETS
            + pmod(F.hash(*table.key), lit(_NUM_BUCKETS)),
            sample_source,
        )
    return partitioned.sortWithinPartitions(
        *filter(None, [table.partition_by]), *sort_cols
    )


def count_loads_to_skip(sizes: Sequence[int]) -> int:
    """Return how many leading loads to exclude from compaction. The rest are merged with the last load.

    A load is skipped if it is larger than all later loads combined. This bounds the load count by the bit length of
    the total size, and a large load is rewritten only once at least as many rows have been loaded after it.
    """
    remaining_size = sum(sizes)
    for index, size in enumerate(sizes[:-1]):
        remaining_size -= size
        if size <= remaining_size:
            return index
    return len(sizes[:-1])


@dataclass(frozen=True)
class AccidentFilter:
    """Filter for accidents that match all given conditions. Both `period` bounds are inclusive."""

    com_code: str | None = None
    period: tuple[date, date] | None = None
    numbers: Sequence[str] | None = None

    def read(self, gold: Snapshot) -> dict[Table, DataFrame]:
        """Read the matching rows from all three fact tables. All predicates are pushed down to the scans."""
        predicate = lit(True)
        if self.com_code is not None:
            commune = (
                gold.read(DIM_GEOGRAPHIE)
                .filter(col("com_code") == self.com_code)
                .first()
            )
            predicate &= col("geo_id") == commune.geo_id if commune else lit(False)
        if self.period is not None:
            predicate &= col("date_id").between(
                *(date_key(lit(bound)) for bound in self.period)
            )
        if self.numbers is not None:
            predicate &= col("num_acc").isin(list(self.numbers))

        accidents = gold.read(FAIT_ACCIDENTS).filter(predicate)
        results = {
            FAIT_ACCIDENTS: (
                read_accidents_between(accidents, *self.period)
                if self.period
                else accidents
            )
        }
        for table in (FAIT_VEHICULES, FAIT_USAGERS):
            if gold.notes.get(FACTS_CONSISTENT_KEY):
                df = gold.read(CLUSTERED[table]).filter(predicate)
            else:
                accident_ids = results[FAIT_ACCIDENTS].selectExpr(
                    "accident_id AS accident_fk"
                )
                df = join_to_parents(
                    gold.read(table),
                    accident_ids,
                    ["accident_fk"],
                    "left_semi",
                    spread_by=table.key[0],
                )
            results[table] = df.select(*table.columns)
        return results
