"""Silver tables bucketed by accident, so they can be joined and aggregated per accident without a shuffle.

All four tables are bucketed identically on `num_acc`, with one sorted file per bucket. Each bucket is read by a single
task, so an accident with very many rows would cause a straggler. These skewed ("crowded") accidents are stored in full
in unbucketed tables, along with rows whose `num_acc` is null. Per-accident computations run on each part separately.

Each incremental load gets its own set of bucketed tables, called a generation. Accidents retracted from a generation
are recorded as tombstones in an identically bucketed table and filtered out on read, so neither a load nor a
correction rewrites the bulk of the copy.

The layer metadata records the file locations and bucket counts. Each session registers the tables in its own catalog,
so no persistent metastore is required.
"""

import hashlib
import math
from collections.abc import Callable
from dataclasses import replace
from functools import partial, reduce
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from roadtoll.errors import IntegrityError, RebuildNeededError
from roadtoll.operators.joins import ParentJoin, join_in_buckets, join_to_parents
from roadtoll.operators.membership import split_exact_by_keys
from roadtoll.plans.corrections import get_changes_since
from roadtoll.plans.removal import remove_accidents, filter_by_accidents
from roadtoll.quality.integrity import row_counts
from roadtoll.schemas import ACCIDENTS, SILVER_TABLES, SILVER_TO_STORED, Table
from roadtoll.session import run_concurrently, get_shuffle_partitions
from roadtoll.sources.files import Folder
from roadtoll.sources.inputs import Silver
from roadtoll.sources.layer import Layer, Snapshot, Transaction
from roadtoll.sources.scratch import materialize
from roadtoll.tables.layout import count_loads_to_skip

BUCKETED, CROWDED = (
    {
        table: replace(stored, name=f"{prefix}_{table.name}")
        for table, stored in SILVER_TO_STORED.items()
    }
    for prefix in ("bucketed", "crowded")
)
RETRACTED = Table("bucketed_retractions", "num_acc string")

# Layer metadata keys.
N_BUCKETS = "n_buckets"
GENERATIONS = "generations"
SILVER_VERSION = "silver_version"


class Generation(NamedTuple):
    """Four bucketed tables written together, plus the path to the tombstones of their retracted accidents."""

    folder: str
    n_buckets: int
    n_accidents: int = 0
    retractions: str | None = None
    n_retracted: int = 0

    @property
    def n_standing(self) -> int:
        return self.n_accidents - self.n_retracted

    def read(self, spark: SparkSession) -> Silver:
        """Read the active (non-retracted) rows, preserving their bucketing."""

        def read_active_rows(table: Table) -> DataFrame:
            df = _read_buckets(
                spark, BUCKETED[table], f"{self.folder}/{table.name}", self.n_buckets
            )
            return (
                df.join(self.retracted(spark), "num_acc", "left_anti")
                if self.retractions
                else df
            )

        return Silver(
            lambda table: read_active_rows(table).select(*BUCKETED[table].columns)
        )

    def retracted(self, spark: SparkSession) -> DataFrame:
        if not self.retractions:
            return RETRACTED.empty(spark)
        return _read_buckets(spark, RETRACTED, self.retractions, self.n_buckets)


class ColocatedSilver:
    """A colocated layer snapshot. Each accident is stored entirely in `crowded` or in one generation of `bucketed`."""

    def __init__(self, snapshot: Snapshot):
        self.generations = _get_generations(snapshot)
        self.bucketed = [
            generation.read(snapshot.spark) for generation in self.generations
        ]
        self.crowded = Silver(lambda table: snapshot.read(CROWDED[table]))

    def per_accident(
        self, transform: Callable[[Silver, ParentJoin], DataFrame]
    ) -> DataFrame:
        """Apply `transform` to each part of Silver with the appropriate join strategy, and union the results.

        Each output row of `transform` must depend on a single accident.
        """
        results = [
            transform(generation, join_in_buckets) for generation in self.bucketed
        ]
        return reduce(
            DataFrame.unionByName, [*results, transform(self.crowded, join_to_parents)]
        )


def colocate(
    silver: Silver,
    layer: Layer,
    n_buckets: int | None = None,
    crowded_from: int = 200,
    **notes: Any,
) -> ColocatedSilver:
    """Overwrite the layer's tables with a bucketed copy of `silver`, shuffling once so that readers don't have to.

    Args:
        n_buckets: defaults to the number of shuffle partitions.
        crowded_from: skew threshold. Accidents with at least this many vehicles and persons combined are not bucketed.

    Raises:
        IntegrityError: if a table's bucketed and unbucketed row counts, read back, don't sum to its source count.
    """
    with layer.update() as txn:
        txn.notes = {
            N_BUCKETS: n_buckets or get_shuffle_partitions(layer.spark),
            **notes,
        }
        txn.notes[GENERATIONS] = [
            _store(silver, layer, txn.notes[N_BUCKETS], crowded_from, txn.replace)
        ]
    return ColocatedSilver(txn)


def update_colocated(
    added: Silver,
    layer: Layer,
    retracted: DataFrame | None = None,
    crowded_from: int = 200,
    **notes: Any,
) -> ColocatedSilver:
    """Atomically retract and add accidents in the colocated copy.

    Recent generations are compacted into the new one unless they are much larger than it, as is any generation whose
    accidents are mostly retracted. Its bucket count is proportional to its share of accidents, to avoid small files.

    Args:
        added: accidents with all their child rows. Any rows the copy already has for them must be retracted.
        retracted: `num_acc` values of the accidents to remove, read several times. Unknown values are ignored.

    Raises:
        RebuildNeededError: if the layer hasn't been initialised by `colocate`.
        IntegrityError: see `colocate`.
    """
    with layer.update() as txn:
        generations = _get_generations(txn)
        if retracted is not None:
            generations = _retract_accidents(retracted, generations, layer, txn)
        sizes = [
            *(generation.n_standing for generation in generations),
            added.accidents.count(),
        ]
        max_kept = next(
            (
                i
                for i, gen in enumerate(generations)
                if gen.n_retracted > gen.n_standing
            ),
            len(generations),
        )
        n_kept = count_loads_to_skip([*sizes[:max_kept], sum(sizes[max_kept:])])

        parts = [
            added,
            *(generation.read(layer.spark) for generation in generations[n_kept:]),
        ]
        merged = Silver(
            lambda table: reduce(
                DataFrame.union, (_select_stored_columns(table, part) for part in parts)
            )
        )
        n_buckets = math.ceil(
            txn.notes[N_BUCKETS] * (sum(sizes[n_kept:]) + 1) / (sum(sizes) + 1)
        )
        new_generation = _store(merged, layer, n_buckets, crowded_from, txn.append)
        txn.notes |= {GENERATIONS: [*generations[:n_kept], new_generation], **notes}
        for table in CROWDED.values():
            txn.compact(table)
    return ColocatedSilver(txn)


def sync_from_silver(silver: Snapshot, layer: Layer) -> ColocatedSilver:
    """Incrementally sync the copy to a Silver snapshot, using the files added and removed since the last sync.

    This is a no-op if the copy is up to date. A copy that wasn't built from an earlier version is fully rebuilt.
    """
    snapshot = layer.snapshot()
    notes = {SILVER_VERSION: silver.version}
    synced_version = snapshot.notes.get(SILVER_VERSION)
    if synced_version == silver.version:
        return ColocatedSilver(snapshot)
    if not synced_version or synced_version > silver.version:
        return colocate(
            Silver(silver.read), layer, snapshot.notes.get(N_BUCKETS), **notes
        )
    added, retracted = get_changes_since(silver, synced_version)
    return update_colocated(added, layer, retracted, **notes)


def _get_generations(snapshot: Snapshot) -> list[Generation]:
    if GENERATIONS not in snapshot.notes:
        raise RebuildNeededError(
            "The layer lists no bucketed tables. Colocate Silver first."
        )
    return [Generation(*fields) for fields in snapshot.notes[GENERATIONS]]


def _select_stored_columns(table: Table, silver: Silver) -> DataFrame:
    return BUCKETED[table].conform(silver.by_table()[table])


def _store(
    silver: Silver,
    layer: Layer,
    n_buckets: int,
    crowded_from: int,
    write_skewed: Callable[[Table, DataFrame], int],
) -> Generation:
    sizes = (
        silver.vehicules.select("num_acc")
        .union(silver.usagers.select("num_acc"))
        .groupBy("num_acc")
        .count()
    )
    skewed_keys = materialize(sizes.filter(col("count") >= crowded_from).dropna())
    folder = Folder(layer.spark, layer.path).new_subfolder("generation")
    expected = row_counts(silver.by_table())

    def write_table(table: Table, df: DataFrame) -> int:
        non_null_df = df.filter("num_acc IS NOT NULL")
        skewed_df, regular_df = split_exact_by_keys(
            non_null_df, skewed_keys, "num_acc", spread_by=table.key[-1]
        )
        n_bucketed = _write_buckets(
            BUCKETED[table], regular_df, f"{folder}/{table.name}", n_buckets
        )
        count = n_bucketed + write_skewed(
            CROWDED[table], skewed_df.unionByName(df.filter("num_acc IS NULL"))
        )
        if count != expected[table]:
            raise IntegrityError(
                f"{table.name}: read back {count} rows of {expected[table]}"
            )
        return n_bucketed

    counts = run_concurrently(
        layer.spark, (partial(write_table, *item) for item in silver.by_table().items())
    )
    return Generation(folder, n_buckets, counts[SILVER_TABLES.index(ACCIDENTS)])


def _retract_accidents(
    numbers: DataFrame, generations: list[Generation], layer: Layer, txn: Transaction
) -> list[Generation]:
    """Delete skewed accidents and write tombstones for bucketed ones. Only `num_acc` is read from the buckets."""

    def write_tombstones(generation: Generation) -> Generation:
        active_keys = generation.read(layer.spark).accidents.select("num_acc")
        deletes = materialize(filter_by_accidents(ACCIDENTS, active_keys, numbers))
        if deletes.isEmpty():
            return generation
        path = Folder(layer.spark, generation.folder).new_subfolder("retractions")
        count = _write_buckets(
            RETRACTED,
            deletes.union(generation.retracted(layer.spark)),
            path,
            generation.n_buckets,
        )
        return generation._replace(retractions=path, n_retracted=count)

    skewed_keys = filter_by_accidents(
        ACCIDENTS, txn.read(CROWDED[ACCIDENTS]).select("num_acc"), numbers
    )
    remove_accidents(materialize(skewed_keys), list(CROWDED.values()), txn)
    return run_concurrently(
        layer.spark,
        (partial(write_tombstones, generation) for generation in generations),
    )


def _write_buckets(table: Table, df: DataFrame, path: str, n_buckets: int) -> int:
    """Write `df` as a sorted table bucketed by `num_acc`, and return the row count read back."""
    writer = (
        table.conform(df)
        .repartition(n_buckets, "num_acc")
        .write.bucketBy(n_buckets, "num_acc")
    )
    writer.sortBy(*_sort_columns(table)).saveAsTable(
        _catalog_name(table, path), format="parquet", path=path
    )
    return df.sparkSession.table(_catalog_name(table, path)).count()


def _read_buckets(
    spark: SparkSession, table: Table, path: str, n_buckets: int
) -> DataFrame:
    name = _catalog_name(table, path)
    layout = f"CLUSTERED BY (num_acc) SORTED BY ({', '.join(_sort_columns(table))}) INTO {n_buckets} BUCKETS"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({table.ddl}) USING parquet {layout} LOCATION :path",
        {"path": path},
    )
    return spark.table(name)


def _sort_columns(table: Table) -> list[str]:
    return [column for column in ("num_acc", "num_veh") if column in table.columns]


def _catalog_name(table: Table, path: str) -> str:
    return f"{table.name}_{hashlib.sha256(path.encode()).hexdigest()[:16]}"
