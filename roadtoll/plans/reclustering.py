"""Compact small loads in the Gold fact tables to keep data skipping effective as nightly loads accumulate.

Each load is clustered independently. A small load has few row groups, each spanning many communes, so a commune
filter scans much of it. Sorting the loads together along the space-filling curve restores narrow min/max ranges.
"""

from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, desc, regexp_extract, xxhash64

from roadtoll.errors import IntegrityError
from roadtoll.operators.keys import highest
from roadtoll.schemas import DIM_GEOGRAPHIE, Table
from roadtoll.session import run_concurrently
from roadtoll.sources.constants import create_literal_df
from roadtoll.sources.layer import Layer, Snapshot, Transaction
from roadtoll.tables.layout import CLUSTERED, clustered, count_loads_to_skip

_REPORT = "table_name string, nb_loads bigint, nb_loads_merged bigint, nb_lignes bigint, nb_lignes_rewritten bigint"


def recluster_facts(layer: Layer) -> DataFrame:
    """Compact each fact table's latest loads into one, preserving rows and keys. Large older loads aren't rewritten.

    No version is committed if there is nothing to compact. Returns each fact table's load and row counts before
    compaction, and how many of each were rewritten.

    Raises:
        IntegrityError: if the rewritten rows differ from the originals. Gold is left unchanged.
    """
    gold = layer.snapshot()
    facts = list(CLUSTERED.values())
    loads = dict(
        zip(
            facts,
            run_concurrently(
                layer.spark, (partial(_list_loads, gold, fact) for fact in facts)
            ),
        )
    )
    small_loads = {
        fact: _select_loads_to_compact(fact_loads) for fact, fact_loads in loads.items()
    }
    if any(small_loads.values()):
        with layer.update() as txn:
            compact = partial(
                _compact_loads, txn, highest(txn.read(DIM_GEOGRAPHIE), "geo_id")
            )
            run_concurrently(
                layer.spark,
                (
                    partial(compact, fact, fact_loads)
                    for fact, fact_loads in small_loads.items()
                    if fact_loads
                ),
            )
    report_rows = (
        (
            fact.name,
            len(loads[fact]),
            len(small_loads[fact]),
            _total_rows(loads[fact]),
            _total_rows(small_loads[fact]),
        )
        for fact in facts
    )
    return create_literal_df(layer.spark, report_rows, _REPORT)


def _list_loads(gold: Snapshot, fact: Table) -> list[Row]:
    """Return each load's row count (`n_rows`) and file names (`files`), oldest first, without reading data columns."""
    if not gold.locations(fact):
        return []
    by_file = (
        gold.read(fact)
        .select("_metadata.file_path", "_metadata.file_name")
        .groupBy("file_path", "file_name")
    )
    by_load = by_file.count().groupBy(
        regexp_extract("file_path", ".*/load=([^/]+)/", 1).alias("load")
    )
    load_stats_df = by_load.agg(
        F.sum("count").alias("n_rows"), collect_set("file_name").alias("files")
    )
    version = regexp_extract("load", "^v([0-9]+)", 1).cast("long")
    return load_stats_df.orderBy(version, desc("n_rows")).collect()


def _select_loads_to_compact(loads: list[Row]) -> list[Row]:
    small_loads = loads[count_loads_to_skip([load.n_rows for load in loads]) :]
    return small_loads if len(small_loads) > 1 else []


def _total_rows(loads: list[Row]) -> int:
    return sum(load.n_rows for load in loads)


def _compact_loads(
    gold: Transaction, last_geo_id: int, fact: Table, loads: list[Row]
) -> None:
    file_names = {name for load in loads for name in load.files}
    gold.rewrite_files(
        fact, file_names, lambda rows: clustered(fact, rows, last_geo_id)
    )
    old_checksum, new_checksum = map(
        _checksum, gold.read_changes(fact, gold.version - 1)
    )
    if old_checksum != new_checksum:
        raise IntegrityError(
            f"{fact.name}: the {new_checksum[0]} rows written are not the {old_checksum[0]} that they replace"
        )


def _checksum(rows: DataFrame) -> tuple:
    """Return an order-independent checksum: the row count and the sum of the row hashes."""
    return tuple(
        rows.agg(
            count("*"), F.sum(xxhash64(*rows.columns).cast("decimal(28, 0)"))
        ).first()
    )
