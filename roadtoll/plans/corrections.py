"""Apply accident corrections and withdrawals to Silver, and expose the changes to downstream layers.

Bronze is immutable, so Silver keeps an amendment log. This lets a redelivery of a withdrawn accident be treated as a
duplicate, and lets the amendments be replayed after a rebuild.
"""

from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, desc, expr, lit

from roadtoll.errors import IntegrityError
from roadtoll.operators.codebook import Codebook
from roadtoll.operators.dedup import deduplicate_by_key
from roadtoll.operators.membership import prefilter_by_keys
from roadtoll.plans.removal import remove_accidents, filter_by_accidents
from roadtoll.plans.silver import get_delivered_accident_numbers, record_last_person_id
from roadtoll.schemas import ACCIDENTS, AMENDMENTS, QUARANTINE, SILVER_TABLES, USAGERS
from roadtoll.session import run_concurrently
from roadtoll.sources.inputs import Silver
from roadtoll.sources.layer import Layer, Snapshot
from roadtoll.sources.scratch import materialize
from roadtoll.tables import triage
from roadtoll.tables.silver import SOURCE_COLUMNS, normalise

# All of an accident's data comes from a single Bronze row, so these columns identify its version.
_RECORD_VERSION_COLUMNS = ["num_acc", "source_row_id", "date_chargement"]


def redeliveries(silver: Snapshot) -> DataFrame:
    """Return the Bronze rows that were quarantined as duplicates of a previously delivered accident."""
    return silver.read(QUARANTINE).filter(col("status") == triage.REPEAT).drop("status")


def apply_corrections(
    corrections: DataFrame,
    withdrawn: DataFrame,
    codebook: Codebook,
    layer: Layer,
    **notes: Any,
) -> int:
    """Replace or delete existing accidents, with their road, vehicles and persons, and return the number changed.

    Idempotent, and never inserts a new accident. A withdrawal takes precedence over a correction.

    Args:
        corrections: Bronze rows. The latest row with a valid date replaces the stored accident if it is newer.
        withdrawn: raw `num_acc` values of the accidents to delete.

    Raises:
        IntegrityError: if the count of amended accidents read back differs from the number corrected.
    """
    latest = deduplicate_by_key(
        triage.filter_valid_rows(corrections).select(*SOURCE_COLUMNS),
        ["num_acc"],
        [desc("row_id")],
    )
    withdrawals = get_delivered_accident_numbers(withdrawn).withColumn(
        "is_withdrawn", lit(True)
    )
    requests = materialize(
        latest.join(withdrawals, "num_acc", "full").fillna(False, "is_withdrawn")
    )
    existing = prefilter_by_keys(
        layer.read(ACCIDENTS).select("num_acc", "source_row_id"), requests, "num_acc"
    )
    should_apply = "is_withdrawn OR source_row_id IS NULL OR source_row_id < row_id"
    changes = materialize(requests.join(existing, "num_acc").filter(should_apply))
    n_changes, n_corrected = changes.agg(
        count("*"), count_if(~col("is_withdrawn"))
    ).first()
    if not n_changes and not notes:
        return 0

    with layer.update() as txn:
        first_person_id = record_last_person_id(txn, txn.read(USAGERS)) + 1
        remove_accidents(changes, SILVER_TABLES, txn)
        corrected = normalise(
            changes.filter("NOT is_withdrawn"), codebook, first_person_id
        )
        amendments = changes.selectExpr(
            "num_acc", "IF(is_withdrawn, NULL, row_id) AS row_id"
        )
        txn.append_all({**corrected.by_table(), AMENDMENTS: amendments})

        _, written = txn.read_changes(ACCIDENTS, txn.version - 1)
        if (
            n_written := filter_by_accidents(ACCIDENTS, written, changes).count()
        ) != n_corrected:
            raise IntegrityError(
                f"{ACCIDENTS.name}: {n_written} amended rows stand, but {n_corrected} were corrected"
            )
        txn.notes.update(notes)
    return n_changes


def reapply_corrections(
    bronze: DataFrame, codebook: Codebook, layer: Layer, **notes: Any
) -> int:
    """Replay the amendment log after a full refresh has reverted its changes."""
    amendments = layer.read(AMENDMENTS)
    corrections = prefilter_by_keys(bronze, amendments, "row_id").join(
        amendments, "row_id", "left_semi"
    )
    return apply_corrections(
        corrections, amendments.filter("row_id IS NULL"), codebook, layer, **notes
    )


class SilverChanges(NamedTuple):
    """Added accidents with all their rows, and the `num_acc` of retracted ones. A corrected accident is in both."""

    added: Silver
    retracted: DataFrame | None


def get_changes_since(silver: Snapshot, version: int) -> SilverChanges:
    """Return the net changes made to Silver by any job since `version`, based on the files removed and added."""
    old_dfs, new_dfs = zip(
        *(silver.read_changes(table, version) for table in SILVER_TABLES)
    )
    if all(df.isEmpty() for df in old_dfs):
        return SilverChanges(Silver.of(*new_dfs), None)

    def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
        return run_concurrently(silver.spark, (partial(materialize, df) for df in dfs))

    record_versions = (
        old_dfs[0]
        .selectExpr(*_RECORD_VERSION_COLUMNS, "false AS is_new")
        .union(new_dfs[0].selectExpr(*_RECORD_VERSION_COLUMNS, "true"))
    )
    presence_flags = record_versions.groupBy(*_RECORD_VERSION_COLUMNS).agg(
        *map(expr, ("bool_or(NOT is_new) AS was", "bool_or(is_new) AS stands"))
    )
    diff = materialize(presence_flags.filter("was != stands"))
    deletes, inserts = materialize_all(
        diff.filter("was").select("num_acc"), diff.filter("stands").select("num_acc")
    )
    added = materialize_all(
        *(
            filter_by_accidents(table, df, inserts)
            for table, df in zip(SILVER_TABLES, new_dfs)
        )
    )
    return SilverChanges(Silver.of(*added), deletes)
