"""Prefix sums over sequences of any length, without moving a whole sequence to a single partition."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    expr,
    floor,
    last,
    when,
    zeroifnull,
)

POSITIONS_PER_BLOCK = 1 << 16


def with_prefix_sums(
    df: DataFrame,
    values: Mapping[str, Column],
    is_restart: Column,
    *,
    sequence: str,
    position: Column,
) -> DataFrame:
    """Add an exclusive prefix sum for each of `values`, from the last preceding `is_restart` row (included) onward.

    This is a two-level segmented scan. Each block of positions is summed independently, then the block totals are
    summed along their sequence. A row adds the carry from earlier blocks unless a restart precedes it in its block.

    Args:
        df: read twice.
        sequence: the column that identifies each independent sequence.
        position: an integer that is unique within a sequence. Negate it to compute suffix sums.
    """
    names = list(values)
    scan_cols = {
        "_position": position,
        "_block": floor(position / POSITIONS_PER_BLOCK),
        "_restarts": is_restart,
    }
    df = df.withColumns(
        {**scan_cols, **{f"_own_{name}": value for name, value in values.items()}}
    )
    df = _segmented_scan(
        df, names, Window.partitionBy(sequence, "_block").orderBy("_position")
    )

    totals = (
        expr(
            f"max_by(_own_{name} + IF(_restarts, 0, {name}), _position) AS _own_{name}"
        )
        for name in names
    )
    blocks = df.groupBy(sequence, "_block").agg(
        bool_or("_restarts").alias("_restarts"), *totals
    )
    carries = _segmented_scan(
        blocks, names, Window.partitionBy(sequence).orderBy("_block")
    )
    carries = carries.selectExpr(
        sequence, "_block", *(f"{name} AS _carried_{name}" for name in names)
    )
    prefix_sums = {
        name: expr(f"{name} + IF(_has_restarted, 0, _carried_{name})") for name in names
    }
    temp_cols = [
        *scan_cols,
        "_has_restarted",
        *(f"_{role}_{name}" for name in names for role in ("own", "carried")),
    ]
    return (
        df.join(carries, [sequence, "_block"]).withColumns(prefix_sums).drop(*temp_cols)
    )


def _segmented_scan(
    df: DataFrame, names: Iterable[str], window: WindowSpec
) -> DataFrame:
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    prefix_sums = {
        name: zeroifnull(F.sum(f"_own_{name}").over(preceding)) for name in names
    }
    offsets = {
        name: last(when(col("_restarts"), col(name)), ignorenulls=True)
        for name in prefix_sums
    }
    segment_sums = {
        name: col(name) - zeroifnull(offset.over(preceding))
        for name, offset in offsets.items()
    }
    has_restarted = count_if("_restarts").over(preceding) > 0
    return df.withColumns({**prefix_sums, "_has_restarted": has_restarted}).withColumns(
        segment_sums
    )
