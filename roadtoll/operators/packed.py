"""Parsing of comma-separated list columns that hold one value per vehicle or per person."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    expr,
    lit,
    octet_length,
    posexplode,
    replace,
    sequence,
    sort_array,
    split,
    transform,
)


def items(list_col: Column | str) -> Column:
    """Split on commas without trimming. Empty items are kept, and null yields one empty item."""
    return split(coalesce(list_col, lit("")), ",")


def item_count(list_col: Column | str) -> Column:
    """Count the items in a list without splitting it."""
    n_commas = octet_length(list_col) - octet_length(replace(list_col, lit(",")))
    return coalesce(n_commas, lit(0)) + 1


def explode_lists(
    df: DataFrame, list_cols: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Explode to one row per item of the first list, with `list_position` and each list's item at that position.

    Shorter lists are padded with nulls and longer ones are truncated. Each list is split once per input
    row, and no shuffle is needed.
    """
    exploded = df.select(
        *keep, posexplode(_zip_lists(list_cols)).alias("list_position", "_entry")
    )
    return exploded.select(*keep, "list_position", "_entry.*")


def explode_with_duplicate_flag(
    df: DataFrame,
    list_cols: Sequence[str],
    keep: Sequence[str],
    key: Callable[[Column], Column],
) -> DataFrame:
    """Explode like `explode_lists`, adding `is_repeat`: whether an earlier item of the first list has the same `key`.

    Null keys are treated as equal. Sorting the entries within each row makes duplicates adjacent without a shuffle.
    """
    keys = transform(items(list_cols[0]), key)
    positions = sequence(lit(0), item_count(list_cols[0]) - 1)
    indexed = arrays_zip(
        keys.alias("key"),
        positions.alias("list_position"),
        _zip_lists(list_cols).alias("entry"),
    )
    with_previous_key = (
        "arrays_zip(_sorted, slice(array_prepend(_sorted.key, NULL), 1, size(_sorted)))"
    )
    return (
        df.select(*keep, sort_array(indexed).alias("_sorted"))
        .selectExpr(*keep, f"posexplode({with_previous_key}) AS (_rank, _pair)")
        .selectExpr(
            *keep,
            "_pair._sorted.*",
            "_rank > 0 AND _pair._sorted.key <=> _pair.`1` AS is_repeat",
        )
        .select(*keep, "list_position", "entry.*", "is_repeat")
    )


def _zip_lists(list_cols: Sequence[str]) -> Column:
    first_col, *other_cols = list_cols
    arrays = (
        expr(f"coalesce(split(`{name}`, ','), array()) AS `{name}`")
        for name in other_cols
    )
    return F.slice(
        arrays_zip(items(first_col).alias(first_col), *arrays), 1, item_count(first_col)
    )
