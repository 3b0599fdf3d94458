"""Flag any number of rows in a wide table by exact id match, without shuffling the table.

Flags are packed into bitmaps, one per file and id block. The files are then scanned in groups, each joined only to
its own bitmaps, so the broadcast size stays bounded regardless of how many rows are flagged.
"""

from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, shiftright, xxhash64

ORIGIN = "_origin"
_BLOCK_BITS = 9
_WORDS = 1 << _BLOCK_BITS - 6
# About 25 MB for two flags, which covers 67 million rows if their ids are mostly contiguous.
BLOCKS_PER_GROUP = 1 << 17


def origin(df: DataFrame, id_column: str) -> Column:
    """Return each row's file path hash, which enables file pruning, or its id range if `df` has no file metadata."""
    has_file_metadata = df._jdf.queryExecution().analyzed().metadataOutput().size() == 1
    return (
        xxhash64("_metadata.file_path")
        if has_file_metadata
        else shiftright(id_column, 24)
    ).alias(ORIGIN)


def flag_rows(
    df: DataFrame,
    flagged: DataFrame,
    id_column: str,
    flags: Sequence[str],
    keep: Callable[[DataFrame], DataFrame],
) -> list[DataFrame]:
    """Add the `flags` columns to every row of `df`, returning parts that should be computed in separate jobs.

    Args:
        flagged: the `origin`, id and flag values for a subset of rows. All other rows default to false.
        keep: the function used to persist the bitmaps, such as `materialize`.
    """
    block = shiftright(id_column, _BLOCK_BITS).alias("_block")
    word_idx = f"int(shiftright({id_column}, 6) & {_WORDS - 1})"
    bit_idx = f"int({id_column} & 63)"

    def build_bitmap(flag: str) -> Column:
        words = (
            f"bit_or(IF({flag} AND {word_idx} = {i}, shiftleft(1L, {bit_idx}), 0L))"
            for i in range(_WORDS)
        )
        return expr(f"array({', '.join(words)}) AS {flag}")

    bitmaps = keep(flagged.groupBy(ORIGIN, block).agg(*map(build_bitmap, flags)))
    flag_exprs = {
        flag: expr(f"coalesce(getbit({flag}[{word_idx}], {bit_idx}) = 1, false)")
        for flag in flags
    }
    with_join_keys = df.select("*", origin(df, id_column), block)
    parts = []
    for predicate, n_blocks in _build_origin_ranges(bitmaps):
        # The limit is only exceeded if a single file has over BLOCKS_PER_GROUP blocks. Spark then picks the strategy.
        group_bitmaps = bitmaps.filter(predicate)
        group_bitmaps = (
            broadcast(group_bitmaps)
            if n_blocks <= 2 * BLOCKS_PER_GROUP
            else group_bitmaps
        )
        joined = with_join_keys.filter(predicate).join(
            group_bitmaps, [ORIGIN, "_block"], "left"
        )
        parts.append(joined.withColumns(flag_exprs).drop(ORIGIN, "_block"))
    return parts


def _build_origin_ranges(bitmaps: DataFrame) -> list[tuple[str, int]]:
    """Return SQL predicates that partition all origins into ranges, each paired with its block count."""
    if (n_blocks := bitmaps.count()) <= BLOCKS_PER_GROUP:
        return [("true", n_blocks)]
    group_id = expr(
        f"(sum(count) OVER (ORDER BY {ORIGIN}) - count) DIV {BLOCKS_PER_GROUP}"
    )
    by_group = (
        bitmaps.groupBy(ORIGIN).count().withColumn("group", group_id).groupBy("group")
    )
    starts, sizes = zip(
        *sorted(by_group.agg(F.min(ORIGIN), F.sum("count")).drop("group").collect())
    )
    ranges = pairwise([-(2**63), *starts[1:], 2**63])
    return [
        (f"{ORIGIN} BETWEEN {start}L AND {end - 1}L", size)
        for (start, end), size in zip(ranges, sizes)
    ]
