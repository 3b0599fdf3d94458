"""Filtering a large table by a set of keys before it is shuffled for a join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    collect_list,
    get,
    lit,
    pmod,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from roadtoll.functions.values import as_column
from roadtoll.operators.joins import join_to_parents
from roadtoll.session import estimate_fits_broadcast, is_broadcastable

KEYS_PER_WORD = 4
BITS_PER_KEY = 4
# Caps the Bloom filter at 64 MB. Beyond 33 million keys, the false positive rate increases.
MAX_WORDS = 1 << 23


class KeyFilter:
    """An approximate membership filter with no false negatives and a false positive rate of about 1 in 200.

    Combines a min/max range check, which lets scans skip files and row groups, with a Bloom filter.
    Follow it with an exact join. The keys are read once on construction and once per query that uses the filter.
    """

    def __init__(self, keys: DataFrame, column: str):
        count, self._lowest, self._highest = keys.agg(
            F.count(column), F.min(column), F.max(column)
        ).first()
        self._type = keys.schema[column].dataType
        self._n_words = min(count // KEYS_PER_WORD + 1, MAX_WORDS)
        key_masks = keys.select(*self._word_and_bits(column))
        zero_words = keys.sparkSession.range(0, self._n_words, numPartitions=1).select(
            "id", lit(0)
        )
        words = (
            key_masks.union(zero_words)
            .groupBy("word")
            .agg(bit_or("bits").alias("bits"))
        )
        self._words = words.agg(
            sort_array(collect_list(struct("word", "bits")))["bits"]
        ).scalar()

    def may_hold(self, value: Column | str) -> Column:
        """Return whether `value` may be one of the keys. The result is never null."""
        value = as_column(value).cast(self._type)
        if self._lowest is None:
            return lit(False)
        word_index, mask = self._word_and_bits(value)
        is_in_range = value.isNotNull() & value.between(self._lowest, self._highest)
        return is_in_range & (
            get(self._words, word_index.cast("int")).bitwiseAND(mask) == mask
        )

    def _word_and_bits(self, value: Column | str) -> tuple[Column, Column]:
        mask = lit(0)
        for i in range(BITS_PER_KEY):
            bit_index = shiftright(F.hash(value), 6 * i).bitwiseAND(63)
            mask = mask.bitwiseOR(
                call_function("shiftleft", lit(1).cast("long"), bit_index)
            )
        return pmod(xxhash64(value), lit(self._n_words)).alias("word"), mask.alias(
            "bits"
        )


def prefilter_by_keys(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """Return a superset of the rows whose `column` is in `keys`, without shuffling `rows`.

    Inputs small enough to broadcast are returned unfiltered. Otherwise, few false positives remain.
    """
    return (
        rows
        if estimate_fits_broadcast(rows)
        else split_candidates_by_keys(rows, keys, column)[0]
    )


def split_candidates_by_keys(
    rows: DataFrame, keys: DataFrame, column: str
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into candidates that may match `keys` and definite non-matches, which can bypass the join.

    Uses a join if the keys are small enough to broadcast, and a `KeyFilter` otherwise.
    """
    keys = keys.select(column)
    return (_split_by_join if is_broadcastable(keys) else _split_by_filter)(
        rows, keys, column
    )


def _split_by_join(
    rows: DataFrame, keys: DataFrame, column: str
) -> tuple[DataFrame, DataFrame]:
    is_match = col(column) == col("_key")
    return tuple(
        rows.join(keys.toDF("_key"), is_match, how)
        for how in ("left_semi", "left_anti")
    )


def _split_by_filter(
    rows: DataFrame, keys: DataFrame, column: str
) -> tuple[DataFrame, DataFrame]:
    may_match = KeyFilter(keys.toDF("_key"), "_key").may_hold(column)
    return rows.filter(may_match), rows.filter(~may_match)


def split_exact_by_keys(
    rows: DataFrame, keys: DataFrame, column: str, *, spread_by: str
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into those that match `keys` and the rest, with no false positives. Only candidates are shuffled.

    Args:
        spread_by: column used to salt hot keys. It should distinguish rows that share a key.
    """
    keys = keys.select(column)
    if is_broadcastable(keys):
        return _split_by_join(rows, keys, column)
    candidates, unmatched = _split_by_filter(rows, keys, column)
    matched, false_positives = (
        join_to_parents(
            candidates, keys, [column], how, spread_by=spread_by, many_parents=True
        )
        for how in ("left_semi", "left_anti")
    )
    return matched.select(*rows.columns), unmatched.unionByName(false_positives)


def filter_by_keys(
    rows: DataFrame, keys: DataFrame, column: str, *, spread_by: str
) -> DataFrame:
    """Return only the matched rows of `split_exact_by_keys`, avoiding the hot key scan for its anti join."""
    keys = keys.select(column)
    if is_broadcastable(keys):
        return _split_by_join(rows, keys, column)[0]
    candidates, _ = _split_by_filter(rows, keys, column)
    matched = join_to_parents(
        candidates, keys, [column], "left_semi", spread_by=spread_by, many_parents=True
    )
    return matched.select(*rows.columns)
