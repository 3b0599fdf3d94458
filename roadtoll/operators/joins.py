"""Child-to-parent joins that handle skewed join keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from roadtoll.session import estimate_fits_broadcast, get_shuffle_partitions

SAMPLED_SHARE = 0.01
# A key with fewer sampled rows is not worth salting, and its estimated count is unreliable.
MIN_SAMPLED_ROWS = 50
SALTS_PER_PARTITION = 8
KEY_HASH = "_key_hash"

# A join function with a signature compatible with `join_to_parents`.
ParentJoin = Callable[..., DataFrame]


def join_to_parents(
    children: DataFrame,
    parents: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    *,
    spread_by: str,
    sample_from: DataFrame | None = None,
    many_parents: bool = False,
    by_hash: bool = False,
) -> DataFrame:
    """Join like `children.join(parents, key, how)`, salting hot keys. Supports inner, left, semi and anti joins.

    Unless one side is small enough to broadcast, the child keys are sampled eagerly to detect skew. Child rows
    with a hot key, including null, are salted across all partitions, and their parent is replicated for each salt.

    Args:
        spread_by: column hashed to compute the salt. It should distinguish the children of one parent.
        sample_from: the table that `children` was derived from, if that is cheaper to sample.
        many_parents: whether `parents` is known to be too large to broadcast, regardless of Spark's estimate.
        by_hash: whether to join using `join_by_hash`.
    """
    sample_source = children if sample_from is None else sample_from
    can_broadcast = not many_parents and (
        estimate_fits_broadcast(sample_source) or estimate_fits_broadcast(parents)
    )
    hot_hashes = [] if can_broadcast else _find_hot_key_hashes(sample_source, key)
    apply_hint = (lambda df: df.hint("merge")) if many_parents else (lambda df: df)
    join = join_by_hash if by_hash else DataFrame.join
    if not hot_hashes:
        return join(children, apply_hint(parents), list(key), how)

    salts_per_hot_key = SALTS_PER_PARTITION * get_shuffle_partitions(
        children.sparkSession
    )
    n_salts = when(_hash_key(key).isin(hot_hashes), salts_per_hot_key).otherwise(1)
    salted_children = children.withColumn("_salt", pmod(F.hash(spread_by), n_salts))
    replicated_parents = parents.withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    return join(
        salted_children, apply_hint(replicated_parents), [*key, "_salt"], how
    ).drop("_salt")


def join_by_hash(
    children: DataFrame, parents: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like `children.join(parents, key, how)`, sorting by key hash. Supports inner, left, semi and anti joins.

    Spark sorts on an eight-byte key prefix and fetches both rows when prefixes tie. Accident numbers share a
    prefix, so nearly every comparison would take that slow path. Sorting by their hash first avoids it.
    """
    aliases = {column: f"_parent_{column}" for column in key}
    conditions = [
        _hash_key(key) == _hash_key(list(aliases.values())),
        *(col(name) == col(aliases[name]) for name in key),
    ]
    joined = children.join(parents.withColumnsRenamed(aliases), conditions, how)
    return joined.select(
        *key,
        *(
            column
            for column in joined.columns
            if column not in {*key, *aliases.values()}
        ),
    )


def with_key_hash(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add the `KEY_HASH` column. Aggregating and joining on it plus the key sorts by hash, as in `join_by_hash`."""
    return df.withColumn(
        KEY_HASH, F.hash(*(col(column).cast("string") for column in key))
    )


def join_in_buckets(
    children: DataFrame,
    parents: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    **_spreading,
) -> DataFrame:
    """Join like `join_to_parents`, for tables bucketed identically on the first key column.

    Spark adds a shuffle if the equi-join keys include non-bucket columns. To avoid it, the remaining key
    columns are compared with range predicates, evaluated over the few rows of each accident.
    """
    aliases = {column: f"_parent_{column}" for column in key}
    bucket_col, *other_cols = key
    conditions = [f"{bucket_col} = {aliases[bucket_col]}"]
    conditions += [
        f"{name} BETWEEN {aliases[name]} AND {aliases[name]}" for name in other_cols
    ]
    return children.join(
        parents.withColumnsRenamed(aliases), [*map(expr, conditions)], how
    ).drop(*aliases.values())


def _hash_key(key: Sequence[str]) -> Column:
    """Hash the key columns as strings, so that equal int and bigint values get the same hash."""
    return xxhash64(*(col(column).cast("string") for column in key))


def _find_hot_key_hashes(df: DataFrame, key: Sequence[str]) -> list[int]:
    """Return the hashes of keys that fill at least half an average partition (at most twice the partition count)."""
    counts = (
        df.select(*key)
        .sample(SAMPLED_SHARE, seed=0)
        .groupBy(_hash_key(key).alias("hash"))
        .count()
    )
    skew_threshold = counts.agg(F.sum("count")).scalar() / (
        2 * get_shuffle_partitions(df.sparkSession)
    )
    hot_keys = counts.filter(
        col("count") >= greatest(skew_threshold, lit(MIN_SAMPLED_ROWS))
    )
    return [row.hash for row in hot_keys.collect()]
