"""Group near-duplicate documents using MinHash LSH buckets and hub-and-spoke candidate pairs.

Documents with identical shingle sets are deduplicated to one representative. Representatives whose signatures match
in a band share a bucket, and each member is compared with the bucket's hub by exact Jaccard similarity.

A single pass would miss two members that are similar to each other but not to the hub. Hubs are therefore removed
after each pass, and buckets that still span several groups get new hubs, until no such bucket remains. Boilerplate
and the outliers of a large cluster would need many hubs, so documents still unresolved after the first pass are
rebucketed by each of their rarest shingles. Similar documents always share one of these, so this prefix filtering
loses no edges (Xiao et al., "Efficient similarity joins for near duplicate detection", 2008).

Texts generated from one template have no rare shingles, so later passes prefilter member-hub pairs inside the join
using two 64-byte sketches. An odd sketch gives a guaranteed upper bound on the intersection size, which is tight for
sets of a few hundred shingles. A b-bit MinHash signature estimates similarity for sets of any size. Only pairs that
pass both filters are shuffled and verified against their full shingle sets.
"""

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_xor,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    row_number,
    xxhash64,
)

from roadtoll.llm.arrays import list_array, list_sums, mix64, lengths_to_offsets
from roadtoll.llm.components import connected_components
from roadtoll.llm.minhash import (
    compute_band_keys,
    compute_odd_sketches,
    compute_shingle_sets,
    b_bit_signatures,
    signatures,
)
from roadtoll.llm.tasks import (
    OutputSchema,
    derive_corpus_hash_key,
    select_docs_with_id,
    map_slices,
)
from roadtoll.llm.texts import Texts
from roadtoll.operators.dedup import deduplicate_by_key
from roadtoll.operators.joins import join_to_parents
from roadtoll.operators.membership import prefilter_by_keys
from roadtoll.operators.ranking import top_n
from roadtoll.session import get_shuffle_partitions
from roadtoll.sources.scratch import (
    materialize,
    materialize_and_clean_shuffle,
    temporary_steps,
)

# Number of hubs per bucket in each pass. The last value applies to all later passes.
HUBS_BY_PASS = (1, 16, 256)
PARTITIONS_PER_FILE = 12
SCREEN_BITS = 512
# Tolerance of the b-bit filter, in standard deviations above the expected Hamming distance of a pair at the threshold.
SCREEN_DEVIATIONS = 7

_SETS_AT_ONCE = 256
_SET_DIGEST = ["digest_a", "digest_b"]
_SCREEN = [f"screen_{word}" for word in range(SCREEN_BITS // 64)]
_PARITY = [f"parity_{word}" for word in range(SCREEN_BITS // 64)]
_SKETCH = (
    "doc_id long, n_shingles long, digest_a long, digest_b long, buckets array<long>"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts are near-duplicates if the Jaccard similarity of their shingle sets is at least `percent` percent.

    With 32 bands of 4 values, LSH misses a pair at exactly 75 percent about five times in a million. False negatives
    from the sketch filter are rarer still. If `screened` is false, every candidate pair is verified exactly.
    """

    shingle_words: int = 5
    percent: int = 75
    n_bands: int = 32
    band_values: int = 4
    screened: bool = True

    @property
    def max_differing_bits(self) -> int:
        p_diff = (100 - self.percent) / 200
        return math.ceil(
            SCREEN_BITS * p_diff
            + SCREEN_DEVIATIONS * math.sqrt(SCREEN_BITS * p_diff * (1 - p_diff))
        )

    def is_reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def sketch(self, key: int, batch: pa.RecordBatch) -> list:
        offsets, shingles = compute_shingle_sets(
            Texts.from_arrow(batch["text"]), self.shingle_words, key
        )
        band_keys = compute_band_keys(
            signatures(offsets, shingles, self.n_bands * self.band_values), self.n_bands
        )
        digests = [
            list_sums(values, offsets).view(np.int64)
            for values in (shingles, mix64(shingles))
        ]
        buckets = list_array(
            np.arange(len(offsets)) * self.n_bands, band_keys.ravel().view(np.int64)
        )
        return [batch["doc_id"], np.diff(offsets), *digests, buckets]

    def full_sets(self, key: int, batch: pa.RecordBatch) -> list:
        offsets, shingles = compute_shingle_sets(
            Texts.from_arrow(batch["text"]), self.shingle_words, key
        )
        return [batch["doc_id"], list_array(offsets, shingles.view(np.int64))]


def find_near_duplicate_groups(
    docs: DataFrame, resemblance: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each document's `doc_id`, `n_shingles`, `component_id` and a `kept` flag marking one document per group.

    `component_id` is the smallest id in the document's connected component. A text with no words matches nothing.
    Rows with a null id are dropped; rows with duplicate ids are all returned, and are linked as a single document.
    """
    with temporary_steps():
        return materialize(_compute_groups(select_docs_with_id(docs), resemblance))


def _compute_groups(docs: DataFrame, resemblance: SimilarityConfig) -> DataFrame:
    key = derive_corpus_hash_key(docs)
    sketches = materialize_and_clean_shuffle(
        map_slices(docs, partial(resemblance.sketch, key), _SKETCH)
    )
    representatives = materialize_and_clean_shuffle(
        deduplicate_by_key(sketches.filter("n_shingles > 0"), _SET_DIGEST, ["doc_id"])
    )
    members = _checkpoint_id_table(_find_shared_bucket_members(representatives))
    candidates = prefilter_by_keys(docs, members, "doc_id")
    sets = materialize_and_clean_shuffle(
        map_slices(
            candidates,
            partial(resemblance.full_sets, key),
            "doc_id long, shingles array<long>",
        )
    )

    groups = representatives.join(
        _link_via_hubs(members, sets, resemblance), "doc_id", "left"
    )
    groups = groups.select(
        *_SET_DIGEST, coalesce("component_id", "doc_id").alias("component_id")
    )
    grouped = join_to_parents(
        sketches.drop("buckets"), groups, _SET_DIGEST, "left", spread_by="doc_id"
    )
    grouped = grouped.select(
        "doc_id", "n_shingles", coalesce("component_id", "doc_id").alias("component_id")
    )
    return grouped.withColumn("kept", col("doc_id") == col("component_id"))


def _checkpoint_id_table(df: DataFrame) -> DataFrame:
    """Materialize an id table into fewer files, since shuffle partitions are sized for the much larger text data."""
    return materialize_and_clean_shuffle(
        df.repartition(
            math.ceil(get_shuffle_partitions(df.sparkSession) / PARTITIONS_PER_FILE)
        )
    )


def _find_shared_bucket_members(representatives: DataFrame) -> DataFrame:
    """Return the members of all buckets that contain more than one document.

    `n_shared` is an upper bound on a member's overlap with the documents it must be compared with in that bucket.
    Members with `may_lead` set become hubs in `turn` order. Documents with the most bucket collisions come first,
    because in a cluster of copies that is the original.
    """
    entries = representatives.select(
        explode("buckets").alias("bucket"), "doc_id", "n_shingles"
    )
    shared_buckets = _checkpoint_id_table(
        entries.groupBy("bucket").count().filter("count > 1")
    )
    entries = join_to_parents(
        materialize_and_clean_shuffle(
            prefilter_by_keys(entries, shared_buckets, "bucket")
        ),
        shared_buckets,
        ["bucket"],
        spread_by="doc_id",
    )
    documents = entries.groupBy("doc_id", "n_shingles").agg(
        collect_set("bucket").alias("buckets"), (-F.sum("count")).alias("turn")
    )
    initial_columns = (
        "n_shingles AS n_shared",
        "doc_id AS component_id",
        "true AS may_lead",
    )
    return documents.selectExpr(
        "explode(buckets) AS bucket", "doc_id", "n_shingles", "turn", *initial_columns
    )


def _link_via_hubs(
    members: DataFrame, sets: DataFrame, resemblance: SimilarityConfig
) -> DataFrame:
    edges, filter_sketches = [], None
    for n_hubs in itertools.chain(HUBS_BY_PASS, itertools.repeat(HUBS_BY_PASS[-1])):
        hubs = _checkpoint_id_table(
            top_n(
                members.filter("may_lead"), n_hubs, ["turn", "doc_id"], per=["bucket"]
            )
        )
        edges.append(
            _checkpoint_id_table(
                _confirm(
                    _generate_hub_candidates(
                        members, hubs, filter_sketches, resemblance
                    ),
                    sets,
                    resemblance,
                )
            )
        )
        groups = connected_components(reduce(DataFrame.union, edges))
        members = _filter_unresolved_members(
            members.join(hubs, ["bucket", "doc_id"], "left_anti"), groups, resemblance
        )
        if len(edges) == 1 and not members.isEmpty():
            members = _filter_unresolved_members(
                _bucket_by_rare_shingles(members, sets), groups, resemblance
            )
        if members.isEmpty():
            return groups
        if len(edges) == 1 and resemblance.screened:
            filter_sketches = _checkpoint_id_table(
                _compute_filter_sketches(
                    prefilter_by_keys(sets, members, "doc_id").join(
                        members, "doc_id", "left_semi"
                    )
                )
            )


def _compute_filter_sketches(sets: DataFrame) -> DataFrame:
    output = OutputSchema(
        sets.sparkSession,
        ", ".join(f"{column} long" for column in ("doc_id", *_SCREEN, *_PARITY)),
    )

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _SETS_AT_ONCE):
                ids, shingles = batch.slice(start, _SETS_AT_ONCE).columns
                hash_sets = lengths_to_offsets(
                    shingles.value_lengths().to_numpy()
                ), shingles.flatten().to_numpy().view(np.uint64)
                words = np.hstack(
                    [
                        b_bit_signatures(signatures(*hash_sets, SCREEN_BITS)),
                        compute_odd_sketches(*hash_sets, SCREEN_BITS),
                    ]
                )
                yield output.batch([ids, *np.ascontiguousarray(words.T)])

    return sets.select("doc_id", "shingles").mapInArrow(sketch_batches, output.schema)


def _generate_hub_candidates(
    members: DataFrame,
    hubs: DataFrame,
    filter_sketches: DataFrame | None,
    resemblance: SimilarityConfig,
) -> DataFrame:
    """Pair members with their buckets' hubs, skipping pairs in the same group or ruled out by counts or sketches.

    Pairs are deduplicated, so two hubs that share several buckets yield one pair.
    """
    hub_columns = [
        "doc_id AS other_id",
        "n_shingles AS hub_size",
        "n_shared AS hub_shared",
        "component_id AS hub_group",
    ]
    is_candidate = resemblance.is_reached(
        least("n_shared", "hub_shared"), col("n_shingles"), col("hub_size")
    )
    if filter_sketches is not None:
        members, hubs = (df.join(filter_sketches, "doc_id") for df in (members, hubs))
        hub_columns += [f"{column} AS hub_{column}" for column in (*_SCREEN, *_PARITY)]
        max_overlap = (
            col("n_shingles") + col("hub_size") - _hamming_distance_to_hub(_PARITY)
        ) / 2
        is_candidate &= resemblance.is_reached(
            max_overlap, col("n_shingles"), col("hub_size")
        )
        is_candidate &= (
            _hamming_distance_to_hub(_SCREEN) <= resemblance.max_differing_bits
        )
    pairs = join_to_parents(
        members, hubs.selectExpr("bucket", *hub_columns), ["bucket"], spread_by="doc_id"
    )
    candidates = pairs.filter(is_candidate).filter("component_id != hub_group")
    by_pair = candidates.groupBy(
        least("doc_id", "other_id").alias("a"),
        greatest("doc_id", "other_id").alias("b"),
    )
    distinct_pairs = by_pair.agg(F.min("other_id").alias("other_id"))
    return _checkpoint_id_table(
        distinct_pairs.selectExpr("IF(other_id = a, b, a) AS doc_id", "other_id")
    )


def _hamming_distance_to_hub(columns: list[str]) -> Column:
    return expr(" + ".join(f"bit_count({column} ^ hub_{column})" for column in columns))


def _confirm(
    pairs: DataFrame, sets: DataFrame, resemblance: SimilarityConfig
) -> DataFrame:
    doc_sets = prefilter_by_keys(sets, pairs, "doc_id")
    other_sets = prefilter_by_keys(
        sets.toDF("other_id", "other_shingles"), pairs, "other_id"
    )
    joined = join_to_parents(
        pairs.join(doc_sets, "doc_id"),
        other_sets,
        ["other_id"],
        spread_by="doc_id",
        sample_from=pairs,
    )
    arrays = (
        array_intersect("shingles", "other_shingles"),
        "shingles",
        "other_shingles",
    )
    sizes = (F.size(array).cast("long") for array in arrays)
    return joined.filter(resemblance.is_reached(*sizes)).select("doc_id", "other_id")


def _filter_unresolved_members(
    members: DataFrame, groups: DataFrame, resemblance: SimilarityConfig
) -> DataFrame:
    """Keep the members that could still match a member of another group in their bucket.

    The next hubs come from the smallest groups. A bucket's largest group needs no hubs of its own, because it has
    been compared with all the other members once they have served as hubs.
    """
    n_shared = col("n_shared")
    n_shingles = col("n_shingles")
    members = members.filter(resemblance.is_reached(n_shared, n_shingles, n_shared))
    members = members.select("bucket", "doc_id", n_shingles, n_shared).join(
        groups, "doc_id", "left"
    )
    group_columns = {
        "component_id": coalesce("component_id", "doc_id"),
        "turn": coalesce("component_size", lit(1)),
    }
    members = _checkpoint_id_table(
        members.withColumns(group_columns).drop("component_size")
    )

    bucket_stats = members.groupBy("bucket").agg(
        (F.min("component_id") < F.max("component_id")).alias("is_mixed"),
        F.min("n_shingles").alias("smallest_set"),
        max_by("component_id", "turn").alias("largest_group"),
    )
    mixed_bucket_members = join_to_parents(
        members,
        _checkpoint_id_table(bucket_stats.filter("is_mixed")),
        ["bucket"],
        spread_by="doc_id",
    )
    unresolved = mixed_bucket_members.filter(
        resemblance.is_reached(n_shared, n_shingles, col("smallest_set"))
    )
    return _checkpoint_id_table(
        unresolved.selectExpr(
            *members.columns, "component_id != largest_group AS may_lead"
        )
    )


def _bucket_by_rare_shingles(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Rebucket the members' documents by each shingle that occurs in more than one group.

    Two documents only need to be compared in the bucket of their rarest shared shingle. There, their overlap is
    limited to that shingle and the more frequent ones, which is below the threshold for all but a document's rarest
    shingles. Shingles that occur in the same documents, such as those of one phrase, share a bucket.
    """
    documents = members.select("doc_id", "component_id").distinct()
    sets = materialize_and_clean_shuffle(
        prefilter_by_keys(sets, members, "doc_id").join(documents, "doc_id")
    )
    sets = sets.withColumn("n_shingles", F.size("shingles").cast("long"))
    entries = sets.select(
        "doc_id", "component_id", "n_shingles", explode("shingles").alias("bucket")
    )
    shingle_stats = entries.groupBy("bucket").agg(
        count("*").alias("frequency"),
        bit_xor(xxhash64("doc_id")).alias("holders"),
        (F.min("component_id") < F.max("component_id")).alias("is_mixed"),
    )
    shared_entries = join_to_parents(
        entries,
        _checkpoint_id_table(shingle_stats.filter("is_mixed")),
        ["bucket"],
        spread_by="doc_id",
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(
        desc("frequency"), "holders", "bucket"
    )
    ranked = shared_entries.withColumn(
        "n_shared", row_number().over(frequency_window).cast("long")
    )
    grouped = ranked.groupBy("doc_id", "n_shingles", col("holders").alias("bucket"))
    return grouped.agg(F.max("n_shared").alias("n_shared"))
