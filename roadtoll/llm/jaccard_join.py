"""An exact Jaccard similarity join of documents on their word shingles, using metric space partitioning.

Pivots partition the space into Voronoi cells, and documents near cell boundaries are replicated into windows. Cells
and windows are split recursively until they are small: by Spark while they are too large for one task, and then
within the task. Every link is verified there against the actual shingles.

Unrelated texts are all at distance 1 from each other and from any pivot, so pivots cannot separate them. A blocking
step therefore first groups the texts into blocks with provably no links between them, which are then partitioned.
"""

from dataclasses import dataclass
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    explode,
    expr,
    lit,
    octet_length,
    row_number,
    sha2,
    unhex,
    xxhash64,
)

from roadtoll.llm.arrays import list_array
from roadtoll.llm.components import connected_components, find_component_roots
from roadtoll.llm.tasks import OutputSchema, select_docs_with_id, map_slices
from roadtoll.llm.voronoi import (
    FIRST_SIDE,
    IN_CELL,
    MAX_RINGS,
    SAMPLE_SIZE,
    SECOND_SIDE,
    VoronoiCells,
    ShingleSets,
    join_region,
    choose_ring_count,
)
from roadtoll.operators.dedup import deduplicate_by_key
from roadtoll.operators.joins import join_to_parents
from roadtoll.operators.membership import prefilter_by_keys
from roadtoll.operators.ranking import top_n
from roadtoll.sources.scratch import (
    materialize,
    materialize_and_clean_shuffle,
    temporary_steps,
)

# Schema of a region member: a distinct text, identified by the smallest id among its exact duplicates.
_MEMBER = "region string, side byte, doc_id long, digest binary, lot long, copies long, text string"
_TEXT_COLUMNS = ["doc_id", "digest", "lot", "copies", "text"]
_LINK = "doc_id long, other_id long, digest binary, n_links long"


@dataclass(frozen=True)
class JaccardJoin:
    """Join settings. Two texts are linked if the Jaccard similarity of their shingles is at least `percent` / 100.

    The other settings affect only performance. A low `percent` is also slower: below about 75, most blocks merge.

    Attributes:
        count_links: whether to find every link. If false, texts linked to the same pivot aren't compared with each
            other, so the cost of a near-duplicate cluster is linear in its size.
        leaf_size: groups of at most this many texts are compared pairwise.
        task_bytes: a region with more bytes of text than this is split across multiple tasks.
    """

    shingle_words: int = 3
    percent: int = 90
    count_links: bool = False
    leaf_size: int = 256
    task_bytes: int = 4 << 20

    def __post_init__(self):
        if not 0 < self.percent <= 100 or self.leaf_size < MAX_RINGS:
            raise ValueError(
                f"percent must be from 1 to 100, and leaf_size at least {MAX_RINGS}"
            )


def find_jaccard_components(
    docs: DataFrame, join: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Return each document's `doc_id`, `n_shingles` and `component_id`, the smallest id in its connected component.

    With `count_links`, `n_links` is the number of other rows it is linked to. Null texts and texts without words
    have no links. Rows with a null id are dropped; rows with a duplicate id are all returned, in the same component.
    A task holds full texts and needs about 25 times their size in memory.
    """
    docs = select_docs_with_id(
        docs, unhex(sha2(col("text").cast("string"), 256)).alias("digest")
    )
    with temporary_steps():
        schema = "doc_id long, digest binary, n_shingles long, keys array<long>"
        signatures = materialize_and_clean_shuffle(
            map_slices(docs, partial(_compute_signatures, join), schema)
        )
        by_digest = signatures.filter("n_shingles > 0").groupBy("digest")
        canonical = materialize_and_clean_shuffle(
            by_digest.agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
        )
        links = _join_regions(
            _find_candidate_members(docs, signatures, canonical, join), join
        )

        canonical_ids = canonical.withColumnRenamed("doc_id", "other_id")
        rows = materialize_and_clean_shuffle(
            join_to_parents(
                signatures.drop("keys"),
                canonical_ids,
                ["digest"],
                "left",
                spread_by="doc_id",
            )
        )
        edges = (
            links.select("doc_id", "other_id")
            .distinct()
            .union(rows.select("doc_id", "other_id"))
        )
        rows = rows.join(
            connected_components(
                materialize_and_clean_shuffle(edges.filter("doc_id != other_id"))
            ),
            "doc_id",
            "left",
        )
        columns = [
            "doc_id",
            "n_shingles",
            "coalesce(component_id, doc_id) AS component_id",
        ]
        if join.count_links:
            link_counts = links.groupBy("digest").agg(F.sum("n_links").alias("n_links"))
            rows = join_to_parents(
                rows,
                link_counts,
                ["digest"],
                "left",
                spread_by="doc_id",
                sample_from=signatures,
            )
            columns.append("zeroifnull(n_links) + zeroifnull(copies - 1) AS n_links")
        return materialize(rows.selectExpr(*columns))


def _compute_signatures(join: JaccardJoin, batch: pa.RecordBatch) -> list:
    sets = ShingleSets.of(batch["text"], join.shingle_words)
    return [
        batch["doc_id"],
        batch["digest"],
        sets.sizes,
        list_array(*sets.signatures(join.percent)),
    ]


def _find_candidate_members(
    docs: DataFrame, signatures: DataFrame, canonical: DataFrame, join: JaccardJoin
) -> DataFrame:
    """Return the distinct texts that share a block with another text, using the block id as `region`."""
    canonical_signatures = signatures.join(canonical, ["digest", "doc_id"], "left_semi")
    blocks = _components_by_shared_key(
        canonical_signatures.select("doc_id", explode("keys").alias("key"))
    )
    texts = deduplicate_by_key(
        prefilter_by_keys(docs, blocks, "doc_id"), ["digest"], ["doc_id"]
    ).drop("doc_id")
    members = materialize_and_clean_shuffle(
        texts.join(canonical.join(blocks, "doc_id"), "digest")
    )

    is_large = col("component_size") > join.leaf_size
    if not (
        large := members.filter(is_large).drop("component_id", "component_size")
    ).isEmpty():
        members = members.filter(~is_large).unionByName(
            large.join(
                _components_by_shared_key(_prefix_filter_keys(large, join)), "doc_id"
            )
        )
    region_columns = {
        "region": col("component_id").cast("string"),
        "side": lit(IN_CELL).cast("byte"),
    }
    return members.withColumns({**region_columns, "lot": xxhash64("digest")}).select(
        *region_columns, *_TEXT_COLUMNS
    )


def _components_by_shared_key(keys: DataFrame) -> DataFrame:
    """Find connected components of documents sharing a `key`, by linking each to the smallest id with that key."""
    key_stats = keys.groupBy("key").agg(
        F.min("doc_id").alias("other_id"), F.count("*").alias("n")
    )
    shared_keys = materialize_and_clean_shuffle(key_stats.filter("n > 1").drop("n"))
    edges = join_to_parents(
        materialize_and_clean_shuffle(prefilter_by_keys(keys, shared_keys, "key")),
        shared_keys,
        ["key"],
        spread_by="doc_id",
    )
    return connected_components(
        materialize_and_clean_shuffle(edges.select("doc_id", "other_id").distinct())
    )


def _prefix_filter_keys(texts: DataFrame, join: JaccardJoin) -> DataFrame:
    """Return each text's prefix filter keys: its rarest shingles, one more than a linked text can be missing.

    Keys unique to one text are omitted. This splits blocks that are connected only by boilerplate.
    """

    def hash_shingles(batch: pa.RecordBatch) -> list:
        sets = ShingleSets.of(batch["text"], join.shingle_words)
        return [
            batch["doc_id"],
            batch["lot"],
            sets.sizes,
            list_array(sets.offsets, sets.hashes.view(np.int64)),
        ]

    texts = texts.select("doc_id", xxhash64("digest").alias("lot"), "text")
    sets = materialize_and_clean_shuffle(
        map_slices(
            texts, hash_shingles, "doc_id long, lot long, size long, keys array<long>"
        )
    )
    keys = sets.select("doc_id", "lot", "size", explode("keys").alias("key"))
    shared_keys = join_to_parents(
        keys,
        materialize_and_clean_shuffle(keys.groupBy("key").count().filter("count > 1")),
        ["key"],
        spread_by="lot",
    )
    frequency_rank = row_number().over(
        Window.partitionBy("doc_id", "lot").orderBy(desc("count"), "key")
    )
    ranked = shared_keys.withColumn("rank", frequency_rank.cast("long"))
    return materialize_and_clean_shuffle(
        ranked.filter(100 * col("rank") >= join.percent * col("size")).select(
            "doc_id", "key"
        )
    )


def _join_regions(members: DataFrame, join: JaccardJoin) -> DataFrame:
    """Join each region and return `_LINK` rows: a text, one in its component, and its link count in that region."""
    output = OutputSchema(members.sparkSession, _LINK)
    links = []

    def join_in_task(rows: pa.Table) -> pa.Table:
        return output.table(_join_in_memory(rows, join))

    for depth in count():
        regions = materialize_and_clean_shuffle(_find_unresolved_regions(members, join))
        join_members = partial(
            join_to_parents, members, key=["region"], spread_by="lot"
        )
        links.append(
            materialize_and_clean_shuffle(
                join_members(regions.filter("n_tasks = 1"))
                .groupBy("region")
                .applyInArrow(join_in_task, _LINK)
            )
        )
        if (large_regions := regions.filter("n_tasks > 1")).isEmpty():
            return reduce(DataFrame.union, links)
        split_rows = materialize_and_clean_shuffle(
            _split_regions_across_tasks(join_members(large_regions), join, depth)
        )
        links.append(
            split_rows.filter("region IS NULL").select(
                "doc_id", "other_id", "digest", lit(0)
            )
        )
        members = split_rows.filter("region IS NOT NULL").drop("other_id")


def _find_unresolved_regions(members: DataFrame, join: JaccardJoin) -> DataFrame:
    """Return the regions that still have pairs to compare, with the number of tasks each needs as `n_tasks`."""
    regions = members.groupBy("region").agg(
        F.count("*").alias("n_texts"),
        expr(
            f"bool_or(side != {FIRST_SIDE}) AND bool_or(side != {SECOND_SIDE}) AS has_both_sides"
        ),
        ceil(F.sum(octet_length("text")) / join.task_bytes).alias("n_tasks"),
    )
    n_tasks = f"IF(n_texts > {MAX_RINGS}, least(n_tasks, n_texts), 1) AS n_tasks"
    return regions.filter("n_texts > 1 AND has_both_sides").selectExpr(
        "region", n_tasks
    )


def _join_in_memory(rows: pa.Table, join: JaccardJoin) -> list:
    sets = ShingleSets.of(rows["text"], join.shingle_words)
    copies = rows["copies"].to_numpy()
    text_hashes = rows["lot"].to_numpy()
    sides = rows["side"].to_numpy()
    roots = np.arange(len(rows))
    n_links = np.zeros(len(rows), np.int64)
    for links in join_region(
        sets, text_hashes, sides, join.percent, join.count_links, join.leaf_size
    ):
        if links.size:
            roots = find_component_roots(*roots[links], len(rows))[roots]
            np.add.at(n_links, links.ravel(), copies[links[::-1].ravel()])
    ids = rows["doc_id"].to_numpy()
    linked = np.flatnonzero(n_links)
    return [
        ids[linked],
        ids[roots[linked]],
        rows["digest"].take(linked),
        n_links[linked],
    ]


def _split_regions_across_tasks(
    members: DataFrame, join: JaccardJoin, depth: int
) -> DataFrame:
    """Return the subregion members, plus texts linked to a pivot, with a null region and the pivot id as `other_id`.

    Each task gets one shard of a region and the same small sample of it, so all tasks derive the same cells.
    """
    output = OutputSchema(members.sparkSession, f"{_MEMBER}, other_id long")

    def split_shard(rows: pa.Table) -> pa.Table:
        sets = ShingleSets.of(rows["text"], join.shingle_words)
        is_sample = rows["is_sample"].to_numpy()
        n_rings = choose_ring_count(rows["n_tasks"][0].as_py())
        shard_indices = np.flatnonzero(~is_sample)
        cells = VoronoiCells(
            sets,
            rows["lot"].to_numpy(),
            np.flatnonzero(is_sample),
            join.percent,
            n_rings,
        )
        (linked, pivots), regions = cells.split(
            shard_indices, rows["side"].to_numpy()[shard_indices], join.count_links
        )
        parts = [
            rows.select(["doc_id", "digest"])
            .take(linked)
            .append_column("other_id", rows["doc_id"].take(pivots))
        ]
        for (first_cell, second_cell), (text_indices, sides) in regions.items():
            region_ids = pa.repeat(
                f"{rows['region'][0]}/{first_cell}-{second_cell}", len(text_indices)
            )
            region_rows = (
                rows.select(_TEXT_COLUMNS)
                .take(text_indices)
                .append_column("region", region_ids)
            )
            parts.append(region_rows.append_column("side", pa.array(sides, pa.int8())))
        combined = pa.concat_tables(
            [rows.slice(0, 0), *parts], promote_options="default"
        )
        return output.table(combined.select(output.schema.names).columns)

    hashed = members.withColumn("draw", xxhash64("lot", lit(depth)))
    shards = hashed.selectExpr("*", "pmod(draw, n_tasks) AS task", "false AS is_sample")
    samples = top_n(hashed, SAMPLE_SIZE, ["draw"], per=["region"]).drop("rang")
    samples = samples.selectExpr(
        "*", "explode(sequence(0L, n_tasks - 1)) AS task", "true AS is_sample"
    )
    return (
        shards.union(samples)
        .groupBy("region", "task")
        .applyInArrow(split_shard, output.schema)
    )
