"""Token alignment between two tokenizers, A and B, applied to the same texts.

A text is split into groups at the byte offsets where both tokenizers have a token boundary. Every A token is linked
to every B token in its group.

Both tokenizers first encode the whole text. An anchor is a byte offset at which both have a token that starts with
a space. Anchors split the ids into windows, usually one word long. Windows repeat, so alignment is memoized: within
a slice of texts, each distinct pair of id tuples is aligned once and the result is reused for its duplicates.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    count,
    explode,
    expr,
    inline,
    monotonically_increasing_id,
    shiftright,
    split,
    struct,
    transform,
)
from pyspark.sql.types import StructType

from roadtoll.llm.arrays import (
    list_array,
    list_sums,
    lengths_to_offsets,
    owners,
    concat_ranges,
    run_offsets,
    run_start_mask,
)
from roadtoll.llm.frequent import top_k_by_count
from roadtoll.llm.tasks import OutputSchema, select_id_and_text, map_slices
from roadtoll.llm.texts import Texts
from roadtoll.llm.tokenizer_files import SpacedTokenizer
from roadtoll.operators.joins import join_to_parents
from roadtoll.sources.scratch import (
    materialize,
    materialize_and_clean_shuffle,
    temporary_steps,
)

# A pair of ids is packed into one integer, with the A id shifted left by this many bits.
ID_BITS = 20
# Size of a slice of texts that share one cache of aligned windows.
MEMO_BYTES = 2 << 20
# Separator between a window's two id tuples. No valid id has this byte pattern.
_BETWEEN_TUPLES = pa.scalar(b"\xff" * 4, pa.large_binary())

_ALIGNED = """doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string,
    pairs array<long>, pair_links array<long>"""


def align_tokens(docs: DataFrame, a: SpacedTokenizer, b: SpacedTokenizer) -> DataFrame:
    """Align the tokens of each text without a shuffle, returning one row per input row regardless of its id.

    A text has no tokens if it is null or empty, or if either tokenizer alters its bytes. Each task holds whole texts
    in memory and needs about 80 times the size of the longest one.

    Returns:
        `doc_id`; the token counts `n_a` and `n_b`; `n_groups` and `n_links`; `groups`, the ids serialized as
        `a1,a2|b1;a3|b2,b3`; `pairs`, the distinct linked id pairs; and `pair_links`, the link count of each pair.
    """
    broadcast_tokenizers = docs.sparkSession.sparkContext.broadcast((a, b))

    def align_batch(batch: pa.RecordBatch) -> list:
        return [
            batch["doc_id"],
            *align_texts(batch["text"].to_pylist(), *broadcast_tokenizers.value),
        ]

    return map_slices(select_id_and_text(docs), align_batch, _ALIGNED, MEMO_BYTES)


def get_group_token_ids(groups: Column | str) -> Column:
    """Parse a document's `groups` string into an array of structs with the token id arrays `a` and `b`."""

    def parse_group(group: Column) -> Column:
        sides = (
            split(split(group, r"\|")[side], ",").cast("array<int>")
            for side in range(2)
        )
        return struct(*(ids.alias(name) for ids, name in zip(sides, "ab")))

    return transform(array_remove(split(groups, ";"), ""), parse_group)


def count_token_pairs(aligned: DataFrame) -> DataFrame:
    """Count the rows containing each linked pair, returning `pair`, `a_id`, `b_id`, the count `n` and `is_best`.

    `is_best` flags the pair with the highest count for its A id, including all ties.
    """
    pair = col("pair")
    counts = (
        aligned.select(explode("pairs").alias("pair"))
        .groupBy(pair)
        .agg(count("*").alias("n"))
    )
    counts = materialize_and_clean_shuffle(
        counts.withColumns(
            {"a_id": shiftright(pair, ID_BITS), "b_id": pair % (1 << ID_BITS)}
        )
    )
    max_counts = counts.groupBy("a_id").agg(F.max("n").alias("highest"))
    return counts.join(max_counts, "a_id").selectExpr(
        "pair", "int(a_id)", "int(b_id)", "n", "n = highest AS is_best"
    )


def with_link_support(aligned: DataFrame, n_frequent: int = 1 << 20) -> DataFrame:
    """Replace the pair columns of each aligned row with corpus-level support statistics for its links.

    `n_best` counts the links whose pair is flagged `is_best`, and `count_sum` sums the pair count `n` over all links.

    Args:
        aligned: the aligned rows. They are materialized, so drop unneeded columns first.
        n_frequent: maximum number of pair counts to broadcast. The rest are looked up with a join.
    """
    spark = aligned.sparkSession
    passthrough_schema = aligned.drop("pairs", "pair_links").schema
    support_ddl = "_best long, _sum long, _rare array<struct<pair: long, links: long>>"
    output = OutputSchema(
        spark, StructType([*passthrough_schema, *StructType.fromDDL(support_ddl)])
    )
    with temporary_steps():
        aligned = materialize_and_clean_shuffle(aligned)
        counts = materialize_and_clean_shuffle(
            count_token_pairs(aligned).select("pair", "n", "is_best")
        )
        broadcast_counts = spark.sparkContext.broadcast(
            top_k_by_count(counts, n_frequent)
        )

        def add_frequent_support(batches):
            frequent_pairs = _FrequentPairs(broadcast_counts.value)
            return (
                output.batch(
                    [
                        *batch.select(passthrough_schema.names).columns,
                        *frequent_pairs.support(batch),
                    ]
                )
                for batch in batches
            )

        partial_support = materialize_and_clean_shuffle(
            aligned.mapInArrow(add_frequent_support, output.schema).withColumn(
                "_row", monotonically_increasing_id()
            )
        )
        rare_support = join_to_parents(
            partial_support.select("_row", inline("_rare")),
            counts,
            ["pair"],
            spread_by="_row",
        )
        rare_support = rare_support.groupBy("_row").agg(
            *map(expr, ("sum(links * int(is_best)) _more_best", "sum(links * n) _more"))
        )
        totals = {
            "n_best": expr("_best + zeroifnull(_more_best)"),
            "count_sum": expr("_sum + zeroifnull(_more)"),
        }
        return materialize(
            partial_support.join(rare_support, "_row", "left")
            .withColumns(totals)
            .select(*passthrough_schema.names, *totals)
        )


class _FrequentPairs:
    def __init__(self, counts: pa.Table):
        self._index = pd.Index(counts["pair"].to_numpy())
        # A missing pair gets index -1, which selects the appended zero and adds nothing to the sums.
        self._values = [
            np.append(counts[column].to_numpy(), 0) for column in ("is_best", "n")
        ]

    def support(self, batch: pa.RecordBatch) -> list:
        offsets = lengths_to_offsets(batch["pairs"].value_lengths().to_numpy())
        pairs, link_counts = (
            batch[column].flatten().to_numpy() for column in ("pairs", "pair_links")
        )
        lookup_indices = self._index.get_indexer(pairs)
        rare_indices = np.flatnonzero(lookup_indices < 0)
        rare_pairs = pa.StructArray.from_arrays(
            [pairs[rare_indices], link_counts[rare_indices]], ["pair", "links"]
        )
        sums = (
            list_sums(link_counts * values[lookup_indices], offsets)
            for values in self._values
        )
        return [*sums, list_array(np.searchsorted(rare_indices, offsets), rare_pairs)]


@dataclass(frozen=True)
class _Tokens:
    """A ragged array of one tokenizer's ids: list `i` is `ids[offsets[i]:offsets[i + 1]]`."""

    vocabulary: Texts
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def encode(
        cls, texts: list[str | None], tokenizer: SpacedTokenizer
    ) -> tuple["_Tokens", np.ndarray]:
        """Tokenize the texts, returning the tokens and a mask of the non-empty texts that round-trip losslessly."""
        encoded = [
            tokenizer.encode(text) if text else np.zeros(0, np.int32) for text in texts
        ]
        tokens = cls(
            Texts.from_arrow(tokenizer.token_bytes),
            np.concatenate(encoded),
            lengths_to_offsets([*map(len, encoded)]),
        )
        token_bytes = Texts.from_arrow(tokenizer.token_bytes.take(tokens.ids))
        decoded = (
            Texts(token_bytes.data, token_bytes.offsets[tokens.offsets])
            .to_arrow(pa.binary())
            .to_pylist()
        )
        return tokens, np.array(
            [
                bool(text) and data == f" {text}".encode()
                for text, data in zip(texts, decoded)
            ]
        )

    def lists(self, starts: np.ndarray, lengths: np.ndarray) -> "_Tokens":
        return _Tokens(
            self.vocabulary,
            self.ids[concat_ranges(starts, lengths)],
            lengths_to_offsets(lengths),
        )

    def byte_offsets(self) -> np.ndarray:
        """Return each token's start offset in the concatenated bytes of all lists, followed by the end offset."""
        return lengths_to_offsets(self.vocabulary.lengths[self.ids])

    def has_space_mark(self) -> np.ndarray:
        return (
            self.vocabulary.data.take(self.vocabulary.offsets[:-1], mode="clip")
            == ord(" ")
        )[self.ids]

    def as_bytes(self, offsets: np.ndarray) -> pa.Array:
        """Pack the ids between each pair of consecutive offsets into one binary value."""
        return (
            Texts(self.ids.view(np.uint8), self.ids.itemsize * offsets)
            .to_arrow(pa.binary())
            .cast(pa.large_binary())
        )


def align_texts(
    texts: list[str | None], a: SpacedTokenizer, b: SpacedTokenizer
) -> list:
    """Align a batch of texts and return the output columns of `align_tokens`, except `doc_id`."""
    sides, is_lossless = zip(_Tokens.encode(texts, a), _Tokens.encode(texts, b))
    if not (is_valid := np.logical_and(*is_lossless)).all():
        sides = [
            side.lists(side.offsets[:-1], np.diff(side.offsets) * is_valid)
            for side in sides
        ]

    anchors = _find_shared_boundaries(sides, [side.has_space_mark() for side in sides])
    window_keys = pc.binary_join_element_wise(
        *map(_Tokens.as_bytes, sides, anchors), _BETWEEN_TUPLES
    ).dictionary_encode()
    window_ids = window_keys.indices.to_numpy()
    representatives = np.zeros(len(window_keys.dictionary), np.int64)
    representatives[window_ids] = np.arange(len(window_ids))
    cache = _AlignedWindows(
        [
            side.lists(bounds[representatives], np.diff(bounds)[representatives])
            for side, bounds in zip(sides, anchors)
        ]
    )

    window_offsets = np.searchsorted(anchors[0], sides[0].offsets)
    pair_offsets, pairs, link_counts = cache.links_of(window_ids, window_offsets)
    return [
        *(np.diff(side.offsets) for side in sides),
        list_sums(cache.n_groups[window_ids], window_offsets),
        list_sums(link_counts, pair_offsets),
        _join_strings(cache.written.take(window_ids), window_offsets, ";"),
        list_array(pair_offsets, pairs),
        list_array(pair_offsets, link_counts),
    ]


def _find_shared_boundaries(
    sides: list[_Tokens], candidate_masks: list[np.ndarray]
) -> list[np.ndarray]:
    """Return each side's indices of candidate tokens whose start offset both sides share, plus the end index."""
    candidates = [run_offsets(mask) for mask in candidate_masks]
    starts = [side.byte_offsets()[indices] for side, indices in zip(sides, candidates)]
    n_sides = np.zeros(starts[0][-1] + 1, np.int8)
    for side_starts in starts:
        n_sides[side_starts] += 1
    return [
        indices[n_sides[side_starts] == len(sides)]
        for indices, side_starts in zip(candidates, starts)
    ]


def _join_strings(parts: pa.Array, offsets: np.ndarray, separator: str) -> pa.Array:
    return pc.binary_join(list_array(offsets, parts), separator)


class _AlignedWindows:
    """Alignment results per window: the group count (`n_groups`), the serialized groups (`written`) and the links."""

    def __init__(self, sides: list[_Tokens]):
        group_bounds = _find_shared_boundaries(
            sides, [np.ones(len(side.ids), bool) for side in sides]
        )
        group_offsets = np.searchsorted(group_bounds[0], sides[0].offsets)
        self.n_groups = np.diff(group_offsets)
        serialized = (
            _join_strings(pa.array(side.ids).cast(pa.string()), bounds, ",")
            for side, bounds in zip(sides, group_bounds)
        )
        self.written = _join_strings(
            pc.binary_join_element_wise(*serialized, "|"), group_offsets, ";"
        )

        # Aggregate ids before pairing them, since a run of one letter can form a single arbitrarily long group.
        (a_groups, a_ids, a_counts), (b_groups, b_ids, b_counts) = (
            _count_values_per_list(owners(np.diff(bounds)), side.ids, ID_BITS)
            for side, bounds in zip(sides, group_bounds)
        )
        b_offsets = lengths_to_offsets(np.bincount(b_groups))
        n_matches = np.diff(b_offsets)[a_groups]
        a_indices = owners(n_matches)
        b_indices = concat_ranges(b_offsets[a_groups], n_matches)
        self._pairs = a_ids[a_indices] << ID_BITS | b_ids[b_indices]
        self._links = a_counts[a_indices] * b_counts[b_indices]
        self._offsets = lengths_to_offsets(np.bincount(a_groups[a_indices]))[
            group_offsets
        ]

    def links_of(
        self, window_ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Aggregate the links of each list of windows, returning offsets, distinct pairs and their link counts."""
        n_pairs = np.diff(self._offsets)[window_ids]
        pair_indices = concat_ranges(self._offsets[window_ids], n_pairs)
        list_indices = owners(list_sums(n_pairs, offsets))
        list_indices, pairs, link_counts = _count_values_per_list(
            list_indices,
            self._pairs[pair_indices],
            2 * ID_BITS,
            self._links[pair_indices],
        )
        return (
            np.searchsorted(list_indices, np.arange(len(offsets))),
            pairs,
            link_counts,
        )


def _count_values_per_list(
    list_indices: np.ndarray,
    values: np.ndarray,
    n_bits: int,
    weights: np.ndarray | None = None,
) -> list[np.ndarray]:
    """Group by list and value, returning sorted list indices, values and total weights. Most weights should be 1."""
    keys = list_indices << n_bits | values
    sorted_keys = np.sort(keys)
    run_bounds = run_offsets(run_start_mask(sorted_keys))
    distinct_keys = sorted_keys[run_bounds[:-1]]
    totals = np.diff(run_bounds)
    if weights is not None:
        weighted_indices = np.flatnonzero(weights != 1)
        np.add.at(
            totals,
            np.searchsorted(distinct_keys, keys[weighted_indices]),
            weights[weighted_indices] - 1,
        )
    return [distinct_keys >> n_bits, distinct_keys & (1 << n_bits) - 1, totals]
