"""Passage-level deduplication: remove passages that already appear in earlier documents.

Recompression gives identical passages the same interior symbols. The first aggregation pass counts high-level symbols
across the corpus. A window containing a unique symbol cannot be a duplicate, which prunes most of the text. The
remaining candidate windows are verified by a second pass, which finds the first document with the same symbols in
the same order across the entire window.

Texts larger than a shard are split into overlapping blocks, which are distributed across all shards.

All hashes derive from a secret key generated for each run, so an attacker cannot publish words crafted to collide.
"""

import secrets
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    flatten,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    transform,
)
from pyspark.sql.types import StructType

from roadtoll.llm.arrays import (
    interval_mask,
    list_array,
    list_sums,
    merge_intervals,
    pair_hash,
    run_offsets,
    run_start_mask,
)
from roadtoll.llm.blocks import split_word_blocks
from roadtoll.llm.census import SHARD_BYTES, Ballot, Shards
from roadtoll.llm.recompression import find_interior_symbols, fingerprint_passages
from roadtoll.llm.tasks import OutputSchema, select_docs_with_id
from roadtoll.llm.texts import Texts, Words
from roadtoll.sources.scratch import materialize_and_clean_shuffle

# Shorter symbols are almost all common phrases and would not prune any windows.
MIN_SYMBOL_WORDS = 3
# Blocks are hash-partitioned, so they must be small relative to a shard to avoid skew.
BLOCKS_PER_SHARD = 16

_RESULT_SCHEMA = "doc_id long, text string, n_words long, n_removed long, removed array<struct<start: long, end: long>>"
_BLOCK_SCHEMA = "doc_id long, text string, row long, first_word long"


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 13,
    *,
    keep: Sequence[str] = (),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove every span of `window` consecutive words that also appears in a document with a smaller id.

    Words are matched exactly, against the original input. Repeats within a document or between rows with the same id
    are retained, and each such row is returned. Rows with a null id are dropped. Null texts stay null. Each task
    parses about `shard_bytes` at a time, regardless of text length.

    Returns:
        `doc_id`; `text` without the removed words and their trailing whitespace; `n_words` and `n_removed`; `removed`,
        the removed spans as zero-based, end-exclusive word offsets; and the columns in `keep`, whose names must not
        collide with these.
    """
    passthrough_cols = [
        col(column).alias(f"kept_{index}") for index, column in enumerate(keep)
    ]
    df = select_docs_with_id(docs, *passthrough_cols)
    shards = Shards(df, ["doc_id"], shard_bytes)
    search = _Search(window, shards.count)
    if shards.has_oversized_text:
        deduped_df = _remove_passages_blockwise(df, shards, search, shard_bytes)
    else:
        deduped_df = _remove_passages(df, shards, search)
    return deduped_df.toDF(*StructType.fromDDL(_RESULT_SCHEMA).names, *keep)


def _build_result_schema(df: DataFrame) -> StructType:
    return StructType(StructType.fromDDL(_RESULT_SCHEMA).fields + df.schema.fields[2:])


def _remove_passages(df: DataFrame, shards: Shards, search: "_Search") -> DataFrame:
    symbols_df = shards.census(search.symbol_ballot).withColumn(
        "about_symbols", lit(True)
    )
    windows_df = shards.census(search.window_ballot, symbols_df).withColumn(
        "about_symbols", lit(False)
    )
    return shards.apply(
        search.cut, symbols_df.union(windows_df), _build_result_schema(df)
    )


def _remove_passages_blockwise(
    df: DataFrame, shards: Shards, search: "_Search", shard_bytes: int
) -> DataFrame:
    """Remove repeated passages, processing oversized texts as overlapping blocks.

    Every window falls within one block, so a text's removed spans are the union of its blocks' removed spans.
    """
    spark = df.sparkSession
    block_bytes = shard_bytes // BLOCKS_PER_SHARD + 1
    is_oversized = coalesce(octet_length("text"), lit(0)) > shard_bytes
    oversized_df = materialize_and_clean_shuffle(
        df.filter(is_oversized).withColumn("row", monotonically_increasing_id())
    )
    blocks_df = oversized_df.mapInArrow(
        partial(
            _split_into_blocks,
            OutputSchema(spark, _BLOCK_SCHEMA),
            search.window,
            block_bytes,
        ),
        _BLOCK_SCHEMA,
    )
    combined_df = df.filter(~is_oversized).unionByName(
        blocks_df, allowMissingColumns=True
    )
    deduped_df = materialize_and_clean_shuffle(
        _remove_passages(
            combined_df,
            shards.holding(combined_df, ["doc_id", "row", "first_word"]),
            search,
        )
    )

    def collect_doc_offsets(bound: str) -> Column:
        doc_offsets = transform(
            col("removed")[bound], lambda offset: offset + col("first_word")
        )
        return flatten(collect_list(doc_offsets)).alias(f"{bound}s")

    n_words = F.max(col("first_word") + col("n_words")).alias("n_words")
    spans_df = (
        deduped_df.dropna(subset="row")
        .groupBy("row")
        .agg(n_words, collect_doc_offsets("start"), collect_doc_offsets("end"))
    )
    output = OutputSchema(spark, _build_result_schema(df))
    joined_df = oversized_df.join(spans_df.hint("merge"), "row").drop("row")
    deduped_oversized_df = joined_df.mapInArrow(
        partial(_remove_spans_from_long_texts, output, block_bytes), output.schema
    )
    return (
        deduped_df.filter(isnull("row"))
        .drop("row", "first_word")
        .union(deduped_oversized_df)
    )


def _iter_single_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(index, 1) for batch in batches for index in range(len(batch)))


def _split_into_blocks(
    output: OutputSchema,
    window: int,
    block_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for row in _iter_single_rows(batches):
        for first_word, block in split_word_blocks(
            Texts.from_arrow(row["text"]), window - 1, block_bytes
        ):
            yield output.batch(
                [row["doc_id"], block.to_arrow(pa.string()), row["row"], [first_word]]
            )


def _remove_spans_from_long_texts(
    output: OutputSchema, block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row in _iter_single_rows(batches):
        starts, ends = merge_intervals(
            row["starts"].flatten().to_numpy(), row["ends"].flatten().to_numpy()
        )
        deduped_blocks = []
        for first_word, block in split_word_blocks(
            Texts.from_arrow(row["text"]), 0, block_bytes
        ):
            words = block.words()
            overlapping = slice(
                np.searchsorted(ends, first_word),
                np.searchsorted(starts, first_word + len(words)),
            )
            block_bounds = (
                np.clip(bounds[overlapping] - first_word, 0, len(words))
                for bounds in (starts, ends)
            )
            deduped_blocks.append(
                Texts.from_arrow(
                    _remove_words(words, interval_mask(*block_bounds, len(words)))[0]
                ).data
            )
        text = Texts.single(np.concatenate(deduped_blocks)).to_arrow(pa.string())
        spans = list_array(
            [0, len(starts)],
            pa.StructArray.from_arrays([starts, ends], ["start", "end"]),
        )
        passthrough_cols = row.drop_columns(
            ["doc_id", "text", "n_words", "starts", "ends"]
        ).columns
        yield output.batch(
            [
                row["doc_id"],
                text,
                row["n_words"],
                [(ends - starts).sum()],
                spans,
                *passthrough_cols,
            ]
        )


@dataclass(frozen=True)
class _Search:
    """The three passes over a shard: count symbols, verify candidate windows and remove duplicates."""

    window: int
    n_buckets: int
    key: int = field(default_factory=lambda: secrets.randbits(64))

    def symbol_ballot(self, rows: pa.Table) -> Ballot:
        return _ParsedShard(rows, self).symbol_ballot

    def window_ballot(self, rows: pa.Table, symbol_stats: pa.Table) -> Ballot:
        shard = _ParsedShard(rows, self)
        return shard.window_ballot(shard.suspects(symbol_stats))

    def cut(self, rows: pa.Table, stats: pa.Table) -> list:
        shard = _ParsedShard(rows, self)
        is_symbol_stat = stats["about_symbols"]
        candidate_starts = shard.suspects(stats.filter(is_symbol_stat))
        min_doc_ids = (
            shard.window_ballot(candidate_starts)
            .tally(stats.filter(pc.invert(is_symbol_stat)))
            .claims
        )
        duplicate_starts = candidate_starts[
            min_doc_ids < shard.claims(candidate_starts)
        ]
        texts, *removal_cols = _remove_words(
            shard.words,
            interval_mask(
                duplicate_starts, duplicate_starts + self.window, len(shard.words)
            ),
        )
        texts = pc.if_else(rows["text"].is_valid(), texts, None)
        return [
            rows["doc_id"],
            texts,
            *removal_cols,
            *rows.drop_columns(["doc_id", "text", "shard"]).columns,
        ]


class _ParsedShard:
    """A shard's texts parsed as a single sequence.

    Row order varies between passes, so symbols whose context crosses a document boundary are dropped.
    """

    def __init__(self, rows: pa.Table, search: _Search):
        self._search = search
        self._ids = rows["doc_id"].to_numpy()
        self.words = Texts.from_arrow(rows["text"]).words()
        self._tokens = self.words.hashes(search.key)
        symbols = find_interior_symbols(self._tokens, search.window, MIN_SYMBOL_WORDS)
        doc_idx = np.concatenate([[-1], self.words.owners, [-2]])
        self._symbols = symbols.take(
            np.flatnonzero(
                doc_idx[symbols.context_starts + 1] == doc_idx[symbols.context_ends]
            )
        )
        # Half of the hash is enough here: a collision only sends extra candidate windows to the second pass.
        hashes = self._symbols.names
        placeholder_ids = np.zeros(len(hashes), np.uint8)
        self.symbol_ballot = Ballot(
            hashes.astype(np.uint32), hashes >> 32, placeholder_ids, search.n_buckets
        )

    def suspects(self, symbol_stats: pa.Table) -> np.ndarray:
        """Return the start offsets of candidate windows, whose interior symbols all occur more than once."""
        unique_symbols = self._symbols.take(
            np.flatnonzero(self.symbol_ballot.tally(symbol_stats).counts == 1)
        )
        earliest_starts = np.maximum(
            unique_symbols.context_ends - self._search.window, 0
        )
        is_pruned = interval_mask(
            earliest_starts, unique_symbols.context_starts + 1, len(self.words)
        )
        starts = self.words.window_starts(self._search.window)
        return starts[~is_pruned[starts]]

    def window_ballot(self, starts: np.ndarray) -> Ballot:
        """Fingerprint the windows at `starts`. Fingerprints ignore surrounding text, so only their words are parsed."""
        positions = np.flatnonzero(
            interval_mask(starts, starts + self._search.window, len(self.words))
        )
        local_starts = np.searchsorted(positions, starts)
        hashes = fingerprint_passages(
            self._tokens[positions], local_starts, local_starts + self._search.window
        )
        return Ballot(
            pair_hash(*hashes, 1),
            pair_hash(*hashes, 2),
            self.claims(starts),
            self._search.n_buckets,
        )

    def claims(self, starts: np.ndarray) -> np.ndarray:
        """Return each window's document id as an order-preserving unsigned integer."""
        return (self._ids.view(np.uint64) ^ np.uint64(1 << 63))[
            self.words.owners[starts]
        ]


def _remove_words(words: Words, is_removed: np.ndarray) -> list:
    run_bounds = run_offsets(run_start_mask(is_removed, words.owners))
    is_removed_run = is_removed[run_bounds[:-1]]
    starts = run_bounds[:-1][is_removed_run]
    ends = run_bounds[1:][is_removed_run]
    doc_idx, texts = words.owners[starts], words.texts
    byte_ends = np.minimum(
        np.append(words.starts, len(texts.data))[ends], texts.offsets[doc_idx + 1]
    )
    spans = pa.StructArray.from_arrays(
        [starts - words.offsets[doc_idx], ends - words.offsets[doc_idx]],
        ["start", "end"],
    )
    return [
        texts.without(words.starts[starts], byte_ends).to_arrow(pa.string()),
        words.counts,
        list_sums(is_removed, words.offsets, np.int64),
        list_array(np.searchsorted(starts, words.offsets), spans),
    ]
