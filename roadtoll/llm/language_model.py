"""Score documents with a neural language model trained on the corpus itself.

Tokens are ASCII-lowercased words, plus an end-of-text token after each text. The network reads and predicts symbols:
each frequent token has its own symbol, and all other tokens are hashed into classes by prefix. A token's probability
is its symbol's probability times its share of that symbol's counts, with additive smoothing of 0.5. Each class also
reserves one unknown token, so the probabilities sum to 1 over an open vocabulary.

The full token counts stay in a DataFrame. Only the network and a fixed number of frequent tokens are broadcast.
"""

import copy
import math
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    explode,
    expr,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    posexplode,
    shiftright,
    size,
    xxhash64,
    zeroifnull,
)

from roadtoll.llm.arrays import (
    list_array,
    list_sums,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)
from roadtoll.llm.frequent import top_k_by_count
from roadtoll.llm.log_bilinear import LogBilinear, AdaGradTrainer
from roadtoll.llm.tasks import (
    OutputSchema,
    derive_corpus_hash_key,
    select_id_and_text,
    map_slices,
    slice_batches,
)
from roadtoll.llm.texts import Texts
from roadtoll.operators.joins import join_to_parents
from roadtoll.sources.scratch import materialize_and_clean_shuffle

SMOOTHING = 0.5
# Initial learning rate. It decays towards a quarter of this value by the end of training.
LEARNING_RATE = 0.15


@dataclass(frozen=True)
class Alphabet:
    """The `n_tokens` most frequent tokens, plus `n_classes` hash buckets for the rest, by `n_bytes`-byte prefix."""

    n_tokens: int
    n_classes: int
    n_bytes: int

    def __len__(self) -> int:
        return self.n_tokens + self.n_classes

    def classes(self, prefixes: np.ndarray) -> np.ndarray:
        return (
            (mix64(prefixes << 64 - 8 * self.n_bytes) >> 32) * np.uint64(self.n_classes)
            >> 32
        ).view(np.int64)

    def symbols(self, ranks: np.ndarray, prefixes: np.ndarray) -> np.ndarray:
        return np.where(
            (ranks >= 0) & (ranks < self.n_tokens),
            ranks,
            self.n_tokens + self.classes(prefixes),
        )


class _Tokens:
    """A tokenized batch of texts: token hashes (`keys`), token prefixes (`heads`) and per-text `offsets`."""

    def __init__(self, texts: pa.Array, hash_key: int):
        words = Texts.from_arrow(texts).lower().words()
        self.offsets = lengths_to_offsets(words.counts + 1)
        self.keys, self.heads = np.zeros(self.offsets[-1], np.int64), np.zeros(
            self.offsets[-1], np.uint64
        )
        positions = concat_ranges(self.offsets[:-1], words.counts)
        self.keys[positions] = words.hashes(hash_key).view(np.int64)
        self.heads[positions] = words.texts.heads(
            words.starts, words.ends - words.starts
        )


@dataclass(frozen=True)
class _TokenEncoder:
    """Encodes tokens as network symbols. `frequent_keys` and `frequent_counts` are sorted by frequency."""

    hash_key: int
    frequent_keys: np.ndarray
    frequent_counts: np.ndarray
    predicted: Alphabet
    context: tuple[Alphabet, ...]

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.frequent_keys)

    def code(self, tokens: _Tokens) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
        """Return each token's rank (-1 if rare), context and symbol. Contexts are left-padded with an extra symbol."""
        ranks = self._index.get_indexer(tokens.keys)
        contexts = []
        for distance, alphabet in enumerate(self.context, 1):
            symbols = np.roll(alphabet.symbols(ranks, tokens.heads), distance)
            symbols[
                concat_ranges(
                    tokens.offsets[:-1], np.minimum(np.diff(tokens.offsets), distance)
                )
            ] = len(alphabet)
            contexts.append(symbols)
        return ranks, contexts, self.predicted.symbols(ranks, tokens.heads)


@dataclass(frozen=True)
class _Scorer:
    """Scoring state. `masses` holds smoothed symbol counts; `log_normalisers` has one axis per context position."""

    coder: _TokenEncoder
    network: LogBilinear
    masses: np.ndarray
    log_normalisers: np.ndarray

    def partial_scores(self, batch: pa.RecordBatch) -> list:
        """Return the score terms that don't depend on rare-token counts, plus the rare tokens' keys."""
        tokens = _Tokens(batch["text"], self.coder.hash_key)
        ranks, contexts, symbols = self.coder.code(tokens)
        log_probabilities = (
            self.network.log_scores(contexts, symbols)
            - self.log_normalisers[tuple(contexts)]
        )
        log_counts = np.append(np.log10(self.coder.frequent_counts + SMOOTHING), 0)[
            ranks
        ]
        rare_positions = np.flatnonzero(ranks < 0)
        return [
            batch["doc_id"],
            np.diff(tokens.offsets),
            list_sums(log_probabilities - np.log(self.masses)[symbols], tokens.offsets)
            / math.log(10),
            list_sums(log_counts, tokens.offsets),
            list_array(
                np.searchsorted(rare_positions, tokens.offsets),
                tokens.keys[rare_positions],
            ),
        ]


@dataclass(frozen=True)
class LanguageModel:
    """A model trained on `n_tokens` tokens. `counts` has the `key` and count `n` of its `n_distinct` unique tokens."""

    counts: DataFrame
    n_tokens: int
    n_distinct: int
    scorer: _Scorer

    def score(self, docs: DataFrame) -> DataFrame:
        """Score every row of `docs`, regardless of its id. A null or empty text has only the end-of-text token.

        Returns:
            `doc_id`; `n_tokens`; `n_known`, the number of those tokens seen in training; `score`, the log10
            probability of the whole text; and `base_score`, the same under a smoothed unigram model.
        """
        scorer = docs.sparkSession.sparkContext.broadcast(self.scorer)
        schema = "doc_id long, n_tokens long, per_count double, log_counts double, rare array<long>"
        partial_scores = map_slices(
            select_id_and_text(docs),
            lambda batch: scorer.value.partial_scores(batch),
            schema,
        )
        partial_scores = materialize_and_clean_shuffle(
            partial_scores.withColumn("row", monotonically_increasing_id())
        )

        rare = partial_scores.select("row", explode("rare").alias("key"))
        rare = join_to_parents(rare, self.counts, ["key"], spread_by="row")
        rare = rare.groupBy("row").agg(
            count("*").alias("n"), F.sum(log10(col("n") + SMOOTHING)).alias("logs")
        )
        n_unknown = col("n_rare") - zeroifnull("n")
        log_counts = (
            col("log_counts") + zeroifnull("logs") + n_unknown * math.log10(SMOOTHING)
        )
        log_total = math.log10(self.n_tokens + SMOOTHING * (self.n_distinct + 1))
        with_rare_count = partial_scores.withColumn("n_rare", size("rare")).drop("rare")
        return with_rare_count.join(rare, "row", "left").select(
            "doc_id",
            "n_tokens",
            (col("n_tokens") - n_unknown).alias("n_known"),
            (log_counts - col("n_tokens") * log_total).alias("base_score"),
            (log_counts + col("per_count")).alias("score"),
        )


def train_language_model(
    docs: DataFrame,
    *,
    predicted: Alphabet = Alphabet(3072, 1024, n_bytes=4),
    context: tuple[Alphabet, ...] = (
        Alphabet(512, 511, n_bytes=3),
        Alphabet(64, 127, n_bytes=2),
    ),
    dimensions: int = 16,
    n_passes: int = 1,
    n_averagings: int = 4,
    tokens_per_shard: int = 1 << 20,
    n_frequent: int = 1 << 18,
) -> LanguageModel:
    """Count all tokens in `docs` and train a model on them. For an empty corpus, all classes are equally likely.

    A hash of each row determines its shard and its order within that shard. Each shard trains a replica of the
    network, and the replicas are averaged, so the model depends only on the rows and not on their partitioning.

    Args:
        predicted, context: the alphabets for the target token and the preceding tokens, nearest first. One
            normaliser is computed and broadcast for each combination of context symbols.
        n_passes: the number of training epochs.
        n_averagings: the number of splits per epoch. Parameters are averaged after each split.
        n_frequent: the maximum number of token counts to broadcast. The rest are looked up with a join.
    """
    docs = select_id_and_text(docs)
    hash_key = derive_corpus_hash_key(docs)
    counts = materialize_and_clean_shuffle(_count_tokens(docs, predicted, hash_key))
    frequent = top_k_by_count(counts, n_frequent)
    keys, classes, frequent_counts = (
        frequent[column].to_numpy() for column in ("key", "class", "n")
    )
    predicted, *context = (
        replace(alphabet, n_tokens=min(alphabet.n_tokens, len(keys)))
        for alphabet in (predicted, *context)
    )
    encoder = _TokenEncoder(hash_key, keys, frequent_counts, predicted, tuple(context))

    class_totals = np.zeros((predicted.n_classes, 2), np.int64)
    for class_id, *totals in (
        counts.groupBy("class").agg(F.sum("n"), count("*")).collect()
    ):
        class_totals[class_id] = totals
    n_tokens, n_distinct = class_totals.sum(axis=0).tolist()
    token_masses = frequent_counts[: predicted.n_tokens] + SMOOTHING
    excluded_masses = np.bincount(
        classes[: predicted.n_tokens], token_masses, predicted.n_classes
    )
    masses = np.concatenate(
        [
            token_masses,
            class_totals[:, 0] + SMOOTHING * (class_totals[:, 1] + 1) - excluded_masses,
        ]
    )

    network = LogBilinear(
        [len(alphabet) + 1 for alphabet in context], masses / masses.sum(), dimensions
    )
    n_shards = max(math.ceil(n_tokens / n_averagings / tokens_per_shard), 1)
    n_steps = n_passes * n_averagings
    sharded = docs.withColumns(
        {"draw": xxhash64("doc_id", "text"), "shard": pmod("draw", lit(n_shards))}
    )
    for step in range(n_steps):
        split = sharded.where(
            pmod(shiftright("draw", 32), lit(n_averagings)) == step % n_averagings
        )
        _train_and_average(
            network, encoder, split, step, LEARNING_RATE / (1 + 3 * step / n_steps)
        )
    scorer = _Scorer(
        encoder,
        network,
        masses,
        _precompute_log_normalisers(docs.sparkSession, network),
    )
    return LanguageModel(counts, n_tokens, n_distinct, scorer)


def _count_tokens(docs: DataFrame, alphabet: Alphabet, hash_key: int) -> DataFrame:
    def count_batch(batch: pa.RecordBatch) -> list:
        tokenized = (
            _Tokens(batch_slice["text"], hash_key)
            for batch_slice in slice_batches([batch])
        )
        tables = [
            pa.table(
                {
                    "key": tokens.keys,
                    "class": alphabet.classes(tokens.heads).astype(np.int32),
                }
            )
            for tokens in tokenized
        ]
        batch_counts = (
            pa.concat_tables(tables)
            .group_by(["key", "class"], use_threads=False)
            .aggregate([([], "count_all")])
        )
        return batch_counts.select(["key", "class", "count_all"]).columns

    counts = map_slices(
        docs, count_batch, "key long, class int, n long", slice_bytes=16 << 20
    )
    return counts.groupBy("key", "class").agg(F.sum("n").alias("n"))


def _train_and_average(
    network: LogBilinear,
    encoder: _TokenEncoder,
    docs: DataFrame,
    step: int,
    learning_rate: float,
) -> None:
    output = OutputSchema(docs.sparkSession, "n long, parameters array<float>")
    broadcast_model = docs.sparkSession.sparkContext.broadcast((network, encoder))

    def train_shard(shard: pa.Table) -> pa.Table:
        replica = copy.deepcopy(broadcast_model.value[0])
        local_encoder = broadcast_model.value[1]
        n_examples = 0
        trainer = AdaGradTrainer(
            replica, learning_rate, seed=(step, shard["shard"][0].as_py())
        )
        for batch in slice_batches(shard.sort_by("draw").combine_chunks().to_batches()):
            _, contexts, symbols = local_encoder.code(
                _Tokens(batch["text"], local_encoder.hash_key)
            )
            n_examples += len(symbols)
            trainer.learn(contexts, symbols)
        return output.table([[n_examples], [replica.parameters]])

    replicas = docs.groupBy("shard").applyInArrow(train_shard, output.schema)
    replicas = replicas.select("n", posexplode("parameters").alias("place", "value"))
    average = (
        replicas.groupBy("place")
        .agg(expr("sum(n * double(value)) / sum(n)").alias("value"))
        .toArrow()
    )
    network.parameters[average["place"].to_numpy()] = average["value"].to_numpy()
    broadcast_model.destroy()


def _precompute_log_normalisers(
    spark: SparkSession, network: LogBilinear
) -> np.ndarray:
    """Compute each context's normaliser once before scoring, as a large corpus has far more tokens than contexts."""

    @arrow_udf("double")
    def log_normaliser(context_ids: pa.Array) -> pa.Array:
        return pa.array(
            network.log_normalisers(
                np.unravel_index(context_ids.to_numpy(), network.context_sizes)
            )
        )

    table = (
        spark.range(math.prod(network.context_sizes))
        .withColumn("value", log_normaliser("id"))
        .toArrow()
    )
    return table.sort_by("id")["value"].to_numpy().reshape(network.context_sizes)
