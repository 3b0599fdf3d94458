import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from roadtoll.llm.language_model import Alphabet, _Tokens, train_language_model
from roadtoll.llm.log_bilinear import LogBilinear
from roadtoll.llm.queries import language_model_scores
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm.brute_force import tokenize_lowercase
from tests.llm.corpora import (
    HASH_COLLISION_WORDS,
    EDGE_CASE_TEXTS,
    create_docs_df,
    random_text,
    read_docs,
)

SMALL_MODEL_PARAMS = {
    "predicted": Alphabet(30, 8, 2),
    "context": (Alphabet(30, 4, 2), Alphabet(30, 4, 2)),
    "n_frequent": 40,
}


def expected_unigram_scores(training: list, docs: list) -> list[tuple]:
    counts = Counter(
        token for _, text in training for token in [*tokenize_lowercase(text), None]
    )
    total = counts.total() + 0.5 * (len(counts) + 1)
    freqs = [
        (doc_id, [counts[token] for token in [*tokenize_lowercase(text), None]])
        for doc_id, text in docs
    ]
    return [
        (
            i,
            len(ns),
            sum(n > 0 for n in ns),
            sum(math.log10((n + 0.5) / total) for n in ns),
        )
        for i, ns in freqs
    ]


def generate_lag_two_text(rng: random.Random) -> str:
    """Generate text in which each word usually repeats the word two positions earlier."""
    words = random_text(rng, 2, vocabulary=20).split()
    for _ in range(100):
        words.append(
            words[-2] if rng.random() < 0.8 else random_text(rng, 1, vocabulary=20)
        )
    return " ".join(words)


@pytest.fixture(scope="module")
def training() -> list:
    rng = random.Random(0)
    return list(
        enumerate(
            [
                *(generate_lag_two_text(rng) for _ in range(1500)),
                random_text(rng, 3000, vocabulary=1500),
                *EDGE_CASE_TEXTS,
            ]
        )
    )


@pytest.fixture(scope="module")
def model(spark, training):
    return train_language_model(create_docs_df(spark, training), **SMALL_MODEL_PARAMS)


def test_gradient_matches_finite_differences_of_nce_objective():
    rng = np.random.default_rng(0)
    network = LogBilinear([5, 4], np.full(6, 1 / 6), dimensions=3)
    network.parameters = rng.normal(0, 0.5, len(network.parameters))
    contexts = [rng.integers(size, size=8) for size in network.context_sizes]
    symbols = rng.integers(6, size=8)
    noise = rng.integers(6, size=(2, 3))

    def compute_objective(delta: np.ndarray) -> float:
        network.parameters += delta
        true_logits, *noise_logits = (
            network.log_scores(contexts, targets) - np.log(3 / 6)
            for targets in [symbols, *noise.repeat(4, 0).T]
        )
        network.parameters -= delta
        return (
            -np.logaddexp(0, -true_logits).sum() - np.logaddexp(0, noise_logits).sum()
        )

    numerical_grad = [
        (compute_objective(delta) - compute_objective(-delta)) / 2e-5
        for delta in 1e-5 * np.eye(len(network.parameters))
    ]
    assert network.gradient(contexts, symbols, noise) == pytest.approx(
        numerical_grad, abs=1e-5
    )


def test_token_probabilities_sum_to_one_in_each_context(model):
    scorer = model.scorer
    counts = model.counts.collect()
    alphabet = scorer.coder.predicted
    ranks = {key: rank for rank, key in enumerate(scorer.coder.frequent_keys[:30])}
    symbols = [ranks.get(row.key, alphabet.n_tokens + row["class"]) for row in counts]
    symbols = np.array([*symbols, *range(alphabet.n_tokens, len(alphabet))])
    emission_probs = (
        np.array([row.n + 0.5 for row in counts] + [0.5] * alphabet.n_classes)
        / scorer.masses[symbols]
    )
    for context in [(0, 0), (3, 17), (31, 5), (34, 34)]:
        scores = scorer.network.log_scores(
            [np.full(len(symbols), symbol) for symbol in context], symbols
        )
        assert np.exp(
            scores - scorer.log_normalisers[context]
        ) @ emission_probs == pytest.approx(1, abs=1e-5)


def test_score_matches_sum_of_per_token_log_softmax(spark, model):
    coder = model.scorer.coder
    network = model.scorer.network
    masses = model.scorer.masses
    embeddings, bias, weights, *tables = network._tables(
        network.parameters.astype(float)
    )
    counts = dict(model.counts.select("key", "n").collect())
    ranked_keys = coder.frequent_keys.tolist()

    def get_symbol(alphabet: Alphabet, token: _Tokens) -> int:
        if token.keys[0] in ranked_keys[: alphabet.n_tokens]:
            return ranked_keys.index(token.keys[0])
        return alphabet.n_tokens + alphabet.classes(token.heads)[0]

    def compute_expected_score(text: str | None) -> float:
        tokens = [
            _Tokens(pa.array([word]), coder.hash_key)
            for word in [*tokenize_lowercase(text), ""]
        ]
        score = 0
        for i, token in enumerate(tokens):
            prediction = bias[0].copy()
            for lag, (alphabet, table, weight) in enumerate(
                zip(coder.context, tables, np.split(weights, 2)), 1
            ):
                prediction += (
                    table[get_symbol(alphabet, tokens[i - lag]) if i >= lag else -1]
                    @ weight
                )
            exp_logits = masses * np.exp(embeddings @ prediction)
            target = get_symbol(coder.predicted, token)
            score += math.log10(
                exp_logits[target]
                / exp_logits.sum()
                * (counts.get(token.keys[0], 0) + 0.5)
                / masses[target]
            )
        return score

    rng = random.Random(7)
    texts = [*EDGE_CASE_TEXTS, generate_lag_two_text(rng), random_text(rng, 80).upper()]
    rows = collect_sorted_rows(
        model.score(create_docs_df(spark, list(enumerate(texts)))), "doc_id", "score"
    )
    assert [score for _, score in rows] == pytest.approx(
        [compute_expected_score(text) for text in texts], rel=1e-5
    )


def test_network_outperforms_unigram_baseline(spark, model):
    rng = random.Random(1)
    held_out_rows = model.score(
        create_docs_df(
            spark, [(doc_id, generate_lag_two_text(rng)) for doc_id in range(30)]
        )
    ).collect()
    assert all(0 > row.score > 0.7 * row.base_score for row in held_out_rows)


def test_frequent_and_rare_token_counts_match_brute_force_on_edge_cases(
    spark, model, training
):
    docs = [
        *training[-12:],
        training[-9],
        (None, "W3 never-seen"),
        (7, random_text(random.Random(2), 200_000)),
    ]
    scored_df = model.score(create_docs_df(spark, docs))
    assert_same_rows(
        collect_sorted_rows(scored_df, "doc_id", "n_tokens", "n_known", "base_score"),
        expected_unigram_scores(training, docs),
    )
    assert all(
        -math.inf < score < 0 for (score,) in collect_sorted_rows(scored_df, "score")
    )


def test_scores_are_independent_of_partitioning(spark, training):
    docs_df = create_docs_df(spark, [*training[-400:], (None, HASH_COLLISION_WORDS[0])])
    params = {**SMALL_MODEL_PARAMS, "tokens_per_shard": 4000, "n_averagings": 2}
    models = (
        train_language_model(docs_df.repartition(n_partitions), **params)
        for n_partitions in (1, 16)
    )
    single_partition, multi_partition = (
        collect_sorted_rows(
            model.score(
                create_docs_df(spark, [(-1, HASH_COLLISION_WORDS[1]), *training[:20]])
            )
        )
        for model in models
    )
    assert np.array(single_partition) == pytest.approx(
        np.array(multi_partition), rel=1e-5
    )
    assert single_partition[0][:3] == (-1, 2, 1)


def test_empty_tables(spark):
    empty_model = train_language_model(create_docs_df(spark, []), **SMALL_MODEL_PARAMS)
    assert collect_sorted_rows(empty_model.score(create_docs_df(spark, []))) == []
    assert collect_sorted_rows(
        empty_model.score(create_docs_df(spark, [(1, "a")])),
        "n_tokens",
        "n_known",
        "base_score",
    ) == [(2, 0, 0.0)]


def test_query_matches_brute_force_and_outperforms_unigram_baseline_on_held_out_texts(
    spark, sample_dir
):
    docs = read_docs(sample_dir)
    rows = language_model_scores(spark, sample_dir).collect()
    training = [doc for doc in docs if zlib.crc32(str(doc[0]).encode()) % 5 != 1]
    assert_same_rows(
        [(r.doc_id, r.n_tokens, r.n_known, r.base_score) for r in rows],
        expected_unigram_scores(training, docs),
    )
    assert {row.train_tokens for row in rows} == {
        sum(row.n_tokens for row in rows if not row.held_out)
    }
    assert np.mean([row.score > row.base_score for row in rows if row.held_out]) > 0.9
