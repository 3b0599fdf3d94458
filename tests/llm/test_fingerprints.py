import base64
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from roadtoll.llm import fingerprints
from roadtoll.llm.fingerprints import (
    FILTER_BITS,
    MIN_VOTES,
    N_CLASSES,
    WINDOW,
    Rarity,
    fingerprint_texts,
    likeness,
)
from roadtoll.llm.texts import Texts
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    create_docs_df,
    random_text,
)


@pytest.fixture(scope="module")
def rarity(spark) -> Rarity:
    rng = random.Random(0)
    return Rarity.fit(
        create_docs_df(
            spark,
            list(
                enumerate(
                    [*EDGE_CASE_TEXTS, *(random_text(rng, 500) for _ in range(50))]
                )
            ),
        )
    )


def make_texts(*texts: str | None) -> Texts:
    return Texts.from_arrow(pa.array(texts, pa.string()))


def test_entropy_classes_and_features_match_brute_force_across_blocks(
    rarity, monkeypatch
):
    monkeypatch.setattr(fingerprints, "_BLOCK_BYTES", 100)
    text = f"{random_text(random.Random(1), 200)}{'=' * 50} é end"
    data = text.encode()
    classes = np.concatenate(
        [block for _, block in fingerprints._entropy_classes(make_texts(text), 0)]
    )
    n_windows = len(data) - WINDOW + 1
    for start in range(n_windows):
        entropy = -sum(
            n / WINDOW * math.log2(n / WINDOW)
            for n in Counter(data[start : start + WINDOW]).values()
        )
        assert classes[start] == pytest.approx(
            (1 - entropy / math.log2(WINDOW)) * (N_CLASSES - 1), abs=1.1
        )
    voting_ranges = (
        range(max(first, 0), min(first + WINDOW, n_windows))
        for first in range(1 - WINDOW, n_windows)
    )
    votes = Counter(
        min(candidates, key=lambda start: rarity.ranks[classes[start]])
        for candidates in voting_ranges
    )
    expected = sorted(start for start, count in votes.items() if count >= MIN_VOTES)
    assert (
        np.concatenate(list(rarity._feature_starts(make_texts(text)))).tolist()
        == expected
    )


def test_bloom_chains_and_similarity_match_set_based_brute_force():
    def build_chain(features: list[int]) -> list[set[int]]:
        chunks = (
            features[start : start + 160] for start in range(0, len(features), 160)
        )
        return [
            {feature >> 11 * n & 2047 for feature in chunk for n in range(5)}
            for chunk in chunks
        ]

    def score_pair(a: set[int], b: set[int]) -> float:
        expected_overlap = len(a) * len(b) / FILTER_BITS
        return max(
            (len(a & b) - expected_overlap)
            / (math.sqrt(len(a) * len(b)) - expected_overlap),
            0,
        )

    pool = np.random.default_rng(0).integers(2**64, size=900, dtype=np.uint64)
    doc_features = [pool[:500], pool[100:421], pool[600:], pool[:1]]
    digests = fingerprints._build_bloom_chains(
        np.concatenate(doc_features), np.array([len(f) for f in doc_features])
    )
    chains = {
        digest: build_chain(features.tolist())
        for digest, features in zip(digests, doc_features)
    }
    for digest, left in chains.items():
        bits = np.unpackbits(np.frombuffer(digest, np.uint8)).reshape(-1, FILTER_BITS)
        assert [set(np.flatnonzero(row)) for row in bits] == left
        for other_digest, right in chains.items():
            directions = (left, right), (right, left)
            total = sum(
                len(a) * max(score_pair(a, b) for b in target)
                for source, target in directions
                for a in source
            )
            assert likeness(digest, other_digest) == pytest.approx(
                total / sum(map(len, left + right))
            )


def test_digest_is_independent_of_other_texts_in_batch(rarity):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(rng, n_words) for n_words in (2, 5, 6, 7, 40, 30_000)),
    ]
    assert rarity.digests(make_texts(*texts)) == [
        rarity.digests(make_texts(text))[0] for text in texts
    ]


@pytest.mark.parametrize("n_words", [100, 20_000])
def test_similarity_decreases_as_texts_diverge(rarity, n_words):
    rng = random.Random(n_words)
    text = random_text(rng, n_words)
    unrelated_text = random_text(rng, n_words)
    mixed_text = text[: len(text) // 2] + unrelated_text[len(text) // 2 :]
    digest, *other_digests = rarity.digests(
        make_texts(
            text, text, apply_random_edits(rng, text, 1), mixed_text, unrelated_text, ""
        )
    )
    identical, edited, mixed, unrelated, empty = (
        likeness(digest, other) for other in other_digests
    )
    assert identical == 1 >= edited > 0.75 > mixed > 0.3 > 0.1 > unrelated >= empty == 0
    assert likeness(other_digests[2], digest) == pytest.approx(mixed)
    assert (len(digest) * 8 > FILTER_BITS) == (n_words > 100)


def test_every_row_is_fingerprinted(spark, rarity):
    docs = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "one")]
    docs_df = create_docs_df(spark, docs).selectExpr("*", "text AS copy")
    result = fingerprint_texts(
        docs_df, rarity, compare_with=["copy"], keep=["text", "shard"]
    ).collect()
    assert len(result) == len(docs)
    for row in result:
        assert (
            base64.b64decode(row.fingerprint) == rarity.digests(make_texts(row.text))[0]
        )
        assert (row.copy_fingerprint, row.near_copy, row.shard) == (
            row.fingerprint,
            1,
            "extra",
        )
        assert bool(row.fingerprint) == bool(row.text)


def test_empty_table(spark):
    assert (
        collect_sorted_rows(
            fingerprint_texts(
                create_docs_df(spark, []), Rarity.fit(create_docs_df(spark, []))
            )
        )
        == []
    )
