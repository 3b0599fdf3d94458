import random

import numpy as np
import pyarrow as pa
import pytest

from roadtoll.llm import near_duplicates
from roadtoll.llm.components import connected_components
from roadtoll.llm.minhash import (
    compute_odd_sketches,
    compute_shingle_sets,
    b_bit_signatures,
    signatures,
)
from roadtoll.llm.near_duplicates import (
    SCREEN_BITS,
    SimilarityConfig,
    find_near_duplicate_groups,
)
from roadtoll.llm.queries import near_dedup
from roadtoll.llm.texts import Texts
from tests.comparison import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    HASH_COLLISION_WORDS,
    EDGE_CASE_TEXTS,
    apply_random_edits,
    create_docs_df,
    random_text,
    read_docs,
)


@pytest.mark.parametrize("n_shingles", [4, 40, 400])
def test_signatures_estimate_jaccard_similarity_even_with_sparse_bins(n_shingles):
    rng, texts = random.Random(n_shingles), []
    for _ in range(300):
        words = random_text(rng, n_shingles, vocabulary=10**9).split()
        texts += [" ".join(words), " ".join(words[: 3 * n_shingles // 4])]
    minhashes = signatures(
        *compute_shingle_sets(Texts.from_arrow(pa.array(texts)), width=1), n_bins=128
    )
    assert minhashes.all()
    assert np.mean(minhashes[::2] == minhashes[1::2]) == pytest.approx(0.75, abs=0.01)


def test_groups_match_brute_force_on_chains_clusters_and_edge_cases(spark):
    rng = random.Random(1)
    chain = [random_text(rng, 150)]
    base = random_text(rng, 150)
    for _ in range(40):
        chain.append(apply_random_edits(rng, chain[-1], 3))
    variants = [apply_random_edits(rng, base, rng.randrange(1, 8)) for _ in range(80)]
    at_threshold = [
        "a b c d e f g h",
        "A b c d e f G",
        "p q r s t u v",
        "p q r s t u",
        "x y",
        "X\ny",
        "x y z",
    ]
    texts = [
        *chain,
        *variants,
        *variants[:5],
        *at_threshold,
        *HASH_COLLISION_WORDS,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        random_text(rng, 50_000),
    ]
    docs = list(zip(rng.sample(range(-1000, 1000), len(texts)), texts))
    groups_df = find_near_duplicate_groups(
        create_docs_df(spark, [*docs, docs[0], (None, base)])
    )
    assert collect_sorted_rows(groups_df) == brute_force.near_duplicate_groups(
        [*docs, docs[0]]
    )


def test_links_similar_documents_that_match_no_hub(spark, monkeypatch):
    """With one value per band, every LSH bucket contains many false-positive candidates."""
    monkeypatch.setattr(near_duplicates, "HUBS_BY_PASS", (1, 8))
    rng = random.Random(2)
    boilerplate = random_text(rng, 300)
    originals = [f"{boilerplate} {random_text(rng, 60)}" for _ in range(12)]
    docs = list(
        enumerate(
            [*originals, *(apply_random_edits(rng, text, 1) for text in originals)]
        )
    )
    groups_df = find_near_duplicate_groups(
        create_docs_df(spark, docs), SimilarityConfig(n_bands=3, band_values=1)
    )
    assert collect_sorted_rows(groups_df) == brute_force.near_duplicate_groups(docs)


@pytest.fixture
def pairs_by_pass(monkeypatch) -> list[int]:
    """Record the number of candidate pairs compared in each pass."""
    counts = []
    original_confirm = near_duplicates._confirm

    def confirm_spy(pairs_df, *args):
        counts.append(pairs_df.count())
        return original_confirm(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_confirm", confirm_spy)
    return counts


def test_shared_boilerplate_requires_few_comparisons(spark, pairs_by_pass):
    rng = random.Random(3)
    boilerplate = random_text(rng, 100)
    docs = [(doc_id, f"{boilerplate} {random_text(rng, 20)}") for doc_id in range(1000)]
    assert find_near_duplicate_groups(create_docs_df(spark, docs)).filter(
        "kept"
    ).count() == len(docs)
    assert sum(pairs_by_pass) < 5 * len(docs)


def test_links_large_cluster_outliers_through_shared_edits_with_few_comparisons(
    spark, pairs_by_pass
):
    rng = random.Random(4)
    original = random_text(rng, 150).split()
    deletions = (rng.sample(range(150), rng.randrange(8)) for _ in range(600))
    docs = list(
        enumerate(
            " ".join(w for index, w in enumerate(original) if index not in deleted)
            for deleted in deletions
        )
    )
    assert collect_sorted_rows(
        find_near_duplicate_groups(create_docs_df(spark, docs))
    ) == brute_force.near_duplicate_groups(docs)
    assert sum(pairs_by_pass) < len(docs) ** 2 / 30


def generate_templated_docs(n_docs: int) -> list[tuple[int, str]]:
    """Generate documents with a shared header and 14 slots, each holding one of four phrases, so no shingle is rare."""
    rng = random.Random(5)
    header = random_text(rng, 100)
    slots = [[random_text(rng, 12) for _ in range(4)] for _ in range(14)]
    return [
        (doc_id, " ".join([header, *map(rng.choice, slots)]))
        for doc_id in range(n_docs)
    ]


def test_finds_templated_near_duplicates_with_few_comparisons(spark, pairs_by_pass):
    docs = generate_templated_docs(1000)
    expected = brute_force.near_duplicate_groups(docs)
    assert collect_sorted_rows(
        find_near_duplicate_groups(create_docs_df(spark, docs))
    ) == expected and not all(row[-1] for row in expected)
    assert sum(pairs_by_pass) < SimilarityConfig().n_bands * len(docs)
    assert sum(pairs_by_pass[1:]) < len(docs) / 20


@pytest.mark.parametrize("n_shingles", [4, 40, 400, 1200])
def test_pairs_at_threshold_pass_prefilter_by_wide_margin(n_shingles):
    unions = np.random.default_rng(n_shingles).integers(
        2**64, size=(1000, n_shingles), dtype=np.uint64
    )
    left, right = (
        b_bit_signatures(
            signatures(
                np.arange(1001) * size, np.sort(unions[:, :size]).ravel(), SCREEN_BITS
            )
        )
        for size in (n_shingles, 3 * n_shingles // 4)
    )
    hamming_distances = np.bitwise_count((left ^ right).view(np.uint64)).sum(axis=1)
    assert hamming_distances.mean() == pytest.approx(SCREEN_BITS / 8, abs=1.5)
    assert (
        hamming_distances.mean() + 5.5 * hamming_distances.std()
        < SimilarityConfig().max_differing_bits
    )


@pytest.mark.parametrize("n_differing", [0, 1, 10, 75, 2000])
def test_odd_sketch_hamming_distance_is_bounded_by_symmetric_difference(n_differing):
    unions = np.random.default_rng(n_differing).integers(
        2**64, size=(500, 225 + n_differing), dtype=np.uint64
    )
    left, right = (
        compute_odd_sketches(
            np.arange(501) * shingles.shape[1], shingles.ravel(), SCREEN_BITS
        )
        for shingles in (
            unions[:, : 225 + n_differing // 2],
            unions[:, n_differing // 2 :],
        )
    )
    hamming_distances = np.bitwise_count((left ^ right).view(np.uint64)).sum(axis=1)
    assert (
        hamming_distances.max() <= n_differing
        and hamming_distances.mean() >= 0.85 * min(n_differing, 75)
    )


def test_empty_table(spark):
    assert (
        collect_sorted_rows(find_near_duplicate_groups(create_docs_df(spark, []))) == []
    )


def test_contraction_finds_connected_components_of_chains_and_stars(spark):
    edges = (
        [(node, node + 1) for node in range(60)]
        + [(500, node) for node in range(400, 460)]
        + [(-7, 900), (3, 3)]
    )
    actual_df = connected_components(
        spark.createDataFrame(edges, "doc_id long, other_id long"), links_per_task=20
    )
    expected = brute_force.components({node for edge in edges for node in edge}, edges)
    assert collect_sorted_rows(actual_df) == sorted(
        (node, root, [*expected.values()].count(root))
        for node, root in expected.items()
    )


def test_query_matches_brute_force(spark, sample_dir):
    assert collect_sorted_rows(
        near_dedup(spark, sample_dir)
    ) == brute_force.near_duplicate_groups(read_docs(sample_dir))
