import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from roadtoll.llm import jaccard_join as joins
from roadtoll.llm.jaccard_join import JaccardJoin, find_jaccard_components
from roadtoll.llm.queries import jaccard_join
from roadtoll.llm.voronoi import ShingleSets, join_region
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


def generate_near_duplicate_texts(seed: int) -> list[str]:
    """Generate a chain of cumulative edits, clusters of edited copies, and excerpts of a text with varying overlap."""
    rng = random.Random(seed)
    chain = [random_text(rng, 120)]
    source_words = random_text(rng, 160).split()
    for _ in range(50):
        chain.append(apply_random_edits(rng, chain[-1], rng.randrange(1, 3)))
    variants = [
        apply_random_edits(rng, base, rng.randrange(5))
        for base in (random_text(rng, 40), random_text(rng, 150))
        for _ in range(30)
    ]
    excerpts = [
        " ".join(
            source_words[rng.randrange(30) :][
                : rng.choice([11, 12, 13, 60, 66, 70, 130])
            ]
        )
        for _ in range(70)
    ]
    return chain + variants + excerpts


def find_similar_pairs(
    texts: list[str], percent: int, all_links: bool, leaf_size: int = 8
) -> list[tuple[int, int]]:
    sets = ShingleSets.of(pa.array(texts), 3)
    random_keys = np.random.default_rng(0).integers(2**62, size=len(texts))
    pairs = np.hstack(
        list(
            join_region(
                sets,
                random_keys,
                np.zeros(len(texts), int),
                percent,
                all_links,
                leaf_size,
            )
        )
    )
    return sorted(map(tuple, np.sort(pairs, axis=0).T.tolist()))


@pytest.fixture
def distances_measured(monkeypatch) -> list[int]:
    counts = []
    original_overlaps = ShingleSets.overlaps

    def spy_overlaps(sets, rows, columns):
        counts.append(len(rows) * len(columns))
        return original_overlaps(sets, rows, columns)

    monkeypatch.setattr(ShingleSets, "overlaps", spy_overlaps)
    return counts


@pytest.mark.parametrize("percent", [50, 75, 90, 100])
def test_similar_pairs_are_emitted_once_and_share_a_signature(percent):
    texts = generate_near_duplicate_texts(percent)
    sets = [brute_force.shingles(text, 3) for text in texts]
    pairs = combinations(range(len(texts)), 2)
    expected = [
        (a, b)
        for a, b in pairs
        if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    assert find_similar_pairs(texts, percent, all_links=True) == expected

    nodes = range(len(texts))
    assert brute_force.components(
        nodes, find_similar_pairs(texts, percent, False)
    ) == brute_force.components(nodes, expected)
    offsets, signatures = ShingleSets.of(pa.array(texts), 3).signatures(percent)
    signatures = [
        set(doc_signatures) for doc_signatures in np.split(signatures, offsets[1:-1])
    ]
    assert all(signatures[a] & signatures[b] for a, b in expected)


def test_near_duplicate_clusters_need_few_distance_computations_per_text(
    distances_measured,
):
    rng = random.Random(1)
    texts = [
        apply_random_edits(rng, base, 1)
        for base in [random_text(rng, 150) for _ in range(4)]
        for _ in range(1000)
    ]
    assert (
        len(
            set(
                brute_force.components(
                    range(4000), find_similar_pairs(texts, 90, False, leaf_size=256)
                ).values()
            )
        )
        == 4
    )
    assert sum(distances_measured) < 6 * len(texts)


def test_shingle_counts_are_exact_for_wide_shingles_and_large_vocabulary():
    texts = [random_text(random.Random(seed), 3000, 10**6) * 2 for seed in range(3)]
    sizes = ShingleSets.of(pa.array(texts), 9).sizes
    assert sizes.tolist() == [len(brute_force.shingles(text, 9)) for text in texts]


@pytest.mark.parametrize("count_links", [False, True])
def test_components_match_brute_force_when_regions_exceed_task_size(spark, count_links):
    rng = random.Random(2)
    words = [f"t{i}" for i in range(12)]
    threshold_texts = [
        " ".join(words),
        " ".join(words[:-1]).upper(),
        " ".join(words[:-2]),
        "x y",
        "X\ny",
        "x y z",
    ]
    collision_texts = [f"one {word} two" for word in HASH_COLLISION_WORDS]
    long_text = random_text(rng, 30_000)
    texts = [
        *generate_near_duplicate_texts(3),
        *generate_near_duplicate_texts(3)[:9],
        *threshold_texts,
        *collision_texts,
        *EDGE_CASE_TEXTS * 2,
        long_text,
        apply_random_edits(rng, long_text, 300),
    ]
    docs = list(
        zip([-(2**63), 2**63 - 1, *rng.sample(range(-999, 999), len(texts) - 2)], texts)
    )
    docs += [docs[5], (docs[7][0], texts[100])]
    config = JaccardJoin(count_links=count_links, leaf_size=16, task_bytes=15_000)
    actual = collect_sorted_rows(
        find_jaccard_components(
            create_docs_df(spark, [*docs, (None, texts[0])]), config
        )
    )
    assert actual == [
        row[: 3 + count_links] for row in brute_force.jaccard_classes(docs)
    ]


def test_regions_contain_only_near_duplicates_despite_shared_boilerplate(
    spark, monkeypatch
):
    def spy_join_regions(members_df, config):
        region_sizes.extend(
            size for _, size in members_df.groupBy("region").count().collect()
        )
        return original_join_regions(members_df, config)

    region_sizes = []
    original_join_regions = joins._join_regions
    rng = random.Random(4)
    monkeypatch.setattr(joins, "_join_regions", spy_join_regions)
    boilerplate = random_text(rng, 200)
    texts = [f"{boilerplate} {random_text(rng, 40)}" for _ in range(1000)]
    docs = list(enumerate(texts + [f"{text} more" for text in texts[:100]]))
    assert (
        find_jaccard_components(create_docs_df(spark, docs))
        .filter("doc_id = component_id")
        .count()
        == 1000
    )
    assert region_sizes == [2] * 100


def test_empty_table(spark):
    assert collect_sorted_rows(find_jaccard_components(create_docs_df(spark, []))) == []


def test_query_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    assert collect_sorted_rows(jaccard_join(spark, data_dir)) == [
        row[:3] for row in brute_force.jaccard_classes(read_docs(data_dir))
    ]
