"""Tests for spelling variant grouping. All words and misspellings are synthetic."""

import random
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadtoll.llm import spelling
from roadtoll.llm.frequency_trie import FrequencyTrie, CodePointWords
from roadtoll.llm.queries import spelling_variants
from roadtoll.llm.spelling import group_spelling_variants, extract_words
from tests.comparison import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, create_docs_df, read_docs


def is_one_edit_apart(left: str, right: str) -> bool:
    if len(left) == len(right):
        return sum(a != b for a, b in zip(left, right)) == 1
    shorter, longer = sorted((left, right), key=len)
    return any(
        longer[:index] + longer[index + 1 :] == shorter for index in range(len(longer))
    )


# `a` and `q` map to the same letter group, and eight occurrences exceed its maximum count.
@settings(max_examples=150, deadline=None)
@given(
    st.sets(
        st.text("aqbé😀", max_size=4)
        | st.text("ab", min_size=7, max_size=9).map("aaaaa".__add__),
        max_size=80,
    )
)
def test_trie_returns_each_one_edit_pair_once_per_direction(words):
    words = sorted(words)
    trie = FrequencyTrie(
        CodePointWords(pa.array(words, pa.string())), np.ones((len(words), 2), bool)
    )
    actual = [
        (words[a], words[b])
        for pairs in trie.near_pairs(np.arange(len(words)))
        for a, b in zip(*pairs)
    ]
    assert sorted(actual) == [
        pair for pair in permutations(words, 2) if is_one_edit_apart(*pair)
    ]


def test_groups_match_brute_force_across_partitions_with_chains_ties_and_edge_cases(
    spark,
):
    rng = random.Random(0)
    similar_words = [
        "".join(rng.choices("abcdéÉ×", k=rng.randrange(4, 7))) for _ in range(4000)
    ]
    anagrams = ["".join(letters) for letters in permutations("stuvwx")] + [
        "stuvw",
        "stuvwy",
        "stuvwxz",
    ]
    chain = [("chain" + "s" * step + " ") * (3 << step) for step in range(11)]
    tie = ["Tiexa " * 3, "tieba " * 6, "TIEAA " * 6]
    texts = [
        f"{word},1" * rng.choice([2, 3, 4, 6, 13]) for word in similar_words + anagrams
    ]
    texts += [*chain, *tie, *EDGE_CASE_TEXTS * 3, ("x" * 2999 + " ") * 6]
    docs = [*enumerate(texts), (0, texts[0]), (None, texts[1])]
    actual = collect_sorted_rows(
        group_spelling_variants(
            extract_words(create_docs_df(spark, docs)), words_per_part=60
        )
    )
    assert actual == brute_force.spelling_groups(
        token for _, text in docs for token in brute_force.tokenize_letters(text)
    )
    assert {("chain", "chains", "chain" + "s" * 10), ("tiexa", "tieaa", "tieaa")} <= {
        row[:3] for row in actual
    }


def test_anagram_heavy_vocabulary_does_not_skew_tasks(spark):
    words = ["".join(letters) for letters in permutations("abcdefg")]
    words += [f"abcdef{letter}" for letter in "hijklmnop"] + [
        f"bcdefg{letter}" for letter in "hijklmnop"
    ]
    partitions = spelling._Parts.balance(
        spark.createDataFrame(pa.table({"word": words})), words_per_part=50
    )
    _, tasks = partitions.tasks_for(
        CodePointWords(pa.array(words)), np.arange(len(words))
    )
    assert np.bincount(tasks).max() < len(words) / 8 and len(tasks) < 10 * len(words)


def test_empty_table(spark):
    assert (
        collect_sorted_rows(
            group_spelling_variants(extract_words(create_docs_df(spark, [])))
        )
        == []
    )


def test_rejects_dominance_that_allows_cycles(spark):
    with pytest.raises(ValueError, match="dominance"):
        group_spelling_variants(extract_words(create_docs_df(spark, [])), dominance=1)


def test_query_matches_brute_force(spark, sample_dir):
    tokens = (
        token
        for _, text in read_docs(sample_dir)
        for token in brute_force.tokenize_letters(text)
    )
    assert collect_sorted_rows(
        spelling_variants(spark, sample_dir)
    ) == brute_force.spelling_groups(tokens)
