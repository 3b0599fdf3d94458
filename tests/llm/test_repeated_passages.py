import hashlib
import random

import numpy as np
import pytest
from roadtoll.llm.arrays import mix64
from roadtoll.llm.queries import passage_dedup
from roadtoll.llm.recompression import find_interior_symbols, fingerprint_passages
from roadtoll.llm.repeated_passages import _Search, remove_repeated_passages
from tests.comparison import collect_sorted_rows
from tests.executions import recorded
from tests.llm import brute_force
from tests.llm.corpora import (
    HASH_COLLISION_WORDS,
    build_documents_table,
    create_docs_df,
    generate_overlapping_docs,
    random_text,
    read_docs,
)


@pytest.mark.parametrize("alphabet", [2, 3, 1000])
def test_interior_symbols_are_independent_of_surrounding_context(alphabet):
    rng = np.random.default_rng(alphabet)
    found_any = False
    for _ in range(100):
        passage, parses = rng.integers(alphabet, size=40), []
        for _ in range(4):
            prefix, suffix = (
                rng.integers(alphabet, size=rng.integers(8)) for _ in range(2)
            )
            symbols = find_interior_symbols(
                mix64(np.concatenate([prefix, passage, suffix])),
                window=40,
                min_length=2,
            )
            in_passage = (symbols.context_starts >= len(prefix)) & (
                symbols.context_ends <= len(prefix) + 40
            )
            parses.append(
                set(
                    zip(
                        symbols.names[in_passage],
                        symbols.context_starts[in_passage] - len(prefix),
                    )
                )
            )
        assert all(parse == parses[0] for parse in parses)
        found_any |= bool(parses[0])
    assert found_any


@pytest.mark.parametrize("alphabet", [1, 2, 3, 1000])
def test_passage_fingerprints_match_iff_tokens_match(alphabet):
    rng = np.random.default_rng(alphabet)
    segments = [
        np.tile(rng.integers(alphabet, size=rng.integers(1, 30)), rng.integers(1, 4))
        for _ in range(25)
    ]
    tokens = np.concatenate(
        [segments[index] for index in rng.integers(len(segments), size=80)]
    )
    spans = [
        (start, start + length)
        for length in (*range(16), 50)
        for start in range(len(tokens) - length + 1)
    ]
    fingerprints = list(
        zip(*fingerprint_passages(mix64(tokens), *np.array(spans).T).tolist())
    )
    passages = [tokens[start:end].tobytes() for start, end in spans]
    assert (
        len(set(fingerprints))
        == len(set(passages))
        == len(set(zip(fingerprints, passages)))
        < len(spans)
    )


@pytest.mark.parametrize(
    ("window", "shard_bytes"),
    [(13, 3000), (13, 1 << 20), (1, 20_000), (4, 20_000), (32, 20_000)],
)
def test_passage_removal_matches_brute_force(spark, window, shard_bytes):
    docs = generate_overlapping_docs(seed=window)
    rows = remove_repeated_passages(
        create_docs_df(spark, docs), window, shard_bytes=shard_bytes
    ).collect()
    actual = sorted(
        (row.doc_id, row.n_words, brute_force.words(row.text)) for row in rows
    )
    assert actual == brute_force.deduplicate_word_spans(docs, window)
    for row in rows:
        assert row.n_removed == sum(span.end - span.start for span in row.removed)
        assert row.n_removed == row.n_words - len(brute_force.words(row.text))
        assert row.n_removed or row.text == dict(docs)[row.doc_id]


def test_hash_collisions_are_not_treated_as_duplicates(spark):
    docs = [
        (doc_id, f"a b c d e f {word} g h i j k l")
        for doc_id, word in enumerate(HASH_COLLISION_WORDS)
    ]
    assert (
        collect_sorted_rows(
            remove_repeated_passages(create_docs_df(spark, docs)), "doc_id", "text"
        )
        == docs
    )


def test_shard_symbol_output_is_independent_of_row_order():
    docs = generate_overlapping_docs(seed=0)
    search = _Search(window=13, n_buckets=3)
    outputs = [
        search.symbol_ballot(build_documents_table(rows)).rows(shard=0)
        for rows in (docs, docs[::-1])
    ]
    assert [list(column) for column in outputs[0]] == [
        list(column) for column in outputs[1]
    ]


def test_handles_duplicate_ids_null_ids_and_very_long_text(spark):
    text = random_text(random.Random(0), 200_000)
    docs = [(1, text), (1, text), (None, text), (2, f"new\n{text[-999:]}  end ")]
    deduplicated_df = remove_repeated_passages(
        create_docs_df(spark, docs), keep=["shard"]
    )
    remaining_text = f"new\n{text[-999:].split()[0]} end "
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text", "shard") == [
        (1, text, "extra"),
        (1, text, "extra"),
        (2, remaining_text, "extra"),
    ]


@pytest.mark.parametrize("window", [1, 13])
def test_splits_texts_larger_than_a_shard_into_blocks_without_changing_results(
    spark, window
):
    rng, docs = random.Random(3), generate_overlapping_docs(seed=3, n_docs=40)
    long_text = " \n".join(
        f"{random_text(rng, 150, 10**6)} {text or ''}" for _, text in docs
    )
    docs += [
        (0, long_text),
        (0, long_text),
        (1, f" {long_text[2000:]} end"),
        (2, " " * 20_000),
        (3, "é" * 20_000),
        (None, long_text),
    ]
    unsplit_df = remove_repeated_passages(
        create_docs_df(spark, docs), window, keep=["source"]
    )
    with recorded(spark) as executions:
        actual = remove_repeated_passages(
            create_docs_df(spark, docs), window, keep=["source"], shard_bytes=16_000
        ).collect()
    assert sorted(actual, key=repr) == sorted(unsplit_df.collect(), key=repr)
    assert (
        max(n_rows for execution in executions for n_rows in execution.scanned_rows())
        > len(docs) + 3 * len(long_text) / 1100
    )


@pytest.mark.parametrize("docs", [[], [(1, None)]])
def test_empty_table_and_null_text_are_unchanged(spark, docs):
    assert (
        collect_sorted_rows(
            remove_repeated_passages(create_docs_df(spark, docs)), "doc_id", "text"
        )
        == docs
    )


def test_query_matches_brute_force_and_scans_texts_once(spark, sample_dir):
    expected = [
        (
            doc_id,
            n_words,
            n_words - len(remaining_words),
            hashlib.sha256(" ".join(remaining_words).encode()).hexdigest(),
        )
        for doc_id, n_words, remaining_words in brute_force.deduplicate_word_spans(
            read_docs(sample_dir), 13
        )
    ]
    result_df = passage_dedup(spark, sample_dir)
    assert collect_sorted_rows(result_df) == expected
    final_plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("Initial Plan")[0]
    )
    assert final_plan.count("FileScan") == 1
