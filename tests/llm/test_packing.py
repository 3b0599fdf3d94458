import random
from collections import Counter, defaultdict

from pyspark.sql.functions import col, lit

from roadtoll.llm.bpe import Lexicon
from roadtoll.llm.packing import (
    Bins,
    build_conflict_bitmaps,
    measure_documents,
    pack_documents,
    pack_texts,
    pack_token_ids,
)
from roadtoll.llm.queries import packed_sequences
from tests.comparison import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, create_docs_df, read_docs

SIZED_DOCS_SCHEMA = "doc_id long, source string, cluster_id long, n_tokens long"


def validate_bins_and_get_fill_ratio(pieces: list, capacity: int) -> float:
    """Assert that bins are contiguous from offset 0 with no overflow or conflicts, and return the mean fill ratio."""
    bins = defaultdict(list)
    for piece in sorted(
        (piece for piece in pieces if piece.n_tokens),
        key=lambda piece: piece.bin_offset,
    ):
        bin_pieces = bins[piece.bin_id]
        assert (
            piece.bin_offset
            == sum(other.n_tokens for other in bin_pieces)
            <= capacity - piece.n_tokens
        )
        for column in ("source", "cluster_id"):
            assert piece[column] is None or all(
                other[column] != piece[column] for other in bin_pieces
            )
        bin_pieces.append(piece)
    return sum(piece.n_tokens for piece in pieces) / (capacity * len(bins))


def test_places_each_piece_in_best_fit_compatible_bin():
    rng = random.Random(0)
    sources = [rng.choice(["hot", "hot", "a", "b", "c", None]) for _ in range(1500)]
    clusters = [rng.randrange(400) for _ in sources]
    bins = Bins(100)
    fill_by_bin = defaultdict(int)
    labels_by_bin = defaultdict(set)
    for source, cluster, bitmap in zip(
        sources, clusters, build_conflict_bitmaps(sources, clusters)
    ):
        size, labels = rng.randrange(1, 70), {source, cluster} - {None}
        candidate_fills = [
            fill
            for bin_id, fill in fill_by_bin.items()
            if fill + size <= 100 and not labels_by_bin[bin_id] & labels
        ]
        bin_id, offset = bins.place(size, bitmap)
        assert offset == fill_by_bin[bin_id] == max(candidate_fills, default=0)
        assert not labels_by_bin[bin_id] & labels
        fill_by_bin[bin_id] += size
        labels_by_bin[bin_id] |= labels


def test_packs_all_tokens_without_conflicts_under_source_and_cluster_skew(spark):
    rng = random.Random(1)
    rows = [
        (
            i,
            f"s{i % 40}" if i % 3 else "hot",
            i if i % 3 != 1 else 0,
            rng.randrange(1, 260),
        )
        for i in range(3000)
    ]
    rows += [rows[0], (None, None, None, 7), (4000, "s1", 1, 25_000)]
    sized_df = spark.createDataFrame(rows, SIZED_DOCS_SCHEMA)
    packed_df = pack_documents(sized_df, capacity=100, pieces_per_group=1500)
    pieces = packed_df.collect()
    expected = [
        (row[0], start, min(100, row[3] - start))
        for row in rows
        for start in range(0, row[3], 100)
    ]
    actual = [(piece.doc_id, piece.piece_start, piece.n_tokens) for piece in pieces]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert validate_bins_and_get_fill_ratio(pieces, 100) > 0.95
    assert collect_sorted_rows(
        pack_documents(sized_df.repartition(5), capacity=100, pieces_per_group=1500)
    ) == collect_sorted_rows(packed_df)


def test_bin_count_equals_piece_count_of_dominant_source(spark):
    rng = random.Random(2)
    rows = [
        (
            i,
            f"s{i % 40}" if i % 2 else "hot",
            i,
            min(int(rng.expovariate(1 / 30)) + 1, 90),
        )
        for i in range(2000)
    ]
    packed_df = pack_documents(
        spark.createDataFrame(rows, SIZED_DOCS_SCHEMA), capacity=100
    )
    assert packed_df.select("bin_id").distinct().count() == 1000


def test_group_packing_matches_brute_force_best_fit(spark):
    rng = random.Random(3)
    rows = [
        (
            i,
            rng.choice(["hot", "hot", *"abcdef"]),
            rng.randrange(200),
            rng.randrange(1, 70),
        )
        for i in range(500)
    ]
    pieces = pack_documents(
        spark.createDataFrame(rows, SIZED_DOCS_SCHEMA), capacity=100
    ).collect()
    fill_by_bin = defaultdict(int)
    labels_by_bin = defaultdict(set)
    for piece in sorted(
        pieces, key=lambda piece: (piece.source != "hot", -piece.n_tokens, piece.doc_id)
    ):
        labels = {piece.source, piece.cluster_id}
        candidate_fills = [
            fill
            for bin_id, fill in fill_by_bin.items()
            if fill + piece.n_tokens <= 100 and not labels_by_bin[bin_id] & labels
        ]
        assert (
            piece.bin_offset
            == fill_by_bin[piece.bin_id]
            == max(candidate_fills, default=0)
        )
        fill_by_bin[piece.bin_id] += piece.n_tokens
        labels_by_bin[piece.bin_id] |= labels
    assert len(pieces) == len(rows)


def test_sequences_contain_each_piece_exactly_once(spark):
    rng = random.Random(4)
    schema = "doc_id long, source string, cluster_id long, ids array<int>"
    rows = [
        (i, f"s{i % 30}", i // 2, rng.choices(range(1000), k=rng.randrange(130)))
        for i in range(300)
    ]
    rows += [
        rows[1],
        (None, None, None, [7] * 5000),
        (900, "s1", 1, None),
        (901, "s1", 1, []),
    ]
    sequences = pack_token_ids(
        spark.createDataFrame(rows, schema).selectExpr("*", "0 AS row"), capacity=50
    ).collect()
    actual = Counter(
        (doc_id, tuple(row.ids[start:end]))
        for row in sequences
        for doc_id, start, end in zip(
            row.doc_ids, row.offsets, [*row.offsets[1:], None]
        )
    )
    assert actual == Counter(
        (i, tuple(ids[start : start + 50]))
        for i, *_, ids in rows
        for start in range(0, len(ids or []), 50)
    )
    lengths = [len(row.ids) for row in sequences]
    assert max(lengths) == 50 and sum(lengths) > 0.95 * 50 * len(lengths)
    assert pack_token_ids(spark.createDataFrame([], schema)).isEmpty()


def test_disabling_mix_sources_fills_bins_from_one_source_and_keeps_clusters_separate(
    spark, tokenizer_dir
):
    texts = [*(f"{'word ' * (doc_id % 17)}end" for doc_id in range(200)), None, ""]
    docs_df = create_docs_df(spark, list(enumerate(texts))).withColumns(
        {"source": lit("only"), "family": col("doc_id") % 50}
    )
    lexicon = Lexicon.compile(docs_df, f"{tokenizer_dir}/word_bpe_49k.json")
    assert [len(row.doc_ids) for row in pack_texts(docs_df, lexicon, 64).collect()] == [
        1
    ] * 200

    sequences = pack_texts(
        docs_df, lexicon, 64, cluster="family", mix_sources=False
    ).collect()
    assert sorted(doc_id for row in sequences for doc_id in row.doc_ids) == list(
        range(200)
    )
    assert all(
        len({doc_id % 50 for doc_id in row.doc_ids}) == len(row.doc_ids)
        for row in sequences
    )
    assert sum(len(row.ids) for row in sequences) > 0.9 * 64 * len(sequences)


def test_documents_without_tokens_have_null_bin_id(spark):
    sized_df = spark.createDataFrame(
        [(1, "s", 1, 0), (2, "s", 1, None)], SIZED_DOCS_SCHEMA
    )
    assert collect_sorted_rows(
        pack_documents(sized_df), "doc_id", "n_tokens", "bin_id"
    ) == [(1, 0, None), (2, 0, None)]
    assert (
        collect_sorted_rows(
            pack_documents(measure_documents(create_docs_df(spark, [])))
        )
        == []
    )


def test_cluster_id_ignores_case_and_whitespace_differences(spark):
    texts = ["a b c", " A\nb  C", "c b a", *EDGE_CASE_TEXTS]
    sized_rows = collect_sorted_rows(
        measure_documents(create_docs_df(spark, list(enumerate(texts)))),
        "doc_id",
        "cluster_id",
        "n_tokens",
    )
    assert sized_rows[0][1] == sized_rows[1][1] != sized_rows[2][1]
    assert [n_tokens for *_, n_tokens in sized_rows] == [
        len(brute_force.words(text)) for text in texts
    ]


def test_query_packs_all_words_with_high_fill_ratio(spark, sample_dir):
    pieces = packed_sequences(spark, sample_dir).collect()
    n_words = sum(len(brute_force.words(text)) for _, text in read_docs(sample_dir))
    assert sum(piece.n_tokens for piece in pieces) == n_words
    assert validate_bins_and_get_fill_ratio(pieces, 1024) > 0.97
