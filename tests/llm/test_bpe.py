import hashlib
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from roadtoll.llm.bpe import Lexicon
from roadtoll.llm.queries import bpe_round_trip
from roadtoll.llm.texts import Texts
from roadtoll.llm.transducer import Transducer, compile_transducer
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, create_docs_df, random_text, read_docs


@pytest.fixture(scope="module")
def tokenizer_path(tokenizer_dir) -> str:
    return f"{tokenizer_dir}/word_bpe_49k.json"


def test_transducer_shares_suffixes_and_accepts_only_known_words(tmp_path):
    stems = {b"walk": 1, b"talk": 2, b"bark": 3}
    suffixes = {b"": 10, b"s": 11, b"ing": 12}
    entries = {
        stem + suffix: (stem_id, suffix_id)
        for stem, stem_id in stems.items()
        for suffix, suffix_id in suffixes.items()
    }
    compile_transducer(entries.items()).tofile(tmp_path / "table")
    transducer = Transducer.map_file(str(tmp_path / "table"))
    words = [*entries, b"", b"wal", b"walki", b"walkss", b"balk", b"\xff"]
    is_known, word_indices, ids = transducer.look_up(Texts.from_arrow(pa.array(words)))
    assert {
        word: tuple(ids[word_indices == i])
        for i, word in enumerate(words)
        if is_known[i]
    } == entries
    # Expected states: start, {w, t}, {wa, ta}, b, ba, before k, after k, i, in, end of word, and final.
    assert transducer.n_states == 11


@pytest.mark.parametrize("n_words", [0, 300])
def test_encoding_and_decoding_match_tokenizers_library(spark, tokenizer_path, n_words):
    rng = random.Random(n_words)
    reference = Tokenizer.from_file(tokenizer_path)
    fragments = [
        "the",
        "It's",
        "'LL",
        "naïve",
        "é",
        "ΟΔΟΣ",
        "İ",
        "42",
        "½",
        "...",
        "aaaaa",
        "</w>",
        "日本語",
        "😀",
    ]
    fragments += [
        " ",
        " ",
        " ",
        "\n",
        " ",
        "　",
        "\x1f",
        "​",
        "́",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "<|",
    ]
    random_chars = [
        chr(code)
        for code in rng.sample(range(0x20000), 6000)
        if not 0xD800 <= code < 0xE000
    ]
    texts = [
        "".join(rng.choices(pool, k=rng.randrange(40)))
        for pool in (fragments, random_chars)
        for _ in range(300)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "".join(rng.choices("etaoin", k=50_000)),
        random_text(rng, 60_000),
    ]
    docs_df = create_docs_df(
        spark, [*enumerate(texts), (0, texts[0]), (None, texts[0])]
    )

    lexicon = Lexicon.compile(docs_df, tokenizer_path, n_words)
    rows = lexicon.encode(docs_df, decoded=True).collect()
    assert len(rows) == len(texts) + 2
    for row in rows:
        assert (
            row.ids
            == reference.encode(
                texts[row.doc_id or 0] or "", add_special_tokens=False
            ).ids
        )
        assert row.decoded == reference.decode(row.ids, skip_special_tokens=False)


def test_readable_decoding_restores_normalised_text(spark, tokenizer_path):
    docs_df = create_docs_df(spark, [(1, "Déjà  VU\n😀 unbelievableness"), (2, None)])
    lexicon = Lexicon.compile(docs_df, tokenizer_path)
    assert collect_sorted_rows(
        lexicon.decode(lexicon.encode(docs_df), readable=True)
    ) == [(1, "déjà vu 😀 unbelievableness "), (2, "")]
    invalid_ids_df = spark.createDataFrame(
        [(1, None), (2, [0, None, -5, 10**6, 1])], "doc_id long, ids array<int>"
    )
    assert collect_sorted_rows(lexicon.decode(invalid_ids_df)) == [(1, ""), (2, '! "')]


def test_empty_table(spark, tokenizer_path):
    assert (
        collect_sorted_rows(
            Lexicon.compile(create_docs_df(spark, []), tokenizer_path).encode(
                create_docs_df(spark, [])
            )
        )
        == []
    )


def test_rejects_whitespace_preserving_tokenizer(spark, tokenizer_path):
    with pytest.raises(ValueError, match="word ends"):
        Lexicon.compile(
            create_docs_df(spark, []),
            tokenizer_path.replace("word_bpe_49k", "byte_bpe_50k"),
        )


def test_query_matches_tokenizers_library(spark, sample_dir, tokenizer_path):
    reference = Tokenizer.from_file(tokenizer_path)
    expected = []
    for doc_id, text in sorted(read_docs(sample_dir)):
        ids = reference.encode(text or "", add_special_tokens=False).ids
        hash_inputs = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs),
            )
        )
    assert collect_sorted_rows(bpe_round_trip(spark, sample_dir)) == expected
