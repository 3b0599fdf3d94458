import hashlib
import random
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
import sentencepiece
from tokenizers import Tokenizer, pre_tokenizers

from roadtoll.llm import alignment, tokenizer_files
from roadtoll.llm.alignment import (
    align_texts,
    align_tokens,
    get_group_token_ids,
    count_token_pairs,
    with_link_support,
)
from roadtoll.llm.queries import token_alignment
from roadtoll.llm.tokenizer_files import ByteLevelBpe, SentencePieceBpe
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    Docs,
    create_docs_df,
    random_text,
    read_docs,
    write_docs,
)

TEXT_FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    "the",
    "ing",
    "'s",
    "É",
    "😀",
    "世界",
    "12345",
    "...",
    "\xa0",
    "\x85",
    "　",
    "\x1f",
]
TEXT_FRAGMENTS += ["<|endoftext|>", "<s>", "</s>", "<unk>", "<0x41>", "Ġ", "�", "ﬁ"]


def generate_adversarial_texts(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(1, 25)))
        for _ in range(count)
    ]


class ReferenceAlignment:
    """Token-by-token reference implementation built on the tokenizers and sentencepiece libraries."""

    def __init__(self, tokenizer_dir: str):
        self.a = Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json")
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(
            model_file=f"{tokenizer_dir}/piece_bpe_32k.model"
        )
        alphabet = sorted(pre_tokenizers.ByteLevel.alphabet())
        remapped_bytes = iter(byte for byte in range(256) if chr(byte) not in alphabet)
        self.byte_of = {
            char: ord(char) if ord(char) < 256 else next(remapped_bytes)
            for char in alphabet
        }

    def ids(self, text: str) -> list[list[int]]:
        return [
            self.a.encode(" " + text, add_special_tokens=False).ids,
            self.b.encode(text),
        ]

    def a_bytes(self, token_id: int) -> bytes:
        return bytes(map(self.byte_of.get, self.a.id_to_token(token_id)))

    def b_bytes(self, token_id: int) -> bytes:
        piece = self.b.id_to_piece(token_id)
        return (
            bytes([int(piece[1:-1], 16)])
            if self.b.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    def groups(self, text: str | None) -> list[tuple[list[int], list[int]]]:
        encodings = self.ids(text or "")
        token_bytes = [
            list(map(to_bytes, ids))
            for to_bytes, ids in zip((self.a_bytes, self.b_bytes), encodings)
        ]
        if not text or any(
            b"".join(tokens) != f" {text}".encode() for tokens in token_bytes
        ):
            return []
        end_offsets = [list(accumulate(map(len, tokens))) for tokens in token_bytes]
        shared_ends = set(end_offsets[0]) & set(end_offsets[1])
        splits = [
            [0, *(i + 1 for i, end in enumerate(ends) if end in shared_ends)]
            for ends in end_offsets
        ]
        return list(
            zip(
                *(
                    [ids[lo:hi] for lo, hi in zip(bounds, bounds[1:])]
                    for ids, bounds in zip(encodings, splits)
                )
            )
        )

    def report(self, docs: Docs) -> list[tuple]:
        doc_groups = [self.groups(text) for _, text in docs]
        links = [
            Counter((a, b) for a_ids, b_ids in groups for a in a_ids for b in b_ids)
            for groups in doc_groups
        ]
        doc_freq = Counter(pair for pair_counts in links for pair in pair_counts)
        max_doc_freq = defaultdict(int)
        for (a, _), count in doc_freq.items():
            max_doc_freq[a] = max(max_doc_freq[a], count)
        rows = []
        for (doc_id, _), groups, pair_counts in zip(docs, doc_groups, links):
            serialised = ";".join(
                "|".join(",".join(map(str, ids)) for ids in group) for group in groups
            )
            n_best = sum(
                n
                for pair, n in pair_counts.items()
                if doc_freq[pair] == max_doc_freq[pair[0]]
            )
            token_counts = [
                sum(len(group[side]) for group in groups) for side in range(2)
            ]
            count_sum = sum(n * doc_freq[pair] for pair, n in pair_counts.items())
            digest = serialised and hashlib.sha256(serialised.encode()).hexdigest()
            rows.append(
                (
                    doc_id,
                    *token_counts,
                    len(groups),
                    pair_counts.total(),
                    n_best,
                    count_sum,
                    digest,
                )
            )
        return rows


@pytest.fixture(scope="module")
def plain(tokenizer_dir) -> ReferenceAlignment:
    return ReferenceAlignment(tokenizer_dir)


@pytest.fixture(scope="module")
def both(tokenizer_dir) -> tuple[ByteLevelBpe, SentencePieceBpe]:
    return ByteLevelBpe(f"{tokenizer_dir}/byte_bpe_50k.json"), SentencePieceBpe(
        f"{tokenizer_dir}/piece_bpe_32k.model"
    )


@pytest.mark.parametrize("block_chars", [3, 20, 1 << 16])
def test_blockwise_encoding_matches_full_text_encoding(
    plain, both, monkeypatch, block_chars
):
    monkeypatch.setattr(tokenizer_files, "BLOCK_CHARS", block_chars)
    for text in [*generate_adversarial_texts(0, 1500), "a▁ b ▁c"]:
        assert [tokenizer.encode(text).tolist() for tokenizer in both] == plain.ids(
            text
        )


def test_query_matches_reference_on_sample_data(spark, data_root, plain):
    data_dir = str(data_root / "sf0.001")
    assert collect_sorted_rows(token_alignment(spark, data_dir)) == sorted(
        plain.report(read_docs(data_dir))
    )


def test_query_matches_reference_on_adversarial_texts(spark, tmp_path, plain):
    texts = [
        *generate_adversarial_texts(1, 1500),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a ▁mark",
        " " * 700,
        random_text(random.Random(0), 40_000),
    ]
    docs = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    assert Counter(
        collect_sorted_rows(token_alignment(spark, write_docs(tmp_path, docs)))
    ) == Counter(plain.report(docs))


def test_link_support_matches_reference_when_pairs_exceed_broadcast_limit(
    spark, plain, both
):
    docs = list(enumerate(generate_adversarial_texts(2, 300)))
    support_df = with_link_support(
        align_tokens(create_docs_df(spark, docs), *both), n_frequent=5
    )
    assert collect_sorted_rows(support_df.drop("groups")) == [
        row[:-1] for row in plain.report(docs)
    ]


def test_groups_and_pairs_expose_token_ids(spark, plain, both):
    docs = [(1, "unbelievably aligned"), (2, "aligned aligned"), (3, None)]
    aligned_df = align_tokens(create_docs_df(spark, docs), *both)
    assert dict(
        aligned_df.select("doc_id", get_group_token_ids("groups")).collect()
    ) == {i: plain.groups(text) for i, text in docs}
    (([a], [b]),) = plain.groups("aligned")
    assert (a, b, 2, True) in collect_sorted_rows(
        count_token_pairs(aligned_df).drop("pair")
    )


def test_each_distinct_window_is_aligned_once(both, monkeypatch):
    class AlignedWindowsSpy(alignment._AlignedWindows):
        def __init__(self, sides):
            super().__init__(sides)
            window_counts.append(len(self.n_groups))

    window_counts = []
    monkeypatch.setattr(alignment, "_AlignedWindows", AlignedWindowsSpy)
    align_texts(["three words here"] * 500, *both)
    assert window_counts == [3]


def test_handles_very_long_runs_and_batches_without_tokens(both):
    n_a, n_b, *_ = align_texts(["x" * 300_000, " " * 1_100_000], *both)
    assert n_a.all() and n_b.all()
    assert align_texts([None, "", "▁"], *both)[4].to_pylist() == ["", "", ""]


def test_empty_table(spark, tmp_path):
    assert collect_sorted_rows(token_alignment(spark, write_docs(tmp_path, []))) == []
