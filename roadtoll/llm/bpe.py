"""Byte-pair encoding (BPE) and decoding of a corpus, using a compiled lexicon of its frequent words.

Words are counted with Spark. The frequent ones are encoded once and compiled into a transducer that every executor
memory-maps. All other words fall back to exact BPE merging, so the lexicon affects only performance.
"""

import hashlib
import json
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, make_valid_utf8, octet_length
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from roadtoll.llm.arrays import list_array, lengths_to_offsets, owners, concat_ranges
from roadtoll.llm.frequent import top_k_by_count
from roadtoll.llm.merges import MergeTable
from roadtoll.llm.tasks import OutputSchema, select_id_and_text, map_slices
from roadtoll.llm.texts import Texts
from roadtoll.llm.transducer import Transducer, compile_transducer
from roadtoll.sources.scratch import materialized, write_scratch_file

MAX_LEXICON_WORD_BYTES = 64
# Slices are larger than usual because each distinct word is encoded once per slice.
_SLICE_BYTES = 8 << 20
# Byte-level vocabularies map these bytes to themselves, and the rest, in order, to code points starting at 256.
_PRINTABLE_BYTES = [*range(33, 127), *range(161, 173), *range(174, 256)]


class WordBpe:
    """A byte-level BPE from a `tokenizers` JSON file that uses an end-of-word suffix and drops whitespace.

    Normalization and pre-tokenization use the library so that its Unicode tables apply. Its encoder isn't used.
    """

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        self._end_mark = spec["model"].get("end_of_word_suffix")
        self._text_rules = Tokenizer.from_str(
            json.dumps(spec | {"model": {"type": "BPE", "vocab": {}, "merges": []}})
        )
        self._verify(spec)
        special_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self._id_of = model["vocab"] | special_ids
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        merge_rules = np.array(
            [
                [self._id_of[token] for token in (left, right, left + right)]
                for left, right in pairs
            ]
        )
        self._merges = MergeTable(*merge_rules.T)

        # During merging, each special token is a single placeholder character outside the byte-level alphabet.
        self._stand_in = {
            content: chr(512 + index) for index, content in enumerate(special_ids)
        }
        longest_first = sorted(special_ids, key=len, reverse=True)
        self._special_tokens = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._inner_ids, self._last_ids = (
            np.array(
                [self._id_of.get(chr(code) + suffix, -1) for code in range(512)]
                + list(special_ids.values())
            )
            for suffix in ("", self._end_mark)
        )

    def _verify(self, spec: dict) -> None:
        pre_tokenizer = self._text_rules.pre_tokenizer
        unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
        if not (
            self._end_mark
            and self._text_rules.normalizer
            and pre_tokenizer
            and [piece for piece, _ in pre_tokenizer.pre_tokenize_str("a é")]
            == ["a", "Ã©"]
            and not any(spec["model"].get(option) for option in unsupported_options)
            and not any(
                token["normalized"] or token["single_word"]
                for token in spec["added_tokens"]
            )
            and not spec["decoder"]
        ):
            raise ValueError(
                "Only a plain byte-level BPE that marks word ends and drops white space is supported."
            )

    def merge_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode the words with BPE merges, returning parallel arrays of word indices and token ids, in order."""
        normalize = self._text_rules.normalizer.normalize_str
        pre_tokenize = self._text_rules.pre_tokenizer.pre_tokenize_str
        pieces, word_offsets = [], [0]
        for word in words:
            for part in self._special_tokens.split(word):
                if part in self._stand_in:
                    pieces.append(self._stand_in[part])
                else:
                    pieces += [piece for piece, _ in pre_tokenize(normalize(part))]
            word_offsets.append(len(pieces))
        code_points = np.frombuffer("".join(pieces).encode("utf-32-le"), "<u4")
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        ids = self._inner_ids[code_points]
        last_indices = np.cumsum(lengths) - 1
        ids[last_indices] = self._last_ids[code_points[last_indices]]
        piece_indices, ids = self._merges.apply(ids, lengths)
        order = np.argsort(piece_indices, kind="stable")
        return owners(np.diff(word_offsets))[piece_indices[order]], ids[order]

    @cached_property
    def _tokens(self) -> pa.Array:
        id_to_token = {token_id: token for token, token_id in self._id_of.items()}
        return pa.array(
            [id_to_token.get(token_id, "") for token_id in range(max(id_to_token) + 1)],
            pa.binary(),
        )

    @cached_property
    def _spellings(self) -> pa.Array:
        byte_decoder = dict(
            enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), 256)
        )
        tokens = (
            token.decode().replace(self._end_mark, " ")
            for token in self._tokens.to_pylist()
        )
        return pa.array(
            [
                token.translate(byte_decoder).encode("latin-1", "replace")
                for token in tokens
            ]
        )

    def decode(self, id_lists: pa.ListArray, readable: bool = False) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        valid_indices = np.flatnonzero((ids >= 0) & (ids < len(self._tokens)))
        offsets = np.searchsorted(
            valid_indices,
            lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy()),
        )
        tokens = (self._spellings if readable else self._tokens).take(
            ids[valid_indices]
        )
        return pc.binary_join(list_array(offsets, tokens), b"" if readable else b" ")


@dataclass(frozen=True)
class Lexicon:
    """A tokenizer and its compiled transducer, referenced by their `SparkFiles` names in the running application."""

    tokenizer_file: str
    transducer_file: str

    @classmethod
    def compile(
        cls, docs: DataFrame, tokenizer_path: str, n_words: int = 1 << 17
    ) -> "Lexicon":
        """Compile the `n_words` most frequent words in the corpus. `tokenizer_path` must be a local path."""
        tokenizer_json = Path(tokenizer_path).read_bytes()
        tokenizer = WordBpe(tokenizer_json.decode())
        words = _get_frequent_words(docs, n_words)
        word_indices, ids = tokenizer.merge_words(words)
        id_lists = list_array(
            np.searchsorted(word_indices, np.arange(len(words) + 1)), ids
        ).to_pylist()
        table = compile_transducer(
            (word.encode(), tuple(token_ids))
            for word, token_ids in zip(words, id_lists)
        )
        return cls(
            *(
                _distribute_file(docs.sparkSession, content)
                for content in (tokenizer_json, table.tobytes())
            )
        )

    def encode(
        self, docs: DataFrame, *, decoded: bool = False, keep: Sequence[str] = ()
    ) -> DataFrame:
        """Encode each row's full text, returning `doc_id` and `ids`. Special tokens are preserved but never added.

        A null or empty text has no ids. If `decoded` is set, a `decoded` column holds the output of `decode`.
        The columns in `keep` are appended unchanged, and their names must not collide with the output columns.
        """

        def encode_batch(batch: pa.RecordBatch) -> list:
            tokenizer, transducer = _open(self)
            id_lists = _encode(batch["text"], tokenizer, transducer)
            return [
                batch["doc_id"],
                id_lists,
                *([tokenizer.decode(id_lists)] if decoded else []),
                *batch.columns[2:],
            ]

        input_df = select_id_and_text(docs, *keep)
        base_schema = StructType.fromDDL(
            "doc_id long, ids array<int>" + ", decoded string" * decoded
        )
        return map_slices(
            input_df,
            encode_batch,
            StructType(base_schema.fields + input_df.schema.fields[2:]),
            _SLICE_BYTES,
        )

    def decode(self, encoded: DataFrame, *, readable: bool = False) -> DataFrame:
        """Decode each row's `ids`, returning `doc_id` and `decoded`.

        Null and unknown ids are skipped, and a null list is treated as empty. As in the `tokenizers` library, tokens
        are joined with spaces. If `readable` is set, they are converted back to text instead, which gives the
        normalized text with a space after each word, digit and run of punctuation.
        """
        output = OutputSchema(encoded.sparkSession, "doc_id long, decoded binary")

        def decode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
            return output.batch(
                [batch["doc_id"], _open(self)[0].decode(batch["ids"], readable)]
            )

        input_df = encoded.select(
            col("doc_id").cast("long"), col("ids").cast("array<int>")
        )
        decoded_df = input_df.mapInArrow(
            lambda batches: map(decode_batch, batches), output.schema
        )
        return decoded_df.withColumn(
            "decoded", make_valid_utf8(col("decoded").cast("string"))
        )


def _distribute_file(spark: SparkSession, content: bytes) -> str:
    name = f"lexicon-{hashlib.sha256(content).hexdigest()}"
    if not any(path.endswith(name) for path in spark.sparkContext.listFiles):
        spark.sparkContext.addFile(write_scratch_file(spark, name, content))
    return name


@lru_cache(maxsize=1)
def _open(lexicon: Lexicon) -> tuple[WordBpe, Transducer]:
    tokenizer_json = Path(SparkFiles.get(lexicon.tokenizer_file)).read_text("utf-8")
    return WordBpe(tokenizer_json), Transducer.map_file(
        SparkFiles.get(lexicon.transducer_file)
    )


def _get_frequent_words(docs: DataFrame, n_words: int) -> list[str]:
    def count_words(batch: pa.RecordBatch) -> list:
        return (
            pc.ascii_split_whitespace(batch["text"]).flatten().value_counts().flatten()
        )

    counts = map_slices(
        select_id_and_text(docs), count_words, "word string, n long", 4 * _SLICE_BYTES
    )
    counts = (
        counts.filter(octet_length("word") <= MAX_LEXICON_WORD_BYTES)
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )
    with materialized(counts.filter("n > 1")) as repeated_words:
        return top_k_by_count(repeated_words, n_words)["word"].to_pylist()


def _encode(
    texts: pa.Array, tokenizer: WordBpe, transducer: Transducer
) -> pa.ListArray:
    words = pc.ascii_split_whitespace(texts.fill_null(""))
    occurrences = words.flatten().dictionary_encode()
    is_known, known_word_indices, known_ids = transducer.look_up(
        Texts.from_arrow(occurrences.dictionary)
    )
    unknown_word_indices = np.flatnonzero(~is_known)
    merged_word_indices, merged_ids = tokenizer.merge_words(
        occurrences.dictionary.take(unknown_word_indices).to_pylist()
    )

    word_indices = np.concatenate(
        [known_word_indices, unknown_word_indices[merged_word_indices]]
    )
    ids = np.concatenate([known_ids, merged_ids]).astype(np.int32)[
        np.argsort(word_indices, kind="stable")
    ]
    tokens_per_word = np.bincount(word_indices, minlength=len(is_known))
    dictionary_indices = occurrences.indices.to_numpy()
    token_counts = tokens_per_word[dictionary_indices]
    offsets = lengths_to_offsets(token_counts)[words.offsets.to_numpy()]
    return list_array(
        offsets,
        ids[
            concat_ranges(
                lengths_to_offsets(tokens_per_word)[dictionary_indices], token_counts
            )
        ],
    )
