"""A common interface to pretrained tokenizers: encode text with a prefix space and map token ids to bytes."""

import json
import re
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers

# Longer texts are encoded in blocks, split at boundaries that no token of either tokenizer type can span.
BLOCK_CHARS = 1 << 16
_LONE_SPACE = re.compile(r"(?<=[^\s▁]) (?=\S)")

# The byte-level BPE pre-tokenization pattern, and the bytes that its vocabulary files store without remapping.
_BYTE_LEVEL_SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_PRINTED_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_SPACE_MARK = "▁"


class SpacedTokenizer:
    """Base class for tokenizers that add a prefix space.

    Only the file contents are serialized to the executors, where the tokenizer is loaded lazily.
    """

    def __init__(self, path: str | Path):
        self._content = Path(path).read_bytes()

    def __getstate__(self) -> dict:
        return {"_content": self._content}

    @cached_property
    def token_bytes(self) -> pa.Array:
        """The bytes of each token, indexed by token id."""
        return pa.array(self._vocabulary(), pa.large_binary())

    def encode(self, text: str) -> np.ndarray:
        """Return the token ids of `text` with a prefix space. Special tokens are treated as plain text."""
        return np.concatenate(
            [self._encode_block(block) for block in _split_into_blocks(text)]
        ).astype(np.int32)

    def _vocabulary(self) -> list[bytes]:
        raise NotImplementedError

    def _encode_block(self, text: str) -> np.ndarray:
        raise NotImplementedError


def _split_into_blocks(text: str) -> Iterator[str]:
    """Yield blocks of `text`, dropping the separating space because each block is encoded with a prefix space."""
    start = 0
    while separator := _LONE_SPACE.search(text, start + BLOCK_CHARS):
        yield text[start : separator.start()]
        start = separator.end()
    yield text[start:]


class ByteLevelBpe(SpacedTokenizer):
    """A byte-level BPE tokenizer loaded from a `tokenizers` library file.

    If token ids follow the merge order, `tiktoken` is used instead: it gives the same ids five times as fast.
    """

    @cached_property
    def _settings(self) -> dict:
        return json.loads(self._content)

    def _vocabulary(self) -> list[bytes]:
        remapped_bytes = (byte for byte in range(256) if byte not in _PRINTED_BYTES)
        to_latin_1 = {256 + i: byte for i, byte in enumerate(remapped_bytes)}
        id_to_token = {
            token_id: token
            for token, token_id in self._settings["model"]["vocab"].items()
        }
        return [
            id_to_token.get(token_id, "").translate(to_latin_1).encode("latin-1")
            for token_id in range(max(id_to_token) + 1)
        ]

    @cached_property
    def _by_merges(self) -> tokenizers.Tokenizer:
        tokenizer = tokenizers.Tokenizer.from_buffer(self._content)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _by_ranks(self) -> tiktoken.Encoding | None:
        model = self._settings["model"]
        pre_tokenizer = self._settings["pre_tokenizer"]
        merge_ids = [
            model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
        ]
        is_standard = (
            pre_tokenizer["type"] == "ByteLevel"
            and pre_tokenizer["use_regex"]
            and not self._settings["normalizer"]
        )
        if not is_standard or merge_ids != list(range(256, 256 + len(merge_ids))):
            return None
        ranks = {
            token: rank
            for rank, token in enumerate(
                self.token_bytes[: 256 + len(merge_ids)].to_pylist()
            )
        }
        return tiktoken.Encoding(
            "ranks", pat_str=_BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={}
        )

    def _encode_block(self, text: str) -> np.ndarray:
        # tiktoken's regex splitter overflows its stack on very long runs of whitespace.
        if self._by_ranks and len(text) <= 2 * BLOCK_CHARS:
            return self._by_ranks.encode_to_numpy(f" {text}", disallowed_special=())
        return np.array(
            self._by_merges.encode(f" {text}", add_special_tokens=False).ids
        )


class SentencePieceBpe(SpacedTokenizer):
    """A SentencePiece tokenizer. The model must add the prefix space itself, and its pieces must not span words."""

    @cached_property
    def _model(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self._content)

    def _vocabulary(self) -> list[bytes]:
        return [
            (
                bytes.fromhex(piece[3:5])
                if self._model.is_byte(token_id)
                else piece.replace(_SPACE_MARK, " ").encode()
            )
            for token_id, piece in enumerate(
                map(self._model.id_to_piece, range(len(self._model)))
            )
        ]

    def _encode_block(self, text: str) -> np.ndarray:
        return self._model.encode_as_numpy(text)
