"""Vectorized text batches and word spans backed by one byte array, with no per-text or per-word Python objects."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from roadtoll.llm.arrays import (
    GOLDEN_GAMMA,
    list_sums,
    mix64,
    lengths_to_offsets,
    owners,
    pair_hash,
    concat_ranges,
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


@dataclass(frozen=True)
class Texts:
    """A batch of UTF-8 texts, where text `i` is `data[offsets[i]:offsets[i + 1]]`."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Build a batch from an Arrow string or binary column, treating nulls as empty texts."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def single(cls, data: np.ndarray) -> "Texts":
        return cls(data, np.array([0, len(data)]))

    def between(self, start: int, end: int) -> "Texts":
        """Return a zero-copy slice of the texts with indices in `[start, end)`."""
        offsets = self.offsets[start : end + 1]
        return Texts(self.data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def to_arrow(self, data_type: pa.DataType) -> pa.Array:
        """Convert to an Arrow array. `data_type` must be `pa.string()` or `pa.binary()`."""
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(data_type, len(self), buffers)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def lower(self) -> "Texts":
        """Lowercase ASCII letters only."""
        is_upper = self.data - np.uint8(ord("A")) < 26
        return Texts(self.data + is_upper.view(np.uint8) * np.uint8(32), self.offsets)

    def without(self, starts: np.ndarray, ends: np.ndarray) -> "Texts":
        """Remove byte spans from `data`. Spans must be sorted and disjoint, and must not cross text boundaries."""
        boundaries = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), [len(self.data)]]
        )
        keep_mask = np.repeat(
            np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries)
        )
        n_removed_before = lengths_to_offsets(ends - starts)[
            np.searchsorted(starts, self.offsets)
        ]
        return Texts(self.data[keep_mask], self.offsets - n_removed_before)

    def words(self) -> "Words":
        """Split into words on ASCII whitespace (space, and tab through carriage return)."""
        return self._runs((self.data != 32) & (self.data - np.uint8(9) > 4))

    def bare_words(self) -> "Words":
        """Split into runs of ASCII letters, digits and non-ASCII characters, dropping ASCII punctuation."""
        is_letter = (self.data | 32) - np.uint8(ord("a")) < 26
        return self._runs(
            is_letter | (self.data - np.uint8(ord("0")) < 10) | (self.data > 127)
        )

    def _runs(self, mask: np.ndarray) -> "Words":
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[self.offsets] = False
        starts = np.flatnonzero(mask & ~continues_run[:-1])
        ends = np.flatnonzero(mask & ~continues_run[1:]) + 1
        return Words(self, starts, ends, np.searchsorted(starts, self.offsets))

    @cached_property
    def _eight_bytes(self) -> np.ndarray:
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))

    def heads(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Pack up to the first eight bytes of each span of `data` into an integer."""
        return self._eight_bytes[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def head_hashes(self, start: int, end: int) -> np.ndarray:
        """Return a cheap 32-bit hash of the eight bytes at each offset in `[start, end)`. The high bits mix best."""
        return (self._eight_bytes[start:end] * GOLDEN_GAMMA >> 32).astype(np.uint32)

    def window_hashes(self, starts: np.ndarray, width: int) -> np.ndarray:
        """Return a 64-bit hash of the `width`-byte window at each start offset. `width` must be at least 8."""
        hashes = np.zeros(len(starts), np.uint64)
        for chunk_offset in (*range(0, width - 8, 8), width - 8):
            hashes += self._eight_bytes[chunk_offset:][starts]
            hashes *= GOLDEN_GAMMA
            hashes ^= hashes >> 29
        return mix64(hashes)

    def hashes(
        self, starts: np.ndarray, lengths: np.ndarray, key: int = 0
    ) -> np.ndarray:
        """Return a 64-bit hash of each full span of `data`. Anyone who knows `key` can craft collisions."""
        hashes = pair_hash(mix64(self.heads(starts, lengths), key), lengths)
        long_spans = np.flatnonzero(lengths > 8)
        n_chunks = (lengths[long_spans] - 1) // 8
        span_idx = np.repeat(long_spans, n_chunks)
        chunk_offsets = 8 * concat_ranges(np.ones_like(long_spans), n_chunks)
        chunks = self.heads(
            starts[span_idx] + chunk_offsets, lengths[span_idx] - chunk_offsets
        )
        hashes[long_spans] += list_sums(
            pair_hash(mix64(chunks, key), chunk_offsets, seed=1),
            lengths_to_offsets(n_chunks),
        )
        return hashes


@dataclass(frozen=True)
class Words:
    """Word spans within a batch of texts.

    Word `j` is `texts.data[starts[j]:ends[j]]`. Text `i` contains words `offsets[i]` up to `offsets[i + 1]`.
    """

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return owners(self.counts)

    def hashes(self, key: int = 0) -> np.ndarray:
        return self.texts.hashes(self.starts, self.ends - self.starts, key)

    def numbered(self) -> tuple[np.ndarray, Texts]:
        """Dictionary-encode the words by exact byte match, returning each word's index and the vocabulary."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.texts.data)
        )
        words_and_gaps = Texts(self.texts.data, boundaries).to_arrow(pa.binary())
        encoded = words_and_gaps.take(2 * np.arange(len(self))).dictionary_encode()
        return encoded.indices.to_numpy(), Texts.from_arrow(encoded.dictionary)

    def prefix_hashes(self, n_bytes: int) -> np.ndarray:
        """Hash the first `n_bytes` bytes of each word. `n_bytes` must be at most 8."""
        return mix64(
            self.texts.heads(self.starts, np.minimum(self.ends - self.starts, n_bytes)),
            seed=n_bytes,
        )

    def window_starts(self, width: int) -> np.ndarray:
        """Return the first word index of every `width`-word window that fits within a single text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - width + 1, 0))
