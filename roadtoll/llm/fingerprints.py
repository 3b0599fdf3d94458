"""Similarity digests from improbable features (Roussev, "Data fingerprinting with similarity digests", 2010).

Each sliding window of bytes is assigned an entropy class and ranked by how rare that class is in the corpus. A window
that outranks enough of its neighbors is selected as a feature. A text's features are inserted into a chain of small
Bloom filters, and two texts are scored by how many more bits their filters share than expected by chance.
"""

import base64
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from roadtoll.llm.arrays import (
    lengths_to_offsets,
    pair_hash,
    concat_ranges,
    run_offsets,
    sliding_minimum,
    run_start_mask,
)
from roadtoll.llm.tasks import select_id_and_text, map_slices
from roadtoll.llm.texts import Texts

WINDOW = 32
# Each run of `WINDOW` consecutive windows votes for its rarest window. A feature needs at least this many votes.
MIN_VOTES = 8
N_CLASSES = 1024
# In bits per byte. Lower-entropy windows, such as padding and separator lines, are uninformative even when rare.
MIN_ENTROPY = 2.0
FILTER_BITS = 2048
FEATURES_PER_FILTER = 160
BITS_PER_FEATURE = 5

_BLOCK_BYTES = 1 << 16
_NO_WINDOW = N_CLASSES
# A window's class is the scaled sum of c log c over its byte counts c, which decreases as entropy increases.
# `_GAIN[c]` is the increase in that sum when a count goes from c to c + 1, in units of 1/256 of a class.
_COUNTS = np.arange(WINDOW + 1)
_CONCENTRATION = _COUNTS * np.log2(np.maximum(_COUNTS, 1))
_GAIN = np.diff(
    np.rint(_CONCENTRATION / _CONCENTRATION[-1] * (N_CLASSES - 1) * 256)
).astype(np.int32)


@dataclass(frozen=True)
class Rarity:
    """The rank of each entropy class, rarest first. Fingerprints are comparable only if built with the same ranks."""

    ranks: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame) -> "Rarity":
        """Rank the entropy classes by their frequency over all windows in the corpus, with low-entropy classes last."""

        def count_classes(batch: pa.RecordBatch) -> list:
            counts = np.zeros(N_CLASSES + 1, np.int64)
            for _, classes in _entropy_classes(
                Texts.from_arrow(batch["text"]), margin=0
            ):
                counts += np.bincount(classes, minlength=N_CLASSES + 1)
            observed_classes = np.flatnonzero(counts[:N_CLASSES])
            return [observed_classes, counts[observed_classes]]

        partial_counts = map_slices(
            select_id_and_text(docs),
            count_classes,
            "entropy_class int, n long",
            slice_bytes=8 << 20,
        )
        frequency = np.zeros(N_CLASSES, np.int64)
        for entropy_class, n in (
            partial_counts.groupBy("entropy_class").agg(F.sum("n")).collect()
        ):
            frequency[entropy_class] = n
        is_low_entropy = np.linspace(np.log2(WINDOW), 0, N_CLASSES) < MIN_ENTROPY
        return cls(np.argsort(np.lexsort((frequency, is_low_entropy))))

    def digests(self, texts: Texts) -> list[bytes]:
        """Compute each text's digest. A text shorter than a window is one feature; an empty text's digest is empty."""
        is_short = (texts.lengths > 0) & (texts.lengths < WINDOW)
        starts = np.sort(
            np.concatenate([texts.offsets[:-1][is_short], *self._feature_starts(texts)])
        )
        text_indices = np.searchsorted(texts.offsets, starts, side="right") - 1
        features = texts.hashes(starts, np.minimum(texts.lengths[text_indices], WINDOW))
        unique_indices = np.sort(
            np.unique(pair_hash(features, text_indices), return_index=True)[1]
        )
        return _build_bloom_chains(
            features[unique_indices],
            np.bincount(text_indices[unique_indices], minlength=len(texts)),
        )

    def _feature_starts(self, texts: Texts) -> Iterator[np.ndarray]:
        ranks = np.append(self.ranks, _NO_WINDOW).astype(np.int32) << 20
        margin = WINDOW - 1
        for start, classes in _entropy_classes(texts, margin):
            minima = sliding_minimum(
                ranks[classes] + np.arange(len(classes), dtype=np.int32), WINDOW
            )
            run_bounds = run_offsets(run_start_mask(minima))
            rank, position = np.divmod(
                minima[run_bounds[:-1][np.diff(run_bounds) >= MIN_VOTES]], 1 << 20
            )
            is_in_block = (position >= margin) & (position < len(classes) - margin)
            yield position[is_in_block & (rank != _NO_WINDOW)].astype(
                np.int64
            ) + start - margin


def _entropy_classes(texts: Texts, margin: int) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each block's byte offset and the entropy classes of the windows starting in it or within `margin` of it."""
    data = np.pad(texts.data, (margin, margin + WINDOW - 1))
    is_out_of_bounds = np.pad(
        np.zeros(len(texts.data), bool), margin, constant_values=True
    )
    tail_lengths = np.minimum(texts.lengths, WINDOW - 1)
    is_out_of_bounds[
        margin + concat_ranges(texts.offsets[1:] - tail_lengths, tail_lengths)
    ] = True
    for start in range(0, len(texts.data), _BLOCK_BYTES):
        block = data[start : start + _BLOCK_BYTES + 2 * margin + WINDOW - 1]
        n_equal_after, n_equal_before = np.zeros((2, len(block)), np.uint8)
        for distance in range(1, WINDOW):
            is_equal = (block[distance:] == block[:-distance]).view(np.uint8)
            n_equal_after[:-distance] += is_equal
            n_equal_before[distance:] += is_equal
        deltas = _GAIN.take(n_equal_before)
        deltas[WINDOW:] -= _GAIN.take(n_equal_after[:-WINDOW])
        classes = np.cumsum(deltas)[WINDOW - 1 :] >> 8
        classes[is_out_of_bounds[start : start + len(classes)]] = _NO_WINDOW
        yield start, classes


def _build_bloom_chains(
    features: np.ndarray, feature_counts: np.ndarray
) -> list[bytes]:
    chain_offsets = lengths_to_offsets(-(-feature_counts // FEATURES_PER_FILTER))
    filter_indices = (
        concat_ranges(chain_offsets[:-1] * FEATURES_PER_FILTER, feature_counts)
        // FEATURES_PER_FILTER
    )
    bits = np.zeros((chain_offsets[-1], FILTER_BITS), bool)
    for _ in range(BITS_PER_FEATURE):
        bits[filter_indices, features % FILTER_BITS] = True
        features = features // FILTER_BITS
    packed = np.packbits(bits, axis=1)
    return [
        packed[start:end].tobytes()
        for start, end in zip(chain_offsets[:-1], chain_offsets[1:])
    ]


def likeness(digest: bytes, other: bytes) -> float:
    """Return a similarity score from 0 for unrelated texts to 1 for identical digests, including two empty ones.

    Each filter in either chain is scored by its best match in the other chain and weighted by its number of set bits.
    """
    if digest == other or not digest or not other:
        return float(digest == other)
    left, right = (
        np.frombuffer(chain, np.uint64).reshape(-1, FILTER_BITS // 64)
        for chain in (digest, other)
    )
    left_bits, right_bits = (
        np.bitwise_count(chain).sum(axis=1, dtype=float) for chain in (left, right)
    )
    left_scores = np.zeros(len(left))
    right_scores = np.zeros(len(right))
    for index, bloom_filter in enumerate(left):
        product = left_bits[index] * right_bits
        expected_overlap = product / FILTER_BITS
        scores = (
            np.bitwise_count(bloom_filter & right).sum(axis=1) - expected_overlap
        ) / (np.sqrt(product) - expected_overlap)
        left_scores[index] = scores.max(initial=0)
        np.maximum(right_scores, scores, out=right_scores)
    return float(left_scores @ left_bits + right_scores @ right_bits) / float(
        left_bits.sum() + right_bits.sum()
    )


def fingerprint_texts(
    df: DataFrame,
    rarity: Rarity,
    *,
    compare_with: Sequence[str] = (),
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's `keep` columns and its `fingerprint`, the base64-encoded digest of the full `text`.

    Each text column `x` in `compare_with` adds `x_fingerprint` and `near_x`, its similarity to `text`.
    A null text is treated as empty and has an empty fingerprint. Ids are not used, so they may be null or duplicated.
    """
    passthrough_columns = [
        col(column).alias(f"kept_{index}") for index, column in enumerate(keep)
    ]
    comparison_columns = [
        col(column).cast("string").alias(f"other_{index}")
        for index, column in enumerate(compare_with)
    ]
    df = df.select(
        *passthrough_columns, col("text").cast("string"), *comparison_columns
    )
    schema = StructType(df.schema.fields[: len(keep)]).add("fingerprint", "string")
    for column in compare_with:
        schema.add(f"{column}_fingerprint", "string").add(f"near_{column}", "double")

    def fingerprint_batch(batch: pa.RecordBatch) -> list:
        text_digests, *comparison_digests = (
            rarity.digests(Texts.from_arrow(texts))
            for texts in batch.columns[len(keep) :]
        )
        columns = [
            *batch.columns[: len(keep)],
            list(map(base64.b64encode, text_digests)),
        ]
        for digests in comparison_digests:
            columns += [
                list(map(base64.b64encode, digests)),
                list(map(likeness, text_digests, digests)),
            ]
        return columns

    return map_slices(df, fingerprint_batch, schema).toDF(
        *keep, *schema.names[len(keep) :]
    )
