"""Shingle sets and MinHash sketches, using one-permutation hashing with optimal densification (Shrivastava, 2017)."""

from functools import cache, partial

import numpy as np

from roadtoll.llm.arrays import (
    mix64,
    lengths_to_offsets,
    owners,
    pair_hash,
    concat_ranges,
    run_start_mask,
)
from roadtoll.llm.blocks import HashSets, compute_sets_blockwise
from roadtoll.llm.texts import Texts


def compute_shingle_sets(texts: Texts, width: int, key: int = 0) -> HashSets:
    """Return each text's distinct `width`-word shingles as offsets and hashes, ignoring ASCII case.

    Each set is sorted. A text with fewer than `width` words yields one shingle, and a text with no words yields none.
    Long texts are processed in blocks, so only the set grows with text length, by eight bytes per distinct shingle.
    """
    return compute_sets_blockwise(
        texts, partial(_compute_shingle_sets, width=width, key=key), width
    )


def _compute_shingle_sets(texts: Texts, width: int, key: int) -> HashSets:
    words = texts.lower().words()
    # Zero-pad each text so that short texts still yield a full shingle.
    padded_offsets = lengths_to_offsets(words.counts + width - 1)
    padded_hashes = np.zeros(padded_offsets[-1] + width - 1, np.uint64)
    padded_hashes[concat_ranges(padded_offsets[:-1], words.counts)] = words.hashes(key)
    window_hashes = padded_hashes[: padded_offsets[-1]]
    for shift in range(1, width):
        window_hashes = pair_hash(
            window_hashes, padded_hashes[shift : shift + padded_offsets[-1]]
        )

    counts = np.where(words.counts > 0, np.maximum(words.counts - width + 1, 1), 0)
    shingles = window_hashes[concat_ranges(padded_offsets[:-1], counts)]
    offsets = lengths_to_offsets(counts)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    distinct = np.flatnonzero(run_start_mask(owners(counts), shingles))
    return np.searchsorted(distinct, offsets), shingles[distinct]


def signatures(offsets: np.ndarray, shingles: np.ndarray, n_bins: int) -> np.ndarray:
    """Return `n_bins` MinHash values per sorted set. The per-bin collision probability is the Jaccard similarity.

    The hash range is split into bins, each keeping its minimum hash. An empty bin copies the first non-empty bin
    in its own random probe order, which is the same for all sets. An empty set gets an all-zero signature.
    """
    sizes = np.diff(offsets)
    flat_indices = owners(sizes) * n_bins + (
        (shingles >> 32) * np.uint64(n_bins) >> 32
    ).view(np.int64)
    is_bin_min = run_start_mask(flat_indices)
    values = np.zeros((len(sizes), n_bins), np.uint64)
    filled = np.zeros((len(sizes), n_bins), bool)
    values.ravel()[flat_indices[is_bin_min]] = shingles[is_bin_min]
    filled.ravel()[flat_indices[is_bin_min]] = True

    rows, bins = np.nonzero(~filled & (sizes > 0)[:, None])
    for probes in _probe_orders(n_bins):
        if not len(rows):
            break
        source_bins = probes[bins]
        found = filled[rows, source_bins]
        values[rows[found], bins[found]] = values[rows[found], source_bins[found]]
        rows, bins = rows[~found], bins[~found]
    return values


@cache
def _probe_orders(n_bins: int) -> np.ndarray:
    """Return a matrix whose column `b` lists all bins in the probe order for bin `b`."""
    return np.argsort(mix64(np.arange(n_bins * n_bins)).reshape(n_bins, n_bins), axis=0)


def compute_band_keys(values: np.ndarray, n_bands: int) -> np.ndarray:
    """Split each signature into `n_bands` equal LSH bands, and hash each band together with its index."""
    keys = mix64(np.arange(n_bands))
    for column in np.moveaxis(
        values.reshape(len(values), n_bands, values.shape[1] // n_bands), 2, 0
    ):
        keys = pair_hash(keys, column)
    return keys


def b_bit_signatures(values: np.ndarray) -> np.ndarray:
    """Hash each signature value to one bit, packed into 64-bit words (Li and König, "b-bit minwise hashing", 2010).

    For two sets with Jaccard similarity J, the expected fraction of differing bits is (1 - J) / 2.
    """
    bits = pair_hash(values, np.arange(values.shape[1])).view(np.int64) < 0
    return np.packbits(bits, axis=1).view(np.int64)


def compute_odd_sketches(
    offsets: np.ndarray, shingles: np.ndarray, n_bits: int
) -> np.ndarray:
    """Return an odd sketch of `n_bits` bits for each set, packed into 64-bit words (Mitzenmacher et al., 2014).

    Each shingle flips one bit. Shared shingles cancel out, so the Hamming distance between two sketches is a lower
    bound on the size of the sets' symmetric difference.
    """
    sizes = np.diff(offsets)
    flat_indices = owners(sizes) * n_bits + (shingles % np.uint64(n_bits)).view(
        np.int64
    )
    flips = np.bincount(flat_indices, minlength=len(sizes) * n_bits).reshape(
        len(sizes), n_bits
    )
    return np.packbits(flips % 2 == 1, axis=1).view(np.int64)
