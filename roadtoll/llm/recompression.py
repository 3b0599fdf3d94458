"""Recompression (Jeż, 2015): locally consistent parsing by alternating run and pair compression.

Each run of equal symbols is replaced by one symbol. The alphabet is then partitioned into left and right symbols, and
each adjacent left-right pair is merged. Symbol ids (`names`) and sides are content hashes, so all tasks agree on them
without a shared dictionary. Identical passages therefore have the same parse, except near their boundaries.
"""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from roadtoll.llm.arrays import mix64, owners, pair_hash, run_offsets, run_start_mask


@dataclass(frozen=True)
class Symbols:
    """Symbol hashes (`names`), their `lengths` in tokens, and the token context that determines each symbol.

    Wherever the tokens from `context_starts` to `context_ends` recur, the parse has the same symbol at the same
    position, regardless of the surrounding tokens. A symbol is interior to any passage that contains its context.
    """

    names: np.ndarray
    lengths: np.ndarray
    context_starts: np.ndarray
    context_ends: np.ndarray

    def _fields(self) -> tuple[np.ndarray, ...]:
        return self.names, self.lengths, self.context_starts, self.context_ends

    def take(self, indices: np.ndarray) -> "Symbols":
        return Symbols(*(field[indices] for field in self._fields()))

    @staticmethod
    def concatenate(parts: list["Symbols"]) -> "Symbols":
        return Symbols(*map(np.concatenate, zip(*(part._fields() for part in parts))))


def find_interior_symbols(tokens: np.ndarray, window: int, min_length: int) -> Symbols:
    """Return symbols from all levels with at least `min_length` tokens and a context of at most `window` tokens."""
    return Symbols.concatenate(
        [
            symbols.take(
                np.flatnonzero(
                    (symbols.lengths >= min_length)
                    & (symbols.context_ends - symbols.context_starts <= window)
                )
            )
            for symbols in _iter_new_symbols(
                tokens, n_levels=max(window.bit_length() - 2, 1)
            )
        ]
    )


def fingerprint_passages(
    tokens: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute two 64-bit hashes per passage from its symbols. Both match exactly when the passages are equal.

    Before each round, boundary symbols that could merge with symbols outside the passage are popped off. The
    remainder has the same parse wherever the passage occurs. The popped symbols increase in level towards the middle
    and encode the passage exactly (I, "Longest common extensions with recompression", 2017). Each hash chains the
    symbols popped from one end.
    """
    fingerprints = np.zeros((2, len(starts)), np.uint64)
    passage_ids = np.arange(len(starts))
    rounds = _iter_rounds(tokens)
    while (is_active := starts < ends).any():
        passage_ids = passage_ids[is_active]
        starts = starts[is_active]
        ends = ends[is_active]
        step = next(rounds)
        parents = owners(np.diff(step.offsets))
        first_parents = parents[starts]
        last_parents = parents[ends - 1]
        pop_first = step.may_follow[starts]
        pop_last = step.may_lead[ends - 1]
        n_first = (
            np.minimum(step.offsets[first_parents + 1], ends) - starts
        ) * pop_first
        n_last = (
            ends - np.maximum(step.offsets[last_parents], starts + n_first)
        ) * pop_last
        for hashes, positions, counts in zip(
            fingerprints, (starts, ends - 1), (n_first, n_last)
        ):
            hashes[passage_ids] = pair_hash(
                hashes[passage_ids] + counts.astype(np.uint64), step.below[positions]
            )
        starts = first_parents + pop_first
        ends = last_parents + 1 - pop_last
    return fingerprints


@dataclass(frozen=True)
class _CompressionRound:
    """One compression round, in which output symbol `names[i]` replaces `below[offsets[i]:offsets[i + 1]]`.

    `may_follow` and `may_lead` flag input symbols that could merge with a preceding or following symbol, respectively.
    """

    below: np.ndarray
    may_follow: np.ndarray
    may_lead: np.ndarray
    offsets: np.ndarray
    names: np.ndarray


def _iter_rounds(hashes: np.ndarray) -> Iterator[_CompressionRound]:
    """Yield two pair rounds per run round, since run compression widens every context and saves little."""
    for seed, compress in enumerate(
        itertools.cycle((_compress_runs, _compress_pairs, _compress_pairs))
        if len(hashes)
        else ()
    ):
        step = compress(hashes, seed)
        hashes = step.names
        yield step


def _compress_runs(below: np.ndarray, seed: int) -> _CompressionRound:
    offsets = run_offsets(run_start_mask(below))
    hashes = below[offsets[:-1]]
    run_lengths = np.diff(offsets)
    all_true = np.ones(len(below), bool)
    merged_idx = np.flatnonzero(run_lengths > 1)
    hashes[merged_idx] = pair_hash(hashes[merged_idx], run_lengths[merged_idx], seed)
    return _CompressionRound(below, all_true, all_true, offsets, hashes)


def _compress_pairs(below: np.ndarray, seed: int) -> _CompressionRound:
    is_left = mix64(below, seed).view(np.int64) < 0
    offsets = run_offsets(np.append(True, ~is_left[:-1] | is_left[1:]))
    hashes = below[offsets[:-1]]
    merged_idx = np.flatnonzero(np.diff(offsets) > 1)
    hashes[merged_idx] = pair_hash(
        hashes[merged_idx], below[offsets[merged_idx] + 1], seed
    )
    return _CompressionRound(below, ~is_left, is_left, offsets, hashes)


def _iter_new_symbols(tokens: np.ndarray, n_levels: int) -> Iterator[Symbols]:
    """Yield the input tokens as symbols, then the symbols created in each round.

    A symbol's context extends only to the neighbours that its ends could have merged with.
    """
    token_offsets = np.arange(len(tokens) + 1, dtype=np.int32)
    symbols = Symbols(
        tokens, np.diff(token_offsets), token_offsets[:-1], token_offsets[1:]
    )
    yield symbols
    for step in itertools.islice(_iter_rounds(tokens), 3 * n_levels):
        first_idx = step.offsets[:-1]
        last_idx = step.offsets[1:] - 1
        token_offsets = token_offsets[step.offsets]
        context = _get_context_bounds(
            symbols,
            first_idx - step.may_follow[first_idx],
            last_idx + step.may_lead[last_idx],
        )
        symbols = Symbols(step.names, np.diff(token_offsets), *context)
        yield symbols.take(np.flatnonzero(last_idx > first_idx))


def _get_context_bounds(
    symbols: Symbols, first_idx: np.ndarray, last_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the combined context bounds of the symbols from `first_idx` to `last_idx`.

    An index one past either end maps to a sentinel that lies outside every passage.
    """
    starts = np.append(symbols.context_starts, np.int32(-1))
    ends = np.append(
        symbols.context_ends, symbols.lengths.sum(dtype=np.int32) + np.int32(1)
    )
    return starts[first_idx], ends[last_idx]
