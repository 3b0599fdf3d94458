"""External-memory induced suffix sorting with LCP computation (Bingmann, Fischer and Osipov, 2013).

A suffix is *L-type* if it is greater than the next one, and *S-type* otherwise. An S-type suffix that follows an
L-type one is *LMS* (leftmost S-type). Given the sorted LMS suffixes, an ascending pass sorts the L-type suffixes: it
pops the smallest suffix from a priority queue, and pushes its predecessor keyed by the predecessor's first symbol.
A descending pass then does the same for the S-type suffixes. The LMS suffixes are sorted by applying the same
algorithm recursively to the lexicographic names of the LMS substrings.

A queued tuple holds a position and the longest common prefix (LCP) length of its suffix and the previous suffix
queued under the same symbol. That is one more than the LCP of their successors, so LCPs are induced along with the
sort order.

Queues spill to disk and large arrays are memory-mapped, so the text length is not limited by memory.
"""

import itertools
from collections.abc import Callable, Iterable, Iterator
from contextlib import closing
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from roadtoll.llm.arrays import lengths_to_offsets, concat_ranges, run_start_mask
from roadtoll.llm.external import (
    BucketQueue,
    SpillableArrayBuilder,
    iter_block_slices,
    allocate_zeros,
)

MEMORY_BYTES = 8 << 20
_PREFIX_BITS = 15
MAX_DEPTH = (1 << _PREFIX_BITS) - 1
# A large alphabet is split into about this many ranges, so that few suffixes induce another in the same range.
_N_RANGES = 16
# Order of suffixes with the same first symbol: queued by earlier buckets, induced within the bucket, then seeds.
_QUEUED, _INDUCED, _SEED = range(3)


class SuffixBatch(NamedTuple):
    """Consecutive suffixes of a pass. `prefixes` holds each one's LCP with the previous one, even across batches."""

    positions: np.ndarray
    prefixes: np.ndarray
    is_seed: np.ndarray


def iter_suffixes_descending(
    data: np.ndarray, depth: int, memory_bytes: int = MEMORY_BYTES
) -> Iterator[SuffixBatch]:
    """Iterate over all suffixes of a byte array in descending order, with LCPs capped at `depth`.

    Each queue and array keeps at most `memory_bytes` in memory.
    """
    if not 0 < depth <= MAX_DEPTH:
        raise ValueError(f"depth must be from 1 to {MAX_DEPTH}.")
    return (
        _sort_suffixes(_SymbolText(data, np.arange(256), 1, memory_bytes), depth)
        if len(data)
        else iter(())
    )


@dataclass(frozen=True)
class _SymbolText:
    """A symbol sequence whose alphabet is split into ranges of `width`. `greatest` holds each range's largest symbol.

    That symbol may occur any number of times and gets its own queue bucket. The other symbols in its range occur
    fewer than `width` times in total and share the preceding bucket.
    """

    symbols: np.ndarray
    greatest: np.ndarray
    width: int
    memory_bytes: int

    @property
    def batch_length(self) -> int:
        return max(self.memory_bytes // 64, 2)

    def buckets(self, symbols: np.ndarray) -> np.ndarray:
        if self.width == 1:
            return 2 * symbols.astype(np.int16) + 1
        range_ids = (symbols // self.width).astype(np.int64)
        return 2 * range_ids + (symbols == self.greatest.take(range_ids))

    def are_in(self, symbols: np.ndarray, shared_bucket: int) -> np.ndarray:
        return (symbols >= shared_bucket // 2 * self.width) & (
            symbols < int(self.greatest[shared_bucket // 2])
        )

    def matching(
        self, left: np.ndarray, right: np.ndarray, limit: np.ndarray | int
    ) -> np.ndarray:
        """Return the LCP of the suffixes at each pair of positions, capped at `limit`."""

        def are_equal(pairs: np.ndarray, steps: np.ndarray) -> np.ndarray:
            return np.equal(
                *(
                    self.symbols.take(side[pairs] + steps, mode="clip")
                    for side in (left, right)
                )
            )

        return self.count_steps(
            are_equal, np.minimum(limit, len(self.symbols) - np.maximum(left, right))
        )

    def count_steps(
        self,
        predicate: Callable[[np.ndarray, np.ndarray], np.ndarray],
        limits: np.ndarray,
    ) -> np.ndarray:
        """Count each item's leading steps that satisfy `predicate(items, steps)`. Longer runs use larger strides."""
        counts = np.zeros(len(limits), np.int64)
        active = np.flatnonzero(limits > 0)
        offset = 0
        while len(active):
            stride = min(max(offset, 3), 1 + 2 * self.batch_length // len(active))
            passed = predicate(active, offset + np.arange(stride)[:, None])
            for previous, current in itertools.pairwise(passed):
                current &= previous
            counts[active], offset = (
                offset + passed.sum(axis=0, dtype=np.int32),
                offset + stride,
            )
            active = active.take(
                np.flatnonzero(passed[-1] & (limits.take(active) > offset))
            )
        return np.minimum(counts, np.maximum(limits, 0))


def _sort_suffixes(text: _SymbolText, depth: int) -> Iterator[SuffixBatch]:
    lms_positions = _find_lms_positions(text)
    return _induced_sort(
        text,
        (
            _sort_lms_suffixes(text, lms_positions, depth)
            if len(lms_positions) > 1
            else ()
        ),
        depth,
    )


def _find_lms_positions(text: _SymbolText) -> np.ndarray:
    """Return the LMS positions in text order, then the end of the text, a sentinel smaller than any symbol."""
    builder = SpillableArrayBuilder(np.int64, text.memory_bytes)
    was_l_type = False
    last_change = 0
    for block in iter_block_slices(len(text.symbols) - 1, text.batch_length):
        current = text.symbols[block]
        following = text.symbols[block.start + 1 : block.stop + 1]
        changes = np.flatnonzero(current != following)
        is_l_type = np.append(was_l_type, current[changes] > following[changes])
        changes = np.append(last_change, changes + block.start)
        builder.append(changes[:-1][is_l_type[:-1] & ~is_l_type[1:]] + 1)
        was_l_type = is_l_type[-1]
        last_change = changes[-1]
    builder.append([len(text.symbols)])
    return builder.finish()


def _sort_lms_suffixes(
    text: _SymbolText, lms_positions: np.ndarray, depth: int
) -> Iterator[np.ndarray]:
    """Yield packed LMS suffixes in ascending order. A name spans at least two symbols, so recurse at half the depth."""
    names, are_distinct = _name_lms_substrings(text, lms_positions)
    if are_distinct:
        ordered = allocate_zeros(len(names.symbols), np.int64, text.memory_bytes)
        for block in iter_block_slices(len(ordered), text.batch_length):
            ordered[-1 - names.symbols[block]] = _pack(
                np.arange(block.start, block.stop), 0
            )
    else:
        ordered = _buffer_batches(
            text,
            (_pack(*batch[:2]) for batch in _sort_suffixes(names, (depth + 1) // 2)),
        )

    last_index = 0
    for indices, name_lcps in map(_unpack, _iter_reversed(ordered, text.batch_length)):
        prev_indices = np.append(last_index, indices[:-1])
        last_index = indices[-1]
        positions = lms_positions[indices]
        lcps = np.minimum(lms_positions[indices + name_lcps] - positions, depth)
        yield _pack(
            positions,
            lcps
            + text.matching(
                positions + lcps, lms_positions[prev_indices] + lcps, depth - lcps
            ),
        )


def _name_lms_substrings(
    text: _SymbolText, lms_positions: np.ndarray
) -> tuple[_SymbolText, bool]:
    """Name each LMS substring by the number of smaller ones. Return the names and whether they are all distinct.

    Inducing from the LMS positions in any order is enough to sort these substrings.
    """
    count = len(lms_positions) - 1
    lms_lookup = allocate_zeros(len(text.symbols) // 2 + 1, np.int64, text.memory_bytes)
    for block in iter_block_slices(count, text.batch_length):
        lms_lookup[lms_positions[block] // 2] = np.arange(block.start, block.stop)
    unsorted = (
        lms_positions[block] for block in iter_block_slices(count, text.batch_length)
    )
    seeds = (
        _pack(positions[_stable_argsort(text.symbols[positions])], 0)
        for positions in unsorted
    )

    # In descending order, a substring's name is known only at its last duplicate, so assign dense ranks first.
    dense_ranks = allocate_zeros(
        count, np.int32 if count < 2**31 else np.int64, text.memory_bytes
    )
    n_greater = SpillableArrayBuilder(np.int64, text.memory_bytes)
    n_seen = 0
    n_distinct = 0
    prev_start = 0
    prev_length = 0
    for positions, _, is_seed in _induced_sort(text, seeds, depth=0):
        s_positions = positions.compress(~is_seed & (positions > 0))
        starts = s_positions.compress(
            text.symbols.take(s_positions - 1) > text.symbols.take(s_positions)
        )
        if len(starts):
            lms_indices = lms_lookup[starts // 2]
            lengths = lms_positions[lms_indices + 1] - starts + 1
            compare_lengths = np.where(
                lengths == np.append(prev_length, lengths[:-1]), lengths, 0
            )
            is_new = (
                text.matching(
                    starts, np.append(prev_start, starts[:-1]), compare_lengths
                )
                < lengths
            )
            dense_ranks[lms_indices] = n_distinct + np.cumsum(is_new)
            n_greater.append(n_seen + np.flatnonzero(is_new))
            n_seen = n_seen + len(starts)
            n_distinct = n_distinct + np.count_nonzero(is_new)
            prev_start, prev_length = starts[-1], lengths[-1]
    n_greater.append([count])

    width = min(max(count // _N_RANGES, 4096), text.batch_length)
    names = dense_ranks
    n_greater_or_equal = n_greater.finish()
    greatest = np.full(count // width + 1, -1)
    for block in iter_block_slices(count, text.batch_length):
        names[block] = block_names = count - n_greater_or_equal[dense_ranks[block]]
        np.maximum.at(greatest, block_names // width, block_names)
    return _SymbolText(names, greatest, width, text.memory_bytes), n_distinct == count


def _induced_sort(
    text: _SymbolText, lms_seeds: Iterable[np.ndarray], depth: int
) -> Iterator[SuffixBatch]:
    ascending = _InductionPass(text, depth, descending=False).run(lms_seeds)
    l_suffixes = _buffer_batches(
        text,
        (_pack(positions, lcps)[~is_seed] for positions, lcps, is_seed in ascending),
    )
    return _InductionPass(text, depth, descending=True).run(
        _iter_reversed(l_suffixes, text.batch_length)
    )


class _InductionPass:
    """One induction pass over the alphabet. For each symbol, induced suffixes are emitted before seeds."""

    def __init__(self, text: _SymbolText, depth: int, descending: bool):
        self._text = text
        self._depth = depth
        self._descending = descending
        self._queue = BucketQueue(text.memory_bytes)
        self._no_symbols = text.symbols[:0], np.zeros(0, np.int16)
        # The symbols that the current bucket has pushed to, each with the minimum LCP since its last push.
        self._open = self._no_symbols
        self._last_position = len(text.symbols)

    def run(self, seeds: Iterable[np.ndarray]) -> Iterator[SuffixBatch]:
        text, queue = self._text, self._queue
        with closing(queue):
            for tuples in seeds:
                queue.push(
                    2 * text.buckets(text.symbols[tuples >> _PREFIX_BITS]) + 1, tuples
                )
            if not self._descending:
                queue.push(
                    2 * text.buckets(text.symbols[-1:]),
                    _pack(np.array([len(text.symbols) - 1]), 0),
                )
            for bucket in range(2 * len(text.greatest))[
                :: -1 if self._descending else 1
            ]:
                self._open = self._no_symbols
                while queue.has(2 * bucket) or queue.has(2 * bucket + 1):
                    yield (
                        self._of_one_symbol(bucket)
                        if bucket % 2
                        else self._of_several_symbols(bucket)
                    )

    def _of_one_symbol(self, bucket: int) -> SuffixBatch:
        is_seed = not self._queue.has(2 * bucket)
        positions, lcps = _unpack(
            self._queue.pop(2 * bucket + is_seed, self._text.batch_length)
        )
        batch = self._seamed(
            SuffixBatch(positions, lcps, np.full(len(positions), is_seed)),
            np.zeros(1, np.int64),
        )
        self._queue_predecessors(
            batch,
            *self._predecessors(
                positions, batch.is_seed, self._text.symbols[positions[0]]
            ),
        )
        return batch

    def _of_several_symbols(self, bucket: int) -> SuffixBatch:
        """Process a shared bucket, which fits in memory: find the suffixes induced within it, then sort them all."""
        text = self._text
        queued, seeds = (
            self._queue.pop(2 * bucket + is_seed, text.width) for is_seed in (0, 1)
        )
        positions, lcps = _unpack(np.concatenate([queued, seeds]))
        roots, lengths = self._chains(
            positions, np.arange(len(positions)) >= len(queued), bucket
        )
        successors = len(positions) - 1 + np.arange(lengths.sum())
        successors[lengths_to_offsets(lengths)[:-1]] = roots
        positions = np.concatenate(
            [positions, -concat_ranges(1 - positions[roots], lengths)]
        )

        kinds = np.repeat(
            [_QUEUED, _SEED, _INDUCED], [len(queued), len(seeds), len(successors)]
        )
        local_symbols = text.symbols[positions] - bucket // 2 * text.width
        keys = (
            3 * (text.width - local_symbols if self._descending else local_symbols)
            + kinds
        )
        order = _stable_argsort(keys)
        keys, kinds = keys[order], kinds[order]
        _order_by_successors(order, keys, np.flatnonzero(kinds == _INDUCED), successors)

        batch = SuffixBatch(
            positions[order], np.pad(lcps, (0, len(successors)))[order], kinds == _SEED
        )
        batch = self._seamed(
            batch, np.flatnonzero(run_start_mask(keys) | (kinds == _INDUCED))
        )
        inducing, preceding = self._predecessors(
            batch.positions, batch.is_seed, text.symbols[batch.positions]
        )
        is_outside = ~text.are_in(preceding, bucket)
        self._queue_predecessors(batch, inducing[is_outside], preceding[is_outside])
        return batch

    def _chains(
        self, positions: np.ndarray, is_seed: np.ndarray, bucket: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of suffixes that start an induction chain within their bucket, and the chain lengths."""
        text = self._text
        inducing, preceding = self._predecessors(
            positions, is_seed, text.symbols[positions]
        )
        roots = inducing[text.are_in(preceding, bucket)]
        starts = positions[roots] - 1

        def can_extend(chains: np.ndarray, steps: np.ndarray) -> np.ndarray:
            current, previous = (
                text.symbols.take(starts[chains] - steps - lag, mode="clip")
                for lag in (0, 1)
            )
            return (
                previous <= current if self._descending else previous >= current
            ) & text.are_in(previous, bucket)

        return roots, 1 + text.count_steps(can_extend, starts)

    def _seamed(self, batch: SuffixBatch, boundaries: np.ndarray) -> SuffixBatch:
        """Recompute the LCPs at `boundaries`, where a suffix wasn't queued right after the one it now follows."""
        if self._depth:
            prev_positions = np.append(self._last_position, batch.positions)[boundaries]
            batch.prefixes[boundaries] = self._text.matching(
                batch.positions[boundaries], prev_positions, self._depth
            )
            self._last_position = batch.positions[-1]
        return batch

    def _predecessors(
        self, positions: np.ndarray, is_seed: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the indices of suffixes whose predecessor this pass induces, and those predecessors' first symbols."""
        preceding = self._text.symbols.take(positions - 1)
        is_later = preceding < symbols if self._descending else preceding > symbols
        inducing = np.flatnonzero(
            (is_later | ((preceding == symbols) & ~is_seed)) & (positions > 0)
        )
        return inducing, preceding.take(inducing)

    def _queue_predecessors(
        self, batch: SuffixBatch, inducing: np.ndarray, symbols: np.ndarray
    ) -> None:
        order = _stable_argsort(symbols)
        inducing = inducing.take(order)
        symbols = symbols.take(order)
        lcps = (
            self._induced_prefixes(batch.prefixes.astype(np.int16), inducing, symbols)
            if self._depth
            else 0
        )
        self._queue.push(
            2 * self._text.buckets(symbols), _pack(batch.positions[inducing] - 1, lcps)
        )

    def _induced_prefixes(
        self, lcps: np.ndarray, inducing: np.ndarray, symbols: np.ndarray
    ) -> np.ndarray:
        """Return induced LCPs: one plus the minimum LCP since the last suffix with the same preceding symbol."""
        is_first = run_start_mask(symbols)
        min_lcps = np.zeros(len(symbols), np.int64)
        run_starts = np.flatnonzero(is_first)
        repeats = np.flatnonzero(~is_first)
        min_lcps[repeats] = _range_minima(
            lcps, inducing[repeats - 1] + 1, inducing[repeats] + 1
        )

        open_symbols, open_lcps = self._open
        _, resumed, matched = np.intersect1d(
            symbols[run_starts], open_symbols, assume_unique=True, return_indices=True
        )
        prefix_min = np.minimum.accumulate(lcps)
        suffix_min = np.minimum.accumulate(lcps[::-1])[::-1]
        min_lcps[run_starts[resumed]] = np.minimum(
            open_lcps[matched], prefix_min[inducing[run_starts[resumed]]]
        )
        trailing_min = np.append(suffix_min, np.int16(self._depth))[
            inducing[np.roll(is_first, -1)] + 1
        ]
        self._open = (
            np.concatenate([np.delete(open_symbols, matched), symbols[run_starts]]),
            np.concatenate(
                [np.minimum(np.delete(open_lcps, matched), suffix_min[0]), trailing_min]
            ),
        )
        return np.minimum(min_lcps + 1, self._depth)


def _order_by_successors(
    order: np.ndarray, keys: np.ndarray, slots: np.ndarray, successors: np.ndarray
) -> None:
    """Break ties on `keys` by successor rank, in place. `order[slots]` must hold the items with the highest indices.

    A successor may itself be one of these items, so each pass uses pointer doubling to resolve the remaining ties.
    """
    ranks = np.empty_like(order)
    pointers = np.concatenate([np.arange(len(order) - len(successors)), successors])
    ranks[order] = np.arange(len(order))
    is_first = run_start_mask(keys[slots])
    while len(slots):
        ranks[order[slots]] = np.maximum.accumulate(slots * is_first)
        slots = slots[~(is_first & np.roll(is_first, -1))]
        tied = order[slots]
        rank_pairs = ranks[tied] << 32 | ranks[pointers[tied]]
        pointers[tied], pair_order = pointers[pointers[tied]], np.argsort(rank_pairs)
        order[slots], is_first = tied[pair_order], run_start_mask(
            rank_pairs[pair_order]
        )


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Answer range minimum queries using a sparse table."""
    levels = np.frexp((ends - starts).astype(np.float32))[1].astype(np.int64) - 1
    table = np.empty((levels.max(initial=0) + 1, len(values)), values.dtype)
    table[0] = values
    for level, (previous, current) in enumerate(zip(table, table[1:])):
        np.minimum(
            previous[: -(1 << level)],
            previous[1 << level :],
            out=current[: -(1 << level)],
        )
    row_offsets = levels * len(values)
    return np.minimum(
        table.take(row_offsets + starts), table.take(row_offsets + ends - (1 << levels))
    )


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable sort order. NumPy radix-sorts bytes; wider keys sort fastest when packed with their indices."""
    if keys.itemsize == 1:
        return np.argsort(keys, kind="stable")
    index_bits = len(keys).bit_length()
    return (
        np.sort(keys.astype(np.int64) << index_bits | np.arange(len(keys)))
        & (1 << index_bits) - 1
    )


def _pack(positions: np.ndarray, lcps: np.ndarray | int) -> np.ndarray:
    return positions << _PREFIX_BITS | lcps


def _unpack(tuples: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return tuples >> _PREFIX_BITS, tuples & MAX_DEPTH


def _buffer_batches(text: _SymbolText, batches: Iterable[np.ndarray]) -> np.ndarray:
    builder = SpillableArrayBuilder(np.int64, text.memory_bytes)
    for tuples in batches:
        builder.append(tuples)
    return builder.finish()


def _iter_reversed(tuples: np.ndarray, batch_length: int) -> Iterator[np.ndarray]:
    """Yield the tuples in reverse order, shifting the LCPs so that each refers to the new previous suffix."""
    last_lcp = 0
    for block in iter_block_slices(len(tuples), batch_length):
        positions, lcps = _unpack(tuples[::-1][block])
        yield _pack(positions, np.append(last_lcp, lcps[:-1]))
        last_lcp = lcps[-1]
