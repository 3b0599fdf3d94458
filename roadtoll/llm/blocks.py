"""Process very long texts in overlapping blocks, so that intermediate arrays don't grow with text length."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np

from roadtoll.llm.arrays import lengths_to_offsets, run_offsets, run_start_mask
from roadtoll.llm.texts import Texts, Words

BLOCK_BYTES = 1 << 20

Splitter = Callable[[Texts], Words]
# A ragged array of (offsets, values) holding one sorted set per text.
HashSets = tuple[np.ndarray, np.ndarray]


def split_word_blocks(
    text: Texts, overlap: int, block_bytes: int, splitter: Splitter = Texts.words
) -> Iterator[tuple[int, Texts]]:
    """Split one text into blocks, yielding `(first word index, block)` pairs.

    Each block starts with the last `overlap` words of the previous one, so every sequence of `overlap + 1` words is
    in exactly one block. Without overlap, the blocks concatenate to the original text. Words are never split: a block
    exceeds `block_bytes` if such a sequence would not otherwise fit.
    """
    data = text.data
    first_word_index = 0
    size = block_bytes
    while size < len(data):
        starts = splitter(Texts.single(data[:size])).starts
        # The last word may extend past the end of the block.
        n_consumed = len(starts) - 1 - overlap
        if n_consumed < 1:
            size *= 2
            continue
        yield first_word_index, Texts.single(data[: starts[-1]])
        data = data[starts[n_consumed] :]
        first_word_index = first_word_index + n_consumed
        size = block_bytes
    yield first_word_index, Texts.single(data)


def compute_sets_blockwise(
    texts: Texts,
    compute_sets: Callable[[Texts], HashSets],
    width: int,
    splitter: Splitter = Texts.words,
) -> HashSets:
    """Evaluate `compute_sets(texts)` blockwise. Each set value must depend on at most `width` consecutive words.

    For a text larger than `BLOCK_BYTES`, the result is the union of its blocks' sets.
    """
    is_long = texts.lengths > BLOCK_BYTES
    if not is_long.any():
        return compute_sets(texts)
    sizes, values = [], []
    bounds = run_offsets(run_start_mask(is_long) | is_long)
    for start, end in zip(bounds[:-1], bounds[1:]):
        chunk = texts.between(start, end)
        if is_long[start]:
            hashes = _union_sets(
                compute_sets(block)[1]
                for _, block in split_word_blocks(
                    chunk, width - 1, BLOCK_BYTES, splitter
                )
            )
            offsets = [0, len(hashes)]
        else:
            offsets, hashes = compute_sets(chunk)
        sizes.append(np.diff(offsets))
        values.append(hashes)
    return lengths_to_offsets(np.concatenate(sizes)), np.concatenate(values)


def _union_sets(sets: Iterable[np.ndarray]) -> np.ndarray:
    """Union the sets, merging when pending values outgrow the running union so memory scales with the result size."""
    pending = []
    for values in sets:
        pending.append(values)
        if sum(map(len, pending)) > 2 * len(pending[0]):
            pending = [_merge_distinct(pending)]
    return _merge_distinct(pending)


def _merge_distinct(sets: list[np.ndarray]) -> np.ndarray:
    values = np.concatenate(sets)
    values.sort()
    return values[run_start_mask(values)]
