import os
import random
import tracemalloc

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadtoll.llm.external import BucketQueue
from roadtoll.llm.induced_sort import iter_suffixes_descending
from tests.llm.corpora import apply_random_edits, random_text


def assert_sorts(data: bytes, max_lcp: int, memory_bytes: int) -> None:
    batches = list(
        iter_suffixes_descending(np.frombuffer(data, np.uint8), max_lcp, memory_bytes)
    )
    positions = sorted(range(len(data)), key=lambda start: data[start:], reverse=True)
    prefixes = [data[start : start + max_lcp] for start in positions]
    lcp_lengths = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    assert [position for batch in batches for position in batch.positions] == positions
    assert [length for batch in batches for length in batch.prefixes] == lcp_lengths


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(
            st.lists(st.sampled_from([0, 1, 2, 255]), max_size=7), st.integers(1, 9)
        ),
        max_size=10,
    ),
    st.sampled_from([1, 5, 100]),
    st.sampled_from([64, 512, 1 << 20]),
)
def test_suffix_order_and_lcp_on_periodic_texts(repeats, max_lcp, memory_bytes):
    assert_sorts(
        b"".join(bytes(pattern) * count for pattern, count in repeats),
        max_lcp,
        memory_bytes,
    )


@pytest.mark.parametrize("memory_bytes", [4096, 1 << 20])
def test_suffix_order_and_lcp_with_deep_recursion(memory_bytes):
    fibonacci = [b"b", b"a"]
    while len(fibonacci[-1]) < 3000:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    rng = random.Random(0)
    text = random_text(rng, 400, vocabulary=60)
    assert_sorts(fibonacci[-1], 1000, memory_bytes)
    assert_sorts(
        " ".join(apply_random_edits(rng, text, 3) for _ in range(6)).encode(),
        100,
        memory_bytes,
    )


def test_peak_memory_is_under_half_of_suffix_array_size():
    data = np.frombuffer((random_text(random.Random(0), 50_000) * 2).encode(), np.uint8)
    tracemalloc.start()
    n_suffixes = sum(
        len(batch.positions)
        for batch in iter_suffixes_descending(data, 100, memory_bytes=1 << 17)
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert n_suffixes == len(data)
    assert peak_bytes < 8 * len(data) / 2


def test_queue_preserves_fifo_order_per_priority_across_spills():
    queue = BucketQueue(memory_bytes=80)
    for start in range(0, 60, 6):
        queue.push(np.array([0, 0, 0, 1, 1, 1]), np.arange(start, start + 6))
    popped = [item for _ in range(8) for item in queue.pop(1, limit=4)]
    queue.close()
    assert popped == [item for item in range(60) if item % 6 >= 3]
    assert queue.has(0) and not queue.has(1)
