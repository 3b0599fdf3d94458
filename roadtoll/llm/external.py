"""Task-local arrays and a priority queue that spill to disk when they exceed their memory budget.

Like Spark's own spill files, the files live in the executor's local directory and are used only by the running task.
They are anonymous temporary files, so they are cleaned up however the task ends.
"""

import os
import tempfile
from collections import defaultdict, deque
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np

from roadtoll.llm.arrays import run_offsets, run_start_mask


def _create_spill_file() -> BinaryIO:
    return tempfile.TemporaryFile(
        dir=os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None
    )


def allocate_zeros(length: int, dtype, memory_bytes: int) -> np.ndarray:
    """Allocate an array of zeros, backed by a memory-mapped file if it is larger than `memory_bytes`."""
    if length * np.dtype(dtype).itemsize <= memory_bytes:
        return np.zeros(length, dtype)
    with _create_spill_file() as file:
        return np.asarray(np.memmap(file, dtype, "w+", shape=length))


def iter_block_slices(length: int, block_length: int) -> Iterator[slice]:
    return (
        slice(start, min(start + block_length, length))
        for start in range(0, length, block_length)
    )


class SpillableArrayBuilder:
    """Builds an array of unknown length incrementally, spilling to disk once it exceeds `memory_bytes`."""

    def __init__(self, dtype, memory_bytes: int):
        self._dtype, self._room = dtype, memory_bytes
        self._parts: list[np.ndarray] = [np.zeros(0, dtype)]
        self._file: BinaryIO | None = None

    def append(self, values: np.ndarray) -> None:
        self._parts.append(np.array(values, self._dtype))
        self._room -= self._parts[-1].nbytes
        if self._room < 0:
            self._file = self._file or _create_spill_file()
            self._file.writelines(self._parts)
            self._parts.clear()

    def finish(self) -> np.ndarray:
        parts, self._parts = self._parts, []
        if self._file is None:
            return np.concatenate(parts)
        with self._file as file:
            file.flush()
            return np.asarray(np.memmap(file, self._dtype, "r"))


class BucketQueue:
    """A spillable priority queue of 64-bit items with small integer priorities, FIFO within each priority."""

    def __init__(self, memory_bytes: int):
        self._memory_bytes = memory_bytes
        self._held_bytes = 0
        self._held: dict[int, deque[np.ndarray]] = defaultdict(deque)
        # The older items of each priority, as (byte offset, item count) segments of the spill file.
        self._spilled: dict[int, deque[tuple[int, int]]] = defaultdict(deque)
        self._file: BinaryIO | None = None

    def push(self, priorities: np.ndarray, items: np.ndarray) -> None:
        """Enqueue the items. Items with the same priority should be contiguous."""
        bounds = run_offsets(run_start_mask(priorities)).tolist()
        for priority, start, end in zip(
            priorities[bounds[:-1]].tolist(), bounds, bounds[1:]
        ):
            self._held[priority].append(items[start:end].copy())
        self._held_bytes += items.nbytes
        if self._held_bytes > self._memory_bytes:
            self._spill()

    def _spill(self) -> None:
        self._file = self._file or _create_spill_file()
        for priority, parts in self._held.items():
            if parts:
                self._spilled[priority].append(
                    (self._file.tell(), sum(map(len, parts)))
                )
                self._file.writelines(parts)
        self._file.flush()
        self._held.clear()
        self._held_bytes = 0

    def has(self, priority: int) -> bool:
        return bool(self._spilled.get(priority) or self._held.get(priority))

    def pop(self, priority: int, limit: int) -> np.ndarray:
        """Dequeue up to `limit` of the oldest items with the given priority."""
        spilled = self._spilled[priority]
        buffered = self._held[priority]
        parts = [np.zeros(0, np.int64)]
        while limit and spilled:
            offset, length = spilled.popleft()
            if length > limit:
                spilled.appendleft((offset + 8 * limit, length - limit))
            parts.append(
                np.frombuffer(
                    os.pread(self._file.fileno(), 8 * min(length, limit), offset),
                    np.int64,
                )
            )
            limit -= len(parts[-1])
        while limit and buffered:
            part = buffered.popleft()
            if len(part) > limit:
                buffered.appendleft(part[limit:])
            parts.append(part[:limit])
            limit -= len(parts[-1])
            self._held_bytes -= parts[-1].nbytes
        return np.concatenate(parts)

    def close(self) -> None:
        if self._file:
            self._file.close()
