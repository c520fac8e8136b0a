"""Arrays and a priority queue that spill to disk when they exceed their memory budget.

Spill files are anonymous temporary files. They are deleted when the task attempt ends, and retries never depend on them.
"""

import heapq
import os
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from tempfile import TemporaryFile
from typing import BinaryIO, NamedTuple

import numpy as np


@dataclass(frozen=True)
class Workspace:
    """Memory budget and spill directory for arrays and queues.

    Each array or queue keeps up to `buffer_bytes` in memory and spills the rest to `folder`. If `folder` is None,
    everything stays in memory.
    """

    folder: str | None
    buffer_bytes: int = 8 << 20

    @property
    def batch(self) -> int:
        """Number of items per batch, allowing for several machine words of temporary memory per item."""
        return max(2, self.buffer_bytes // 64)

    def batches(self, length: int) -> Iterator[slice]:
        return (
            slice(start, min(start + self.batch, length))
            for start in range(0, length, self.batch)
        )

    def fits(self, n_bytes: int) -> bool:
        return self.folder is None or n_bytes <= self.buffer_bytes

    def file(self) -> BinaryIO:
        return TemporaryFile(dir=self.folder)

    def array(self, length: int, dtype: np.dtype) -> np.ndarray:
        if self.fits(length * np.dtype(dtype).itemsize):
            return np.zeros(length, dtype)
        with self.file() as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=length))


class SpillableArray:
    """An append-only array whose final length is not known in advance."""

    def __init__(self, workspace: Workspace, dtype: np.dtype):
        self._workspace, self._dtype = workspace, dtype
        self._held, self._file = bytearray(), None

    def append(self, values: np.ndarray | list) -> None:
        self._held += np.asarray(values, self._dtype).tobytes()
        if not self._workspace.fits(len(self._held)):
            self._file = self._file or self._workspace.file()
            self._file.write(self._held)
            self._held = bytearray()

    def finish(self) -> np.ndarray:
        buffer, self._held = self._held, None
        if self._file is None:
            return np.frombuffer(buffer, self._dtype)
        with self._file as file:
            file.write(buffer)
            file.flush()
            return np.asarray(np.memmap(file, self._dtype, "r"))


class _SpillExtent(NamedTuple):
    """Byte offset and item count of a chunk in a queue's spill file."""

    offset: int
    size: int


class BucketQueue:
    """A priority queue of 64-bit items with few distinct priorities. Items of equal priority are popped in FIFO order."""

    def __init__(self, workspace: Workspace):
        self._workspace = workspace
        self._chunks: dict[int, deque[np.ndarray | _SpillExtent]] = {}
        self._priorities: list[int] = []
        self._held_bytes, self._file = 0, None

    def __bool__(self) -> bool:
        return bool(self._priorities)

    @property
    def lowest(self) -> int:
        return self._priorities[0]

    def push(self, priority: int, items: np.ndarray) -> None:
        if priority not in self._chunks:
            self._chunks[priority] = deque()
            heapq.heappush(self._priorities, priority)
        if self._workspace.fits(self._held_bytes + items.nbytes):
            self._held_bytes += items.nbytes
            self._chunks[priority].append(items.copy())
        else:
            self._file = self._file or self._workspace.file()
            self._chunks[priority].append(_SpillExtent(self._file.tell(), items.size))
            self._file.write(items.data)

    def pop(self, min_items: int) -> np.ndarray:
        """Pop whole chunks of the lowest priority, oldest first, until `min_items` is reached or the bucket is empty."""
        chunks, popped = self._chunks[self.lowest], []
        while chunks and min_items > 0:
            popped.append(self._load(chunks.popleft()))
            min_items -= popped[-1].size
        if not chunks:
            del self._chunks[heapq.heappop(self._priorities)]
        return np.concatenate(popped)

    def close(self) -> None:
        if self._file:
            self._file.close()

    def _load(self, chunk: np.ndarray | _SpillExtent) -> np.ndarray:
        if isinstance(chunk, _SpillExtent):
            self._file.flush()
            return np.frombuffer(
                os.pread(self._file.fileno(), 8 * chunk.size, chunk.offset), np.int64
            )
        self._held_bytes -= chunk.nbytes
        return chunk
