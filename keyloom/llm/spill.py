"""Disk-backed arrays and a priority queue that use bounded memory and spill the rest to task-local files.

Spill files are anonymous temporary files in Spark's local directories. They are deleted when the task ends, and a
retried task creates its own.
"""

import os
import tempfile
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import numpy as np
from numpy.typing import DTypeLike

# The (offset, length) of a byte range in a file.
Extent = tuple[int, int]

_EMPTY = -1
_SMALLEST_EXTENT = 4096
_ENTRY = np.dtype([("slot", np.uint32), ("value", np.int64)])


def _create_spill_file() -> BinaryIO:
    local_dirs = [
        path
        for path in os.environ.get("SPARK_LOCAL_DIRS", "").split(",")
        if os.path.isdir(path)
    ]
    return tempfile.TemporaryFile(
        dir=local_dirs[os.getpid() % len(local_dirs)] if local_dirs else None
    )


def _memmap_file(file: BinaryIO, dtype: DTypeLike) -> np.ndarray:
    file.flush()
    return (
        np.asarray(np.memmap(file, dtype, "r+"))
        if file.seek(0, os.SEEK_END)
        else np.empty(0, dtype)
    )


def memmap_zeros(size: int, dtype: DTypeLike) -> np.ndarray:
    """Create a zero-filled array backed by a memory-mapped spill file."""
    with _create_spill_file() as file:
        file.truncate(size * np.dtype(dtype).itemsize)
        return _memmap_file(file, dtype)


class SpillWriter:
    """Writes an array to a spill file one block at a time."""

    def __init__(self, dtype: DTypeLike):
        self._dtype = dtype
        self._file = _create_spill_file()

    def append(self, block: np.ndarray) -> None:
        """Append a block of entries to the file."""
        self._file.write(np.ascontiguousarray(block, self._dtype))

    def finish(self) -> np.ndarray:
        """Close the file and return all entries as a single memory-mapped array."""
        with self._file:
            return _memmap_file(self._file, self._dtype)


def spill_blocks(blocks: Iterable[np.ndarray], dtype: DTypeLike) -> np.ndarray:
    """Concatenate ``blocks`` into a single memory-mapped array."""
    writer = SpillWriter(dtype)
    for block in blocks:
        writer.append(block)
    return writer.finish()


def iter_blocks(array: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Yield consecutive views of ``array`` with at most ``size`` entries each."""
    return (array[start : start + size] for start in range(0, len(array), size))


class _RunFile:
    """A spill file of read-once byte runs. A run's space is reused after it has been read."""

    def __init__(self) -> None:
        self.file = _create_spill_file()
        self._free: list[Extent] = []

    def put(self, run: bytes) -> list[Extent]:
        remaining, extents = memoryview(run), []
        while remaining:
            offset, length = (
                self._free.pop()
                if self._free
                else (self.file.seek(0, os.SEEK_END), len(remaining))
            )
            if length >= len(remaining) + _SMALLEST_EXTENT:
                self._free.append((offset + len(remaining), length - len(remaining)))
            self.file.seek(offset)
            extents.append((offset, self.file.write(remaining[:length])))
            remaining = remaining[length:]
        return extents

    def take(self, extents: list[Extent]) -> bytes:
        self.file.flush()
        self._free += (extent for extent in extents if extent[1] >= _SMALLEST_EXTENT)
        return b"".join(
            os.pread(self.file.fileno(), length, offset) for offset, length in extents
        )


class DiskQueue:
    """A priority queue of non-negative 64-bit values, in which each priority below ``size`` is used exactly once.

    Priorities are partitioned into pages of ``page_size``, and only the lowest page is held in memory. Values for later
    pages go into a buffer of the same size, which is flushed as one run per page when it fills up or a page is
    exhausted. Each value is therefore written and read at most once, using sequential I/O.
    """

    def __init__(self, size: int, page_size: int):
        self.spilled_values = 0
        self._size, self._page_size = size, page_size
        self._disk = _RunFile()
        self._runs: dict[int, list[Extent]] = defaultdict(list)
        self._waiting: list[np.ndarray] = []
        self._waiting_values = 0
        self._open_page(0)

    def push(self, priorities: np.ndarray, values: np.ndarray) -> None:
        """Enqueue values. ``priorities`` must be ascending and must not have been popped yet."""
        num_in_page = priorities.searchsorted(self._page_start + self._page_size)
        self._page[priorities[:num_in_page] - self._page_start] = values[:num_in_page]
        if num_in_page < len(priorities):
            self._waiting.append(
                np.array([priorities[num_in_page:], values[num_in_page:]], np.int64)
            )
            self._waiting_values += len(priorities) - num_in_page
        if self._waiting_values > self._page_size:
            self._write_runs()

    def drain(self) -> Iterator[np.ndarray]:
        """Pop all values in priority order. Each batch ends before the first priority that has not been pushed yet."""
        with self._disk.file:
            while len(self._page):
                while self.room:
                    start, self._cursor = self._cursor, self._first_gap(self._cursor)
                    if self._cursor == start:
                        raise LookupError(
                            f"nothing was pushed for priority {self._page_start + start}"
                        )
                    yield self._page[start : self._cursor]
                self._open_page(self._page_start // self._page_size + 1)

    @property
    def room(self) -> int:
        """The number of slots in the in-memory page that have not been popped yet."""
        return len(self._page) - self._cursor

    def shift(self, count: int) -> None:
        """Skip ``count`` priorities, at most ``room``. A negative count requeues the end of the last batch."""
        self._cursor += count

    def _first_gap(self, start: int) -> int:
        window_size = 2048
        while start < len(self._page):
            is_empty = self._page[start : start + window_size] == _EMPTY
            if is_empty[offset := is_empty.argmax()]:
                return start + int(offset)
            start = start + window_size
            window_size = window_size * 4
        return len(self._page)

    def _write_runs(self) -> None:
        priorities, values = np.concatenate(self._waiting, axis=1)
        self.spilled_values += self._waiting_values
        self._waiting, self._waiting_values = [], 0
        pages = (priorities // self._page_size).astype(
            np.min_scalar_type(self._size // self._page_size)
        )
        order = pages.argsort(kind="stable")
        for indices in np.split(order, np.flatnonzero(np.diff(pages.take(order))) + 1):
            page = int(pages[indices[0]])
            run = np.empty(len(indices), _ENTRY)
            run["slot"], run["value"] = priorities.take(
                indices
            ) - page * self._page_size, values.take(indices)
            self._runs[page] += self._disk.put(run.tobytes())

    def _open_page(self, page: int) -> None:
        if self._waiting:
            self._write_runs()
        self._page_start, self._cursor = page * self._page_size, 0
        self._page = np.full(
            np.clip(self._size - self._page_start, 0, self._page_size), _EMPTY, np.int64
        )
        entries = np.frombuffer(self._disk.take(self._runs.pop(page, [])), _ENTRY)
        self._page.put(entries["slot"], entries["value"])
