"""Helpers for functions that work on Arrow batches of texts inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def slices(texts: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    """Cut a text column into runs of rows of at most ``max_bytes`` each, one row at least.

    Working memory then follows the slice, not the Arrow batch.
    """
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(texts):
        base = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, base + max_bytes, side="right")))
        yield texts.slice(start, stop - start)
        start = stop


def binary_array(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    """A binary column over one flat buffer; ``ends`` are the byte offsets at which the rows end."""
    offsets = np.zeros(len(ends) + 1, np.int64)
    offsets[1:] = ends
    flat = pa.Array.from_buffers(
        pa.large_binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))]
    )
    return flat.cast(pa.binary())


def gathered(batches: Iterable[pa.RecordBatch], max_bytes: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """The same rows in fewer batches of about ``max_bytes``: each batch that goes back to Spark has a fixed cost."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= max_bytes:
            yield pa.concat_batches(held)
            held, size = [], 0
    if held:
        yield pa.concat_batches(held)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the given ranges, one after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total, dtype=np.int64) + np.repeat(starts - (ends - lengths), lengths)


class _Numbers(dict):
    """Numbers new keys from 0 in order of arrival."""

    def __missing__(self, key):
        self[key] = number = len(self)
        return number


class Remembered:
    """Token ids of words, each distinct word encoded once until ``limit`` words are known.

    ``encode`` takes a list of words and returns their ids one after the other and how
    many each has.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], limit: int):
        self.encode, self.limit = encode, limit
        self._forget()

    def _forget(self) -> None:
        self.known, self.flat, self.sizes = _Numbers(), np.zeros(0, np.uint32), np.zeros(0, np.int64)
        self.starts = self.sizes

    def numbers(self, words: Iterable[str]) -> np.ndarray:
        """A number for each word, valid until the next call of ``start``; new words are encoded."""
        numbers = np.fromiter(map(self.known.__getitem__, words), np.int64)
        new = list(islice(self.known, len(self.sizes), None))
        if new:
            flat, sizes = self.encode(new)
            self.flat, self.sizes = np.concatenate([self.flat, flat]), np.concatenate([self.sizes, sizes])
            self.starts = np.cumsum(self.sizes) - self.sizes
        return numbers

    def start(self) -> None:
        """Forget all words if too many are known."""
        if len(self.known) > self.limit:
            self._forget()

    def gather(self, numbers: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of rows of ``counts`` words each, one after the other, and where each row ends."""
        lengths = self.sizes[numbers]
        ends = np.concatenate([[0], np.cumsum(lengths)])[np.cumsum(counts, dtype=np.int64)]
        return self.flat[ranges(self.starts[numbers], lengths)], ends

    def ids(self, rows: Iterable[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all rows of words, one after the other, and where each row ends."""
        self.start()
        counts: list[int] = []

        def words() -> Iterator[str]:
            for row in rows:
                counts.append(len(row))
                yield from row

        numbers = self.numbers(words())
        return self.gather(numbers, np.array(counts, np.int64))
