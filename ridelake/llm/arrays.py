"""Texts and words as numpy arrays, for operators that work on Arrow batches.

A batch's texts lie in one byte buffer, so words are found, hashed and joined
into runs for thousands of documents at once. ``pieces`` cuts a batch so that
the arrays stay small whatever the batch size; only a single document longer
than the limit makes a larger piece.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 20
BYTE_BASE = np.uint64(0x9E3779B97F4A7C15)
WORD_BASE = np.uint64(0xC2B2AE3D27D4EB4F)

#: Bytes between words: space, tab, newline, vertical tab, form feed, return.
WHITE_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Maps the bytes of A-Z to a-z and leaves every other byte as it is.
LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[0x41:0x5B] += 0x20


def releasing(work: Callable[..., Iterator[pa.RecordBatch]]) -> Callable[..., Iterator[pa.RecordBatch]]:
    """``work`` on a task's batches, after which its Python worker gives freed memory back to the system.

    Workers live on between tasks, and those of earlier stages would otherwise keep what their largest batch took.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from work(batches)
        release()

    return run


def release() -> None:
    """Give memory that this process has freed back to the system."""
    pa.default_memory_pool().release_unused()
    # Only glibc has this call.
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def pieces(batch: pa.RecordBatch, text: str, limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` whose texts hold about ``limit`` bytes each."""
    return slices(batch, pc.binary_length(batch.column(text)), limit)


def slices(batch: pa.RecordBatch, sizes: pa.Array, limit: int) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` whose rows' ``sizes`` add up to about ``limit`` each."""
    group = np.cumsum(pc.fill_null(sizes, 0).to_numpy(zero_copy_only=False), dtype=np.int64) // limit
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes in one array and each text's offsets in it; NULL counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    start, end = int(offsets[0]), int(offsets[-1])
    if data is None or start == end:
        return np.zeros(0, np.uint8), offsets - start
    return np.frombuffer(data, np.uint8)[start:end], offsets - start


def powers(base: np.uint64, size: int) -> np.ndarray:
    """base ** 0, 1, ... size - 1 modulo 2**64."""
    values = np.full(size, base, np.uint64)
    values[:1] = 1
    return np.multiply.accumulate(values)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64-bit values (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of data[start:end] for each pair; equal bytes hash equally."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    power = powers(BYTE_BASE, len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power, out=sums[1:])
    # Dividing by the power at the start makes the hash the same wherever the bytes lie.
    inverse = np.uint64(pow(int(BYTE_BASE), -1, 1 << 64))
    return mix((sums[ends] - sums[starts]) * powers(inverse, len(data))[starts])


@dataclass(frozen=True)
class Words:
    """Words of several texts, in order.

    ``bounds[i]`` to ``bounds[i + 1]`` are the words of text ``i``; word ``j``
    is ``data[starts[j]:ends[j]]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: np.ndarray = WHITE_SPACE, lower: bool = False) -> "Words":
        data, offsets = utf8(texts)
        if lower:
            data = LOWER_ASCII[data]
        inside = ~separators[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        starts, ends = inside.copy(), inside.copy()
        starts[1:] &= ~inside[:-1] | edge[1:-1]
        ends[:-1] &= ~inside[1:] | edge[1:-1]
        starts = np.flatnonzero(starts)
        return cls(data, starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.ends)

    def places(self) -> np.ndarray:
        """Each word's number within its own text, from 0."""
        return np.arange(len(self.starts)) - np.repeat(self.bounds[:-1], self.counts)

    def complete(self, length: int) -> np.ndarray:
        """Whether ``length`` words of the same text begin at each word."""
        return np.arange(len(self.starts)) + length <= np.repeat(self.bounds[1:], self.counts)


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` words beginning at each word.

    The last ``length - 1`` values cover fewer words; callers leave them out.
    """
    total, done, block, size = np.zeros(len(words), np.uint64), 0, words, 1
    power = powers(WORD_BASE, length + 1)
    while size <= length:
        if length & size:
            total += _ahead(block, done) * power[done]
            done += size
        block = block + _ahead(block, size) * power[size]
        size *= 2
    return mix(total)


def _ahead(values: np.ndarray, by: int) -> np.ndarray:
    moved = np.zeros(len(values), values.dtype)
    moved[: max(0, len(values) - by)] = values[by:]
    return moved


def joined(words: Words, kept: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by one space."""
    at = np.flatnonzero(kept)
    bounds = np.searchsorted(at, words.bounds)
    last = np.zeros(len(at), bool)
    last[bounds[1:][np.diff(bounds) > 0] - 1] = True
    # A kept word takes along the separator behind it, unless it is its text's last.
    lengths = words.ends[at] - words.starts[at] + ~last
    ends = np.cumsum(lengths)
    source = np.arange(ends[-1] if len(at) else 0) + np.repeat(words.starts[at] - (ends - lengths), lengths)
    joined = words.data[np.minimum(source, len(words.data) - 1)] if len(source) else np.zeros(0, np.uint8)
    joined[ends[~last] - 1] = 0x20
    offsets = np.concatenate([[0], ends])[bounds].astype(np.int32)
    return pa.StringArray.from_buffers(len(words.counts), pa.py_buffer(offsets), pa.py_buffer(joined))
