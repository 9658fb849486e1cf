"""Finding stretches of words that repeat at once, such as a sentence written five times in a row.

A run is a stretch whose words come back after a fixed number of words, its period.
Texts are cut into blocks of 2, 4, 8 ... words. If a block occurs again within the
following window, the distance is a possible period. Occurrences are counted by
convolution: the squared differences between a block and every place of its window
add up to zero exactly where all words agree. Sums are taken by a number-theoretic
transform, so they are exact. From there the stretch is extended to both sides.

Blocks of L words serve periods from about 2L to 4L: a run of such a period always
holds a whole block together with its next occurrence. Blocks with a pair of words
that does not come back soon enough cannot occur again and are not transformed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, StructType

from ridelake.llm.arrays import Words, joined, mix, pieces, run_hashes

LEAST = 12
#: A prime below 2**30 with roots of unity of order 2**23, generated by 3.
PRIME, ROOT, ROOTS = 998244353, 3, 1 << 23
#: Primes for the sums that compare long stretches.
CHECKS = ((1 << 31) - 1, (1 << 31) - 19)
PIECE_BYTES = 1 << 20
#: Values transformed at a time.
BATCH = 1 << 20


@lru_cache(maxsize=64)
def _powers(base: int, size: int, prime: int) -> np.ndarray:
    """base ** 0, 1, ... size - 1 modulo ``prime``, by doubling the known part."""
    found = np.ones(1, np.uint64)
    while len(found) < size:
        found = np.concatenate([found, found * np.uint64(pow(base, len(found), prime)) % np.uint64(prime)])
    return found[:size]


def transform(rows: np.ndarray, inverse: bool = False) -> np.ndarray:
    """Number-theoretic transform of each row; rows have a power of two as length."""
    size, prime = rows.shape[1], np.uint64(PRIME)
    root = pow(ROOT, (PRIME - 1) // size, PRIME)
    # Halves are combined from the whole row down; a row's parts end up next to each other in order.
    parts = rows[:, None, :]
    while parts.shape[2] > 1:
        half = parts.shape[2] // 2
        step = _powers(pow(root, -1, PRIME) if inverse else root, half, PRIME)
        left, right = parts[:, :, :half], parts[:, :, half:]
        parts = np.stack([(left + right) % prime, (left + prime - right) * step % prime], axis=2)
        parts = parts.transpose(0, 2, 1, 3).reshape(len(rows), -1, half)
        root = root * root % PRIME
    found = parts[:, :, 0]
    return found * np.uint64(pow(size, -1, PRIME)) % prime if inverse else found


def differences(blocks: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Sum of squared differences between each block and each place of its window where it fits.

    Sums are exact below ``PRIME``. Windows have a power of two as length.
    """
    length, size, prime = blocks.shape[1], windows.shape[1], np.uint64(PRIME)
    # A reversed block makes the product of the transforms a sliding sum of products.
    turned = np.zeros(windows.shape, np.uint64)
    turned[:, :length] = blocks[:, ::-1]
    products = transform(transform(turned) * transform(windows) % prime, inverse=True)[:, length - 1 :]
    sums = np.zeros((len(windows), size + 1), np.uint64)
    np.cumsum(windows * windows, axis=1, out=sums[:, 1:])
    squares = sums[:, length:] - sums[:, :-length] + (blocks * blocks).sum(axis=1)[:, None]
    return (squares + 2 * (prime - products)) % prime


class Stretches:
    """Compares stretches of ``words`` (numbers) by sums modulo two primes."""

    def __init__(self, words: np.ndarray):
        self.size, self.checks = len(words), []
        for prime in CHECKS:
            values = mix(words.astype(np.uint64) + np.uint64(1)) % np.uint64(prime)
            power = _powers(1_000_003, len(words) + 1, prime)
            sums = np.zeros(len(words) + 1, np.uint64)
            np.cumsum(values * power[:-1] % np.uint64(prime), out=sums[1:])
            self.checks.append((np.uint64(prime), power, sums))

    def repeated(self, start: np.ndarray, end: np.ndarray, distance: np.ndarray) -> np.ndarray:
        """Whether words ``start`` to ``end`` come back ``distance`` words later."""
        same = np.ones(len(start), bool)
        for prime, power, sums in self.checks:
            here = (sums[end] - sums[start]) % prime * power[distance] % prime
            same &= here == (sums[end + distance] - sums[start + distance]) % prime
        return same

    def extended(self, at: np.ndarray, distance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The longest stretch around the place between two words that comes back ``distance`` words later."""
        left, right = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)
        step = 1 << max(0, self.size.bit_length() - 1)
        while step:
            more = np.flatnonzero(at - left >= step)
            more = more[self.repeated((at - left - step)[more], (at - left)[more], distance[more])]
            left[more] += step
            more = np.flatnonzero(at + right + step + distance <= self.size)
            more = more[self.repeated((at + right)[more], (at + right + step)[more], distance[more])]
            right[more] += step
            step //= 2
        return at - left, at + right


def _occurrences(words: np.ndarray, again: np.ndarray, length: int, periods: range) -> tuple[np.ndarray, np.ndarray]:
    """Starts of aligned blocks of ``length`` words, and the distances in ``periods`` at which they occur again."""
    count = len(words) // length
    possible = (again[: count * length].reshape(count, length)[:, :-1] <= periods[-1]).all(axis=1)
    starts = np.flatnonzero(possible) * length
    if not len(starts):
        return starts, starts
    # Sums of squares of such codes stay below the prime.
    bits = (29 - (length.bit_length() - 1)) // 2
    size = 1 << (len(periods) + length - 2).bit_length()
    codes = np.append(mix(words.astype(np.uint64)) >> np.uint64(64 - bits), np.zeros(periods[-1] + size, np.uint64))
    found = []
    for some in np.array_split(starts, max(1, len(starts) * size // BATCH)):
        blocks = codes[some[:, None] + np.arange(length)]
        windows = codes[some[:, None] + periods[0] + np.arange(size)]
        block, place = np.nonzero(differences(blocks, windows)[:, : len(periods)] == 0)
        found.append((some[block], place + periods[0]))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _until_again(words: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """How many words later the pair of words at each place comes back in the same text; very far if never."""
    far = np.iinfo(np.int64).max
    pairs = run_hashes(words.astype(np.uint64), 2)
    order = np.argsort(pairs, kind="stable")
    again = np.full(len(words), far)
    same = pairs[order[1:]] == pairs[order[:-1]]
    again[order[:-1][same]] = (order[1:] - order[:-1])[same]
    return np.where(again < ends - np.arange(len(words)), again, far)


def find_runs(words: np.ndarray, ends: np.ndarray, least: int = LEAST) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of all runs in ``words`` (numbers), sorted by start and period.

    A run has at least ``least`` words and two periods; its period is the smallest
    one, and no neighbouring word continues it. ``ends`` holds for each word the end
    of its text; texts are parted by numbers that occur once.
    """
    again = _until_again(words, ends)
    longest = int(np.diff(np.unique(ends), prepend=0).max(initial=0))
    stretches, found, length = None, [], 2
    while (first := 1 if length == 2 else 2 * length - 1) <= longest // 2:
        at, period = _occurrences(words, again, length, range(first, 4 * length - 1))
        if len(at):
            stretches = stretches or Stretches(words)
            # Different words may share a code, and behind the last word there is nothing.
            inside = at + length + period <= len(words)
            at, period = at[inside], period[inside]
            same = stretches.repeated(at, at + length, period)
            at, period = at[same], period[same]
            # Blocks in a row with the same distance lie in the same stretch; the first one stands for them.
            rows = np.lexsort((at, period))
            at, period = at[rows], period[rows]
            new = np.ones(len(at), bool)
            new[1:] = (period[1:] != period[:-1]) | (at[1:] != at[:-1] + length)
            start, end = stretches.extended(at[new], period[new])
            found.append(np.stack([start, end + period[new] - start, period[new]]))
        length *= 2
    start, size, period = np.concatenate(found, axis=1) if found else np.zeros((3, 0), np.int64)
    long_enough = size >= np.maximum(least, 2 * period)
    start, size, period = start[long_enough], size[long_enough], period[long_enough]
    # A run also repeats after multiples of its period; the smallest comes first.
    rows = np.lexsort((period, size, start))
    start, size, period = start[rows], size[rows], period[rows]
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1]) | (size[1:] != size[:-1])
    start, size, period = start[new], size[new], period[new]
    rows = np.lexsort((period, start))
    return start[rows], size[rows], period[rows]


def _numbered(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """A number for each word, equal for equal words, with a number of its own after each text; and each word's place there."""
    _, numbers = np.unique(words.hashes(), return_inverse=True)
    places = np.arange(len(numbers)) + np.repeat(np.arange(len(words.counts)), words.counts)
    separated = len(numbers) + np.arange(len(numbers) + len(words.counts))
    separated[places] = numbers
    return separated, places


def periodic_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", least: int = LEAST) -> DataFrame:
    """One row per row of ``docs``: ``key``, ``runs`` and ``collapsed_text``.

    ``runs`` lists ``start`` (number of the first word, from 0), ``length`` and
    ``period`` of each run of ``least`` words or more and of two periods or more, by
    start and then period. ``collapsed_text`` joins by one space the words that are
    left if each run keeps its first period only; a word goes if any run drops it.
    Words are compared exactly. NULL and texts without words have no runs. Repeated
    rows are judged each on its own.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text", PIECE_BYTES):
                words = Words.of(piece.column("text"))
                numbers, places = _numbered(words)
                first = words.bounds[:-1] + np.arange(len(words.counts))
                ends = np.repeat(first + words.counts, words.counts + 1)
                start, length, period = find_runs(numbers, ends, least)
                change = np.zeros(len(numbers) + 1, np.int64)
                np.add.at(change, start + period, 1)
                np.add.at(change, start + length, -1)
                kept = (np.cumsum(change) == 0)[places]
                of = np.searchsorted(first, start, "right") - 1
                runs = pa.StructArray.from_arrays(
                    [pa.array(x.astype(np.int64)) for x in (start - first[of], length, period)], ["start", "length", "period"]
                )
                bounds = np.searchsorted(of, np.arange(len(words.counts) + 1)).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(bounds), runs)
                yield pa.RecordBatch.from_arrays([piece.column("id"), lists, joined(words, kept)], ["id", "runs", "collapsed_text"])

    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    run = StructType().add("start", "long").add("length", "long").add("period", "long")
    schema = rows.select("id").schema.add("runs", ArrayType(run)).add("collapsed_text", "string")
    return rows.mapInArrow(find, schema).withColumnRenamed("id", key)
