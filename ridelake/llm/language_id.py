"""Language identification by prediction by partial matching (PPM).

For every language a variable-order context tree over UTF-8 bytes is learned:
how often each byte followed each context of up to ``depth`` bytes. A byte that
a context has not seen costs that context's escape probability and is predicted
by the next shorter context; below the empty context every byte is equally
likely. The statistics are frozen after learning, so the exact code length of a
byte depends only on the bytes right before it, and a text's code length is a
sum over table rows. The language with the shortest code wins.

Before coding, letters are lower-cased and every run of ASCII characters that
are not letters counts as one space, so markup, digits and shouting do not
change the language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ridelake.llm.arrays import pieces, releasing, utf8

UNKNOWN = "und"
SPACE = 0x20
BYTE_BITS = 8.0

_bytes = np.arange(256)
_ASCII_LETTER = ((_bytes | 0x20) >= 0x61) & ((_bytes | 0x20) <= 0x7A) & (_bytes < 0x80)
_FOLD = np.where(_ASCII_LETTER | (_bytes >= 0x80), _bytes, SPACE).astype(np.uint8)


def _grams(texts: pa.Array, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Each byte with the ``depth`` bytes before it as one number, and the texts' offsets.

    Bytes before a text's start count as spaces.
    """
    data, offsets = utf8(texts)
    data = _FOLD[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    first = first[:-1]
    kept = data != SPACE
    kept[1:] |= (data[:-1] != SPACE) | first[1:]
    offsets = np.concatenate([[0], np.cumsum(kept)])[offsets]
    data = data[kept].astype(np.uint64)
    place = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    codes = data.copy()
    for back in range(1, depth + 1):
        earlier = np.full(len(data), SPACE, np.uint64)
        earlier[back:] = data[: max(0, len(data) - back)]
        earlier[place < back] = SPACE
        codes |= earlier << np.uint64(8 * back)
    return codes, offsets


@dataclass(frozen=True)
class ContextTrees:
    """Frozen code lengths of all languages.

    For each order, from 0 to ``depth``: ``grams`` holds the sorted byte runs
    (context and next byte) that any language has seen, ``bits`` the code length
    of the last byte in each language, ``contexts`` and ``escapes`` the cost of
    leaving a context for the next shorter one.
    """

    languages: list[str]
    grams: list[np.ndarray]
    bits: list[np.ndarray]
    contexts: list[np.ndarray]
    escapes: list[np.ndarray]

    @classmethod
    def learn(cls, languages: list[str], depth: int, language: np.ndarray, gram: np.ndarray, count: np.ndarray) -> "ContextTrees":
        """Code lengths from how often each language had each run of depth + 1 bytes."""
        tree = cls(languages, [], [], [], [])
        shorter = None
        for order in range(depth + 1):
            mask = np.uint64((1 << 8 * (order + 1)) - 1)
            grams, row = np.unique(gram & mask, return_inverse=True)
            seen = np.zeros((len(grams), len(languages)))
            np.add.at(seen, (row, language), count)
            contexts, of = np.unique(grams >> np.uint64(8), return_inverse=True)
            total, distinct = np.zeros((2, len(contexts), len(languages)))
            np.add.at(total, of, seen)
            np.add.at(distinct, of, seen > 0)
            escape = np.log2(np.where(total > 0, (total + distinct) / np.maximum(distinct, 1), 1))
            if shorter is None:
                below = np.full(seen.shape, BYTE_BITS)
            else:
                below = shorter[1][np.searchsorted(shorter[0], grams & (mask >> np.uint64(8)))]
            bits = np.where(
                seen > 0, np.log2(np.maximum(total + distinct, 1)[of] / np.maximum(seen, 1)), escape[of] + below
            )
            shorter = (grams, bits)
            tree.grams.append(grams)
            tree.bits.append(bits.astype(np.float32))
            tree.contexts.append(contexts)
            tree.escapes.append(escape.astype(np.float32))
        return tree

    @property
    def depth(self) -> int:
        return len(self.grams) - 1

    @cached_property
    def _slots(self) -> np.ndarray:
        """Row of the gram that each hash slot holds; grams that lost their slot are searched for."""
        slots = np.zeros(1 << 20, np.int32)
        slots[self._slot(self.grams[-1])] = np.arange(len(self.grams[-1]))
        return slots

    @staticmethod
    def _slot(grams: np.ndarray) -> np.ndarray:
        return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)

    def cost(self, grams: np.ndarray, order: int | None = None) -> np.ndarray:
        """Bits that each language's tree spends on the last byte of each gram."""
        if order is None:
            rows = self._slots[self._slot(grams)]
            costs = self.bits[-1][rows]
            lost = np.flatnonzero(self.grams[-1][rows] != grams)
            if len(lost):
                costs[lost] = self.cost(grams[lost], self.depth)
            return costs
        if order < 0:
            return np.full((len(grams), len(self.languages)), BYTE_BITS, np.float32)
        rows = np.minimum(np.searchsorted(self.grams[order], grams), len(self.grams[order]) - 1)
        costs = self.bits[order][rows]
        new = np.flatnonzero(self.grams[order][rows] != grams)
        if len(new):
            context = grams[new] >> np.uint64(8)
            at = np.minimum(np.searchsorted(self.contexts[order], context), len(self.contexts[order]) - 1)
            escape = np.where((self.contexts[order][at] == context)[:, None], self.escapes[order][at], 0)
            costs[new] = escape + self.cost(grams[new] & np.uint64((1 << 8 * order) - 1), order - 1)
        return costs

    def code_lengths(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Bits of each text in each language, and the number of bytes coded."""
        grams, offsets = _grams(texts, self.depth)
        sizes = np.diff(offsets)
        bits = np.zeros((len(sizes), len(self.languages)))
        if len(grams):
            filled = sizes > 0
            bits[filled] = np.add.reduceat(self.cost(grams), offsets[:-1][filled], axis=0, dtype=np.float64)
        return bits, sizes


def learn_languages(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    key: str = "doc_id",
    depth: int = 3,
    sample_rows: int = 3000,
) -> ContextTrees | None:
    """Learn a context tree for each value of ``lang``; None if no row has one.

    The classifier is fitted on about ``sample_rows`` rows of each label, picked by
    a hash of ``key`` so that reruns learn the same trees. Rows with a NULL label
    or text teach nothing.
    """
    labelled = docs.select(
        F.col(key).cast("string").alias("key"), F.col(lang).alias("lang"), F.lower(text).alias("text")
    ).where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    found = labelled.groupBy("lang").count().collect()
    if not found:
        return None
    found.sort(key=lambda row: row["lang"])
    languages = [row["lang"] for row in found]
    share = F.create_map(*[F.lit(x) for row in found for x in (row["lang"], sample_rows / row["count"])])
    number = F.create_map(*[F.lit(x) for i, name in enumerate(languages) for x in (name, i)])
    draw = F.pmod(F.xxhash64(F.coalesce("key", F.lit(""))), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = labelled.where(draw < F.element_at(share, F.col("lang"))).select(
        F.element_at(number, F.col("lang")).alias("language"), "text"
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                grams, offsets = _grams(piece.column("text"), depth)
                of = np.repeat(piece.column("language").to_numpy(), np.diff(offsets))
                for language in np.unique(of):
                    seen, times = np.unique(grams[of == language], return_counts=True)
                    columns = [np.full(len(seen), language, np.int32), seen.view(np.int64), times]
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["language", "gram", "n"])

    counts = (
        sample.mapInArrow(releasing(count), "language int, gram long, n long").groupBy("language", "gram").agg(F.sum("n").alias("n"))
    ).toArrow()
    if not counts.num_rows:
        return None
    language, gram, n = (counts.column(name).to_numpy() for name in ("language", "gram", "n"))
    return ContextTrees.learn(languages, depth, language, gram.astype(np.int64).view(np.uint64), n)


def identify_language(
    docs: DataFrame, trees: ContextTrees | None, text: str = "text", carry: list[str] | None = None
) -> DataFrame:
    """The language of each whole text, beside the columns ``carry`` (default: all) as struct ``row``.

    Adds ``lang_pred``, ``score`` (the language's probability given that the
    text is in one of the learned languages, 0 to 1) and ``bits_per_byte`` (the
    best code length; a text in no learned language costs eight bits or more).
    A text that is NULL or has no letter is ``und`` with score 0 and NULL bits,
    as is every text when nothing was learned. Equal code lengths go to the
    language that sorts first.
    """
    spark = docs.sparkSession
    tables = trees and (trees.languages, trees.grams, trees.bits, trees.contexts, trees.escapes)
    model = spark.sparkContext.broadcast(tables)
    rows = docs.select(
        F.struct(*(carry or ["*"])).alias("row"), F.when(F.col(text).rlike(r"\p{L}"), F.lower(text)).alias("text")
    )

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = model.value and ContextTrees(*model.value)
        for batch in batches:
            for piece in pieces(batch, "text"):
                known = piece.column("text").is_valid().to_numpy(zero_copy_only=False) & (trees is not None)
                names = np.full(piece.num_rows, UNKNOWN, object)
                score, rate = np.zeros((2, piece.num_rows))
                if known.any():
                    bits, sizes = trees.code_lengths(piece.column("text"))
                    best = bits.argmin(axis=1)
                    least = bits.min(axis=1)
                    names = np.where(known, np.array(trees.languages, object)[best], UNKNOWN)
                    score = np.where(known, 1 / np.exp2(np.maximum(least[:, None] - bits, -1000)).sum(axis=1), 0)
                    rate = least / np.maximum(sizes, 1)
                yield pa.RecordBatch.from_arrays(
                    [piece.column("row"), pa.array(names, pa.string()), pa.array(score), pa.array(rate, mask=~known)],
                    ["row", "lang_pred", "score", "bits_per_byte"],
                )

    schema = rows.select("row").schema.add("lang_pred", "string").add("score", "double").add("bits_per_byte", "double")
    return rows.mapInArrow(releasing(classify), schema)
