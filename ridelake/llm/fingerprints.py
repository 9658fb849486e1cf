"""Document fingerprints: threshold-scaled sketches of text shingles.

A text's shingles are its runs of ``SHINGLE`` bytes. Its sketch keeps every
shingle hash below a fixed fraction of the hash range, so a sketch grows with
its text, sketches merge by union, and the containment of a short text in a long
one can be estimated. A text too short to have ``LEAST`` hashes below the
fraction keeps its ``LEAST`` lowest ones instead: its sketch is then complete up
to a higher threshold of its own, and comparisons use the lower of two
thresholds.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from ridelake.llm.arrays import pieces, span_hashes, utf8

SHINGLE = 12
FRACTION = 1 / 32
LEAST = 16
#: Hashes have 32 bits; the highest value marks a sketch that holds all of its text's hashes.
RANGE = 1 << 32
WHOLE = RANGE - 1


def sketches(texts: list[str]) -> list[np.ndarray]:
    """The sketch of each text: its threshold, then its distinct kept hashes in ascending order."""
    data, offsets = utf8(pa.array(texts, pa.large_string()))
    if not len(data):
        return [np.array([WHOLE], np.uint32)] * len(texts)
    # A text shorter than a shingle is one shingle.
    ends = np.repeat(offsets[1:], np.diff(offsets))
    starts = np.arange(len(data))
    whole = np.flatnonzero((starts + SHINGLE <= ends) | np.isin(starts, offsets[:-1]))
    hashes = span_hashes(data, whole, np.minimum(whole + SHINGLE, ends[whole]))
    hashes = (hashes >> np.uint64(32)).astype(np.uint32)
    low = hashes < np.uint32(RANGE * FRACTION)
    kept, kept_bounds = hashes[low], np.searchsorted(whole[low], offsets)
    bounds = np.searchsorted(whole, offsets)
    found = []
    for i in range(len(texts)):
        sketch, threshold = np.unique(kept[kept_bounds[i] : kept_bounds[i + 1]]), int(RANGE * FRACTION)
        if len(sketch) < LEAST:
            sketch = np.unique(hashes[bounds[i] : bounds[i + 1]])
            threshold = int(sketch[LEAST]) if len(sketch) > LEAST else WHOLE
            sketch = sketch[:LEAST]
        found.append(np.concatenate([np.array([threshold], np.uint32), sketch]))
    return found


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated Jaccard similarity of two texts' shingle sets; two empty texts are alike."""
    threshold = min(a[0], b[0])
    a, b = (x[1:] if threshold == WHOLE else x[1 : 1 + np.searchsorted(x[1:], threshold)] for x in (a, b))
    common = len(np.intersect1d(a, b, assume_unique=True))
    union = len(a) + len(b) - common
    return common / union if union else 1.0


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of ``a``'s shingles that ``b`` has; 1 if ``a`` has none."""
    threshold = min(a[0], b[0])
    a, b = (x[1:] if threshold == WHOLE else x[1 : 1 + np.searchsorted(x[1:], threshold)] for x in (a, b))
    return len(np.intersect1d(a, b, assume_unique=True)) / len(a) if len(a) else 1.0


def encode(sketch: np.ndarray) -> str:
    """A sketch as base64 text."""
    return base64.b64encode(sketch.astype("<u4").tobytes()).decode()


def decode(fingerprint: str) -> np.ndarray:
    """The sketch that ``encode`` wrote."""
    return np.frombuffer(base64.b64decode(fingerprint), "<u4")


def with_next(docs: DataFrame, key: str, text: str, span: int = 1024) -> DataFrame:
    """Documents dealt by ranges of ``span`` keys, each range followed by the next range's first document.

    Columns: ``range``, ``id``, ``text`` and ``extra`` (true for the document
    that only follows). Sorted by all but the text, every document's successor
    in ascending key order is the next row; the first document follows the last.
    """
    rows = docs.select(
        F.floor(F.col(key) / span).alias("range"), F.col(key).alias("id"), F.coalesce(text, F.lit("")).alias("text")
    )
    order = Window.partitionBy(F.lit(0)).orderBy(F.col("range").asc_nulls_first())
    last = F.last("range").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    alone = F.row_number().over(order) == 1
    ranges = (
        rows.select("range")
        .distinct()
        .select(F.col("range").alias("of"), F.when(alone, last).otherwise(F.lag("range").over(order)).alias("before"))
    )
    # One text for each range; only these few are sent twice.
    firsts = rows.groupBy("range").agg(F.min(F.struct("id", "text")).alias("first"))
    following = firsts.join(ranges, F.col("range").eqNullSafe(F.col("of"))).select(
        F.col("before").alias("range"), "first.id", "first.text", F.lit(True).alias("extra")
    )
    return rows.withColumn("extra", F.lit(False)).unionByName(following)


def fingerprint_edits(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints of each whole text and of an edited form of it, and how alike they look.

    In the edited text the last quarter of the code points gives way to as many
    from the start of the next document (all, if it has fewer). Documents follow
    each other by ascending key, the first after the last. Columns: ``key``,
    ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``,
    ``near_edited`` and ``near_next``, the likeness to the edited text and to the
    next document. NULL counts as empty. A single document follows itself.
    """
    dealt = with_next(docs, key, text)
    sorted_rows = dealt.repartition("range").sortWithinPartitions("range", "extra", "id", "text")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int, str, np.ndarray]] = []
        for batch in batches:
            for piece in pieces(batch, "text"):
                texts = piece.column("text").to_pylist()
                rows = held + list(zip(piece.column("id").to_pylist(), texts, sketches(texts)))
                extra = [False] * len(held) + piece.column("extra").to_pylist()
                held = [] if extra[-1] else rows[-1:]
                pairs = [(rows[i], rows[i + 1]) for i in range(len(rows) - 1) if not extra[i]]
                edits = [t[: len(t) - len(t) // 4] + following[: len(t) // 4] for (_, t, _), (_, following, _) in pairs]
                out = [
                    {
                        key: doc,
                        "n_chars": len(t),
                        "edited_sha256": hashlib.sha256(edit.encode()).hexdigest(),
                        "fingerprint": encode(own),
                        "edited_fingerprint": encode(edited),
                        "near_edited": likeness(own, edited),
                        "near_next": likeness(own, following),
                    }
                    for ((doc, t, own), (_, _, following)), edit, edited in zip(pairs, edits, sketches(edits))
                ]
                if out:
                    yield pa.RecordBatch.from_pylist(out, schema=arrow_schema)

    schema = docs.select(key).schema
    for name, kind in (
        ("n_chars", "long"),
        ("edited_sha256", "string"),
        ("fingerprint", "string"),
        ("edited_fingerprint", "string"),
        ("near_edited", "double"),
        ("near_next", "double"),
    ):
        schema = schema.add(name, kind)
    arrow_schema = docs.sparkSession.createDataFrame([], schema).toArrow().schema
    return sorted_rows.mapInArrow(compare, schema)
