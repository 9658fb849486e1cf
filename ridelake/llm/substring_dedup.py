"""Removing repeated passages by matching runs of words with the corpus before them.

Every run of ``WINDOW`` words that occurs earlier in the corpus is a match, and
matches that begin at neighbouring words form one passage. Longest matches are
not searched for: a passage of ``WINDOW`` words or more consists of such runs.

The reference is an index of all runs of ``WINDOW`` words, cut into blocks. A
run's block follows from its words alone: from its lowest-hashed phrase of
``PHRASE`` words, so that neighbouring runs mostly share a block and are sent
there together. Runs around a very frequent phrase are spread by their own hashes
instead, so no block holds all surroundings of, say, a common line. Each block
finds the runs that begin earlier elsewhere; runs that follow one another are
one passage, whichever blocks found them. This settles the passages' boundaries
exactly: the first and last word of a passage are those of its outermost runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ridelake.llm.arrays import Words, joined, mix, pieces, run_hashes

WINDOW = 20
PHRASE = 5
UNIT_BYTES = 4 << 20


def _windows(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """Words, where windows begin, the windows' hashes, and each window's lowest phrase."""
    words = Words.of(texts)
    hashes = words.hashes()
    at = np.flatnonzero(words.complete(WINDOW))
    lowest = mix(run_hashes(hashes, PHRASE))
    span, covered = WINDOW - PHRASE + 1, 1
    # The minimum over a growing number of phrases, doubled until all of a window's are covered.
    while covered < span:
        by = min(covered, span - covered)
        lowest[: len(lowest) - by] = np.minimum(lowest[: len(lowest) - by], lowest[by:])
        covered += by
    return words, at, run_hashes(hashes, WINDOW)[at], lowest[at]


def _starts_of_runs(*columns: np.ndarray) -> np.ndarray:
    """Where a value differs from the one before in any column; the first always does."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return np.flatnonzero(new)


def frequent_phrases(docs: DataFrame, text: str, share: float) -> np.ndarray:
    """Phrases that choose the block of windows in ``share`` or more of the documents, sorted.

    A phrase with that share of all documents has it in some task's part, so
    only phrases that reach it there are counted.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, text, UNIT_BYTES):
                words, at, _, lowest = _windows(piece.column(text))
                of = np.searchsorted(words.bounds, at, "right") - 1
                first = _starts_of_runs(of, lowest)
                phrases, n = np.unique(lowest[first], return_counts=True)
                often = n >= max(8, share * piece.num_rows)
                columns = [pa.array(phrases[often].view(np.int64)), pa.array(n[often])]
                yield pa.RecordBatch.from_arrays(columns, ["phrase", "n"])

    counted = docs.select(text).mapInArrow(count, "phrase long, n long").groupBy("phrase").agg(F.sum("n").alias("n"))
    # A document has few phrases a window, so few can have a fixed share of all documents.
    found = counted.where(F.col("n") >= share * docs.count() / 2).toArrow()
    return np.sort(found["phrase"].to_numpy().astype(np.int64).view(np.uint64))


def _repeats(hashes: np.ndarray, *start: np.ndarray) -> np.ndarray:
    """Whether an equal hash has a smaller start; starts are compared column by column."""
    order = np.lexsort((*reversed(start), hashes))
    groups = _starts_of_runs(hashes[order])
    first = np.empty(len(order), np.int64)
    first[order] = np.repeat(order[groups], np.diff(np.append(groups, len(order))))
    return np.logical_or.reduce([column != column[first] for column in start])


INDEX_SCHEMA = "block long, known boolean, hashes binary, ids binary, places binary, words binary, windows binary"


def duplicate_spans(
    docs: DataFrame, key: str = "doc_id", text: str = "text", block_bytes: int = 4 << 20, frequent: float = 0.01
) -> DataFrame:
    """``place`` (hash of key and text), ``word`` and ``windows``: runs of windows that also begin earlier.

    Earlier means a smaller key, or the same document and an earlier start. Keys
    are whole numbers; NULL comes first.
    """
    total = docs.select(F.sum(F.octet_length(text))).first()[0] or 0
    blocks = np.uint64(max(1, total // block_bytes))
    spread = frequent_phrases(docs, text, frequent)

    def list_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, text, UNIT_BYTES):
                words, at, hashes, lowest = _windows(piece.column(text))
                if not len(at):
                    continue
                of = np.searchsorted(words.bounds, at, "right") - 1
                word = (at - words.bounds[of]).astype(np.int32)
                id_of = piece.column("id").fill_null(np.iinfo(np.int64).min).to_numpy()[of]
                place_of = piece.column("place").to_numpy()[of]
                if len(spread):
                    row = np.minimum(np.searchsorted(spread, lowest), len(spread) - 1)
                    lowest = np.where(spread[row] == lowest, hashes, lowest)
                # Of equal windows only the earliest goes to the index; the others are known to repeat.
                known = _repeats(hashes, id_of, place_of, word)
                group = (mix(lowest) % blocks).astype(np.int64) * 2 + known
                order = np.argsort(group, kind="stable")
                runs = _starts_of_runs(group[order], of[order], word[order] - np.arange(len(at)))
                lengths = np.diff(np.append(runs, len(at))).astype(np.int32)
                heads = order[runs]
                cuts = _starts_of_runs(group[heads])
                rows = []
                for begin, end in zip(cuts, np.append(cuts[1:], len(runs))):
                    head, repeated = heads[begin:end], bool(group[heads[begin]] % 2)
                    own = order[runs[begin] : runs[begin] + lengths[begin:end].sum()]
                    rows.append(
                        {
                            "block": int(group[head[0]] // 2),
                            "known": repeated,
                            "hashes": b"" if repeated else hashes[own].tobytes(),
                            "ids": id_of[head].tobytes(),
                            "places": place_of[head].tobytes(),
                            "words": word[head].tobytes(),
                            "windows": lengths[begin:end].tobytes(),
                        }
                    )
                yield pa.RecordBatch.from_pylist(rows, schema=packed)

    def find(block: pa.Table) -> pa.Table:
        def unpack(rows: pa.Table, name: str, kind: type) -> np.ndarray:
            return np.frombuffer(b"".join(rows[name].to_pylist()), kind)

        def spans(rows: pa.Table) -> list[np.ndarray]:
            return [unpack(rows, "places", np.int64), unpack(rows, "words", np.int32), unpack(rows, "windows", np.int32)]

        known = block["known"].to_numpy()
        new = block.filter(pa.array(~known))
        place, word, windows = spans(new)
        run = np.repeat(np.arange(len(windows)), windows)
        word = word[run] + np.arange(len(run)) - np.repeat(np.cumsum(windows) - windows, windows)
        place = place[run]
        at = np.flatnonzero(_repeats(unpack(new, "hashes", np.uint64), unpack(new, "ids", np.int64)[run], place, word))
        place, word = place[at], word[at]
        starts = _starts_of_runs(place, word - np.arange(len(at)))
        found = [place[starts], word[starts], np.diff(np.append(starts, len(at)))]
        columns = [np.concatenate(pair) for pair in zip(found, spans(block.filter(pa.array(known))))]
        kinds = (pa.int64(), pa.int32(), pa.int32())
        return pa.table([pa.array(c.astype(k.to_pandas_dtype())) for c, k in zip(columns, kinds)], ["place", "word", "windows"])

    packed = docs.sparkSession.createDataFrame([], INDEX_SCHEMA).toArrow().schema
    rows = docs.select(F.col(key).cast("long").alias("id"), F.xxhash64(key, text).alias("place"), F.col(text))
    index = rows.mapInArrow(list_windows, INDEX_SCHEMA)
    return index.groupBy("block").applyInArrow(find, "place long, word int, windows int")


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document without the words of passages that occur earlier.

    Columns: ``key``, ``n_words``, ``n_removed`` and ``kept_text``, the words left,
    joined by one space. A word goes if any run of ``WINDOW`` words around it also
    begins earlier, in a document with a smaller key or before in the same one.
    All runs are judged as they stand in the input. NULL and texts without words
    have no words; rows repeated in full count as one document.
    """
    spans = duplicate_spans(docs, key, text).groupBy("place").agg(F.collect_list(F.struct("word", "windows")).alias("spans"))
    rows = docs.select(F.col(key).alias("id"), F.xxhash64(key, text).alias("place"), F.col(text).alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text", UNIT_BYTES):
                words = Words.of(piece.column("text"))
                lists = piece.column("spans")
                spans = lists.flatten()
                of = np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy())
                begin = words.bounds[of] + spans.field("word").to_numpy()
                change = np.zeros(len(words.starts) + 1, np.int64)
                np.add.at(change, begin, 1)
                np.add.at(change, begin + spans.field("windows").to_numpy() + WINDOW - 1, -1)
                kept = np.cumsum(change[:-1]) == 0
                removed = np.concatenate([[0], np.cumsum(~kept)])[words.bounds]
                columns = [piece.column("id"), pa.array(words.counts), pa.array(np.diff(removed)), joined(words, kept)]
                yield pa.RecordBatch.from_arrays(columns, ["id", "n_words", "n_removed", "kept_text"])

    schema = rows.select("id").schema.add("n_words", "long").add("n_removed", "long").add("kept_text", "string")
    cleaned = rows.join(spans, "place", "left").select("id", "text", "spans").mapInArrow(cut, schema)
    return cleaned.withColumnRenamed("id", key)
