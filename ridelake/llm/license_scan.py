"""Finding licence notices with a positional index of rare words.

The index holds, for each notice, its words and their positions. Inverse
document frequencies of all notice words are counted over the whole corpus, and
each notice is filed under its rarest words. In a text, every occurrence of such
a word proposes the place where the notice would have to begin; places proposed
by several words agree through their relative positions. At each proposed place
the notice's words are compared, weighted by rarity, and its key phrase must
stand there in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, StructType

from ridelake.llm.arrays import Words, pieces

#: Everything but 0-9, a-z and non-ASCII characters parts words; texts are lower-cased first.
SEPARATORS = np.array([b < 0x30 or 0x3A <= b <= 0x60 or 0x7B <= b <= 0x7F for b in range(256)])


@dataclass(frozen=True)
class Notice:
    """Wording of a licence notice; ``phrase``, a part of it, must be present word for word."""

    label: str
    phrase: str
    wording: str


#: Short phrases that count wherever they stand.
PHRASES = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}

#: Notices as the licences' own texts give them, for licences that files commonly name.
NOTICES = [
    Notice("apache-2.0", "apache license version 2 0", "licensed under the apache license version 2 0"),
    Notice("bsd", "redistribution and use in source and binary forms", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    Notice("cc-by-nc", "cc by nc", "licensed under cc by nc 4 0"),
    Notice("cc-by-sa", "cc by sa", "licensed under cc by sa 4 0"),
    Notice("gpl-3.0", "general public license version 3", "licensed under the gnu general public license version 3"),
    Notice("lgpl", "lesser general public license", "licensed under the gnu lesser general public license"),
    Notice("mit", "mit license", "released under the mit license"),
    Notice("mit", "permission is hereby granted free of charge", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    Notice("mpl-2.0", "mozilla public license", "subject to the terms of the mozilla public license v 2 0"),
]


def _hashes(wording: str) -> np.ndarray:
    return Words.of(pa.array([wording]), SEPARATORS, lower=True).hashes()


def notice_word_counts(docs: DataFrame, text: str, vocabulary: np.ndarray) -> tuple[np.ndarray, int]:
    """In how many documents each word hash of ``vocabulary`` (sorted) occurs, and the number of documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(len(vocabulary) + 1, np.int64)
        for batch in batches:
            found[-1] += batch.num_rows
            for piece in pieces(batch, text):
                words = Words.of(piece.column(text), SEPARATORS, lower=True)
                at, word = _known(words.hashes(), vocabulary)
                of = np.searchsorted(words.bounds, at, "right") - 1
                found[:-1] += np.bincount(np.unique(of * len(vocabulary) + word) % len(vocabulary), minlength=len(vocabulary))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(found))), pa.array(found)], ["word", "n"])

    counts = docs.select(text).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toArrow()
    found = np.zeros(len(vocabulary) + 1, np.int64)
    found[counts["word"].to_numpy()] = counts["n"].to_numpy()
    return found[:-1], int(found[-1])


def _known(hashes: np.ndarray, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the hashes that are in the sorted ``vocabulary``, and their rows there."""
    low = np.zeros(1 << 16, bool)
    low[vocabulary & np.uint64(0xFFFF)] = True
    maybe = np.flatnonzero(low[hashes & np.uint64(0xFFFF)])
    row = np.minimum(np.searchsorted(vocabulary, hashes[maybe]), len(vocabulary) - 1)
    sure = vocabulary[row] == hashes[maybe]
    return maybe[sure], row[sure]


def scan_licenses(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    phrases: dict[str, str] = PHRASES,
    notices: list[Notice] = NOTICES,
    rare_words: int = 3,
    least: float = 0.5,
) -> DataFrame:
    """Licence notices in each whole text; one row per document.

    Columns: ``key``, ``n_words``, ``n_base`` (places where one of ``phrases``
    stands), ``first_word`` and ``last_word`` (the first and the last such
    place, in words from 0; NULL if none), ``base_labels``, ``labels`` (with those
    of ``notices``), ``score`` (the largest part of a labelled wording found in
    one place, by word rarity; 0 without a label) and ``places``, an array of
    (label, word) for every match.

    A notice is proposed by any of its ``rare_words`` rarest words and accepted
    if its key phrase is complete and at least ``least`` of its weight is there.
    A phrase is its own key, so none is missed. NULL counts as empty.
    """
    filed = [Notice(label, phrase, phrase) for label, phrase in phrases.items()] + notices
    wordings = [_hashes(notice.wording) for notice in filed]
    keys = [_hashes(notice.phrase) for notice in filed]
    vocabulary = np.unique(np.concatenate(wordings))
    seen, total = notice_word_counts(docs, text, vocabulary)
    idf = np.log((total + 1) / (seen + 0.5))
    index = []
    for notice, wording, phrase in zip(filed, wordings, keys):
        weight = idf[np.searchsorted(vocabulary, wording)]
        begin = next(i for i in range(len(wording)) if np.array_equal(wording[i : i + len(phrase)], phrase))
        # The rarest word of the key phrase is always among the words that propose a place.
        surest = begin + int(np.argmax(weight[begin : begin + len(phrase)]))
        rare = sorted({surest, *np.argsort(-weight, kind="stable")[:rare_words].tolist()})
        index.append((notice.label, wording, weight / weight.sum(), begin, len(phrase), rare))
    base = len(phrases)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, text):
                words = Words.of(piece.column(text), SEPARATORS, lower=True)
                hashes = words.hashes()
                at, word = _known(hashes, vocabulary)
                found: list[list[tuple[int, int, int, float]]] = [[] for _ in range(piece.num_rows)]
                for number, (label, wording, weight, begin, length, rare) in enumerate(index):
                    proposed = np.unique(
                        np.concatenate([at[vocabulary[word] == wording[offset]] - offset for offset in rare])
                    )
                    if not len(proposed):
                        continue
                    # The key phrase tells which text the notice is in; other words may lie beyond its ends.
                    phrase_at = proposed + begin
                    inside = (phrase_at >= 0) & (phrase_at < len(hashes))
                    proposed, phrase_at = proposed[inside], phrase_at[inside]
                    of = np.searchsorted(words.bounds, phrase_at, "right") - 1
                    places = proposed[:, None] + np.arange(len(wording))
                    own = (places >= words.bounds[of][:, None]) & (places < words.bounds[of + 1][:, None])
                    same = own & (hashes[np.clip(places, 0, len(hashes) - 1)] == wording)
                    share = (same * weight).sum(axis=1)
                    good = same[:, begin : begin + length].all(axis=1) & (share >= least)
                    for doc, place, part in zip(of[good], phrase_at[good], share[good]):
                        found[doc].append((number, int(place - words.bounds[doc]), label, min(1.0, float(part))))
                out = []
                for doc, n_words, matches in zip(piece.column(key).to_pylist(), words.counts.tolist(), found):
                    bare = [place for number, place, _, _ in matches if number < base]
                    out.append(
                        {
                            key: doc,
                            "n_words": n_words,
                            "n_base": len(bare),
                            "first_word": min(bare, default=None),
                            "last_word": max(bare, default=None),
                            "base_labels": ",".join(sorted({m[2] for m in matches if m[0] < base})),
                            "labels": ",".join(sorted({m[2] for m in matches})),
                            "score": max((m[3] for m in matches), default=0.0),
                            "places": [{"label": m[2], "word": m[1]} for m in sorted(matches, key=lambda m: m[1])],
                        }
                    )
                yield pa.RecordBatch.from_pylist(out, schema=arrow_schema)

    schema = docs.select(key).schema
    for name in ("n_words", "n_base", "first_word", "last_word"):
        schema = schema.add(name, "long")
    schema = schema.add("base_labels", "string").add("labels", "string").add("score", "double")
    schema = schema.add("places", ArrayType(StructType().add("label", "string").add("word", "long")))
    arrow_schema = docs.sparkSession.createDataFrame([], schema).toArrow().schema
    return docs.select(key, text).mapInArrow(scan, schema)
