"""SentencePiece encoding and decoding with a relational lattice.

Texts are cut into units that no piece reaches across. A task takes a few
megabytes of texts at a time and encodes each distinct unit of these once:

* substrings of at most a piece's length are joined to the table of pieces, one
  character at a time, so that only beginnings of pieces grow further;
* the matches are grouped by unit as the edges of a lattice;
* Spark's ``aggregate`` folds a unit's edges into the bounds of its best path.

Units travel to the fold and back within their task, ahead of the documents that
use them. Nothing is shuffled, and memory depends on the length of the longest
document only.

The supported models are of the byte-pair kind, whose scores are the order in
which pieces were learned. Their path is the one that merging in that order
leaves, not the one with the highest sum of scores, so the fold takes the edges
in that order and keeps the bounds that are left. This gives the ids that the
``sentencepiece`` library gives.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import StructField, StructType

from ridelake.llm.arrays import pieces, releasing, slices, utf8

MODEL = "piece_bpe_32k.model"
SPACE = "▁"

#: The fold keeps a unit's bounds as the bits of a long.
MAX_UNIT = 62

#: Bounds of a unit's path: every character's at first; an edge that spans exactly two parts merges them.
BOUNDS = """aggregate(
    edges, shiftleft(2L, length(unit)) - 1,
    (bounds, e) -> if((bounds & e.ends) = e.ends AND bit_count(bounds & e.inner) = 1, bounds & ~e.inner, bounds))"""


@dataclass(frozen=True)
class PieceTable:
    """Pieces by id, their rank in merging, and the ids of the 256 single bytes."""

    pieces: list[str]
    ranks: list[int]
    byte_ids: list[int]
    special: frozenset[int]

    @classmethod
    def load(cls, path: str | None = None) -> "PieceTable":
        """Read a model file (default: the 32k byte-pair model in ``TOKENIZER_DIR``)."""
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
        ids = range(model.get_piece_size())
        texts = [model.id_to_piece(i) for i in ids]
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        special = frozenset(i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_unused(i))
        return cls(texts, [round(-model.get_score(i)) for i in ids], byte_ids, special)

    def visible(self) -> list[int]:
        """Ids of the pieces that stand for their own text."""
        hidden = self.special | set(self.byte_ids)
        return [i for i in range(len(self.pieces)) if i not in hidden]


@dataclass(frozen=True)
class Strings:
    """Strings that lie one after another, with the code points of all and each string's offset in these."""

    data: np.ndarray
    points: np.ndarray
    first_byte: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Strings":
        data, offsets = utf8(texts)
        points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        first_byte = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
        return cls(data, points, first_byte, np.searchsorted(first_byte, offsets))

    def owner(self) -> np.ndarray:
        """The string that each character belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def cut(self, starts: np.ndarray) -> pa.Array:
        """The strings that begin at the characters ``starts`` and reach to the next one."""
        offsets = self.first_byte[np.append(starts, len(self.points))]
        return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(self.data))


@dataclass(frozen=True)
class Prefixes:
    """Beginnings of the pieces of two characters or more, keyed by (shorter beginning, next character)."""

    codes: np.ndarray
    adjacent: np.ndarray
    keys: np.ndarray
    nodes: np.ndarray
    ranks: np.ndarray
    longest: int

    @classmethod
    def of(cls, table: PieceTable) -> "Prefixes":
        ranks = {table.pieces[i]: table.ranks[i] for i in table.visible() if len(table.pieces[i]) > 1}
        letters = sorted(set("".join(ranks)))
        node = {letter: code for code, letter in enumerate(letters, 1)}
        codes = np.zeros(0x110000, np.int64)
        codes[[ord(letter) for letter in letters]] = np.arange(1, len(letters) + 1)
        width = len(letters) + 1
        adjacent = np.zeros((width, width), bool)
        rows = {}
        for piece in ranks:
            for size in range(2, len(piece) + 1):
                adjacent[node[piece[size - 2]], node[piece[size - 1]]] = True
                number = node.setdefault(piece[:size], len(node) + 1)
                rows[node[piece[: size - 1]] * width + node[piece[size - 1]]] = number
        keys = np.array(sorted(rows), np.int64)
        ranked = np.full(len(node) + 1, -1, np.int64)
        ranked[[node[piece] for piece in ranks]] = list(ranks.values())
        return cls(codes, adjacent, keys, np.array([rows[key] for key in keys.tolist()], np.int64), ranked, max(map(len, ranks)))

    def edges(self, codes: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and rank of all pieces in a row of characters, of which ``left`` are left in a character's unit."""
        start, found = np.arange(len(codes)), []
        node = codes
        for size in range(2, self.longest + 1):
            inside = left[start] >= size
            start, node = start[inside], node[inside]
            key = node * len(self.adjacent) + codes[start + size - 1]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            hit = self.keys[at] == key
            start, node = start[hit], self.nodes[at[hit]]
            whole = self.ranks[node] >= 0
            found.append((start[whole], start[whole] + size, self.ranks[node[whole]]))
        starts, ends, ranks = map(np.concatenate, zip(*found))
        return starts, ends, ranks

    def merged(self, codes: np.ndarray) -> np.ndarray:
        """Where the parts begin that merging leaves of a unit too long for the fold."""
        starts, ends, ranks = self.edges(codes, np.arange(len(codes), 0, -1))
        order = np.lexsort((starts, ranks))
        following, bound = list(range(1, len(codes) + 2)), np.ones(len(codes), bool)
        for start, end in zip(starts[order].tolist(), ends[order].tolist()):
            middle = following[start]
            if bound[start] and middle < end and following[middle] == end:
                following[start], bound[middle] = end, False
        return np.flatnonzero(bound)

    def units(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """All units of the texts, in order, and each text's offset in them."""
        spaced = pc.replace_substring(pc.fill_null(texts, "").cast(pa.large_string()), " ", SPACE)
        before = pc.if_else(pc.equal(spaced, ""), "", SPACE).cast(pa.large_string())
        strings = Strings.of(pc.binary_join_element_wise(before, spaced, pa.scalar("", pa.large_string())))
        codes = self.codes[strings.points]
        begins = np.ones(len(codes) + 1, bool)
        begins[1:-1] = ~self.adjacent[codes[:-1], codes[1:]]
        begins[strings.offsets] = True
        starts = np.flatnonzero(begins)
        for i in np.flatnonzero(np.diff(starts) > MAX_UNIT):
            begins[starts[i] + self.merged(codes[starts[i] : starts[i + 1]])] = True
        starts = np.flatnonzero(begins[:-1])
        return strings.cut(starts), np.searchsorted(starts, strings.offsets)

    def lattices(self, units: pa.Array) -> pa.Array:
        """Each unit's edges in merge order, as bits: both ends, and the bounds between them."""
        strings = Strings.of(units)
        owner = strings.owner()
        left = strings.offsets[1:][owner] - np.arange(len(owner))
        starts, ends, ranks = self.edges(self.codes[strings.points], left)
        unit = owner[starts]
        first, last = starts - strings.offsets[unit], ends - strings.offsets[unit]
        order = np.argsort((unit * (self.ranks.max() + 1) + ranks) * (MAX_UNIT + 2) + first)
        first, last = np.int64(1) << first[order], np.int64(1) << last[order]
        edges = pa.StructArray.from_arrays([pa.array(first | last), pa.array(last - 2 * first)], ["ends", "inner"])
        bounds = np.searchsorted(unit[order], np.arange(len(units) + 1))
        return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), edges)


@dataclass(frozen=True)
class Ids:
    """Ids by piece, and the bytes that each id stands for."""

    pieces: pa.Array
    ids: np.ndarray
    byte_ids: np.ndarray
    values: pa.Array

    @classmethod
    def of(cls, table: PieceTable) -> "Ids":
        visible = table.visible()
        values = [piece.replace(SPACE, " ").encode() for piece in table.pieces]
        for byte, i in enumerate(table.byte_ids):
            values[i] = bytes([byte])
        for i in table.special:
            values[i] = b""
        texts = pa.array([table.pieces[i] for i in visible], pa.large_string())
        return cls(texts, np.array(visible, np.int32), np.array(table.byte_ids, np.int32), pa.array(values, pa.large_binary()))

    def along(self, units: pa.Array, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all units along their paths, and each unit's offset in them. Characters that are no piece go by bytes."""
        strings = Strings.of(units)
        owner = strings.owner()
        starts = np.flatnonzero(bounds[owner] >> (np.arange(len(owner)) - strings.offsets[owner]) & 1)
        parts = strings.cut(starts)
        place = pc.fill_null(pc.index_in(parts, value_set=self.pieces), -1).to_numpy(zero_copy_only=False)
        size = pc.binary_length(parts).to_numpy(zero_copy_only=False)
        count = np.where(place < 0, size, 1)
        ids = np.repeat(self.ids[place], count)
        ids[np.repeat(place < 0, count)] = self.byte_ids[strings.data[np.repeat(place < 0, size)]]
        return ids, np.append(0, np.cumsum(count))[np.searchsorted(starts, strings.offsets)]

    def decoded(self, ids: pa.ListArray) -> pa.Array:
        """The texts that lists of ids stand for; bytes that are no UTF-8 become U+FFFD."""
        size = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
        offsets = pa.array(np.append(0, np.cumsum(size)).astype(np.int64))
        joined = pc.binary_join(pa.LargeListArray.from_arrays(offsets, self.values.take(ids.flatten())), pa.scalar(b"", pa.large_binary()))
        # The space that encoding put before the text.
        joined = pc.replace_substring_regex(joined, r"\A ", "", max_replacements=1)
        try:
            return joined.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([text.decode(errors="replace") for text in joined.to_pylist()], pa.string())


def encode_pieces(
    docs: DataFrame,
    table: PieceTable,
    text: str = "text",
    key: str = "doc_id",
    carry: list[str] | None = None,
    decode: bool = False,
    chunk_bytes: int = 4 << 20,
) -> DataFrame:
    """The piece ids of each whole text as ``ids``, beside the columns ``carry`` (default: ``key``) as struct ``row``.

    With ``decode``, the text that the ids stand for comes as ``decoded``. NULL and
    empty texts have no pieces. Units are encoded once for every ``chunk_bytes``
    bytes of texts.
    """
    context = docs.sparkSession.sparkContext
    prefixes, numbers = context.broadcast(Prefixes.of(table)), context.broadcast(Ids.of(table))
    texts = docs.select(F.struct(*(carry or [key])).alias("row"), F.col(text).alias("text"))
    row = texts.schema["row"].dataType

    def list_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Of every chunk, first its distinct units with their edges, then its documents as numbers of units."""
        names = ["row", "unit", "edges", "units"]
        for batch in batches:
            for chunk in pieces(batch, "text", chunk_bytes):
                units, offsets = prefixes.value.units(chunk["text"])
                distinct = units.dictionary_encode()
                words, edges = distinct.dictionary, prefixes.value.lattices(distinct.dictionary)
                used = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), distinct.indices)
                rows = chunk["row"]
                absent = [pa.nulls(len(words), rows.type), pa.nulls(len(words), used.type)]
                yield pa.RecordBatch.from_arrays([absent[0], words.cast(pa.string()), edges, absent[1]], names)
                absent = [pa.nulls(len(rows), pa.string()), pa.nulls(len(rows), edges.type)]
                yield pa.RecordBatch.from_arrays([rows, *absent, used], names)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon: list[pa.RecordBatch] = []
        known = None
        for batch in batches:
            is_unit = batch["unit"].is_valid().to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero(np.diff(is_unit)) + 1).tolist(), batch.num_rows]
            for start, end in zip(cuts, cuts[1:]):
                part = batch.slice(start, end - start)
                if end > start and is_unit[start]:
                    if known:
                        lexicon, known = [], None
                    lexicon.append(part)
                    continue
                if not known:
                    words = pa.concat_arrays([pa.array([], pa.string()), *(x["unit"] for x in lexicon)])
                    bounds = np.concatenate([np.zeros(0, np.int64), *(x["bounds"].to_numpy() for x in lexicon)])
                    known = numbers.value.along(words, bounds)
                for piece in slices(part, pc.list_value_length(part["units"]), 1 << 18):
                    columns = {"row": piece["row"], "ids": _gathered(piece["units"], *known)}
                    if decode:
                        columns["decoded"] = numbers.value.decoded(columns["ids"])
                    yield pa.RecordBatch.from_pydict(columns)

    def beside_row(columns: str) -> StructType:
        return StructType([StructField("row", row), *StructType.fromDDL(columns).fields])

    listed = texts.mapInArrow(releasing(list_units), beside_row("unit string, edges array<struct<ends: long, inner: long>>, units array<int>"))
    folded = listed.select("row", "unit", "units", F.expr(BOUNDS).alias("bounds"))
    return folded.mapInArrow(releasing(encode), beside_row("ids array<int>, decoded string" if decode else "ids array<int>"))


def _gathered(units: pa.ListArray, ids: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Lists of units as lists of these units' ids."""
    unit = units.flatten().to_numpy()
    size = np.diff(offsets)[unit]
    ends = np.append(0, np.cumsum(size))
    source = np.arange(ends[-1]) + np.repeat(offsets[unit] - ends[:-1], size)
    bounds = ends[np.append(0, np.cumsum(pc.list_value_length(units).to_numpy()))]
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids[source]))


def decode_pieces(encoded: DataFrame, table: PieceTable, ids: str = "ids") -> DataFrame:
    """``encoded`` with the text that its ids stand for as ``decoded``.

    Special pieces stand for nothing; bytes that are no UTF-8 become U+FFFD.
    """
    numbers = encoded.sparkSession.sparkContext.broadcast(Ids.of(table))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("decoded", numbers.value.decoded(batch.column(ids)))

    return encoded.mapInArrow(releasing(decode), StructType(encoded.schema.fields[:]).add("decoded", "string"))


def encode_and_decode(docs: DataFrame, table: PieceTable, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key``, ``ids``, ``n_pieces`` and ``round_trip``: whether the ids decode to the text (NULL: to none)."""

    def digest(words: str) -> Column:
        return F.crc32(F.coalesce(words, F.lit("")).cast("binary"))

    texts = docs.select(F.col(key), F.col(text), digest(text).alias("digest"))
    decoded = encode_pieces(texts, table, text, key, carry=[key, "digest"], decode=True)
    same = digest("decoded") == F.col("row.digest")
    return decoded.select(F.col("row")[key].alias(key), "ids", F.size("ids").alias("n_pieces"), same.alias("round_trip"))
