"""Scoring texts with a word n-gram model as a weighted backoff automaton.

States are the word runs that occur in training; from a state, an arc for each
known next word carries its discounted probability, and a failure arc with a
weight leads to the state without the oldest word, in the end to the root, whose
arcs are single words. Reading a text from left to right adds up what the arcs
taken weigh.

All runs of the training texts count. They are too many for one machine's memory,
so the automaton is cut into slices by the last word of a state. Failure arcs keep
that word, so they stay within a slice until they reach the root: each place of a
text is sent to one slice, where it meets the training runs. Words so frequent that
they would overfill a slice have several, told apart by the word before; the arcs of
the word's own state are counted first and copied to each. Frequent words are dealt
to the slices in turn, by falling count, so that slices are about equally large. A task
holds one slice at a time.

Of the root's arcs, those of words with at least ``frequent`` of all tokens are
broadcast, at most ``1 / frequent``; a join adds the others. So ``frequent`` decides
where a word is looked up, not what a text scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from ridelake.llm.arrays import WORD_BASE, Words, mix, pieces, powers, release, releasing
from ridelake.llm.storage import stored, written

#: Stands for the end of a text (and for what lies before its start) among word hashes.
END = np.uint64(1)
#: Stands for the words before that.
NOTHING = np.uint64(0)
#: Marks a step of a training text that is not to be scored.
LEARNED = np.uint64(2**64 - 1)
#: Training tokens whose arcs one slice holds, about.
SLICE_TOKENS = 1 << 19
#: Neighbouring slices that go to the same task, which adds up what they say about a text.
GROUPED = 8
#: Texts whose sums a task holds before it hands them on.
HELD_SUMS = 1 << 19
#: Parts in which pairs that begin with very frequent words are counted.
PAIR_PARTS = 256
#: Texts are packed together up to this size; larger packs take less room in a shuffle.
PACK_BYTES = 4 << 20


@dataclass(frozen=True)
class Automaton:
    """``words``: sorted hashes of the frequent words, a word's row being its state after the root.

    ``arcs[k]``: sorted (state * number of words + next word) of runs of k + 2
    words; an arc's row is the state it leads to. ``weights[k]`` are the log10
    probabilities of runs of k + 1 words, ``failures[k]`` the log10 weights of
    their failure arcs.
    """

    words: np.ndarray
    arcs: list[np.ndarray]
    weights: list[np.ndarray]
    failures: list[np.ndarray]


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words with an end before and after each text, places in the text, and bounds."""
    words = Words.of(texts, lower=True)
    own = words.hashes()
    bounds = words.bounds + 2 * np.arange(len(words.bounds))
    hashes = np.full(bounds[-1], END)
    hashes[np.arange(len(own)) + 2 * np.repeat(np.arange(len(words.counts)), words.counts) + 1] = own
    return hashes, np.arange(len(hashes)) - np.repeat(bounds[:-1], np.diff(bounds)), bounds


@dataclass(frozen=True)
class Vocabulary:
    """The frequent words, numbered from 1 by falling count; other words keep their hashes.

    ``hashes`` are sorted and ``numbers`` are theirs. By number: ``counts``,
    ``chances`` (probabilities from the root), ``spread``, over how many of the
    ``slices`` the states that end with the word are dealt, and ``first``, the first
    of these.
    """

    hashes: np.ndarray
    numbers: np.ndarray
    counts: np.ndarray
    chances: np.ndarray
    spread: np.ndarray
    first: np.ndarray
    slices: int
    order: int

    def number(self, hashes: np.ndarray) -> np.ndarray:
        row = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[row] == hashes, self.numbers[row], hashes)

    def listed(self, words: np.ndarray) -> np.ndarray:
        """The words' numbers, 0 for those that have none."""
        return np.where(words < len(self.counts), words, 0).astype(np.int64)

    def steps(self, words: np.ndarray, places: np.ndarray) -> list[np.ndarray]:
        """For every word but those at place 0: the words before it, nearest first, and itself."""
        ends = np.flatnonzero(places > 0)
        back = range(1, max(self.order, 2))
        return [np.where(places[ends] >= b, words[ends - b], NOTHING) for b in back] + [words[ends]]

    def packs(self, steps: list[np.ndarray], marks: np.ndarray) -> Iterator[tuple[int, int, bytes]]:
        """Slice, number of steps and packed columns, for each slice that the steps belong to.

        A mark is twice the number of the step's text, and one more if the text is learned from.
        """
        last, before = self.listed(steps[0]), mix(steps[:-1][:2][-1])
        first = np.where(last > 0, self.first[last], mix(steps[0]) % np.uint64(self.slices))
        place = (first + before % self.spread[last]) % np.uint64(self.slices)
        # Equal words side by side take less room.
        most = np.uint64((1 << 20) - 1)
        rows = np.argsort(place << np.uint64(40) | np.minimum(steps[0], most) << np.uint64(20) | np.minimum(steps[:-1][:2][-1], most))
        columns = np.stack([*steps, marks])[:, rows]
        for start, end in _stretches(place[rows]):
            yield int(place[rows[start]]), end - start, _pack(columns[:, start:end])


def _stretches(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Start and end of each stretch of equal values."""
    cuts = [0, *(np.flatnonzero(np.diff(values)) + 1).tolist(), len(values)]
    return ((start, end) for start, end in zip(cuts, cuts[1:]) if end > start)


def _pack(columns: np.ndarray) -> bytes:
    """Compressed 64-bit columns; bytes of equal weight lie together, as most high ones are zero."""
    planes = np.ascontiguousarray(columns).view(np.uint8).reshape(*columns.shape, 8).transpose(0, 2, 1)
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def _unpack(pack: bytes, columns: int, size: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(pack, columns * size * 8, codec="zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(columns, 8, size).transpose(0, 2, 1)).view(np.uint64)[:, :, 0]


def _keys(steps: np.ndarray | list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For states of one word, two words and so on: the state before each step, the run after it, and whether there is one."""
    word, state = mix(steps[-1]), np.uint64(0)
    for before, power in zip(steps[:-1], powers(WORD_BASE, len(steps))):
        state = state + mix(before) * power
        yield state, state * WORD_BASE + word, before != NOTHING


def _taken(state: np.ndarray, run: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For steps taken so many times in training: how often in all the arc was taken and the state left, and its number of arcs."""
    run, state = pd.factorize(run)[0], pd.factorize(state)[0]
    taken, left = np.bincount(run, times), np.bincount(state, times)
    start = np.zeros(len(taken), np.int64)
    start[run] = state
    followers = np.bincount(start[taken > 0], minlength=len(left))
    return taken[run], left[state], followers[state]


@dataclass(frozen=True)
class Followed:
    """Steps from states of one length: the ``state`` and the ``run`` it leads to, how often each occurs
    in training, and the probability after the state with the weight of its failure arc."""

    state: np.ndarray
    run: np.ndarray
    taken: np.ndarray
    left: np.ndarray
    own: np.ndarray
    failure: np.ndarray


def _follow(packs: pa.Table, words: Vocabulary, discount: float) -> tuple[np.ndarray, Iterator[Followed]]:
    """All steps of a slice, with their marks as last row, and what they meet in states of each length.

    A step's probability is ``own`` plus ``failure`` times that of its word after the next shorter state.
    """
    steps = np.concatenate([np.zeros((max(words.order, 2) + 1, 0), np.uint64), *_packs_in(packs, "steps", max(words.order, 2) + 1)], axis=1)
    return steps, _follow_steps(steps, packs, words, discount)


def _follow_steps(steps: np.ndarray, packs: pa.Table, words: Vocabulary, discount: float) -> Iterator[Followed]:
    learned = (steps[-1] & np.uint64(1)).astype(bool)
    for length, (state, run, there) in zip(range(1, words.order), _keys(steps[:-1])):
        counted = [(state, run, learned & there)]
        if length == 1:
            # Arcs of words with several slices come counted.
            counted = [(state, run, learned & (words.spread[words.listed(steps[0])] == 1))]
            for word, following, n in _packs_in(packs, "counted", 3):
                counted.append((*next(_keys([word, following]))[:2], n.astype(np.int64)))
        yield _followed(state, run, there, counted, discount)


def _followed(state: np.ndarray, run: np.ndarray, there: np.ndarray, counted: list[tuple], discount: float) -> Followed:
    taken, left, followers = (x[: len(run)] for x in _taken(*map(np.concatenate, zip(*counted))))
    known, times = there & (left > 0), np.maximum(left, 1)
    own = np.where(known, np.maximum(taken - discount, 0) / times, 0)
    return Followed(state, run, taken * there, left * there, own, np.where(known, discount * followers / times, 1))


def _packs_in(table: pa.Table, name: str, columns: int) -> Iterator[np.ndarray]:
    for pack, size in zip(table.column(name), table.column("size")):
        if pack.is_valid:
            yield _unpack(pack.as_buffer(), columns, size.as_py())


def _by_slice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of one slice after the other, from batches sorted by slice."""
    own, last = [], None
    for batch in batches:
        places = batch.column("slice").to_numpy()
        for start, end in _stretches(places):
            if own and places[start] != last:
                yield pa.Table.from_batches(own)
                own = []
            own.append(batch.slice(start, end - start))
            last = places[start]
    if own:
        yield pa.Table.from_batches(own)


@dataclass(frozen=True)
class LanguageModel:
    """``counts``: ``word`` and ``n`` of all words. ``steps`` and ``counted``: by slice, packs of the steps
    in training texts, and of the arcs whose words have several slices."""

    counts: DataFrame
    steps: DataFrame
    counted: DataFrame
    tokens: int
    distinct: int
    discount: float
    least: float
    vocabulary: Broadcast

    def chance(self, n: Column) -> Column:
        """Probability of a word seen ``n`` times, from the root; unseen words share one arc."""
        return F.when(n > 0, (n - self.discount) / float(max(self.tokens, 1))).otherwise(_unseen(self.tokens, self.distinct, self.discount))

    @cached_property
    def automaton(self) -> Automaton:
        """The part of the automaton whose runs are frequent, in memory."""
        vocabulary, discount, least = self.vocabulary, self.discount, self.least

        def list_arcs(packs: pa.Table) -> pa.Table:
            words = vocabulary.value
            found, weights = [np.zeros((0, 4), np.uint64)], [np.zeros((0, 2))]
            steps, followed = _follow(packs, words, discount)
            chance = words.chances[words.listed(steps[-2])]
            for length, f in enumerate(followed):
                chance = f.own + f.failure * chance
                for kind, key, often in ((0, f.run, f.taken), (1, f.state, f.left)):
                    rows = np.flatnonzero((often >= least) & (often > 0))
                    rows = rows[np.unique(key[rows], return_index=True)[1]]
                    found.append(np.stack([np.full(len(rows), 2 * length + kind, np.uint64), f.state[rows], key[rows], steps[-2][rows]], 1))
                    weights.append(np.stack([chance[rows], f.failure[rows]], 1))
            columns = [*np.concatenate(found).view(np.int64).T, *np.concatenate(weights).T]
            return pa.table(dict(zip(("kind", "state", "run", "word", "chance", "failure"), map(np.ascontiguousarray, columns))))

        schema = "kind long, state long, run long, word long, chance double, failure double"
        steps = self.steps.unionByName(self.counted, allowMissingColumns=True)
        listed = steps.groupBy("slice").applyInArrow(list_arcs, schema).dropDuplicates(["kind", "run"]).toArrow()
        kind, state, run, word, chance, failure = (c.to_numpy() for c in listed.columns)
        state, run = state.view(np.uint64), run.view(np.uint64)
        words = vocabulary.value
        row_of = np.zeros(len(words.counts), np.int64)
        row_of[words.numbers.astype(np.int64)] = np.arange(len(words.hashes))
        automaton = Automaton(words.hashes, [], [np.log10(words.chances[words.numbers.astype(np.int64)])], [])
        keys = mix(words.numbers)
        for length in range(words.order):
            left = np.flatnonzero(kind == 2 * length + 1)
            automaton.failures.append(np.log10(pd.Series(failure[left], run[left]).reindex(keys, fill_value=1).to_numpy()))
            if length + 1 < words.order:
                own = np.flatnonzero(kind == 2 * length)
                by_key = np.argsort(keys)
                arcs = by_key[np.searchsorted(keys, state[own], sorter=by_key)] * len(words.hashes) + row_of[word[own]]
                own, arcs = own[np.argsort(arcs)], np.sort(arcs)
                automaton.arcs.append(arcs)
                automaton.weights.append(np.log10(chance[own]))
                keys = run[own]
        return automaton


def _unseen(tokens: int, distinct: int, discount: float) -> float:
    return max(discount * distinct, 0.5) / max(tokens, 1)


def learn_model(
    docs: DataFrame, text: str = "text", order: int = 3, frequent: float = 2.5e-7, slice_tokens: int = SLICE_TOKENS
) -> LanguageModel:
    """Learn from every row of ``docs``; a NULL text is an empty one.

    Words are counted at once, longer runs whenever texts are scored.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for piece in pieces(batch, text):
                hashes, places, _ = _tokens(piece.column(text))
                found.append(np.unique(hashes[places > 0], return_counts=True))
            words, row = np.unique(np.concatenate([f[0] for f in found]), return_inverse=True)
            n = np.bincount(row, np.concatenate([f[1] for f in found])).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])

    texts = docs.select(text)
    counts = stored(texts.mapInArrow(releasing(count_words), "word long, n long").groupBy("word").agg(F.sum("n").alias("n")))
    tokens, distinct, once, twice = counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)
    ).first()
    discount = once / (once + 2 * twice) if once and twice else 0.5
    least = frequent * tokens

    listed = counts.where((F.col("n") >= min(least, slice_tokens)) | (F.col("word") == int(END))).toArrow()
    if not listed.num_rows:
        listed = pa.table({"word": [int(END)], "n": [0]})
    hashes, n = listed.column("word").to_numpy().view(np.uint64), listed.column("n").to_numpy()
    rows = np.lexsort((hashes, -n))
    hashes, n = hashes[rows], np.concatenate([[0], n[rows]])
    chances = np.where(n > 0, (n - discount) / max(tokens, 1), _unseen(tokens, distinct, discount))
    spread = (n // slice_tokens + 1).astype(np.uint64)
    slices = tokens // slice_tokens + 1
    first = (np.cumsum(spread) - spread) % np.uint64(slices)
    by_hash = np.argsort(hashes)
    numbers = (by_hash + 1).astype(np.uint64)
    vocabulary = docs.sparkSession.sparkContext.broadcast(
        Vocabulary(hashes[by_hash], numbers, n, chances, spread, first, slices, order)
    )

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary.value
        for batch in batches:
            for piece in pieces(batch, text, PACK_BYTES):
                hashes, places, _ = _tokens(piece.column(text))
                steps = words.steps(words.number(hashes), places)
                yield _batch(words.packs(steps, np.full(len(steps[0]), LEARNED)), "steps")

    steps = texts.mapInArrow(releasing(learn), "slice int, size int, steps binary")
    counted = docs.sparkSession.createDataFrame([], "slice int, size int, counted binary")
    if (spread > 1).any():
        counted = _count_followers(texts, text, vocabulary)
    return LanguageModel(counts, steps, counted, tokens, distinct, discount, least, vocabulary)


def _batch(packs: Iterator[tuple[int, int, bytes]], name: str) -> pa.RecordBatch:
    places, sizes, packed = zip(*packs) if (packs := list(packs)) else ((), (), ())
    arrays = [pa.array(places, pa.int32()), pa.array(sizes, pa.int32()), pa.array(packed, pa.binary())]
    return pa.RecordBatch.from_arrays(arrays, ["slice", "size", name])


def _count_followers(texts: DataFrame, text: str, vocabulary: Broadcast) -> DataFrame:
    """How often each word follows those that have several slices, packed for every slice of theirs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary.value
        for batch in batches:
            for piece in pieces(batch, text, PACK_BYTES):
                hashes, places, _ = _tokens(piece.column(text))
                last, *_, word = words.steps(words.number(hashes), places)
                pairs = np.stack([last, word])[:, words.spread[words.listed(last)] > 1]
                pairs = _summed(np.concatenate([pairs, np.ones((1, pairs.shape[1]), np.uint64)]))
                part = mix(pairs[1]) % np.uint64(PAIR_PARTS)
                rows = np.argsort(part)
                part, pairs = part[rows], pairs[:, rows]
                yield _batch(((int(part[a]), b - a, _pack(pairs[:, a:b])) for a, b in _stretches(part)), "counted")

    def copy(table: pa.Table) -> pa.Table:
        words = vocabulary.value
        pairs = _summed(np.concatenate(list(_packs_in(table, "counted", 3)), axis=1))
        pairs = pairs[:, np.argsort(pairs[0])]
        packs = []
        for start, end in _stretches(pairs[0]):
            word, pack = int(pairs[0, start]), _pack(pairs[:, start:end])
            first, spread = int(words.first[word]), int(words.spread[word])
            packs += [((first + part) % words.slices, end - start, pack) for part in range(spread)]
        return pa.Table.from_batches([_batch(iter(packs), "counted")])

    schema = "slice int, size int, counted binary"
    return texts.mapInArrow(releasing(count), schema).groupBy("slice").applyInArrow(copy, schema)


def _summed(pairs: np.ndarray) -> np.ndarray:
    """Each pair of words once, with the sum of its counts in the third row."""
    _, run, _ = next(_keys([pairs[0], pairs[1]]))
    at, runs = pd.factorize(run)
    first = np.zeros(len(runs), np.int64)
    first[at] = np.arange(len(at))
    return np.stack([pairs[0][first], pairs[1][first], np.bincount(at, pairs[2], len(runs)).astype(np.uint64)])


def score_texts(
    docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text", learned: Column | None = None
) -> DataFrame:
    """log10 probabilities of each whole text under the model; one row per document.

    Columns: ``key``, ``n_tokens`` (words and one end), ``n_known`` (tokens seen in
    training), ``base_score`` (each token on its own, half a count added to every
    known word and to the unknown one) and ``score`` (the automaton's). A NULL
    text is an empty one, which still ends.

    If ``docs`` contain all texts that the model was learned from, ``learned`` may
    tell which they are; they are then read once for both.
    """
    vocabulary, discount = model.vocabulary, model.discount

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary.value
        for batch in batches:
            for piece in pieces(batch, text, PACK_BYTES):
                hashes, places, bounds = _tokens(piece.column(text))
                numbers = words.number(hashes)
                listed = words.listed(numbers)
                counted, n = places > 0, np.where(places > 0, words.counts[listed], 0)
                base = np.where(counted & (listed > 0), np.log10(n + 0.5), 0)
                tokens, known, base = (np.add.reduceat(x, bounds[:-1], dtype=float) for x in (counted, n > 0, base))
                row = piece.column("row").to_numpy()
                texts = [pa.array((row % words.slices).astype(np.int32)), piece.column("row"), piece.column("id")]
                yield _filled(dict(zip(("slice", "row", "id", "tokens", "known", "base"), [*texts, *map(pa.array, (tokens, known, base))])), fields)
                marks = 2 * row + piece.column("learned").to_numpy(zero_copy_only=False)
                marks = np.repeat(marks, np.diff(bounds) - 1).view(np.uint64)
                packs = _batch(words.packs(words.steps(numbers, places), marks), "steps")
                yield _filled(dict(zip(packs.schema.names, packs.columns)), fields)

    def score(packs: pa.Table) -> tuple[tuple[np.ndarray, np.ndarray], pa.RecordBatch]:
        """Sums by text over a slice's steps to frequent words, and its steps to rare words."""
        words = vocabulary.value
        steps, followed = _follow(packs, words, discount)
        own, failure = np.zeros(steps.shape[1]), np.ones(steps.shape[1])
        for f in followed:
            own, failure = f.own + f.failure * own, f.failure * failure
            # The next states are looked up without these in memory.
            del f
        scored, listed = steps[-1] != LEARNED, words.listed(steps[-2])
        row = (steps[-1] >> np.uint64(1)).view(np.int64)
        common, rare = np.flatnonzero(scored & (listed > 0)), np.flatnonzero(scored & (listed == 0))
        sums = _sums(row[common], np.log10(own[common] + failure[common] * words.chances[listed[common]]))
        columns = {"row": row[rare], "word": steps[-2][rare].view(np.int64), "own": own[rare], "failure": failure[rare]}
        return sums, _filled({name: pa.array(c) for name, c in columns.items()}, results)

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(0, np.int64), np.zeros(0)
        for table in _by_slice(batches):
            for batch in table.filter(table.column("row").is_valid()).select(list(texts)).to_batches():
                yield _filled(dict(zip(texts, batch.columns)), results)
            sums, rare = score(table.filter(table.column("size").is_valid()).select(["size", "steps", "counted"]))
            yield rare
            held = _sums(*map(np.concatenate, zip(held, sums)))
            if len(held[0]) > HELD_SUMS:
                yield _filled({"row": pa.array(held[0]), "value": pa.array(held[1])}, results)
                held = np.zeros(0, np.int64), np.zeros(0)
            release()
        yield _filled({"row": pa.array(held[0]), "value": pa.array(held[1])}, results)

    known = F.lit(False) if learned is None else F.coalesce(learned, F.lit(False))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("id"), F.col(text), known.alias("learned"))
    types = to_arrow_schema(rows.select("row", "id").schema)
    sums = {name: pa.float64() for name in ("tokens", "known", "base")}
    texts = {"row": pa.int64(), "id": types.field("id").type, **sums}
    fields = {"slice": pa.int32(), "size": pa.int32(), "steps": pa.binary(), **texts}
    results = {**texts, "value": pa.float64(), "word": pa.int64(), "own": pa.float64(), "failure": pa.float64()}
    steps = rows.mapInArrow(releasing(read), _spark_schema(fields)).unionByName(model.counted, allowMissingColumns=True)
    if learned is None:
        steps = steps.unionByName(model.steps, allowMissingColumns=True)
    # Slices come one after the other, so that a task holds only one of them in memory.
    sliced = steps.repartition((F.col("slice") / GROUPED).cast("int")).sortWithinPartitions("slice")
    found = written(sliced.mapInArrow(releasing(follow), _spark_schema(results)), "steps")

    n = F.coalesce("n", F.lit(0))
    rare = found.where(F.col("word").isNotNull()).join(model.counts, "word", "left").select(
        "row",
        (n > 0).cast("double").alias("known"),
        F.log10(n + 0.5).alias("base"),
        F.log10(F.col("own") + F.col("failure") * model.chance(n)).alias("value"),
    )
    total = float(np.log10(model.tokens + 0.5 * (model.distinct + 1)))
    whole = found.where(F.col("word").isNull()).drop("word", "own", "failure").unionByName(rare, allowMissingColumns=True)
    return (
        whole.groupBy("row")
        .agg(F.first("id", ignorenulls=True).alias("id"), *(F.sum(name).alias(name) for name in ("tokens", "known", "base", "value")))
        .select(
            F.col("id").alias(key),
            F.col("tokens").cast("long").alias("n_tokens"),
            F.col("known").cast("long").alias("n_known"),
            (F.col("base") - F.col("tokens") * total).alias("base_score"),
            F.col("value").alias("score"),
        )
    )


def _sums(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row once, in order, and the sum of its values."""
    at, rows = pd.factorize(rows)
    order = np.argsort(rows)
    return rows[order], np.bincount(at, values, len(rows))[order]


def _filled(columns: dict[str, pa.Array], fields: dict[str, pa.DataType]) -> pa.RecordBatch:
    """A batch of all ``fields``, NULL where no column is given."""
    size = len(next(iter(columns.values())))
    return pa.RecordBatch.from_arrays([columns[f] if f in columns else pa.nulls(size, t) for f, t in fields.items()], list(fields))


def _spark_schema(fields: dict[str, pa.DataType]) -> StructType:
    return from_arrow_schema(pa.schema(list(fields.items())))
