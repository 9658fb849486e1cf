"""Corpus operators against brute force, on small documents made up for these tests."""

import hashlib
import math
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ridelake.llm import fingerprints, lm_scoring, piece_lattice, source_mixing
from ridelake.llm.components import connected_components
from ridelake.llm.exact_dedup import exact_duplicates
from ridelake.llm.language_id import identify_language, learn_languages
from ridelake.llm.license_scan import scan_licenses
from ridelake.llm.sharding import shard_of, shuffle_into_shards, write_shards
from ridelake.llm.storage import checkpoint_folder, kept_documents
from ridelake.llm.substring_dedup import remove_repeated_passages

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, row string"
SYLLABLES = {"en": ["the", "ing", "and", "sh", "ou", "er"], "es": ["ción", "ar", "os", "que", "ll", "ñu"]}


def invented(rng, lang, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    """Invented prose in two languages, with copies, near copies, a shared passage and odd rows."""
    rng = random.Random(7)
    texts = [invented(rng, lang, rng.randint(30, 200)) for lang in ("en", "es") * 25]
    passage = invented(rng, "en", 60)
    words = texts[2].split()
    words[len(words) // 2] = "changed"
    texts += [texts[0], texts[0].upper(), " ".join(words), f"{texts[4]} {passage}", f"{passage}\n{texts[6]}"]
    texts += ["Released under the MIT License.\tAll rights reserved. all RIGHTS reserved", "Licensed under CC BY-NC 4.0."]
    texts += [None, "", " \n ", "12 !?", "é", "x" * 5000, "word " * 3000, "日本語 text\x00 end"]
    return [(i, t, ("en", "es")[i % 2] if i < 50 else None, f"s{i % 3}" if i % 7 else None, 0, 1.0, "extra") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3, "doc_id")


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def words_of(text):
    return re.findall("[^\x20\x09-\x0d]+", text or "")


def by_id(df):
    found = {r["doc_id"]: r for r in df.collect()}
    assert len(found) == df.count()
    return found


def test_language_is_found_in_held_out_texts(docs, nothing, rows):
    trees = learn_languages(docs.where("doc_id % 5 != 0"))
    found = by_id(identify_language(docs, trees).select("row.doc_id", "lang_pred", "score"))
    assert all(found[i]["lang_pred"] == ("en", "es")[i % 2] for i in range(50))
    assert all(0 <= r["score"] <= 1 for r in found.values())
    assert {i for i, r in found.items() if r["lang_pred"] == "und"} == {r[0] for r in rows if not re.search(r"[^\W\d_]", r[1] or "")}
    assert learn_languages(nothing) is None
    assert {r[0] for r in identify_language(docs, None).select("lang_pred").collect()} == {"und"}


def test_every_label_is_learned(spark):
    # Made-up languages, each with three letters of its own.
    rng = random.Random(5)
    texts = [(n, "".join(rng.choices([chr(0x4E00 + 3 * n + k) for k in range(3)], k=40))) for n in range(80) for _ in range(3)]
    rows = [(i, text, f"l{n:02}") for i, (n, text) in enumerate(texts)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = identify_language(labelled, learn_languages(labelled))
    assert found.where("lang_pred != row.lang OR bits_per_byte >= 8").count() == 0


def test_code_lengths_are_those_of_the_context_tree():
    import numpy as np
    import pyarrow as pa

    from ridelake.llm.language_id import ContextTrees, _grams

    grams, _ = _grams(pa.array(["abab"]), 1)
    seen, times = np.unique(grams, return_counts=True)
    tree = ContextTrees.learn(["x"], 1, np.zeros(len(seen), int), seen, times)
    # After a space: a (1 of 1, one kind); after a: b twice; after b: a once. Escapes count the kinds.
    bits, size = tree.code_lengths(pa.array(["abb"]))
    new = math.log2(2 / 1) + math.log2((4 + 2) / 2)
    assert size[0] == 3 and math.isclose(bits[0, 0], math.log2(2) + math.log2(3 / 2) + new, rel_tol=1e-5)


def test_equal_texts_keep_the_largest_id(docs, nothing, rows):
    groups = {}
    for i, text, *_ in rows:
        groups.setdefault(lower(text), []).append(i)
    for frequent in (0.001, 0.5):
        found = by_id(exact_duplicates(docs, frequent=frequent))
        for text, ids in groups.items():
            for i in ids:
                want = (max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
                assert tuple(found[i][1:5]) == want
    assert kept_documents(docs, exact_duplicates(docs)).count() == len(groups)
    assert exact_duplicates(nothing).count() == 0


def test_repeated_windows_are_removed(docs, nothing, rows):
    seen, found = set(), by_id(remove_repeated_passages(docs))
    for i, text, *_ in rows:
        words = words_of(text)
        kept = [True] * len(words)
        for at in range(len(words) - 19):
            window = tuple(words[at : at + 20])
            if window in seen:
                kept[at : at + 20] = [False] * 20
            seen.add(window)
        assert tuple(found[i])[1:] == (len(words), kept.count(False), " ".join(w for w, k in zip(words, kept) if k))
    assert remove_repeated_passages(nothing).count() == 0


def shingles(text):
    words = words_of(lower(text))
    return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))


def test_components_follow_long_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_mix_meets_the_targets(docs, nothing, rows):
    sizes = Counter()
    for _, text, _, source, *_ in rows:
        sizes[source] += len(words_of(text))
    order = sorted((s for s in sizes if s), key=str) + [None]
    weight = dict(zip(order, [5, 2, 1, 5]))
    left, target, free = 1.5 * sum(sizes.values()), {}, set(order)
    while free:
        level = left / sum(weight[s] for s in free)
        full = {s for s in free if weight[s] * level > 2 * sizes[s]}
        for s in full or free:
            target[s] = 2 * sizes[s] if full else weight[s] * level
        left -= sum(target[s] for s in full)
        free = free - full if full else set()
    mixed = source_mixing.mix_sources(docs, carry=["doc_id", "source"]).select("row.*", "size", "target", "taken", "shards")
    found, taken = mixed.collect(), Counter()
    assert len(found) == len(rows)
    again = source_mixing.mix_sources(docs.repartition(5), carry=["doc_id"]).select("row.doc_id", "taken").collect()
    assert sorted(again) == sorted((r["doc_id"], r["taken"]) for r in found)
    for r in found:
        assert math.isclose(r["target"], target[r["source"]]) and 0 <= r["taken"] <= 2 * r["size"]
        taken[r["source"]] += r["taken"]
    assert all(abs(taken[s] - target[s]) <= 1 for s in order)
    assert source_mixing.mixed_documents(source_mixing.mix_sources(docs)).columns == docs.columns
    assert source_mixing.mix_sources(nothing).count() == 0


def test_documents_without_words_share_blocks_with_others(spark):
    texts = [(i, "one two three" if i % 3 else None, f"s{i % 4}") for i in range(300)]
    mixed = source_mixing.mix_sources(spark.createDataFrame(texts, "doc_id long, text string, source string"), blocks=4)
    found = mixed.groupBy("row.source").agg(F.sum("taken").alias("taken"), F.max("target").alias("target")).collect()
    assert len(found) == 4 and all(abs(r["taken"] - r["target"]) <= 1 for r in found)


def test_draws_are_split_evenly_and_once(spark):
    draws = spark.range(100).select((F.col("id") % 3).cast("string").alias("source"), F.col("id").alias("block"), F.lit(1).alias("copy"))
    split = source_mixing.split_among_shards(draws, 6, 0).collect()
    assert len({(r["source"], r["block"]) for r in split}) == 100
    assert set(Counter(r["shard"] for r in split).values()) <= {16, 17}


def test_licence_phrases_are_all_found(docs, nothing, rows):
    found = by_id(scan_licenses(docs))
    phrases = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}
    for i, text, *_ in rows:
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower(text))
        places = [
            (at, label)
            for label, phrase in phrases.items()
            for at in range(len(words))
            if words[at : at + len(phrase.split())] == phrase.split()
        ]
        r = found[i]
        assert (r["n_words"], r["n_base"]) == (len(words), len(places))
        assert r["base_labels"] == ",".join(sorted({label for _, label in places}))
        assert (r["first_word"], r["last_word"]) == ((min(places)[0], max(places)[0]) if places else (None, None))
    assert found[55]["labels"] == "mit,reserved" and found[56]["labels"] == "cc-by,cc-by-nc"
    assert scan_licenses(nothing).count() == 0


def test_fingerprints_estimate_likeness(docs, nothing, rows):
    found = by_id(fingerprints.fingerprint_edits(docs))
    texts = [text or "" for _, text, *_ in rows]
    for i, text in enumerate(texts):
        quarter, following = len(text) // 4, texts[(i + 1) % len(texts)]
        edited = text[: len(text) - quarter] + following[:quarter]
        assert found[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
    assert found[0]["fingerprint"] == found[50]["fingerprint"] != found[1]["fingerprint"]
    assert sum(found[i]["near_edited"] > found[i]["near_next"] for i in range(50)) == 50
    whole, part = (fingerprints.decode(x) for x in map(fingerprints.encode, fingerprints.sketches([" ".join(texts[:20]), texts[5]])))
    assert fingerprints.containment(part, whole) > 0.9 > fingerprints.containment(whole, part)
    assert fingerprints.fingerprint_edits(nothing).count() == 0


@pytest.mark.parametrize("frequent", [2.5e-7, 0.01])
def test_scores_match_counts(docs, rows, frequent):
    train = docs.where("doc_id % 4 != 1")
    model = lm_scoring.learn_model(train, frequent=frequent)
    tokens = {i: [*words_of(lower(text)), None] for i, text, *_ in rows}
    counts = Counter(w for i, own in tokens.items() if i % 4 != 1 for w in own)
    total = sum(counts.values())
    found = by_id(lm_scoring.score_texts(docs, model))
    assert (model.tokens, model.distinct) == (total, len(counts))
    for i, own in tokens.items():
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in own)
        assert (found[i]["n_tokens"], found[i]["n_known"]) == (len(own), sum(counts[w] > 0 for w in own))
        assert math.isclose(found[i]["base_score"], base, abs_tol=1e-6)
    held_out = [found[i] for i in range(1, 50, 4)]
    assert sum(r["score"] for r in held_out) > sum(r["base_score"] for r in held_out)


@pytest.mark.parametrize("frequent", [2.5e-7, 0.001, 0.01, 1])
def test_scores_count_every_run_of_words(docs, rows, frequent):
    tokens = {i: [None, *words_of(lower(text)), None] for i, text, *_ in rows}
    runs = Counter(
        tuple(own[end - length : end])
        for i, own in tokens.items()
        if i % 4 != 1
        for length in (1, 2, 3)
        for end in range(max(length, 2), len(own) + 1)
    )
    followers = Counter(run[:-1] for run in runs)
    model = lm_scoring.learn_model(docs.where("doc_id % 4 != 1"), frequent=frequent)

    def chance(run):
        if len(run) == 1:
            return (runs[run] - model.discount if runs[run] else model.discount * model.distinct) / model.tokens
        history, shorter = run[:-1], chance(run[1:])
        if not followers[history]:
            return shorter
        return (max(runs[run] - model.discount, 0) + model.discount * followers[history] * shorter) / runs[history]

    found = by_id(lm_scoring.score_texts(docs, model))
    for i, own in tokens.items():
        score = sum(math.log10(chance(tuple(own[max(end - 3, 0) : end]))) for end in range(2, len(own) + 1))
        assert math.isclose(found[i]["score"], score, rel_tol=1e-9, abs_tol=1e-6), i


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_scores_do_not_depend_on_slices(docs, order):
    learned = F.col("doc_id") % 4 != 1
    whole = by_id(lm_scoring.score_texts(docs, lm_scoring.learn_model(docs.where(learned), order=order)))
    # Many words occur more than 40 times, so their states are dealt over several slices.
    sliced = lm_scoring.learn_model(docs.where(learned), order=order, slice_tokens=40)
    for found in (lm_scoring.score_texts(docs, sliced), lm_scoring.score_texts(docs, sliced, learned=learned)):
        found = by_id(found)
        assert found.keys() == whole.keys()
        assert all(math.isclose(found[i]["score"], whole[i]["score"], rel_tol=1e-9, abs_tol=1e-6) for i in whole)


def test_slices_of_a_model_are_about_equally_large(spark):
    """A task holds one slice in memory, so frequent words must not meet in the same one."""
    rng = random.Random(5)
    # Made-up words, some of which are about as frequent as a slice is large.
    words, weights = [f"w{i}" for i in range(2000)], [1 / (i + 3) for i in range(2000)]
    docs = spark.createDataFrame([(" ".join(rng.choices(words, weights, k=400)),) for _ in range(300)], "text string")
    model = lm_scoring.learn_model(docs, slice_tokens=2000)
    sizes = [r["n"] for r in model.steps.groupBy("slice").agg(F.sum("size").alias("n")).collect()]
    assert sum(sizes) == model.tokens and max(sizes) < 2 * 2000


def test_slices_are_read_one_after_the_other():
    import pyarrow as pa

    batches = [pa.record_batch({"slice": pa.array(own, pa.int32()), "at": own}) for own in ([0, 0, 1], [1], [1, 3], [4, 4])]
    assert [t.column("at").to_pylist() for t in lm_scoring._by_slice(iter(batches))] == [[0, 0], [1, 1, 1], [3], [4, 4]]


def test_scoring_takes_little_disk(spark):
    """Shuffled and stored files stay below four times the texts, though most runs of three words occur once."""
    rng = random.Random(3)
    words = [invented(rng, "en", 1) + str(i) for i in range(20000)]
    weights = [1 / (i + 3) for i in range(len(words))]
    texts = [(i, " ".join(rng.choices(words, weights, k=200))) for i in range(3000)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(2)
    manager = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def disk():
        folders = [f.getPath() for f in manager.localDirs()] + [spark.sparkContext.getCheckpointDir().removeprefix("file:")]
        return sum(os.path.getsize(os.path.join(at, name)) for f in folders for at, _, names in os.walk(f) for name in names)

    checkpoint_folder(spark)
    before = disk()
    assert lm_scoring.score_texts(docs, lm_scoring.learn_model(docs)).count() == len(texts)
    assert disk() - before < 4 * sum(len(text) for _, text in texts)


def test_a_model_of_no_texts_scores_texts(docs, nothing, rows):
    model = lm_scoring.learn_model(nothing)
    assert all(r["score"] < 0 for r in by_id(lm_scoring.score_texts(docs, model)).values())
    assert lm_scoring.score_texts(nothing, model).count() == 0


def test_arcs_of_a_state_add_up_to_one(docs):
    import numpy as np

    model = lm_scoring.learn_model(docs)
    a = model.automaton
    state = int(np.searchsorted(a.words, lm_scoring.END))
    own = a.arcs[0] // len(a.words) == state
    unseen = model.discount * model.distinct / model.tokens
    follow = a.arcs[0][own] % len(a.words)
    rest = (10 ** a.weights[0]).sum() - (10 ** a.weights[0][follow]).sum() + unseen
    assert math.isclose((10 ** a.weights[1][own]).sum() + 10 ** a.failures[0][state] * rest, 1, rel_tol=1e-6)


def test_shards_hold_every_record_once(spark, docs, nothing, rows, tmp_path):
    shuffled = shuffle_into_shards(docs, shards=3, bucket_bytes=2000)
    found = shuffled.select("row.doc_id", "shard", "slot", shard_of("row.doc_id", 4).alias("grown")).collect()
    assert sorted(r["doc_id"] for r in found) == [r[0] for r in rows]
    for shard in range(3):
        slots = sorted(r["slot"] for r in found if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert all(r["grown"] in (r["shard"], 3) for r in found)
    again = shuffle_into_shards(docs.repartition(5), shards=3, bucket_bytes=2000).select("row.doc_id", "shard", "slot")
    assert {tuple(r) for r in again.collect()} == {tuple(r[:3]) for r in found}
    write_shards(shuffled, str(tmp_path / "shards"))
    assert spark.read.parquet(str(tmp_path / "shards")).count() == len(rows)
    assert shuffle_into_shards(nothing).count() == 0


def test_pieces_are_those_of_the_library(docs, nothing, rows):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], piece_lattice.MODEL))
    table = piece_lattice.PieceTable.load()
    found = by_id(piece_lattice.encode_and_decode(docs, table))
    for i, text, *_ in rows:
        assert found[i]["round_trip"], i
        assert found[i]["ids"] == library.encode(text or ""), i
    encoded = piece_lattice.encode_pieces(docs, table)
    decoded = piece_lattice.decode_pieces(encoded, table).select("row.doc_id", "decoded")
    assert {i: r["decoded"] for i, r in by_id(decoded).items()} == {i: text or "" for i, text, *_ in rows}
    assert piece_lattice.encode_and_decode(nothing, table).count() == 0


def test_pipeline_stages_keep_clean_documents(spark, docs, tmp_path):
    import corpus_pipeline

    docs.write.parquet(str(tmp_path / "documents.parquet"))
    current = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:3]:
        after = stage(spark, current, str(tmp_path))
        assert after.columns == docs.columns
        current = after
    kept = {r["doc_id"] for r in current.select("doc_id").collect()}
    assert set(range(3, 50)) <= kept and len(kept & {0, 50, 51}) == 1 and len(kept & {57, 58, 59, 60}) == 0
    assert corpus_pipeline.run(spark, str(tmp_path)).columns == ["doc_id", "ids", "n_pieces", "round_trip"]
