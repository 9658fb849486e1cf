"""Secret scan, clustering and run detection against brute force, on small rows made up for these tests."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridelake.llm import periodic_runs, queries, secret_scan
from ridelake.llm.centroids import cluster_vectors
from ridelake.llm.secret_scan import find_secrets, highest_entropy

SCHEMA = "doc_id long, text string, spans string, start long"
HEX = "0123456789abcdef"
BASE64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"


def frame(spark, texts):
    return spark.createDataFrame([(i, text, "extra", 1) for i, text in enumerate(texts)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def texts():
    """Made-up credentials among invented words, and odd rows. No secret here is real."""
    rng = random.Random(3)

    def drawn(letters, n):
        return "".join(rng.choices(letters, k=n))

    pieces = ["Token", "password", "api_key", "APIKEY", "secret", "=", ": ", '"', "' : '", " ", "é", "日本", "bead", "AKIA", "\n", "==", "."]
    mixed = [
        "".join(rng.choice([rng.choice(pieces), drawn(HEX, rng.randint(1, 20)), drawn(BASE64[:26] + "0123", rng.randint(1, 20))]) for _ in range(40))
        for _ in range(60)
    ]
    many = " ".join(f"token={drawn(BASE64, 14)}" for _ in range(700))
    odd = [None, "", " ", "x" * 3000, "password: token: abcdefghijklmnop", f"AKIA{drawn(BASE64[:26], 16)}", many, many]
    return mixed + odd + [f"see {drawn(BASE64[:62], 40)} there", drawn(HEX, 5000)]


def known_spans(text):
    text = text or ""
    found = []
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    found += [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return [(("assign", "access", "hex")[kind], start, end) for start, kind, end in sorted(found)]


def entropy(string, window=secret_scan.WINDOW):
    counts = [Counter(string[i : i + window]).values() for i in range(len(string) - window + 1)]
    return max(-sum(n / window * math.log2(n / window) for n in c) for c in counts)


def random_spans(text):
    found = []
    for rank, kind in enumerate(secret_scan.CLASSES):
        for m in re.finditer(f"[{kind.characters}]{{{secret_scan.WINDOW},}}", text or ""):
            harmless = any(re.search(pattern, m[0]) for pattern in secret_scan.ALLOWED)
            if not harmless and entropy(m[0]) >= kind.bits:
                found.append((m.start(), rank, m.end(), kind.kind))
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


def test_spans_are_those_of_a_plain_search(spark, texts):
    found = {r["doc_id"]: r["spans"] for r in find_secrets(frame(spark, texts)).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        assert [(s["kind"], s["start"], s["end"]) for s in found[i] if s["known"]] == known_spans(text)
        assert [(s["kind"], s["start"], s["end"]) for s in found[i] if not s["known"]] == random_spans(text)
    assert sum(map(bool, map(random_spans, texts))) > 3
    assert find_secrets(frame(spark, texts).limit(0)).count() == 0


def test_entropy_of_the_best_window(spark):
    rng = random.Random(9)
    strings = ["".join(rng.choices(BASE64[: rng.randint(1, 64)], k=rng.randint(20, 90))) for _ in range(50)]
    rows = spark.createDataFrame([(s,) for s in strings], "s string").select("s", highest_entropy(F.col("s")))
    for string, bits in rows.collect():
        assert math.isclose(bits, entropy(string), abs_tol=1e-5)


def test_allowed_strings_hide_no_known_form(spark):
    # Made-up values: a public checksum, and an example key in a known form.
    rows = frame(spark, ["sha512-Zq3vXk81LmPw0Tn5Rb7Yd2Hc", "token=ExampleZq3vXk81LmPw0Tn5Rb"])
    found = dict(find_secrets(rows).select("doc_id", "spans.kind").collect())
    assert found == {0: [], 1: ["assign"]}


def plain_clusters(vectors, clusters=8, rounds=10):
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in vectors if v and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted(kept, key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))[:clusters]
    centroids = [v for _, v in first]

    def assign():
        near = []
        for _, v in kept:
            near.append(min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids)))
        return near

    for _ in range(rounds):
        near = assign()
        for k in range(len(centroids)):
            own = [v for (_, v), (_, to) in zip(kept, near) if to == k]
            if own:
                centroids[k] = [sum(x) // len(own) for x in zip(*own)]
    return [(i, k, d) for (i, _), (d, k) in zip(kept, assign())], centroids


@pytest.mark.parametrize("size", [0, 1, 5, 200])
def test_clusters_equal_plain_k_means(spark, size):
    rng = np.random.default_rng(size)
    centres = rng.normal(size=(6, 64))
    vectors = [(i, (centres[i % 6] + rng.normal(size=64) * 0.3).tolist()) for i in range(size)]
    # Ties, repeated vectors, and vectors that take no part.
    vectors += vectors[:20] + [(900 + i, vectors[0][1]) for i in range(5) if size]
    odd = [None, [], [1.0] * 63, [1.0] * 65, [math.nan] * 64, [math.inf] + [0.0] * 63, [None] + [0.0] * 63]
    rows = [(i, v, "extra") for i, v in vectors + [(1000 + n, v) for n, v in enumerate(odd)]]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, cluster string").repartition(3)
    assigned, centroids = cluster_vectors(table)
    want, final = plain_clusters(vectors)
    assert sorted(tuple(r) for r in assigned.collect()) == sorted(want)
    found = sorted(centroids.collect())
    assert [r["centroid"] for r in found] == final
    for k, r in enumerate(found):
        own = [d for _, to, d in want if to == k]
        assert (r["members"], r["inertia"]) == (len(own), sum(own))


def plain_runs(words, least=12):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at + period - start >= max(least, 2 * period):
                found.setdefault((start, at + period - start), period)
            at += 1
    return sorted((start, length, period) for (start, length), period in found.items())


def collapsed(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def repeating(rng):
    words = [f"w{rng.randrange(rng.choice([2, 3, 30]))}" for _ in range(rng.randint(1, 150))]
    start, period = rng.randrange(len(words)), rng.randint(1, 40)
    for i in range(start + period, len(words)):
        if rng.random() < 0.99:
            words[i] = words[i - period]
    return rng.choice([" ", "\t", " \n "]).join(words)


def test_runs_are_those_of_a_plain_search(spark):
    rng = random.Random(11)
    texts = [repeating(rng) for _ in range(300)]
    texts += [None, "", " \n", "a", "na " * 5000, "na " * 11, "na " * 12, "x" * 4000, " ".join("ab" * 3 + "c" + "ab" * 3), "é è é è é è é è é è é è é"]
    docs = frame(spark, texts + texts[:5])
    found = {r["doc_id"]: r for r in periodic_runs.periodic_runs(docs).collect()}
    assert len(found) == len(texts) + 5
    digests = {r["doc_id"]: r for r in queries.run_digests(docs).collect()}
    for i, text in enumerate(texts + texts[:5]):
        words = re.findall("[^\x20\x09-\x0d]+", text or "")
        runs = plain_runs(words) if len(words) < 1000 else [(0, 5000, 1)]
        assert [tuple(r) for r in found[i]["runs"]] == runs
        assert found[i]["collapsed_text"] == collapsed(words, runs)
        start, length, period = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None, None, None))
        lines = "".join(f"{a},{b},{c}\n" for a, b, c in runs)
        assert tuple(digests[i]) == (
            i, len(runs), start, length, period, length and length * 1000 // period,
            hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(collapsed(words, runs).encode()).hexdigest(),
        )
    assert periodic_runs.periodic_runs(docs.limit(0)).count() == 0


def test_differences_are_exact():
    rng = np.random.default_rng(2)
    blocks, windows = (rng.integers(0, 1 << 12, (7, n)).astype(np.uint64) for n in (8, 64))
    want = [[int(((b.astype(int) - w[i : i + 8].astype(int)) ** 2).sum()) for i in range(57)] for b, w in zip(blocks, windows)]
    assert periodic_runs.differences(blocks, windows).tolist() == want
