"""Importance resampling against sums over features one by one."""

import hashlib
import math
import random
import re
import zlib

import numpy as np

from velopanel.llm.resampling import BUCKETS, bit_planes, feature_buckets, resample

DOCS = "doc_id long, text string, weight string, rank string, score string"
ITEMS = "item_id string, text string"


def features(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % BUCKETS for r in runs]


def brute_force(docs, items):
    corpus, target = ([b for text in texts for b in features(text)[1]] for texts in (docs.values(), items))
    s, t = np.bincount(corpus, minlength=BUCKETS).tolist(), np.bincount(target, minlength=BUCKETS).tolist()
    gain = [math.floor(1000 * math.log((b + 1) * (len(corpus) + BUCKETS) / ((a + 1) * (len(target) + BUCKETS)))) for a, b in zip(s, t)]
    found = {}
    for doc_id, text in docs.items():
        n, own = features(text)
        h = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in own)
        found[doc_id] = [n, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))]
    long_enough = sorted((i for i, f in found.items() if f[0] >= 20), key=lambda i: (-found[i][3], i))
    ranks = {i: r for r, i in enumerate(long_enough[: 5 * len(long_enough) // 100], 1)}
    return {i: (*f[1:], ranks.get(i)) for i, f in found.items()}


def test_weights_scores_and_ranks(spark):
    rng = random.Random(4)
    words = [f"W{i % 7}x{i}é" for i in range(300)]
    text = lambda low, high, n: rng.choice([" ", ", ", "\n"]).join(words[min(int(rng.triangular(low, high, low)), 299)] for _ in range(n))
    docs = {i: text(0, 300, rng.choice([1, 19, 20, 90])) for i in range(500)}
    docs |= {600: None, 601: "", 602: "?!", 603: "one", 604: "one " * 5000}
    items = [text(100, 200, 40) for _ in range(20)] + [None, ""]
    table = spark.createDataFrame([(i, t, "w", "r", "s") for i, t in docs.items()], DOCS).repartition(6)
    target = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {r.doc_id: tuple(r[1:]) for r in resample(table, target).collect()}
    assert got == brute_force(docs, items)
    assert sum(r[3] is not None for r in got.values()) > 10


def test_odd_rows(spark):
    words = " ".join(f"word{i}" for i in range(30))
    rows = [(None, words), (7, words), (7, words), (8, None)]
    docs = spark.createDataFrame([(*r, "w", "r", "s") for r in rows], DOCS)
    items = spark.createDataFrame([], ITEMS)
    got = resample(docs, items, percent=100).collect()
    assert len(got) == 4 and sorted(r["rank"] or 0 for r in got) == [0, 1, 2, 3]
    assert resample(docs.limit(0), items).count() == 0


def test_long_texts_are_read_in_pieces():
    text = b"Aa bb,cc  " * 600_000
    n, counts = feature_buckets(text)
    assert n == 1_800_000 and counts.sum() == 3 * n - 3 and np.count_nonzero(counts) == 9


def test_planes_hold_every_bit():
    numbers = np.array([5, -3, 0] * 50)
    planes = bit_planes(numbers, 4).view(np.uint8)
    bits = np.unpackbits(planes, axis=1)[:, : numbers.size].astype(int)
    assert (np.array([1, 2, 4, -8]) @ bits == numbers).all()
