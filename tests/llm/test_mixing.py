"""Apportionment of blocks against handing them out one by one."""

import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from velopanel.llm.mixing import allot, mix_sources

SCHEMA = "doc_id long, text string, source string, size long, shard string, place string"


def one_by_one(dues, blocks):
    won = [0] * len(dues)
    for _ in range(blocks if any(dues) else 0):
        best = max(range(len(dues)), key=lambda i: (Fraction(dues[i], 2 * won[i] + 1), -i))
        won[best] += 1
    return won


def test_highest_quotients_win(spark):
    rng = random.Random(2)
    groups = [([rng.choice([1, 7, rng.randrange(1, 5000)]) for _ in range(rng.randint(1, 40))], rng.choice([0, 1, 3, 60, 700])) for _ in range(30)]
    groups += [([5, 5, 5, 5], 2), ([100_000, 1, 1, 1, 1, 1], 40), ([0, 0], 3)]
    rows = [(g, i, due, blocks) for g, (dues, blocks) in enumerate(groups) for i, due in enumerate(dues)]
    table = spark.createDataFrame(rows, "part int, i int, due long, n long")
    got = {(r.part, r.i): r.won for r in allot(table, ["part"], "due", F.col("n")).collect()}
    assert len(got) == len(rows)
    for g, (dues, blocks) in enumerate(groups):
        assert [got[g, i] for i in range(len(dues))] == one_by_one(dues, blocks)


def test_every_source_comes_near_its_target(spark):
    rng = random.Random(3)
    text = lambda n: " ".join("w" for _ in range(n))
    rows = [(i, text(rng.randint(0, 60)), rng.choice("aaaaaaabcd")) for i in range(6000)]
    rows += [(7001, "two words", "e"), (7002, text(15), None), (None, text(40), "f"), (None, text(40), "f"), (7003, None, "g"), (7003, "x", "g")]
    docs = spark.createDataFrame([(*r, 1, "", "") for r in rows], SCHEMA).repartition(5)
    got = mix_sources(docs).collect()
    assert len(got) == len(rows) and all(0 <= r.taken <= 3 * r["size"] for r in got)
    taken, target = {}, {r.source: r.target for r in got}
    for r in got:
        taken[r.source] = taken.get(r.source, 0) + r.taken
    assert taken["e"] == 6 and taken["g"] == 3
    shards = {s: 1 + sum(r.source == s for r in got) // 2048 for s in taken}
    assert all(taken[s] == pytest.approx(target[s], abs=16 * shards[s] + 1) for s in taken)
    again = {(r.doc_id, r["size"]): r.taken for r in mix_sources(docs.repartition(2)).collect() if r.doc_id}
    assert again == {(r.doc_id, r["size"]): r.taken for r in got if r.doc_id}
