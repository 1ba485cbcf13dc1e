"""Nearest vectors against all integer products."""

import math
import random

from velopanel.llm.vector_search import integer_vectors, nearest


def test_five_nearest(spark):
    rng = random.Random(8)
    rows = [(i, [rng.gauss(0, 0.3) for _ in range(12)]) for i in range(400)]
    rows += [(i, rows[i % 7][1]) for i in range(400, 420)]  # ties
    odd = [(900, None), (950, [0.1, None]), (1000, [float("nan")] * 12), (1050, [float("inf")] * 12)]
    schema = "vec_id long, embedding array<float>, score string"
    table = spark.createDataFrame([(*r, "spare") for r in rows + odd], schema).repartition(5)
    vectors = integer_vectors(table)
    whole = {r.vec_id: [int(x) for x in r.vector] for r in vectors.collect()}
    assert set(whole) == {i for i, _ in rows}
    assert all(v == math.floor(256 * x) for v, x in zip(whole[3], table.filter("vec_id = 3").first().embedding))
    got = nearest(vectors.filter("vec_id % 50 = 0"), vectors).collect()
    assert len(got) == 5 * len([i for i in whole if i % 50 == 0])
    for query in (i for i in whole if i % 50 == 0):
        best = sorted((-sum(a * b for a, b in zip(whole[query], v)), i) for i, v in whole.items() if i != query)[:5]
        found = sorted((r["rank"], r.vec_id, r.score) for r in got if r.query_id == query)
        assert found == [(n, i, -s) for n, (s, i) in enumerate(best, 1)]


def test_fewer_vectors_than_asked(spark):
    table = spark.createDataFrame([(0, [1.0]), (1, [0.5, 1.0]), (50, [])], "vec_id long, embedding array<double>")
    vectors = integer_vectors(table)
    got = nearest(vectors.filter("vec_id % 50 = 0"), vectors)
    assert sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in got.collect()) == [
        (0, 1, 1, 256 * 128), (0, 2, 50, 0), (50, 1, 0, 0), (50, 2, 1, 0)]
    assert nearest(vectors.limit(0), vectors.limit(0)).count() == 0


def test_vectors_without_an_id_and_repeated_ones(spark):
    rows = [(0, [1.0]), (0, [0.5]), (1, [2.0]), (1, [3.0]), (None, [9.0])]
    vectors = integer_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    got = nearest(vectors.filter("vec_id = 0"), vectors).collect()
    assert sorted((r["rank"], r.query_id, r.vec_id, r.score) for r in got) == [(1, 0, 1, 128 * 768), (2, 0, 1, 128 * 512)]
