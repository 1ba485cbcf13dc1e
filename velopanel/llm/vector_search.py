"""Exact nearest vectors by inner product, with bounds from segment statistics."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velopanel.sources.tables import read_table

#: Vectors in a block, and numbers of segments from coarse to fine.
BLOCK, SEGMENTS = 4096, (2, 8)


def integer_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id`` and the floor of each scaled component.

    Rows without an id or a vector, and vectors with a null or non-finite
    component, are left out.
    """
    fine = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")) & ~F.isnan(x))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    return vectors.filter(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & fine).select("vec_id", whole.alias("vector"))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gather vectors, padded with zeros to one length, into matrices."""

    def block(ids, rows):
        width = max(map(len, rows))
        matrix = np.zeros((len(rows), width))
        for i, row in enumerate(rows):
            matrix[i, : len(row)] = row
        return pa.RecordBatch.from_pydict({"ids": [np.array(ids, np.int64).tobytes()], "matrix": [matrix.tobytes()]})

    ids, rows = [], []
    for batch in batches:
        ids += batch.column(0).to_pylist()
        rows += [v.values.to_numpy() for v in batch.column(1)]
        while len(ids) >= BLOCK:
            yield block(ids[:BLOCK], rows[:BLOCK])
            ids, rows = ids[BLOCK:], rows[BLOCK:]
    if ids:
        yield block(ids, rows)


def _read(ids: bytes, matrix: bytes) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(ids, np.int64)
    return ids, np.frombuffer(matrix).reshape(ids.size, -1)


def _widened(matrix: np.ndarray, width: int) -> np.ndarray:
    return np.pad(matrix, ((0, 0), (0, width - matrix.shape[1])))


def _statistics(matrix: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of the segments, scaled so that a product of two rows bounds the inner product."""
    parts = np.array_split(matrix, segments, axis=1)
    parts = [p for p in parts if p.shape[1]]
    if not parts:
        return np.zeros((matrix.shape[0], 1))
    return np.stack([f(p, axis=1) * p.shape[1] ** 0.5 for p in parts for f in (np.mean, np.std)], axis=1)


def _exact(matrix: np.ndarray, vector: np.ndarray) -> np.ndarray:
    largest = np.abs(matrix).max(initial=0) * np.abs(vector).max(initial=0) * max(vector.size, 1)
    if largest < 2**53:
        return (matrix @ vector).astype(np.int64)
    return matrix.astype(np.int64) @ vector.astype(np.int64)


def _best(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for query_ids, queries, ids, matrix in zip(*(c.to_pylist() for c in batch.columns)):
                (query_ids, queries), (ids, matrix) = _read(query_ids, queries), _read(ids, matrix)
                width = max(queries.shape[1], matrix.shape[1])
                queries, matrix = _widened(queries, width), _widened(matrix, width)
                levels = [(_statistics(queries, s), _statistics(matrix, s)) for s in SEGMENTS]
                out = []
                for i, query_id in enumerate(query_ids):
                    left = np.flatnonzero(ids != query_id)
                    bound = levels[0][1][left] @ levels[0][0][i]
                    if left.size > k:
                        likely = left[np.argpartition(bound, -k)[-k:]]
                        least = _exact(matrix[likely], queries[i]).min()
                        slack = 1 + 1e-9 * abs(float(least))
                        left = left[bound >= least - slack]
                        for own, others in levels[1:]:
                            left = left[others[left] @ own[i] >= least - slack]
                    scores = _exact(matrix[left], queries[i])
                    best = np.lexsort((ids[left], -scores))[:k]
                    out += [(query_id, a, s) for a, s in zip(ids[left][best], scores[best])]
                columns = np.array(out, np.int64).reshape(-1, 3).T
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])

    return run


def nearest(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query, its own id excepted.

    Both sides have ``vec_id`` and ``vector`` (see :func:`integer_vectors`).
    They meet in blocks, so work spreads over blocks and no side is held whole.
    Segment means and deviations bound each product from above, first with few
    segments, then with more; vectors that can still be among the best are
    multiplied out. Ties go to the smaller id; shorter vectors count as padded
    with zeros. Of queries that share an id the one with the smallest vector is
    asked; vectors that share one are all found. Returns ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.
    """
    schema = "ids binary, matrix binary"
    # Full blocks of queries, so that each block of vectors is read once for each of them.
    queries = queries.groupBy("vec_id").agg(F.min("vector").alias("vector")).repartition(queries.count() // BLOCK + 1)
    asked = queries.mapInArrow(_blocks, schema).toDF("query_ids", "queries")
    pairs = asked.crossJoin(vectors.select("vec_id", "vector").mapInArrow(_blocks, schema))
    found = pairs.mapInArrow(_best(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest of ``embeddings`` for every fiftieth vector."""
    vectors = integer_vectors(read_table(spark, root, "embeddings"))
    return nearest(vectors.filter("vec_id % 50 = 0"), vectors)
