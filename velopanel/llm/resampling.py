"""Draws documents that resemble a target text collection, by hashed n-gram importance weights."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velopanel.llm.contamination import folded_words
from velopanel.llm.repeats import as_bytes
from velopanel.llm.tokens import pieces, small_batches
from velopanel.session import new_run_dir
from velopanel.sources.tables import read_table

#: Buckets of features, words in the longest feature, and words that a drawn document needs.
BUCKETS, LONGEST, LEAST_WORDS = 10_000, 3, 20
#: Share of the long enough documents that is drawn, in percent.
PERCENT = 5
_WEIGHED = "doc_id long, n_words long, n_features long, weight long"


def feature_buckets(text: bytes) -> tuple[int, np.ndarray]:
    """Number of words, and how many of the runs of 1 to ``LONGEST`` words fall into each bucket."""
    n, counts, before = 0, np.zeros(BUCKETS, np.int64), []
    for piece in pieces(text):
        words = folded_words(piece)
        n += len(words)
        words = before + words
        codes = list(map(crc32, words))
        following = [b" " + w for w in words]
        for length in range(1, LONGEST + 1):
            # Runs that end in the earlier piece have been counted with it.
            old = max(len(before) - length + 1, 0)
            found = np.fromiter(codes, np.int64, len(codes))[old:]
            counts += np.bincount(found % BUCKETS, minlength=BUCKETS)
            codes = list(map(crc32, following[length:], codes))
        before = words[1 - LONGEST :]
    return n, counts


def bucket_totals(docs: DataFrame) -> np.ndarray:
    """Features of all texts in each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for text in chain.from_iterable(batch.column(0) for batch in batches):
            total += feature_buckets(text.as_py() or b"")[1]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(total)], ["bucket", "n"])

    rows = docs.select(F.col("text").cast("binary")).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    totals = np.zeros(BUCKETS, np.int64)
    for row in rows.collect():  # one row a bucket
        totals[row.bucket] = row.n
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's smoothed shares in the target and the corpus."""
    s, t = corpus.sum() + float(BUCKETS), target.sum() + float(BUCKETS)
    return np.array([math.floor(1000 * math.log((b + 1) * s / ((a + 1) * t))) for a, b in zip(corpus.tolist(), target.tolist())])


def bit_planes(numbers: np.ndarray, width: int) -> np.ndarray:
    """The lowest ``width`` bits of the numbers, one row each, packed 64 numbers to a word."""
    bits = (numbers >> np.arange(width)[:, None] & 1).astype(np.uint8)
    return np.packbits(np.pad(bits, ((0, 0), (0, -numbers.size % 64))), axis=1).view(np.uint64)


def weigh(gains: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sums the gains of each text's features, bit by bit.

    The planes of a text's bucket counts meet those of the gains: a bit in both
    adds the product of their worths, so counting common bits gives the exact sum.
    """
    width = int(np.abs(gains).max()).bit_length() + 1
    planes, worth = bit_planes(gains, width), 1 << np.arange(width)
    worth[-1] *= -1  # the sign's plane, in two's complement

    def weight(counts: np.ndarray) -> int:
        own = bit_planes(counts, int(counts.max()).bit_length())
        common = np.bitwise_count(own[:, None] & planes).sum(axis=2, dtype=np.int64)
        return int((1 << np.arange(len(own))) @ common @ worth)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = [feature_buckets(text.as_py()) for text in batch.column(1)]
            columns = zip(*((n, counts.sum(), weight(counts)) for n, counts in found))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.int64()) for c in columns)], ["doc_id", "n_words", "n_features", "weight"]
            )

    return run


def draw_highest(scored: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Adds ``rank`` to the highest scores among the long enough documents, null for all others.

    The table is sorted over all tasks; a row's rank is its place in its own
    partition plus the rows in earlier ones.
    """
    spark = scored.sparkSession
    folder = new_run_dir(spark, "resampling")
    enough = F.col("n_words") >= LEAST_WORDS
    scored.write.parquet(f"{folder}/scored")
    scored = spark.read.schema(scored.schema).parquet(f"{folder}/scored")
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    placed = scored.filter(enough).repartitionByRange(*order).sortWithinPartitions(*order)
    placed.withColumn("place", F.monotonically_increasing_id()).write.parquet(f"{folder}/placed")
    placed = spark.read.parquet(f"{folder}/placed").withColumn("part", F.shiftright("place", 33))
    parts = placed.groupBy("part").agg(F.count("*").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))  # one row a partition
    rank = F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1) + 1
    drawn = placed.count() * percent // 100
    ranked = placed.join(F.broadcast(parts), "part").withColumn("rank", F.when(rank <= drawn, rank))
    return ranked.select(*scored.columns, "rank").unionByName(scored.filter(~enough).withColumn("rank", F.lit(None).cast("long")))


def resample(docs: DataFrame, target: DataFrame, seed: int = 42, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of every document.

    Features are all runs of up to three words, hashed into buckets. A
    document's weight is the sum of its features' log ratios between ``target``
    and ``docs``, in thousandths. Its score adds Gumbel noise drawn from the
    seed and the id, so the highest scores are a sample without replacement in
    proportion to the weights' exponentials. Ties go to the smaller id.

    A null text has no words. A document without an id draws its noise from an
    empty one and comes last among equal scores; rows with one id draw alike.
    """
    gains = bucket_gains(bucket_totals(docs), bucket_totals(target))
    weighed = as_bytes(docs).mapInArrow(weigh(gains), _WEIGHED)
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296)))
    scored = weighed.withColumn("score", F.col("weight") + noise)
    return draw_highest(scored, percent).select("doc_id", "n_features", "weight", "score", "rank")


def document_resampling(spark: SparkSession, root: str) -> DataFrame:
    """Draws the ``documents`` that resemble ``benchmark``."""
    return resample(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
