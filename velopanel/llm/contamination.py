"""Documents that quote benchmark items, found with suffix arrays of the documents."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velopanel.llm.repeats import as_bytes, map_rows, row_type, whole_row
from velopanel.llm.tokens import Rolling, sha256, small_batches, word_codes
from velopanel.session import new_run_dir
from velopanel.sources.tables import read_table

#: Words in a window, and in the suffix array's sort key.
WINDOW, LEADING = 13, 4
#: Words of documents in one suffix array, and of benchmark items searched at a time.
SHARD_WORDS, BLOCK_WORDS = 500_000, 2_000_000

#: The block of items that this process searched last, by its folder.
_BLOCK: dict[str, "TestWindows"] = {}

#: Lower-cases A-Z and blanks every other ASCII character but digits and a-z.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def folded_words(text: bytes) -> list[bytes]:
    return text.translate(_FOLD).split()


def _sort_keys(codes: np.ndarray) -> np.ndarray:
    """16 bits of each of the ``LEADING`` words from every position on, in order."""
    padded = np.append(codes >> np.uint64(48), np.zeros(LEADING - 1, np.uint64))
    keys = np.zeros(codes.size, np.uint64)
    for i in range(LEADING):
        keys = (keys << np.uint64(16)) | padded[i : i + codes.size]
    return keys


class TestWindows:
    """The distinct windows of a block of items, ready to be looked up."""

    def __init__(self, items: list[tuple[str | None, bytes]]):
        low, high, prints, lengths, owners = [], [], [], [], []
        for item_id, text in items:
            codes = word_codes(folded_words(text))
            if not codes.size:
                continue
            length = min(WINDOW, codes.size)
            n = codes.size - length + 1
            spare = np.uint64(2 ** (16 * max(LEADING - length, 0)) - 1)
            keys = _sort_keys(codes)[:n] & ~spare
            low.append(keys), high.append(keys | spare), prints.append(Rolling(codes).each(length))
            lengths.append(np.full(n, length)), owners.append(np.full(n, len(low) - 1))
        self.items = [i for i, t in items if folded_words(t)]
        empty = [np.empty(0, np.uint64)]
        self.low, self.high, self.prints = (np.concatenate(x or empty) for x in (low, high, prints))
        self.lengths, self.owners = (np.concatenate(x or [np.empty(0, np.int64)]) for x in (lengths, owners))

    def search(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start in ``codes`` and number of each window that occurs there."""
        keys = _sort_keys(codes)
        suffixes = np.argsort(keys)
        keys = keys[suffixes]
        first, last = np.searchsorted(keys, self.low, "left"), np.searchsorted(keys, self.high, "right")
        number = last - first
        window = np.repeat(np.arange(number.size), number)
        at = suffixes[np.arange(window.size) - np.repeat(np.cumsum(number) - number, number) + first[window]]
        inside = at + self.lengths[window] <= codes.size
        at, window = at[inside], window[inside]
        same = Rolling(codes).between(at, at + self.lengths[window]) == self.prints[window]
        return at[same], window[same]


def _shards(texts: list[bytes]) -> Iterator[tuple[list[int], np.ndarray]]:
    """Word counts and joined codes of texts, a word that no item has after each text."""
    sizes, words = [], []
    for text in texts:
        own = folded_words(text)
        sizes.append(len(own))
        words += own
        words.append(b" ")
        if len(words) > SHARD_WORDS:
            yield sizes, word_codes(words)
            sizes, words = [], []
    if sizes:
        yield sizes, word_codes(words)


def _windows(path: str) -> TestWindows:
    """The windows of a stored block; a process keeps those it used last."""
    if path not in _BLOCK:
        _BLOCK.clear()
        items = pq.read_table(path, columns=["item_id", "text"])
        _BLOCK[path] = TestWindows([*zip(*(c.to_pylist() for c in items.columns))])
    return _BLOCK[path]


def _search(path: str | None):
    """Look up the items stored in ``path``, or none, in each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tests = _windows(path) if path else TestWindows([])
        for batch in small_batches(batches):
            counts, hits, items = [], [], []
            for sizes, codes in _shards(batch.column(1).to_pylist()):
                at, window = tests.search(codes)
                order = np.argsort(at, kind="stable")
                at, window = at[order], window[order]
                ends = np.cumsum(np.array(sizes) + 1)
                cuts = np.searchsorted(at, np.concatenate(([0], ends)))
                for size, end, a, b in zip(sizes, ends.tolist(), cuts[:-1].tolist(), cuts[1:].tolist()):
                    counts.append(size)
                    places = (at[a:b] - (end - size - 1)) << 4 | tests.lengths[window[a:b]]
                    hits.append(np.unique(places))
                    items.append({tests.items[i] for i in np.unique(tests.owners[window[a:b]]).tolist()} - {None})
            if len(hits) > 0:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(counts, pa.int64()), pa.array(hits, pa.list_(pa.int64())),
                     pa.array([sorted(i) for i in items], pa.list_(pa.string())), *batch.columns[2:]],
                    ["doc_id", "n_words", "hits", "items", "row"][: 2 + batch.num_columns],
                )

    return run


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        out = []
        for size, hits, items in zip(*(batch.column(i).to_pylist() for i in (1, 2, 3))):
            n_hit = longest = end = begun = 0
            for start, length in sorted({(h >> 4, h & 15) for h in hits}):
                if start > end or not n_hit:
                    begun = start
                n_hit += max(0, start + length - max(start, end))
                end = max(end, start + length)
                longest = max(longest, end - begun)
            items = sorted(set(items))
            bad = n_hit > 0 and 20 * n_hit >= size
            out.append((size, n_hit, len(items), sha256(",".join(items).encode()), bad, longest, items))
        yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, list(zip(*out))[:-1]),
                                          pa.array([o[-1] for o in out], pa.list_(pa.string())),
                                          *batch.columns[4:]],
                                         ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated",
                                          "longest_match", "items", "row"][: 4 + batch.num_columns])


def _stored_blocks(benchmark: DataFrame) -> list[str]:
    """Folders of blocks of about ``BLOCK_WORDS`` words of items or less, in the shared folder."""
    spark, path = benchmark.sparkSession, f"{new_run_dir(benchmark.sparkSession, 'benchmark')}/items"
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    items = benchmark.select(F.col("item_id").cast("string"), text.alias("text")).distinct()
    words = items.agg(F.sum(F.expr("length(text) div 2 + 1"))).first()[0] or 0
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(words // BLOCK_WORDS + 1))
    items.withColumn("block", block).repartition("block").write.partitionBy("block").parquet(path)
    stored = spark.read.schema("item_id string, text binary, block long").parquet(path)
    return [f"{path}/block={r.block}" for r in stored.select("block").distinct().orderBy("block").collect()]


def find_contamination(docs: DataFrame, benchmark: DataFrame, whole: bool = False) -> DataFrame:
    """Which words of each document belong to a passage of a benchmark item.

    Words are runs of ASCII letters and digits and non-ASCII characters, with
    A-Z lower-cased. Each shard of documents gets a suffix array, in which every
    window of ``WINDOW`` item words is looked up by binary search (an item with
    fewer words is one window). A document is ``contaminated`` when a twentieth
    of its words or more are hit; ``longest_match`` is its longest run of hit
    words and ``items`` names the items found. Items are stored in
    blocks of bounded size, each searched in all documents; what several blocks
    find in a row is merged by a stored key, as ids may be null or repeated. Null texts have no words; items with
    one id count once, and an item without an id hits words but isn't listed.
    With ``whole``, column ``row`` holds the document's own columns.
    """
    result = ("doc_id long, n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean, "
              "longest_match long, items array<string>")
    blocks = _stored_blocks(benchmark)
    if len(blocks) < 2:
        # One pass: a task has one Python worker, and texts are sent there and back once.
        search = _search(blocks[0] if blocks else None)
        run = lambda batches: _judge(search(batches))
        return map_rows(docs, run, result) if whole else as_bytes(docs).mapInArrow(run, result)
    schema = "doc_id long, n_words long, hits array<long>, items array<string>"
    spark, path = docs.sparkSession, f"{new_run_dir(docs.sparkSession, 'benchmark')}/documents"
    row = whole_row(docs if whole else docs.select("doc_id", "text"))
    rows = docs.select(F.monotonically_increasing_id().alias("key"), row)
    rows.write.parquet(path)
    rows = spark.read.schema(rows.schema).parquet(path)
    texts = as_bytes(rows.select(F.col("key").alias("doc_id"), "row.text"))
    hits = reduce(DataFrame.union, [texts.mapInArrow(_search(block), schema) for block in blocks])
    hits = hits.groupBy(F.col("doc_id").alias("key")).agg(
        F.max("n_words").alias("n_words"), F.flatten(F.collect_list("hits")).alias("hits"),
        F.flatten(F.collect_list("items")).alias("items"),
    )
    doc_id = F.col("row.doc_id").cast("long").alias("doc_id")
    hits = rows.join(hits, "key").select(doc_id, "n_words", "hits", "items", *(["row"] if whole else []))
    return hits.mapInArrow(_judge, result + (row_type(docs) if whole else ""))


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Passages of ``benchmark`` in each of ``documents``."""
    return find_contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark")).drop("items")
