"""Classes of near-duplicate documents, by weighted MinHash over word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velopanel.llm.repeats import as_bytes
from velopanel.llm.tokens import Rolling, mix, word_codes
from velopanel.session import new_run_dir
from velopanel.sources.tables import read_table

#: Words in a shingle, and the least weighted Jaccard similarity of a link.
SHINGLE, SIMILARITY = 5, 0.8
#: A text enters one bucket per band; texts share a band if ``ROWS`` samples agree.
#: Samples are weighted, so a pair linked by its plain similarity may agree in fewer.
BANDS, ROWS = 24, 4
#: Document frequencies are counted in 2**COUNTER_BITS counters. A shingle in
#: less than the share ``COMMON`` of all documents has full weight, one in all of
#: them about half, so that a large group of near copies still matches.
COUNTER_BITS, COMMON = 17, 0.01
#: Texts first meet the leader of each bucket. Of those that are still in different
#: classes, all meet in buckets of up to SMALL_BUCKET texts. In larger ones each
#: meets LEADERS others, and then every text of another class that is left, in
#: tiles of about TILE texts a side.
SMALL_BUCKET, LEADERS, TILE = 16, 8, 512
#: Shingles sampled, and counted, at a time.
_CHUNK, _COUNTED = 60_000, 1 << 20


def shingles(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Sorted codes and counts of a text's shingles; a shorter text is one shingle."""
    codes = word_codes(text.split())
    if not codes.size:
        return codes, codes
    return np.unique(Rolling(codes).each(min(SHINGLE, codes.size)), return_counts=True)


def _count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts, documents, held, size = np.zeros(1 << COUNTER_BITS, np.int64), 0, [], 0
    for batch in batches:
        for text in batch.column(1):
            codes, _ = shingles(text.as_py())
            documents += codes.size > 0
            held.append((codes >> np.uint64(64 - COUNTER_BITS)).view(np.int64))
            size += codes.size
            if size > _COUNTED:
                counts += np.bincount(np.concatenate(held), minlength=counts.size)
                held, size = [], 0
    if held:
        counts += np.bincount(np.concatenate(held), minlength=counts.size)
    counter = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.append(counter, -1)), pa.array(np.append(counts[counter], documents))], ["counter", "documents"]
    )


def shingle_weights(docs: DataFrame) -> np.ndarray:
    """Inverse document frequency for each counter, 1 for shingles that aren't common.

    All documents are counted; the result has a fixed size.
    """
    rows = docs.mapInArrow(_count_documents, "counter long, documents long")
    counted = rows.groupBy("counter").agg(F.sum("documents").alias("documents")).toPandas()
    total = max(int(counted.documents[counted.counter == -1].sum()), 1)
    counted = counted[counted.counter >= 0]
    share = np.zeros(1 << COUNTER_BITS)
    share[counted.counter] = counted.documents / total
    share -= np.median(share)  # what rare shingles add to each counter
    rarity = np.log1p(1 / np.maximum(share, COMMON)) / np.log1p(1 / COMMON)
    return ((1 + rarity) / 2).astype(np.float32)


def _weigh(codes: np.ndarray, counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return counts * weights[(codes >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)]


def _ordered(ranks: np.ndarray) -> np.ndarray:
    """Integers that compare like the given 32-bit floats."""
    bits = ranks.view(np.int32)
    return bits ^ (bits >> 31 & np.int32(0x7FFFFFFF))


class Sampler:
    """Improved consistent weighted sampling with tables of random variables.

    Most shingles have weight 1; their ranks are looked up, not computed.
    """

    def __init__(self, samples: int, seed: int = 11):
        rng = np.random.default_rng(seed)
        shape = (samples, 1 << 16)
        self.r, self.c, self.b = (np.empty(shape, np.float32) for _ in range(3))
        # A row at a time, so that a worker never holds a table in double precision.
        for row in self.r:
            row[:] = rng.gamma(2, 1, row.size)
        for row in self.c:
            row[:] = np.log(rng.gamma(2, 1, row.size))
        rng.random(dtype=np.float32, out=self.b)
        self.turns = rng.integers(0, 2**63, samples, np.uint64) * np.uint64(2) + np.uint64(1)
        self.plain = np.empty(shape, np.int32)
        for row, r, c, b in zip(self.plain, self.r, self.c, self.b):
            row[:] = _ordered(c - r * (1 - b))

    def __call__(self, codes: np.ndarray, weights: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Samples of each of the weighted sets that begin at ``starts``, one column a set."""
        log, place = np.log(weights).astype(np.float32), np.arange(codes.size)
        other = np.flatnonzero(log)
        found = np.empty((self.turns.size, starts.size), np.uint64)
        for i, turn in enumerate(self.turns):
            at = ((codes * turn) >> np.uint64(48)).view(np.int64)
            rank = self.plain[i].take(at)
            own = at[other]
            r, b = self.r[i].take(own), self.b[i].take(own)
            rank[other] = _ordered(self.c[i].take(own) - r * (np.floor(log[other] / r + b) - b + 1))
            first = np.minimum.reduceat(rank.astype(np.int64) << 32 | place, starts) & 0xFFFFFFFF
            step = np.floor(log[first] / self.r[i][at[first]] + self.b[i][at[first]])
            found[i] = mix(codes[first] + mix(step.astype(np.int64).view(np.uint64)))
        return found


def _sign(weights: np.ndarray):
    """Fingerprint and bucket of each band for every text with words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = Sampler(BANDS * ROWS)

        def signed(ids, sets, prints):
            starts = np.cumsum([0] + [c.size for c, _ in sets[:-1]])
            codes, weight = (np.concatenate(x) for x in zip(*sets))
            bands = sampler(codes, weight, starts).reshape(BANDS, ROWS, -1)
            keys = np.zeros((BANDS, len(ids)), np.uint64) + np.arange(BANDS, dtype=np.uint64)[:, None]
            for i in range(ROWS):
                keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + bands[:, i])
            return pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(prints), pa.array(list(keys.T.view(np.int64)))],
                ["doc_id", "print", "bands"],
            )

        for batch in batches:
            ids, sets, prints, held = [], [], [], 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = word_codes(text.as_py().split())
                if not words.size:
                    continue
                rolling = Rolling(words)
                codes, counts = np.unique(rolling.each(min(SHINGLE, words.size)), return_counts=True)
                ids.append(doc_id), sets.append((codes, _weigh(codes, counts, weights)))
                prints.append(int(rolling.each(words.size)[0].view(np.int64)))
                held += codes.size
                if held > _CHUNK:
                    yield signed(ids, sets, prints)
                    ids, sets, prints, held = [], [], [], 0
            if ids:
                yield signed(ids, sets, prints)

    return run


def _similar(weights: np.ndarray):
    """Keep the pairs of texts whose Jaccard similarity is high enough, weighted or not.

    In a group that makes up much of the corpus, what copies share weighs less
    than what sets them apart; the plain similarity keeps them together.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, left = None, None
        for batch in batches:
            kept = []
            for b, one, other in zip(batch.column(1).to_pylist(), batch.column(2), batch.column(3)):
                if b != last:
                    codes, counts = shingles(other.as_py())
                    last, left = b, (codes, _weigh(codes, counts, weights))
                codes, counts = shingles(one.as_py())
                weight = _weigh(codes, counts, weights)
                at = np.minimum(np.searchsorted(left[0], codes), max(left[0].size - 1, 0))
                both = left[0][at] == codes
                shared = np.minimum(weight[both], left[1][at[both]]).sum()
                either = weight.sum() + left[1].sum() - shared
                plain = both.sum() / max(codes.size + left[0].size - both.sum(), 1)
                kept.append(bool(shared >= SIMILARITY * either or plain >= SIMILARITY))
            yield pa.RecordBatch.from_arrays(batch.columns[:2], ["a", "b"]).filter(pa.array(kept))

    return run


def buckets_of(signed: DataFrame) -> DataFrame:
    """``doc_id``, ``class_id`` and ``bucket`` of all texts in buckets that several classes share, with their number."""
    rows = signed.select("doc_id", "class_id", F.explode("bands").alias("bucket"))
    sizes = rows.groupBy("bucket").agg(
        F.count("*").alias("texts"), F.min("class_id").alias("least"), F.max("class_id").alias("most")
    )
    return rows.join(sizes.filter("least < most").select("bucket", "texts"), "bucket")


def pairs_with_leaders(shared: DataFrame, leaders: int) -> DataFrame:
    """Pairs ``a`` > ``b`` of texts and the leaders of their buckets, unless one class has both.

    Leaders are the texts that share buckets with the most others, one from each
    of so many random parts. Copies differ less from such a text, which has few
    changes of its own, than from each other.
    """
    central = shared.groupBy("doc_id", "class_id").agg(F.sum("texts").alias("met"), F.collect_list("bucket").alias("buckets"))
    central = central.select("doc_id", "class_id", "met", F.explode("buckets").alias("bucket"))
    part = F.pmod(F.xxhash64("doc_id"), F.lit(leaders))
    chosen = central.groupBy("bucket", part.alias("part")).agg(F.max(F.struct("met", "doc_id", "class_id")).alias("leader"))
    chosen = chosen.select(F.col("bucket").alias("at"), F.col("leader.doc_id").alias("other"), F.col("leader.class_id").alias("its_class"))
    met = central.join(chosen, (F.col("bucket") == F.col("at")) & (F.col("class_id") != F.col("its_class")))
    return met.select(F.greatest("doc_id", "other").alias("a"), F.least("doc_id", "other").alias("b")).distinct()


def all_pairs(shared: DataFrame) -> DataFrame:
    """All pairs ``a`` > ``b`` of texts in one bucket and different classes."""
    member = F.struct("doc_id", "class_id")
    ids = shared.groupBy("bucket").agg(F.sort_array(F.collect_list(member)).alias("ids")).select("ids", F.explode("ids").alias("x"))
    pairs = ids.select("x", F.explode("ids").alias("y")).filter("x.doc_id > y.doc_id and x.class_id != y.class_id")
    return pairs.select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")).distinct()


def tiles(large: DataFrame) -> DataFrame:
    """Which texts of each bucket to compare with which others, so that all pairs of two classes meet.

    The texts outside a bucket's largest class are compared with all of its texts.
    Either side is dealt out in parts, and each two parts make a tile, so no
    task holds a whole bucket.
    """
    sizes = large.groupBy("bucket", "class_id").agg(F.count("*").alias("n"))
    sizes = sizes.groupBy("bucket").agg(F.max(F.struct("n", "class_id")).alias("main"), F.sum("n").alias("texts"))
    parts = F.ceil(F.col("texts") / TILE).alias("parts")
    outer_parts = F.ceil((F.col("texts") - F.col("main.n")) / TILE).alias("outer_parts")
    sizes = sizes.select("bucket", F.col("main.class_id").alias("largest"), parts, outer_parts)
    rows = large.drop("texts").join(sizes, "bucket")
    dealt = lambda number: F.pmod(F.xxhash64("doc_id"), F.col(number))
    each = lambda number: F.explode(F.sequence(F.lit(0).cast("long"), F.col(number) - 1))
    own = ["bucket", "doc_id", "class_id"]
    every = rows.select(*own, F.lit(False).alias("outer"), dealt("parts").alias("part"), each("outer_parts").alias("outer_part"))
    outer = rows.filter("class_id != largest").select(
        *own, F.lit(True).alias("outer"), each("parts").alias("part"), dealt("outer_parts").alias("outer_part")
    )
    return every.union(outer)


def _links_in_tile(weights: np.ndarray):
    """One link between any two classes of a tile that have similar texts."""

    def run(tile: pa.Table) -> pa.Table:
        sets = [shingles(text.as_py()) for text in tile["text"]]
        sizes = np.array([codes.size for codes, _ in sets])
        codes, counts = (np.concatenate(x) for x in zip(*sets))
        weight = _weigh(codes, counts, weights)
        distinct, codes = np.unique(codes, return_inverse=True)
        ends = np.cumsum(sizes)
        starts = ends - sizes
        total = np.add.reduceat(weight, starts)
        ids, classes, outer = (tile[name].to_numpy() for name in ("doc_id", "class_id", "outer"))
        inner = np.flatnonzero(~outer)
        held = np.repeat(~outer, sizes)
        codes_in, weight_in, starts_in = codes[held], weight[held], np.cumsum(sizes[inner]) - sizes[inner]
        found, theirs = set(), np.zeros(distinct.size)
        for i in np.flatnonzero(outer) if inner.size else ():
            own = slice(starts[i], ends[i])
            theirs[codes[own]] = weight[own]
            met = theirs[codes_in]
            shared = np.add.reduceat(np.minimum(weight_in, met), starts_in)
            both = np.add.reduceat((met > 0).astype(np.int64), starts_in)
            theirs[codes[own]] = 0
            alike = shared >= SIMILARITY * (total[inner] + total[i] - shared)
            alike |= both >= SIMILARITY * (sizes[inner] + sizes[i] - both)
            near = inner[alike & (classes[inner] != classes[i])]
            near = near[np.unique(classes[near], return_index=True)[1]]
            found.update((max(ids[i], ids[j]), min(ids[i], ids[j])) for j in near)
        a, b = zip(*found) if found else ((), ())
        return pa.table([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return run


def connected(links: DataFrame) -> DataFrame:
    """``doc_id`` and ``class_id``, the smallest id linked with it over any number of links.

    Each turn hangs the larger neighbours of a node, then the smaller ones, on
    its smallest, until nothing changes; turns grow with the logarithm of the
    longest chain. Links stay distributed and are cut from their lineage.
    """
    spark = links.sparkSession
    folder = new_run_dir(spark, "classes")

    def hang(links: DataFrame, step: str, larger: bool) -> DataFrame:
        ends = links.union(links.select("b", "a")) if larger else links
        least = ends.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        moved = ends.join(least, "a")
        moved = moved.filter("b > a").select("b", "least") if larger else moved.select("b", "least").union(least)
        moved.toDF("a", "b").filter("a > b").distinct().write.parquet(f"{folder}/{step}")
        return spark.read.schema("a long, b long").parquet(f"{folder}/{step}")

    before, turn = None, 0
    links.write.parquet(f"{folder}/links")
    links = spark.read.schema("a long, b long").parquet(f"{folder}/links")
    while True:
        state = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == before:
            return links.toDF("doc_id", "class_id")
        before, turn = state, turn + 1
        links = hang(hang(links, f"larger{turn}", True), f"smaller{turn}", False)


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``class_id`` for every document; near copies share a class.

    Texts are sets of five-word shingles, weighted by count and inverse document
    frequency. Equal texts are reduced to one before anything else. Improved
    consistent weighted sampling gives each text 96 samples in 24 bands; texts
    that share a band are compared, unless links join them already, and a Jaccard
    similarity of 0.8 or more, weighted or not, links them. Classes are what links connect, named by their smallest id.
    A text without words, null included, is a class of its own.
    """
    spark = docs.sparkSession
    texts = as_bytes(docs)
    weights = shingle_weights(texts)
    folder = new_run_dir(spark, "signatures")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    schema = "doc_id long, print long, bands array<long>"
    signed = stored(texts.filter("doc_id is not null").mapInArrow(_sign(weights), schema), "signed")
    first = signed.groupBy("print").agg(F.min_by("bands", "doc_id").alias("bands"), F.min("doc_id").alias("doc_id"))
    first = stored(first, "first")

    def links(pairs: DataFrame, turn: str) -> DataFrame:
        pairs = stored(pairs, f"pairs{turn}")
        compared = pairs.join(texts.toDF("a", "one"), "a").join(texts.toDF("b", "other"), "b")
        return compared.select("a", "b", "one", "other").mapInArrow(_similar(weights), "a long, b long")

    class_id = F.coalesce("class_id", "doc_id").alias("class_id")

    def split_buckets(classes: DataFrame, name: str) -> DataFrame:
        return stored(buckets_of(first.join(classes, "doc_id", "left").select("doc_id", class_id, "bands")), name)

    alone = buckets_of(first.withColumn("class_id", F.col("doc_id")))
    classes = connected(links(pairs_with_leaders(alone, 1), "1"))
    shared, small = split_buckets(classes, "shared"), F.col("texts") <= SMALL_BUCKET
    pairs = all_pairs(shared.filter(small)).union(pairs_with_leaders(shared.filter(~small), LEADERS)).distinct()
    classes = connected(links(pairs, "2").union(classes.toDF("a", "b").filter("a > b")))
    left = stored(tiles(split_buckets(classes, "left").filter(~small)), "tiles")
    if not left.isEmpty():
        more = left.join(texts, "doc_id").groupBy("bucket", "part", "outer_part")
        more = more.applyInArrow(_links_in_tile(weights), "a long, b long")
        classes = connected(more.union(classes.toDF("a", "b").filter("a > b")))
    named = first.select("print", "doc_id").join(classes, "doc_id", "left")
    named = named.select("print", F.coalesce("class_id", "doc_id").alias("class_id"))
    member = signed.select("doc_id", "print").join(named, "print").groupBy("doc_id").agg(F.min("class_id").alias("class_id"))
    ids = docs.select(F.col("doc_id").cast("long"))
    return ids.join(member, "doc_id", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate class of each of ``documents``."""
    return near_duplicate_classes(read_table(spark, root, "documents"))
