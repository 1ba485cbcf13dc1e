"""Mixing sources to target weights, in DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velopanel.llm.repeats import whole_row
from velopanel.session import new_run_dir
from velopanel.sources.tables import read_table

#: Words in a block, documents in a shard, and how often a source may repeat.
BLOCK_WORDS, SHARD_DOCS, MOST = 16, 2048, 3
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sources: DataFrame, most: int = MOST) -> DataFrame:
    """Adds ``target``: each source's share of all words by weight.

    ``sources`` has one row per source: ``source``, ``source_size``, ``docs``.
    In order of code points, null last, sources weigh 1, 2, 3, repeating. A
    target stops at ``most`` times the source's size; the excess is shared anew
    by weight. Sources are few, so one window may hold them all.
    """
    by_name = Window.orderBy(F.col("source").cast("binary").asc_nulls_last())
    by_room = Window.orderBy(F.col("room"), F.col("source").cast("binary").asc_nulls_last())
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    size = F.col("source_size").cast("double")
    # Sources fill up in order of size over weight; the first that doesn't sets the level for the rest.
    level = (F.sum(size).over(Window.partitionBy()) - most * F.coalesce(F.sum(size).over(before), F.lit(0.0))) / (
        F.sum("weight").over(Window.partitionBy()) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    )
    return (
        sources.withColumn("weight", (F.row_number().over(by_name) - 1) % 3 + 1)
        .withColumn("room", most * size / F.col("weight"))
        .withColumn("level", level)
        .withColumn("level", F.max(F.when(F.col("room") >= F.col("level"), F.col("level"))).over(Window.partitionBy()))
        .withColumn("target", F.least(most * size, F.coalesce(F.col("level") * F.col("weight"), most * size)))
        .drop("room", "level")
    )


def allot(parties: DataFrame, within: list[str], due: str, blocks: Column) -> DataFrame:
    """Adds ``won``: how many of the ``blocks`` of its group each party gets by the Sainte-Laguë rule.

    A party's ``k``-th block has the quotient ``due / (2k - 1)``, and the highest
    quotients win; ties go to the first party by its own columns. Rounding dues
    with a total that is half a block a party lower gives the blocks that are
    sure to win, and one as much higher those that may: only the blocks between
    the two, about one a party, are ranked.
    """
    group = Window.partitionBy(*within)
    half, total = F.count("*").over(group) / 2, F.sum(due).over(group)
    rounded = lambda number: F.coalesce(F.floor(F.try_divide(F.col(due) * number, total) + 0.5), F.lit(0))
    known = parties.withColumns(
        {"blocks": blocks, "sure": rounded(F.greatest(blocks - half, F.lit(0))), "most": rounded(blocks + half)}
    )
    left = F.col("blocks") - F.sum("sure").over(group)
    open_ = F.when(F.col("most") > F.col("sure"), F.sequence(F.col("sure") + 1, F.col("most")))
    ranked = known.withColumn("left", left).select("*", F.explode_outer(open_).alias("k"))
    quotient = F.col(due) / (2 * F.col("k") - 1)
    rank = F.row_number().over(group.orderBy(quotient.desc_nulls_last(), *parties.columns, "k"))
    won = F.count_if(F.col("k").isNotNull() & (F.col("rank") <= F.col("left")))
    ranked = ranked.withColumn("rank", rank).groupBy(*parties.columns, "sure").agg(won.alias("more"))
    return ranked.select(*parties.columns, (F.col("sure") + F.col("more")).alias("won"))


def mix_sources(docs: DataFrame, seed: int = 7, most: int = MOST, whole: bool = False) -> DataFrame:
    """``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` words and ``source`` of each document.

    The mix has a fixed number of blocks of ``BLOCK_WORDS`` words. They go to the
    sources by the highest quotients of their targets, and then to the shards of
    each source by those of their sizes. A source whose target is less than a
    block gets its target in words. Shards hold about ``SHARD_DOCS`` documents,
    dealt by a hash of the id, so a source with a third of all rows spreads over
    many tasks.

    Whole rounds of a shard come first; the rest goes to documents in seeded
    order, so reruns agree. No document is taken more than ``most`` times. Null
    texts have no words. Rows that share an id are drawn one after the other;
    those without an id are drawn by their place in the table. With ``whole``,
    column ``row`` holds the document's own columns.
    """
    spark, path = docs.sparkSession, f"{new_run_dir(docs.sparkSession, 'mix')}/sized"
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    place = F.monotonically_increasing_id().alias("number")
    kept = ["row"] if whole else []
    sized = docs.select("doc_id", F.col("source").alias("own"), size.alias("size"), place, *([whole_row(docs)] if whole else []))
    sized.write.parquet(path)
    sized = spark.read.schema(sized.schema).parquet(path)

    sources = sized.groupBy(F.col("own").alias("source")).agg(F.sum("size").alias("source_size"), F.count("*").alias("docs"))
    sources = source_targets(sources, most).withColumn("place", F.monotonically_increasing_id()).checkpoint()
    large = sources.filter(F.col("target") >= BLOCK_WORDS).select("place", "target")
    blocks = F.floor(F.sum("target").over(Window.partitionBy()) / BLOCK_WORDS)
    quotas = allot(large, [], "target", blocks).select("place", F.col("won").alias("source_blocks"))
    sources = sources.join(quotas, "place", "left")

    drawn = F.coalesce(F.col("doc_id").cast("string"), F.concat(F.lit("row "), F.col("number")))
    placed = sized.join(F.broadcast(sources), F.col("own").eqNullSafe(F.col("source"))).withColumn(
        "shard", F.pmod(F.xxhash64(drawn), F.ceil(F.col("docs") / SHARD_DOCS))
    )
    shards = placed.groupBy("place", "shard", "source_blocks", "target", "source_size").agg(F.sum("size").alias("shard_size"))
    shards = allot(shards, ["place"], "shard_size", F.coalesce("source_blocks", F.lit(0)))
    in_words = F.round(F.try_divide(F.col("target") * F.col("shard_size"), F.col("source_size"))).cast("long")
    quota = F.when(F.col("source_blocks").isNull(), in_words).otherwise(F.col("won") * BLOCK_WORDS)
    quota = F.least(F.coalesce(quota, F.lit(0)), most * F.col("shard_size"))
    shards = shards.select("place", "shard", "shard_size", quota.alias("quota"))

    order = Window.partitionBy("place", "shard").orderBy(F.xxhash64(F.lit(seed), drawn), "doc_id", "size", "number")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    return (
        placed.join(shards, ["place", "shard"])
        .withColumn("earlier", F.coalesce(F.sum("size").over(before), F.lit(0)))
        .withColumn("rounds", F.coalesce(F.floor(F.try_divide("quota", "shard_size")), F.lit(0)))
        .withColumn("rest", F.col("quota") - F.col("rounds") * F.col("shard_size") - F.col("earlier"))
        .withColumn("taken", F.col("rounds") * F.col("size") + F.greatest(F.lit(0), F.least("size", "rest")))
        .select("doc_id", "size", "source_size", "target", F.col("taken").cast("long"), "source", *kept)
    )


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each of ``documents`` the mix takes."""
    return mix_sources(read_table(spark, root, "documents"))
