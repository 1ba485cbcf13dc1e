"""How filters of a corpus overlap: what each one removes in every order of applying them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velopanel.sources.tables import read_table

STEPS = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
    "good_lost long, toxic_lost long, shapley long"
)
WORD = r"[^\x20\x09-\x0D]+"
#: Those of ``text_filters``, then the one that drops later copies of a text.
FILTERS = "ABCDE"


def text_filters(text: Column, words: Column) -> dict[str, Column]:
    """Failure conditions of the filters that look at one text: short, repetitive, shouting, markup."""
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 3 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def failure_counts(
    docs: DataFrame, labels: DataFrame, filters: Callable[[Column, Column], dict[str, Column]] = text_filters
) -> DataFrame:
    """``part``, ``mask``, ``docs``, ``good`` and ``toxic``: documents by the filters they fail.

    ``part`` is the language, empty for null. Bit ``i`` of ``mask`` stands for
    the ``i``-th filter; the last one fails each document whose text a smaller
    ``doc_id`` has as well, anywhere in the table. A null text is empty. A
    document without an id neither is nor has an earlier copy. Of several labels
    of one id, the highest counts.

    Copies are counted before they are compared, so a text that makes up much
    of the corpus is a few rows by then.
    """
    marks = labels.groupBy("doc_id").agg(*(F.max(F.col(c) == 1).alias(to) for c, to in (("quality", "good"), ("toxic", "toxic"))))
    text = F.coalesce("text", F.lit(""))
    read = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), text.alias("text"))
    read = read.withColumn("words", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))
    conditions = list(filters(F.col("text"), F.col("words")).values())
    mask = sum((F.when(c, 1 << i).otherwise(0) for i, c in enumerate(conditions)), F.lit(0))
    failed = read.select("doc_id", "part", mask.alias("mask"), F.unhex(F.sha2("text", 256)).alias("print"))
    kind = ["print", "part", "mask", "good", "toxic"]
    rows = failed.join(marks, "doc_id", "left").fillna(False, ["good", "toxic"])
    texts = (
        rows.groupBy("doc_id", *kind)
        .agg(F.count("*").alias("n"))
        .groupBy(*kind)
        .agg(
            F.sum("n").alias("n"),
            F.min("doc_id").alias("first"),
            F.min_by("n", "doc_id").alias("firsts"),
            F.coalesce(F.sum(F.when(F.isnull("doc_id"), F.col("n"))), F.lit(0)).alias("unnamed"),
        )
    )
    earliest = F.col("first") == F.min("first").over(Window.partitionBy("print"))
    passed = F.col("unnamed") + F.when(earliest, F.col("firsts")).otherwise(0)
    copy = 1 << len(conditions)
    split = F.array(
        F.struct("mask", passed.alias("docs")), F.struct((F.col("mask") + copy).alias("mask"), (F.col("n") - passed).alias("docs"))
    )
    counted = texts.select("part", "good", "toxic", split.alias("split")).select("part", "good", "toxic", F.inline("split"))
    marked = [F.sum(F.when(F.col(c), F.col("docs")).otherwise(0)).alias(c) for c in ("good", "toxic")]
    return counted.groupBy("part", "mask").agg(F.sum("docs").alias("docs"), *marked)


class Diagram:
    """A decision diagram of failure masks, weighted with counts.

    Each level asks one filter. A node is ``(counts, low, high)``: its low edge
    leads to the documents that pass the filter, its high edge to those that
    fail it, and its counts are the sum of both. Equal nodes are one object.
    """

    def __init__(self, filters: str, counts: dict[int, tuple[int, ...]]):
        self.order = list(filters)
        self._nodes: dict[tuple, tuple] = {}
        none = (0,) * len(next(iter(counts.values())))
        level = [(counts.get(mask, none), None, None) for mask in range(1 << len(filters))]
        while len(level) > 1:  # the last filter is the highest bit, so halves belong together
            half = len(level) // 2
            level = [self._node(low, high) for low, high in zip(level[:half], level[half:])]
        self.root = level[0]

    def _node(self, low: tuple, high: tuple) -> tuple:
        found = self._nodes.get((low, high))
        if found is None:
            found = self._nodes[low, high] = (tuple(a + b for a, b in zip(low[0], high[0])), low, high)
        return found

    def swap(self, level: int) -> None:
        """Let the filters at ``level`` and below it change places; all other levels keep their nodes' meaning."""

        def below(node: tuple, depth: int) -> tuple:
            _, low, high = node
            if depth:
                return self._node(below(low, depth - 1), below(high, depth - 1))
            return self._node(self._node(low[1], high[1]), self._node(low[2], high[2]))

        self.root = below(self.root, level)
        self.order[level : level + 2] = self.order[level + 1], self.order[level]

    def all_pass(self) -> Iterator[tuple[str, tuple[int, ...], tuple[int, ...]]]:
        """Each filter with the counts of what it keeps and removes, along the path of passed filters."""
        node = self.root
        for name in self.order:
            _, low, high = node
            yield name, low[0], high[0]
            node = low


def adjacent_swaps(n: int) -> Iterator[int]:
    """Levels to swap, one after the other, to see every order of ``n`` filters once."""
    if n < 2:
        return
    others, left = adjacent_swaps(n - 1), True
    while True:
        # The last filter walks through the others, which then change their own order by one swap.
        yield from (range(n - 2, -1, -1) if left else range(n - 1))
        other = next(others, None)
        if other is None:
            return
        yield other + left
        left = not left


def order_steps(filters: str) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """The steps of all orders of ``filters`` for the counts of one part."""

    def run(part: pd.DataFrame) -> pd.DataFrame:
        counts = {r.mask: (int(r.docs), int(r.good), int(r.toxic)) for r in part.itertuples()}
        diagram, steps = Diagram(filters, counts), []
        for swap in (None, *adjacent_swaps(len(filters))):
            if swap is not None:
                diagram.swap(swap)
            order = "".join(diagram.order)
            steps += [(order, i, name, *kept[:1], *gone) for i, (name, kept, gone) in enumerate(diagram.all_pass(), 1)]
        found = pd.DataFrame(steps, columns=["filter_order", "step", "name", "kept", "removed", "good_lost", "toxic_lost"])
        fails = {f: sum(c[0] for m, c in counts.items() if m >> i & 1) for i, f in enumerate(filters)}
        alone = {f: counts.get(1 << i, (0,))[0] for i, f in enumerate(filters)}
        found["part"] = part.part.iloc[0]
        found["redundant"] = found.name.map(fails) - found.removed
        found["unique_fails"] = found.name.map(alone)
        found["shapley"] = found.groupby("name").removed.transform("sum")
        return found[[c.split()[0] for c in STEPS.split(", ")]]

    return run


def audit_filters(counts: DataFrame, filters: str) -> DataFrame:
    """One row for each part, order of ``filters`` and step, with what the step's filter does there.

    ``counts`` is a table like that of ``failure_counts``, with at most one row
    for each part and mask. ``removed`` documents fail the filter and passed all
    before it; ``redundant`` ones fail it, but were gone already. ``shapley`` is
    what the filter removes over all orders; divided by their number, it is its
    fair share of all removed documents. No documents give no rows.
    """
    return counts.groupBy("part").applyInPandas(order_steps(filters), STEPS)


def document_filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """Length, repetition, capitals, markup and copy filters over ``documents``, by language."""
    counts = failure_counts(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
    return audit_filters(counts, FILTERS)
