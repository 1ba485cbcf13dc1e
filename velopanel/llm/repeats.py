"""Passages that occur more than once in a corpus, found by sorting suffixes.

A passage repeats when the ``window`` tokens at its start also start anywhere
else. Sorting every suffix of the corpus would shuffle many times its size, so
suffixes are sorted in groups that shrink from level to level:

1. Each window is assigned to its smallest ``lead``-token prefix (the
   *anchor*). Equal windows have equal anchors, so neighbouring windows with
   one anchor travel as one row: the anchor's fingerprint and that of all the
   text the windows cover.
2. The rows are range-partitioned by sampled splitters and sorted within each
   partition. A row equal to its neighbour is a repeat as a whole; a row whose
   anchor stands alone holds no repeat.
3. The remaining runs of windows take their text along, are dealt out and
   sorted by anchor, and each partition sorts the windows of every anchor it
   holds in full.
4. Anchors that reach over the edge of a partition, such as that of a passage
   shared by a third of all documents, are dealt out again by more of their
   text: first in short runs of windows, then window by window. Rows at the
   edges of partitions are then compared across them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velopanel.llm.tokens import BASE, Rolling, mix, powers, spread
from velopanel.session import new_run_dir

#: Windows handled at a time, which bounds memory for very long texts.
PIECE = 1 << 20
ROW = "key long, body long, doc_id long, place long"
MARKED = ROW + ", repeats boolean, open boolean"
TEXT = "key long, doc_id long, place long, text binary"
_FIELDS = ("key", "body", "doc_id", "place")
_TEXT_FIELDS = ("key", "doc_id", "place", "text")


def pack(start: np.ndarray, count: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """First window, number of windows and distance to the anchor in one integer."""
    return (start.astype(np.int64) << 24) | (count.astype(np.int64) << 12) | (anchor - start).astype(np.int64)


def unpack(place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    start = place >> 24
    return start, (place >> 12) & 4095, start + (place & 4095)


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbouring values."""
    span = 1
    while 2 * span <= width:
        values, span = np.minimum(values[:-span], values[span:]), 2 * span
    rest = width - span
    return np.minimum(values[: values.size - rest], values[rest:]) if rest else values


def anchored(codes: np.ndarray, window: int, lead: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Key, body and place of each run of windows that share one anchor."""
    found = []
    for first in range(0, max(codes.size - window + 1, 0), PIECE):
        rolling = Rolling(codes[first : first + PIECE + window - 1])
        leads = rolling.each(lead)
        low = np.uint64((1 << 21) - 1)
        ranked = (leads & ~low) | np.arange(leads.size, dtype=np.uint64)
        at = (_smallest(ranked, window - lead + 1) & low).astype(np.int64)
        start = np.concatenate(([0], np.flatnonzero(at[1:] != at[:-1]) + 1))
        end = np.append(start[1:], at.size)
        at = at[start]
        body = rolling.between(start, end - 1 + window) ^ (at - start).astype(np.uint64)
        found.append((leads[at], body, pack(start + first, end - start, at + first)))
    if not found:
        return (np.empty(0, np.uint64),) * 2 + (np.empty(0, np.int64),)
    return tuple(np.concatenate(x) for x in zip(*found))


def _runs(encode: Callable[[bytes], np.ndarray], window: int, lead: int) -> Callable:
    """An Arrow function that cuts each text into runs of windows with one anchor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, held = [], 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                key, body, place = anchored(spread(encode(text.as_py())), window, lead)
                kept.append((key.view(np.int64), body.view(np.int64), np.full(key.size, doc_id), place))
                held += key.size
                if held > 100_000:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*kept)], _FIELDS)
                    kept, held = [], 0
            if held:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*kept)], _FIELDS)

    return run


def _texts_of_runs(encode: Callable[[bytes], np.ndarray], window: int, lead: int) -> Callable:
    """An Arrow function that gives the symbols of the runs listed with each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, ids, found, texts = [], [], [], []
            for doc_id, text, places in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                symbols, places = encode(text.as_py()), places.values.to_numpy()
                start, count, anchor = unpack(places)
                leads = spread(symbols[anchor[:, None] + np.arange(lead)])
                keys.append((leads * powers(BASE, lead)).sum(1, dtype=np.uint64).view(np.int64))
                ids.append(np.full(places.size, doc_id))
                found.append(places)
                texts += [symbols[a:b].tobytes() for a, b in zip(start.tolist(), (start + count - 1 + window).tolist())]
                if len(texts) > 20_000:
                    yield pa.RecordBatch.from_arrays(
                        [*(pa.array(np.concatenate(x)) for x in (keys, ids, found)), pa.array(texts)], _TEXT_FIELDS
                    )
                    keys, ids, found, texts = [], [], [], []
            if texts:
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(np.concatenate(x)) for x in (keys, ids, found)), pa.array(texts)], _TEXT_FIELDS
                )

    return run


def _sort_windows(kind: np.dtype, window: int, size: int) -> Callable:
    """An Arrow function that finds repeated windows among runs sorted by key.

    Runs with the first or the last key of a partition may have equals in other
    partitions. They come out as ``open``, cut into pieces of ``size`` windows at
    fixed distances from the anchor; the new key covers all that the windows of
    a full piece share. Of equal pieces in the partition one stays open.
    """

    def settle(rows: pa.Table, first: bool, last: bool) -> pa.RecordBatch:
        key, doc_id, place = (rows.column(i).to_numpy() for i in range(3))
        symbols = np.frombuffer(b"".join(rows.column(3).to_pylist()), kind)
        rolling = Rolling(spread(symbols))
        start, count, anchor = unpack(place)
        begin = np.cumsum(count + window - 1) - (count + window - 1)
        outside = (first & (key == key[0])) | (last & (key == key[-1]))

        inside = np.flatnonzero(~outside)
        run = np.repeat(inside, count[inside])
        shift = np.arange(run.size) - np.repeat(np.cumsum(count[inside]) - count[inside], count[inside])
        prints = rolling.between(begin[run] + shift, begin[run] + shift + window)
        order = np.argsort(prints)
        equal = prints[order][1:] == prints[order][:-1]
        again = np.zeros(run.size, bool)
        again[order[1:][equal]] = again[order[:-1][equal]] = True
        # Neighbouring repeated windows of one run become one row.
        begins = np.flatnonzero(again & ~(np.append(False, again)[:-1] & (shift > 0)))
        ends = np.flatnonzero(again & ~np.append((again & (shift > 0))[1:], False)) if run.size else begins
        settled = pack(start[run[begins]] + shift[begins], ends - begins + 1, start[run[begins]] + shift[begins])

        outer = np.flatnonzero(outside)
        low, high = ((anchor - start - count + 1) // size)[outer], ((anchor - start) // size)[outer]
        number = high - low + 1
        run_, piece = np.repeat(outer, number), np.arange(number.sum())
        piece += np.repeat(low - np.cumsum(number) + number, number)
        shared = anchor[run_] - piece * size
        one = np.maximum(start[run_], shared - size + 1)
        end = np.minimum(start[run_] + count[run_] - 1, shared) + window
        move = begin[run_] - start[run_]
        keys = mix(rolling.between(shared + move, shared + move + window - size + 1) + piece.astype(np.uint64))
        bodies = rolling.between(one + move, end + move) ^ (anchor[run_] - one).astype(np.uint64)
        order = np.lexsort((bodies, keys))
        equal = (keys[order][1:] == keys[order][:-1]) & (bodies[order][1:] == bodies[order][:-1])
        again, spare = np.zeros(run_.size, bool), np.zeros(run_.size, bool)
        again[order[1:][equal]] = again[order[:-1][equal]] = spare[order[1:][equal]] = True
        texts = [None if s else symbols[a:b].tobytes() for s, a, b in zip(spare, one + move, end + move)]

        none = np.zeros(begins.size, np.int64)
        return pa.RecordBatch.from_arrays(
            [pa.array(np.append(none, keys.view(np.int64))), pa.array(np.append(none, bodies.view(np.int64))),
             pa.array(np.append(doc_id[run[begins]], doc_id[run_])),
             pa.array(np.append(settled, pack(one, end - window - one + 1, anchor[run_]))),
             pa.array(np.append(none == 0, again)), pa.array(np.append(none != 0, ~spare)),
             pa.array([None] * begins.size + texts, pa.binary())],
            (*_FIELDS, "repeats", "open", "text"),
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, first = None, True
        for batch in chain(batches, [None]):
            if batch is not None:
                held = pa.Table.from_batches([*(held.to_batches() if held else []), batch])
                if held.num_rows < 10_000:
                    continue
            if held is None or not held.num_rows:
                continue
            keys = held.column(0).to_numpy()
            full = keys.size if batch is None else int(np.searchsorted(keys, keys[-1]))
            if full:
                yield settle(held.slice(0, full), first, batch is None)
                held, first = held.slice(full), False

    return run


def _mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each row of a sorted partition with its neighbours.

    ``repeats``: a neighbour is equal. ``open``: a neighbour shares the key but
    not the body, or the row lies at the partition's edge, where one neighbour
    is out of sight. Rows that are neither are dropped.
    """
    held, before = None, None
    for batch in chain(batches, [None]):
        if batch is not None and not batch.num_rows:
            continue
        if held is not None:
            key, body = (held.column(i).to_numpy() for i in (0, 1))
            after = None if batch is None else (batch.column(0)[0].as_py(), batch.column(1)[0].as_py())
            edge = np.zeros(key.size, bool)
            edge[0], edge[-1] = before is None, edge[-1] or after is None or (key.size == 1 and before is None)
            keys = np.concatenate(([before[0] if before else ~key[0]], key, [after[0] if after else ~key[-1]]))
            bodies = np.concatenate(([before[1] if before else 0], body, [after[1] if after else 0]))
            same_key, same_body = keys[1:] == keys[:-1], bodies[1:] == bodies[:-1]
            equal, near = same_key & same_body, same_key & ~same_body
            repeats, open_ = equal[1:] | equal[:-1], near[1:] | near[:-1] | edge
            kept = pa.array(repeats | open_)
            yield pa.RecordBatch.from_arrays(
                [*held.columns, pa.array(repeats), pa.array(open_)], (*_FIELDS, "repeats", "open")
            ).filter(kept)
            before = (int(key[-1]), int(body[-1]))
        held = batch


def repeated_runs(docs: DataFrame, encode: Callable[[bytes], np.ndarray], window: int, lead: int) -> DataFrame:
    """``doc_id`` and ``runs``: the places of all windows that start more than once.

    ``docs`` has ``key`` and ``text`` (binary, no nulls), as ``with_key`` makes
    them; ``encode`` turns a text into an array of symbols. The result names keys
    as ``doc_id``. Documents without a repeat have no row.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("key").alias("doc_id"), "text")
    folder = new_run_dir(spark, "repeats")

    def stored(rows: DataFrame, compare: Callable, name: str, order: tuple[str, ...], schema: str) -> DataFrame:
        dealt = rows.repartitionByRange(*order).sortWithinPartitions(*order)
        dealt.mapInArrow(compare, schema).write.parquet(f"{folder}/{name}")
        return spark.read.schema(schema).parquet(f"{folder}/{name}")

    found = [stored(docs.mapInArrow(_runs(encode, window, lead), ROW), _mark, "runs", _FIELDS, MARKED)]
    places = found[0].filter("open").groupBy("doc_id").agg(F.collect_set("place").alias("places"))
    texts = docs.join(places, "doc_id").mapInArrow(_texts_of_runs(encode, window, lead), TEXT)
    for size in (window // 8 + 1, 1):
        compare = _sort_windows(encode(b"").dtype, window, size)
        found.append(stored(texts, compare, f"windows{size}", _TEXT_FIELDS[:3], f"{MARKED}, text binary"))
        texts = found[-1].filter("open").select(*_TEXT_FIELDS)
    shared = stored(found[-1].filter("open").select(*_FIELDS), _mark, "shared", _FIELDS, MARKED)
    # Single windows at the edges of partitions: at most two a partition.
    edges = shared.filter("open").groupBy("key").agg(F.collect_list(F.struct("doc_id", "place")).alias("at"))
    places = edges.filter("size(at) > 1").select(F.inline("at"))
    for marked in (*found, shared):
        places = places.union(marked.filter("repeats").select("doc_id", "place"))
    return places.groupBy("doc_id").agg(F.collect_set("place").alias("runs"))


def covered(runs: np.ndarray | None, size: int, window: int) -> np.ndarray:
    """Which of ``size`` tokens lie in a repeated window."""
    if runs is None or not size:
        return np.zeros(size, bool)
    start, count, _ = unpack(runs)
    steps = np.zeros(size + 1, np.int64)
    np.add.at(steps, np.minimum(start, size), 1)
    np.add.at(steps, np.minimum(start + count - 1 + window, size), -1)
    return np.cumsum(steps[:-1]) > 0


def with_key(docs: DataFrame) -> DataFrame:
    """Add ``key``, a hash of id and text: rows without an id, or with one id but other texts, stay apart.

    Rows that are equal in both share a key, and the places of their repeats.
    """
    return docs.withColumn("key", F.xxhash64("doc_id", "text"))


def texts_with_runs(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and the ``runs`` found under the row's ``key``."""
    return docs.join(runs.withColumnRenamed("doc_id", "key"), "key", "left").select("doc_id", "text", "runs")


def as_bytes(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the text's UTF-8 bytes, empty for null."""
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    return docs.select(F.col("doc_id").cast("long"), text.alias("text"))


def map_rows(docs: DataFrame, function: Callable, schema: str, kept: DataFrame | None = None) -> DataFrame:
    """Apply an Arrow function to the columns of ``as_bytes`` and a third one, the full ``row``.

    The text is taken out of the row in Python, so that long texts are sent there once.
    With ``kept``, a selection of the columns of ``docs`` that has the text, the row holds only those.
    """
    kept = docs if kept is None else kept
    names = kept.columns
    place = names.index("text") if "text" in names else [name.lower() for name in names].index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def with_text(batch: pa.RecordBatch) -> pa.RecordBatch:
            doc_id, row = batch.columns
            text = row.field(place).cast(pa.binary()).fill_null(b"")
            return pa.RecordBatch.from_arrays([doc_id, text, row], ["doc_id", "text", "row"])

        return function(map(with_text, batches))

    return docs.select(F.col("doc_id").cast("long"), whole_row(kept)).mapInArrow(run, schema + row_type(kept))


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def whole_row(docs: DataFrame) -> Column:
    """All columns as ``row``, whatever their names are."""
    return F.struct(*map(_quoted, docs.columns)).alias("row")


def _type(kind: T.DataType) -> str:
    if isinstance(kind, T.StructType):
        return f"struct<{', '.join(f'{_quoted(f.name)}: {_type(f.dataType)}' for f in kind)}>"
    if isinstance(kind, T.ArrayType):
        return f"array<{_type(kind.elementType)}>"
    if isinstance(kind, T.MapType):
        return f"map<{_type(kind.keyType)}, {_type(kind.valueType)}>"
    return kind.simpleString()


def row_type(docs: DataFrame) -> str:
    """The type of ``row``, to end a schema with."""
    return f", row {_type(docs.schema)}"
