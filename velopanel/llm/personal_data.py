"""Personal data in texts: fixed forms, and identifiers found by their context."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velopanel.llm.repeats import as_bytes, map_rows
from velopanel.llm.tokens import sha256, small_batches, word_codes
from velopanel.session import new_run_dir
from velopanel.sources.tables import read_table

#: Kinds in the order in which spans with one start are listed.
KINDS = ("email", "ip", "card", "phone", "id")
#: A context is trusted if so many different identifiers follow it and such a
#: share of them is known.
SUPPORT, CONFIDENCE, ROUNDS = 5, 0.8, 3
COUNTS = ("n_email", "n_ip", "n_card", "n_phone")

_DIGIT = re.compile("[0-9]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NUMBERED = re.compile(r"(?<!\S)[^\s0-9]*[0-9]\S*")
_EDGES = "\"'`()[]{}<>,;:.!?*#$%&="


def _luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind and end of each e-mail address, IP address, card and phone number."""
    found, at, last = [], text.find("@"), 0
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            last = domain.end()
            found.append((start, 0, last))
        at = text.find("@", max(at + 1, last))
    if not _DIGIT.search(text):
        return found
    for chain in _DOTTED.finditer(text):
        if chain[0].count(".") >= 3:
            parts, start = chain[0].split("."), chain.start()
            for i in range(0, len(parts) - 3, 4):
                end = start + len(".".join(parts[i : i + 4]))
                if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in parts[i : i + 4]):
                    found.append((start, 1, end))
                start = end + 1
    for match in _CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and _luhn(digits):
            found.append((match.start(), 2, match.end()))
    if "+" in text:
        for match in _PHONE.finditer(text):
            if 10 <= sum(map(str.isdigit, match[0])) <= 15:
                found.append((match.start(), 3, match.end()))
    return sorted(found)


def _context(text: str, start: int) -> str:
    """The last two words before ``start``, lower-cased, digits as 0."""
    size = 48
    while len(words := text[max(0, start - size) : start].split()) < 3 and size < start:
        size *= 2  # until both words are whole
    return _DIGIT.sub("0", " ".join(words[-2:]).lower())


def _others(text: str, spans: list[tuple[int, int, int]]) -> Iterator[tuple[int, int]]:
    """Whole words with digits outside ``spans``, of 6 characters or more without punctuation at their ends."""
    taken, i = sorted(spans), 0
    for match in _NUMBERED.finditer(text) if _DIGIT.search(text) else ():
        word = match[0]
        start = match.start() + len(word) - len(word.lstrip(_EDGES))
        end = match.end() - len(word) + len(word.rstrip(_EDGES))
        while i < len(taken) and taken[i][2] <= start:
            i += 1
        if end - start >= 6 and not any(s < end for s, _, e in taken[i : i + 4] if e > start):
            yield start, end


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts and hash of each text's fixed forms; these and other words with digits, with their contexts."""
    for batch in small_batches(batches):
        rows, found, ends = [], [], [0]
        for text in batch.column(1):
            text = text.as_py().decode()
            base = base_spans(text)
            listed = ",".join(f"{KINDS[k]}:{s}:{e}" for s, k, e in base)
            rows.append((*(sum(k == kind for _, k, _ in base) for kind in range(4)), sha256(listed.encode())))
            spans = base + [(s, 4, e) for s, e in _others(text, base)]
            found += [(s, k, e, _context(text, s), text[s:e].encode()) for s, k, e in spans]
            ends.append(len(found))
        start, kind, end, context, instance = zip(*found) if found else [()] * 5
        spans = pa.StructArray.from_arrays(
            [*(pa.array(x, pa.int64()) for x in (start, kind, end)), pa.array(context, pa.string()),
             pa.array(word_codes(instance).view(np.int64))],
            ["start", "kind", "end", "context", "instance"],
        )
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *map(pa.array, zip(*rows)), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), spans),
             *batch.columns[2:]],
            ["doc_id", *COUNTS, "base_sha256", "found", "row"][: 5 + batch.num_columns],
        )


def trusted_contexts(found: DataFrame) -> DataFrame:
    """Contexts that personal data follows, learned from the fixed forms.

    Contexts and the instances that follow them form a graph. In each round a
    context's score is the share of its distinct instances that are known;
    instances of trusted contexts become known for the next round.
    """
    spark, folder = found.sparkSession, new_run_dir(found.sparkSession, "contexts")
    schema = "context string, instance long, known boolean"
    rows = found.groupBy("context", "instance").agg(F.max(F.col("kind") < 4).alias("known"))
    rows.write.parquet(f"{folder}/round0")
    for turn in range(ROUNDS):
        graph = spark.read.schema(schema).parquet(f"{folder}/round{turn}")
        share = F.avg(F.col("known").cast("int"))
        scored = graph.groupBy("context").agg(F.count("*").alias("instances"), share.alias("share"))
        trusted = scored.filter((F.col("instances") >= SUPPORT) & (F.col("share") >= CONFIDENCE) & (F.col("context") != ""))
        if turn < ROUNDS - 1:
            new = graph.join(trusted, "context", "left_semi").select("instance").distinct().withColumn("new", F.lit(True))
            after = graph.join(new, "instance", "left")
            after = after.select("context", "instance", (F.col("known") | F.coalesce("new", F.lit(False))).alias("known"))
            after.write.parquet(f"{folder}/round{turn + 1}")
    return trusted.select("context")


def _cleaned(text: str | None, spans: list[tuple[int, int, int]]) -> str | None:
    if text is None:
        return None
    parts, last = [], 0
    for start, kind, end in spans:
        if start >= last:
            parts += [text[last:start], f"[{KINDS[kind].upper()}]"]
        last = max(last, end)
    return "".join(parts) + text[last:]


def _with_spans(docs: DataFrame, kept: DataFrame | None = None) -> DataFrame:
    """Counts and all ``spans`` of each text, with those columns of it that ``kept`` has as ``row``.

    What is found in each text is stored under a key of its own, since ids may
    be null or repeated. Words in trusted contexts are joined back by that key;
    they are stored first, so that where they are few the texts stay in place.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "personal")
    schema = ("doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, "
              "found array<struct<start: long, kind: long, end: long, context: string, instance: long>>")
    rows = map_rows(docs, _scan, schema, kept) if kept else as_bytes(docs).mapInArrow(_scan, schema)
    rows = rows.withColumn("key", F.monotonically_increasing_id())
    rows.write.parquet(f"{folder}/found")
    rows = spark.read.schema(rows.schema).parquet(f"{folder}/found")
    found = rows.select("key", F.inline("found"))
    span = lambda x: F.struct(x["start"].alias("start"), x["kind"].alias("kind"), x["end"].alias("end"))
    more = found.filter("kind = 4").join(trusted_contexts(found), "context", "left_semi")
    more = more.groupBy("key").agg(F.collect_list(F.struct("start", "kind", "end")).alias("more"))
    more.write.parquet(f"{folder}/more")
    more = spark.read.schema(more.schema).parquet(f"{folder}/more")
    base = F.transform(F.filter("found", lambda x: x["kind"] < 4), span)
    spans = F.when(F.col("more").isNull(), base).otherwise(F.sort_array(F.concat(base, "more")))
    return rows.join(more, "key", "left").withColumn("spans", spans).drop("key", "found", "more")


def _listed(spans: str) -> Column:
    kinds = F.array(*map(F.lit, KINDS))
    name = lambda x: F.concat_ws(":", F.get(kinds, x["kind"].cast("int")), x["start"], x["end"])
    return F.array_join(F.transform(spans, name), ",")


def find_personal_data(docs: DataFrame, whole: bool = False) -> DataFrame:
    """Personal data in each text, with a text in which placeholders replace it.

    E-mail and IP addresses, card and phone numbers have fixed forms. The words
    before them are learned as contexts, and other words with digits in trusted
    contexts are found as ``id``. Returns ``doc_id``, a count of each fixed
    form, ``base_sha256`` (hash of the fixed forms' ``kind:start:end``),
    ``spans`` (all of them) and ``clean``; with ``whole``, also ``row`` with the
    document's own columns. A null text is empty, and its ``clean`` stays null.
    """
    found = _with_spans(docs, docs if whole else docs.select("text"))
    clean = F.udf(_cleaned, "string", useArrow=True)("row.text", "spans")
    row = ["row"] if whole else []
    return found.select("doc_id", *COUNTS, "base_sha256", _listed("spans").alias("spans"), clean.alias("clean"), *row)


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in each of ``documents``."""
    return _with_spans(read_table(spark, root, "documents")).withColumn("spans", _listed("spans"))
