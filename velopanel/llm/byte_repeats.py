"""Removal of byte strings that occur more than once, by sorted suffixes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from velopanel.llm.repeats import as_bytes, covered, repeated_runs, texts_with_runs, with_key
from velopanel.llm.tokens import sha256
from velopanel.sources.tables import read_table

#: Bytes in a repeated string, and in the prefix that groups strings before they are sorted.
WINDOW, PREFIX = 200, 16


def _bytes(text: bytes) -> np.ndarray:
    return np.frombuffer(text, np.uint8)


def remove_repeated_strings(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept`` (binary) and its hash.

    Sampled splitters deal strings out by a fingerprint of one of their 16-byte
    parts, each partition sorts its own by fingerprints, and equal neighbours,
    also across partitions, are repeats.
    Every byte covered by ``window`` bytes that start more than once goes;
    matches never cross documents. A null text is empty. What remains may cut a
    multi-byte character, so it is binary. Every row is compared with all others,
    also rows without an id, with a repeated id, or equal to another row.
    """
    docs = with_key(as_bytes(docs))
    runs = repeated_runs(docs, _bytes, window, PREFIX)

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, places in zip(batch.column(1), batch.column(2)):
                text = text.as_py()
                gone = covered(places.values.to_numpy() if places.is_valid else None, len(text), window)
                kept = np.frombuffer(text, np.uint8)[~gone].tobytes() if gone.any() else text
                spans = int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(gone[:1].sum())
                out.append((len(text), int(gone.sum()), spans, kept, sha256(kept)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, zip(*out))],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"],
            )

    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string"
    return texts_with_runs(docs, runs).mapInArrow(strip, schema)


def document_byte_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What removing repeated 200-byte strings leaves of each of ``documents``."""
    return remove_repeated_strings(read_table(spark, root, "documents")).drop("kept")
