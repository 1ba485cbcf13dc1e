"""Removal of word passages that occur more than once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from velopanel.llm.repeats import as_bytes, covered, repeated_runs, texts_with_runs, with_key
from velopanel.llm.tokens import sha256, word_codes
from velopanel.sources.tables import read_table

#: Words in a window, and in the prefix that groups windows before they are sorted.
WINDOW, PREFIX = 35, 4


def _words(text: bytes) -> np.ndarray:
    return (word_codes(text.split()) >> np.uint64(32)).astype(np.uint32)


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed``, ``kept`` (the remaining text) and its hash.

    Words are separated by ASCII white space. Every word covered by ``window``
    words that also start anywhere else goes, in all its places. No suffix tree
    is built: windows are grouped by a prefix of ``PREFIX`` words, and only where
    that prefix occurs again are they sorted, in groups cut by longer prefixes
    where one is too large. Equal neighbours are what a tree would hold as a
    node so deep with two suffixes below it.

    Null and blank texts have no words. Every row is compared with all others,
    also rows without an id, with a repeated id, or equal to another row.
    """
    docs = with_key(as_bytes(docs))
    runs = repeated_runs(docs, _words, window, PREFIX)

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, places in zip(batch.column(1), batch.column(2)):
                words = text.as_py().split()
                gone = covered(places.values.to_numpy() if places.is_valid else None, len(words), window)
                kept = b" ".join([w for w, g in zip(words, gone.tolist()) if not g] if gone.any() else words)
                out.append((len(words), int(gone.sum()), kept.decode("utf-8", "replace"), sha256(kept)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, zip(*out))], ["doc_id", "n_words", "n_removed", "kept", "kept_sha256"]
            )

    schema = "doc_id long, n_words long, n_removed long, kept string, kept_sha256 string"
    return texts_with_runs(docs, runs).mapInArrow(strip, schema)


def document_word_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What removing repeated 35-word passages leaves of each of ``documents``."""
    return remove_repeated_passages(read_table(spark, root, "documents")).drop("kept")
