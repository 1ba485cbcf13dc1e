"""Number of vocabulary pieces in each text, without building the pieces."""

from __future__ import annotations

import base64
import os
from collections import deque
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from velopanel.llm.repeats import as_bytes
from velopanel.sources.tables import read_table

#: Words whose counts a Python worker remembers.
REMEMBERED = 500_000


def read_pieces(path: str) -> list[bytes]:
    """The pieces of a rank file: one base64 piece and its rank a line."""
    with open(path, "rb") as file:
        return [base64.b64decode(line.split()[0]) for line in file if line.strip()]


class PieceCounter(dict):
    """Greedy longest-match piece counts of words, in time linear in their length.

    A trie of the vocabulary has, for each node, the node to go on from when no
    child fits and the number of pieces that are then complete. All 256 bytes
    are pieces, so every word can be cut up. As a dict it maps words to counts.
    """

    def __init__(self, pieces: Iterable[bytes]):
        super().__init__()
        pieces = {*pieces, *(bytes([b]) for b in range(256))} - {b""}
        self.step: dict[int, int] = {}
        ends, parents = [False], [(0, 0)]
        for piece in sorted(pieces):
            node = 0
            for byte in piece:
                edge = node << 8 | byte
                if edge not in self.step:
                    self.step[edge] = len(ends)
                    ends.append(False)
                    parents.append((node, byte))
                node = self.step[edge]
            ends[node] = True
        children: dict[int, list[int]] = {}
        for node, (parent, _) in enumerate(parents[1:], 1):
            children.setdefault(parent, []).append(node)
        self.back, self.done = [-1] * len(ends), [0] * len(ends)
        queue = deque(children.get(0, ()))
        while queue:
            node = queue.popleft()
            queue.extend(children.get(node, ()))
            if ends[node]:
                self.back[node], self.done[node] = 0, 1
                continue
            parent, byte = parents[node]
            at, done = self.back[parent], self.done[parent]
            while (at << 8 | byte) not in self.step:
                at, done = self.back[at], done + self.done[at]
            self.back[node], self.done[node] = self.step[at << 8 | byte], done

    def __missing__(self, word: bytes) -> int:
        step, node, count = self.step, 0, 0
        for byte in b" " + word:
            while (after := step.get(node << 8 | byte)) is None:
                count += self.done[node]
                node = self.back[node]
            node = after
        while node:
            count += self.done[node]
            node = self.back[node]
        self[word] = count
        return count


def count_tokens(docs: DataFrame, pieces: Iterable[bytes]) -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_tokens`` of each text.

    Texts are cut at ASCII white space; each word, with one space before it, is
    cut into the longest pieces from left to right. Null and blank texts have 0.
    """
    counter = PieceCounter(pieces)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, tokens = [], []
            for text in batch.column(1):
                own = text.as_py().split()
                words.append(len(own))
                tokens.append(sum(map(counter.__getitem__, own)))
                if len(counter) > REMEMBERED:
                    counter.clear()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(words, pa.int64()), pa.array(tokens, pa.int64())],
                ["doc_id", "n_words", "n_tokens"],
            )

    return as_bytes(docs).mapInArrow(run, "doc_id long, n_words long, n_tokens long")


def document_token_counts(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts of ``documents``; ``vocabulary`` is a rank file, by default one in ``TOKENIZER_DIR``."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return count_tokens(read_table(spark, root, "documents"), read_pieces(path))
