"""Token codes and rolling fingerprints shared by the text operators."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

#: Odd multiplier of the rolling fingerprint, and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)


_BLANK = re.compile(rb"[\x20\x09-\x0D]")


def pieces(text: bytes, size: int = 1 << 22) -> Iterator[bytes]:
    """A text in pieces of about ``size`` bytes, cut before white space, so that no word is split."""
    start = 0
    while start < len(text):
        blank = _BLANK.search(text, start + size)
        end = blank.start() if blank else len(text)
        yield text[start:end]
        start = end


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit fingerprints."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_codes(words: list[bytes]) -> np.ndarray:
    """A 64-bit code for each word."""
    if not words:
        return np.empty(0, np.uint64)
    return pd.util.hash_array(np.array(words, dtype=object), categorize=False)


def spread(symbols: np.ndarray) -> np.ndarray:
    """A 64-bit code for each of many small symbols."""
    return mix((symbols.astype(np.uint64) + np.uint64(1)) * np.uint64(BASE))


def powers(base: int, n: int, kept: dict = {}) -> np.ndarray:
    if base not in kept or kept[base].size < n:
        p = np.full(max(n, 1 << 16), base, np.uint64)
        p[0] = 1
        kept[base] = np.cumprod(p, out=p)
    return kept[base][:n]


class Rolling:
    """Fingerprints of any run of ``codes``, equal for equal runs wherever they lie."""

    def __init__(self, codes: np.ndarray):
        self.size = codes.size
        self._sums = np.zeros(codes.size + 1, np.uint64)
        np.cumsum(codes * powers(BASE, codes.size), out=self._sums[1:])
        self._back = powers(INVERSE, codes.size + 1)

    def each(self, length: int) -> np.ndarray:
        """Fingerprint of the run of ``length`` codes at every position."""
        n = self.size - length + 1
        return mix((self._sums[length:] - self._sums[:n]) * self._back[:n])

    def between(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Fingerprints of the runs ``start`` to ``end`` (exclusive)."""
        return mix((self._sums[end] - self._sums[start]) * self._back[start])


def small_batches(batches: Iterable[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that a worker holds fewer texts and results at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()
