"""Language of each text, by character models with interpolated Kneser-Ney smoothing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velopanel.session import new_run_dir
from velopanel.sources.tables import read_table

#: Characters in the longest context and the next one, and the models' discount.
ORDER, DISCOUNT = 4, 0.75
#: Texts of each language used to calibrate, about.
CALIBRATION_TEXTS = 250
_CHUNK = 2_000_000
_LETTERS: list[np.ndarray] = []
#: The tables that this process built last, by the folder of their counts.
_TABLES: dict[str, "Tables"] = {}


def characters(text: str) -> tuple[np.ndarray, bool]:
    """Lower-cased letters with one space for whatever is between them; whether there is a letter."""
    if not _LETTERS:
        _LETTERS.append(np.array([chr(i).isalpha() for i in range(0x110000)]))
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)
    letter = _LETTERS[0][codes]
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    keep[0] = True
    return np.where(letter, codes, 32)[keep].astype(np.uint64) & np.uint64(0xFFFF), bool(letter.any())


def grams(codes: np.ndarray, order: int = ORDER) -> np.ndarray:
    """Runs of ``order`` characters, 16 bits each."""
    n = max(codes.size - order + 1, 0)
    packed = np.zeros(n, np.uint64)
    for i in range(order):
        packed = (packed << np.uint64(16)) | codes[i : i + n]
    return packed


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the runs in each language's texts, merged as they grow."""
    waiting: dict[str, list[np.ndarray]] = {}
    size: dict[str, int] = {}
    totals: dict[str, pd.Series] = {}

    def merge(lang):
        keys, counts = np.unique(np.concatenate(waiting.pop(lang)), return_counts=True)
        size[lang] = 0
        new = pd.Series(counts, keys)
        totals[lang] = totals[lang].add(new, fill_value=0) if lang in totals else new

    def rows(lang):
        total = totals.pop(lang)
        return pa.RecordBatch.from_pydict(
            {"lang": [lang] * total.size, "gram": total.index.to_numpy().view(np.int64), "count": total.to_numpy(np.int64)}
        )

    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            codes, letters = characters(text.as_py())
            if letters and codes.size < ORDER:
                codes = np.pad(codes, (ORDER - codes.size, 0), constant_values=32)
            found = grams(codes)
            waiting.setdefault(lang, []).append(found)
            size[lang] = size.get(lang, 0) + found.size
            if size[lang] > _CHUNK:
                merge(lang)
                if totals[lang].size > _CHUNK:
                    yield rows(lang)
    for lang in [*waiting]:
        merge(lang)
    for lang in [*totals]:
        yield rows(lang)


class Tables:
    """For each order: sorted keys of runs with their log probability in each
    language, and sorted keys of contexts with their log weight of shorter runs."""

    def __init__(self, path: str, languages: list[str]):
        counts = pq.read_table(path, columns=["lang", "gram", "count"])
        self.languages, self.runs, self.contexts = languages, {}, {}
        lang = pc.index_in(counts["lang"], pa.array(languages, pa.string())).to_numpy()
        mask = lambda n: np.uint64(2 ** (16 * n) - 1)
        keys, row = np.unique(counts["gram"].to_numpy().view(np.uint64), return_inverse=True)
        table = np.zeros((keys.size, len(self.languages)))
        np.add.at(table, (row, lang), counts["count"].to_numpy())
        levels = {ORDER: (keys, table)}
        for n in range(ORDER - 1, 0, -1):  # shorter runs count by how many characters precede them
            longer, seen = levels[n + 1]
            keys, row = np.unique(longer & mask(n), return_inverse=True)
            table = np.zeros((keys.size, len(self.languages)))
            np.add.at(table, row, seen > 0)
            levels[n] = keys, table
        self.floor = -np.log(levels[1][0].size + 1)
        for n in range(1, ORDER + 1):
            keys, table = levels[n]
            contexts, row = np.unique(keys >> np.uint64(16), return_inverse=True)
            total, kinds = (np.zeros((contexts.size, len(self.languages))) for _ in range(2))
            np.add.at(total, row, table)
            np.add.at(kinds, row, table > 0)
            left = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
            shorter = np.exp(self.score(n - 1, keys & mask(n - 1)))
            chance = np.maximum(table - DISCOUNT, 0) / np.maximum(total[row], 1) + left[row] * shorter
            self.runs[n] = keys, np.log(chance).astype(np.float32)
            self.contexts[n] = contexts, np.log(left).astype(np.float32)

    def score(self, n: int, runs: np.ndarray) -> np.ndarray:
        if not n:
            return np.full((runs.size, len(self.languages)), self.floor, np.float32)
        keys, chances = self.runs[n]
        at = np.minimum(np.searchsorted(keys, runs), keys.size - 1)
        scores = chances[at]
        new = np.flatnonzero(keys[at] != runs)
        if new.size:
            context = runs[new] >> np.uint64(16)
            keys, weights = self.contexts[n]
            at = np.minimum(np.searchsorted(keys, context), keys.size - 1)
            weight = np.where((keys[at] == context)[:, None], weights[at], 0)
            scores[new] = weight + self.score(n - 1, runs[new] & np.uint64(2 ** (16 * (n - 1)) - 1))
        return scores


class LanguageModels:
    """Models of ``languages`` whose counts are stored in the shared folder ``path``.

    They grow with the corpus, so each process that scores texts reads the
    counts and builds its tables itself; only the path travels with a task.
    """

    def __init__(self, path: str, languages: list[str]):
        self.path, self.languages = path, languages
        self.limits, self.sharpness = np.full(len(languages), np.inf), 10.0

    def _score(self, n: int, runs: np.ndarray) -> np.ndarray:
        if self.path not in _TABLES:
            _TABLES.clear()
            _TABLES[self.path] = Tables(self.path, self.languages)
        return _TABLES[self.path].score(n, runs)

    def entropy(self, codes: np.ndarray) -> np.ndarray:
        """Mean negative log probability of a character in each language."""
        total, n = np.zeros(len(self.languages)), max(codes.size - ORDER + 1, 0)
        if not n:
            order = codes.size
            return -self._score(order, grams(codes, order))[0] if order else total
        for first in range(0, n, 200_000):
            total -= self._score(ORDER, grams(codes[first : first + 200_000 + ORDER - 1])).sum(0, dtype=float)
        return total / n

    def calibrate(self, right: np.ndarray, entropies: np.ndarray) -> None:
        """Fit the probability's sharpness and each language's highest likely entropy.

        ``right`` has the number of each text's language, ``entropies`` a row for each text.
        """
        if not right.size:
            return
        margin = entropies - entropies.min(1, keepdims=True)
        loss = lambda s: (np.log(np.exp(-s * margin).sum(1)) + s * margin[np.arange(right.size), right]).mean()
        self.sharpness = min((1.0, 2.0, 5.0, 10.0, 20.0, 50.0), key=loss)
        own = entropies[np.arange(right.size), right]
        for i in np.unique(right):
            self.limits[i] = own[right == i].mean() + 5 * own[right == i].std() + 0.1

    def classify(self, text: str | None) -> tuple[str, float, bool]:
        codes, letters = characters(text or "")
        if not letters or not self.languages:
            return "und", 0.0, False
        entropy = self.entropy(codes)
        best = int(entropy.argmin())
        score = 1 / np.exp(self.sharpness * (entropy[best] - entropy)).sum()
        return self.languages[best], float(score), bool(entropy[best] <= self.limits[best])


def _entropies(models: LanguageModels):
    """The number of each text's language and the text's entropy in all of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
                codes, letters = characters(text)
                if letters and lang in models.languages:
                    row = [[models.languages.index(lang)], [models.entropy(codes).tolist()]]
                    yield pa.RecordBatch.from_arrays([*map(pa.array, row)], ["lang", "entropy"])

    return run


def learn_languages(labelled: DataFrame) -> LanguageModels:
    """Models of every ``lang`` from all labelled texts; rows lacking either are left out.

    Runs are counted over all texts, and the models hold every one of them. About
    ``CALIBRATION_TEXTS`` different texts of each language, drawn by a hash, set
    the limits beyond which a text is rejected.
    """
    spark, path = labelled.sparkSession, f"{new_run_dir(labelled.sparkSession, 'languages')}/counts"
    labelled = labelled.select("lang", "text").dropna()
    schema = "lang string, gram long, count long"
    counts = labelled.mapInArrow(_count, schema)
    counts.groupBy("lang", "gram").agg(F.sum("count").alias("count")).write.parquet(path)
    names = spark.read.schema(schema).parquet(path).select("lang").distinct().collect()
    models = LanguageModels(path, sorted(r.lang for r in names))
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("texts"))
    drawn = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) * F.col("texts") < CALIBRATION_TEXTS << 20
    sample = labelled.join(F.broadcast(sizes), "lang").filter(drawn).select("lang", "text").distinct()
    known = sorted(sample.mapInArrow(_entropies(models), "lang long, entropy array<double>").collect())
    models.calibrate(np.array([r.lang for r in known], int), np.array([r.entropy for r in known]))
    return models


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``accepted`` for each whole text.

    The language with the lowest entropy per character is predicted; ``score``
    is its calibrated probability among the known ones. ``accepted`` is false
    where the entropy is higher than that language's texts have. A text that is
    null or has no letter is ``und`` with score 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [models.classify(text.as_py()) for text in batch.column(1)]
            names = ["doc_id", "lang_pred", "score", "accepted"]
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, zip(*found))], names)

    schema = "doc_id long, lang_pred string, score double, accepted boolean"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def held_out(doc_id: str = "doc_id"):
    """A fourth of all documents, by a checksum of the id, for measuring accuracy."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of each of ``documents``, learned from those not held out."""
    docs = read_table(spark, root, "documents")
    found = identify_languages(docs, learn_languages(docs.filter(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "accepted")
