"""Documents fit for training, by a scorer learned from weak labels."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velopanel.llm.repeats import as_bytes, map_rows
from velopanel.llm.tokens import small_batches, word_codes
from velopanel.sources.tables import read_table

#: Labelled documents used to fit the scorer, and its number of hashed words.
SAMPLE, FEATURES = 20_000, 1 << 18
#: A word is an insult if so many toxic documents have it and such a share of its documents is toxic.
INSULT_DOCS, INSULT_SHARE = 5, 0.9
#: Features summed at a time, which bounds memory while fitting.
_PART = 1 << 19
LABELLERS = ("symbols", "capitals", "repetition", "fragments", "insults", "reviewer")
_ALPHANUMERIC = bytes(c for c in range(256) if chr(c).isalnum() or c > 127 or c in b" \t\n\r\v\f.,;:'\"-()?!")
_NOT_CAPITAL = bytes(c for c in range(256) if not 65 <= c <= 90)
_NOT_LETTER = bytes(c for c in range(128) if not chr(c).isalpha())
_STRIP = b".,;:!?\"'()[]{}*#$%&|"


def word_features(words: list[bytes]) -> np.ndarray:
    """Hashed distinct words, lower-cased and without punctuation at their ends."""
    return np.unique(word_codes([w.strip(_STRIP).lower() for w in set(words)]) % np.uint64(FEATURES)).astype(np.int64)


def votes(text: bytes, words: list[bytes], features: np.ndarray, insults: np.ndarray) -> list[int]:
    """What each heuristic labeller says: 1 unfit, 0 fit, -1 nothing."""
    if not words:
        return [1, -1, -1, 1, -1]
    n, size = len(words), len(text)
    letters = len(text.translate(None, _NOT_LETTER))
    symbols = len(text.translate(None, _ALPHANUMERIC)) / size
    capitals = len(text.translate(None, _NOT_CAPITAL)) / max(letters, 1)
    again = sum(a == b for a, b in zip(words, words[1:])) / n
    bare = sum(len(w) == 1 and not w.isalnum() for w in words) / n
    scale = lambda x, fit, unfit: 1 if x >= unfit else 0 if x <= fit else -1
    return [
        scale(symbols, 0.01, 0.04),
        scale(capitals, 0.1, 0.3) if letters >= 20 else -1,
        scale(again, 0.05, 0.2) if n >= 5 else -1,
        scale(bare, 0.02, 0.1),
        int(np.isin(features, insults, assume_unique=True).any()),
    ]


def labeller_model(patterns: list[tuple[list[int], int]], turns: int = 50) -> tuple[np.ndarray, float]:
    """Chance of each vote of each labeller for fit and unfit documents, and of being unfit.

    Expectation-maximisation over the counts of vote patterns: labellers are
    taken as independent given the class. ``[class, labeller, vote + 1]``.
    """
    chance = np.array([[[0.2, 0.75, 0.05]] * len(LABELLERS), [[0.2, 0.4, 0.4]] * len(LABELLERS)])
    unfit = 0.2
    if not patterns:
        return chance, unfit
    votes_, counts = np.array([p for p, _ in patterns]) + 1, np.array([c for _, c in patterns], float)
    for _ in range(turns):
        weight = counts * posterior(votes_ - 1, chance, unfit)
        unfit = float(np.clip(weight.sum() / counts.sum(), 1e-3, 0.5))
        for kind, own in enumerate((counts - weight, weight)):
            for vote in range(3):
                chance[kind, :, vote] = ((votes_ == vote) * own[:, None]).sum(0) + 0.1
        chance /= chance.sum(2, keepdims=True)
    return chance, unfit


def posterior(patterns: np.ndarray, chance: np.ndarray, unfit: float) -> np.ndarray:
    """Chance that documents with these votes are unfit."""
    at = np.arange(patterns.shape[1])
    logs = np.log(chance)[:, at, patterns + 1].sum(2) + np.log([[1 - unfit], [unfit]])
    return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -500, 500)))


def _totals(at: np.ndarray, size: int, worth: np.ndarray | None = None, of: np.ndarray | None = None) -> np.ndarray:
    """Sums by ``at`` of 1, or of the ``worth`` of what ``of`` names, a part at a time."""
    total = np.zeros(size)
    for start in range(0, at.size, _PART):
        part = slice(start, start + _PART)
        total += np.bincount(at[part], None if worth is None else worth[of[part]], size)
    return total


def fit_scorer(at: np.ndarray, owner: np.ndarray, labels: np.ndarray, turns: int = 200) -> np.ndarray:
    """Logistic regression on sets of features, the last weight being the constant.

    Feature ``at[i]`` belongs to the document ``owner[i]``.
    """
    size, docs = FEATURES + 2 * len(LABELLERS), len(labels)
    used = _totals(at, size)[at] >= max(5, docs // 200)
    at, owner = at[used], owner[used]
    weights, constant, squares = np.zeros(size), 0.0, np.full(size + 1, 1e-8)
    for _ in range(turns):
        score = _totals(owner, docs, weights, at) + constant
        error = (1 / (1 + np.exp(-np.clip(score, -50, 50))) - labels) / docs
        slope = np.append(_totals(at, size, error, owner) + 1e-5 * weights, error.sum())
        squares += slope**2
        step = 0.3 * slope / np.sqrt(squares)
        weights, constant = weights - step[:-1], constant - step[-1]
    return np.append(weights, constant)


def _signals(said: list[int]) -> np.ndarray:
    """Features that stand for the votes, beyond those of words."""
    return np.array([FEATURES + 2 * i + v for i, v in enumerate(said) if v >= 0], np.int64)


class QualityScorer:
    """Insults and weights learned by :func:`learn_quality`."""

    def __init__(self, insults: np.ndarray, weights: np.ndarray):
        self.insults, self.weights = insults, weights

    def __call__(self, text: bytes) -> float:
        words = text.split()
        features = word_features(words)
        said = votes(text, words, features, self.insults)
        score = self.weights[features].sum() + self.weights[_signals(said)].sum() + self.weights[-1]
        return float(1 / (1 + np.exp(-np.clip(score, -50, 50))))


def learn_quality(docs: DataFrame, labels: DataFrame) -> QualityScorer:
    """Fit the scorer on weak labels.

    Heuristic labellers vote on every document, and reviewers' ``labels``
    (``quality`` 0 or ``toxic`` 1 is unfit) where there are any. The accuracies
    of all labellers follow from how often they agree over the whole corpus;
    the resulting probabilities are what the scorer learns, on ``SAMPLE``
    labelled documents at most, drawn by a hash of the id. Insults are words of
    the sample's toxic documents.
    """
    unfit = (F.coalesce("toxic", F.lit(0)) == 1) | (F.coalesce("quality", F.lit(1)) == 0)
    labels = labels.dropna(subset=["doc_id"]).groupBy(F.col("doc_id").cast("long")).agg(
        F.max(unfit.cast("int")).alias("unfit"), F.max(F.coalesce("toxic", F.lit(0)).cast("int")).alias("toxic")
    )
    texts = as_bytes(docs)
    drawn = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            own, said = [], []
            for text in batch.column(1):
                words = text.as_py().split()
                own.append(word_features(words).astype(np.int32))
                said.append(votes(text.as_py(), words, own[-1], np.empty(0, np.int32))[:-1])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[2:4], pa.array(own, pa.list_(pa.int32())), pa.array(said, pa.list_(pa.int32()))],
                ["unfit", "toxic", "features", "votes"],
            )

    sample = texts.join(F.broadcast(drawn), "doc_id").mapInArrow(
        features, "unfit int, toxic int, features array<int>, votes array<int>"
    ).toArrow()
    toxic, marked = sample["toxic"].to_numpy() == 1, sample["unfit"].to_numpy().astype(int)
    given, features_of = sample["votes"].to_pylist(), sample["features"].combine_chunks()
    del sample
    at = features_of.flatten().to_numpy()
    owner = np.repeat(np.arange(len(given), dtype=np.int32), np.diff(features_of.offsets.to_numpy()))
    bad, every = _totals(at[toxic[owner]], FEATURES), _totals(at, FEATURES)
    insults = np.flatnonzero((bad >= INSULT_DOCS) & (bad >= INSULT_SHARE * every))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            said = []
            for text in batch.column(1):
                words = text.as_py().split()
                said.append(votes(text.as_py(), words, word_features(words), insults))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(said, pa.list_(pa.int32()))], ["doc_id", "votes"])

    said = texts.mapInArrow(vote, "doc_id long, votes array<int>").join(labels, "doc_id", "left")
    said = said.groupBy(F.concat("votes", F.array(F.coalesce("unfit", F.lit(-1)))).alias("votes")).count().collect()
    chance, share = labeller_model(sorted((r["votes"], r["count"]) for r in said))
    if not given:
        given, marked = [[-1] * (len(LABELLERS) - 2)], np.zeros(1, int)
    insulting = set(owner[np.isin(at, insults)].tolist())
    given = [[*v, int(i in insulting)] for i, v in enumerate(given)]
    chances = posterior(np.column_stack([np.array(given), marked]), chance, share)
    signals = [_signals(v).astype(np.int32) for v in given]
    at = np.concatenate([at, *signals])
    owner = np.append(owner, np.repeat(np.arange(len(given), dtype=np.int32), [s.size for s in signals]))
    return QualityScorer(insults, fit_scorer(at, owner, chances))


def judge_quality(docs: DataFrame, scorer: QualityScorer, whole: bool = False) -> DataFrame:
    """``doc_id``, the chance that a document is ``unfit``, and whether to ``keep`` it.

    With ``whole``, column ``row`` holds the document's own columns. Null and
    blank texts are judged as texts without words, which are unfit.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = [text.as_py() for text in batch.column(1)]
            unfit = np.array([scorer(text) if text.strip() else 1.0 for text in texts])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(unfit), pa.array(unfit < 0.5), *batch.columns[2:]],
                ["doc_id", "unfit", "keep", "row"][: 1 + batch.num_columns],
            )

    schema = "doc_id long, unfit double, keep boolean"
    return map_rows(docs, run, schema) if whole else as_bytes(docs).mapInArrow(run, schema)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Which of ``documents`` are fit for training."""
    docs = read_table(spark, root, "documents")
    return judge_quality(docs, learn_quality(docs, read_table(spark, root, "labels")))
