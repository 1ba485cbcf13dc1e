"""Repeated passages against a brute-force count of every window."""

import hashlib
import random
from collections import Counter

import pytest

from velopanel.llm.byte_repeats import remove_repeated_strings
from velopanel.llm.word_repeats import remove_repeated_passages


def brute_force(sequences, window):
    """Positions covered by a window that starts more than once, per sequence."""
    seen = Counter(s[i : i + window] for s in sequences for i in range(len(s) - window + 1))
    gone = []
    for s in sequences:
        hit = [False] * len(s)
        for i in range(len(s) - window + 1):
            if seen[s[i : i + window]] > 1:
                hit[i : i + window] = [True] * window
        gone.append(hit)
    return gone


@pytest.fixture(scope="module")
def corpus():
    """Made-up texts: copies, shared passages, edits, periodic and odd ones."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7)))
    texts = [" ".join(word() for _ in range(rng.randint(1, 400))) for _ in range(40)]
    passage = " ".join(word() for _ in range(60))
    for i in range(0, 40, 2):
        at = rng.randint(0, len(texts[i]))
        texts[i] = texts[i][:at] + " " + passage + " " + texts[i][at:]
    edited = texts[3].split()
    edited[:: 50] = ["changed"] * len(edited[::50])
    texts += [texts[1], texts[1], " ".join(edited), "to be or " * 90, "x" * 700, "one\ttwo\x0bthree four", "", " \n", None]
    return list(enumerate(texts))


def rows(spark, corpus):
    docs = spark.createDataFrame([(i, t, "spare") for i, t in corpus], "doc_id long, text string, kept string")
    return docs.repartition(5)


def test_word_passages(spark, corpus):
    words = [tuple((t or "").encode().split()) for _, t in corpus]
    got = {r.doc_id: r for r in remove_repeated_passages(rows(spark, corpus)).collect()}
    assert len(got) == len(corpus)
    for i, (own, gone) in enumerate(zip(words, brute_force(words, 35))):
        kept = b" ".join(w for w, g in zip(own, gone) if not g)
        assert (got[i].n_words, got[i].n_removed) == (len(own), sum(gone))
        assert got[i].kept_sha256 == hashlib.sha256(kept).hexdigest() and got[i].kept == kept.decode()


def test_byte_strings(spark, corpus):
    texts = [(t or "").encode() for _, t in corpus]
    got = {r.doc_id: r for r in remove_repeated_strings(rows(spark, corpus)).collect()}
    assert len(got) == len(corpus)
    for i, (text, gone) in enumerate(zip(texts, brute_force(texts, 200))):
        kept = bytes(b for b, g in zip(text, gone) if not g)
        spans = sum(g and not (j and gone[j - 1]) for j, g in enumerate(gone))
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans) == (len(text), sum(gone), spans)
        assert bytes(got[i].kept) == kept and got[i].kept_sha256 == hashlib.sha256(kept).hexdigest()


def test_rows_without_an_id_or_with_a_shared_one(spark, corpus):
    """Ids say nothing here: some are null, the others shared; many rows are equal in everything."""
    texts = [t for _, t in corpus] + [corpus[5][1]] * 30
    docs = spark.createDataFrame([(None if i % 3 else i % 2, t) for i, t in enumerate(texts)], "doc_id long, text string")
    for remove, window, split in ((remove_repeated_passages, 35, bytes.split), (remove_repeated_strings, 200, bytes)):
        tokens = [tuple(split((t or "").encode())) for t in texts]
        wanted = Counter()
        for i, (own, gone) in enumerate(zip(tokens, brute_force(tokens, window))):
            kept = [w for w, g in zip(own, gone) if not g]
            kept = b" ".join(kept) if split is bytes.split else bytes(kept)
            wanted[None if i % 3 else i % 2, sum(gone), hashlib.sha256(kept).hexdigest()] += 1
        assert Counter((r.doc_id, r.n_removed, r.kept_sha256) for r in remove(docs.repartition(5)).collect()) == wanted


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_passages(docs).count() == 0 and remove_repeated_strings(docs).count() == 0
