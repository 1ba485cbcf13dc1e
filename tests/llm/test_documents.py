"""Text operators against brute-force versions, on small invented rows and on documents."""

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from velopanel.llm import contamination, language, mixing, near_duplicates, personal_data, quality, token_counts
from velopanel.sources.tables import read_table

SCHEMA = "doc_id long, text string, lang string, source string, row string, places long"


def docs_of(spark, rows, schema=SCHEMA):
    """Rows with an id and a text, and maybe a language and a source; other columns stay null."""
    width = schema.count(",") + 1
    return spark.createDataFrame([tuple(r) + (None,) * (width - len(r)) for r in rows], schema).repartition(3)


def sentence(rng, n, letters="abcdefgh"):
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 6))) for _ in range(n))


def test_near_duplicates(spark):
    rng = random.Random(1)
    base = [sentence(rng, 200) for _ in range(6)]
    edited = base[0].split()
    edited[100] = "changed"
    far = base[1].split()
    far[::10] = ["changed"] * 20
    many = [" ".join(w if i != k * 9 else "other" for i, w in enumerate(base[5].split())) for k in range(20)]
    texts = [*base, base[0], " ".join(edited), " ".join(far), "two words", "two  words", "", None, *many]
    found = near_duplicates.near_duplicate_classes(docs_of(spark, enumerate(texts))).collect()
    classes = {r.doc_id: r.class_id for r in found}
    assert len(found) == len(texts)
    assert classes[6] == classes[7] == 0 and classes[10] == 9 and {classes[i] for i in range(13, 33)} == {5}
    assert all(classes[i] == i for i in (0, 1, 2, 3, 4, 5, 8, 9, 11, 12))


def test_copies_nearer_to_their_source_than_to_each_other(spark):
    """Each copy has changes of its own; all are linked through the text they come from."""
    rng = random.Random(5)
    source = [f"word{i}" for i in range(200)]
    texts = [" ".join(source)]
    for copy in range(300):
        words = list(source)
        for change in range(3):
            words[rng.randrange(5, 195)] = f"new{copy}x{change}"
        texts.append(" ".join(words))
    found = near_duplicates.near_duplicate_classes(docs_of(spark, enumerate(texts))).collect()
    assert len(found) == len(texts)
    assert sum(r.class_id == 0 for r in found) >= 0.99 * len(texts)


def test_pairs_that_are_just_similar_enough(spark):
    """Each pair shares 80 of 100 shingles; all of them meet in a band."""
    texts = []
    for pair in range(1500):
        words = [f"w{pair}x{i}" for i in range(94)]
        texts += [" ".join(words), " ".join(words[:84] + [f"v{pair}x{i}" for i in range(10)])]
    found = near_duplicates.near_duplicate_classes(docs_of(spark, enumerate(texts))).collect()
    assert [r.doc_id for r in found if r.class_id != r.doc_id // 2 * 2] == []


@pytest.fixture
def pairs_in_one_bucket(spark, monkeypatch):
    """Texts 2n and 2n + 1 are near copies; all texts share one bucket, and most of them differ from its leaders."""
    buckets_of = near_duplicates.buckets_of
    one = F.array(F.lit(1).cast("long"))
    monkeypatch.setattr(near_duplicates, "buckets_of", lambda signed: buckets_of(signed.withColumn("bands", one)))
    monkeypatch.setattr(near_duplicates, "TILE", 7, raising=False)
    rng, texts = random.Random(3), []
    for _ in range(30):
        text = sentence(rng, 100)
        texts += [text, text + " more"]
    return docs_of(spark, enumerate(texts))


def test_pairs_in_one_large_bucket(pairs_in_one_bucket):
    found = near_duplicates.near_duplicate_classes(pairs_in_one_bucket).collect()
    assert [r.doc_id for r in found if r.class_id != r.doc_id // 2 * 2] == []


def test_one_text_of_each_pair_stays(spark, small_root, pairs_in_one_bucket):
    kept = corpus_pipeline.one_of_each_class(spark, pairs_in_one_bucket, small_root).collect()
    assert sorted(r.doc_id for r in kept) == list(range(0, 60, 2))


def test_classes_of_a_long_chain(spark):
    order = list(range(60))
    random.Random(2).shuffle(order)
    links = [(max(p), min(p)) for p in zip(order[:40], order[1:40])] + [(59, 58)] * (set(order[40:]) >= {58, 59})
    found = near_duplicates.connected(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.doc_id for r in found if r.class_id == min(order[:40])} == set(order[:40]) - {min(order[:40])}


def test_languages_of_held_out_documents(spark, mid_root):
    docs = read_table(spark, mid_root, "documents")
    found = language.document_languages(spark, mid_root).join(docs, "doc_id").collect()
    assert len(found) == docs.count()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) and 0 <= r.score <= 1 for r in found)
    known = [r for r in found if r.held_out and r.lang]
    assert sum(r.lang_pred == r.lang for r in known) >= 0.98 * len(known)


def test_texts_without_a_language(spark):
    rows = [(1, "the cat sat on the mat", "en"), (2, "le chat est sur la table", "fr"), (3, "no label")]
    models = language.learn_languages(docs_of(spark, rows))
    odd = docs_of(spark, [(1, None), (2, ""), (3, "12 34!"), (4, "a"), (5, "the mat"), (6, "la table" * 500)])
    found = {r.doc_id: r.lang_pred for r in language.identify_languages(odd, models).collect()}
    assert [found[i] for i in (1, 2, 3)] == ["und"] * 3 and found[4] in ("en", "fr")
    assert (found[5], found[6]) == ("en", "fr")
    assert language.learn_languages(docs_of(spark, [])).languages == []


def test_every_language_is_learned_and_calibrated(spark):
    """A table sorted by language, a language of single letters, and one text that makes up most rows."""
    rng = random.Random(2)
    texts = lambda letters, n: [" ".join("".join(rng.choices(letters, k=6)) for _ in range(30)) for _ in range(n)]
    rows = [("aa", t) for t in texts("abcd", 600)] + [("bb", t) for t in texts("mnop", 300)] + [("bb", "mon pop")] * 2000 + [("cc", "ж")] * 3
    labelled = spark.createDataFrame(rows, "lang string, text string").coalesce(1)
    models = language.learn_languages(labelled)
    assert models.languages == ["aa", "bb", "cc"] and np.isfinite(models.limits).all()
    assert [models.classify(t)[0] for t in ("dacb abba", "pomp", "ж")] == ["aa", "bb", "cc"]
    again = language.learn_languages(labelled.repartition(7))
    assert again.sharpness == models.sharpness and np.allclose(again.limits, models.limits)


def test_small_language_beside_a_very_large_one(spark):
    """The large one has over two million runs of characters, each more frequent than any of the small one."""
    rng = random.Random(8)
    large = ["".join(chr(0x4E00 + rng.randrange(20_000)) for _ in range(50_000)) for _ in range(41)]
    rows = [(i, text, "large") for i, text in enumerate(large * 2)] + [(99, "le chat est sur la table", "small")]
    models = language.learn_languages(docs_of(spark, rows))
    found = language.identify_languages(docs_of(spark, [(1, "le chat"), (2, large[0][:90])]), models).collect()
    assert {r.doc_id: r.lang_pred for r in found} == {1: "small", 2: "large"}


def test_model_chances_sum_to_one(spark):
    models = language.learn_languages(docs_of(spark, [(1, "abab abba baab", "x"), (2, "bbb aab", "y")]))
    for context in ("ab", "zz", " a"):
        runs = [language.grams(language.characters("")[0][:0], 3)]
        codes = [ord(c) for c in context]
        runs = [(codes[0] << 32) | (codes[1] << 16) | ord(c) for c in "ab "]
        import numpy as np

        total = np.exp(models._score(3, np.array(runs, np.uint64))).sum(0)
        assert (total <= 1.0001).all() and (total > 0.7).all()


def test_contamination(spark):
    rng = random.Random(3)
    items = [sentence(rng, 30) for _ in range(5)] + ["Short item, three", "", None]
    texts = [sentence(rng, 100) for _ in range(12)]
    texts[0] += " " + items[0].upper()
    texts[1] = items[1][40:] + "; " + texts[1]
    texts[2] = " ".join(items[2].split()[:12]) + " " + texts[2]
    texts[3] += " short-ITEM... three"
    texts[4] = items[3] + " " + items[4] + " " + items[3]
    texts += ["", None, "é" + items[0], "short item"]
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {r.doc_id: r for r in contamination.find_contamination(docs_of(spark, enumerate(texts)), benchmark).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        own, hit, names = words(text), set(), set()
        for item_id, item in enumerate(items):
            item = words(item)
            n = min(13, len(item))
            windows = {tuple(item[j : j + n]) for j in range(len(item) - n + 1)} if n else set()
            for j in range(len(own) - n + 1):
                if tuple(own[j : j + n]) in windows:
                    hit |= set(range(j, j + n))
                    names.add(str(item_id))
        r = found[i]
        assert (r.n_words, r.n_hit, r.n_items) == (len(own), len(hit), len(names))
        assert r.items_sha256 == hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
        assert r.contaminated == (bool(hit) and 20 * len(hit) >= len(own))


@pytest.mark.parametrize("whole", [False, True])
def test_contamination_needs_one_worker_a_task(spark, small_root, whole):
    """Each pass over the texts in Python keeps another worker, with its own memory, in every task."""
    docs, benchmark = (read_table(spark, small_root, name) for name in ("documents", "benchmark"))
    found = contamination.find_contamination(docs, benchmark, whole)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("MapInArrow") == 1


def test_benchmark_in_blocks_gives_the_same(spark, small_root, monkeypatch):
    whole = {r.doc_id: r for r in contamination.document_contamination(spark, small_root).collect()}
    monkeypatch.setattr(contamination, "BLOCK_WORDS", 1500)
    assert {r.doc_id: r for r in contamination.document_contamination(spark, small_root).collect()} == whole


def test_benchmark_in_blocks_keeps_every_row(spark, monkeypatch):
    """Rows without an id and rows that share one are judged each by itself."""
    monkeypatch.setattr(contamination, "BLOCK_WORDS", 100)
    items = [sentence(random.Random(i), 30) for i in range(8)]
    rows = [(None, items[0]), (None, "clean"), (None, items[1]), (5, "clean too"), (5, items[2] + " " + items[3])]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = contamination.find_contamination(docs_of(spark, rows), benchmark, whole=True).collect()
    judged = Counter((r.doc_id, r.row.text, r.n_items, r.contaminated) for r in found)
    assert judged == Counter((i, text, n, n > 0) for (i, text), n in zip(rows, (1, 0, 1, 0, 2)))


def test_token_counts(spark):
    pieces = [b" a", b" ab", b"bc", b"abcd", b"b", b" abcx", b"cab", b"ca"]
    rng = random.Random(4)
    texts = [" ".join("".join(rng.choice("abcdx") for _ in range(rng.randint(1, 12))) for _ in range(40)) for _ in range(20)]
    texts += ["", None, "é\tabcx"]

    def greedy(word):
        n = 0
        while word:
            word = word[max((len(p) for p in pieces if word.startswith(p)), default=1) :]
            n += 1
        return n

    for r in token_counts.count_tokens(docs_of(spark, enumerate(texts)), pieces).collect():
        words = (texts[r.doc_id] or "").encode().split()
        assert (r.n_words, r.n_tokens) == (len(words), sum(greedy(b" " + w) for w in words))


# Invented personal data, made up for these tests.
ADDRESSES = "Mail a.b+c@x-1.example.org, or @no.one or x@y or me@a.b@c.d."
NUMBERS = "At 10.0.0.1 and 1.2.3.4.5.6.7.8 not 300.1.1.1; 4111 1111 1111 1111 or 4111-1111-1111-1112, +1 (042) 555-7845 +12"


def forms(text):
    """The fixed forms by plain regular expressions."""
    spans = []
    for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text):
        spans.append((m.start(), 0, m.end()))
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m[0].split(".")):
            spans.append((m.start(), 1, m.end()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(d) for d in re.sub("[^0-9]", "", m[0])][::-1]
        if 14 <= len(digits) <= 19 and sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(digits)) % 10 == 0:
            spans.append((m.start(), 2, m.end()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 10 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def test_fixed_forms_of_personal_data(spark, mid_root):
    rng = random.Random(6)
    texts = [ADDRESSES, NUMBERS, ADDRESSES + NUMBERS, "", None]
    texts += ["".join(rng.choice("0123456789..@+- a(") for _ in range(400)) for _ in range(300)]
    texts += [r.text for r in read_table(spark, mid_root, "documents").select("text").collect()]
    for r in personal_data.find_personal_data(docs_of(spark, enumerate(texts))).collect():
        want = forms(texts[r.doc_id] or "")
        listed = ",".join(f"{personal_data.KINDS[k]}:{s}:{e}" for s, k, e in want)
        counts = Counter(k for _, k, _ in want)
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(counts[k] for k in range(4))
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert set(filter(None, listed.split(","))) <= set(r.spans.split(","))


def test_identifiers_found_by_context(spark):
    """Numbers of one kind follow one phrase; most have a fixed form, one hasn't."""
    texts = [f"Please write to contact address user{i}@mail.example.org today" for i in range(12)]
    texts += ["You may write to contact address user77(at)mail today", "Order 123456789 of item box-20001 arrived"]
    found = {r.doc_id: r for r in personal_data.find_personal_data(docs_of(spark, enumerate(texts))).collect()}
    assert found[12].spans.startswith("id:33:") and "[ID]" in found[12].clean
    assert found[13].spans == "" and found[13].clean == texts[13] and "[EMAIL]" in found[3].clean


def test_identifiers_are_whole_words(spark):
    """The identifiers are made up: digits near the end of a word, and a very long key."""
    texts = [f"Please write to contact address user{i}@mail.example.org today" for i in range(20)]
    names = ["AB12345", "jane_doe42", "k3y" * 70]
    texts += [f"You may write to contact address {name} today" for name in names]
    found = {r.doc_id: r for r in personal_data.find_personal_data(docs_of(spark, enumerate(texts))).collect()}
    for i, name in enumerate(names, 20):
        assert found[i].spans == f"id:33:{33 + len(name)}"
        assert found[i].clean == "You may write to contact address [ID] today"


def test_identifiers_in_any_number_of_contexts(spark):
    """Each of 10,200 made-up phrases has made-up addresses and one identifier after it."""
    names = ["".join("abcdefghij"[int(d)] for d in f"{i:05}") for i in range(10_200)]
    lines = lambda name: [*(f"{name} is u{k}@x.org" for k in range(5)), f"{name} is badge-12345"]
    texts = ["\n".join(line for name in names[i : i + 100] for line in lines(name)) for i in range(0, len(names), 100)]
    rows = [*enumerate(texts), (None, texts[0]), (None, "no number"), (0, texts[0])]
    found = personal_data.find_personal_data(docs_of(spark, rows)).collect()
    assert sorted(r.spans.count("id:") for r in found) == [0] + [100] * (len(rows) - 1)
    assert not any("badge" in r.clean for r in found)


def test_quality(spark, mid_root):
    labels = {r.doc_id: r for r in read_table(spark, mid_root, "labels").collect()}
    found = {r.doc_id: r.keep for r in quality.document_quality(spark, mid_root).collect()}
    fit = [found[i] for i, r in labels.items() if r.quality == 1 and r.toxic == 0]
    unfit = [found[i] for i, r in labels.items() if r.quality == 0 or r.toxic == 1]
    assert sum(fit) >= 0.97 * len(fit) and sum(unfit) <= 0.1 * len(unfit)


def test_quality_without_labels(spark):
    labels = spark.createDataFrame([(None, 1, None), (9, None, None)], "doc_id long, quality int, toxic int")
    docs = docs_of(spark, [(1, None), (2, " "), (3, "a plain sentence about bikes")])
    found = {r.doc_id: r.keep for r in quality.judge_quality(docs, quality.learn_quality(docs, labels)).collect()}
    assert found[1] is False and found[2] is False and set(found) == {1, 2, 3}


def test_targets_by_repeated_sharing(spark, small_root):
    rows = mixing.document_mix(spark, small_root).collect()
    texts = {r.doc_id: r for r in read_table(spark, small_root, "documents").collect()}
    assert len(rows) == len(texts)
    sizes = Counter()
    for r in texts.values():
        sizes[r.source] += len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))
    names = sorted(sizes, key=lambda s: (s is None, s))
    weights, left, targets = {s: i % 3 + 1 for i, s in enumerate(names)}, sum(sizes.values()), {}
    while True:  # fill up sources until none is above its limit
        open_ = [s for s in names if s not in targets]
        share = left / max(sum(weights[s] for s in open_), 1)
        full = [s for s in open_ if share * weights[s] > 3 * sizes[s]]
        if not full:
            targets |= {s: share * weights[s] for s in open_}
            break
        for s in full:
            targets[s], left = 3 * sizes[s], left - 3 * sizes[s]
    taken = Counter()
    for r in rows:
        taken[r.source] += r.taken
        assert abs(r.target - targets[r.source]) < 1e-6 * max(r.target, 1) and 0 <= r.taken <= 3 * r.size
    assert all(abs(taken[s] - targets[s]) <= 0.02 * targets[s] + 16 for s in names)
    assert sorted(mixing.document_mix(spark, small_root).collect()) == sorted(rows)


def test_mix_of_odd_rows(spark):
    docs = docs_of(spark, [(1, None, None, "a"), (2, "x y", None, None), (3, "", None, "b"), (4, "x " * 900, None, "c")])
    found = {r.doc_id: r.taken for r in mixing.mix_sources(docs).collect()}
    assert found[1] == found[3] == 0 and found[2] == 6 and found[4] > 800
    assert mixing.mix_sources(docs_of(spark, [])).count() == 0


def test_pipeline(spark, mid_root):
    docs = read_table(spark, mid_root, "documents")
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        after = stage(spark, docs, mid_root)
        if number < 4:
            assert after.schema.simpleString() == docs.schema.simpleString(), name
        assert 0 < after.count() <= docs.count()
    assert corpus_pipeline.run(spark, mid_root).filter("taken > 0").count() > 300


def test_duplicates_among_rows_without_an_id_or_with_a_repeated_one(spark, small_root):
    one, two, three, four = (sentence(random.Random(i), 80) for i in range(4))
    rows = [(None, one), (None, two), (None, two), (7, three), (7, three), (8, four), (None, four), (9, None), (9, None)]
    kept = corpus_pipeline.one_of_each_class(spark, docs_of(spark, rows), small_root).collect()
    assert Counter((r.doc_id, r.text) for r in kept) == Counter([(None, one), (None, two), (7, three), (8, four), (9, None)])


@pytest.mark.parametrize("stage", [s for _, s in corpus_pipeline.STAGES], ids=[n for n, _ in corpus_pipeline.STAGES])
def test_stages_of_an_empty_table(spark, small_root, stage):
    docs = read_table(spark, small_root, "documents").limit(0)
    assert stage(spark, docs, small_root).count() == 0


@pytest.mark.parametrize("stage", [f for _, f in corpus_pipeline.STAGES], ids=lambda f: f.__name__)
def test_stages_keep_columns_of_any_name(spark, small_root, stage):
    docs = read_table(spark, small_root, "documents").limit(60)
    docs = docs.withColumns({"a b": F.lit(1), "a.b": F.struct(F.lit(2).alias("c d")), "row": F.lit("x"), "b`c": F.array(F.lit(3))})
    kept = stage(spark, docs, small_root)
    assert kept.count() > 0
    if stage is not corpus_pipeline.STAGES[-1][1]:
        assert kept.schema.names == docs.schema.names


def test_address_with_very_many_zeros(spark):
    texts = ["0" * 5000 + "1.2.3.4 ", "1.2.3." + "0" * 5000 + "256", "ref " + "x" * 90 + " 12"]
    got = personal_data.find_personal_data(docs_of(spark, enumerate(texts))).orderBy("doc_id").collect()
    assert [r.n_ip for r in got] == [1, 0, 0]


def test_contexts_hold_long_words_in_full():
    text = f"see {'Long' * 60} number7 X1234"
    assert personal_data._context(text, text.index("X1234")) == f"{'long' * 60} number0"
    assert personal_data._context("id X1", 3) == "id" and personal_data._context("X1", 0) == ""
