"""The filter audit against applying every order of the filters to each document."""

import random
import re
from itertools import permutations

from velopanel.llm.filter_audit import FILTERS, Diagram, adjacent_swaps, audit_filters, failure_counts

SCHEMA = "doc_id long, text string, lang string, part string, mask long"
LABELS = "doc_id long, quality int, toxic int"


def invented(rng, doc_id):
    words = ["".join(rng.choice("abcdé") for _ in range(rng.randint(2, 5))) for _ in range(rng.choice([3, 150, 250]))]
    if rng.random() < 0.4:
        words = words[:20] * (len(words) // 20)
    text = rng.choice([" ", "\n", "  "]).join(words) + rng.choice(["", " a#b", " |", " -"])
    return doc_id, text.upper() if rng.random() < 0.3 else text, rng.choice(["en", "fr", None, ""])


def failures(row, rows):
    text = row[1] or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
        "D": bool(re.search("[#$%&*|]", text)),
        "E": row[0] is not None and any(o[0] is not None and o[0] < row[0] and (o[1] or "") == text for o in rows),
    }


def brute_force(rows, labels):
    found = {}
    judged = [(r[2] or "", failures(r, rows), labels.get(r[0], (0, 0))) for r in rows]
    for part in {p for p, _, _ in judged}:
        removed_in_all = dict.fromkeys(FILTERS, 0)
        for order in permutations(FILTERS):
            left = here = [j for j in judged if j[0] == part]
            for step, name in enumerate(order, 1):
                gone, left = [j for j in left if j[1][name]], [j for j in left if not j[1][name]]
                removed_in_all[name] += len(gone)
                found[part, "".join(order), step] = [
                    len(left), len(gone), sum(j[1][name] for j in here) - len(gone),
                    sum(j[1][name] and sum(j[1].values()) == 1 for j in here),
                    sum(j[2][0] == 1 for j in gone), sum(j[2][1] == 1 for j in gone)]
        for (p, order, step), values in found.items():
            if p == part:
                values.append(removed_in_all[order[step - 1]])
    return found


def test_every_order_of_odd_documents(spark):
    rng = random.Random(3)
    rows = [invented(rng, i) for i in range(150)]
    rows += [(200 + i, rows[rng.randrange(9)][1], rng.choice(["en", "fr"])) for i in range(60)]
    rows += [(300, None, "en"), (301, "", "en"), (302, None, None), (None, rows[0][1], "en"), (None, "alone", "en")]
    rows += [rows[0], rows[0], (5, rows[7][1], "fr")]  # repeated rows and a repeated id
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(0, 260, 2)}
    docs = spark.createDataFrame([(*r, "spare", 7) for r in rows], SCHEMA).repartition(4)
    marks = spark.createDataFrame([(i, *m) for i, m in labels.items()] + [(None, 1, 1)], LABELS)
    got = audit_filters(failure_counts(docs, marks), FILTERS).collect()
    found = {(r.part, r.filter_order, r.step): list(r[3:]) for r in got}
    assert len(got) == len(found) == 3 * 120 * 5
    assert found == brute_force(rows, labels)


def test_no_documents(spark):
    docs, labels = spark.createDataFrame([], SCHEMA), spark.createDataFrame([], LABELS)
    assert audit_filters(failure_counts(docs, labels), FILTERS).count() == 0


def test_swaps_reach_every_order_once():
    diagram = Diagram("pqrs", {0b0011: (4,), 0b1000: (1,)})
    orders = ["".join(diagram.order)]
    for level in adjacent_swaps(4):
        diagram.swap(level)
        orders.append("".join(diagram.order))
    assert sorted(orders) == sorted(map("".join, permutations("pqrs")))
