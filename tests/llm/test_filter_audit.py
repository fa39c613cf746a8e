"""The filter audit against running every order of the filters, on small made-up texts."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter

from tableprof.llm.filter_audit import failure_cells, order_effects


def fails(doc_id, text, earliest):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    tests = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
        "D": bool(re.search("[#$%&*|]", text)),
        "E": doc_id is not None and doc_id > earliest.get(text, doc_id),
    }
    return "".join(letter for letter, failed in tests.items() if failed)


def brute(docs, labels):
    earliest = {}
    for doc_id, text, _ in docs:
        if doc_id is not None:
            earliest[text or ""] = min(doc_id, earliest.get(text or "", doc_id))
    rows = [(lang or "", fails(i, text or "", earliest), labels.get(i, (0, 0))) for i, text, lang in docs]
    result, removed_by = {}, Counter()
    for order in map("".join, itertools.permutations("ABCDE")):
        for part in {part for part, *_ in rows}:
            left = [row for row in rows if row[0] == part]
            gone = []
            for step, letter in enumerate(order, 1):
                now = [row for row in left if letter in row[1]]
                left = [row for row in left if letter not in row[1]]
                result[part, order, step] = [
                    len(left),
                    len(now),
                    sum(letter in row[1] for row in gone),
                    sum(row[1] == letter for row in now + left + gone),
                    sum(row[2][0] == 1 for row in now),
                    sum(row[2][1] == 1 for row in now),
                ]
                removed_by[part, letter] += len(now)
                gone += now
    return {key: (*figures, removed_by[key[0], key[1][key[2] - 1]]) for key, figures in result.items()}


def test_matches_running_every_order(spark):
    random.seed(4)
    texts = [None, "", "one two", "A B C", "odd # sign", "w " * 250, "w " * 250 + "$ X" + "Y" * 90]
    texts += [" ".join(f"{random.choice('aB')}{random.randrange(n)}" for _ in range(230)) for n in (30, 900, 900)]
    docs = [(random.randrange(90), random.choice(texts), random.choice([None, "", "en", "de"])) for _ in range(120)]
    docs += docs[:5] + [(None, "one two", "en"), (None, None, None)]
    labels = {k: (random.choice([0, 1, None]), random.choice([0, 1])) for k in range(0, 90, 2)}
    found = order_effects(
        failure_cells(
            spark.createDataFrame(docs, "doc_id long, text string, lang string"),
            spark.createDataFrame([(k, *v) for k, v in labels.items()], "doc_id long, quality int, toxic int"),
        )
    )
    rows = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in found.collect()}
    assert rows == brute(docs, labels)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert order_effects(failure_cells(docs, labels)).count() == 0
