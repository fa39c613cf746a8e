"""License scans against a plain version on small made-up texts."""

from __future__ import annotations

import math
import random
import re

from tableprof.llm import licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def brute(text, containment):
    words = words_of(text)
    places = [
        (k, label) for k in range(len(words)) for phrase, label in licenses.PHRASES if words[k:][: len(phrase.split())] == phrase.split()
    ]
    notices = set()
    for k, line in enumerate((text or "").split("\n")):
        for n, (label, notice) in enumerate(licenses.NOTICES):
            wanted = set(words_of(notice))
            both = len(wanted & set(words_of(line)))
            if both >= math.ceil(containment * len(wanted) - 1e-9):
                notices.add((n, label, k, round(both / len(wanted), 9)))
    starts = [k for k, _ in places]
    return (
        len(words),
        len(places),
        min(starts, default=None),
        max(starts, default=None),
        sorted({label for _, label in places}),
        sorted(found[1:] for found in notices),
    )


def test_matches_a_plain_search(spark):
    random.seed(3)
    pool = [w for _, notice in licenses.NOTICES for w in notice.split()] + ["MIT", "license,", "cc", "BY", "İpsum", "a.b", "--"]
    texts = [None, "", " ", "mit license mit license", "CC-BY cc  by\ncc\nby", "mit licenses", "x" * 50_000 + " Apache License"]
    for _ in range(150):
        lines = []
        for _ in range(random.randrange(1, 5)):
            line = random.choice(licenses.NOTICES)[1].split() if random.random() < 0.6 else random.choices(pool, k=9)
            for _ in range(random.randrange(0, 4)):
                line[random.randrange(len(line))] = random.choice(pool)
            random.shuffle(line) if random.random() < 0.2 else None
            lines.append(random.choice((" ", "  ", ", ")).join(line))
        texts.append("\n".join(lines))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for containment in (0.9, 0.6):
        for row in licenses.find_licenses(docs, containment=containment).collect():
            own = row.licenses
            notices = sorted((n.label, n.line, round(n.containment, 9)) for n in own.notices)
            found = (own.n_words, own.n_named, own.first_word, own.last_word, own.named, notices)
            assert found == brute(row.text, containment), row.text[:300]


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, "MIT License", 1), (None, "MIT License", 1)], "doc_id long, text string, licenses int")
    assert [r.licenses.named for r in licenses.find_licenses(docs).collect()] == [["mit"], ["mit"]]
    assert licenses.find_licenses(docs.limit(0)).count() == 0
