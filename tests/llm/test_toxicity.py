"""Finding misspelled terms, against plain edit distance on random words."""

from __future__ import annotations

import random

from tableprof.llm import toxicity


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_near_words_match_edit_distance(monkeypatch):
    random.seed(2)
    monkeypatch.setattr(toxicity, "REMEMBERED_STATES", 200)
    for edits in (0, 1, 2):
        words = {"".join(random.choices("abcé", k=random.randrange(1, 8))) for _ in range(40)}
        near = toxicity.NearWords(words, edits)
        for _ in range(600):
            word = "".join(random.choices("abcéx", k=random.randrange(0, 9)))
            assert near.within(word) == {w for w in words if distance(w, word) <= edits}, word


def test_odd_texts_and_tables(spark):
    model = toxicity.ToxicityModel(toxicity.Lexicon(frozenset({"rascal"}), frozenset()), (-2.0, 1.0, 1.0, 1.0, 0.0))
    texts = [None, "", " \n", "rascal", "rascal", "you rascl! " * 50_000]
    low, *same, one, again, many = model.scores(texts)
    assert low == same[0] == same[1] < one == again < many <= 1
    docs = spark.createDataFrame([], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert docs.select(toxicity.score(toxicity.train(docs, labels), docs.text)).count() == 0
