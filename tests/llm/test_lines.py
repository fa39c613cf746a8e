"""Line deduplication against a brute-force version on small made-up texts."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tableprof.llm import lines as module
from tableprof.llm.lines import _matched, _marks, deduplicate_lines


def within_one(a, b):
    if abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) <= 1
    a, b = sorted((a, b), key=len)
    return any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def brute(docs, min_words, near_words):
    seen, out = [], []
    for doc_id, text in sorted(docs):
        kept = []
        for line in text.split("\n"):
            words = line.split()
            near = len(words) >= near_words
            goes = len(words) >= min_words and any(
                words == old or (near and len(old) >= near_words and within_one(words, old)) for old in seen
            )
            if not goes:
                kept.append(line)
            if len(words) >= min_words:
                seen.append(words)
        out.append((doc_id, "\n".join(kept)))
    return out


def test_matches_brute_force(spark):
    random.seed(5)
    base = [[random.choice("ab") for _ in range(random.randrange(2, 9))] for _ in range(12)]
    docs = []
    for doc_id in range(40):
        lines = []
        for _ in range(random.randrange(0, 5)):
            line = list(random.choice(base))
            for _ in range(random.randrange(0, 3)):
                line[random.randrange(len(line))] = random.choice("abcdefgh")
            if random.random() < 0.3:
                line.insert(random.randrange(len(line)), random.choice("xyz"))
            lines.append("  ".join(line))
        docs.append((doc_id, "\n".join(lines)))
    found = deduplicate_lines(spark.createDataFrame(docs, "doc_id long, text string"), min_words=3, near_words=5)
    assert sorted((r.doc_id, r.text) for r in found.collect()) == brute(docs, 3, 5)


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_longer_lines_may_differ_in_more_words(spark):
    random.seed(8)
    known = [f"{'w' * random.randrange(1, 6)}{k}" for k in range(60)]
    base = [random.choices(known, k=random.choice((10, 19, 20, 31, 57, 120))) for _ in range(12)]
    rows = []
    for doc_id in range(150):
        line = list(random.choice(base))
        for _ in range(random.randrange(0, len(line) // 8 + 2)):
            at = random.randrange(len(line))
            line[at : at + random.randrange(2)] = random.choices(known, k=random.randrange(2))
        rows.append((doc_id, " ".join(line)))
    gone = set()
    for doc_id, text in rows:
        own = text.split()
        for _, old in rows[:doc_id]:
            edits = min(len(own), len(old.split())) // 10
            if own == old.split() or edits and distance(own, old.split()) <= edits:
                gone.add(doc_id)
    found = deduplicate_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id for r in found.collect() if r.n_lines_removed} == gone
    assert 20 < len(gone) < 140


def test_odd_rows(spark):
    line = "one two three four five six"
    rows = [(None, line, 1), (1, None, 2), (2, "", 3), (3, line, 4), (3, line, 4), (4, f"x\n{line}\n", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_lines_removed int")
    found = sorted(deduplicate_lines(docs).collect(), key=str)
    assert sorted(((r.doc_id, r.text, r.n_lines_removed) for r in found), key=str) == sorted(
        [(None, line, 0), (1, None, 0), (2, "", 0), (3, "", 1), (3, "", 1), (4, "x\n", 1)], key=str
    )
    assert deduplicate_lines(docs.limit(0)).count() == 0


def test_any_white_space_parts_words(spark):
    rows = [(1, "one two three four five"), (2, " one\ttwo \x0b three\x0cfour  five\r"), (3, "one two three fourfive six")]
    found = deduplicate_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.n_lines_removed for r in found} == {1: 0, 2: 1, 3: 0}


def test_lines_are_told_apart_by_few_runs_of_five_words(spark):
    random.seed(4)
    rows = [(" ".join(random.choices([f"w{k}" for k in range(40)], k=60)),) for _ in range(300)]
    marks = spark.createDataFrame(rows, "line string").select(F.explode(_marks(F.split("line", " "), 10)).alias("mark"))
    counts = marks.groupBy("mark").count()
    assert marks.count() < 300 * 3 * 7  # a line of 60 words may have 6 edits
    assert counts.where("count > 1").count() < 0.2 * counts.count()


def test_rows_without_a_match_are_dropped_before_a_shuffle(spark, monkeypatch):
    monkeypatch.setattr(module, "BROADCAST_ROWS", 0)
    rows = spark.range(20_000).select("id", F.xxhash64("id").alias("h1"), F.col("id").alias("h2"))
    keys = rows.where("id % 20 = 0").select("h1", "h2")
    assert _matched(rows, keys, ["h1", "h2"]).count() == 1000
    assert 1000 <= module._likely(rows, "h1", keys, 1000).count() < 1000 + 19_000 / 8


def test_many_candidates_give_the_same_lines(spark, monkeypatch):
    random.seed(6)
    base = [random.choices([f"w{k}" for k in range(50)], k=25) for _ in range(10)]
    rows = []
    for doc_id in range(80):
        line = list(random.choice(base))
        for _ in range(random.randrange(4)):
            line[random.randrange(25)] = "other"
        rows.append((doc_id, " ".join(line)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    few = {(r.doc_id, r.text) for r in deduplicate_lines(docs).collect()}
    monkeypatch.setattr(module, "BROADCAST_ROWS", 0)
    assert {(r.doc_id, r.text) for r in deduplicate_lines(docs).collect()} == few
    assert 10 < sum(text == "" for _, text in few) < 80
