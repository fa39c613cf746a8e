"""Tokenizer alignment against comparing all tokens of a text, on small made-up texts."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest

from tableprof.llm import alignment


@pytest.fixture(scope="module")
def paths():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def brute(text, own):
    """Ids of both, groups and links, from every pair of tokens."""
    if not text:
        return [], [], "", []
    spans = []
    for encode, tokens in zip(own.encoders, own.tokens, strict=True):
        at, side = 0, []
        for number in encode(text):
            side.append((number, at, at + len(tokens[number])))
            at = side[-1][2]
        if b"".join(tokens[number] for number, *_ in side) != b" " + text.encode():
            return [], [], "", []
        spans.append(side)
    a, b = spans
    links = [(x, y) for x, start, end in a for y, first, last in b if start < last and first < end]
    groups, start = [], 0
    for end in sorted({end for *_, end in a} & {end for *_, end in b}):
        inside = [",".join(str(n) for n, first, last in side if start <= first and last <= end) for side in spans]
        groups.append("|".join(inside))
        start = end
    return a, b, ";".join(groups), links


def test_matches_comparing_all_tokens(spark, paths):
    random.seed(6)
    own = alignment.aligner(*paths)
    parts = ["the", " ", "  ", "Wörter", "naïve", "\n", "\t", "1234", "don't", "東京", "🙂", "<s>", "</s>", "<|endoftext|>", "_", "xyzzyq", "é"]
    texts = [None, "", " ", "the cat", "the cat", "a▁b", "\x00", "é", "antidisestablishmentarianism " * 300]
    texts += ["".join(random.choices(parts, k=random.randrange(1, 25))) for _ in range(80)]
    wanted = [brute(text, own) for text in texts]
    counts = Counter(pair for *_, links in wanted for pair in set(links))
    top = {}
    for (a, _), n in counts.items():
        top[a] = max(n, top.get(a, 0))
    docs = spark.createDataFrame([(k, text, "x") for k, text in enumerate(texts)], "doc_id int, text string, row string")
    found = {r.doc_id: r for r in alignment.alignment_figures(docs, *paths).collect()}
    assert len(found) == len(texts)
    for k, (a, b, groups, links) in enumerate(wanted):
        assert tuple(found[k]) == (
            k,
            len(a),
            len(b),
            groups.count(";") + 1 if groups else 0,
            len(links),
            sum(counts[pair] == top[pair[0]] for pair in links),
            sum(counts[pair] for pair in links),
            hashlib.sha256(groups.encode()).hexdigest() if groups else "",
        ), texts[k]
    assert sum(bool(groups) for *_, groups, _ in wanted) > 60


def test_groups_and_odd_rows(spark, paths):
    docs = spark.createDataFrame([(None, "the cat"), (None, "the cat"), (1, None)], "doc_id long, text string")
    rows = alignment.aligned_tokens(docs, *paths, keep_groups=True).collect()
    assert [r.doc_id for r in rows] == [None, None, 1] and rows[0].groups == rows[1].groups != "" == rows[2].groups
    assert alignment.alignment_figures(docs, *paths).count() == 3
    assert alignment.alignment_figures(docs.limit(0), *paths).count() == 0


def test_faster_encoder_gives_the_same_ids(paths):
    from tokenizers import Tokenizer

    random.seed(7)
    tokenizer = Tokenizer.from_file(paths[0])
    tokenizer.encode_special_tokens = True
    encode = alignment.byte_level_encoder(tokenizer)
    for _ in range(3000):
        letters = [chr(random.choice((random.randrange(1, 300), random.randrange(0xE000, 0x1FFFF)))) for _ in range(8)]
        text = "".join(random.choices([*letters, "'ll", " the", "ing", "<|endoftext|>", "\n", " "], k=20))
        assert encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text
