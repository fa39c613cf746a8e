"""Toxicity scores from a learned lexicon that also catches misspelled terms.

The lexicon holds words that labelled toxic texts use and clean ones don't, and
stems whose endings vary. Its words form a trie, which is intersected with the
Levenshtein automaton of one edit: reading a word letter by letter then finds
every term within one edit without comparing the word with each term. A
document's hits are told apart by their context window: a term inside quotation
marks or beside a word of reporting counts as quoted, the others as abuse. The
counts of each kind, calibrated on labelled texts, give the score.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableprof.llm.labelled import fit_logistic, probabilities, sample_texts

#: Stripped from both ends of a word before it is looked up.
MARKS = "\"'`.,;:!?()[]{}<>#*$%&|-_~“”„‘’«»…/\\"
QUOTES = frozenset("\"'`“”„‘’«»")
#: Words that announce what someone else said.
REPORTING = frozenset("said says called calls quote quoted quotes wrote writes word term insult slur dit nennt dice".split())
#: Words on each side of a term that decide whether it is quoted.
CONTEXT = 4
#: Words whose lookup a task remembers before it starts afresh.
CACHED = 500_000
#: States of the automaton that a task remembers before it starts afresh.
REMEMBERED_STATES = 50_000


class NearWords:
    """Finds the words of a trie within ``edits`` of another word, reading it letter by letter.

    A state holds the trie's nodes that the letters read so far can lead to, each
    with the edits left there. States and their transitions are worked out when
    first needed and remembered, so that most words cost one lookup a letter and
    stop at the first letter that leads nowhere.
    """

    def __init__(self, words: Iterable[str], edits: int = 1):
        self.children: list[dict[str, int]] = [{}]
        self.ends: dict[int, str] = {}
        for word in words:
            node = 0
            for letter in word:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                node = self.children[node][letter]
            self.ends[node] = word
        self.start = self._skipping({(0, edits)})
        self.forget()

    def forget(self) -> None:
        self.steps: dict[frozenset, dict[str, frozenset]] = {self.start: {}}

    def _skipping(self, places: Iterable[tuple[int, int]]) -> frozenset[tuple[int, int]]:
        """``places`` and those reached from them by leaving out letters of the trie's words."""
        found, new = set(), set(places)
        while new:
            found |= new
            new = {(child, left - 1) for node, left in new if left for child in self.children[node].values()} - found
        return frozenset(found)

    def _step(self, state: frozenset[tuple[int, int]], letter: str) -> frozenset[tuple[int, int]]:
        after = {(self.children[node][letter], left) for node, left in state if letter in self.children[node]}
        for node, left in state:
            if left:  # the letter is one too many, or stands for another one
                after.add((node, left - 1))
                after |= {(child, left - 1) for child in self.children[node].values()}
        return self._skipping(after)

    def within(self, word: str) -> set[str]:
        """The trie's words that are near ``word``."""
        state = self.start
        for letter in word:
            steps = self.steps[state]
            if letter not in steps:
                if len(self.steps) > REMEMBERED_STATES:
                    self.forget()
                after = self._step(state, letter)
                steps[letter] = after
                self.steps.setdefault(after, {})
            state = steps[letter]
            if not state:
                return set()
        return {self.ends[node] for node, _ in state if node in self.ends}


@dataclass
class Lexicon:
    """Terms to find: ``words``, also within one edit if they have ``min_fuzzy`` letters, and ``stems`` at the start of a word."""

    words: frozenset[str]
    stems: frozenset[str]
    min_fuzzy: int = 5
    near: NearWords = field(init=False, repr=False)

    def __post_init__(self):
        self.near = NearWords(w for w in self.words if len(w) >= self.min_fuzzy)
        self.stem_sizes = {len(s) for s in self.stems}

    def match(self, word: str) -> str:
        """``exact``, ``stem``, ``near`` (one edit away) or an empty string."""
        if word in self.words:
            return "exact"
        if any(word[:n] in self.stems for n in self.stem_sizes):
            return "stem"
        return "near" if self.near.within(word) else ""


def plain(form: str) -> str:
    return form.strip(MARKS).lower()


def learn_lexicon(texts: list[tuple[str, int]], min_share: float = 0.004, least: float = 3.0) -> Lexicon:
    """Words and stems that toxic texts (label 1) hold far more often than clean ones.

    A term must be in at least ``min_share`` of the toxic texts, three at
    least, and have smoothed log odds of ``least`` or more. A stem is the
    shortest start of four letters or more for which that holds and which
    several different words share.
    """
    sets = [({plain(form) for form in text.split()} - {""}, label) for text, label in texts]
    sizes = Counter(label for _, label in sets)
    need = max(3, min_share * sizes[1])

    def telling(of) -> dict[str, int]:
        toxic = Counter(term for words, label in sets if label for term in of(words))
        toxic = {term: n for term, n in toxic.items() if n >= need}
        clean = Counter(term for words, label in sets if not label for term in of(words) if term in toxic)
        return {
            term: n
            for term, n in toxic.items()
            if math.log((n + 0.5) / (sizes[1] + 1)) - math.log((clean[term] + 0.5) / (sizes[0] + 1)) >= least
            and clean[term] <= 0.05 * n
        }

    words = telling(lambda w: w)
    kinds: dict[str, set[str]] = {}
    for found, label in sets:
        if label:
            for word in found:
                for n in range(4, min(len(word), 9)):
                    kinds.setdefault(word[:n], set()).add(word)
    several = {stem for stem, of in kinds.items() if len(of) >= 4}
    stems = telling(lambda w: {x[:n] for x in w for n in range(4, min(len(x), 9))} & several)
    shortest = {s for s in stems if not any(s[:n] in stems for n in range(4, len(s)))}
    return Lexicon(frozenset(w for w in words if len(w) >= 3), frozenset(shortest))


def quoted(forms: list[str], at: int) -> bool:
    """Whether the context window around word ``at`` reads as a quotation."""
    near = forms[max(0, at - CONTEXT) : at + CONTEXT + 1]
    if any(plain(form) in REPORTING for form in near):
        return True
    before, after = forms[max(0, at - CONTEXT) : at + 1], forms[at : at + CONTEXT + 1]
    return any(form[0] in QUOTES for form in before) and any(form.rstrip(".,;:!?")[-1:] in QUOTES for form in after)


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    weights: tuple[float, ...] = (0.0,) * 5

    def features(self, texts: Iterable[str | None], known: dict[str, str] | None = None) -> np.ndarray:
        """For each text: log counts of exact, stem and near hits that aren't quoted, and of quoted hits.

        ``known`` remembers the kinds of words between calls.
        """
        known = {} if known is None else known
        rows = []
        for text in texts:
            forms = (text or "").split()
            if len(known) > CACHED:
                known.clear()
            for form in set(forms).difference(known):
                known[form] = self.lexicon.match(plain(form))
            kinds = list(map(known.__getitem__, forms))
            hits = [k for k, kind in enumerate(kinds) if kind] if any(kinds) else []
            found = Counter("quoted" if quoted(forms, k) else kinds[k] for k in hits)
            rows.append([math.log1p(found[kind]) for kind in ("exact", "stem", "near", "quoted")])
        return np.array(rows, float).reshape(-1, 4)

    def scores(self, texts: Iterable[str | None], known: dict[str, str] | None = None) -> np.ndarray:
        return probabilities(self.features(texts, known), np.array(self.weights))


def train(docs: DataFrame, labels: DataFrame, *, chosen: Column | None = None, per_class: int = 3000) -> ToxicityModel:
    """A model from at most ``per_class`` labelled texts of each kind.

    ``labels`` has ``doc_id`` and ``toxic`` (1 toxic, 0 clean); ``chosen``
    limits which labels may be used. Two thirds of the texts teach the lexicon
    and the rest calibrate the score.
    """
    rows, counts = sample_texts(docs, labels, "toxic", per_class=per_class, chosen=chosen)
    lexicon = learn_lexicon([row for k, row in enumerate(rows) if k % 3])
    rest = rows[::3]
    weights = fit_logistic(
        ToxicityModel(lexicon).features(t for t, _ in rest), np.array([y for _, y in rest], int), counts, ridge=0.1
    )
    lexicon.near.forget()  # tasks start with an empty memory
    return ToxicityModel(lexicon, tuple(float(w) for w in weights) if len(weights) == 5 else (0.0,) * 5)


def score(model: ToxicityModel, text: Column) -> Column:
    """Each whole text's score from 0 to 1, higher for more toxic; null texts score as empty ones."""

    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict[str, str] = {}
        for texts in batches:
            yield pd.Series(model.scores(texts, known))

    return scores(text)
