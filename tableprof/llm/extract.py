"""Main text of web pages, by the consensus of each host's pages.

Each page scores its containers by the text they hold outside links and votes
for the best one's generalised path of tags and classes. The votes are summed
per host, and every page of the host is read again from the winning path, so a
page whose own layout misleads follows its neighbours.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableprof.checkpoint import materialize
from tableprof.llm.columns import free_name

INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold the article's text.
SKIPPED = frozenset(
    "aside button canvas datalist dialog footer form head iframe menu nav noscript object script select style svg template "
    "textarea title video audio".split()
)
#: Words that mark an element as no part of the article wherever they stand in a class or id.
SKIPPED_NAMES = frozenset(
    "advert adverts advertisement breadcrumb breadcrumbs comment comments consent cookie cookies disqus gdpr masthead "
    "navbar newsletter replies respond sidebar sponsored subscribe toolbar".split()
)
#: Words that do so only in a class or id that says nothing else about its content.
WEAK_NAMES = frozenset(
    "ad ads adbox banner footer header menu modal nav navigation notice notices popup promo related share sharing social "
    "sponsor widget".split()
)
#: Words about layout, which may stand beside those.
LAYOUT_NAMES = frozenset(
    "area articles bar block body bottom box buttons column container content global group inner items left links list main "
    "module outer page panel posts primary right secondary section site slot stories top unit wrap wrapper".split()
)
#: Words that mark what readers wrote, even in an element for articles.
READER_NAMES = frozenset("comment comments disqus replies respond".split())
TEXT_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd td th pre blockquote figcaption caption tr tbody thead ul ol dl".split())
#: Levels of a container's path that are kept.
DEPTH = 8
#: Winning paths are sent to every task up to this many bytes and joined by host beyond it.
BROADCAST_BYTES = 16_000_000


def marked(names: str, words: frozenset[str] = SKIPPED_NAMES) -> bool:
    """Whether one of the classes or ids in ``names`` marks an element as no part of the article."""
    for name in names.lower().split():
        parts = set(re.findall("[a-z]+", name))
        if not words.isdisjoint(parts):
            return True
        if words is SKIPPED_NAMES and not WEAK_NAMES.isdisjoint(parts) and parts <= WEAK_NAMES | LAYOUT_NAMES:
            return True
    return False


class Page(HTMLParser):
    """Text blocks of a page and the containers they lie in.

    ``containers`` are ``(path, parent)``; ``blocks`` are ``(container, text,
    characters in links)``, without those of skipped elements.
    """

    def __init__(self, html: str | None):
        super().__init__(convert_charrefs=True)
        self.containers: list[tuple[str, int]] = [("", -1)]
        self.blocks: list[tuple[int, str, int]] = []
        self.open: list[tuple[str, int, bool, str]] = [("", 0, False, "")]  # tag, container, skipped, step of the path
        self.depth: dict[str, int] = {}
        self.text: list[str] = []
        self.linked = self.links = 0
        self.feed(html or "")
        self.close()
        self._end_block()

    def _end_block(self) -> None:
        if text := " ".join("".join(self.text).split()):
            self.blocks.append((self.open[-1][1], text, self.linked))
        self.text, self.linked = [], 0

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag in INLINE:
            self.links += tag == "a"
            if tag == "br":
                self.text.append(" ")
            return
        self._end_block()
        if self.open[-1][0] == "p" or tag == "li" == self.open[-1][0]:
            self._pop()
        if tag in VOID:
            return
        _, parent, skipped, _ = self.open[-1]
        given = " ".join(v for k, v in attributes if k in ("class", "id") and v)
        names = [n for n in re.split(r"[^a-z]+", given.lower()) if n]
        inside = self.depth.get("article", 0) + self.depth.get("main", 0)
        skipped = (
            skipped or tag in SKIPPED or (tag == "header" and not inside)
            or (tag not in ("html", "body") and marked(given, READER_NAMES if tag in ("article", "main") else SKIPPED_NAMES))
        )
        step, container = ".".join([tag, *sorted(set(names))[:3]]), parent
        if tag not in TEXT_TAGS and not skipped:
            container = len(self.containers)
            steps = [x[3] for x in self.open[1 - DEPTH :] if x[3]]
            self.containers.append(("/".join([*steps, step]), parent))
        self.open.append((tag, container, skipped, step))
        self.depth[tag] = self.depth.get(tag, 0) + 1

    def _pop(self) -> None:
        self.depth[self.open.pop()[0]] -= 1

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            self.links = max(0, self.links - (tag == "a"))
            return
        self._end_block()
        if self.depth.get(tag):
            while self.open[-1][0] != tag:
                self._pop()
            self._pop()

    def handle_data(self, data: str) -> None:
        if not self.open[-1][2]:
            self.text.append(data)
            self.linked += len(data) if self.links else 0

    def vote(self) -> tuple[str, float]:
        """The path of the best container and its score; an empty path without text."""
        scores = [0.0] * len(self.containers)
        for container, text, linked in self.blocks:
            worth, at = max(0, len(text) - 2 * linked) + 10 * text.count(","), container
            for share in (1.0, 0.5, 0.25):
                if at > 0:
                    scores[at] += share * worth
                    at = self.containers[at][1]
        best = max(range(len(scores)), key=lambda k: (scores[k], -k))
        return self.containers[best][0], scores[best]

    def main_text(self, path: str | None) -> str:
        """Blocks under containers at ``path``, or at the page's own best path where it has none."""
        if path is None or all(own != path for own, _ in self.containers):
            path = self.vote()[0]
        inside: list[bool] = []
        for own, parent in self.containers:
            inside.append(own == path or (parent >= 0 and inside[parent]))
        return "\n".join(text for container, text, _ in self.blocks if inside[container])


def main_texts(pages: DataFrame, url_column: str = "url", html_column: str = "html", out: str = "text") -> DataFrame:
    """``pages`` with the main text of each as ``out``, blocks in page order, one a line.

    Null html counts as empty, and a page without text gives an empty string.
    Pages without a host vote together. Repeated rows give repeated rows, and an
    empty table stays empty. A column named ``out`` is replaced; others are kept.
    """

    @F.pandas_udf("path string, score double")
    def votes(html: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in html:
            yield pd.DataFrame([Page(h).vote() for h in batch], columns=["path", "score"])

    @F.pandas_udf("string")
    def extracted(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for html, path in batches:
            yield pd.Series([Page(h).main_text(p) for h, p in zip(html, path, strict=True)], dtype=object)

    host_name, path_name = free_name(pages, "_host"), free_name(pages, "_path")
    host = F.lower(F.coalesce(F.regexp_extract(F.col(url_column), r"^[a-zA-Z][\w+.-]*://([^/?#]*)", 1), F.lit("")))
    winners = (
        pages.select(host.alias(host_name), votes(html_column).alias("vote"))
        .groupBy(host_name, F.col("vote.path").alias("path"))
        .agg(F.sum("vote.score").alias("score"))
        .where("path != ''")
        .groupBy(host_name)
        .agg(F.max_by("path", F.struct("score", "path")).alias(path_name))
    )
    winners = materialize(winners)
    size = winners.agg(F.sum(F.octet_length(host_name) + F.octet_length(path_name))).first()[0] or 0
    kept = [F.col(f"`{c}`") for c in pages.columns if c != out]
    joined = pages.withColumn(host_name, host).join(F.broadcast(winners) if size <= BROADCAST_BYTES else winners, host_name, "left")
    return joined.select(*kept, extracted(F.col(html_column), F.col(path_name)).alias(out))
