"""Finding and cutting benchmark passages in training documents.

Documents are indexed in shards and the benchmark's phrases are searched in
each shard's index, so neither table is shuffled:

* words outside the benchmark's vocabulary can't lie in a phrase, so a shard
  keeps only runs of known words that are long enough for some phrase;
* an FM-index over those runs (the Burrows-Wheeler transform in a wavelet tree,
  and every few suffix positions) counts phrases by backward search, all
  phrases at once, and locates each occurrence;
* the occurrences of a document merge into removal spans.

Words are maximal runs of ASCII letters and digits and of characters beyond
ASCII, compared with A-Z in lower case.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
#: Turns every other byte into a space and A-Z into lower case.
_PLAIN = bytes(c if WORD.match(bytes([c])) else 32 for c in bytes(range(256)).lower())
#: Least and most bytes of text in one index, which takes a task some 15 times as much memory.
SHARD_BYTES, MOST_SHARD_BYTES = 1_000_000, 8_000_000
#: Benchmark bytes searched in one pass.
BENCHMARK_BYTES = 64_000_000


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(_PLAIN).split()


class FMIndex:
    """Backward search over a sequence of integers from 1 to ``top``; 0 separates runs."""

    def __init__(self, sequence: np.ndarray, top: int, sample: int = 8):
        text = np.append(sequence + 1, 0).astype("int64")  # 0 ends the text, 1 separates runs
        top += 1
        n = self.n = len(text)
        order, rank, step = np.argsort(text, kind="stable"), np.unique(text, return_inverse=True)[1], 1
        while step < n and rank.max() < n - 1:  # suffix array by doubling the compared length
            after = np.append(rank[step:], np.full(min(step, n), -1)) + 1
            key = rank * (n + 1) + after
            order = np.argsort(key, kind="stable")
            rank[order] = np.append(0, np.cumsum(np.diff(key[order]) != 0))
            step *= 2
        last = text[order - 1]
        self.first = np.append(0, np.cumsum(np.bincount(text, minlength=top + 1)))
        self.sampled = np.where(order % sample == 0, order, -1)
        self.levels = []  # the wavelet tree: for each bit, how many ones come before a place, and where ones start
        self.last = last
        for bit in reversed(range(max(1, int(top).bit_length()))):
            ones = (last >> bit) & 1
            before = np.append(0, np.cumsum(ones))
            self.levels.append((bit, before, n - before[-1]))
            last = last[np.argsort(ones, kind="stable")]

    def rank(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """How often each of ``symbols`` occurs before its place in the transform."""
        start, end = np.zeros_like(places), places
        for bit, before, zeros in self.levels:
            one = (symbols >> bit) & 1 == 1
            start = np.where(one, zeros + before[start], start - before[start])
            end = np.where(one, zeros + before[end], end - before[end])
        return end - start

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix ranges of ``phrases`` (rows, padded at the right), all searched together."""
        low, high = np.zeros(len(phrases), "int64"), np.full(len(phrases), self.n)
        for back in range(1, phrases.shape[1] + 1):
            live = np.flatnonzero((lengths >= back) & (low < high))
            if len(live):
                symbol = phrases[live, lengths[live] - back] + 1
                low[live] = self.first[symbol] + self.rank(symbol, low[live])
                high[live] = self.first[symbol] + self.rank(symbol, high[live])
        return low, high

    def locate(self, places: np.ndarray) -> np.ndarray:
        """Positions of the suffixes at ``places``: step back to the nearest sampled one."""
        places, steps = places.copy(), np.zeros(len(places), "int64")
        while len(rest := np.flatnonzero(self.sampled[places] < 0)):
            symbol = self.last[places[rest]]
            places[rest] = self.first[symbol] + self.rank(symbol, places[rest])
            steps[rest] += 1
        return self.sampled[places] + steps


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """The union of half-open spans, in order."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(zip(starts.tolist(), ends.tolist(), strict=True)):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def cut_words(text: str | None, spans: list[tuple[int, int]]) -> str | None:
    """``text`` without the words of each span and what stands between them."""
    if not spans:
        return text
    data = (text or "").encode("utf-8", "replace")
    at = [m.span() for m in WORD.finditer(data)]
    kept, done = [], 0
    for start, end in spans:
        kept.append(data[done : at[start][0]])
        done = at[end - 1][1]
    return b"".join([*kept, data[done:]]).decode("utf-8", "replace")


class Phrases:
    """The search phrases of benchmark items: their ``window``-word windows, or all words of shorter items."""

    def __init__(self, items: list[tuple[int | None, str | None]], window: int):
        self.codes: dict[bytes, int] = {}
        found: dict[tuple[int, ...], set[int]] = {}
        for item_id, text in items:
            words = [self.codes.setdefault(w, len(self.codes) + 1) for w in words_of(text)]
            for at in range(max(1, len(words) - window + 1) if words else 0):
                found.setdefault(tuple(words[at : at + window]), set()).add(item_id)
        self.items = list(found.values())
        self.lengths = np.array([len(p) for p in found], "int64")
        self.table = np.zeros((len(found), window), "int64")
        for row, phrase in enumerate(found):
            self.table[row, : len(phrase)] = phrase

    def find(self, documents: list[list[bytes]]) -> dict[int, tuple[list[tuple[int, int]], set[int]]]:
        """For each document that holds a phrase: merged word spans and the items found."""
        if not len(self.lengths):
            return {}
        runs, places, offset, shortest = [], [], 0, int(self.lengths.min())
        sizes = np.array([len(words) for words in documents], "int64")
        for words in documents:
            codes = np.fromiter(map(self.codes.get, words, repeat(0)), "int64", len(words))
            edges = np.flatnonzero(np.diff(np.concatenate([[0], codes > 0, [0]]).astype("int8")))
            for start, end in edges.reshape(-1, 2)[edges[1::2] - edges[::2] >= shortest].tolist():
                runs.append(np.append(codes[start:end], 0))
                places.append(np.arange(offset + start, offset + end + 1))
            offset += len(words)
        if not runs:
            return {}
        index, place = FMIndex(np.concatenate(runs), len(self.codes)), np.concatenate(places)
        low, high = index.search(self.table, self.lengths)
        times = np.maximum(high - low, 0)
        phrase = np.repeat(np.arange(len(times)), times)
        suffixes = np.repeat(low - np.append(0, np.cumsum(times))[:-1], times) + np.arange(times.sum())
        starts = place[index.locate(suffixes)]
        firsts = np.append(0, np.cumsum(sizes))
        owner = np.searchsorted(firsts, starts, "right") - 1
        order, found = np.argsort(owner, kind="stable"), {}
        for rows in np.split(order, np.flatnonzero(np.diff(owner[order])) + 1):
            if len(rows):
                own = int(owner[rows[0]])
                at = starts[rows] - firsts[own]
                items = set().union(*(self.items[p] for p in np.unique(phrase[rows])))
                found[own] = merge_spans(at, at + self.lengths[phrase[rows]]), items
        return found


def benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    window: int = 10,
    cut: bool = False,
) -> DataFrame:
    """``docs`` with ``n_words``, ``hit_spans`` and ``hit_items`` added.

    A hit is any occurrence of ``window`` consecutive words of an item, or of
    all words of a shorter one. ``hit_spans`` holds merged ``start, end`` word
    spans, end exclusive; ``hit_items`` the distinct ids of items that occur.
    Texts without words, null ones included, have none; columns of these names
    are replaced. The benchmark is read in blocks of bounded size, each
    searched in one pass over the documents. With ``cut`` the last pass also
    cuts the hit spans out of the text.
    """
    docs = docs.drop("n_words", "hit_spans", "hit_items")
    items = benchmark.select(F.col(item_column).cast("long").alias("id"), F.col(item_text_column).alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // BENCHMARK_BYTES + 1
    span = "array<struct<start:long,end:long>>"
    out = docs.withColumns(
        {"n_words": F.lit(0).cast("long"), "hit_spans": F.array().cast(span), "hit_items": F.array().cast("array<long>")}
    )
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        search = _searcher(Phrases([tuple(r) for r in rows], window), text_column, cut and block == blocks - 1)
        out = out.mapInArrow(search, out.schema)
    return out


def _searcher(phrases: Phrases, text_column: str, cut: bool = False):
    # each index is searched for all phrases, so that many phrases want fewer and larger ones
    shard_bytes = min(max(SHARD_BYTES, 100 * len(phrases.lengths)), MOST_SHARD_BYTES)

    def shards(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        size = batch.column(batch.schema.get_field_index(text_column)).nbytes
        step = max(1, batch.num_rows * shard_bytes // max(size, 1))
        for start in range(0, batch.num_rows, step):
            yield batch.slice(start, step)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (shard for whole in batches for shard in shards(whole)):
            names = batch.schema.names
            texts = batch.column(names.index(text_column)).to_pylist()
            documents = [words_of(text) for text in texts]
            spans = batch.column(names.index("hit_spans")).to_pylist()
            items = batch.column(names.index("hit_items")).to_pylist()
            for row, (new, ids) in phrases.find(documents).items():
                both = [(s["start"], s["end"]) for s in spans[row]] + new
                merged = merge_spans(*np.array(both, "int64").T)
                spans[row] = [{"start": s, "end": e} for s, e in merged]
                items[row] = sorted({*items[row], *ids} - {None})
            made = {"n_words": [len(words) for words in documents], "hit_spans": spans, "hit_items": items}
            if cut:
                made[text_column] = [cut_words(t, [(x["start"], x["end"]) for x in s]) for t, s in zip(texts, spans, strict=True)]
            columns = [
                pa.array(made[f.name], f.type) if f.name in made else batch.column(k)
                for k, f in enumerate(batch.schema)
            ]
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)

    return search


def without_hits(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Stored rows of :func:`benchmark_hits` with the hit spans cut out of the text; its ``cut`` does so in the same pass."""

    @F.pandas_udf("string")
    def cut(text, spans):
        return text.combine(spans, lambda t, s: cut_words(t, [(x["start"], x["end"]) for x in s]))

    whole = F.size("hit_spans") == 0
    clean = docs.where(whole)
    return clean.unionByName(docs.where(~whole).withColumn(text_column, cut(text_column, "hit_spans")))
