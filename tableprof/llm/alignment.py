"""How two tokenizers cut the same texts: which tokens of one cover which of the other.

Each text is tokenized whole by both. Where a token with a leading space starts
in both at the same byte, everything before has ended in both, so the text falls
apart there into windows of token ids, about one for each word. A window's
alignment depends on its ids alone and is remembered by them; a new one is
aligned by walking its tokens' ends.

Links of one document are kept as its different id pairs with how often each
occurs. Spark counts the documents of every pair over the whole corpus and brings
the counts back to the documents.
"""

from __future__ import annotations

import functools
import hashlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tableprof.checkpoint import materialize, shared_folder

#: Bytes of window keys and alignments that a task remembers before it starts afresh.
REMEMBERED_BYTES = 160_000_000
#: Different id pairs, of two numbers each, that are sent to every task; more are joined by a shuffle.
BROADCAST_PAIRS = 3_000_000
#: Documents in one batch of results.
BATCH = 500


def byte_level_tokens(tokenizer) -> list[bytes]:
    """The bytes of each token id of a byte-level BPE tokenizer.

    Its vocabulary writes bytes that are visible Latin-1 characters as these,
    and the others, in order, as the characters from code 256 on.
    """
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [byte for byte in range(256) if byte not in shown]
    byte_of = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}
    tokens = [b""] * tokenizer.get_vocab_size()
    for token, number in tokenizer.get_vocab().items():
        known = all(letter in byte_of for letter in token)
        tokens[number] = bytes(byte_of[letter] for letter in token) if known else token.encode()
    return tokens


def piece_tokens(model) -> list[bytes]:
    """The bytes of each piece id of a sentencepiece model."""
    return [
        bytes([int(piece[3:5], 16)]) if model.is_byte(k) else piece.replace("▁", " ").encode()
        for k, piece in ((k, model.id_to_piece(k)) for k in range(model.get_piece_size()))
    ]


class Aligner:
    """Aligns the ids of two tokenizers, remembering the windows seen before.

    ``encoders`` turn a text into ids; ``tokens`` hold the bytes of each id. The
    ids of both stand for the text with a space before it. Those of the first,
    a byte-level tokenizer, always give the text back; those of the second may not.
    """

    def __init__(self, encoders, tokens: tuple[list[bytes], list[bytes]]):
        self.encoders, self.tokens = encoders, tokens
        self.sizes = [np.array([len(t) for t in side], "int64") for side in tokens]
        self.lengths = [size.tolist() for size in self.sizes]
        self.names = [list(map(str, range(len(side)))) for side in tokens]
        self.spaced = [np.array([t[:1] == b" " for t in side]) for side in tokens]
        self.known: dict[tuple[bytes, bytes], tuple[str, bytes]] = {}
        self.held = 0

    def forget(self) -> None:
        self.known.clear()
        self.held = 0

    def align(self, text: str | None) -> tuple[int, int, str, np.ndarray] | None:
        """``n_a, n_b, groups, links`` of a text, or nothing if it's empty or a tokenizer changes it.

        Groups are written ``a1,a2|b1;a3|b2``. Links are ``a * 2**32 + b``, one
        for each overlapping pair of tokens.
        """
        if not text:
            return None
        whole = b" " + text.encode()
        a, b = (encode(text) for encode in self.encoders)
        if b"".join(map(self.tokens[1].__getitem__, b)) != whole:
            return None
        a, b = np.asarray(a, "<u4"), np.array(b, "<u4")
        starts = [np.cumsum(size[own]) - size[own] for own, size in zip((a, b), self.sizes, strict=True)]
        anchor = np.zeros(len(whole), bool)
        anchor[starts[1][self.spaced[1][b]]] = True
        cuts_a = np.flatnonzero(self.spaced[0][a] & anchor[starts[0]])
        cuts_b = np.searchsorted(starts[1], starts[0][cuts_a])
        windows = list(zip(self._slices(a, cuts_a), self._slices(b, cuts_b), strict=True))
        if self.held > REMEMBERED_BYTES:
            self.forget()
        found = list(map(self.known.get, windows))
        for k in [k for k, known in enumerate(found) if known is None]:
            found[k] = self.known.get(windows[k]) or self._learn(windows[k])
        groups, links = zip(*found, strict=True)
        return len(a), len(b), ";".join(groups), np.frombuffer(b"".join(links), "<i8")

    @staticmethod
    def _slices(ids: np.ndarray, cuts: np.ndarray) -> list[bytes]:
        raw, at = ids.tobytes(), (4 * cuts).tolist()
        return [raw[x:y] for x, y in zip(at, [*at[1:], len(raw)], strict=True)]

    def _learn(self, window: tuple[bytes, bytes]) -> tuple[str, bytes]:
        groups, links = self.known[window] = self._walk(*(memoryview(side).cast("I").tolist() for side in window))
        self.held += len(groups) + 2 * len(links) + 400
        return groups, links

    def _walk(self, a: list[int], b: list[int]) -> tuple[str, bytes]:
        """The groups and links of one window, whose ids cover the same bytes."""
        (sizes_a, sizes_b), (names_a, names_b) = self.lengths, self.names
        i = j = 0
        ahead = sizes_a[a[0]] - sizes_b[b[0]]  # how many bytes the current token of a ends after that of b
        own, other = names_a[a[0]], names_b[b[0]]
        groups, links = [], array("q", [(a[0] << 32) + b[0]])
        while True:
            if not ahead:
                groups.append(f"{own}|{other}")
                i, j = i + 1, j + 1
                if i == len(a):
                    return ";".join(groups), links.tobytes()
                own, other = names_a[a[i]], names_b[b[j]]
                ahead = sizes_a[a[i]] - sizes_b[b[j]]
            elif ahead < 0:
                i += 1
                own += "," + names_a[a[i]]
                ahead += sizes_a[a[i]]
            else:
                j += 1
                other += "," + names_b[b[j]]
                ahead -= sizes_b[b[j]]
            links.append((a[i] << 32) + b[j])


#: How byte-level BPE splits a text before merging: contractions, letters, numbers, other marks, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_level_encoder(tokenizer):
    """A faster encoder with the ids of a byte-level ``tokenizer`` whose ids are in the order of its merges."""
    from tiktoken import Encoding

    special = tokenizer.get_added_tokens_decoder()  # their strings in a text are ordinary text
    ranks = {token: k for k, token in enumerate(byte_level_tokens(tokenizer)) if k not in special}
    return Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_to_numpy


@functools.lru_cache(maxsize=1)
def aligner(byte_tokenizer: str, piece_model: str) -> Aligner:
    """The aligner that all tasks of a Python worker share."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first, second = Tokenizer.from_file(byte_tokenizer), SentencePieceProcessor(model_file=piece_model)
    encode = byte_level_encoder(first)
    encoders = (lambda text: encode(" " + text)), (lambda text: second.encode(text, num_threads=1))
    return Aligner(encoders, (byte_level_tokens(first), piece_tokens(second)))


def aligned_tokens(
    docs: DataFrame,
    byte_tokenizer: str,
    piece_model: str,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    keep_groups: bool = False,
) -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, groups_sha256, links, times`` of every document.

    ``links`` lists the document's different pairs of overlapping tokens, each as
    ``a * 2**32 + b``, and ``times`` how often each occurs. ``keep_groups`` adds
    the aligned groups themselves as text. Null and empty texts, and texts that a
    tokenizer doesn't give back byte for byte, have no tokens: zeros, empty
    arrays and empty strings. Repeated rows give repeated rows, and other columns
    of ``docs`` are left out.
    """
    fields = [
        ("doc_id", "long", pa.int64()),
        ("n_a", "long", pa.int64()),
        ("n_b", "long", pa.int64()),
        ("n_groups", "long", pa.int64()),
        ("groups_sha256", "string", pa.string()),
        ("links", "array<long>", pa.list_(pa.int64())),
        ("times", "array<int>", pa.list_(pa.int32())),
        ("groups", "string", pa.string()),
    ][: 7 + keep_groups]

    def row(own: Aligner, doc_id: int | None, text: str | None) -> tuple:
        found = own.align(text)
        if found is None:
            return (doc_id, 0, 0, 0, "", [], [], "")[: len(fields)]
        n_a, n_b, groups, links = found
        digest = hashlib.sha256(groups.encode()).hexdigest()
        return (doc_id, n_a, n_b, groups.count(";") + 1, digest, *np.unique(links, return_counts=True), groups)[: len(fields)]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = aligner(byte_tokenizer, piece_model)
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH):
                part = batch.slice(at, BATCH)
                rows = [row(own, i.as_py(), t.as_py()) for i, t in zip(part.column(0), part.column(1), strict=True)]
                columns = [pa.array(c, kind) for c, (_, _, kind) in zip(zip(*rows, strict=True), fields, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, [name for name, _, _ in fields])
        own.forget()

    schema = ", ".join(f"{name} {kind}" for name, kind, _ in fields)
    return docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(align, schema)


def link_counts(aligned: DataFrame) -> DataFrame:
    """``link, n_docs, best``: documents that hold each id pair, and whether no pair of its first id has more."""
    counts = aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("n_docs"))
    same_a = Window.partitionBy(F.shiftright("link", 32))  # at most one row for each id of the other tokenizer
    return counts.withColumn("best", F.col("n_docs") == F.max("n_docs").over(same_a))


def alignment_figures(docs: DataFrame, byte_tokenizer: str, piece_model: str, **columns: str) -> DataFrame:
    """Every document's alignment, and how usual its links are in the whole corpus.

    ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256``:
    ``n_links`` counts overlapping tokens, ``n_best`` those whose pair is in as
    many documents as any pair of the same first id, and ``count_sum`` adds up
    the documents of each link's pair. Odd texts are treated as in
    :func:`aligned_tokens`, whose column names ``columns`` may set; an empty
    table stays empty.
    """
    spark, stored = docs.sparkSession, shared_folder(docs.sparkSession, "alignment")
    aligned = aligned_tokens(docs, byte_tokenizer, piece_model, **columns)
    numbered = aligned.withColumn("row", F.monotonically_increasing_id())  # ids may repeat or be null
    numbered.write.option("compression", "zstd").parquet(stored)
    aligned = spark.read.parquet(stored)
    counts = materialize(link_counts(aligned))
    if counts.count() <= BROADCAST_PAIRS:
        counts = F.broadcast(counts)
    links = aligned.select("row", F.inline(F.arrays_zip("links", "times"))).withColumnRenamed("links", "link")
    sums = (
        links.join(counts, "link")
        .groupBy("row")
        .agg(F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best"), F.sum(F.col("times") * F.col("n_docs")).alias("count_sum"))
    )
    n_links = F.aggregate("times", F.lit(0).cast("long"), lambda total, n: total + n)
    figures = aligned.select("row", "doc_id", "n_a", "n_b", "n_groups", n_links.alias("n_links"), "groups_sha256")
    return figures.join(sums, "row", "left").select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        F.coalesce("n_best", F.lit(0)).cast("long").alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).cast("long").alias("count_sum"),
        "groups_sha256",
    )
