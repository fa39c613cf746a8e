"""Packing tokenized documents into fixed-length training sequences.

Every document becomes its token ids plus one end id; only documents longer
than a sequence are cut. The pieces are then placed so that few sequences are
needed:

1. count the pieces of each length (at most one count per possible length, so
   the histogram stays small whatever the corpus holds);
2. enumerate patterns of two to four lengths that fill a sequence exactly and
   fit how often each is used to the histogram by non-negative least squares;
3. round the counts down and pack what is left by best fit, a whole group of
   equal lengths at a time;
4. number the pieces of each length and look up the place of each number in
   the resulting plan.

Only the histogram reaches Spark's driver and only the plan is sent to tasks;
both are bounded by the sequence length, not by the corpus.
"""

from __future__ import annotations

import array
import bisect
import functools
import os
import unicodedata
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tableprof.checkpoint import materialize

#: Written forms, and words in lower case without a final mark, whose ids a worker remembers.
CACHED_FORMS, CACHED_WORDS = 200_000, 400_000
#: Pieces of one length that are numbered together in one task, about.
NUMBERED_TOGETHER = 50_000


class _Alphabet(dict):
    """How a tokenizer's byte-level alphabet writes each letter, found as letters turn up."""

    def __init__(self, tokenizer):
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str

    def __missing__(self, code: int) -> str:
        self[code] = "".join(part for part, _ in self.split(chr(code)))
        return self[code]


class WordEncoder:
    """Token ids of texts, remembering the ids of words seen before.

    For byte-level tokenizers that fold case and drop white space. Spaces and
    line feeds then always separate tokens, so a text's ids are those of its
    words in order; and a word's ids are those of its lower-case letters,
    followed by those of the full stops or commas at its end. Words of letters
    alone go straight to the merge rules; all others take the whole way.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.merge, self.alphabet = self.tokenizer.model.tokenize, _Alphabet(self.tokenizer)
        self.forms: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}

    def ids(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit numbers."""
        forms = text.replace("\n", " ").split(" ")
        if new := set(forms).difference(self.forms):
            if len(self.forms) > CACHED_FORMS:
                self.forms.clear()
                new = set(forms)
            if len(self.words) > CACHED_WORDS:
                self.words.clear()
            for form in new:
                self.forms[form] = self._form(form)
        return b"".join(map(self.forms.__getitem__, forms))

    def forget(self) -> None:
        self.forms.clear()
        self.words.clear()

    def _form(self, form: str) -> bytes:
        letters = form.rstrip(".,")
        if not letters.isalpha() or "\u03a3" in letters:  # a capital sigma's lower case depends on its place
            return self._whole(form)
        word = letters.lower()
        if (ids := self.words.get(word)) is None:
            if word.isalpha() and unicodedata.is_normalized("NFC", letters):
                ids = array.array("I", [token.id for token in self.merge(word.translate(self.alphabet))]).tobytes()
            else:
                ids = self._whole(letters)
            self.words[word] = ids
        return ids + self._form_end(form[len(letters) :]) if len(letters) < len(form) else ids

    def _form_end(self, marks: str) -> bytes:
        if marks not in self.words:
            self.words[marks] = self._whole(marks)
        return self.words[marks]

    def _whole(self, text: str) -> bytes:
        return np.asarray(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


@functools.lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The encoder that all tasks of a Python worker share."""
    return WordEncoder(path)


def token_pieces(
    docs: DataFrame,
    tokenizer: str,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    capacity: int = 4096,
    end_id: int = 1,
    keep_ids: bool = False,
) -> DataFrame:
    """The pieces of every document: ``doc_id, piece, start, length, ids_crc32``.

    A null text counts as empty and still has its end id. Repeated rows give
    repeated pieces. ``keep_ids`` adds the ids themselves as ``ids``, an array.
    """
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<long>" * keep_ids
    end = np.asarray([end_id], "<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = encoder.ids(text.as_py() or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    row = (doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part))
                    rows.append((*row, np.frombuffer(part, "<u4").astype("int64")) if keep_ids else row)
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64())]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"][: 5 + keep_ids]
            columns = list(zip(*rows, strict=True)) or [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=False)], names)
        encoder.forget()  # workers outlive their tasks, and later ones need the memory

    return docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(
        pieces, schema
    )


def length_patterns(lengths: np.ndarray, capacity: int, splits: int = 8) -> np.ndarray:
    """Patterns of two to four of ``lengths`` that add up to ``capacity``.

    Rows are patterns, padded with 0. Every pair is listed; for three and four
    lengths, the rest beside the largest is split in ``splits`` ways each.
    """
    present = np.zeros(capacity + 1, bool)
    present[lengths] = True
    found = []
    for part in np.linspace(0, 1, splits + 1):
        rest = capacity - lengths
        second = np.ceil(rest * (0.5 + part / 2)).astype(int)
        third = rest - second
        found.append(np.stack([lengths, second, third, np.zeros_like(third)], 1))
        found.append(np.stack([lengths, second, third // 2, third - third // 2], 1))
    rows = np.sort(np.concatenate(found), axis=1)[:, ::-1]
    return np.unique(rows[(present[rows] | (rows == 0)).all(axis=1) & (rows[:, 1] > 0)], axis=0)


def fit_repeats(patterns: np.ndarray, counts: np.ndarray, steps: int = 300) -> np.ndarray:
    """How often to use each pattern: non-negative least squares by multiplicative updates.

    Minimizes the squared difference between the pieces used and ``counts``
    (by length; entry 0 is padding). Each update keeps every repeat count at
    zero or above and never raises the error.
    """
    if not len(patterns):
        return np.zeros(0)
    real = patterns > 0
    wanted = np.where(real, counts[patterns], 0).sum(axis=1)
    repeats = np.where(real, counts[patterns], np.inf).min(axis=1) / 4
    for _ in range(steps):
        used = np.bincount(patterns.ravel(), np.repeat(repeats, patterns.shape[1]), len(counts))
        repeats *= wanted / np.maximum(np.where(real, used[patterns], 0).sum(axis=1), 1e-9)
    return repeats


def best_fit(counts: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Best-fit decreasing over a histogram: ``(lengths of a sequence, how many such)``.

    Works on groups of equal lengths and equally filled sequences, so its time
    depends on the number of different lengths only.
    """
    open_by_gap: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    gaps: list[int] = []

    def put(lengths: tuple[int, ...], n: int) -> None:
        gap = capacity - sum(lengths)
        if gap not in open_by_gap:
            open_by_gap[gap] = []
            bisect.insort(gaps, gap)
        open_by_gap[gap].append((lengths, n))

    for length in range(capacity, 0, -1):
        left = int(counts[length])
        while left:
            at = bisect.bisect_left(gaps, length)
            if at == len(gaps):
                each = capacity // length
                if left >= each:
                    put((length,) * each, left // each)
                if left % each:
                    put((length,) * (left % each), 1)
                break
            lengths, n = open_by_gap[gaps[at]].pop()
            if not open_by_gap[gaps[at]]:
                del open_by_gap[gaps.pop(at)]
            take = min(n, left)
            if n > take:
                put(lengths, n - take)
            put((*lengths, length), take)
            left -= take
    return [group for groups in open_by_gap.values() for group in groups]


def packing_plan(counts: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Sequences for ``counts[length]`` pieces of each length: ``(lengths, how many such)``."""
    left = counts.astype("int64").copy()
    patterns = length_patterns(np.flatnonzero(left[:capacity]), capacity)
    repeats = np.floor(fit_repeats(patterns, left.astype(float))).astype("int64")
    plan = []
    for k in np.argsort(-repeats, kind="stable"):
        if not repeats[k]:
            break
        lengths, uses = np.unique(patterns[k][patterns[k] > 0], return_counts=True)
        n = int(min(repeats[k], (left[lengths] // uses).min()))
        if n:
            left[lengths] -= n * uses
            plan.append((tuple(int(x) for x in patterns[k] if x), n))
    return plan + best_fit(left, capacity)


def placed(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, the place of each in a sequence.

    Offsets of a sequence are gapless from 0. Sequence numbers are unique and
    otherwise free. An empty table stays empty.
    """
    pieces = materialize(pieces)
    counts = np.zeros(capacity + 1, "int64")
    for length, n in pieces.groupBy("length").count().collect():  # one row for each possible length at most
        counts[length] = n

    runs: dict[int, list[tuple[int, int, int]]] = {}
    numbered, sequence = np.zeros(capacity + 1, "int64"), 0
    for lengths, n in packing_plan(counts, capacity):
        offset = 0
        for length in lengths:
            runs.setdefault(length, []).append((int(numbered[length]), sequence, offset))
            numbered[length] += n
            offset += length
        sequence += n
    plan = {length: np.array(found, "int64").T for length, found in runs.items()}

    salts = int(counts.max()) // NUMBERED_TOGETHER + 1
    salted = pieces.withColumn("salt", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(salts)))
    before = Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (
        salted.groupBy("length", "salt")
        .agg(F.count("*").alias("n"))
        .select("length", "salt", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    )
    within = Window.partitionBy("length", "salt").orderBy("doc_id", "piece", "ids_crc32")
    ranked = (
        salted.withColumn("number", F.row_number().over(within) - 1)
        .join(firsts, ["length", "salt"])
        .withColumn("number", F.col("number") + F.col("first"))
    )

    @F.pandas_udf("sequence_id long, offset long")
    def place(length, number):
        import pandas as pd

        where = np.zeros((2, len(length)), "int64")
        lengths, numbers = length.to_numpy(), number.to_numpy()
        order = np.argsort(lengths, kind="stable")
        for rows in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
            if len(rows):
                starts, sequences, offsets = plan[int(lengths[rows[0]])]
                run = np.searchsorted(starts, numbers[rows], "right") - 1
                where[:, rows] = sequences[run] + numbers[rows] - starts[run], offsets[run]
        return pd.DataFrame({"sequence_id": where[0], "offset": where[1]})

    return ranked.withColumn("at", place("length", "number")).select(
        *pieces.columns, F.col("at.sequence_id").alias("sequence_id"), F.col("at.offset").alias("offset")
    )


def packed_sequences(pieces: DataFrame) -> DataFrame:
    """``sequence_id, ids``: the token ids of each sequence, from placed pieces that kept their ids."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return pieces.groupBy("sequence_id").agg(F.flatten(parts["ids"]).alias("ids"))
