"""A quality classifier that compares how well two dictionaries compress a text.

One zstandard dictionary is built from good and one from bad labelled texts. A
text that compresses better with the good one resembles good texts; the
difference of the two sizes over their sum, calibrated on further labelled
texts, is its score. Texts are compressed in short blocks, so that a long text
is judged by the dictionaries and not by its own earlier parts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableprof.llm.labelled import fit_logistic, probabilities, sample_texts

BLOCK = 512
#: The least score of a good document.
GOOD = 0.7


def dictionary(texts: list[str], size: int = 112_640) -> bytes:
    """A zstandard dictionary for ``texts``; the plain texts where there are too few to train one."""
    samples = [t.encode("utf-8", "replace")[at : at + 8 * BLOCK] for t in texts for at in range(0, len(t), 8 * BLOCK)]
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-size:]


@dataclass(frozen=True)
class QualityModel:
    good: bytes
    bad: bytes
    weights: tuple[float, ...] = (0.0, 0.0)

    def scores(self, texts: Iterator[str | None]) -> np.ndarray:
        return probabilities(self.differences(texts)[:, None], np.array(self.weights))

    def differences(self, texts: Iterator[str | None]) -> np.ndarray:
        """``(bad size - good size) / (bad size + good size)`` of each text."""
        plain = {"write_checksum": False, "write_content_size": False, "write_dict_id": False}
        good, bad = (
            zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(d), **plain).compress
            for d in (self.good, self.bad)
        )
        found = []
        for text in texts:
            data = (text or "").encode("utf-8", "replace")
            blocks = [data[at : at + BLOCK] for at in range(0, len(data) or 1, BLOCK)]
            a, b = sum(len(good(x)) for x in blocks), sum(len(bad(x)) for x in blocks)
            found.append((b - a) / (a + b))
        return np.array(found, float)


def train(docs: DataFrame, labels: DataFrame, *, chosen: Column | None = None, per_class: int = 3000) -> QualityModel:
    """A model from at most ``per_class`` labelled texts of each kind.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); ``chosen``
    limits which labels may be used. Half of the texts build the dictionaries
    and the other half calibrate the score.
    """
    rows, counts = sample_texts(docs, labels, "quality", per_class=per_class, chosen=chosen)
    halves = {label: [t for t, y in rows if y == label] for label in (0, 1)}
    model = QualityModel(dictionary(halves[1][::2]), dictionary(halves[0][::2]))
    rest = [(t, y) for y in (0, 1) for t in halves[y][1::2]]
    weights = fit_logistic(
        model.differences(t for t, _ in rest)[:, None], np.array([y for _, y in rest], int), counts
    )
    return QualityModel(model.good, model.bad, tuple(float(w) for w in weights) if len(weights) == 2 else (0.0, 0.0))


def score(model: QualityModel, text: Column) -> Column:
    """Each whole text's score from 0 to 1, higher for better; null texts score as empty ones."""

    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.scores(texts))

    return scores(text)
