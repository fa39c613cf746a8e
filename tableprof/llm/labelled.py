"""Small labelled samples for training, and the calibration they share."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sample_texts(
    docs: DataFrame, labels: DataFrame, label: str, *, per_class: int, max_chars: int = 30_000, chosen: Column | None = None
) -> tuple[list[tuple[str, int]], dict[int, int]]:
    """Up to ``per_class`` texts of each label 0 and 1, and how many labels of each there are.

    ``docs`` has ``doc_id`` and ``text``. Only labels for which ``chosen`` holds
    are used. Which rows are taken depends on a hash of their ids alone. Texts
    longer than ``max_chars`` are left to others, so the sample's size is
    bounded; null texts count as empty.
    """
    usable = labels.where(F.col(label).isin(0, 1) & (F.lit(True) if chosen is None else chosen))
    usable = usable.select("doc_id", F.col(label).cast("int").alias("label"))
    counts = {row["label"]: row["count"] for row in usable.groupBy("label").count().collect()}
    order = F.xxhash64(F.col("doc_id"))
    ids = usable.where("label = 0").orderBy(order, "doc_id").limit(per_class)
    ids = ids.unionAll(usable.where("label = 1").orderBy(order, "doc_id").limit(per_class))
    text = F.coalesce("text", F.lit(""))
    rows = (
        docs.select("doc_id", text.alias("text"))
        .join(F.broadcast(ids), "doc_id")  # at most 2 * per_class ids
        .where(F.char_length("text") <= max_chars)
        .orderBy(order, "doc_id", "text")
        .limit(2 * per_class)
        .collect()
    )
    return [(row["text"], row["label"]) for row in rows], counts


def fit_logistic(features: np.ndarray, labels: np.ndarray, counts: dict[int, int], ridge: float = 1e-2) -> np.ndarray:
    """Weights (the constant first) of a logistic regression, by Newton's method.

    Rows are weighted so that the two labels have the shares that ``counts``
    tells. With one label missing, all weights are zero and every score 0.5.
    """
    x = np.column_stack([np.ones(len(labels)), features]) if len(labels) else np.zeros((0, 1))
    if len(set(labels.tolist())) < 2:
        return np.zeros(x.shape[1])
    share = np.array([counts[0], counts[1]]) / (counts[0] + counts[1])
    weight = (share / np.bincount(labels, minlength=2))[labels] * len(labels)
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (labels - p)) - ridge * w
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        step = np.linalg.solve(curve, slope)
        w += step * min(1, 5 / max(np.abs(step).max(), 1e-9))
        if np.abs(step).max() < 1e-6:
            break
    return w


def probabilities(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Scores from 0 to 1 of rows of ``features`` under :func:`fit_logistic`'s weights."""
    return 1 / (1 + np.exp(-np.clip(weights[0] + features @ weights[1:], -30, 30)))
