"""Comparing a Spark result with an expected table, row for row."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item") and not isinstance(v, (list, dict)):
        return v.item()
    return v


def _same(a, b, rel: float) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return a == b or abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def rows_of(frame: pd.DataFrame, columns: Sequence[str]) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in frame[list(columns)].itertuples(index=False)]


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame, keys: Sequence[str], rel: float = 1e-9) -> None:
    """Same columns and, after sorting by ``keys``, the same rows (floats within ``rel``)."""
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    cols = list(got.columns)

    def key(row):
        return tuple((v is None, v) for v in (row[cols.index(k)] for k in keys))

    g = sorted(rows_of(got, cols), key=key)
    w = sorted(rows_of(want, cols), key=key)
    for rg, rw in zip(g, w):
        for c, a, b in zip(cols, rg, rw):
            assert _same(a, b, rel), f"{c}: got {a!r}, want {b!r} in row {rg}"
