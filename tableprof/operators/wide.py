"""Pearson correlations of tables that are hundreds of columns wide and full of gaps.

A table with C columns has C * C / 2 pairs, so a record for each pair and row would
be far larger than the table. Here a task takes many rows at once as a matrix and
multiplies matrices: one product gives a sum for all pairs of a block of columns with
all columns. Only these sums, a few numbers for each pair and task, are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableprof.checkpoint import materialize
from tableprof.functions.types import numeric_fields, shown_name
from tableprof.operators.columns import addressable, column

#: Columns whose pairs with all others one task adds up.
BLOCK = 128
#: Rows that are added up together, about, before their sums are shuffled.
ROWS_TOGETHER = 20_000
#: Rows that are turned into one matrix.
MATRIX_ROWS = 16

SUMS = ("n", "x", "y", "xx", "yy", "xy")
ENDS = ("x_lo", "x_hi", "y_lo", "y_hi")


def _dense(places: pa.Array, values: pa.Array, n_columns: int) -> np.ndarray:
    """Rows of ``(place, value)`` lists as a matrix, NaN where a place is missing."""
    matrix = np.full((len(places), n_columns), np.nan)
    rows = np.repeat(np.arange(len(places)), places.value_lengths().to_numpy())
    matrix[rows, places.flatten().to_numpy()] = values.flatten().to_numpy(zero_copy_only=False)
    return matrix


def _add(sums: np.ndarray, ends: np.ndarray, matrix: np.ndarray, centers: np.ndarray, first: int) -> None:
    """Add ``matrix`` to the sums and extremes of columns ``first`` on with all columns."""
    own = slice(first, first + sums.shape[1])
    present = ~np.isnan(matrix)
    there, x = present.astype(float), np.where(np.isfinite(matrix), matrix - centers, 0.0)  # infinities show in the extremes
    for k, (a, b) in enumerate(((there, there), (x, there), (there, x), (x * x, there), (there, x * x), (x, x))):
        sums[k] += a[:, own].T @ b
    both = present[:, own, None] & present[:, None, :]
    for k, side in enumerate((matrix[:, own, None], matrix[:, None, :])):
        np.minimum(ends[2 * k], np.where(both, side, np.inf).min(axis=0), out=ends[2 * k])
        np.maximum(ends[2 * k + 1], np.where(both, side, -np.inf).max(axis=0), out=ends[2 * k + 1])


def pair_correlations(rows: DataFrame, centers: Sequence[float], min_rows: int = 1) -> DataFrame:
    """``x_pos, y_pos, n, r`` for every pair of columns, each once, over the rows where both have a value.

    ``rows`` has ``places``, the columns with a value in this row, and ``values``.
    ``centers`` holds a typical value of each column, which keeps sums of large
    numbers exact. Pairs with fewer than ``min_rows`` common rows are left out; ``r``
    is null if either column's values are all equal there, or infinite.
    """
    n_columns, middle = len(centers), np.array(centers, float)
    rows = materialize(rows)
    groups = rows.count() // ROWS_TOGETHER + 1
    starts = F.explode(F.lit(list(range(0, max(n_columns, 1), BLOCK)))).alias("first")
    dealt = rows.select(F.pmod(F.xxhash64("places", "values"), F.lit(groups)).alias("part"), "places", "values", starts)
    names = [*SUMS, *ENDS]

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            firsts = batch.column("first").to_numpy()
            for first in np.unique(firsts):
                if first not in blocks:
                    shape = (min(BLOCK, n_columns - first), n_columns)
                    ends = np.stack([np.full(shape, np.inf), np.full(shape, -np.inf)] * 2)
                    blocks[first] = np.zeros((len(SUMS), *shape)), ends
                own = batch.filter(pa.array(firsts == first))
                for at in range(0, own.num_rows, MATRIX_ROWS):
                    part = own.slice(at, MATRIX_ROWS)
                    _add(*blocks[first], _dense(part.column("places"), part.column("values"), n_columns), middle, first)
        for first, (sums, ends) in blocks.items():
            x, y = np.nonzero(sums[0])
            once = x + first < y
            x, y = x[once], y[once]
            figures = [pa.array(side[x, y]) for side in (*sums, *ends)]
            yield pa.RecordBatch.from_arrays([pa.array(x + first), pa.array(y), *figures], ["x_pos", "y_pos", *names])

    schema = "x_pos long, y_pos long, " + ", ".join(f"{name} double" for name in names)
    parts = dealt.repartition("part", "first").select("first", "places", "values").mapInArrow(summed, schema)
    total = parts.groupBy("x_pos", "y_pos").agg(
        *[F.sum(name).alias(name) for name in SUMS],
        *[(F.min if name.endswith("lo") else F.max)(name).alias(name) for name in ENDS],
    )
    n = F.col("n")
    spread = [F.col(side * 2) - F.col(side) * F.col(side) / n for side in "xy"]
    r = (F.col("xy") - F.col("x") * F.col("y") / n) / F.sqrt(F.greatest(spread[0], F.lit(0.0))) / F.sqrt(F.greatest(spread[1], F.lit(0.0)))
    varies = (spread[0] > 0) & (spread[1] > 0)
    for side in "xy":
        low, high = F.col(f"{side}_lo"), F.col(f"{side}_hi")
        varies = varies & (low < high) & (low > float("-inf")) & (high < float("inf"))
    return total.where(n >= min_rows).select(
        "x_pos",
        "y_pos",
        n.cast("long").alias("n"),
        F.when(varies, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))).alias("r"),
    )


def wide_correlations(df: DataFrame) -> DataFrame:
    """``column_x, column_y, n, r`` for every pair of numeric columns of ``df``, each once."""
    df = addressable(df)
    chosen = numeric_fields(df.schema)
    if len(chosen) < 2:
        return _no_pairs(df).select(F.lit("").alias("column_x"), F.lit("").alias("column_y"), "n", "r")
    values = [column(df, i).cast("double") for i, _ in chosen]
    known = [F.when(~F.isnan(v), v) for v in values]
    means = df.agg(F.array(*[F.avg(F.when(F.abs(v) < float("inf"), v)) for v in known]).alias("means")).first()["means"]
    cells = F.array(*[F.struct(F.lit(k).alias("place"), v.alias("value")) for k, v in enumerate(known)])
    cells = F.filter(cells, lambda cell: cell["value"].isNotNull())
    rows = df.select(cells.alias("cells")).select(F.col("cells.place").alias("places"), F.col("cells.value").alias("values"))
    names = F.lit([shown_name(f) for _, f in chosen])
    pairs = pair_correlations(rows, [mean or 0.0 for mean in means])
    return pairs.orderBy("x_pos", "y_pos").select(
        F.get(names, F.col("x_pos")).alias("column_x"), F.get(names, F.col("y_pos")).alias("column_y"), "n", "r"
    )


def _no_pairs(df: DataFrame) -> DataFrame:
    return df.sparkSession.createDataFrame([], "x_pos long, y_pos long, n long, r double")


def series_correlations(cells: DataFrame, min_rows: int = 1) -> DataFrame:
    """``name_x, name_y, n, r`` for every two series of ``cells``, ``name_x`` before ``name_y``.

    ``cells`` holds ``row, name, value``, at most one value for each row and name:
    a wide table stored as its cells. The names are collected, so there may be as
    many as a table has columns.
    """
    cells = materialize(cells)
    known = cells.groupBy("name").agg(F.avg("value").alias("mean")).orderBy("name").collect()
    if len(known) < 2:
        none = _no_pairs(cells)
        return none.select(F.lit("").alias("name_x"), F.lit("").alias("name_y"), "n", "r")
    names = cells.sparkSession.createDataFrame([(k, r["name"]) for k, r in enumerate(known)], "place int, name string")
    placed = cells.join(F.broadcast(names), "name").groupBy("row").agg(F.collect_list(F.struct("place", "value")).alias("cells"))
    rows = placed.select(F.col("cells.place").alias("places"), F.col("cells.value").alias("values"))
    pairs = pair_correlations(rows, [r["mean"] for r in known], min_rows)
    first, second = (names.select(F.col("place").alias(f"{side}_pos"), F.col("name").alias(f"name_{side}")) for side in "xy")
    return (
        pairs.join(F.broadcast(first), "x_pos").join(F.broadcast(second), "y_pos").select("name_x", "name_y", "n", "r")
    )
