"""Statistics of numeric columns on the long form.

All functions take a long-form frame with group columns ``G`` (for example
``position, column_name``, or ``station, position, column_name``) and a
``value`` column of doubles where NULL marks a missing cell (NaN already
turned into NULL). Rows with a NULL value still count towards "all rows".

Exact quantiles
---------------
Spark's ``percentile`` aggregate keeps every distinct value of a group in
one buffer, which does not survive billions of distinct values per column.
:func:`exact_quantiles` instead finds the two order statistics around each
requested rank without sorting a column:

1. one aggregate builds a mergeable quantile sketch per group
   (``percentile_approx``) and brackets each target rank by two sketch
   values ``lo <= x <= hi``;
2. while a bracket may still hold more than a bounded number of values, a
   grid sketch over only the bracketed values narrows it (each round divides
   the bracket by about the grid size);
3. one more pass counts the values below each bracket and collects the
   distinct values inside it (duplicates collapsed by partial aggregation),
   and a window partitioned by group and target ranks them exactly;
4. if a sketch ever failed to bracket a rank, that target is bracketed
   afresh from all its values (narrowing as in step 2), and ranked over all
   its values only if that fails too, so the result is exact whatever the
   sketches return.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableprof.checkpoint import materialize, small_side
from tableprof.functions.numbers import is_infinite, null_if_nan

DEFAULT_PROBS = (0.25, 0.5, 0.75)
#: Sketch accuracy for bracketing exact quantiles: a bracket holds about
#: ``6 / accuracy`` of a group's values (Spark's sketch guarantees a rank
#: error of at most ``n / accuracy``; brackets are three times wider).
BRACKET_ACCURACY = 2_000
#: Largest number of values a bracket may hold before it is narrowed further.
MAX_BRACKET_VALUES = 5_000_000
#: Steps of the grid sketch that narrows a bracket.
REFINE_GRID = 1_000
#: Upper bound on narrowing rounds (each divides a bracket by about the grid).
MAX_NARROWING_ROUNDS = 6


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(n) for n in names]


def _moment_columns(v: Column) -> list[Column]:
    return [
        F.count(F.lit(1)).alias("n_rows"),
        F.count(v).alias("count"),
        null_if_nan(F.avg(v)).alias("mean"),
        null_if_nan(F.stddev_samp(v)).alias("std"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
        F.min(F.when(~is_infinite(v), v)).alias("finite_min"),
        F.max(F.when(~is_infinite(v), v)).alias("finite_max"),
    ]


def moments(long: DataFrame, G: Sequence[str]) -> DataFrame:
    """``G, n_rows, count, mean, std, min, max, finite_min, finite_max`` per group.

    ``std`` divides by n - 1. NaN results (mixed infinities) become NULL;
    with no values everything but the counts is NULL, with one value ``std``.
    """
    return long.groupBy(*_cols(G)).agg(*_moment_columns(F.col("value")))


def exact_quantiles(
    long: DataFrame,
    G: Sequence[str],
    probs: Sequence[float] = DEFAULT_PROBS,
    accuracy: int = BRACKET_ACCURACY,
    max_bracket: int = MAX_BRACKET_VALUES,
) -> DataFrame:
    """``G, prob, value``: interpolated quantiles of each group's values.

    With sorted values ``x[0..n-1]``, ``h = (n-1) p``, ``f = floor(h)`` and
    ``c = ceil(h)`` the quantile is ``x[f] + (h - f) (x[c] - x[f])``, or
    ``x[f]`` when ``h`` is whole. Groups without values give no row.

    The (small) result is materialized, so callers can use it many times.
    """
    quantiles, _ = quantiles_and_moments(long, G, probs, accuracy, max_bracket)
    return quantiles


def quantiles_and_moments(
    long: DataFrame,
    G: Sequence[str],
    probs: Sequence[float] = DEFAULT_PROBS,
    accuracy: int = BRACKET_ACCURACY,
    max_bracket: int = MAX_BRACKET_VALUES,
) -> tuple[DataFrame, DataFrame]:
    """Exact quantiles (``G, prob, value``) and :func:`moments`, sharing one scan.

    The moments are computed by the same aggregate that builds the quantile
    sketch; that per-group table is materialized once and feeds both. While
    a bracket may hold more than ``max_bracket`` values, it is narrowed by a
    sketch over the bracketed values only, so the final ranking window stays
    small however large a group is.
    """
    probs = [float(p) for p in probs]
    for p in probs:
        if not 0.0 <= p <= 1.0:
            raise ValueError(f"probability {p} is outside [0, 1]")
    G = list(G)
    margin = 3.0 / accuracy
    sketch_probs = []
    for p in probs:
        sketch_probs += [max(p - margin, 0.0), min(p + margin, 1.0)]
    v = F.col("value")
    sketch = materialize(
        long.groupBy(*_cols(G)).agg(
            *_moment_columns(v),
            F.percentile_approx(v, sketch_probs, accuracy).alias("ap"),
        )
    )
    moments_table = sketch.drop("ap")
    vals = long.select(*_cols(G), v.alias("v")).where(F.col("v").isNotNull())
    targets = _targets(sketch.withColumnRenamed("count", "n"), G, probs, bracketed=True)
    largest = sketch.agg(F.max("count")).first()[0] or 0
    share = 2 * margin + 2.0 / accuracy
    picked = _bracketed_pick(vals, targets, G, accuracy, max_bracket, largest, share)

    missed = picked.where(F.col("xf").isNull() | F.col("xc").isNull())
    if missed.limit(1).count() > 0:
        # A sketch did not bracket some rank: bracket those targets afresh from
        # all their values, narrowing as usual; rank over all values only if
        # that fails too.
        counts = vals.groupBy(*_cols(G)).agg(F.count("v").alias("n"), F.lit(None).alias("ap"))
        redo = materialize(
            _targets(counts, G, probs, bracketed=False).join(
                missed.select(*_cols(G), "j"), G + ["j"], "left_semi"
            )
        )
        widest = redo.agg(F.max("n")).first()[0] or 0
        fixed = _bracketed_pick(vals, redo, G, accuracy, max_bracket, widest, 1.0)
        still = fixed.where(F.col("xf").isNull() | F.col("xc").isNull())
        if still.limit(1).count() > 0:
            last = redo.join(still.select(*_cols(G), "j"), G + ["j"], "left_semi").drop("n")
            fixed = fixed.join(still.select(*_cols(G), "j"), G + ["j"], "left_anti").unionByName(
                _pick(vals, last, G)
            )
        picked = picked.join(missed.select(*_cols(G), "j"), G + ["j"], "left_anti").unionByName(fixed)

    xf, xc = F.col("xf"), F.col("xc")
    frac = F.col("h") - F.col("f")
    value = F.when(frac == 0, xf).otherwise(xf + frac * (xc - xf))
    quantiles = picked.select(*_cols(G), "prob", null_if_nan(value).alias("value"))
    return quantiles, moments_table


def _bracketed_pick(
    vals: DataFrame,
    targets: DataFrame,
    G: list[str],
    accuracy: int,
    max_bracket: int,
    largest: int,
    share: float,
) -> DataFrame:
    """Narrow the targets' brackets while they may be too wide, then pick ranks.

    ``largest * share`` estimates the widest bracket. Narrowing stops after
    ``MAX_NARROWING_ROUNDS`` or when a round makes no progress (a bracket
    made of one repeated value, whose copies collapse when ranked).
    """
    targets = targets.withColumn("scope", F.col("n"))
    rounds = 0
    while largest * share > max_bracket and rounds < MAX_NARROWING_ROUNDS:
        targets = materialize(_narrow(vals, small_side(targets, G), G, accuracy))
        # Brackets are measured in distinct values: copies collapse when ranked.
        widest = targets.agg(F.max("distinct")).first()[0] or 0
        targets = targets.drop("distinct")
        share = 2.0 / REFINE_GRID + 4.0 / accuracy
        rounds += 1
        if widest * share > max_bracket and widest >= largest:
            break
        largest = widest
    return materialize(_pick(vals, small_side(targets.drop("scope", "n"), G), G))


def _narrow(vals: DataFrame, targets: DataFrame, G: list[str], accuracy: int) -> DataFrame:
    """Narrow each target's bracket with a grid sketch of the values inside it.

    One aggregate per group and target counts the values below the bracket
    and inside it, and sketches the inside values on a grid of
    ``REFINE_GRID`` steps; the new bracket spans the grid cells around the
    target ranks, widened by the sketch error. A bracket that cannot be
    narrowed safely is kept as it is.
    """
    v, lo, hi = F.col("v"), F.col("lo"), F.col("hi")
    inside = (lo.isNull() | (v >= lo)) & (hi.isNull() | (v <= hi))
    grid = [i / REFINE_GRID for i in range(REFINE_GRID + 1)]
    meta = ["j", "prob", "h", "f", "c", "lo", "hi", "n"]
    stats = (
        vals.join(targets, G)
        .groupBy(*_cols(G), *meta)
        .agg(
            F.count_if(lo.isNotNull() & (v < lo)).alias("below"),
            F.count_if(inside).alias("scope"),
            F.approx_count_distinct(F.when(inside, v)).alias("distinct"),
            F.percentile_approx(F.when(inside, v), grid, accuracy).alias("g"),
        )
    )
    scope = F.col("scope").cast("double")
    slack = F.lit(2.0 / accuracy + 1.0 / REFINE_GRID)
    rel_f = (F.col("f") - F.col("below")) / scope
    rel_c = (F.col("c") - F.col("below")) / scope
    i_lo = F.floor((rel_f - slack) * REFINE_GRID).cast("int")
    i_hi = F.ceil((rel_c + slack) * REFINE_GRID).cast("int")
    usable = (F.col("scope") > 0) & (rel_f >= 0) & (rel_c < 1)
    new_lo = F.when(usable & (i_lo >= 0), F.col("g")[i_lo]).otherwise(lo)
    new_hi = F.when(usable & (i_hi <= REFINE_GRID), F.col("g")[i_hi]).otherwise(hi)
    return stats.select(
        *_cols(G), "j", "prob", "h", "f", "c", new_lo.alias("lo"), new_hi.alias("hi"), "n",
        "scope", "distinct",
    )


def _targets(sketch: DataFrame, G: list[str], probs: list[float], bracketed: bool) -> DataFrame:
    """One row per group and probability: ranks ``f``, ``c``, the bracket and ``n``."""
    n = F.col("n")
    rows = []
    for j, p in enumerate(probs):
        h = (n - F.lit(1)).cast("double") * F.lit(p)
        lo = F.col("ap")[2 * j] if bracketed else F.lit(None).cast("double")
        hi = F.col("ap")[2 * j + 1] if bracketed else F.lit(None).cast("double")
        rows.append(
            F.struct(
                F.lit(j).alias("j"),
                F.lit(p).alias("prob"),
                h.alias("h"),
                F.floor(h).cast("long").alias("f"),
                F.ceil(h).cast("long").alias("c"),
                lo.alias("lo"),
                hi.alias("hi"),
                n.alias("n"),
            )
        )
    return sketch.where(n > 0).select(*_cols(G), F.inline(F.array(*rows)))


def _pick(vals: DataFrame, targets: DataFrame, G: list[str]) -> DataFrame:
    """The values at ranks ``f`` and ``c`` of each target, in one pass.

    Values below a bracket collapse into one counted marker row per target
    (``kind`` 0), values inside keep their value (``kind`` 1) and values above
    are dropped; partial aggregation shrinks both before the shuffle. A
    running count over the markers and values, ordered by kind and value,
    gives every in-bracket value its exact rank. A rank that the bracket
    does not hold leaves ``xf`` or ``xc`` NULL.
    """
    v = F.col("v")
    lo, hi = F.col("lo"), F.col("hi")
    kind = F.when(lo.isNotNull() & (v < lo), F.lit(0)).when(hi.isNull() | (v <= hi), F.lit(1))
    meta = ["j", "prob", "h", "f", "c"]
    counted = (
        vals.join(targets, G)
        .select(*_cols(G), *meta, kind.alias("kind"), v)
        .where(F.col("kind").isNotNull())
        .select(*_cols(G), *meta, "kind", F.when(F.col("kind") == 1, v).alias("v"))
        .groupBy(*_cols(G), *meta, "kind", "v")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
    w = (
        Window.partitionBy(*_cols(G), F.col("j"))
        .orderBy("kind", "v")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    ranked = counted.withColumn("cum", F.sum("cnt").over(w))
    prev = F.col("cum") - F.col("cnt")

    def at(rank: Column) -> Column:
        hit = (F.col("kind") == 1) & (prev <= rank) & (rank < F.col("cum"))
        return F.min(F.when(hit, F.col("v")))

    return ranked.groupBy(*_cols(G), *meta).agg(at(F.col("f")).alias("xf"), at(F.col("c")).alias("xc"))


def _pivot(q: DataFrame, G: list[str], names: dict[float, str]) -> DataFrame:
    return q.groupBy(*_cols(G)).agg(
        *[
            F.max(F.when(F.col("prob") == F.lit(p), F.col("value"))).alias(names[p])
            for p in names
        ]
    )


def statistics_and_fences(long: DataFrame, G: Sequence[str], k: float = 1.5) -> tuple[DataFrame, DataFrame]:
    """Moments and quartile fences of every group from one shared pass.

    Returns ``(moments, fences)``; fences hold ``q1, median, q3, iqr,
    lower_bound, upper_bound`` and exist for every group (NULL without values).
    """
    G = list(G)
    q, m = quantiles_and_moments(long, G, (0.25, 0.5, 0.75))
    wide = _pivot(q, G, {0.25: "q1", 0.5: "median", 0.75: "q3"})
    iqr = F.col("q3") - F.col("q1")
    fence = m.select(*_cols(G)).join(wide, G, "left").select(
        *_cols(G),
        "q1",
        "median",
        "q3",
        iqr.alias("iqr"),
        (F.col("q1") - F.lit(k) * iqr).alias("lower_bound"),
        (F.col("q3") + F.lit(k) * iqr).alias("upper_bound"),
    )
    return m, fence


def summary_statistics(long: DataFrame, G: Sequence[str]) -> DataFrame:
    """``G, count, mean, std, min, p25, p50, p75, max`` per group."""
    G = list(G)
    m, f = statistics_and_fences(long, G)
    return m.join(f, G, "left").select(
        *_cols(G), "count", "mean", "std", "min",
        F.col("q1").alias("p25"), F.col("median").alias("p50"), F.col("q3").alias("p75"), "max",
    )


def fences(
    long: DataFrame, G: Sequence[str], k: float = 1.5, with_median: bool = False
) -> DataFrame:
    """``G, q1, q3, iqr, lower_bound, upper_bound`` (and ``median``).

    Every group appears; groups without values have NULL fences.
    """
    _, f = statistics_and_fences(long, G, k)
    cols = ["q1", "median", "q3"] if with_median else ["q1", "q3"]
    return f.select(*_cols(list(G)), *cols, "iqr", "lower_bound", "upper_bound")


def outlier_figures(long: DataFrame, bounds: DataFrame, G: Sequence[str]) -> DataFrame:
    """Per group: all rows, outlier count and share, and whisker ends.

    ``bounds`` holds ``G, q1, q3, lower_bound, upper_bound``. Values strictly
    outside the fences are outliers; whiskers end at the most extreme values
    inside the fences and never retreat into the box.
    """
    G = list(G)
    b = small_side(bounds, G)
    v = F.col("value")
    lo, hi = F.col("lower_bound"), F.col("upper_bound")
    outside = (v < lo) | (v > hi)
    agg = (
        long.join(b, G)
        .groupBy(*_cols(G))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.coalesce(outside, F.lit(False))).alias("outlier_count"),
            F.min(F.when(v >= lo, v)).alias("inside_min"),
            F.max(F.when(v <= hi, v)).alias("inside_max"),
        )
    )
    return agg.join(b, G).select(
        *_cols(G),
        "n_rows",
        "q1",
        "q3",
        "lower_bound",
        "upper_bound",
        "outlier_count",
        (F.col("outlier_count") / F.col("n_rows") * F.lit(100.0)).alias("outlier_pct"),
        F.least(F.col("q1"), F.col("inside_min")).alias("whisker_lo"),
        F.greatest(F.col("q3"), F.col("inside_max")).alias("whisker_hi"),
    )


def outlier_summary(long: DataFrame, G: Sequence[str], k: float = 1.5) -> DataFrame:
    """``G, outlier_count, outlier_pct, lower_bound, upper_bound``."""
    f = fences(long, G, k)
    o = outlier_figures(long, f, G)
    return o.select(*_cols(G), "outlier_count", "outlier_pct", "lower_bound", "upper_bound")


def outlier_cells(
    long: DataFrame, G: Sequence[str], keep: Sequence[str] = (), k: float = 1.5
) -> DataFrame:
    """Every value strictly outside its group's fences, with its side."""
    G = list(G)
    b = small_side(fences(long, G, k), G)
    v = F.col("value")
    side = F.when(v < F.col("lower_bound"), F.lit("low")).when(
        v > F.col("upper_bound"), F.lit("high")
    )
    return (
        long.join(b, G)
        .select(*_cols(list(keep)), *_cols(G), v, side.alias("side"))
        .where(F.col("side").isNotNull())
    )


def boxplot_stats(long: DataFrame, G: Sequence[str], k: float = 1.5) -> DataFrame:
    """``G, q1, median, q3, whisker_lo, whisker_hi, n_fliers``."""
    G = list(G)
    f = fences(long, G, k, with_median=True)
    o = outlier_figures(long, f.drop("median"), G)
    return o.join(f.select(*_cols(G), "median"), G).select(
        *_cols(G),
        "q1",
        "median",
        "q3",
        "whisker_lo",
        "whisker_hi",
        F.col("outlier_count").alias("n_fliers"),
    )


def column_profile(long: DataFrame, G: Sequence[str], k: float = 1.5) -> DataFrame:
    """Statistics, fences, outlier figures and whiskers in one row per group."""
    G = list(G)
    m, f = statistics_and_fences(long, G, k)
    o = outlier_figures(long, f.drop("median"), G)
    return (
        m.join(f.select(*_cols(G), "median"), G)
        .join(o, G)
        .select(
            *_cols(G),
            "count",
            "mean",
            "std",
            "min",
            "max",
            "q1",
            "median",
            "q3",
            "lower_bound",
            "upper_bound",
            "outlier_count",
            "outlier_pct",
            "whisker_lo",
            "whisker_hi",
        )
    )
