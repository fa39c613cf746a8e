"""The numbers behind the report's charts.

* histograms: equal-width bins with NumPy's edge rules, empty bins kept;
* correlation matrix and heatmap cells, pairwise-complete Pearson ``r``;
* missingness grids: missing share per column in bands of ordered rows.

Drawing is left to the caller; every function returns a small table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableprof.checkpoint import materialize, partitions_for, small_side
from tableprof.functions.missing import is_missing
from tableprof.functions.numbers import is_infinite, two_decimals
from tableprof.functions.types import numeric_fields, shown_name
from tableprof.operators.columns import column

HISTOGRAM_BINS = 30
MISSINGNESS_BANDS = 100
#: Files whose row counts are sent to every task; those of more are joined by a shuffle.
BROADCAST_FILES = 1_000_000


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(n) for n in names]


# ---------------------------------------------------------------- histograms


def histogram(
    long: DataFrame,
    G: Sequence[str],
    bins: int = HISTOGRAM_BINS,
    extremes: DataFrame | None = None,
) -> DataFrame:
    """``G, bin, bin_lo, bin_hi, frequency`` with every bin of every group.

    Finite values only. The range is the values' min and max, widened by
    0.5 on each side when they are equal, and 0 to 1 when there are none.
    Equal values too large to tell from their sum with 0.5 all fall into the last bin.
    Bins are closed on the left; the last also holds the maximum. A value's
    first guess ``floor((v - lo) / (hi - lo) * bins)`` is corrected by one
    against the actual edges, which decides values that sit on an edge.

    ``extremes`` (``G, finite_min, finite_max`` for every group, as
    :func:`tableprof.operators.numeric.moments` gives them) saves the pass
    that finds the ranges.
    """
    G = list(G)
    v = F.col("value")
    finite = long.where(v.isNotNull() & ~is_infinite(v))
    if extremes is None:
        found = long.select(*_cols(G)).distinct().join(
            finite.groupBy(*_cols(G)).agg(F.min(v).alias("vmin"), F.max(v).alias("vmax")),
            G,
            "left",
        )
    else:
        found = extremes.select(
            *_cols(G), F.col("finite_min").alias("vmin"), F.col("finite_max").alias("vmax")
        )
    lo0, hi0 = F.col("vmin"), F.col("vmax")
    ranges = found.select(
        *_cols(G),
        F.when(lo0.isNull(), F.lit(0.0)).when(lo0 == hi0, lo0 - 0.5).otherwise(lo0).alias("lo"),
        F.when(hi0.isNull(), F.lit(1.0)).when(lo0 == hi0, hi0 + 0.5).otherwise(hi0).alias("hi"),
    )
    ranges = small_side(ranges, G)

    lo, hi = F.col("lo"), F.col("hi")
    step = (hi - lo) / F.lit(float(bins))

    def edge(i: Column) -> Column:
        return i.cast("double") * step + lo

    share = F.try_divide(v - lo, hi - lo)  # null for a range of no width, which leaves the last bin
    guess = F.least(F.floor(share * F.lit(float(bins))), F.lit(bins - 1))
    binned = finite.join(ranges, G).select(*_cols(G), v, lo, hi, guess.alias("g"))
    g = F.col("g")
    fixed = (
        F.when(v < edge(g), g - 1)
        .when((g < bins - 1) & (v >= edge(g + 1)), g + 1)
        .otherwise(g)
    )
    counts = (
        binned.select(*_cols(G), fixed.cast("long").alias("bin"))
        .groupBy(*_cols(G), "bin")
        .agg(F.count(F.lit(1)).alias("frequency"))
    )
    grid = ranges.select(
        *_cols(G), lo, hi, F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin")
    ).withColumn("bin", F.col("bin").cast("long"))
    b = F.col("bin")
    return grid.join(counts, G + ["bin"], "left").select(
        *_cols(G),
        b,
        edge(b).alias("bin_lo"),
        edge(b + 1).alias("bin_hi"),
        F.coalesce(F.col("frequency"), F.lit(0)).cast("long").alias("frequency"),
    )


# -------------------------------------------------------------- correlations


def co_moments() -> list[Column]:
    """Aggregates of columns ``x`` and ``y`` over rows where both are present, for :func:`pearson`."""
    x, y = F.when(F.col("y").isNotNull(), F.col("x")), F.when(F.col("x").isNotNull(), F.col("y"))
    return [
        F.regr_count("y", "x").alias("n"),
        F.regr_sxx("y", "x").alias("sxx"),
        F.regr_syy("y", "x").alias("syy"),
        F.regr_sxy("y", "x").alias("sxy"),
        ((F.min(x) < F.max(x)) & (F.min(y) < F.max(y))).alias("vary"),
    ]


def pearson() -> Column:
    """Pearson ``r`` from :func:`co_moments`; NULL when undefined, clamped to [-1, 1].

    Undefined means fewer than two pairs, a constant side, or a non-finite sum
    (an infinite value took part). A constant is told by its extremes, since
    merging partial sums can leave it a tiny variance.
    """
    sxx, syy, sxy = F.col("sxx"), F.col("syy"), F.col("sxy")
    finite = ~(
        F.isnan(sxx) | F.isnan(syy) | F.isnan(sxy)
        | is_infinite(sxx) | is_infinite(syy) | is_infinite(sxy)
    )
    spread = F.sqrt(sxx) * F.sqrt(syy)
    r = sxy / F.when(spread > 0, spread)
    ok = (F.col("n") >= 2) & finite & F.col("vary")
    return F.when(ok & r.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def correlation_matrix(df: DataFrame) -> DataFrame:
    """``x_pos, y_pos, column_x, column_y, r`` for every ordered numeric pair.

    Each row emits one ``(pair, x, y)`` record per unordered column pair
    (``inline``), and one grouped aggregate computes the co-moments of every
    pair over the rows where both cells are present (``regr_*`` skip a row
    when either side is NULL; NaN is turned into NULL first). Partial
    aggregation leaves one row per pair and task before the shuffle, so the
    shuffle does not grow with the data. Fewer than two numeric columns give
    no rows.
    """
    num = [i for i, _ in numeric_fields(df.schema)]
    names = [shown_name(f) for f in df.schema.fields]
    spark = df.sparkSession
    schema = "x_pos long, y_pos long, column_x string, column_y string, r double"
    if len(num) < 2:
        return spark.createDataFrame([], schema)
    # NaN becomes NULL in a projection ahead of the generator, which then
    # only moves columns.
    values = df.select(
        *[
            F.nanvl(column(df, c).cast("double"), F.lit(None).cast("double")).alias(f"v{k}")
            for k, c in enumerate(num)
        ]
    )
    pairs = [(xi, yi) for xi in range(len(num)) for yi in range(xi, len(num))]
    records = F.array(
        *[
            F.struct(
                F.lit(xi).cast("long").alias("x_pos"),
                F.lit(yi).cast("long").alias("y_pos"),
                F.col(f"v{xi}").alias("x"),
                F.col(f"v{yi}").alias("y"),
            )
            for xi, yi in pairs
        ]
    )
    sums = (
        values.select(F.inline(records))
        .groupBy("x_pos", "y_pos")
        .agg(*co_moments())
    )
    r = pearson()
    both = F.array(
        F.struct(F.col("x_pos").alias("x_pos"), F.col("y_pos").alias("y_pos"), r.alias("r")),
        F.when(
            F.col("x_pos") != F.col("y_pos"),
            F.struct(F.col("y_pos").alias("x_pos"), F.col("x_pos").alias("y_pos"), r.alias("r")),
        ),
    )
    cells = sums.select(F.inline(both)).where(F.col("x_pos").isNotNull())
    labels = F.array(*[F.lit(names[c]) for c in num])
    return cells.select(
        "x_pos",
        "y_pos",
        F.element_at(labels, (F.col("x_pos") + 1).cast("int")).alias("column_x"),
        F.element_at(labels, (F.col("y_pos") + 1).cast("int")).alias("column_y"),
        "r",
    )


def correlation_long(
    long: DataFrame, file_keys: Sequence[str], record: str = "record"
) -> DataFrame:
    """Pairwise correlations of numeric columns within each file of a long form.

    ``long`` holds ``file_keys..., record, position, column_name, value``.
    Cells of the same record are paired column by column (an equi-join on
    file and record), so the pairs per record grow with the square of the
    file's numeric width, which is bounded by its header. Returns
    ``file_keys..., x_pos, y_pos, column_x, column_y, r``, both orders.
    """
    K = list(file_keys)
    x = long.select(
        *_cols(K), F.col(record), F.col("position").alias("x_pos"),
        F.col("column_name").alias("column_x"), F.col("value").alias("x"),
    )
    y = long.select(
        *_cols(K), F.col(record), F.col("position").alias("y_pos"),
        F.col("column_name").alias("column_y"), F.col("value").alias("y"),
    )
    pairs = x.join(y, K + [record]).where(F.col("x_pos") <= F.col("y_pos"))
    sums = pairs.groupBy(*_cols(K), "x_pos", "y_pos", "column_x", "column_y").agg(*co_moments())
    # Both orders of a pair come from its one row: a union would pair the cells twice.
    names = ["x_pos", "y_pos", "column_x", "column_y", "r"]
    row = sums.select(*_cols(K), *names[:4], pearson().alias("r"))
    swapped = F.struct(*[F.col(c).alias(n) for c, n in zip(["y_pos", "x_pos", "column_y", "column_x", "r"], names)])
    both = F.array(F.struct(*_cols(names)), F.when(F.col("x_pos") != F.col("y_pos"), swapped))
    return row.select(*_cols(K), F.inline(F.filter(both, lambda pair: pair.isNotNull())))


def correlation_heatmap(df: DataFrame) -> DataFrame:
    """Heatmap cells: positions, ``r`` and its two-decimal label."""
    return correlation_matrix(df).select(
        "x_pos", "y_pos", "column_x", "column_y", "r", two_decimals(F.col("r")).alias("label")
    )


# --------------------------------------------------------------- missingness


def with_ordinals(
    df: DataFrame, order_by: Sequence[Column], seed: int = 17
) -> tuple[DataFrame, DataFrame]:
    """``(numbered, stored)``: ``df`` plus a 0-based ``ordinal`` in ``order_by`` order.

    Rows equal in the sort key must be interchangeable. Rows are range
    partitioned on the key plus a seeded random tie-breaker (so a hot key is
    split across tasks), sorted within partitions, and numbered by the
    position encoded in ``monotonically_increasing_id``; per-partition counts
    give the offsets. The sorted rows are kept (memory and disk) while both
    uses read them, so the input is scanned and shuffled once; ``stored`` is
    that cached frame, for the caller to release once it has its result. A
    lost executor recomputes its part from the same seeded shuffle.
    """
    parts = partitions_for(df)
    keyed = df.withColumn("_tie", F.rand(seed))
    order = list(order_by) + [F.col("_tie")]
    local = (
        keyed.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id().cast("long"))
        .withColumn(
            "_local",
            F.monotonically_increasing_id() - F.shiftleft(F.col("_pid"), 33),
        )
        .drop("_tie")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    sizes = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_pid",
        F.coalesce(F.sum("_size").over(w), F.lit(0)).cast("long").alias("_offset"),
        F.sum("_size").over(Window.partitionBy(F.lit(0))).cast("long").alias("_n"),
    )
    numbered = (
        local.join(F.broadcast(offsets), "_pid")
        .withColumn("ordinal", F.col("_offset") + F.col("_local"))
        .drop("_pid", "_local", "_offset")
    )
    return numbered, local


def _with_file_ordinals(df: DataFrame, flags: list[Column]) -> DataFrame | None:
    """``flags`` of every row with its ``ordinal`` in storage order and ``_n``, or nothing if ``df`` can't tell it.

    Rows of a Parquet scan know their file and their place in it. Files follow one
    another by path, so only the number of rows of each file is needed: nothing is
    sorted or stored.
    """
    try:
        placed = df.select(F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"), *flags)
    except AnalysisException:
        return None
    sizes = placed.groupBy("_file").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    offsets = materialize(
        sizes.select(
            "_file",
            F.coalesce(F.sum("_size").over(before), F.lit(0)).cast("long").alias("_offset"),
            F.sum("_size").over(Window.partitionBy(F.lit(0))).cast("long").alias("_n"),
        )
    )
    offsets = F.broadcast(offsets) if offsets.count() <= BROADCAST_FILES else offsets
    return placed.join(offsets, "_file").withColumn("ordinal", F.col("_offset") + F.col("_row"))


def missingness_grid(
    df: DataFrame, order_by: Sequence[str] = (), bands: int = MISSINGNESS_BANDS
) -> DataFrame:
    """``band, position, column_name, n_rows, null_count, null_fraction`` per band and column.

    Rows are numbered by the ``order_by`` columns (ascending, NULLs last) and
    ``band = ordinal * least(bands, n) div n``; with ``n <= bands`` each row
    is its own band. Without ``order_by`` they keep the order they are stored in:
    by file and place for a Parquet scan, else by partition. A cell is missing
    when NULL or NaN. No rows at all when nothing is missing.
    """
    fields = df.schema.fields
    missing = [is_missing(column(df, i), f.dataType).alias(f"m{i}") for i, f in enumerate(fields)]
    stored = None
    numbered = None if order_by else _with_file_ordinals(df, missing)
    if numbered is None:
        keys = [F.col(f"`{c}`") for c in order_by] or [F.monotonically_increasing_id()]
        flags = df.select(*[key.alias(f"k{j}") for j, key in enumerate(keys)], *missing)
        numbered, stored = with_ordinals(flags, [F.col(f"k{j}").asc_nulls_last() for j in range(len(keys))])
    m = F.least(F.lit(bands).cast("long"), F.col("_n"))
    band = F.floor(F.col("ordinal") * m / F.col("_n")).cast("long")
    per_band = numbered.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(F.col(f"m{i}")).alias(f"m{i}") for i in range(len(fields))],
    )
    cells = F.array(
        *[
            F.struct(
                F.lit(i).cast("long").alias("position"),
                F.lit(shown_name(f)).alias("column_name"),
                F.col(f"m{i}").alias("null_count"),
            )
            for i, f in enumerate(fields)
        ]
    )
    per_band = materialize(per_band)
    if stored is not None:
        stored.unpersist()
    grid = per_band.select("band", "n_rows", F.inline(cells))
    total = F.sum("null_count").over(Window.partitionBy(F.lit(0)))
    return (
        grid.withColumn("_total", total)
        .where(F.col("_total") > 0)
        .select(
            "band",
            "position",
            "column_name",
            "n_rows",
            "null_count",
            (F.col("null_count") / F.col("n_rows")).alias("null_fraction"),
        )
    )
