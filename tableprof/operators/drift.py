"""How far the values of each column have moved between two sets of rows.

Every column's different values are counted once for both sides. Categorical
columns are then compared value by value. Numeric columns need running shares in
value order: the different values of all columns are range-partitioned together,
each partition's totals give the next ones their starting point, and the running
sums are taken within partitions, so no task sorts or holds a whole column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableprof.checkpoint import materialize
from tableprof.functions.missing import is_missing
from tableprof.functions.numbers import percent, round_half_even
from tableprof.functions.types import as_text, is_boolean, is_integral, is_numeric, is_textual, shown_name
from tableprof.operators.columns import column

SIDES = ("old", "new")


def _null_shares(sided: DataFrame, df: DataFrame) -> DataFrame:
    """``position, column_name, old_null_pct, new_null_pct``, null for a side without rows."""
    fields = df.schema.fields
    counted = sided.groupBy("new").agg(
        F.count("*").alias("n_rows"),
        *[F.count_if(is_missing(F.col(f"c{i}"), f.dataType)).alias(f"n{i}") for i, f in enumerate(fields)],
    )
    names = F.array(*[F.struct(F.lit(i).alias("position"), F.lit(shown_name(f)).alias("column_name")) for i, f in enumerate(fields)])
    cells = counted.select("new", "n_rows", F.array(*[f"n{i}" for i in range(len(fields))]).alias("missing"))
    shares = [
        round_half_even(
            percent(F.max(F.when(side, F.get("missing", F.col("position")))), F.max(F.when(side, F.col("n_rows")))), 2
        ).alias(f"{name}_null_pct")
        for name, side in zip(SIDES, (~F.col("new"), F.col("new")), strict=True)
    ]
    listed = df.sparkSession.range(1).select(F.inline(names))  # all columns, also when there are no rows
    seen = cells.select("*", F.inline(names)).groupBy("position").agg(*shares)
    return listed.join(F.broadcast(seen), "position", "left")


def _counts(sided: DataFrame, values: dict[int, Column]) -> DataFrame:
    """``position, value, old, new``: rows of each side that hold each value, missing ones left out."""
    cells = F.array(*[F.struct(F.lit(i).alias("position"), F.col(f"v{i}").alias("value")) for i in values])
    return (
        sided.select("new", *[v.alias(f"v{i}") for i, v in values.items()])
        .select("new", F.inline(cells))
        .where(F.col("value").isNotNull())
        .groupBy("position", "value")
        .agg(F.count_if(~F.col("new")).alias("old"), F.count_if("new").alias("new"))
    )


def _ordered_value(c: Column, integral: bool) -> Column:
    """A number as a struct that sorts like it; whole numbers beyond 2^53 stay apart."""
    whole = c.cast("long") if integral else F.lit(None).cast("long")
    real = c.cast("double")
    return F.when(c.isNotNull() & ~F.isnan(real), F.struct((real + 0.0).alias("real"), whole.alias("whole")))


def largest_share_gap(counts: DataFrame, partitions: int | None = None) -> DataFrame:
    """``position, drift``: the largest gap between both sides' shares of values up to any point.

    ``counts`` has ``position, value, old, new`` with each value once and
    ``value`` sortable. ``partitions`` is the number of ranges that the values of
    all columns are dealt out to, the session's shuffle partitions by default.
    """
    by_value = [F.col("position"), F.col("value")]
    ranged = counts.repartitionByRange(partitions, *by_value) if partitions else counts.repartitionByRange(*by_value)
    ranged = materialize(ranged.withColumn("part", F.spark_partition_id()))
    before = Window.partitionBy("position").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    everywhere = Window.partitionBy("position")
    # one row for each partition and column
    totals = ranged.groupBy("position", "part").agg(*[F.sum(side).alias(side) for side in SIDES])
    totals = totals.select(
        "position",
        "part",
        *[F.coalesce(F.sum(side).over(before), F.lit(0)).alias(f"{side}_before") for side in SIDES],
        *[F.sum(side).over(everywhere).alias(f"{side}_all") for side in SIDES],
    )
    running = Window.partitionBy("position", "part").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    summed = ranged.select("position", "part", *[F.sum(side).over(running).alias(side) for side in SIDES])
    old, new = (F.try_divide(F.col(side) + F.col(f"{side}_before"), F.col(f"{side}_all")) for side in SIDES)
    return summed.join(totals, ["position", "part"]).groupBy("position").agg(F.max(F.abs(old - new)).alias("drift"))


def half_share_difference(counts: DataFrame) -> DataFrame:
    """``position, drift``: half the sum of the differences between both sides' shares of each value."""
    counts = materialize(counts.groupBy("position", "old", "new").agg(F.count("*").alias("n_values")))
    totals = counts.groupBy("position").agg(*[F.sum(F.col(s) * F.col("n_values")).alias(f"{s}_all") for s in SIDES])
    old, new = (F.try_divide(F.col(side), F.col(f"{side}_all")) for side in SIDES)
    gaps = counts.join(F.broadcast(totals), "position").select("position", (F.abs(old - new) * F.col("n_values")).alias("gap"))
    # shares are null, and so is their sum, when a side has no values
    return gaps.groupBy("position").agg((F.sum("gap") / 2).alias("drift"))


def distribution_drift(df: DataFrame, is_new: Column) -> DataFrame:
    """``position, column_name, old_null_pct, new_null_pct, drift`` for every column of ``df``.

    Rows for which ``is_new`` holds are compared with all others. ``drift`` is 0
    for equal distributions of the values that aren't missing and 1 for disjoint
    ones. For numeric columns it is the largest gap between the shares of values
    up to any number, infinities included; for text, times and booleans, half the
    summed differences of the values' shares; for other types it is null. So is it
    when a side has no values. Swapping the sides changes nothing but the names.
    """
    fields = df.schema.fields
    sided = df.select(
        F.coalesce(is_new, F.lit(False)).alias("new"), *[column(df, i).alias(f"c{i}") for i in range(len(fields))]
    )
    numbers = {i: _ordered_value(F.col(f"c{i}"), is_integral(f.dataType)) for i, f in enumerate(fields) if is_numeric(f.dataType)}
    texts = {
        i: as_text(F.col(f"c{i}"), f.dataType)
        for i, f in enumerate(fields)
        if is_textual(f.dataType) or is_boolean(f.dataType)
    }
    drifts = [compare(_counts(sided, values)) for compare, values in ((largest_share_gap, numbers), (half_share_difference, texts)) if values]
    result = _null_shares(sided, df)
    if not drifts:
        return result.withColumn("drift", F.lit(None).cast("double"))
    drift = drifts[0] if len(drifts) == 1 else drifts[0].unionByName(drifts[1])
    return result.join(F.broadcast(drift), "position", "left")
