"""Profiles of a growing table from summaries of its deliveries.

A delivery is summed up once, in one row that holds counts, exact moments and two
kinds of sketches for each column. Summaries add up, so the profile of all rows so
far needs the summaries alone, never the rows of earlier deliveries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableprof.functions.missing import is_missing
from tableprof.functions.numbers import is_infinite, null_if_nan
from tableprof.functions.types import as_text, is_boolean, is_numeric, is_textual, shown_name
from tableprof.operators.columns import column

#: Size of the quantile sketches; ranks are then off by less than a hundredth of a half percent of the rows.
QUANTILE_K = 2_000
#: Distinct counts use 2 to this power registers, for an error of about one percent.
DISTINCT_LG_K = 13
PROBS = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def _number_summary(c: Column) -> dict[str, Column]:
    """Figures of the values of a numeric column; infinities are counted apart from the moments."""
    value = F.when(~F.isnan(c.cast("double")), c.cast("double"))
    finite = F.when(~is_infinite(value), value)
    return {
        "n_finite": F.count(finite),
        "n_above": F.count_if(value == float("inf")),
        "n_below": F.count_if(value == float("-inf")),
        "mean": F.avg(finite),
        "squares": F.var_pop(finite) * F.count(finite),
        "min": F.min(value),
        "max": F.max(value),
        "quantiles": F.call_function("kll_sketch_agg_double", value, F.lit(QUANTILE_K)),
    }


def _text_summary(c: Column) -> dict[str, Column]:
    return {"distinct": F.call_function("hll_sketch_agg", c, F.lit(DISTINCT_LG_K))}


FIELDS = {
    **dict.fromkeys(("n_finite", "n_above", "n_below"), "long"),
    **dict.fromkeys(("mean", "squares", "min", "max"), "double"),
    **dict.fromkeys(("quantiles", "distinct"), "binary"),
}


def delivery_summaries(df: DataFrame, delivery: Column) -> DataFrame:
    """``delivery, n_rows, columns``: one row for each value of ``delivery``, from one pass over ``df``.

    ``columns`` lists the summary of every column in table order.
    """
    fields = df.schema.fields
    figures: list[Column] = []
    listed: list[Column] = []
    for i, f in enumerate(fields):
        c = column(df, i)
        own = {}
        if is_numeric(f.dataType):
            own = _number_summary(c)
        elif is_textual(f.dataType) or is_boolean(f.dataType):
            own = _text_summary(as_text(c, f.dataType))
        own["null_count"] = F.count_if(is_missing(c, f.dataType))
        figures += [figure.alias(f"{name}{i}") for name, figure in own.items()]
        listed.append(
            F.struct(
                F.lit(i).alias("position"),
                F.lit(shown_name(f)).alias("column_name"),
                F.col(f"null_count{i}").alias("null_count"),
                *[(F.col(f"{n}{i}") if n in own else F.lit(None)).cast(kind).alias(n) for n, kind in FIELDS.items()],
            )
        )
    summed = df.groupBy(delivery.alias("delivery")).agg(F.count(F.lit(1)).alias("n_rows"), *figures)
    return summed.select("delivery", "n_rows", F.array(*listed).alias("columns"))


def running_profiles(summaries: DataFrame) -> DataFrame:
    """The profile of all rows up to each delivery, for every delivery and column.

    ``delivery, position, column_name, n_rows, null_count, mean, std, min, p25,
    p50, p75, max, approx_unique_count``. Counts, means, deviations and extremes
    are exact; quartiles and distinct counts come from the merged sketches.
    """
    rows = summaries.select("delivery", "n_rows", F.inline("columns"))
    so_far = Window.partitionBy("position").orderBy("delivery").rowsBetween(Window.unboundedPreceding, 0)

    def total(x: Column) -> Column:
        return F.coalesce(F.sum(x).over(so_far), F.lit(0))

    # deviations are taken from the first delivery's mean, so that large values don't swamp small differences
    base = F.first("mean", ignorenulls=True).over(so_far)
    shift = F.col("mean") - base
    added = rows.select(
        "delivery",
        "position",
        "column_name",
        *[total(F.col(c)).alias(c) for c in ("n_rows", "null_count", "n_finite", "n_above", "n_below")],
        base.alias("base"),
        total(F.col("n_finite") * shift).alias("shifted"),
        total(F.col("squares") + F.col("n_finite") * shift * shift).alias("squares"),
        F.min("min").over(so_far).alias("min"),
        F.max("max").over(so_far).alias("max"),
        F.call_function("kll_merge_agg_double", F.col("quantiles")).over(so_far).alias("quantiles"),
        F.when(F.count("distinct").over(so_far) > 0, F.call_function("hll_union_agg", F.col("distinct")).over(so_far)).alias("distinct"),
    )
    n = F.col("n_finite")
    infinite = (
        F.when((F.col("n_above") > 0) & (F.col("n_below") > 0), F.lit(float("nan")))
        .when(F.col("n_above") > 0, F.lit(float("inf")))
        .when(F.col("n_below") > 0, F.lit(float("-inf")))
    )
    values = n + F.col("n_above") + F.col("n_below")
    variance = F.greatest(F.col("squares") - F.col("shifted") * F.col("shifted") / n, F.lit(0.0)) / (n - 1)
    quartiles = F.when(values > 0, F.call_function("kll_sketch_get_quantile_double", F.col("quantiles"), F.lit(list(PROBS.values()))))
    return added.withColumn("quartiles", quartiles).select(
        "delivery",
        "position",
        "column_name",
        "n_rows",
        "null_count",
        null_if_nan(F.coalesce(infinite, F.when(n > 0, F.col("base") + F.col("shifted") / n))).alias("mean"),
        F.when(infinite.isNull() & (n > 1), F.sqrt(variance)).alias("std"),
        "min",
        *[F.get("quartiles", F.lit(k)).alias(name) for k, name in enumerate(PROBS)],
        "max",
        F.call_function("hll_sketch_estimate", F.col("distinct")).alias("approx_unique_count"),
    )
