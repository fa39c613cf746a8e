"""What each of five text filters removes, for every order in which they can run.

Documents are first counted by which filters they fail, so at most one cell
remains for each set of filters, language and pair of labels. Each cell then
folds over all orders of the filters: where a document of the cell goes decides
what it adds to every step of an order. Summing these structs over the cells
gives the figures of all orders without running any of them.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableprof.llm.columns import let, words

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: The filter that a text fails if a document with a smaller id has the same text.
REPEATED = "E"
#: The other filters, as conditions on a struct of ``text`` and ``words`` that hold for texts that fail.
FILTERS = {
    "A": lambda t: F.size(t["words"]) < 200,
    "B": lambda t: 100 * F.size(F.array_distinct(t["words"])) < 50 * F.size(t["words"]),
    "C": lambda t: 100 * (F.char_length(t["text"]) - F.char_length(F.translate(t["text"], UPPER, "")))
    > 3 * F.char_length(t["text"]),
    "D": lambda t: t["text"].rlike("[#$%&*|]"),
}


def failure_cells(docs: DataFrame, labels: DataFrame, *, part_column: str = "lang") -> DataFrame:
    """``part, fails, n, good, toxic``: documents by the letters of the filters they fail.

    ``good`` and ``toxic`` count those that ``labels`` marks with quality 1 and
    toxic 1. A null text is empty and a null part an empty string. Rows that
    repeat the smallest id of their text all pass filter E, and so do rows
    without an id.
    """
    text = F.coalesce("text", F.lit(""))
    failed = let(
        F.struct(text.alias("text"), words(text).alias("words")),
        lambda t: F.concat(*[F.when(fails(t), letter).otherwise("") for letter, fails in FILTERS.items()]),
    )
    marks = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    kind = ["digest", "part", "fails", "good", "toxic"]
    rows = docs.select(
        "doc_id",
        F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"),
        F.coalesce(F.col(part_column), F.lit("")).alias("part"),
        failed.alias("fails"),
    ).join(marks, "doc_id", "left")
    rows = rows.withColumns({mark: F.coalesce(mark, F.lit(0)) for mark in ("good", "toxic")})
    # by id first, so that the many copies of one text are spread over all tasks
    ids = rows.groupBy("doc_id", *kind).agg(F.count("*").alias("n"))
    known = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "n"))
    groups = ids.groupBy(*kind).agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("doc_id").isNull(), F.col("n"))).alias("unnamed"), F.min(known).alias("first")
    )
    # a text's groups differ in part and labels only
    earliest = F.min("first.doc_id").over(Window.partitionBy("digest"))
    passed = F.coalesce("unnamed", F.lit(0)) + F.when(F.col("first.doc_id") == earliest, F.col("first.n")).otherwise(0)
    split = groups.withColumn("passed", passed).select(
        "part",
        "good",
        "toxic",
        F.inline(
            F.array(
                F.struct(F.col("fails").alias("fails"), F.col("passed").alias("n")),
                F.struct(F.concat("fails", F.lit(REPEATED)).alias("fails"), (F.col("n") - F.col("passed")).alias("n")),
            )
        ),
    )
    return (
        split.where("n > 0")
        .groupBy("part", "fails")
        .agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic"))
    )


def _order_steps(order: Column, steps: int) -> Column:
    """What one cell adds to each step of ``order``, an array of structs."""
    places = F.sequence(F.lit(1), F.lit(steps))

    def fails(step: Column) -> Column:
        return F.contains(F.col("fails"), F.substring(order, step, 1))

    gone = F.aggregate(places, F.lit(steps + 1), lambda first, step: F.when(fails(step), F.least(first, step)).otherwise(first))

    def figures(at: Column) -> Column:
        def added(count: str, where: Column, step_of: str) -> Column:
            return F.when(where, F.col(count)).otherwise(0).alias(step_of)

        return F.transform(
            places,
            lambda step: F.struct(
                order.alias("filter_order"),
                step.alias("step"),
                added("n", step < at, "kept"),
                added("n", step == at, "removed"),
                added("n", (step > at) & fails(step), "redundant"),
                added("n", F.col("fails") == F.substring(order, step, 1), "unique_fails"),
                added("good", step == at, "good_lost"),
                added("toxic", step == at, "toxic_lost"),
            ),
        )

    return let(gone, figures)


def order_effects(cells: DataFrame, letters: str = "".join(FILTERS) + REPEATED) -> DataFrame:
    """The figures of every step of every order of the filters, for each part of ``cells``.

    ``part, filter_order, step, kept, removed, redundant, unique_fails,
    good_lost, toxic_lost, shapley``; steps that remove nothing have zeros. An
    empty table stays empty. ``shapley`` is what the step's filter removes,
    summed over all orders.
    """
    orders = F.lit(["".join(order) for order in itertools.permutations(letters)])
    effects = F.flatten(F.transform(orders, lambda order: _order_steps(order, len(letters))))
    counts = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]
    summed = (
        cells.select("part", F.inline(effects))
        .groupBy("part", "filter_order", "step")
        .agg(*[F.sum(c).alias(c) for c in counts])
    )
    own_filter = Window.partitionBy("part", F.substring("filter_order", F.col("step"), F.lit(1)))
    return summed.withColumn("shapley", F.sum("removed").over(own_filter))
