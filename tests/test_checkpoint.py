"""Stored intermediate results."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from tableprof.checkpoint import materialize


def shuffle_files(spark) -> set[str]:
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    names = [files.apply(k).getName() for k in range(files.size())]
    return {name for name in names if name.startswith("shuffle_")}


def test_a_stored_result_leaves_no_shuffle_files(spark):
    before = shuffle_files(spark)
    sums = spark.range(1000).groupBy((F.col("id") % 7).alias("k")).agg(F.sum("id").alias("total"))
    stored = materialize(sums)
    until = time.monotonic() + 20  # files are deleted in the background
    while shuffle_files(spark) - before and time.monotonic() < until:
        time.sleep(0.1)
    assert not shuffle_files(spark) - before
    assert sorted(stored.collect()) == sorted(sums.collect())


def test_a_stored_result_is_computed_once(spark):
    calls = spark.sparkContext.accumulator(0)

    def count(rows):
        for batch in rows:
            calls.add(batch.num_rows)
            yield batch

    stored = materialize(spark.range(100).mapInArrow(count, "id long"))
    assert stored.count() == 100
    assert calls.value == 100
