"""The profile of ``measurements``, kept current day by day.

Each day's delivery is summed up once and its summary stored. A run reads only days
without one, so older rows aren't read again. A day's summary is a single row: after
a stop it is either stored whole or still to be done.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprof.checkpoint import shared_folder
from tableprof.operators.growing import delivery_summaries, running_profiles
from tableprof.sources import reports as store
from tableprof.sources.tables import read_table

TABLE = "measurements"
RECEIVED = "received_at"


def not_on(days: list[dt.date], time: str = RECEIVED) -> Column:
    """Whether ``time`` lies on none of ``days``, as one range for each run of days, which Parquet scans can skip by."""
    wanted = F.lit(True)
    ordered = sorted(set(days))
    starts = [d for k, d in enumerate(ordered) if not k or ordered[k - 1] != d - dt.timedelta(days=1)]
    ends = [d + dt.timedelta(days=1) for k, d in enumerate(ordered) if ordered[k + 1 : k + 2] != [d + dt.timedelta(days=1)]]
    for start, end in zip(starts, ends, strict=True):
        first, after = (F.lit(f"{d} 00:00:00").cast("timestamp_ntz") for d in (start, end))
        wanted = wanted & ((F.col(time) < first) | (F.col(time) >= after))
    return wanted


def add_deliveries(readings: DataFrame, summaries: str, until: dt.date | None = None) -> None:
    """Store the summaries of all days that have none yet, before ``until`` if it's given.

    A day that is summed up is not read again, so leave out a day that is still
    receiving rows.
    """
    spark = readings.sparkSession
    done = []
    if store.exists(spark, summaries):
        done = [row["delivery"] for row in spark.read.parquet(summaries).select("delivery").collect()]  # one row a day
    new = readings.where(not_on(done))
    if until is not None:
        new = new.where(F.col(RECEIVED) < F.lit(f"{until} 00:00:00").cast("timestamp_ntz"))
    delivery_summaries(new, F.to_date(RECEIVED)).write.mode("append").parquet(summaries)


def profile_deliveries(spark: SparkSession, data_dir: str, summaries: str | None = None) -> DataFrame:
    """The profile of all rows received up to each day, one row for each day and column.

    ``summaries`` is the folder of stored summaries, a new shared one by default.
    """
    folder = summaries or shared_folder(spark, "deliveries")
    add_deliveries(read_table(spark, data_dir, TABLE), folder)
    profiles = running_profiles(spark.read.parquet(folder).dropDuplicates(["delivery"]))
    return profiles.withColumnRenamed("delivery", "delivered_on").drop("position")
