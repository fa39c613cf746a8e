"""Materializing intermediate results and bounding broadcasts.

Two helpers shared by the operators:

* :func:`materialize` cuts lineage with a reliable checkpoint in the folder
  the cluster names in ``spark.checkpoint.dir`` (a temporary folder in local
  mode when none is named). A cluster without a named folder falls back to a
  memory-and-disk cache, which Spark recomputes from lineage if an executor
  is lost.
* :func:`small_side` marks a per-group summary table for broadcast only when
  its size is bounded by the schema; other tables are left to adaptive
  execution's run-time size check, so nothing unbounded is broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Group columns whose number of values is bounded by the schemas of the profiled tables.
SCHEMA_SIZED_KEYS = {"dataset", "table_name", "position", "column_name", "x_pos", "y_pos", "prob", "j", "bin"}


def _checkpoint_dir(df: DataFrame) -> str | None:
    """The session's checkpoint folder, set up on first use.

    ``spark.checkpoint.dir`` is used when the cluster names one. A local-mode
    session without one (driver and executors on one machine) gets a new
    temporary folder, so lineage is still cut there.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured
    if sc.master.startswith("local"):
        import tempfile

        local = tempfile.mkdtemp(prefix="tableprof-checkpoints-")
        sc.setCheckpointDir(local)
        return local
    return None


#: Whether Spark deletes the shuffle files of a query as soon as it ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Settings under which joins and groupings take rows as they lie if they are partitioned by some of their keys.
KEPT_PARTITIONING = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.unionOutputPartitioning": "false",  # each part of a union keeps tasks, and so memory, of its own
}


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    before = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def partitioning_kept(spark: SparkSession) -> AbstractContextManager[None]:
    """A ``with`` block in which stored results tell later steps how their rows are partitioned.

    Steps that group or join by the same key then find its rows in one partition
    and shuffle nothing. Adaptive execution hides the partitioning, so it is off
    in the block, and nothing splits a large key: use it where keys are bounded,
    as single files are.
    """
    return _settings(spark, KEPT_PARTITIONING)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and return a frame that reads the stored result.

    Shuffle files written on the way are deleted once the result is stored, so
    a job of many steps needs disk for its stored results and one step only.
    """
    if not _checkpoint_dir(df):
        cached = df.persist(StorageLevel.MEMORY_AND_DISK)
        cached.count()
        return cached
    with _settings(df.sparkSession, {SHUFFLE_CLEANUP: "true"}):
        return df.select("*").checkpoint(eager=True)  # a plan of its own: that of df may run again and need its files


def small_side(df: DataFrame, group_columns=None) -> DataFrame:
    """A per-group summary table, ready to join back to the data it summarizes.

    When the groups are columns of tables (``group_columns`` only
    ``position`` / ``column_name`` and the table's name), the table has one
    row per column, a bound set by the schemas, and it is marked for broadcast. Tables keyed
    by data values (stations, files) are left unmarked: adaptive execution
    measures them at run time and broadcasts them only under its size
    threshold, keeping a shuffle join beyond it. Either way the table stays
    lazy, and Spark reuses its exchange wherever the plan refers to it again.
    """
    if group_columns is None or set(group_columns) <= SCHEMA_SIZED_KEYS:
        return F.broadcast(df)
    return df


def shared_folder(spark, purpose: str) -> str:
    """A new, unique folder under the cluster's shared checkpoint folder.

    Used for stores a job creates for itself when the caller names none.
    Without ``spark.checkpoint.dir`` a local-mode session (one machine) gets
    a new temporary folder; a cluster session must name a shared folder.
    """
    import tempfile
    import uuid

    sc = spark.sparkContext
    base = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if sc.master.startswith("local"):
            return tempfile.mkdtemp(prefix=f"tableprof-{purpose}-")
        raise ValueError(
            "no folder given and spark.checkpoint.dir is not set; pass a shared folder"
        )
    return f"{base.rstrip('/')}/tableprof-{purpose}-{uuid.uuid4().hex}"


#: Target bytes per partition when a job sets its own partition count.
PARTITION_BYTES = 128 * 1024 * 1024


def partitions_for(df: DataFrame) -> int:
    """Partition count for an explicit repartition of ``df``.

    At least the session's shuffle partitions, and more when Catalyst's size
    estimate of ``df`` would make partitions larger than ``PARTITION_BYTES``.
    No job runs: the estimate comes from the optimized plan.
    """
    spark = df.sparkSession
    base = int(spark.conf.get("spark.sql.shuffle.partitions"))
    try:
        size = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes().toString())
    except Exception:
        return base
    return max(base, -(-size // PARTITION_BYTES))
