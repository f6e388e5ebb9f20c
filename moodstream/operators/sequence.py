"""Positions in a total order, per group, without sending a group to one task.

``row_number()`` over a window puts every row of a partition key (or of the whole
table, when there is no key) into one task.  Here the rows are range-partitioned on
``(keys..., order...)``, so a hot key spreads over many tasks, and sorted within each
task.  A row's position inside its task comes from ``monotonically_increasing_id``.  The
sorted, numbered rows are written once with ``checkpoint()`` to the session's checkpoint
folder, so every later use reads the same positions (a recomputed shuffle need not place
rows in the same tasks) and a lost executor cannot change them.  A small directory with one row per (task, key) run gives each run's first position and the
number of rows of the same key in earlier tasks.  The directory has at most one row per
distinct key plus one per task; without keys it has one row per task and is broadcast.

The order columns must identify rows uniquely within a key, so re-running a task after
an executor loss rebuilds the same positions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodstream.session import checkpoint_root


def _sort_cols(keys: Sequence[str], order: Sequence[str], descending: bool) -> list[Column]:
    cols = [F.col(k).asc_nulls_first() for k in keys]
    cols += [F.col(o).desc_nulls_last() if descending else F.col(o).asc_nulls_first() for o in order]
    return cols


def ordered_index(
    df: DataFrame,
    order: Sequence[str],
    keys: Sequence[str] = (),
    descending: bool = False,
    partitions: int | None = None,
    name: str = "_idx",
) -> DataFrame:
    """Add ``name``: the 0-based position of each row within its key, in ``order``
    (reversed when ``descending``).

    Without ``partitions`` the number of ranges follows ``spark.sql.shuffle.partitions``
    and adaptive execution may merge small neighbouring ranges at run time; merged ranges
    stay in order, so positions are unaffected.
    """
    spark = df.sparkSession
    sort = _sort_cols(keys, order, descending)
    shuffled = df.repartitionByRange(partitions, *sort) if partitions else df.repartitionByRange(*sort)
    ranged = shuffled.sortWithinPartitions(*sort)
    pid = F.spark_partition_id()
    ranged = ranged.withColumn("_pid", pid).withColumn(
        "_pos", F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33))
    checkpoint_root(spark)
    ranged = ranged.checkpoint(eager=True)
    runs = ranged.groupBy("_pid", *keys).agg(F.min("_pos").alias("_start"), F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("_base", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_start"))
    runs = runs.select("_pid", *keys, "_base")
    if not keys:
        # One row per task: bounded by the partition count, so always broadcast.
        runs = F.broadcast(runs)
    # Keys are compared null-safely so a NULL key is a group of its own.
    cond = [ranged["_pid"] == runs["_pid"]] + [ranged[k].eqNullSafe(runs[k]) for k in keys]
    joined = ranged.join(runs, cond, "inner").select(ranged["*"], runs["_base"])
    return joined.withColumn(name, F.col("_pos") + F.col("_base")).drop("_pid", "_pos", "_base")
