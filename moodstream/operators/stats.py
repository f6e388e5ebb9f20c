"""Processing statistics: messages seen and whole seconds elapsed, and their rate."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodstream.functions.timefmt import elapsed_seconds
from moodstream.session import checkpoint_root


def _start(started_at: dt.datetime | None, default: Column) -> Column:
    return default if started_at is None else F.lit(started_at).cast("timestamp")


def processing_stats(df: DataFrame, time_col: str = "msg_ts", started_at: dt.datetime | None = None) -> DataFrame:
    """One row ``(messages, seconds)``: rows of ``df`` and whole seconds from
    ``started_at`` (default: the earliest ``time_col``) to the latest ``time_col``."""
    agg = df.agg(F.count(F.lit(1)).alias("messages"), F.min(time_col).alias("_first"), F.max(time_col).alias("_last"))
    return agg.select("messages", elapsed_seconds(_start(started_at, F.col("_first")), F.col("_last")).alias("seconds"))


def processing_stats_by_key(df: DataFrame, key: str, time_col: str = "msg_ts",
                            started_at: dt.datetime | None = None) -> DataFrame:
    """``(key, messages, seconds)`` per key value; the default start is the earliest
    ``time_col`` over all rows, shared by every key."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("messages"), F.min(time_col).alias("_first"),
                                  F.max(time_col).alias("_last"))
    if started_at is None:
        checkpoint_root(df.sparkSession)
        per_key = per_key.checkpoint()  # read twice below, instead of all rows
        # The global start is one row, so joining it to every key is a broadcast.
        first = F.broadcast(per_key.agg(F.min("_first").alias("_start")).withColumn("_one", F.lit(1)))
        per_key = per_key.withColumn("_one", F.lit(1)).join(first, "_one").drop("_one")
        start = F.col("_start")
    else:
        start = _start(started_at, F.col("_first"))
    return per_key.select(key, "messages", elapsed_seconds(start, F.col("_last")).alias("seconds"))


def throughput(stats: DataFrame) -> DataFrame:
    """Add ``messages_per_sec``; NULL when seconds is 0 or NULL."""
    return stats.withColumn("messages_per_sec", F.try_divide(F.col("messages").cast("double"), F.col("seconds").cast("double")))
