"""Duplicate handling: resent topic messages, repeated archive lines, re-crawled rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: What is kept of a comment's current archive row.
VERSION_FIELDS = ("id", "author", "created_utc", "link_id", "parent_id", "subreddit_id", "score", "edited", "body",
                  "retrieved_on", "source_file", "line_no")


def drop_resent(messages: DataFrame, horizon_seconds: int = 600, group: Sequence[str] = ("topic", "payload")) -> DataFrame:
    """Drop a message when an earlier message (kept or dropped) with the same ``group``
    values has a ``msg_ts`` at most ``horizon_seconds`` before its own.

    Order is ``(msg_ts, topic_partition, msg_offset)``.  Time is cut into buckets one
    horizon wide.  Returns the ``group`` columns with the kept message's
    ``topic_partition``, ``msg_offset`` and ``msg_ts``.  Within a bucket only the first copy can survive, since any later copy
    is less than a horizon after it; that first copy survives when the latest copy of
    the previous bucket is more than a horizon earlier.  So the whole operator is one
    aggregation per (payload, bucket), combined map-side, and a look at the bucket before;
    a payload repeated millions of times leaves one row per horizon.
    """
    h = horizon_seconds * 1_000_000
    micros = F.unix_micros("msg_ts")
    b = messages.withColumn("_bucket", F.floor(micros / h).cast("bigint"))
    first = F.min(F.struct("msg_ts", "topic_partition", "msg_offset"))
    agg = b.groupBy(*group, "_bucket").agg(first.alias("_first"), F.max("msg_ts").alias("_last"))
    # An earlier bucket than the one before is more than a horizon away in any case.
    before = F.lag("_last").over(Window.partitionBy(*group).orderBy("_bucket"))
    gap = F.unix_micros(F.col("_first.msg_ts")) - F.unix_micros("_before")
    kept = agg.withColumn("_before", before).where(F.col("_before").isNull() | (gap > h))
    return kept.select(*group, F.col("_first.topic_partition").alias("topic_partition"),
                      F.col("_first.msg_offset").alias("msg_offset"), F.col("_first.msg_ts").alias("msg_ts"))


def first_per_key(df: DataFrame, key: str, order: Sequence[str], carry: Sequence[str], count_as: str = "copies") -> DataFrame:
    """One row per ``key``: ``carry`` columns of the first row in ``order``, plus the
    group's row count.  A partial aggregate, so a hot key is combined map-side."""
    first = F.min(F.struct(*order, *carry)).alias("_first")
    agg = df.groupBy(key).agg(first, F.count(F.lit(1)).alias(count_as))
    return agg.select(key, *[F.col(f"_first.{c}").alias(c) for c in dict.fromkeys([*order, *carry])], count_as)


def latest_per_key(df: DataFrame, key: str, rank: Column, fields: Sequence[str], count_as: str = "versions") -> DataFrame:
    """One row per ``key``: the ``fields`` of the row with the largest ``rank``, plus the
    group's row count."""
    agg = df.groupBy(key).agg(F.max_by(F.struct(*fields), rank).alias("_best"), F.count(F.lit(1)).alias(count_as))
    return agg.select(key, *[F.col(f"_best.{c}").alias(c) for c in fields if c != key], count_as)


def crawl_rank() -> Column:
    """Order of archive rows of one comment: earlier crawls first, then file and line."""
    is_int = F.coalesce(F.col("retrieved_on").rlike(r"\A[+-]?[0-9]+\z"), F.lit(False))
    value = F.when(is_int, F.col("retrieved_on").try_cast("decimal(38,0)"))
    return F.struct(is_int.alias("i"), value.alias("v"), F.col("source_file"), F.col("line_no"))


def merge_versions(current: DataFrame, fresh: DataFrame) -> DataFrame:
    """The rows of ``fresh`` merged with those that ``current`` has for the same comments; both come from ``latest_per_key``."""
    known = current.join(fresh.select("id"), "id", "left_semi").unionByName(fresh)
    merged = known.groupBy("id").agg(F.max_by(F.struct(*VERSION_FIELDS[1:]), crawl_rank()).alias("best"), F.sum("versions").alias("versions"))
    return merged.select("id", "best.*", "versions")
