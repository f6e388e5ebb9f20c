"""Sentiment trend jobs over scored comments and tweets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodstream.functions.timefmt import digit_label, digits_only, utc_text
from moodstream.operators import trend as TR
from moodstream.plans.inputs import VALID_SCORED_COMMENTS_SQL, VALID_SCORED_TWEETS_SQL, scored_comments, scored_tweets

ORDER = TR.ARRIVAL_ORDER


def comment_points(comments: DataFrame, *keys: str) -> DataFrame:
    """Comments whose creation time is digits only (or empty), narrowed to trend points:
    ``keys..., msg_ts, topic_partition, msg_offset, label, neg, neu, pos``."""
    kept = comments.where(digits_only(F.col("created_utc")))
    key_cols = [F.coalesce(F.col(k), F.lit("")).alias(k) for k in keys]
    return kept.select(*key_cols, *ORDER, digit_label(F.col("created_utc")).alias("label"), *TR.SHARES)


def numeric_time_points(spark: SparkSession, root: str) -> DataFrame:
    """Scored comments with a plain epoch-seconds creation time as (label, shares)."""
    return comment_points(scored_comments(spark, root)).select("topic_partition", "msg_offset", "label", *TR.SHARES)


def normalize_shares(spark: SparkSession, root: str) -> DataFrame:
    """Each scored comment's three shares rescaled to sum to one."""
    return TR.normalize(scored_comments(spark, root).select("topic_partition", "msg_offset", "id", *TR.SHARES))


def count_window_trend(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """One smoothed share point per ``n`` consecutive comments in arrival order."""
    return TR.count_window_trend(comment_points(scored_comments(spark, root)), n)


def thread_count_window_trend(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """Count-window trend per discussion thread (``link_id``)."""
    return TR.count_window_trend(comment_points(scored_comments(spark, root), "link_id"), n, keys=["link_id"])


def community_count_window_trend(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """Count-window trend per community (``subreddit_id``)."""
    return TR.count_window_trend(comment_points(scored_comments(spark, root), "subreddit_id"), n, keys=["subreddit_id"])


def comment_time_trend(spark: SparkSession, root: str, seconds: int = 5) -> DataFrame:
    """Smoothed shares of comments per tumbling window of message time, labelled by
    comment creation time."""
    return TR.time_window_trend(comment_points(scored_comments(spark, root)), "msg_ts", seconds)


def tweet_time_trend(spark: SparkSession, root: str, seconds: int = 5) -> DataFrame:
    """Smoothed shares of English tweets per tumbling window of message time, labelled by
    the last message's time."""
    tweets = scored_tweets(spark, root).where(F.col("lang") == "en")
    points = tweets.select(*ORDER, F.unix_seconds("msg_ts").alias("label"), *TR.SHARES)
    return TR.time_window_trend(points, "msg_ts", seconds)


def thread_sentiment_ewma(spark: SparkSession, root: str, alpha: float = 0.05) -> DataFrame:
    """Smoothed (unnormalised) shares over each thread's whole history."""
    comments = scored_comments(spark, root)
    points = comments.select(F.coalesce("link_id", F.lit("")).alias("link_id"), *ORDER,
                             F.col("created_utc").alias("label"), *TR.SHARES)
    return TR.group_ewma(points, ["link_id"], alpha=alpha)


def latest_trend(spark: SparkSession, root: str, k: int = 20, n: int = 100) -> DataFrame:
    """The ``k`` most recent count-window points with readable UTC times."""
    trend = count_window_trend(spark, root, n)
    top = trend.orderBy(F.col("label").desc_nulls_last(), F.col("window_id").desc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("label").desc_nulls_last(), F.col("window_id").desc()))
    return top.select(rank.cast("int").alias("rank"), "window_id", utc_text(F.col("label")).alias("time"), "neu", "neg", "pos")


# Normalised shares per scored comment in DuckDB SQL.
NORMALIZE_SHARES_SQL = f"""SELECT topic_partition, msg_offset, id,
  CASE WHEN neg + neu + pos <> 0 THEN neg / (neg + neu + pos) END AS neg,
  CASE WHEN neg + neu + pos <> 0 THEN neu / (neg + neu + pos) END AS neu,
  CASE WHEN neg + neu + pos <> 0 THEN pos / (neg + neu + pos) END AS pos
FROM ({VALID_SCORED_COMMENTS_SQL})"""

# Trend points with a digits-only creation time in DuckDB SQL.
NUMERIC_TIME_POINTS_SQL = f"""SELECT topic_partition, msg_offset, CASE WHEN created_utc <> '' THEN TRY_CAST(created_utc AS BIGINT) END AS label,
  neg, neu, pos FROM ({VALID_SCORED_COMMENTS_SQL}) WHERE regexp_full_match(created_utc, '[0-9]*')"""


def _fold_sql(alpha: float = 0.05) -> str:
    keep = 1.0 - alpha
    return ("list_reduce(xs, lambda acc, x: struct_pack("
            + ", ".join(f"{k} := {keep!r} * acc.{k} + {alpha!r} * x.{k}" for k in ("neg", "neu", "pos")) + "))")


def _share_sql(e: str) -> str:
    total = f"({e}.neg + {e}.neu + {e}.pos)"
    return ", ".join(f"CASE WHEN {total} <> 0 THEN {e}.{k} / {total} END AS {k}" for k in ("neg", "neu", "pos"))


# The 100-comment trend in DuckDB SQL, folding each window's list in order.
COUNT_WINDOW_TREND_SQL = f"""WITH p AS (
  SELECT *, row_number() OVER (ORDER BY msg_ts, topic_partition, msg_offset) - 1 AS rn
  FROM ({VALID_SCORED_COMMENTS_SQL}) WHERE regexp_full_match(created_utc, '[0-9]*')),
w AS (
  SELECT CAST(rn // 100 AS BIGINT) AS window_id, arg_max(created_utc, rn) AS last_created,
    list(struct_pack(neg := neg, neu := neu, pos := pos) ORDER BY rn) AS xs
  FROM p GROUP BY 1 HAVING count(*) = 100),
f AS (SELECT window_id, last_created, {_fold_sql()} AS e FROM w)
SELECT window_id, CASE WHEN last_created <> '' THEN TRY_CAST(last_created AS BIGINT) END AS label, {_share_sql('e')}
FROM f"""

# Smoothed shares over each thread's whole history in DuckDB SQL.
THREAD_SENTIMENT_EWMA_SQL = f"""WITH t AS (
  SELECT coalesce(link_id, '') AS link_id, count(*) AS rows,
    arg_max(created_utc, (msg_ts, topic_partition, msg_offset)) AS label,
    list(struct_pack(neg := neg, neu := neu, pos := pos) ORDER BY msg_ts, topic_partition, msg_offset) AS xs
  FROM ({VALID_SCORED_COMMENTS_SQL}) GROUP BY 1),
f AS (SELECT link_id, rows, label, {_fold_sql()} AS e FROM t)
SELECT link_id, rows, label, e.neg AS neg, e.neu AS neu, e.pos AS pos FROM f"""


def _keyed_count_window_sql(key: str, n: int = 100) -> str:
    return f"""WITH p AS (
  SELECT *, coalesce({key}, '') AS k,
    row_number() OVER (PARTITION BY coalesce({key}, '') ORDER BY msg_ts, topic_partition, msg_offset) - 1 AS rn
  FROM ({VALID_SCORED_COMMENTS_SQL}) WHERE regexp_full_match(created_utc, '[0-9]*')),
w AS (
  SELECT k, CAST(rn // {n} AS BIGINT) AS window_id, arg_max(created_utc, rn) AS last_created,
    list(struct_pack(neg := neg, neu := neu, pos := pos) ORDER BY rn) AS xs
  FROM p GROUP BY 1, 2 HAVING count(*) = {n}),
f AS (SELECT k, window_id, last_created, {_fold_sql()} AS e FROM w)
SELECT k AS {key}, window_id, CASE WHEN last_created <> '' THEN TRY_CAST(last_created AS BIGINT) END AS label, {_share_sql('e')}
FROM f"""


def _time_window_sql(source: str, label: str, seconds: int = 5) -> str:
    return f"""WITH p AS (SELECT *, CAST(floor(epoch(msg_ts) / {seconds}) * {seconds} AS BIGINT) AS window_id, {label} AS lab FROM ({source})),
w AS (
  SELECT window_id, arg_max(lab, (msg_ts, topic_partition, msg_offset)) AS label,
    list(struct_pack(neg := neg, neu := neu, pos := pos) ORDER BY msg_ts, topic_partition, msg_offset) AS xs
  FROM p GROUP BY 1),
f AS (SELECT window_id, label, {_fold_sql()} AS e FROM w)
SELECT window_id, label, {_share_sql('e')} FROM f"""


# Per-thread and per-community 100-comment trends in DuckDB SQL.
THREAD_COUNT_WINDOW_TREND_SQL = _keyed_count_window_sql("link_id")
COMMUNITY_COUNT_WINDOW_TREND_SQL = _keyed_count_window_sql("subreddit_id")

# Five-second trends of comments and English tweets in DuckDB SQL.
COMMENT_TIME_TREND_SQL = _time_window_sql(
    f"SELECT * FROM ({VALID_SCORED_COMMENTS_SQL}) WHERE regexp_full_match(created_utc, '[0-9]*')",
    "CASE WHEN created_utc <> '' THEN TRY_CAST(created_utc AS BIGINT) END")
TWEET_TIME_TREND_SQL = _time_window_sql(
    f"SELECT * FROM ({VALID_SCORED_TWEETS_SQL}) WHERE lang = 'en'", "CAST(floor(epoch(msg_ts)) AS BIGINT)")

# The 20 most recent 100-comment trend points with UTC times in DuckDB SQL.
LATEST_TREND_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY label DESC NULLS LAST, window_id DESC) AS INTEGER) AS rank, window_id,
  strftime(make_timestamp(label * 1000000), '%Y-%m-%d %H:%M:%S') AS time, neu, neg, pos
FROM ({COUNT_WINDOW_TREND_SQL}) ORDER BY label DESC NULLS LAST, window_id DESC LIMIT 20"""
