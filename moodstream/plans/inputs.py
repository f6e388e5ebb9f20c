"""The typed inputs the jobs share: valid scored comments and tweets, stop words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodstream.functions import messages as M
from moodstream.tables import load


def scored_comments(spark: SparkSession, root: str) -> DataFrame:
    """Valid records of the scored comments topic, with sentiment numbers."""
    return M.valid_records(load(spark, root, "scored_messages"), M.COMMENTS_SCORED)


def scored_tweets(spark: SparkSession, root: str) -> DataFrame:
    """Valid records of the scored tweets topic, with sentiment numbers."""
    return M.valid_records(load(spark, root, "scored_messages"), M.TWEETS_SCORED)


def raw_comments(spark: SparkSession, root: str) -> DataFrame:
    return M.valid_records(load(spark, root, "raw_messages"), M.COMMENTS_RAW)


def stop_words(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "stop_words")


def valid_records_sql(table: str, topic: str, fields: tuple[str, ...], scored: bool) -> str:
    """DuckDB SQL selecting the valid records of one topic, with the record fields as
    text and, for scored topics, the four sentiment numbers (0.0 unless a number)."""
    required = ", ".join(f"'{k}'" for k in fields + (("sentiment",) if scored else ()))
    cols = ",\n  ".join(f"t->>'$.{f}' AS {f}" for f in fields)
    sentiment = ""
    if scored:
        sentiment = ",\n  " + ",\n  ".join(
            f"CASE WHEN json_type(t, '$.sentiment.{k}') IN ('DOUBLE', 'BIGINT', 'UBIGINT') "
            f"THEN CAST(json_extract(t, '$.sentiment.{k}') AS DOUBLE) ELSE 0.0 END AS {k}"
            for k in ("neg", "neu", "pos", "compound"))
    return f"""SELECT topic_partition, msg_offset, msg_ts,
  {cols}{sentiment}
FROM (SELECT topic_partition, msg_offset, msg_ts, try(decode(payload)) AS t FROM {table} WHERE topic = '{topic}')
WHERE t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT' AND list_has_all(json_keys(t), [{required}])"""


COMMENT_FIELDS = ("id", "created_utc", "link_id", "subreddit_id", "score", "stickied", "body")
TWEET_FIELDS = ("id_str", "created_at", "quote_count", "reply_count", "retweet_count", "favorite_count", "geo",
                "coordinates", "timestamp_ms", "lang", "text")
# Valid scored comments and tweets, as DuckDB SQL over the scored_messages view.
VALID_SCORED_COMMENTS_SQL = valid_records_sql("scored_messages", "comments.scored", COMMENT_FIELDS, True)
VALID_SCORED_TWEETS_SQL = valid_records_sql("scored_messages", "tweets.scored", TWEET_FIELDS, True)
# Normalised stop words.
STOP_WORDS_SQL = "SELECT DISTINCT lower(trim(word, ' \t\n\r')) AS word FROM stop_words"
