"""Replaying archives into raw topics, resumably."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodstream.functions import messages as M
from moodstream.sources.archives import normalized_comments, number_lines, parse_tweet_lines
from moodstream.sources.topics import write_topic
from moodstream.streaming import sinks
from moodstream.streaming.jobs import _start

# Partitions of the raw topics, as the message bus is set up.
COMMENT_PARTITIONS = 16
TWEET_PARTITIONS = 8


def replay_comments(spark: SparkSession, archive_stream: DataFrame, out: str, trigger: dict | None = None,
                    row_key: Sequence[str] = ("source_file", "line_no")) -> StreamingQuery:
    """Publish each archive row once as seven-field JSON to ``out/topic``.

    ``archive_stream`` is a table's stream, or ``comment_archive_stream`` over CSV exports with the row key
    ``("file_path", "file_line")``.
    """
    def batch(df: DataFrame, batch_id: int) -> None:
        write_topic(df, out, M.COMMENTS_RAW, row_key, M.COMMENT_FIELDS, batch_id, COMMENT_PARTITIONS)

    return _start(normalized_comments(archive_stream, row_key).writeStream.foreachBatch(batch), f"{out}/_checkpoint", trigger)


def replay_tweets(spark: SparkSession, lines_stream: DataFrame, out: str, trigger: dict | None = None) -> StreamingQuery:
    """Publish accepted English tweets as eleven-field JSON to ``out/topic`` and the
    rejected lines to ``out/rejects``.

    ``lines_stream`` is a table's stream, or ``tweet_archive_stream`` over a tree of JSON-lines files.
    """
    def batch(df: DataFrame, batch_id: int) -> None:
        good, rejects = parse_tweet_lines(df if "line_no" in df.columns else number_lines(df))
        sinks.write_batch(rejects, f"{out}/rejects", batch_id)
        write_topic(good, out, M.TWEETS_RAW, ("file_path", "line_no"), M.TWEET_FIELDS, batch_id, TWEET_PARTITIONS)

    return _start(lines_stream.writeStream.foreachBatch(batch), f"{out}/_checkpoint", trigger)


def publish_table(spark: SparkSession, rows_stream: DataFrame, out: str, topic: str, row_key: Sequence[str],
                  trigger: dict | None = None) -> StreamingQuery:
    """Publish every row of a stream once to ``out/topic``, with all its columns as JSON."""
    def batch(df: DataFrame, batch_id: int) -> None:
        write_topic(df, out, topic, row_key, batch_id=batch_id)

    return _start(rows_stream.writeStream.foreachBatch(batch), f"{out}/_checkpoint", trigger)


def decoded(spark: SparkSession, out: str, row_key: tuple[str, str], fields) -> DataFrame:
    """The published records decoded back to columns, with their archive row key."""
    topic = sinks.read_appended(spark, f"{out}/topic")
    rec = F.from_json(F.col("payload").cast("string"), M.record_schema(fields))
    return topic.select(*row_key, *[rec[f].alias(f) for f in fields])
