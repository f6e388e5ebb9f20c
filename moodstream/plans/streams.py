"""Streaming jobs run over a folder of tables, each returning its final table.

Topics are the ``raw_messages`` and ``scored_messages`` tables read as streams.  Each
job keeps its checkpoint and tables in a folder of its own, ``out``, by default under
the session's checkpoint root (see ``moodstream.session.job_dir``); running it again on
the same input resumes from the checkpoint and changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodstream.functions import messages as M
from moodstream.functions.timefmt import utc_text
from moodstream.plans.inputs import VALID_SCORED_COMMENTS_SQL, VALID_SCORED_TWEETS_SQL
from moodstream.plans.trends import COUNT_WINDOW_TREND_SQL
from moodstream.plans.words import COMMENT_WORD_COUNTS_SQL, TWEET_WORD_COUNTS_SQL
from moodstream.operators.words import rank_buckets, top_k
from moodstream.operators.stats import throughput
from moodstream.session import job_dir
from moodstream.sources.topics import read_topic as read_topic_rows
from moodstream.sources.topics import topic_stream, topic_table
from moodstream.streaming import jobs as J
from moodstream.streaming import replay as R
from moodstream.streaming import sinks
from moodstream.tables import load, stream, table_path

DEFAULT_COMMUNITIES = ("t5_2wlj3q",)
TREND_SCHEMA = "window_id bigint, label bigint, neg double, neu double, pos double"
WORDS_SCHEMA = "word string, count bigint"


def _scored(root: str) -> str:
    return table_path(root, "scored_messages")


def _raw(root: str) -> str:
    return table_path(root, "raw_messages")


def land_scored_comments(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Typed comments table landed from the scored comments topic."""
    out = out or job_dir(spark, "land_scored_comments", _scored(root))
    J.run_to_end([J.land_scored(spark, _scored(root), out, M.COMMENTS_SCORED)])
    return sinks.read_appended(spark, f"{out}/typed")


def land_scored_tweets(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Typed tweets table landed from the scored tweets topic."""
    out = out or job_dir(spark, "land_scored_tweets", _scored(root))
    J.run_to_end([J.land_scored(spark, _scored(root), out, M.TWEETS_SCORED)])
    return sinks.read_appended(spark, f"{out}/typed")


def land_tweet_archive(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The tweet archive as a typed table with author, reach, hashtags, position and complete text."""
    out = out or job_dir(spark, "land_tweet_archive", table_path(root, "tweet_lines"))
    J.run_to_end([J.land_tweet_lines(spark, stream(spark, root, "tweet_lines"), out)])
    return sinks.read_appended(spark, f"{out}/typed")


def latest_comments(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The current-comments table, into which new archive rows are merged as they arrive."""
    out = out or job_dir(spark, "latest_comments", table_path(root, "comment_archive"))
    J.run_to_end([J.current_comments_stream(spark, stream(spark, root, "comment_archive"), out)])
    return sinks.read_upserted(spark, out, ["id"])


def sentiment_alerts_stream(spark: SparkSession, root: str, n: int = 100, limit: float = 3.0, out: str | None = None) -> DataFrame:
    """The mood of every ``n`` comments and how far it is from the last 20; large swings go to an alerts topic."""
    out = out or job_dir(spark, "sentiment_alerts_stream", _scored(root), n=n, limit=limit)
    valid = M.valid_records(topic_stream(spark, _scored(root), M.COMMENTS_SCORED), M.COMMENTS_SCORED)
    points = J.comment_points(valid).withColumn("label", F.col("msg_ts"))
    J.run_to_end([J.alerts_stream(spark, points, out, n, limit)])
    return sinks.read_appended(spark, f"{out}/windows", "window_id bigint, closed_at timestamp, mood double, deviation double, alert boolean")


def comment_word_counts_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """All-time comment word counts maintained as an upserted serving table."""
    out = out or job_dir(spark, "comment_word_counts_stream", _scored(root))
    J.run_to_end([J.word_counts_stream(spark, _scored(root), M.COMMENTS_SCORED, "body", load(spark, root, "stop_words"), out)])
    return sinks.read_upserted(spark, out, ["word"], WORDS_SCHEMA)


def processing_stats_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Latest (messages, seconds since the job first started) for scored comments."""
    out = out or job_dir(spark, "processing_stats_stream", _scored(root))
    J.run_to_end([J.stats_stream(spark, _scored(root), M.COMMENTS_SCORED, out)])
    return sinks.read_latest(spark, out, "messages bigint, seconds bigint")


def _run_comment_analytics(spark: SparkSession, scored: str, stop_words: DataFrame, out: str, n: int = 100,
                           max_files_per_trigger: int | None = None) -> None:
    """Word counts, trend and statistics of a scored comments topic, from one read of it."""
    valid = M.valid_records(topic_stream(spark, scored, M.COMMENTS_SCORED, max_files_per_trigger), M.COMMENTS_SCORED)
    needed = valid.select(*J.ARRIVAL, "created_utc", "body", "neg", "neu", "pos")
    J.run_to_end([J.analytics_stream(needed, f"{out}/_checkpoint", [
        (lambda df: df.select("body"), J.running_words_step(spark, "body", stop_words, f"{out}/words")),
        (J.comment_points, J.count_window_step(spark, f"{out}/trend", n)),
        (lambda df: df.select("msg_ts"), J.running_stats_step(spark, f"{out}/stats")),
    ])])


def _comment_analytics(spark: SparkSession, root: str, out: str | None = None, max_files_per_trigger: int | None = None) -> str:
    out = out or job_dir(spark, "comment_analytics", _scored(root))
    _run_comment_analytics(spark, _scored(root), load(spark, root, "stop_words"), out, max_files_per_trigger=max_files_per_trigger)
    return out


def comment_stream_analytics(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Word counts, the 100-comment trend and statistics as three serving tables; the
    trend table is returned."""
    out = _comment_analytics(spark, root, out)
    return sinks.read_appended(spark, f"{out}/trend", TREND_SCHEMA)


def community_trend_stream(spark: SparkSession, root: str, n: int = 100, out: str | None = None) -> DataFrame:
    """The trend of every ``n`` comments of each community, with open windows kept per
    community between micro-batches."""
    out = out or job_dir(spark, "community_trend_stream", _scored(root), n=n)
    valid = M.valid_records(topic_stream(spark, _scored(root), M.COMMENTS_SCORED), M.COMMENTS_SCORED)
    J.run_to_end([J.count_window_trend_stream(spark, J.comment_points(valid, "subreddit_id"), out, n=n, keys=["subreddit_id"])])
    return sinks.read_appended(spark, out, f"subreddit_id string, {TREND_SCHEMA}")


def tweet_stream_analytics(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """English tweet word counts, a 5-second trend and per-geo statistics; the word
    counts are returned."""
    out = out or job_dir(spark, "tweet_analytics", _scored(root))
    valid = M.valid_records(topic_stream(spark, _scored(root), M.TWEETS_SCORED), M.TWEETS_SCORED)
    needed = valid.select(*J.ARRIVAL, "lang", "geo", "text", "neg", "neu", "pos")
    english = F.col("lang") == "en"
    J.run_to_end([J.analytics_stream(needed, f"{out}/_checkpoint", [
        (lambda df: df.where(english).select("text"), J.running_words_step(spark, "text", load(spark, root, "stop_words"), f"{out}/words")),
        (lambda df: df.where(english).select(*J.ARRIVAL, F.unix_seconds("msg_ts").alias("label"), "neg", "neu", "pos"),
         J.time_window_step(spark, "msg_ts", f"{out}/trend", seconds=5)),
        (lambda df: df.select("geo"), J.running_stats_step(spark, f"{out}/stats", key="geo")),
    ])])
    return sinks.read_upserted(spark, f"{out}/words", ["word"], WORDS_SCHEMA)


def dashboard_snapshot(spark: SparkSession, root: str, words: int = 30, points: int = 20,
                       out: str | None = None) -> DataFrame:
    """One row holding the dashboard's three views read from the serving tables:
    ``stats`` (messages, seconds, messages_per_sec), ``trend`` (the latest points with
    UTC times) and ``words`` (the top words with size buckets)."""
    out = _comment_analytics(spark, root, out)
    stats = throughput(sinks.read_latest(spark, f"{out}/stats", "messages bigint, seconds bigint"))
    trend = sinks.read_appended(spark, f"{out}/trend", TREND_SCHEMA)
    latest = trend.orderBy(F.col("label").desc_nulls_last(), F.col("window_id").desc()).limit(points)
    latest = latest.select(F.struct("window_id", utc_text(F.col("label")).alias("time"), "neu", "neg", "pos").alias("p"))
    counts = sinks.read_upserted(spark, f"{out}/words", ["word"], WORDS_SCHEMA)
    top = rank_buckets(top_k(counts, words))
    views = [
        stats.select(F.struct("messages", "seconds", "messages_per_sec").alias("stats")),
        latest.agg(F.sort_array(F.collect_list("p"), asc=False).alias("trend")),
        top.agg(F.sort_array(F.collect_list(F.struct("rank", "word", "count", "bucket"))).alias("words")),
    ]
    snapshot = views[0].withColumn("_one", F.lit(1))
    for v in views[1:]:
        snapshot = snapshot.join(v.withColumn("_one", F.lit(1)), "_one")
    return snapshot.drop("_one")


def archive_raw_tweets_daily(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Valid raw tweets appended as JSON lines in one folder per UTC day."""
    out = out or job_dir(spark, "archive_raw_tweets_daily", _raw(root))
    J.run_to_end([J.archive_daily(spark, _raw(root), M.TWEETS_RAW, out)])
    return sinks.read_appended(spark, f"{out}/index", "day string, topic_partition int, msg_offset bigint, line string")


def archive_raw_comments_daily(spark: SparkSession, root: str, communities: Sequence[str] = DEFAULT_COMMUNITIES,
                               out: str | None = None) -> DataFrame:
    """Raw comments of chosen communities appended as JSON lines per UTC day."""
    out = out or job_dir(spark, "archive_raw_comments_daily", _raw(root), communities=tuple(communities))
    J.run_to_end([J.archive_daily(spark, _raw(root), M.COMMENTS_RAW, out, communities=list(communities))])
    return sinks.read_appended(spark, f"{out}/index", "day string, topic_partition int, msg_offset bigint, line string")


def enrich_comment_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Raw comments scored and republished with a nested sentiment (scored topic rows)."""
    out = out or job_dir(spark, "enrich_comment_stream", _raw(root))
    J.run_to_end([J.enrich_stream(spark, _raw(root), M.COMMENTS_RAW, out, load(spark, root, "lexicon"),
                                  load(spark, root, "modifier_words"))])
    return sinks.read_appended(spark, f"{out}/topic")


def enrich_tweet_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Raw tweets scored and republished with a nested sentiment (scored topic rows)."""
    out = out or job_dir(spark, "enrich_tweet_stream", _raw(root))
    J.run_to_end([J.enrich_stream(spark, _raw(root), M.TWEETS_RAW, out, load(spark, root, "lexicon"),
                                  load(spark, root, "modifier_words"))])
    return sinks.read_appended(spark, f"{out}/topic")


def event_time_trend_stream(spark: SparkSession, root: str, seconds: int = 3600, delay: str = "1 hour",
                            out: str | None = None) -> DataFrame:
    """Smoothed shares per event-time window of comment creation time; the watermark
    (``delay`` behind the newest creation time) closes windows and drops late rows."""
    out = out or job_dir(spark, "event_time_trend_stream", _scored(root), seconds=seconds, delay=delay)
    valid = M.valid_records(topic_stream(spark, _scored(root), M.COMMENTS_SCORED), M.COMMENTS_SCORED)
    # Comments are written before they arrive.  A creation time after that is wrong and would close all open windows.
    points = J.comment_points(valid).where(F.col("label") <= F.unix_seconds("msg_ts") + 60).withColumn(
        "created_ts", F.timestamp_seconds("label"))
    J.run_to_end([J.time_window_trend_stream(spark, points, "created_ts", out, seconds=seconds, delay=delay)])
    return sinks.read_appended(spark, out, TREND_SCHEMA)


def read_topic(spark: SparkSession, root: str, topic: str = M.COMMENTS_RAW, start: str = "earliest",
               out: str | None = None) -> DataFrame:
    """A topic's messages from ``start``, committing the delivered offsets."""
    out = out or job_dir(spark, "read_topic", _raw(root), topic=topic)
    return read_topic_rows(spark, _raw(root), topic, start, commits=f"{out}/commits")


def replay_comment_archive(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The comment archive published once as seven-field JSON records."""
    out = out or job_dir(spark, "replay_comment_archive", table_path(root, "comment_archive"))
    J.run_to_end([R.replay_comments(spark, stream(spark, root, "comment_archive"), out)])
    return R.decoded(spark, out, ("source_file", "line_no"), M.COMMENT_FIELDS)


def replay_tweet_archive(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Accepted English archive tweets published as eleven-field JSON records."""
    out = out or job_dir(spark, "replay_tweet_archive", table_path(root, "tweet_lines"))
    J.run_to_end([R.replay_tweets(spark, stream(spark, root, "tweet_lines"), out)])
    return R.decoded(spark, out, ("file_path", "line_no"), M.TWEET_FIELDS)


def write_topic(spark: SparkSession, root: str, topic: str = "comments.archive", out: str | None = None) -> DataFrame:
    """The whole comment archive published to a topic, one JSON message per row, and read back from there."""
    archive = stream(spark, root, "comment_archive")
    out = out or job_dir(spark, "write_topic", table_path(root, "comment_archive"), topic=topic)
    J.run_to_end([R.publish_table(spark, archive, out, topic, ("source_file", "line_no"))])
    record = F.from_json(F.col("payload").cast("string"), archive.schema)
    names = ["source_file", "line_no", *(c for c in archive.columns if c not in ("source_file", "line_no"))]
    return topic_table(spark, f"{out}/topic", topic).select(record.alias("record")).select(*[f"record.{c}" for c in names])


def dedupe_resent_messages(spark: SparkSession, root: str, horizon_seconds: int = 600,
                           out: str | None = None) -> DataFrame:
    """Raw topic messages without copies resent within ``horizon_seconds``, as a
    streaming job writing a deduplicated table."""
    out = out or job_dir(spark, "dedupe_resent_messages", _raw(root), horizon_seconds=horizon_seconds)
    J.run_to_end([J.dedupe_stream(spark, _raw(root), out, horizon_seconds)])
    return sinks.read_appended(spark, out, "topic string, topic_partition int, msg_offset bigint, msg_ts timestamp, payload binary")


def comment_archive_pipeline(spark: SparkSession, root: str, n: int = 100, out: str | None = None) -> DataFrame:
    """The whole comment flow as three chained streaming stages: replay the archive into
    a raw topic, score it into a scored topic, and run the word-count, trend and
    statistics branches on the scored topic.  Returns the trend table."""
    out = out or job_dir(spark, "comment_archive_pipeline", table_path(root, "comment_archive"), n=n)
    J.run_to_end([R.replay_comments(spark, stream(spark, root, "comment_archive"), f"{out}/replay")])
    J.run_to_end([J.enrich_stream(spark, f"{out}/replay/topic", M.COMMENTS_RAW, f"{out}/enrich",
                                  load(spark, root, "lexicon"), load(spark, root, "modifier_words"))])
    _run_comment_analytics(spark, f"{out}/enrich/topic", load(spark, root, "stop_words"), out, n)
    return sinks.read_appended(spark, f"{out}/trend", TREND_SCHEMA)


# ---------------------------------------------------------------- DuckDB SQL of the final tables

_NUMBER_SQL = "[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?"

# The typed comments table in DuckDB SQL.
LAND_SCORED_COMMENTS_SQL = f"""SELECT topic_partition, msg_offset, msg_ts, coalesce(id, '') AS id,
  coalesce(created_utc, '') AS created_utc, coalesce(link_id, '') AS link_id, coalesce(subreddit_id, '') AS subreddit_id,
  CASE WHEN regexp_full_match(trim(score), '{_NUMBER_SQL}') THEN CAST(trim(score) AS DOUBLE) ELSE 0.0 END AS score,
  coalesce(stickied, '') AS stickied, coalesce(body, '') AS text, neg AS sentiment_neg, neu AS sentiment_neu,
  pos AS sentiment_pos, compound AS sentiment_compound
FROM ({VALID_SCORED_COMMENTS_SQL})"""

# The typed tweets table in DuckDB SQL.
LAND_SCORED_TWEETS_SQL = f"""SELECT topic_partition, msg_offset, msg_ts, coalesce(id_str, '') AS id_str, coalesce(created_at, '') AS created_at,
  {", ".join(f"CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+') THEN coalesce(TRY_CAST(trim({c}) AS INTEGER), 0) ELSE 0 END AS {c}" for c in ("quote_count", "reply_count", "retweet_count", "favorite_count"))},
  coalesce(geo, '') AS geo, coalesce(coordinates, '') AS coordinates, coalesce(timestamp_ms, '') AS timestamp_ms,
  coalesce(lang, '') AS lang, coalesce(text, '') AS text, neg AS sentiment_neg, neu AS sentiment_neu, pos AS sentiment_pos,
  compound AS sentiment_compound
FROM ({VALID_SCORED_TWEETS_SQL})"""

# Raw messages without copies resent within ten minutes, in DuckDB SQL.
DEDUPE_RESENT_MESSAGES_SQL = """SELECT topic, topic_partition, msg_offset, msg_ts, payload FROM (
  SELECT *, lag(msg_ts) OVER (PARTITION BY topic, payload ORDER BY msg_ts, topic_partition, msg_offset) AS prev
  FROM raw_messages)
WHERE prev IS NULL OR epoch_us(msg_ts) - epoch_us(prev) > 600000000"""

# Every comments.raw message read from the earliest offset, in DuckDB SQL.
READ_TOPIC_SQL = "SELECT topic, topic_partition, msg_offset, msg_ts, payload FROM raw_messages WHERE topic = 'comments.raw'"

# The daily JSON-lines index of valid raw tweets in DuckDB SQL.
ARCHIVE_RAW_TWEETS_DAILY_SQL = f"""SELECT strftime(msg_ts AT TIME ZONE 'UTC', '%Y%m%d') AS day, topic_partition, msg_offset, t AS line
FROM (SELECT *, try(decode(payload)) AS t FROM raw_messages WHERE topic = 'tweets.raw')
WHERE t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT'
  AND list_has_all(json_keys(t), [{", ".join(repr(k) for k in M.TWEET_FIELDS)}])"""

# The daily JSON-lines index of raw comments of the default community in DuckDB SQL.
ARCHIVE_RAW_COMMENTS_DAILY_SQL = f"""SELECT strftime(msg_ts AT TIME ZONE 'UTC', '%Y%m%d') AS day, topic_partition, msg_offset, t AS line
FROM (SELECT *, try(decode(payload)) AS t FROM raw_messages WHERE topic = 'comments.raw')
WHERE t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT' AND json_type(t, '$.subreddit_id') = 'VARCHAR'
  AND t->>'$.subreddit_id' IN ({", ".join(repr(c) for c in DEFAULT_COMMUNITIES)})"""

# The comment archive as published and read back, in DuckDB SQL.
WRITE_TOPIC_SQL = "SELECT source_file, line_no, * EXCLUDE (source_file, line_no) FROM comment_archive"

# The replayed seven-field records in DuckDB SQL.
REPLAY_COMMENT_ARCHIVE_SQL = "SELECT source_file, line_no, " + ", ".join(
    f"replace(coalesce({f}, ''), chr(10), '') AS {f}" for f in M.COMMENT_FIELDS) + " FROM comment_archive"

# The final tables of the streaming word counts and trend, in DuckDB SQL.
COMMENT_WORD_COUNTS_STREAM_SQL = COMMENT_WORD_COUNTS_SQL
TWEET_STREAM_ANALYTICS_SQL = TWEET_WORD_COUNTS_SQL
COMMENT_STREAM_ANALYTICS_SQL = COUNT_WINDOW_TREND_SQL
