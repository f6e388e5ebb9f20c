"""Ingestion monitoring: quarantined messages, outcome counts, load per hour, dedupe."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodstream.functions import messages as M
from moodstream.functions.timefmt import utc_hour
from moodstream.operators.dedupe import drop_resent, first_per_key
from moodstream.plans.inputs import VALID_SCORED_COMMENTS_SQL, VALID_SCORED_TWEETS_SQL, valid_records_sql
from moodstream.tables import load

RAW_TOPICS = {M.COMMENTS_RAW: M.COMMENT_FIELDS, M.TWEETS_RAW: M.TWEET_FIELDS}
DEFAULT_COMMUNITIES = ("t5_2wlj3q",)


def classify_raw(spark: SparkSession, root: str) -> DataFrame:
    return M.classify_messages(load(spark, root, "raw_messages"), RAW_TOPICS)


def malformed_messages(spark: SparkSession, root: str) -> DataFrame:
    """Raw topic messages that cannot become records, with reason and absent keys."""
    c = classify_raw(spark, root)
    return c.where(F.col("reason").isNotNull()).select("topic", "topic_partition", "msg_offset", "reason", "missing")


def reject_summary(spark: SparkSession, root: str) -> DataFrame:
    """Raw messages per topic and validation outcome."""
    c = classify_raw(spark, root)
    return c.groupBy("topic", M.outcome(F.col("reason")).alias("outcome")).agg(F.count(F.lit(1)).alias("messages"))


def hourly_message_volume(spark: SparkSession, root: str) -> DataFrame:
    """Messages, payload bytes and valid messages per stage, topic and UTC hour."""
    raw = load(spark, root, "raw_messages").withColumn("stage", F.lit("raw"))
    scored = load(spark, root, "scored_messages").withColumn("stage", F.lit("scored"))
    both = M.classify_messages(raw.unionByName(scored))
    return both.groupBy("stage", "topic", utc_hour(F.col("msg_ts")).alias("hour")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum(F.length("payload")).cast("bigint").alias("bytes"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("valid"),
    )


def filter_community(spark: SparkSession, root: str, communities: Sequence[str] = DEFAULT_COMMUNITIES) -> DataFrame:
    """Valid raw comment messages whose community is one of ``communities``."""
    c = M.valid_records(load(spark, root, "raw_messages"), M.COMMENTS_RAW)
    chosen = F.col("subreddit_id").isin(list(communities)) if communities else F.lit(False)
    return c.where(chosen).select("topic_partition", "msg_offset", M.text_or_empty("id").alias("id"),
                                  "subreddit_id", M.text_or_empty("body").alias("body"))


def tweet_line_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Archive lines that cannot become raw tweet records, with reason and absent keys."""
    lines = load(spark, root, "tweet_lines")
    reason, missing = M.json_object_check(F.col("line"), M.key_array(M.TWEET_FIELDS))
    return lines.select("file_path", "line_no", reason.alias("reason"), missing.alias("missing")).where(F.col("reason").isNotNull())


def scoring_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Every record of the raw and scored topics with its messages on both sides and the wait for its score.

    Both topics are counted in one aggregation by platform and id, so no join is needed.
    """
    sides = []
    for platform, table, topic in (("comments", "raw_messages", M.COMMENTS_RAW), ("comments", "scored_messages", M.COMMENTS_SCORED),
                                   ("tweets", "raw_messages", M.TWEETS_RAW), ("tweets", "scored_messages", M.TWEETS_SCORED)):
        records = M.valid_records(load(spark, root, table), topic)
        record_id = M.text_or_empty("id" if platform == "comments" else "id_str")
        sides.append(records.select(F.lit(platform).alias("platform"), record_id.alias("id"), F.lit(topic.endswith(".scored")).alias("is_scored"), "msg_ts"))
    scored = F.col("is_scored")
    found = reduce(DataFrame.unionByName, sides).groupBy("platform", "id").agg(
        F.count_if(~scored).alias("raw"), F.count_if(scored).alias("scored"),
        F.min(F.when(~scored, F.unix_micros("msg_ts"))).alias("sent"), F.min(F.when(scored, F.unix_micros("msg_ts"))).alias("done"))
    status = F.when(F.col("scored") == 0, "unscored").when(F.col("raw") == 0, "unknown").otherwise("scored")
    return found.select("platform", "id", "raw", "scored", status.alias("status"), F.expr("(done - sent) div 1000").alias("delay_ms"))


def dedupe_resent_messages(spark: SparkSession, root: str, horizon_seconds: int = 600) -> DataFrame:
    """Raw messages without the copies resent within ``horizon_seconds``."""
    raw = load(spark, root, "raw_messages").select("topic", "topic_partition", "msg_offset", "msg_ts", "payload")
    return drop_resent(raw, horizon_seconds).select("topic", "topic_partition", "msg_offset", "msg_ts", "payload")


def dedupe_tweet_archive(spark: SparkSession, root: str) -> DataFrame:
    """One archive line per tweet id: the first in (file_path, line_no) order."""
    lines = load(spark, root, "tweet_lines")
    id_str = M.json_string(F.from_json("line", "id_str variant")["id_str"])
    ids = lines.where(M.is_json_object(F.col("line"))).withColumn("id_str", id_str)
    ids = ids.where(F.col("id_str").isNotNull() & (F.col("id_str") != ""))
    return first_per_key(ids, "id_str", ["file_path", "line_no"], ["line"]).select("id_str", "file_path", "line_no", "line", "copies")


def _classify_sql(table: str, required: dict[str, tuple[str, ...]]) -> str:
    cases = " ".join(f"WHEN '{t}' THEN [{', '.join(repr(k) for k in sorted(keys))}]" for t, keys in required.items())
    return f"""SELECT *, CASE WHEN t IS NULL THEN 'not_utf8'
    WHEN NOT json_valid(t) OR json_type(t) <> 'OBJECT' THEN 'not_json'
    WHEN req IS NULL THEN 'unknown_topic'
    WHEN len(list_filter(req, lambda k: NOT list_contains(json_keys(t), k))) > 0 THEN 'missing_keys' END AS reason,
  CASE WHEN t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT'
    THEN list_sort(list_filter(req, lambda k: NOT list_contains(json_keys(t), k))) ELSE [] END AS missing
FROM (SELECT *, try(decode(payload)) AS t, CASE topic {cases} END AS req FROM {table})"""


_RAW_REQUIRED = {M.COMMENTS_RAW: M.COMMENT_FIELDS, M.TWEETS_RAW: M.TWEET_FIELDS}

# Quarantined raw messages in DuckDB SQL.
MALFORMED_MESSAGES_SQL = f"""SELECT topic, topic_partition, msg_offset, reason,
  CASE WHEN reason = 'missing_keys' THEN missing ELSE [] END AS missing
FROM ({_classify_sql('raw_messages', _RAW_REQUIRED)}) WHERE reason IS NOT NULL"""

# Raw messages per topic and outcome in DuckDB SQL.
REJECT_SUMMARY_SQL = f"""SELECT topic, coalesce(reason, 'valid') AS outcome, count(*) AS messages
FROM ({_classify_sql('raw_messages', _RAW_REQUIRED)}) GROUP BY 1, 2"""

# Raw and scored records matched by id, in DuckDB SQL.
SCORING_RECONCILIATION_SQL = f"""SELECT platform, id, count(*) FILTER (WHERE NOT s) AS raw, count(*) FILTER (WHERE s) AS scored,
  CASE WHEN bool_and(NOT s) THEN 'unscored' WHEN bool_and(s) THEN 'unknown' ELSE 'scored' END AS status,
  (min(epoch_us(msg_ts)) FILTER (WHERE s) - min(epoch_us(msg_ts)) FILTER (WHERE NOT s)) // 1000 AS delay_ms
FROM (SELECT 'comments' AS platform, coalesce(id, '') AS id, false AS s, msg_ts FROM ({valid_records_sql("raw_messages", M.COMMENTS_RAW, M.COMMENT_FIELDS, False)})
  UNION ALL SELECT 'comments', coalesce(id, ''), true, msg_ts FROM ({VALID_SCORED_COMMENTS_SQL})
  UNION ALL SELECT 'tweets', coalesce(id_str, ''), false, msg_ts FROM ({valid_records_sql("raw_messages", M.TWEETS_RAW, M.TWEET_FIELDS, False)})
  UNION ALL SELECT 'tweets', coalesce(id_str, ''), true, msg_ts FROM ({VALID_SCORED_TWEETS_SQL})) GROUP BY 1, 2"""

# Hourly load per stage and topic in DuckDB SQL.
HOURLY_MESSAGE_VOLUME_SQL = f"""SELECT stage, topic, date_trunc('hour', msg_ts) AS hour, count(*) AS messages,
  sum(octet_length(payload)) AS bytes, count(*) FILTER (WHERE reason IS NULL) AS valid
FROM (SELECT 'raw' AS stage, * FROM ({_classify_sql('raw_messages', M.REQUIRED_KEYS)})
      UNION ALL SELECT 'scored' AS stage, * FROM ({_classify_sql('scored_messages', M.REQUIRED_KEYS)}))
GROUP BY 1, 2, 3"""

# Rejected tweet archive lines in DuckDB SQL.
TWEET_LINE_REJECTS_SQL = f"""SELECT file_path, line_no, reason, missing FROM (
  SELECT file_path, line_no,
    CASE WHEN NOT json_valid(line) OR json_type(line) <> 'OBJECT' THEN 'not_json'
         WHEN len(list_filter(req, lambda k: NOT list_contains(json_keys(line), k))) > 0 THEN 'missing_keys' END AS reason,
    CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT'
         THEN list_sort(list_filter(req, lambda k: NOT list_contains(json_keys(line), k))) ELSE [] END AS missing
  FROM (SELECT *, [{', '.join(repr(k) for k in sorted(M.TWEET_FIELDS))}] AS req FROM tweet_lines))
WHERE reason IS NOT NULL"""

# One archive line per tweet id in DuckDB SQL.
DEDUPE_TWEET_ARCHIVE_SQL = """SELECT id_str, arg_min(file_path, (file_path, line_no)) AS file_path,
  arg_min(line_no, (file_path, line_no)) AS line_no, arg_min(line, (file_path, line_no)) AS line, count(*) AS copies
FROM (SELECT *, line->>'$.id_str' AS id_str FROM tweet_lines WHERE json_valid(line) AND json_type(line) = 'OBJECT'
      AND json_type(line, '$.id_str') = 'VARCHAR')
WHERE id_str <> '' GROUP BY id_str"""

# Valid raw comments of the default community in DuckDB SQL.
FILTER_COMMUNITY_SQL = f"""SELECT topic_partition, msg_offset, coalesce(t->>'$.id', '') AS id, t->>'$.subreddit_id' AS subreddit_id,
  coalesce(t->>'$.body', '') AS body
FROM ({_classify_sql('raw_messages', _RAW_REQUIRED)})
WHERE topic = 'comments.raw' AND reason IS NULL AND t->>'$.subreddit_id' IN ({", ".join(repr(c) for c in DEFAULT_COMMUNITIES)})"""
