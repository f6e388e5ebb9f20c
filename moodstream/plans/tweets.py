"""Tweet jobs: coin-term mentions and author influence."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodstream.functions import messages as M
from moodstream.functions.timefmt import utc_date
from moodstream.operators.keywords import DEFAULT_TERMS, matched_terms
from moodstream.plans.inputs import VALID_SCORED_TWEETS_SQL, scored_tweets
from moodstream.tables import load


def filter_keywords(spark: SparkSession, root: str, terms: Sequence[str] = DEFAULT_TERMS) -> DataFrame:
    """Scored tweets that mention a tracked coin term, with the terms found."""
    t = scored_tweets(spark, root).withColumn("matched", matched_terms(F.col("text"), terms))
    return t.where(F.size("matched") > 0).select("topic_partition", "msg_offset", "id_str", "text", "matched")


def keyword_mention_counts(spark: SparkSession, root: str, terms: Sequence[str] = DEFAULT_TERMS) -> DataFrame:
    """English tweets mentioning each term per UTC day, with their mean compound."""
    t = scored_tweets(spark, root).where(F.col("lang") == "en")
    m = t.select(F.explode(matched_terms(F.col("text"), terms)).alias("term"),
                 utc_date(F.unix_seconds("msg_ts")).alias("day"), "compound")
    return m.groupBy("term", "day").agg(F.count(F.lit(1)).alias("tweets"), F.avg("compound").alias("compound"))


def influence(spark: SparkSession, root: str) -> DataFrame:
    """Per tweet id on both sides: compound of the earliest scored message, the author's
    followers and the engagement of the first archive line, and the product score."""
    scored = scored_tweets(spark, root).where(F.col("id_str").isNotNull())
    first_msg = scored.groupBy("id_str").agg(
        F.min(F.struct("msg_ts", "topic_partition", "msg_offset", "compound", "text")).alias("m"))
    lines = load(spark, root, "tweet_lines")
    # Fields typed as numbers stay NULL when the line holds text there.
    rec = F.from_json("line", "id_str variant, favorite_count double, retweet_count double, user struct<followers_count double, screen_name string>")
    counts = {"followers": rec["user"]["followers_count"], "likes": rec["favorite_count"], "retweets": rec["retweet_count"]}
    parsed = lines.where(M.is_json_object(F.col("line"))).select(
        "file_path", "line_no", M.json_string(rec["id_str"]).alias("id_str"),
        *[M.number_or_zero(c).cast("bigint").alias(name) for name, c in counts.items()],
        M.text_or_empty(rec["user"]["screen_name"]).alias("screen_name")).where(F.col("id_str").isNotNull())
    first_line = parsed.groupBy("id_str").agg(F.min(F.struct("file_path", "line_no", "followers", "likes", "retweets", "screen_name")).alias("a"))
    j = first_msg.join(first_line, "id_str")
    score = (F.col("m.compound") * F.col("a.followers").cast("double") * (F.col("a.likes") + 1).cast("double")
             * (F.col("a.retweets") + 1).cast("double"))
    return j.select("id_str", F.col("m.compound").alias("compound"), F.col("a.followers").alias("followers"),
                    F.col("a.likes").alias("likes"), F.col("a.retweets").alias("retweets"), score.alias("influence"),
                    F.col("m.text").alias("text"), F.col("a.screen_name").alias("screen_name"))


def influence_score(spark: SparkSession, root: str) -> DataFrame:
    """Sentiment weighted by author reach and engagement, per tweet id."""
    return influence(spark, root).drop("text", "screen_name")


def influence_by_author(spark: SparkSession, root: str) -> DataFrame:
    """Tweets and total influence of each author, for a list of the most influential accounts."""
    return influence(spark, root).groupBy("screen_name").agg(F.count(F.lit(1)).alias("tweets"), F.sum("influence").alias("influence"))


def top_influential_tweets(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` tweets with the highest influence score (ties to the smaller id)."""
    scores = influence(spark, root)
    order = [F.col("influence").desc(), F.col("id_str").asc()]
    top = scores.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "id_str", "influence", "followers", "text")


def _terms_sql(terms=DEFAULT_TERMS) -> str:
    return "[" + ", ".join(repr(t.lower()) for t in dict.fromkeys(t.lower() for t in terms)) + "]"


# Tweets naming a tracked coin term in DuckDB SQL.
FILTER_KEYWORDS_SQL = f"""SELECT topic_partition, msg_offset, id_str, text, matched FROM (
  SELECT topic_partition, msg_offset, id_str, text,
    list_sort(list_distinct(list_filter(regexp_extract_all(lower(coalesce(text, '')), '[a-z0-9]+'),
      lambda w: list_contains({_terms_sql()}, w)))) AS matched
  FROM ({VALID_SCORED_TWEETS_SQL})) WHERE len(matched) > 0"""

# Daily mentions of each coin term by English tweets in DuckDB SQL.
KEYWORD_MENTION_COUNTS_SQL = f"""SELECT term, day, count(*) AS tweets, avg(compound) AS compound FROM (
  SELECT unnest(matched) AS term, CAST(msg_ts AT TIME ZONE 'UTC' AS DATE) AS day, compound FROM (
    SELECT msg_ts, compound, list_distinct(list_filter(regexp_extract_all(lower(coalesce(text, '')), '[a-z0-9]+'),
      lambda w: list_contains({_terms_sql()}, w))) AS matched
    FROM ({VALID_SCORED_TWEETS_SQL}) WHERE lang = 'en'))
GROUP BY term, day"""

# Influence per tweet id in DuckDB SQL.
INFLUENCE_SCORE_SQL = f"""WITH m AS (
  SELECT id_str, arg_min(compound, (msg_ts, topic_partition, msg_offset)) AS compound
  FROM ({VALID_SCORED_TWEETS_SQL}) WHERE id_str IS NOT NULL GROUP BY id_str),
a AS (
  SELECT line->>'$.id_str' AS id_str,
    arg_min(coalesce(TRY_CAST(line->>'$.user.followers_count' AS BIGINT), 0), (file_path, line_no)) AS followers,
    arg_min(coalesce(TRY_CAST(line->>'$.favorite_count' AS BIGINT), 0), (file_path, line_no)) AS likes,
    arg_min(coalesce(TRY_CAST(line->>'$.retweet_count' AS BIGINT), 0), (file_path, line_no)) AS retweets
  FROM tweet_lines WHERE json_valid(line) AND json_type(line) = 'OBJECT' AND line->>'$.id_str' IS NOT NULL GROUP BY 1)
SELECT id_str, compound, followers, likes, retweets,
  compound * CAST(followers AS DOUBLE) * CAST(likes + 1 AS DOUBLE) * CAST(retweets + 1 AS DOUBLE) AS influence
FROM m JOIN a USING (id_str)"""

# The 20 most influential tweets in DuckDB SQL.
# Total influence per author in DuckDB SQL.
INFLUENCE_BY_AUTHOR_SQL = f"""SELECT screen_name, count(*) AS tweets, sum(influence) AS influence FROM ({INFLUENCE_SCORE_SQL})
JOIN (SELECT line->>'$.id_str' AS id_str, arg_min(coalesce(line->>'$.user.screen_name', ''), (file_path, line_no)) AS screen_name
      FROM tweet_lines WHERE json_valid(line) AND json_type(line) = 'OBJECT' AND json_type(line, '$.id_str') = 'VARCHAR' GROUP BY 1) USING (id_str)
GROUP BY screen_name"""
TOP_INFLUENTIAL_TWEETS_SQL = f"""WITH s AS ({INFLUENCE_SCORE_SQL}),
t AS (SELECT id_str, arg_min(text, (msg_ts, topic_partition, msg_offset)) AS text FROM ({VALID_SCORED_TWEETS_SQL}) GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY influence DESC, id_str) AS INTEGER) AS rank, id_str, influence, followers, text
FROM s JOIN t USING (id_str) ORDER BY influence DESC, id_str LIMIT 20"""
