"""Word-cloud jobs over scored comments, scored tweets and tagged documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodstream.functions.timefmt import utc_date
from moodstream.operators import words as W
from moodstream.operators.keywords import DEFAULT_TERMS, mentions_any
from moodstream.plans.inputs import (STOP_WORDS_SQL, VALID_SCORED_COMMENTS_SQL, VALID_SCORED_TWEETS_SQL, scored_comments,
                                   scored_tweets, stop_words)
from moodstream.tables import load

MESSAGE_KEY = ("topic_partition", "msg_offset")


def comment_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """All-time occurrences of alphabetic non-stop words in scored comment bodies."""
    words = W.kept_words(scored_comments(spark, root), "body", stop_words(spark, root))
    return W.word_counts(words)


def tweet_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """All-time occurrences of alphabetic non-stop words in English scored tweets."""
    english = scored_tweets(spark, root).where(F.col("lang") == "en")
    return W.word_counts(W.kept_words(english, "text", stop_words(spark, root)))


def community_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Word counts per community (``subreddit_id``; null is '')."""
    comments = scored_comments(spark, root).withColumn("subreddit_id", F.coalesce("subreddit_id", F.lit("")))
    words = W.kept_words(comments, "body", stop_words(spark, root), keep=["subreddit_id"])
    return W.word_counts(words, ["subreddit_id"])


def keyword_tweet_word_counts(spark: SparkSession, root: str, terms=DEFAULT_TERMS) -> DataFrame:
    """Word counts over English scored tweets that mention a tracked coin term."""
    tweets = scored_tweets(spark, root).where((F.col("lang") == "en") & mentions_any(F.col("text"), terms))
    return W.word_counts(W.kept_words(tweets, "text", stop_words(spark, root)))


def trending_words(spark: SparkSession, root: str, k: int = 30, baseline_days: int = 7) -> DataFrame:
    """The ``k`` words of each day whose share of all words rose most over the ``baseline_days`` before.

    Shares are compared as exact fractions.  Those of one day have the same denominator (the day's words times those of
    the days before), so the numerators order them.
    """
    comments = scored_comments(spark, root).select(utc_date(F.unix_seconds("msg_ts")).alias("day"), "body")
    counts = W.word_counts(W.kept_words(comments, "body", stop_words(spark, root), ["day"]), ["day"])
    counts = counts.withColumn("number", F.unix_date("day"))
    # Calendar days limit both the history of a word and the number of totals.
    history = Window.partitionBy("word").orderBy("number").rangeBetween(-baseline_days, -1)
    counts = counts.withColumn("before", F.coalesce(F.sum("count").over(history), F.lit(0)))
    totals = counts.groupBy("number").agg(F.sum("count").alias("total"))
    later = totals.select(F.explode(F.sequence(F.col("number") + 1, F.col("number") + baseline_days)).alias("number"), "total")
    totals = totals.join(later.groupBy("number").agg(F.sum("total").alias("total_before")), "number")
    exact = {c: F.col(c).cast("decimal(19,0)") for c in ("count", "before", "total", "total_before")}
    rise = exact["count"] * exact["total_before"] - exact["before"] * exact["total"]
    risen = counts.join(totals, "number").withColumn("risen", rise).where("risen > 0")
    rank = F.row_number().over(Window.partitionBy("day").orderBy(F.desc("risen"), F.desc("word")))
    share = F.col("risen").cast("double") / (F.col("total").cast("double") * F.col("total_before"))
    return risen.withColumn("rank", rank).where(F.col("rank") <= k).select("day", "rank", "word", "count", share.alias("rise"))


def top_words(spark: SparkSession, root: str, k: int = 30) -> DataFrame:
    """The ``k`` most frequent comment words, ranked as the word cloud shows them."""
    return W.top_k(comment_word_counts(spark, root), k).select("rank", "word", "count")


def rank_buckets(spark: SparkSession, root: str, k: int = 30, width: int = 4) -> DataFrame:
    """The top comment words with their display size bucket."""
    return W.rank_buckets(top_words(spark, root, k), width)


def document_top_words(spark: SparkSession, root: str, k: int = 30) -> DataFrame:
    """The ``k`` most frequent alphabetic non-stop words across English documents."""
    docs = load(spark, root, "documents").where(F.col("lang") == "en")
    counts = W.word_counts(W.kept_words(docs, "text", stop_words(spark, root)))
    return W.top_k(counts, k).select("rank", "word", "count")


def tokenize_comments(spark: SparkSession, root: str) -> DataFrame:
    """Every scored comment body as lower-cased single-space tokens with positions."""
    return W.tokens(scored_comments(spark, root), "body", MESSAGE_KEY).select(
        "topic_partition", "msg_offset", F.col("position").cast("int"), "token")


def clean_tokens(spark: SparkSession, root: str) -> DataFrame:
    """The alphabetic, non-stop-word tokens of scored comments at their positions."""
    words = W.kept_words(scored_comments(spark, root), "body", stop_words(spark, root), keep=MESSAGE_KEY, with_position=True)
    return words.select("topic_partition", "msg_offset", F.col("position").cast("int"), "word")


def vocabulary_size(spark: SparkSession, root: str) -> DataFrame:
    """Exact valid messages, kept tokens and distinct kept words of scored comments."""
    comments = scored_comments(spark, root)
    return W.vocabulary(W.kept_words(comments, "body", stop_words(spark, root)), comments)


def approx_vocabulary_size(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Exact kept tokens and an estimate of distinct comment words."""
    return W.approx_vocabulary(W.kept_words(scored_comments(spark, root), "body", stop_words(spark, root)), rsd)


def words_by_length(spark: SparkSession, root: str) -> DataFrame:
    """Scored comment words grouped by length, in arrival order, case and repeats kept."""
    return W.words_by_length(scored_comments(spark, root), "body", ("msg_ts", "topic_partition", "msg_offset"))


def approx_top_words(spark: SparkSession, root: str, k: int = 30, eps: float = 0.001) -> DataFrame:
    """The ``k`` most frequent comment words from bounded-memory summaries; estimated
    counts are within ``eps`` times the kept tokens of the exact ones."""
    from moodstream.operators.sketches import heavy_hitters

    words = W.kept_words(scored_comments(spark, root), "body", stop_words(spark, root))
    est = heavy_hitters(words, "word", eps).withColumnRenamed("item", "word")
    return W.top_k(est, k, value="est_count").select("rank", "word", "est_count")


def _kept_words_sql(source: str, text: str, extra: str = "") -> str:
    return f"""WITH src AS ({source}),
tok AS (SELECT {extra} unnest(string_split(lower(coalesce({text}, '')), ' ')) AS word FROM src)
SELECT {extra} word FROM tok
WHERE regexp_full_match(word, '[a-z]+') AND word NOT IN ({STOP_WORDS_SQL})"""


# Comment word counts in DuckDB SQL.
COMMENT_WORD_COUNTS_SQL = f"""SELECT word, count(*) AS count FROM (
{_kept_words_sql(VALID_SCORED_COMMENTS_SQL, "body")}) GROUP BY word"""
# The words that rose most each day in DuckDB SQL.
TRENDING_WORDS_SQL = f"""WITH c AS (SELECT CAST(msg_ts AT TIME ZONE 'UTC' AS DATE) AS day, word, count(*) AS count FROM (
{_kept_words_sql(VALID_SCORED_COMMENTS_SQL, "body", "msg_ts, ")}) GROUP BY ALL),
t AS (SELECT day, sum(count) AS total FROM c GROUP BY day),
b AS (SELECT t.day, sum(p.total) AS total_before FROM t JOIN t p ON p.day BETWEEN t.day - 7 AND t.day - 1 GROUP BY t.day),
r AS (SELECT c.*, total, total_before, CAST(count AS HUGEINT) * total_before - total * coalesce(
    (SELECT sum(p.count) FROM c p WHERE p.word = c.word AND p.day BETWEEN c.day - 7 AND c.day - 1), 0) AS risen
  FROM c JOIN t USING (day) JOIN b USING (day))
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY risen DESC, word DESC) AS INTEGER) AS rank, word, count,
  CAST(risen AS DOUBLE) / (total * total_before) AS rise FROM r WHERE risen > 0 QUALIFY rank <= 30"""

# English tweet word counts in DuckDB SQL.
TWEET_WORD_COUNTS_SQL = f"""SELECT word, count(*) AS count FROM (
{_kept_words_sql(VALID_SCORED_TWEETS_SQL + " AND t->>'$.lang' = 'en'", "text")}) GROUP BY word"""

# Word counts per community in DuckDB SQL.
COMMUNITY_WORD_COUNTS_SQL = f"""SELECT subreddit_id, word, count(*) AS count FROM (
{_kept_words_sql(VALID_SCORED_COMMENTS_SQL, "body", "coalesce(subreddit_id, '') AS subreddit_id,")})
GROUP BY subreddit_id, word"""

# The 30 most frequent comment words in DuckDB SQL.
TOP_WORDS_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY count DESC, word DESC) AS INTEGER) AS rank, word, count
FROM ({COMMENT_WORD_COUNTS_SQL}) ORDER BY count DESC, word DESC LIMIT 30"""

# The top comment words with display buckets in DuckDB SQL.
RANK_BUCKETS_SQL = f"SELECT rank, word, count, CAST(floor(rank / 4) + 1 AS INTEGER) AS bucket FROM ({TOP_WORDS_SQL})"

# The 30 most frequent words of English documents in DuckDB SQL.
DOCUMENT_TOP_WORDS_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY count DESC, word DESC) AS INTEGER) AS rank, word, count
FROM (SELECT word, count(*) AS count FROM (
{_kept_words_sql("SELECT text FROM documents WHERE lang = 'en'", "text")}) GROUP BY word)
ORDER BY count DESC, word DESC LIMIT 30"""

# Exact vocabulary size of the comment words in DuckDB SQL.
VOCABULARY_SIZE_SQL = f"""SELECT (SELECT count(*) FROM ({VALID_SCORED_COMMENTS_SQL})) AS messages,
  (SELECT count(*) FROM ({_kept_words_sql(VALID_SCORED_COMMENTS_SQL, "body")})) AS tokens,
  (SELECT count(DISTINCT word) FROM ({_kept_words_sql(VALID_SCORED_COMMENTS_SQL, "body")})) AS words"""


def thread_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Word counts per discussion thread (``link_id``; null is ''), so a busy pinned
    thread's word cloud can be drawn apart from the rest.  Partial counts per task
    combine a hot thread's words before the shuffle."""
    comments = scored_comments(spark, root).withColumn("link_id", F.coalesce("link_id", F.lit("")))
    words = W.kept_words(comments, "body", stop_words(spark, root), keep=["link_id"])
    return W.word_counts(words, ["link_id"])


# Word counts per thread in DuckDB SQL.
THREAD_WORD_COUNTS_SQL = f"""SELECT link_id, word, count(*) AS count FROM (
{_kept_words_sql(VALID_SCORED_COMMENTS_SQL, "body", "coalesce(link_id, '') AS link_id,")})
GROUP BY link_id, word"""

# Single-space tokens of scored comments with positions in DuckDB SQL.
TOKENIZE_COMMENTS_SQL = f"""SELECT topic_partition, msg_offset, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS position,
  unnest(toks) AS token
FROM (SELECT topic_partition, msg_offset,
        list_filter(string_split(lower(coalesce(body, '')), ' '), lambda t: t <> '') AS toks
      FROM ({VALID_SCORED_COMMENTS_SQL}))"""

# Kept words of scored comments at their positions in DuckDB SQL.
CLEAN_TOKENS_SQL = f"""SELECT topic_partition, msg_offset, position, token AS word FROM ({TOKENIZE_COMMENTS_SQL})
WHERE regexp_full_match(token, '[a-z]+') AND token NOT IN ({STOP_WORDS_SQL})"""

# Words grouped by length in arrival order in DuckDB SQL.
WORDS_BY_LENGTH_SQL = f"""SELECT CAST(length(word) AS INTEGER) AS length, count(*) AS count,
  string_agg(word, ' ' ORDER BY msg_ts, topic_partition, msg_offset, position) AS words
FROM (SELECT msg_ts, topic_partition, msg_offset, generate_subscripts(w, 1) AS position, unnest(w) AS word
      FROM (SELECT *, list_filter(string_split(coalesce(body, ''), ' '), lambda t: t <> '') AS w
            FROM ({VALID_SCORED_COMMENTS_SQL})))
GROUP BY 1"""
