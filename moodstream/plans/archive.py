"""Comment-archive and document jobs: cleaning, English filtering, current versions."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodstream.functions.text import is_alphabetic, space_tokens, stop_word_set, strip_unusual
from moodstream.functions.timefmt import epoch_seconds, utc_date
from moodstream.operators.dedupe import VERSION_FIELDS, crawl_rank, latest_per_key
from moodstream.operators.forest import place_in_trees
from moodstream.operators.language import FUNCTION_WORDS, flag_english
from moodstream.operators.standing import standing
from moodstream.operators.themes import describe_themes, held_out_quality, learn_themes, theme_shares
from moodstream.session import checkpoint_root, job_dir
from moodstream.tables import load, table_path

ROW_KEY = ("source_file", "line_no")


def strip_unusual_characters(spark: SparkSession, root: str) -> DataFrame:
    """Archive bodies without emoji and other characters outside printable ASCII."""
    a = load(spark, root, "comment_archive")
    clean = strip_unusual(F.col("body"))
    removed = F.coalesce(F.length("body") - F.length(clean), F.lit(0)).cast("int")
    return a.select(*ROW_KEY, "id", clean.alias("body_clean"), removed.alias("removed"))


def filter_english_text(spark: SparkSession, root: str, min_ratio: float = 0.15) -> DataFrame:
    """Archive comments whose share of English function words is at least ``min_ratio``."""
    a = flag_english(load(spark, root, "comment_archive"), "body", min_ratio)
    return a.where("english").select(*ROW_KEY, "id", "tokens", "ratio")


def clean_comment_corpus(spark: SparkSession, root: str, min_ratio: float = 0.15, output: str | None = None) -> DataFrame:
    """Cleaned bodies of English-looking archive comments, written as a table."""
    a = load(spark, root, "comment_archive").withColumn("body_clean", strip_unusual(F.coalesce("body", F.lit(""))))
    kept = flag_english(a, "body_clean", min_ratio).where("english")
    out = kept.select(*ROW_KEY, "id", "created_utc", "link_id", "body_clean")
    path = output or f"{job_dir(spark, 'clean_comment_corpus', table_path(root, 'comment_archive'))}/corpus"
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def document_language_check(spark: SparkSession, root: str, min_ratio: float = 0.15) -> DataFrame:
    """Agreement of the function-word English rule with document language tags."""
    d = flag_english(load(spark, root, "documents"), "text", min_ratio)
    out = d.groupBy(F.coalesce("lang", F.lit("")).alias("lang")).agg(
        F.count(F.lit(1)).alias("docs"), F.count(F.when(F.col("english"), 1)).alias("flagged"))
    return out.withColumn("share", F.col("flagged") / F.col("docs"))


def latest_comment_versions(spark: SparkSession, root: str) -> DataFrame:
    """One current row per comment id: the latest crawl, plus the number of versions."""
    a = load(spark, root, "comment_archive")
    return latest_per_key(a, "id", crawl_rank(), VERSION_FIELDS).select("id", *[f for f in VERSION_FIELDS if f != "id"], "versions")


def comment_topics(spark: SparkSession, root: str, k: int = 10, out: str | None = None) -> DataFrame:
    """The themes of the archive's comments and how much of each UTC day's discussion each one takes.

    Every comment counts once, by its latest crawl.  Themes are learned from nine tenths of the comments; ``out/quality``
    has how well they predict the words of the others, and ``out/model`` the model.  Days are NULL for comments without a
    usable creation time.
    """
    out = out or job_dir(spark, "comment_topics", table_path(root, "comment_archive"), k=k)
    a = load(spark, root, "comment_archive")
    current = latest_per_key(a, "id", crawl_rank(), ["id", "created_utc", "body"])
    stops = [r.word for r in stop_word_set(load(spark, root, "stop_words")).collect()]
    words = F.filter(space_tokens(F.col("body")), lambda t: is_alphabetic(t) & ~t.isin(stops))
    texts = current.select("id", utc_date(epoch_seconds(F.col("created_utc"))).alias("day"), words.alias("words"))
    # Learning reads the texts many times, and in the same order each time.
    texts.repartition("id").sortWithinPartitions("id").write.mode("overwrite").parquet(f"{out}/texts")
    texts = spark.read.parquet(f"{out}/texts")
    held_out = F.crc32(F.col("id").cast("binary")) % 10 == 0
    themes = learn_themes(texts.where(~held_out), k)
    themes.save(f"{out}/model")
    quality = held_out_quality(themes, texts.where(held_out))
    spark.createDataFrame([quality], "by_themes double, by_frequency double").write.mode("overwrite").parquet(f"{out}/quality")
    named = spark.createDataFrame(list(enumerate(describe_themes(themes))), "theme int, terms array<string>")
    return theme_shares(themes, texts, ["day"]).join(F.broadcast(named), "theme").select("day", "theme", "terms", "words", "share")


def reply_trees(spark: SparkSession, root: str) -> DataFrame:
    """Every archive comment's place in its tree of replies, and the replies it drew.

    A comment that answers a thread, or a comment outside the archive, starts a tree.
    """
    a = load(spark, root, "comment_archive")
    current = latest_per_key(a, "id", crawl_rank(), ["id", "link_id", "parent_id"])
    parent = F.when(F.col("parent_id").startswith("t1_"), F.substring("parent_id", 4, 1_000_000))
    nodes = current.select("id", "link_id", parent.alias("parent"))
    replies = nodes.groupBy(F.col("parent").alias("id")).agg(F.count(F.lit(1)).alias("replies")).where("id is not null")
    placed = place_in_trees(nodes).join(nodes.select("id", "link_id"), "id").join(replies, "id", "left").fillna(0, ["replies"])
    return placed.select("id", "link_id", "root_id", "depth", "replies", "descendants")


def influential_commenters(spark: SparkSession, root: str) -> DataFrame:
    """Every archive author's comments, the replies they drew from others, and their influence.

    A reply is a vote for the author it answers, and counts for more from an influential author.  Each comment is taken as
    last crawled; those of deleted authors are left out.
    """
    checkpoint_root(spark)
    a = load(spark, root, "comment_archive")
    current = latest_per_key(a, "id", crawl_rank(), ["id", "author", "parent_id"]).where("author <> '[deleted]'").select("id", "author", "parent_id")
    replies = current.where("parent_id like 't1\\_%'").select(F.col("author").alias("voter"), F.expr("substring(parent_id, 4)").alias("id"))
    votes = replies.join(current.select("id", F.col("author").alias("name")), "id").where("voter <> name")
    votes = votes.groupBy("voter", "name").agg(F.count(F.lit(1)).alias("votes")).checkpoint()
    authors = current.groupBy(F.col("author").alias("name")).agg(F.count(F.lit(1)).alias("comments")).checkpoint()
    received = votes.groupBy("name").agg(F.sum("votes").alias("votes"))
    found = authors.join(received, "name", "left").fillna(0, ["votes"]).join(standing(authors, votes), "name")
    return found.select(F.col("name").alias("author"), "comments", "votes", F.col("standing").alias("influence"))


def language_id_model(spark: SparkSession, root: str, holdout_mod: int = 5) -> DataFrame:
    """Train a language identifier on the tagged documents (all but every
    ``holdout_mod``-th doc_id), store it, tag every archive comment, and return the
    held-out documents with their predicted language."""
    from moodstream.operators.language import language_model, predict_language

    docs = load(spark, root, "documents")
    held = (F.col("doc_id") % holdout_mod) == 0
    train = docs.where(~held & F.col("text").isNotNull() & F.col("lang").isNotNull()).select("text", "lang")
    model = language_model(train)
    out = job_dir(spark, "language_id_model", table_path(root, "documents"))
    model.write().overwrite().save(f"{out}/model")
    comments = load(spark, root, "comment_archive").select(*ROW_KEY, "id", F.col("body").alias("text"))
    predict_language(model, comments).select(*ROW_KEY, "id", F.col("predicted").alias("lang")).write.mode(
        "overwrite").parquet(f"{out}/comment_languages")
    test = docs.where(held & F.col("lang").isNotNull()).select("doc_id", "lang", "text")
    return predict_language(model, test).select("doc_id", "lang", "predicted")


# Reply trees in DuckDB SQL, level by level from the comments that start a tree.
REPLY_TREES_SQL = """WITH RECURSIVE c AS (
  SELECT id, arg_max(link_id, r) AS link_id, arg_max(parent_id, r) AS parent_id FROM (
    SELECT *, (regexp_full_match(coalesce(retrieved_on, ''), '[+-]?[0-9]+'), TRY_CAST(retrieved_on AS HUGEINT), source_file, line_no) AS r
    FROM comment_archive) GROUP BY id),
n AS (SELECT c.id, c.link_id, p.id AS parent FROM c LEFT JOIN c p ON c.parent_id = 't1_' || p.id),
t AS (SELECT id, id AS root_id, 1 AS depth, [id] AS path FROM n WHERE parent IS NULL
  UNION ALL SELECT n.id, t.root_id, t.depth + 1, list_append(t.path, n.id) FROM n JOIN t ON n.parent = t.id),
b AS (SELECT id, count(*) - 1 AS descendants FROM (SELECT unnest(path) AS id FROM t) GROUP BY id)
SELECT id, link_id, root_id, depth, (SELECT count(*) FROM n r WHERE r.parent = t.id) AS replies, descendants
FROM t JOIN b USING (id) JOIN n USING (id)"""

# Archive bodies without unusual characters in DuckDB SQL.
STRIP_UNUSUAL_CHARACTERS_SQL = """SELECT source_file, line_no, id, regexp_replace(body, '[^\\x20-\\x7E\\t\\n\\r]', '', 'g') AS body_clean,
  CAST(coalesce(length(body) - length(regexp_replace(body, '[^\\x20-\\x7E\\t\\n\\r]', '', 'g')), 0) AS INTEGER) AS removed
FROM comment_archive"""

# Current version of every archive comment in DuckDB SQL.
LATEST_COMMENT_VERSIONS_SQL = """WITH r AS (
  SELECT *, (regexp_full_match(coalesce(retrieved_on, ''), '[+-]?[0-9]+'),
             CASE WHEN regexp_full_match(coalesce(retrieved_on, ''), '[+-]?[0-9]+') THEN CAST(retrieved_on AS HUGEINT) END,
             source_file, line_no) AS rank FROM comment_archive)
SELECT id, arg_max(author, rank) AS author, arg_max(created_utc, rank) AS created_utc, arg_max(link_id, rank) AS link_id,
  arg_max(parent_id, rank) AS parent_id, arg_max(subreddit_id, rank) AS subreddit_id, arg_max(score, rank) AS score,
  arg_max(edited, rank) AS edited, arg_max(body, rank) AS body, arg_max(retrieved_on, rank) AS retrieved_on,
  arg_max(source_file, rank) AS source_file, arg_max(line_no, rank) AS line_no, count(*) AS versions
FROM r GROUP BY id"""

_FUNCTION_WORDS_SQL = "[" + ", ".join(repr(w) for w in FUNCTION_WORDS) + "]"
_PUNCT_SQL = "'" + string.punctuation.replace("'", "''") + "'"


def _english_sql(text: str) -> str:
    toks = (f"list_filter(list_transform(regexp_split_to_array(lower(coalesce({text}, '')), '[ \\t\\n\\r\\f\\x0B]+'), "
            f"lambda t: trim(t, {_PUNCT_SQL})), lambda t: t <> '')")
    return (f"len({toks}) AS tokens, "
            f"CASE WHEN len({toks}) > 0 THEN len(list_filter({toks}, lambda t: list_contains({_FUNCTION_WORDS_SQL}, t))) / len({toks}) END AS ratio")


# Archive comments that read as English in DuckDB SQL.
FILTER_ENGLISH_TEXT_SQL = f"""SELECT source_file, line_no, id, CAST(tokens AS INTEGER) AS tokens, ratio FROM (
  SELECT source_file, line_no, id, {_english_sql('body')} FROM comment_archive)
WHERE tokens > 0 AND ratio >= 0.15"""

# Agreement of the English rule with document tags in DuckDB SQL.
DOCUMENT_LANGUAGE_CHECK_SQL = f"""SELECT coalesce(lang, '') AS lang, count(*) AS docs,
  count(*) FILTER (WHERE tokens > 0 AND ratio >= 0.15) AS flagged,
  count(*) FILTER (WHERE tokens > 0 AND ratio >= 0.15) / count(*) AS share
FROM (SELECT lang, {_english_sql('text')} FROM documents) GROUP BY 1"""

# The cleaned English comment corpus in DuckDB SQL.
CLEAN_COMMENT_CORPUS_SQL = f"""SELECT source_file, line_no, id, created_utc, link_id, body_clean FROM (
  SELECT *, {_english_sql('body_clean')} FROM (
    SELECT *, regexp_replace(coalesce(body, ''), '[^\\x20-\\x7E\\t\\n\\r]', '', 'g') AS body_clean FROM comment_archive))
WHERE tokens > 0 AND ratio >= 0.15"""
