"""Temporary views for Spark SQL users.

``register_views(spark, root)`` names the validated, typed records so they can be
queried with ``spark.sql``; the views are lazy DataFrames, so filters and column choices
in the SQL still reach the parquet scans.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from moodstream.plans.inputs import raw_comments, scored_comments, scored_tweets
from moodstream.tables import load

VIEWS = ("scored_comments", "scored_tweets", "raw_comments", "stop_words", "lexicon", "modifier_words",
         "comment_archive", "tweet_lines", "documents")


def register_views(spark: SparkSession, root: str) -> list[str]:
    """Register the views in ``VIEWS`` over the tables in ``root``; returns their names."""
    scored_comments(spark, root).createOrReplaceTempView("scored_comments")
    scored_tweets(spark, root).createOrReplaceTempView("scored_tweets")
    raw_comments(spark, root).createOrReplaceTempView("raw_comments")
    for name in VIEWS[3:]:
        load(spark, root, name).createOrReplaceTempView(name)
    return list(VIEWS)
