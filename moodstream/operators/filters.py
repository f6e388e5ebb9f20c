"""Row filters of the ingest and analysis paths, as reusable predicates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodstream.functions.timefmt import digits_only
from moodstream.operators.keywords import DEFAULT_TERMS, mentions_any


def filter_language(df: DataFrame, lang: str = "en", col: str = "lang") -> DataFrame:
    """Rows whose language tag equals ``lang`` exactly (case and region matter)."""
    return df.where(F.col(col) == lang)


def filter_keywords(df: DataFrame, terms: Sequence[str] = DEFAULT_TERMS, col: str = "text") -> DataFrame:
    """Rows whose text names a term as a whole ASCII letter-and-digit word, any case."""
    return df.where(mentions_any(F.col(col), terms))


def filter_community(df: DataFrame, communities: Sequence[str], col: str = "subreddit_id") -> DataFrame:
    """Rows of the listed communities; an empty list keeps nothing."""
    return df.where(F.col(col).isin(list(communities)) if communities else F.lit(False))


def filter_numeric_time(df: DataFrame, col: str = "created_utc") -> DataFrame:
    """Rows whose creation time is ASCII digits only, possibly empty."""
    return df.where(digits_only(F.col(col)))
