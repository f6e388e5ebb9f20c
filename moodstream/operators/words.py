"""Word rankings: tokens, kept words, counts, top-k, display buckets, vocabulary size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodstream.functions.text import is_alphabetic, space_tokens, stop_word_set


def tokens(df: DataFrame, text_col: str, keep: Sequence[str] = ()) -> DataFrame:
    """One row per single-space token with its position: ``keep..., position, token``."""
    return df.select(*keep, F.posexplode(space_tokens(F.col(text_col))).alias("position", "token"))


def kept_words(df: DataFrame, text_col: str, stop_words: DataFrame, keep: Sequence[str] = (), with_position: bool = False) -> DataFrame:
    """Alphabetic, non-stop-word tokens as column ``word``.

    The alphabetic test runs inside the token array, so only candidate words are
    exploded; the stop list is joined as a broadcast anti join after a size check.
    """
    if with_position:
        toks = tokens(df, text_col, keep).where(is_alphabetic(F.col("token"))).withColumnRenamed("token", "word")
    else:
        arr = F.filter(space_tokens(F.col(text_col)), is_alphabetic)
        toks = df.select(*keep, F.explode(arr).alias("word"))
    stops = stop_word_set(stop_words)
    return toks.join(stops, "word", "left_anti")


def word_counts(words: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Occurrences per distinct word (per key): ``keys..., word, count``."""
    return words.groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("count"))


def top_k(counts: DataFrame, k: int = 30, value: str = "count", label: str = "word") -> DataFrame:
    """The ``k`` rows with the highest ``value``, ties to the larger ``label``, ranked
    from 1.  The limit runs as a distributed top-k; only ``k`` rows reach the ranking."""
    top = counts.orderBy(F.col(value).desc(), F.col(label).desc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col(value).desc(), F.col(label).desc()))
    return top.select(rank.cast("int").alias("rank"), *counts.columns)


def rank_buckets(top: DataFrame, width: int = 4) -> DataFrame:
    """Display bucket ``floor(rank / width) + 1`` for ranked rows."""
    return top.withColumn("bucket", (F.floor(F.col("rank") / width) + 1).cast("int"))


def vocabulary(words: DataFrame, messages: DataFrame) -> DataFrame:
    """Messages, kept tokens and distinct kept words as one row."""
    counts = word_counts(words)
    totals = counts.agg(F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("tokens"), F.count(F.lit(1)).alias("words"))
    n = messages.agg(F.count(F.lit(1)).alias("messages"))
    return _one_row(n, totals).select("messages", "tokens", "words")


def _one_row(a: DataFrame, b: DataFrame) -> DataFrame:
    """Combine two single-row aggregates into one row."""
    return a.withColumn("_k", F.lit(1)).join(b.withColumn("_k", F.lit(1)), "_k").drop("_k")


def approx_vocabulary(words: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact kept tokens and a HyperLogLog++ estimate of distinct words (relative
    standard deviation ``rsd``) in one pass, without a shuffle of the words."""
    return words.agg(
        F.count(F.lit(1)).alias("tokens"),
        F.approx_count_distinct("word", rsd).cast("double").alias("words_estimate"),
    )


def words_by_length(df: DataFrame, text_col: str, order: Sequence[str], chunk_words: int = 10_000) -> DataFrame:
    """Words (case, punctuation and repeats kept) grouped by code-point length, joined by
    single spaces in message ``order`` and then position: ``length, count, words``.

    ``ordered_index`` numbers the places in the order without their texts.  The texts are
    then sent on in chunks of consecutive places, of about ``chunk_words`` words if a message
    has a hundred.  Each chunk joins its words by length; only the chunk texts of a length are
    put together at the end.  That last step is the result row itself, which holds every word
    of the length.
    """
    from moodstream.operators.sequence import ordered_index

    # Messages at the same place share its number, so their words are ordered by position.
    places = ordered_index(df.select(*order).distinct(), order, name="_place")
    places = places.select(*[F.col(c).alias(f"_{c}") for c in order], "_place")
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in order]
    chunk = F.floor(F.col("_place") / max(1, chunk_words // 100)).cast("bigint")
    messages = df.select(*order, F.col(text_col).alias("_text")).join(places, same)
    messages = messages.select(chunk.alias("_chunk"), "_place", "_text").repartition("_chunk")
    pieces = F.filter(F.split(F.coalesce(F.col("_text"), F.lit("")), " "), lambda t: t != "")
    w = messages.select("_chunk", "_place", F.posexplode(pieces).alias("position", "word"))
    w = w.withColumn("length", F.length("word").cast("int"))
    item = F.struct("_place", "position", "word")
    chunks = w.groupBy("length", "_chunk").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(item)), lambda s: s["word"]), " ").alias("_text"),
        F.count(F.lit(1)).alias("_n"))
    out = chunks.groupBy("length").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("_chunk", "_text"))), lambda s: s["_text"]), " ").alias("words"),
        F.sum("_n").alias("count"))
    return out.select("length", F.col("count").cast("bigint"), "words")


def running_totals(batch_counts: DataFrame, batch_col: str = "batch_id", keys: Sequence[str] = ("word",)) -> DataFrame:
    """The change set of an upsert table of running counts: for each batch, every key
    occurring in it with its total over that and all earlier batches.  The window is
    per key, so no key's history is larger than its number of batches."""
    upto = Window.partitionBy(*keys).orderBy(batch_col).rowsBetween(Window.unboundedPreceding, 0)
    return batch_counts.withColumn("count", F.sum("count").over(upto).cast("bigint"))
