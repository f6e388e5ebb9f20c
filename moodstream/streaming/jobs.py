"""Streaming jobs over message topics.

Each job reads a topic as a stream, keeps a checkpoint under its own folder, and writes
idempotent batch tables (see ``moodstream.streaming.sinks``), so a restart or a
replayed micro-batch leaves the final tables unchanged.  ``trigger`` defaults to
``availableNow``: process what the topic holds, then stop; pass
``{"processingTime": "5 seconds"}`` to keep running.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodstream.functions import messages as M
from moodstream.functions.timefmt import digit_label, digits_only
from moodstream.operators import words as W
from moodstream.operators.dedupe import VERSION_FIELDS, crawl_rank, latest_per_key, merge_versions
from moodstream.operators.sentiment import score_text
from moodstream.sources.archives import number_lines, typed_tweet_lines
from moodstream.sources.topics import topic_stream, write_topic
from moodstream.streaming import sinks

ARRIVAL = ["msg_ts", "topic_partition", "msg_offset"]
NUMBER = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
INTEGER = r"\A[+-]?[0-9]+\z"


#: Adds one micro-batch, given with its number, to the tables of a job.
Step = Callable[[DataFrame, int], None]
#: Picks the rows and columns that a step needs.
Prepare = Callable[[DataFrame], DataFrame]


def _start(writer, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(**trigger) if trigger else writer.trigger(availableNow=True)
    return writer.start()


def run_to_end(queries: Sequence[StreamingQuery]) -> None:
    """Wait for ``availableNow`` queries to finish, raising the first failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def _valid_stream(stream: DataFrame, topic: str) -> DataFrame:
    return M.valid_records(stream, topic)


# ---------------------------------------------------------------- landing

def typed_comments(valid: DataFrame) -> DataFrame:
    """Typed comment rows: text columns ('' for null), numeric score, flat sentiment."""
    score = F.trim(F.col("score"))
    return valid.select(
        "topic_partition", "msg_offset", "msg_ts",
        *[M.text_or_empty(c).alias(c) for c in ("id", "created_utc", "link_id", "subreddit_id")],
        F.coalesce(F.when(score.rlike(NUMBER), score.try_cast("double")), F.lit(0.0)).alias("score"),
        M.text_or_empty("stickied").alias("stickied"), M.text_or_empty("body").alias("text"),
        *[F.col(k).alias(f"sentiment_{k}") for k in M.SENTIMENT_FIELDS])


def typed_tweets(valid: DataFrame) -> DataFrame:
    """Typed tweet rows: text columns ('' for null), integer counts, flat sentiment."""
    def count(c):
        t = F.trim(F.col(c))
        return F.coalesce(F.when(t.rlike(INTEGER), t.try_cast("int")), F.lit(0)).alias(c)
    texts = ("id_str", "created_at")
    rest = ("geo", "coordinates", "timestamp_ms", "lang", "text")
    return valid.select(
        "topic_partition", "msg_offset", "msg_ts", *[M.text_or_empty(c).alias(c) for c in texts],
        *[count(c) for c in ("quote_count", "reply_count", "retweet_count", "favorite_count")],
        *[M.text_or_empty(c).alias(c) for c in rest], *[F.col(k).alias(f"sentiment_{k}") for k in M.SENTIMENT_FIELDS])


def land_scored(spark: SparkSession, source: str, out: str, topic: str, trigger: dict | None = None,
                max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Land a scored topic as a typed table ``out/typed`` and quarantine invalid messages
    in ``out/rejects`` (topic, topic_partition, msg_offset, reason, missing)."""
    stream = topic_stream(spark, source, topic, max_files_per_trigger)
    typer = typed_comments if topic.startswith("comments") else typed_tweets

    def batch(df: DataFrame, batch_id: int) -> None:
        checked = M.classify_messages(df, {topic: M.REQUIRED_KEYS[topic]})
        sinks.write_batch(checked.where(F.col("reason").isNotNull()).select(
            "topic", "topic_partition", "msg_offset", "reason", "missing"), f"{out}/rejects", batch_id)
        sinks.write_batch(typer(M.valid_records(df, topic)), f"{out}/typed", batch_id)

    return _start(stream.writeStream.foreachBatch(batch), f"{out}/_checkpoint", trigger)


def land_tweet_lines(spark: SparkSession, lines_stream: DataFrame, out: str, trigger: dict | None = None) -> StreamingQuery:
    """Land tweet archive lines as typed tweets in ``out/typed`` and the others with a reason in ``out/rejects``.

    ``lines_stream`` is a table's stream, or ``tweet_archive_stream`` over a tree of JSON-lines files.
    """
    def batch(df: DataFrame, batch_id: int) -> None:
        tweets = typed_tweet_lines(df if "line_no" in df.columns else number_lines(df))
        sinks.write_batch(tweets.where("reason is not null").select("file_path", "line_no", "reason", "line"), f"{out}/rejects", batch_id)
        sinks.write_batch(tweets.where("reason is null").drop("reason", "line"), f"{out}/typed", batch_id)

    return _start(lines_stream.writeStream.foreachBatch(batch), f"{out}/_checkpoint", trigger)


def current_comments_stream(spark: SparkSession, archive_stream: DataFrame, out: str, compact_every: int = 50,
                            trigger: dict | None = None) -> StreamingQuery:
    """Merge archive rows into a table of current comments, keyed by id; read it with ``sinks.read_upserted``."""
    def batch(df: DataFrame, batch_id: int) -> None:
        fresh = latest_per_key(df, "id", crawl_rank(), VERSION_FIELDS)
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fresh.schema.fields)
        sinks.upsert_changes(merge_versions(sinks.read_upserted(spark, out, ["id"], schema, before=batch_id), fresh), out, batch_id)
        if batch_id > 0 and batch_id % compact_every == 0:
            sinks.compact_upserted(spark, out, ["id"], batch_id)

    return _start(archive_stream.writeStream.foreachBatch(batch), f"{out}/_checkpoint", trigger)


# ---------------------------------------------------------------- word counts

def word_counts_stream(spark: SparkSession, source: str, topic: str, text_col: str, stop_words: DataFrame, out: str,
                       trigger: dict | None = None, max_files_per_trigger: int | None = None,
                       english_only: bool = False, compact_every: int = 50) -> StreamingQuery:
    """Running word totals upserted into ``out`` once per micro-batch (changed words
    only); read the table with ``sinks.read_upserted(spark, out, ["word"])``.  Every
    ``compact_every`` batches a snapshot bounds what readers have to scan."""
    valid = _valid_stream(topic_stream(spark, source, topic, max_files_per_trigger), topic)
    if english_only:
        valid = valid.where(F.col("lang") == "en")
    counts = W.word_counts(W.kept_words(valid, text_col, stop_words))

    def batch(df: DataFrame, batch_id: int) -> None:
        sinks.upsert_changes(df, out, batch_id)
        if compact_every and batch_id > 0 and batch_id % compact_every == 0:
            sinks.compact_upserted(spark, out, ["word"], batch_id)

    writer = counts.writeStream.outputMode("update").foreachBatch(batch)
    return _start(writer, f"{out}/_checkpoint", trigger)


# ---------------------------------------------------------------- statistics

def _first_start(spark: SparkSession, folder: str) -> dt.datetime:
    """The job's first start time, stored beside its checkpoint."""
    path = f"{folder}/_started_at"
    try:
        return spark.read.parquet(path).first()["started_at"]
    except Exception:
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        spark.createDataFrame([(now,)], "started_at timestamp_ntz").write.mode("ignore").parquet(path)
        return spark.read.parquet(path).first()["started_at"]


def stats_stream(spark: SparkSession, source: str, topic: str, out: str, key: str | None = None,
                 trigger: dict | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Messages processed (per ``key`` when given) and whole wall-clock seconds since the
    job first started, written per micro-batch; read with ``sinks.read_latest`` (no key)
    or ``sinks.read_upserted`` (by key)."""
    started = _first_start(spark, out)
    valid = _valid_stream(topic_stream(spark, source, topic, max_files_per_trigger), topic)
    if key:
        valid = valid.withColumn(key, M.text_or_empty(key))
        counts = valid.groupBy(key).agg(F.count(F.lit(1)).alias("messages"))
    else:
        counts = valid.agg(F.count(F.lit(1)).alias("messages"))

    def batch(df: DataFrame, batch_id: int) -> None:
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        seconds = max(0, int((now - started).total_seconds()))
        sinks.write_batch(df.withColumn("seconds", F.lit(seconds).cast("bigint")), out, batch_id)

    mode = "update" if key else "complete"
    return _start(counts.writeStream.outputMode(mode).foreachBatch(batch), f"{out}/_checkpoint", trigger)


# ---------------------------------------------------------------- trends

def comment_points(valid: DataFrame, *keys: str) -> DataFrame:
    kept = valid.where(digits_only(F.col("created_utc")))
    return kept.select(*[M.text_or_empty(k).alias(k) for k in keys], *ARRIVAL,
                       digit_label(F.col("created_utc")).alias("label"), "neg", "neu", "pos")


def count_window_step(spark: SparkSession, out: str, n: int = 100, keys: Sequence[str] = (), alpha: float = 0.05) -> Step:
    """Append one trend row per closed window of ``n`` rows (per key) to ``out``, micro-batch by micro-batch.

    In the closed form of the fold, a row's weight depends only on its position ``p`` in
    its window (``(1 - alpha)^(n-1)`` for the first row, ``alpha (1 - alpha)^(n-1-p)``
    after it), so an open window is carried between micro-batches as partial weighted
    sums.  Each micro-batch numbers its rows with the distributed ``ordered_index``
    (never one task per batch), continues each key's open window from the state table
    ``out/_state/batch_id=N-1``, emits the windows that reach ``n`` rows and writes the
    new state: one row per key with its next window number, rows so far and sums.
    """
    from moodstream.operators.sequence import ordered_index
    from moodstream.operators.trend import SHARES, normalize

    key_names = list(keys) if keys else ["_all"]
    keep = 1.0 - alpha
    sums = [f"{kind}_{x}" for x in SHARES for kind in ("a", "lo", "hi")]
    state_schema = ", ".join([f"{k} string" for k in key_names] + ["next_window bigint", "in_window bigint"]
                             + [f"{c} double" for c in sums])

    def batch(df: DataFrame, batch_id: int) -> None:
        rows = df if keys else df.withColumn("_all", F.lit(""))
        prev = sinks.read_state(spark, f"{out}/_state", batch_id, state_schema)
        idx = ordered_index(rows, ARRIVAL, key_names)
        # The state has one row per key; without keys it is a single row.
        state = F.broadcast(prev) if not keys else prev
        j = idx.join(state, key_names, "left")
        g = F.coalesce(F.col("in_window"), F.lit(0)) + F.col("_idx")
        j = (j.withColumn("window_id", F.coalesce(F.col("next_window"), F.lit(0)) + F.floor(g / n).cast("bigint"))
              .withColumn("_p", (g % n).cast("int")))
        weight = F.when(F.col("_p") == 0, F.lit(keep ** (n - 1))).otherwise(F.lit(alpha) * F.pow(F.lit(keep), n - 1 - F.col("_p")))
        aggs = [F.max("_p").alias("_last"), F.max_by("label", "_p").alias("label"),
                F.first("next_window").alias("_state_window"), F.first("in_window").alias("_state_rows")]
        for x in SHARES:
            aggs += [F.sum(weight * F.col(x)).alias(f"_a_{x}"), F.min(x).alias(f"_lo_{x}"), F.max(x).alias(f"_hi_{x}")]
            aggs += [F.first(f"a_{x}").alias(f"_sa_{x}"), F.first(f"lo_{x}").alias(f"_slo_{x}"), F.first(f"hi_{x}").alias(f"_shi_{x}")]
        w = j.groupBy(*key_names, "window_id").agg(*aggs)
        carried = (F.col("window_id") == F.col("_state_window")) & (F.coalesce(F.col("_state_rows"), F.lit(0)) > 0)
        cols = [*key_names, "window_id", "label", "_last"]
        for x in SHARES:
            cols += [(F.col(f"_a_{x}") + F.when(carried, F.col(f"_sa_{x}")).otherwise(F.lit(0.0))).alias(f"a_{x}"),
                     F.when(carried, F.least(F.col(f"_lo_{x}"), F.col(f"_slo_{x}"))).otherwise(F.col(f"_lo_{x}")).alias(f"lo_{x}"),
                     F.when(carried, F.greatest(F.col(f"_hi_{x}"), F.col(f"_shi_{x}"))).otherwise(F.col(f"_hi_{x}")).alias(f"hi_{x}")]
        w = w.select(*cols).persist()
        done = w.where(F.col("_last") == n - 1).select(
            *key_names, "window_id", "label",
            *[F.least(F.greatest(F.col(f"a_{x}"), F.col(f"lo_{x}")), F.col(f"hi_{x}")).alias(x) for x in SHARES])
        emitted = normalize(done, SHARES)
        sinks.write_batch(emitted.drop("_all") if not keys else emitted, out, batch_id)
        last = w.groupBy(*key_names).agg(F.max_by(F.struct(*w.columns), F.col("window_id")).alias("_w")).select("_w.*")
        closed = F.col("_last") == n - 1
        new_state = last.select(
            *key_names,
            F.when(closed, F.col("window_id") + 1).otherwise(F.col("window_id")).alias("next_window"),
            F.when(closed, F.lit(0)).otherwise(F.col("_last") + 1).cast("bigint").alias("in_window"),
            *[F.when(closed, F.lit(None).cast("double")).otherwise(F.col(c)).alias(c) for c in sums])
        untouched = prev.join(new_state.select(*key_names), key_names, "left_anti")
        new_state.unionByName(untouched).write.mode("overwrite").parquet(f"{out}/_state/batch_id={batch_id}")
        w.unpersist()

    return batch


def count_window_trend_stream(spark: SparkSession, points: DataFrame, out: str, n: int = 100, keys: Sequence[str] = (),
                              alpha: float = 0.05, trigger: dict | None = None) -> StreamingQuery:
    """``count_window_step`` as a job of its own."""
    return _start(points.writeStream.foreachBatch(count_window_step(spark, out, n, keys, alpha)), f"{out}/_checkpoint", trigger)


def time_window_step(spark: SparkSession, time_col: str, out: str, seconds: int = 5, delay: str = "10 seconds",
                     alpha: float = 0.05) -> Step:
    """Append one smoothed point per tumbling window of ``time_col`` to ``out`` once the
    watermark (``delay`` behind the newest time seen) passes the window's end.

    Each micro-batch folds its rows per window in closed form, using each row's distance
    from the batch's last row of that window (distributed ``ordered_index``), and
    continues the windows left open by the previous batch: ``e = (1 - alpha)^m e_open +
    sum``.  Open windows and the clock are kept in ``out/_state`` and ``out/_clock`` per
    batch; rows of windows that have already closed arrive too late and are dropped.
    """
    from moodstream.operators.sequence import ordered_index
    from moodstream.operators.trend import SHARES, normalize

    keep = 1.0 - alpha
    delay_us = _interval_micros(spark, delay)
    vals = [f"{kind}_{x}" for x in SHARES for kind in ("e", "lo", "hi")]
    state_schema = ", ".join(["window_id bigint", "rows bigint", "label bigint"] + [f"{c} double" for c in vals])

    def batch(df: DataFrame, batch_id: int) -> None:
        prev = sinks.read_state(spark, f"{out}/_state", batch_id, state_schema)
        clock = sinks.read_state(spark, f"{out}/_clock", batch_id, "newest_us bigint").first()
        old_newest = clock["newest_us"] if clock else None
        old_mark = None if old_newest is None else old_newest - delay_us
        start = F.floor(F.unix_seconds(F.col(time_col)) / seconds) * seconds
        rows = df.withColumn("window_id", start.cast("bigint"))
        if old_mark is not None:
            # Windows that ended at or before the previous watermark are closed.
            rows = rows.where((F.col("window_id") + seconds) * 1_000_000 > F.lit(old_mark))
        newest = rows.agg(F.max(F.unix_micros(F.col(time_col)))).first()[0]
        new_newest = max(x for x in (old_newest, newest) if x is not None) if (old_newest or newest) else None
        idx = ordered_index(rows, ARRIVAL, ["window_id"], descending=True, name="_j")
        aggs = [F.count(F.lit(1)).alias("_m"), F.min_by("label", "_j").alias("_label")]
        for x in SHARES:
            aggs += [F.sum(F.lit(alpha) * F.pow(F.lit(keep), F.col("_j")) * F.col(x)).alias(f"_s_{x}"),
                     F.max_by(x, "_j").alias(f"_f_{x}"), F.min(x).alias(f"_lo_{x}"), F.max(x).alias(f"_hi_{x}")]
        fresh = idx.groupBy("window_id").agg(*aggs)
        both = fresh.join(prev, "window_id", "full")
        m = F.coalesce(F.col("_m"), F.lit(0))
        opened = F.coalesce(F.col("rows"), F.lit(0)) > 0
        cols = [F.col("window_id"), (m + F.coalesce(F.col("rows"), F.lit(0))).alias("rows"),
                F.coalesce(F.col("_label"), F.col("label")).alias("label")]
        for x in SHARES:
            decay = F.pow(F.lit(keep), m)
            e = (F.when(F.col("_m").isNull(), F.col(f"e_{x}"))
                 .when(opened, decay * F.col(f"e_{x}") + F.col(f"_s_{x}"))
                 .otherwise(F.col(f"_s_{x}") + decay * F.col(f"_f_{x}")))
            cols += [e.alias(f"e_{x}"), F.least(F.col(f"_lo_{x}"), F.col(f"lo_{x}")).alias(f"lo_{x}"),
                     F.greatest(F.col(f"_hi_{x}"), F.col(f"hi_{x}")).alias(f"hi_{x}")]
        merged = both.select(*cols).persist()
        mark = None if new_newest is None else new_newest - delay_us
        closed = F.lit(False) if mark is None else ((F.col("window_id") + seconds) * 1_000_000 <= F.lit(mark))
        done = merged.where(closed).select(
            "window_id", "label", *[F.least(F.greatest(F.col(f"e_{x}"), F.col(f"lo_{x}")), F.col(f"hi_{x}")).alias(x)
                                    for x in SHARES])
        sinks.write_batch(normalize(done, SHARES), out, batch_id)
        merged.where(~closed).select("window_id", "rows", "label", *vals).write.mode("overwrite").parquet(
            f"{out}/_state/batch_id={batch_id}")
        spark.createDataFrame([(new_newest,)], "newest_us bigint").write.mode("overwrite").parquet(
            f"{out}/_clock/batch_id={batch_id}")
        merged.unpersist()

    return batch


def time_window_trend_stream(spark: SparkSession, points: DataFrame, time_col: str, out: str, seconds: int = 5,
                             delay: str = "10 seconds", alpha: float = 0.05, trigger: dict | None = None) -> StreamingQuery:
    """``time_window_step`` as a job of its own."""
    step = time_window_step(spark, time_col, out, seconds, delay, alpha)
    return _start(points.writeStream.foreachBatch(step), f"{out}/_checkpoint", trigger)


def _interval_micros(spark: SparkSession, delay: str) -> int:
    """Microseconds of an interval text such as '10 seconds' or '1 hour'."""
    secs = spark.range(1).select(F.expr(f"unix_micros(timestamp'1970-01-01 00:00:00' + INTERVAL {delay})")).first()[0]
    return int(secs)


# ---------------------------------------------------------------- alerts

def mood_deviation(windows: DataFrame, history: int = 20, least: int = 5) -> DataFrame:
    """``windows`` (``window_id, mood``) with ``deviation``: how many standard deviations the mood is from the mean of the
    ``history`` windows before.  NULL with fewer than ``least`` moods there, without any spread, or without a mood.

    Each window hands its mood to the windows that look back on it, so no window over the whole trend is needed.
    """
    seen = windows.where("mood is not null").select(
        F.explode(F.sequence(F.col("window_id") + 1, F.col("window_id") + history)).alias("window_id"), F.struct("window_id", "mood").alias("past"))
    past = seen.groupBy("window_id").agg(F.array_sort(F.collect_list("past")).alias("past"))
    moods, number = F.col("past.mood"), F.size("past")
    mean = F.aggregate(moods, F.lit(0.0), lambda a, x: a + x) / number
    spread = past.select("window_id", mean.alias("mean"), (number >= least).alias("enough"), moods.alias("moods"), number.alias("number"))
    variance = F.aggregate("moods", F.lit(0.0), lambda a, x: a + (x - F.col("mean")) * (x - F.col("mean"))) / F.col("number")
    usable = F.col("enough") & (F.array_min("moods") < F.array_max("moods"))
    spread = spread.select("window_id", "mean", F.when(usable, F.sqrt(variance)).alias("spread"))
    return windows.join(spread, "window_id", "left").withColumn("deviation", (F.col("mood") - F.col("mean")) / F.col("spread")).drop("mean", "spread")


def alerts_stream(spark: SparkSession, points: DataFrame, out: str, n: int = 100, limit: float = 3.0, history: int = 20,
                  trigger: dict | None = None) -> StreamingQuery:
    """Append the mood of every ``n`` points to ``out/windows`` and publish those that deviate by ``limit`` or more to ``out/alerts``.

    ``points`` has the arrival order, ``neg, neu, pos`` and as ``label`` the time that closes a window.  A repeated
    micro-batch reads only what earlier ones left, so it gives the same rows and repeats no alert.
    """
    trend = count_window_step(spark, f"{out}/trend", n)
    schema = "window_id bigint, label timestamp, neg double, neu double, pos double"

    def moods(table: DataFrame) -> DataFrame:
        return table.select("window_id", F.col("label").alias("closed_at"), (F.col("pos") - F.col("neg")).alias("mood"))

    def batch(df: DataFrame, batch_id: int) -> None:
        trend(df, batch_id)
        closed = moods(spark.read.schema(schema).parquet(f"{out}/trend/batch_id={batch_id}"))
        first = closed.agg(F.min("window_id")).first()[0]
        windows = closed
        if first:
            windows = closed.unionByName(moods(sinks.read_appended(spark, f"{out}/trend", schema).where(F.col("window_id").between(first - history, first - 1))))
        judged = mood_deviation(windows, history).where(F.col("window_id") >= (first or 0))
        judged = judged.withColumn("alert", F.coalesce(F.abs("deviation") >= limit, F.lit(False)))
        sinks.write_batch(judged, f"{out}/windows", batch_id)
        alerts = spark.read.schema(judged.schema).parquet(f"{out}/windows/batch_id={batch_id}").where("alert")
        write_topic(alerts, f"{out}/alerts", "sentiment.alerts", ["window_id"], batch_id=batch_id, partitions=1)

    return _start(points.writeStream.foreachBatch(batch), f"{out}/_checkpoint", trigger)


# ---------------------------------------------------------------- several tables from one stream

def running_words_step(spark: SparkSession, text_col: str, stop_words: DataFrame, out: str, compact_every: int = 50) -> Step:
    """Upsert the all-time counts of the words in each micro-batch into ``out``; read it with ``sinks.read_upserted``."""
    def batch(df: DataFrame, batch_id: int) -> None:
        fresh = W.word_counts(W.kept_words(df, text_col, stop_words))
        before = sinks.read_upserted(spark, out, ["word"], "word string, count bigint", before=batch_id).withColumnRenamed("count", "earlier")
        totals = fresh.join(before, "word", "left").select("word", (F.col("count") + F.coalesce("earlier", F.lit(0))).alias("count"))
        sinks.upsert_changes(totals, out, batch_id)
        if compact_every and batch_id > 0 and batch_id % compact_every == 0:
            sinks.compact_upserted(spark, out, ["word"], batch_id)

    return batch


def running_stats_step(spark: SparkSession, out: str, key: str | None = None) -> Step:
    """Keep the messages seen so far (per ``key``) and the whole seconds since the job first started in ``out``."""
    started = _first_start(spark, out)
    keys, schema = ([key], f"`{key}` string, ") if key else ([], "")

    def batch(df: DataFrame, batch_id: int) -> None:
        seconds = int((dt.datetime.now(dt.timezone.utc).replace(tzinfo=None) - started).total_seconds())
        fresh = df.select(*[M.text_or_empty(k).alias(k) for k in keys], F.lit(1).cast("bigint").alias("messages"))
        before = sinks.read_state(spark, out, batch_id, f"{schema}messages bigint, seconds bigint").select(*keys, "messages")
        totals = fresh.unionByName(before).groupBy(*keys).agg(F.coalesce(F.sum("messages"), F.lit(0)).alias("messages"))
        sinks.write_batch(totals.withColumn("seconds", F.lit(max(0, seconds)).cast("bigint")), out, batch_id)

    return batch


def analytics_stream(stream: DataFrame, checkpoint: str, steps: Sequence[tuple[Prepare, Step]], trigger: dict | None = None) -> StreamingQuery:
    """Feed every step from one read of the stream: each micro-batch is parsed once, kept, and given to all steps.

    A step comes with the function that picks its rows and columns.  Steps write their own tables and skip batches that
    those have already, so a micro-batch repeated after a failure changes none of them.
    """
    def batch(df: DataFrame, batch_id: int) -> None:
        kept = df.persist()
        try:
            for prepare, step in steps:
                step(prepare(kept), batch_id)
        finally:
            kept.unpersist()

    return _start(stream.writeStream.foreachBatch(batch), checkpoint, trigger)


# ---------------------------------------------------------------- daily archives

def archive_daily(spark: SparkSession, source: str, topic: str, out: str, communities: Sequence[str] | None = None,
                  trigger: dict | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append raw records as JSON lines under ``out/lines/day=yyyyMMdd`` and an index of
    (day, topic_partition, msg_offset, line) under ``out/index``.

    Tweets are kept when valid; comments when their ``subreddit_id`` string is one of
    ``communities``.  Each micro-batch writes its own folders, replaced on replay.
    """
    stream = topic_stream(spark, source, topic, max_files_per_trigger)
    text = F.col("payload").cast("string")
    if communities is None:
        kept = stream.where(M.json_object_check(text, M.key_array(M.REQUIRED_KEYS[topic]),
                                                F.call_function("is_valid_utf8", text))[0].isNull())
    else:
        utf8 = F.coalesce(F.call_function("is_valid_utf8", text), F.lit(False))
        reason, _ = M.json_object_check(text, M.key_array(["subreddit_id"]), utf8)
        sub = F.from_json(text, "subreddit_id string")["subreddit_id"]
        raw_sub = F.get_json_object(text, "$.subreddit_id")
        chosen = sub.isin(list(communities)) if communities else F.lit(False)
        kept = stream.where(reason.isNull() & chosen & raw_sub.isNotNull())
    day = F.date_format(F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.col("msg_ts").cast("timestamp_ntz")),
                        "yyyyMMdd")
    rows = kept.select(day.alias("day"), "topic_partition", "msg_offset", text.alias("line"))

    def batch(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        (df.select("line", "day", F.lit(batch_id).alias("batch")).write.mode("overwrite")
           .option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch").text(f"{out}/lines"))
        sinks.write_batch(df, f"{out}/index", batch_id)
        df.unpersist()

    return _start(rows.writeStream.foreachBatch(batch), f"{out}/_checkpoint", trigger)


# ---------------------------------------------------------------- enrichment

def with_nested_sentiment(text: F.Column, sentiment: F.Column) -> F.Column:
    """The JSON object text with a ``sentiment`` member appended, all other bytes kept."""
    body = F.regexp_replace(F.rtrim(text), r"\}$", "")
    return F.concat(body, F.lit(', "sentiment": '), F.to_json(sentiment), F.lit("}"))


def enrich_stream(spark: SparkSession, source: str, topic: str, out: str, lexicon: DataFrame, modifiers: DataFrame,
                  trigger: dict | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Score a raw topic and publish each valid record with a nested sentiment to the
    scored topic folder ``out/topic`` (same partition and offset, topic renamed from
    '.raw' to '.scored').  Invalid messages are skipped."""
    stream = topic_stream(spark, source, topic, max_files_per_trigger)
    text_field = "body" if topic.startswith("comments") else "text"
    scored_topic = topic.replace(".raw", ".scored")
    key = ["topic_partition", "msg_offset"]

    def batch(df: DataFrame, batch_id: int) -> None:
        # Recomputed for each use rather than cached: the scorer needs only the text field,
        # the republished rows only the payload, and each projection prunes the parse.
        recs = M.valid_records(df, topic, keep=[*key, "msg_ts", "payload"])
        scores = score_text(recs.select(*key, text_field), text_field, key, lexicon, modifiers)
        joined = recs.select(*key, "msg_ts", "payload").join(scores, key)
        sentiment = F.struct("neg", "neu", "pos", "compound")
        published = joined.select(F.lit(scored_topic).alias("topic"), *key, "msg_ts", F.lit(None).cast("binary").alias("msg_key"),
                                  with_nested_sentiment(F.col("payload").cast("string"), sentiment).cast("binary").alias("payload"))
        sinks.write_batch(published, f"{out}/topic", batch_id)

    return _start(stream.writeStream.foreachBatch(batch), f"{out}/_checkpoint", trigger)


# ---------------------------------------------------------------- resend dedupe

def dedupe_stream(spark: SparkSession, source: str, out: str, horizon_seconds: int = 600, trigger: dict | None = None,
                  max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append the messages of a topic stream that are not resent copies to ``out``.

    Copies are identified by topic and the SHA-256 of the payload bytes.  Each
    micro-batch is deduplicated with ``drop_resent`` together with the remembered copies:
    a state table ``out/_state/batch_id=N`` holding, per payload digest, the time of its
    last copy, kept only while it is within one horizon of the newest message.  Batch
    N reads the state of batch N-1, so a replayed batch rewrites the same output and
    state.  Everything is aggregation and joins; memory is bounded by the horizon.
    """
    from moodstream.operators.dedupe import drop_resent

    stream = topic_stream(spark, source, None, max_files_per_trigger).select(
        "topic", "topic_partition", "msg_offset", "msg_ts", "payload")
    state_root = f"{out}/_state"
    state_schema = "topic string, _digest string, msg_ts timestamp"
    h = horizon_seconds * 1_000_000

    def batch(df: DataFrame, batch_id: int) -> None:
        rows = df.withColumn("_digest", F.sha2(F.col("payload"), 256)).persist()
        prev = sinks.read_state(spark, state_root, batch_id, state_schema)
        remembered = prev.select("topic", "_digest", F.lit(-1).alias("topic_partition"),
                                 F.lit(-1).cast("long").alias("msg_offset"), "msg_ts")
        candidates = rows.select("topic", "_digest", "topic_partition", "msg_offset", "msg_ts").unionByName(remembered)
        kept = drop_resent(candidates, horizon_seconds, group=("topic", "_digest")).where(F.col("topic_partition") >= 0)
        out_rows = rows.join(kept.select("topic", "topic_partition", "msg_offset"), ["topic", "topic_partition", "msg_offset"])
        sinks.write_batch(out_rows.select("topic", "topic_partition", "msg_offset", "msg_ts", "payload"), out, batch_id)
        newest = candidates.agg(F.max("msg_ts").alias("_newest"))
        last = candidates.groupBy("topic", "_digest").agg(F.max("msg_ts").alias("msg_ts"))
        fresh = last.join(F.broadcast(newest), F.unix_micros("msg_ts") >= F.unix_micros("_newest") - h).drop("_newest")
        fresh.write.mode("overwrite").parquet(f"{state_root}/batch_id={batch_id}")
        rows.unpersist()

    return _start(stream.writeStream.foreachBatch(batch), f"{out}/_checkpoint", trigger)
