"""Archive exports: the comment CSV dump and the compressed tweet JSON-lines tree."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodstream.functions import messages as M


def _positional(reader, path: str, width: int) -> DataFrame:
    """The CSV files under path as text columns c0, c1, ..., with each file's header as its first row."""
    reader = reader.schema(", ".join(f"c{i} string" for i in range(width))).option("multiLine", True).option("lineSep", "\n")
    return reader.option("escape", '"').csv(path).select(F.col("_metadata.file_path").alias("file_path"), *[f"c{i}" for i in range(width)])


def _bind_headers(rows: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Name the columns of positional CSV rows by their own file's header and number their lines.

    A file whose fields may span lines is read by one task from start to end, so its first row is the header and line
    numbers are running sums.
    """
    fields = list(fields)
    labels = ["file_path", "file_line", *fields]

    def bind(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, names, line = None, [], 1
        for batch in batches:
            files = batch.column(0).to_numpy(zero_copy_only=False)
            starts = [0, *(np.flatnonzero(files[1:] != files[:-1]) + 1).tolist(), len(files)]
            for low, high in zip(starts, starts[1:]):
                part = batch.slice(low, high - low)
                cells = part.columns[1:]
                feeds = sum(pc.fill_null(pc.count_substring(c, "\n"), 0).to_numpy().astype(np.int64) for c in cells) + 1
                if len(feeds) and files[low] != current:
                    current, names, line = files[low], [(c[0].as_py() or "").lstrip("\ufeff").strip() for c in cells], 1
                numbers = pa.array(line + np.cumsum(feeds) - feeds)
                line += int(feeds.sum())
                found = [cells[names.index(f)] if f in names else pa.nulls(len(part), pa.string()) for f in fields]
                bound = pa.RecordBatch.from_arrays([part.column(0), numbers, *found], labels)
                yield bound.slice(1) if len(part) and numbers[0].as_py() == 1 else bound

    return rows.mapInArrow(bind, "file_path string, file_line bigint, " + ", ".join(f"`{f}` string" for f in fields))


def read_comment_archive(spark: SparkSession, path: str, fields: Sequence[str] = M.COMMENT_FIELDS, width: int = 64) -> DataFrame:
    """Headed CSV exports whose quoted fields may span lines: ``file_path, file_line`` and ``fields`` as text.

    Each file's columns are found by its own header, so files may order them differently; a field that a file lacks is null.
    ``file_line`` is the line where the row starts (the header is line 1; lines without any text don't count).  Files may
    have up to ``width`` columns.
    """
    return _bind_headers(_positional(spark.read, path, width), fields)


def comment_archive_stream(spark: SparkSession, path: str, fields: Sequence[str] = M.COMMENT_FIELDS, width: int = 64,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """The same rows as a stream: CSV files that arrive in the folder become new rows."""
    reader = spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else spark.readStream
    return _bind_headers(_positional(reader, path, width), fields)


def _lines(reader, root: str) -> DataFrame:
    lines = reader.option("recursiveFileLookup", "true").option("lineSep", "\n").text(root)
    return lines.select(F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("line"))


def number_lines(lines: DataFrame) -> DataFrame:
    """``file_path, line_no, line`` of lines read with the start of their block in the file; empty lines count but are left out.

    A large file is read in blocks by several tasks.  A line's number is its place in its block plus the lines of the
    blocks before, for which one row per block is enough.
    """
    placed = lines.withColumn("place", F.monotonically_increasing_id())
    blocks = placed.groupBy("file_path", "block").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("lines"))
    earlier = Window.partitionBy("file_path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("file_path", "block", (F.coalesce(F.sum("lines").over(earlier), F.lit(0)) + 1 - F.col("first")).alias("shift"))
    numbered = placed.join(blocks, ["file_path", "block"])
    return numbered.where("line <> ''").select("file_path", (F.col("place") + F.col("shift")).alias("line_no"), "line")


def read_tweet_archive(spark: SparkSession, root: str) -> DataFrame:
    """Lines of the JSON-lines files found recursively under ``root`` (bz2 or plain):
    ``file_path, line_no, line``, with ``line_no`` counting a file's lines from 1."""
    return number_lines(_lines(spark.read, root))


def tweet_archive_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The same files as a stream of lines, to be numbered with ``number_lines`` in each micro-batch."""
    return _lines(spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else spark.readStream, root)


#: How the tweet archive writes a time, after the weekday.
_TWEET_TIME = (r"\A(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun) ((?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) \d\d \d\d:\d\d:\d\d [+-]\d{4} \d{4})\z")


def typed_tweet_lines(lines: DataFrame) -> DataFrame:
    """Archive lines as typed tweets, with author, reach, hashtags, position and complete text.

    ``reason`` is null for a tweet; ``not_json`` marks lines that are not one JSON object and ``no_id`` objects without a
    string ``id_str``, such as delete notices.  Counts are 0 unless the line has JSON integers there; absent texts are ''.
    """
    counts = ("quote_count", "reply_count", "retweet_count", "favorite_count")
    tweet = F.from_json("line", (
        "id_str variant, created_at string, user struct<screen_name string, followers_count bigint>, lang string, text string, "
        "extended_tweet struct<full_text variant>, entities struct<hashtags array<struct<text string>>>, coordinates struct<coordinates array<double>>, "
        + ", ".join(f"{c} bigint" for c in counts)))
    parsed = lines.select("file_path", "line_no", "line", M.is_json_object(F.col("line")).alias("whole"), tweet.alias("t"))
    id_str = M.json_string(F.col("t.id_str"))
    reason = F.when(~F.col("whole"), "not_json").when(id_str.isNull(), "no_id")
    written = F.regexp_extract(M.text_or_empty("t.created_at"), _TWEET_TIME, 1)
    place = F.col("t.coordinates.coordinates")
    hashtags = F.transform(F.coalesce(F.col("t.entities.hashtags"), F.array()), lambda h: M.text_or_empty(h["text"]))
    return parsed.select(
        "file_path", "line_no", "line", reason.alias("reason"), id_str.alias("id_str"),
        F.when(written != "", F.try_to_timestamp(written, F.lit("MMM dd HH:mm:ss Z yyyy"))).alias("created_at"),
        M.text_or_empty("t.user.screen_name").alias("screen_name"), F.coalesce("t.user.followers_count", F.lit(0)).cast("bigint").alias("followers"),
        *[F.coalesce(f"t.{c}", F.lit(0)).cast("bigint").alias(c) for c in counts], M.text_or_empty("t.lang").alias("lang"),
        F.coalesce(M.json_string(F.col("t.extended_tweet.full_text")), F.col("t.text"), F.lit("")).alias("text"), hashtags.alias("hashtags"),
        F.get(place, F.lit(0)).alias("longitude"), F.get(place, F.lit(1)).alias("latitude"))


def normalize_fields(rec: Column, fields: Sequence[str], newline: str = "", null_text: str = "") -> list[Column]:
    """Record fields as text: null becomes ``null_text`` and every line feed becomes
    ``newline`` (deleted by default, which joins the words around it)."""
    return [F.replace(F.coalesce(rec[f], F.lit(null_text)), F.lit("\n"), F.lit(newline)).alias(f) for f in fields]


def normalized_comments(archive: DataFrame, keep: Sequence[str] = ("source_file", "line_no")) -> DataFrame:
    """The seven raw comment fields of archive rows, normalised to text."""
    rec = F.struct(*[F.col(f) for f in M.COMMENT_FIELDS])
    return archive.select(*keep, *normalize_fields(rec, M.COMMENT_FIELDS))


def parse_tweet_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split archive lines into accepted raw tweets (English only, eleven fields as
    text) and rejects (``file_path, line_no, reason, missing``)."""
    reason, missing = M.json_object_check(F.col("line"), M.key_array(M.TWEET_FIELDS))
    checked = lines.withColumn("reason", reason).withColumn("missing", missing)
    rejects = checked.where(F.col("reason").isNotNull()).select("file_path", "line_no", "reason", "missing")
    rec = F.from_json("line", M.record_schema(M.TWEET_FIELDS))
    good = checked.where(F.col("reason").isNull()).select("file_path", "line_no", rec.alias("rec"))
    good = good.where(F.col("rec.lang") == "en")
    return good.select("file_path", "line_no", *normalize_fields(F.col("rec"), M.TWEET_FIELDS)), rejects

