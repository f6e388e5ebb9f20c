"""Message topics as batch or streaming DataFrames.

A topic source is either a Kafka spec ``kafka://host:port[,host:port]`` or a parquet
location holding topic rows (``topic, topic_partition, msg_offset, msg_ts, msg_key,
payload``): a folder, or a single parquet file.  The offline form lets every job run
and be tested without a broker; the Kafka form maps the connector's columns onto the
same schema.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodstream.operators.sequence import ordered_index
from moodstream.streaming import sinks

TOPIC_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_ts", T.TimestampType()),
    T.StructField("msg_key", T.BinaryType()),
    T.StructField("payload", T.BinaryType()),
])
TOPIC_COLUMNS = [f.name for f in TOPIC_SCHEMA.fields]


def _kafka_columns(df: DataFrame) -> DataFrame:
    return df.select(F.col("topic"), F.col("partition").alias("topic_partition"), F.col("offset").alias("msg_offset"),
                     F.col("timestamp").alias("msg_ts"), F.col("key").alias("msg_key"), F.col("value").alias("payload"))


def _file_location(source: str) -> tuple[str, str | None]:
    """A folder to list and an optional file-name filter for a single parquet file."""
    if source.endswith(".parquet") and os.path.isfile(source.replace("file:", "", 1)):
        return os.path.dirname(source), os.path.basename(source)
    return source, None


def topic_stream(spark: SparkSession, source: str, topic: str | None = None, max_files_per_trigger: int | None = None,
                 starting_offsets: str = "earliest", max_offsets_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame of topic rows, optionally of one topic.

    Micro-batches are bounded by ``max_files_per_trigger`` for topic folders and by
    ``max_offsets_per_trigger`` for Kafka.
    """
    if source.startswith("kafka://"):
        reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", source[len("kafka://"):])
                  .option("startingOffsets", starting_offsets))
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
        reader = reader.option("subscribe", topic) if topic else reader.option("subscribePattern", ".*")
        return _kafka_columns(reader.load())
    folder, name = _file_location(source)
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if name:
        reader = reader.option("pathGlobFilter", name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.parquet(folder)
    return df.where(F.col("topic") == topic) if topic else df


def topic_table(spark: SparkSession, source: str, topic: str | None = None) -> DataFrame:
    """The rows currently in a topic, as a batch DataFrame."""
    if source.startswith("kafka://"):
        reader = spark.read.format("kafka").option("kafka.bootstrap.servers", source[len("kafka://"):])
        reader = reader.option("subscribe", topic) if topic else reader.option("subscribePattern", ".*")
        return _kafka_columns(reader.option("startingOffsets", "earliest").load())
    df = spark.read.schema(TOPIC_SCHEMA).parquet(source)
    return df.where(F.col("topic") == topic) if topic else df


def end_offsets(spark: SparkSession, source: str, topic: str) -> dict[int, int]:
    """The newest offset of each partition of a topic now."""
    rows = topic_table(spark, source, topic).groupBy("topic_partition").agg(F.max("msg_offset").alias("offset"))
    return {r.topic_partition: r.offset for r in rows.collect()}


def committed_offsets(spark: SparkSession, commits: str, topic: str) -> dict[int, int]:
    """The offsets that a consumer committed last for a topic; none if it never has."""
    latest = sinks.read_latest(spark, f"{commits}/{topic}", "topic_partition int, offset bigint")
    return {r.topic_partition: r.offset for r in latest.collect()}


def commit_offsets(spark: SparkSession, commits: str, topic: str, offsets: dict[int, int]) -> None:
    """Record a consumer's offsets.  Each topic has its own commits, and each commit is put in place whole."""
    rows = spark.createDataFrame(list(offsets.items()), "topic_partition int, offset bigint").coalesce(1)
    sinks.write_batch(rows, f"{commits}/{topic}", sinks.newest_batch(spark, f"{commits}/{topic}") + 1)


def messages_between(messages: DataFrame, after: dict[int, int], upto: dict[int, int]) -> DataFrame:
    """Messages beyond the offsets of after and not beyond those of upto, partition by partition."""
    ranges = [(F.col("topic_partition") == p) & (F.col("msg_offset") <= end) & (F.col("msg_offset") > after.get(p, -1))
              for p, end in sorted(upto.items()) if end > after.get(p, -1)]
    return messages.where(reduce(or_, ranges, F.lit(False)))


def read_topic(spark: SparkSession, source: str, topic: str, start: str = "earliest", commits: str | None = None) -> DataFrame:
    """A topic's messages from ``start`` ('earliest', 'latest' or 'committed') to its end now.

    The end is fixed when the subscription starts, so the result stays the same while new messages arrive and is read
    straight from the topic.  With a ``commits`` folder that end is committed, and the next 'committed' read goes on
    from there.  To commit only after the messages have been processed, leave ``commits`` out and call
    ``commit_offsets`` with the ``end_offsets`` taken before.
    """
    if start not in ("earliest", "latest", "committed"):
        raise ValueError(f"start must be earliest, latest or committed, not {start!r}")
    if start == "committed" and commits is None:
        raise ValueError("a 'committed' read needs a commits folder")
    upto = end_offsets(spark, source, topic)
    after = upto if start == "latest" else committed_offsets(spark, commits, topic) if start == "committed" else {}
    if commits is not None:
        commit_offsets(spark, commits, topic, after | upto)
    rows = topic_table(spark, source, topic).select("topic", "topic_partition", "msg_offset", "msg_ts", "payload")
    return messages_between(rows, after, upto)


def json_payload(fields: Sequence[str]) -> Column:
    """The fields as a UTF-8 JSON object; null fields are written as null."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).cast("binary")


def write_topic(rows: DataFrame, target: str, topic: str, order: Sequence[str], fields: Sequence[str] | None = None, batch_id: int = 0,
                partitions: int = 16) -> None:
    """Publish each row as one keyless JSON message with ``fields`` (default: all columns), in the order of ``order``.

    ``target`` is ``kafka://host:port`` or a folder.  In a folder the messages go to ``target/topic``, which
    ``topic_stream`` and ``topic_table`` read; they keep the order columns as well.  A batch that is there already is not
    published again, so a batch repeated after a failure adds nothing.  Offsets go on from the batch before.  Kafka
    delivers at least once, as its connector does.
    """
    spark, payload = rows.sparkSession, json_payload(fields or rows.columns).alias("payload")
    if target.startswith("kafka://"):
        (rows.select(F.lit(topic).alias("topic"), payload.alias("value")).write.format("kafka")
             .option("kafka.bootstrap.servers", target[len("kafka://"):]).save())
        return
    before = sinks.read_state(spark, f"{target}/_offsets", batch_id, "topic_partition int, end_offset bigint")
    if not sinks.has_batch(spark, f"{target}/topic", batch_id):
        spread = F.pmod(F.xxhash64(*order), F.lit(partitions)).cast("int")
        messages = ordered_index(rows.select(*order, payload, spread.alias("topic_partition")), order, ["topic_partition"])
        # At most one row for each partition of the topic.
        messages = messages.join(F.broadcast(before), "topic_partition", "left")
        sinks.write_batch(messages.select(
            F.lit(topic).alias("topic"), "topic_partition", (F.coalesce("end_offset", F.lit(-1)) + 1 + F.col("_idx")).alias("msg_offset"),
            F.current_timestamp().alias("msg_ts"), F.lit(None).cast("binary").alias("msg_key"), "payload", *order), f"{target}/topic", batch_id)
    published = spark.read.parquet(f"{target}/topic/batch_id={batch_id}").select("topic_partition", F.col("msg_offset").alias("end_offset"))
    ends = published.unionByName(before).groupBy("topic_partition").agg(F.max("end_offset").alias("end_offset"))
    ends.write.mode("overwrite").parquet(f"{target}/_offsets/batch_id={batch_id}")
