"""Idempotent micro-batch tables.

A batch table is a folder with one ``batch_id=N`` sub-folder per micro-batch.  A batch
is written aside and put in place with one rename, and a finished one is never touched
again: a micro-batch that is replayed after a failure adds nothing, neither here nor in
a stream that reads the table's files.  Readers pick what they need from the finished batches:
all rows (append tables), the newest value per key (upsert tables) or the newest batch
(latest-value tables).
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _located(spark: SparkSession, path: str):
    """A path and the file system that holds it."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _exists(spark: SparkSession, path: str) -> bool:
    found, files = _located(spark, path)
    return files.exists(found)


def has_batch(spark: SparkSession, table: str, batch_id: int) -> bool:
    return _exists(spark, f"{table}/batch_id={batch_id}")


def newest_batch(spark: SparkSession, table: str) -> int:
    """The number of the newest batch of a table; -1 if it has none."""
    found, files = _located(spark, table)
    names = [f.getPath().getName() for f in files.listStatus(found)] if files.exists(found) else []
    return max((int(n.partition("=")[2]) for n in names if n.startswith("batch_id=")), default=-1)


def write_batch(df: DataFrame, table: str, batch_id: int, fmt: str = "parquet") -> None:
    """Add one micro-batch to a table, unless it is there already."""
    spark = df.sparkSession
    final, files = _located(spark, f"{table}/batch_id={batch_id}")
    if files.exists(final):
        return
    aside = f"{table}/_unfinished/{uuid.uuid4().hex}"
    df.write.format(fmt).save(aside)
    if not files.rename(_located(spark, aside)[0], final):
        raise OSError(f"cannot put batch {batch_id} of {table} in place")


def read_state(spark: SparkSession, table: str, batch_id: int, schema: str) -> DataFrame:
    """The state that the micro-batch before this one left; empty for the first one.

    Later on a state that cannot be read is an error: starting afresh would repeat or lose results.
    """
    if batch_id == 0:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(f"{table}/batch_id={batch_id - 1}")


def _read(spark: SparkSession, table: str, schema: str | None) -> DataFrame:
    """All batches with their numbers.  With a schema, a table without any is empty; one that cannot be read is an error."""
    if schema is not None and newest_batch(spark, table) < 0:
        return spark.createDataFrame([], f"{schema}, batch_id bigint")
    return spark.read.parquet(table)


def read_appended(spark: SparkSession, table: str, schema: str | None = None) -> DataFrame:
    """Every row of every batch."""
    return _read(spark, table, schema).drop("batch_id")


def _latest_snapshot(spark: SparkSession, table: str, before: int | None = None) -> tuple[DataFrame | None, int]:
    """The newest compacted snapshot of an upsert table (up to a batch below before) and the batch it covers."""
    if not _exists(spark, f"{table}/_snapshot"):
        return None, -1
    snaps = spark.read.parquet(f"{table}/_snapshot")
    if before is not None:
        snaps = snaps.where(F.col("upto") < before)
    upto = snaps.agg(F.max("upto")).first()[0]
    if upto is None:
        return None, -1
    return snaps.where(F.col("upto") == upto).drop("upto"), int(upto)


def read_upserted(spark: SparkSession, table: str, keys: Sequence[str], schema: str | None = None, before: int | None = None) -> DataFrame:
    """Per key, the values of the newest batch that changed it; with ``before``, of the batches below that number.

    Starts from the newest snapshot written by ``compact_upserted`` and reads only the
    batch folders after it, so the cost does not grow with the table's history.
    """
    df = _read(spark, table, schema)
    snapshot, upto = _latest_snapshot(spark, table, before)
    if before is not None:
        df = df.where(F.col("batch_id") < before)
    if snapshot is not None:
        df = df.where(F.col("batch_id") > upto).unionByName(snapshot.withColumn("batch_id", F.lit(upto).cast("bigint")))
    values = [c for c in df.columns if c not in set(keys) | {"batch_id"}]
    newest = df.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return newest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def compact_upserted(spark: SparkSession, table: str, keys: Sequence[str], upto: int) -> None:
    """Write the table's state as of batch ``upto`` as a snapshot ``_snapshot/upto=N``.

    Batch folders stay where they are; later reads skip those covered by the snapshot.
    """
    df = _read(spark, table, None).where(F.col("batch_id") <= upto)
    snapshot, covered = _latest_snapshot(spark, table)
    if snapshot is not None:
        df = df.where(F.col("batch_id") > covered).unionByName(snapshot.withColumn("batch_id", F.lit(covered).cast("bigint")))
    values = [c for c in df.columns if c not in set(keys) | {"batch_id"}]
    newest = df.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    newest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values]).write.mode("overwrite").parquet(
        f"{table}/_snapshot/upto={upto}")


def read_latest(spark: SparkSession, table: str, schema: str | None = None) -> DataFrame:
    """The rows of the newest batch only."""
    df = _read(spark, table, schema)
    newest = df.agg(F.max("batch_id").alias("_b"))
    return df.join(F.broadcast(newest), df["batch_id"] == newest["_b"]).drop("batch_id", "_b")


def upsert_changes(changes: DataFrame, table: str, batch_id: int) -> None:
    """Store one micro-batch of changed rows of an upsert table."""
    write_batch(changes, table, batch_id)
