"""Small DataFrame helpers that the operators of this package share."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from moodstream.session import checkpoint_root

BATCH_BYTES = 8 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold_of(key: Column, folds: int) -> Column:
    """The fold of a row: CRC-32 of its key written as text, modulo the number of folds."""
    return F.crc32(key.cast("string").cast("binary")) % folds


def bounded_batches(spark: SparkSession) -> None:
    """Let Spark send texts to Python in batches of a few megabytes, however long each text is."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def append_columns(
    df: DataFrame, fields: list[StructField], compute: Callable[[pa.RecordBatch], list[pa.Array]], keep: list[str] | None = None
) -> DataFrame:
    """Add columns that compute makes from each Arrow batch; no shuffle.

    keep names the input columns that stay (default: all).  A new column replaces an input
    column of the same name.
    """
    bounded_batches(df.sparkSession)
    names = {f.name for f in fields}
    kept = [f for f in df.schema.fields if f.name not in names and (keep is None or f.name in keep)]
    kept_names = [f.name for f in kept]
    labels = kept_names + [f.name for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([batch.column(n) for n in kept_names] + compute(batch), labels)

    return df.mapInArrow(run, StructType(kept + fields))


def stored(df: DataFrame, name: str, large_rows: bool = False) -> DataFrame:
    """Write df as a table in the shared checkpoint folder and read it back, which cuts its lineage.

    Unlike a checkpoint the table is compressed and columnar, so later steps read only the
    columns they need.  Spark holds a whole row group in memory, or 4,096 rows of it; with
    large_rows, for rows of megabytes, each row has a group of its own.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    options = {"parquet.block.row.count.limit": 1} if large_rows else {}
    df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def bucket_count(df: DataFrame, column: str, bytes_each: int) -> int:
    """How many buckets of about bytes_each the column's text fills, one at least."""
    total = df.agg(F.sum(F.octet_length(F.col(column)))).first()[0] or 0
    return max(1, -(-int(total) // bytes_each))
