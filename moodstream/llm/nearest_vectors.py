"""Approximate nearest neighbours from several shifted Hilbert orderings.

Vectors are projected to a few random directions, shifted, and numbered along a Hilbert curve, once
for each of several projections.  Near vectors tend to be near in some ordering.  Each ordering is
split into ranges of about equal size; a query looks through the ranges around its own place, and
the finds of all orderings are merged and ranked by their exact distance.

Vectors spread evenly over many dimensions have no ordering that keeps neighbours together, so the
window is a share of all rows: high recall then costs a scan of about half of them for each query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField

from moodstream.llm.rows import append_columns, bounded_batches, read_table, stored

CURVES, DIRECTIONS, BITS = 8, 9, 7
#: Share of all rows, at least, that a query looks through in each ordering.
WINDOW_SHARE = 5 / 26
RANGE_ROWS = 2048
#: Rows from which the spread of the projections is estimated.
SAMPLE_ROWS = 10_000


def hilbert_numbers(points: np.ndarray, bits: int) -> np.ndarray:
    """Places on the Hilbert curve of points (one row each) with coordinates of so many bits."""
    x = points.T.astype(np.int64).copy()
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for axis in x:
            swap = np.where((axis >> bit) & 1, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where((axis >> bit) & 1, low, swap)
            axis ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where((x[-1] >> bit) & 1, (1 << bit) - 1, 0)
    x ^= turn
    place = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            place = (place << 1) | ((axis >> bit) & 1)
    return place


def window_reach(ranges: int) -> int:
    """How many ranges a query looks through on either side of its own; never less than WINDOW_SHARE in all."""
    return max(1, math.ceil((WINDOW_SHARE * ranges - 1) / 2 - 1e-9))


class Orderings:
    """Random projections with shifts, fitted to a sample of vectors."""

    def __init__(self, sample: np.ndarray, seed: int = 7):
        random = np.random.default_rng(seed)
        self.maps = []
        for _ in range(CURVES):
            direction = random.normal(size=(sample.shape[1], DIRECTIONS))
            low, high = np.min(sample @ direction, 0), np.max(sample @ direction, 0)
            self.maps.append((direction, low, np.maximum(high - low, 1e-12), random.uniform(0, 0.5, DIRECTIONS)))

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """One Hilbert number for each vector and ordering."""
        top = (1 << BITS) - 1
        return np.stack([hilbert_numbers((np.clip((vectors @ d - low) / width, 0, 1) * 0.5 + shift) * top, BITS) for d, low, width, shift in self.maps], 1)


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(values), -1)


def _usable(vector: Column) -> Column:
    """No null or non-finite component, and one that is not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def nearest_in(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, count: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(query id, ids, distances) of the nearest vectors with another id, ties by smaller id."""
    squares = (vectors * vectors).sum(1)
    for low in range(0, len(queries), 256):
        block = queries[low : low + 256]
        rough = (block * block).sum(1)[:, None] + squares - 2 * block @ vectors.T
        for query, name, distance in zip(block, query_ids[low:], rough, strict=False):
            distance[ids == name] = np.inf
            limit = np.partition(distance, count - 1)[count - 1] if len(distance) > count else np.inf
            slack = 1e-9 * (1 + float(query @ query))
            near = np.flatnonzero((distance <= limit + slack) & (distance < np.inf))
            exact = np.sqrt(((vectors[near] - query) ** 2).sum(1))
            order = np.lexsort((ids[near], exact))[:count]
            yield int(name), ids[near][order], exact[order]


def nearest_vectors(vectors: DataFrame, queries: DataFrame, count: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score): the nearest rows of vectors to each row of queries.

    Both have vec_id and embedding.  score is the Euclidean distance; ties go to the smaller id, and
    a query's own id is no candidate.  Vectors that are null, zero, of another length than most, or
    hold null or non-finite components take no part, nor do null ids.  Of equal vectors only the
    count + 1 smallest ids can be among the nearest, so the others are not indexed; they can still
    be queries.  An empty table gives no rows.
    """
    bounded_batches(vectors.sparkSession)
    schema = "query_id long, rank int, vec_id long, score double"
    proper = lambda df: df.select(F.col("vec_id").cast("long"), "embedding").where(F.col("vec_id").isNotNull() & _usable(F.col("embedding"))).distinct()
    vectors, queries = proper(vectors), proper(queries)
    width = vectors.agg(F.mode(F.size("embedding"))).first()[0]
    if width is None:
        return vectors.sparkSession.createDataFrame([], schema)
    vectors, queries = (df.where(F.size("embedding") == width) for df in (vectors, queries))
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    vectors = vectors.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= count + 1).drop("copy")
    sample = np.array([r[0] for r in vectors.select("embedding").limit(SAMPLE_ROWS).collect()], np.float64)
    orderings = Orderings(sample)
    keyed = lambda df: append_columns(df, [StructField("keys", ArrayType(LongType()))], lambda b: [pa.array(list(orderings.keys(_matrix(b.column("embedding")))), pa.list_(pa.int64()))])
    indexed = stored(keyed(vectors), "curve-keys")
    ranges = max(1, math.ceil(indexed.count() / RANGE_ROWS))
    reach = window_reach(ranges)
    shares = [i / ranges for i in range(1, ranges)]
    limits = indexed.agg(*(F.percentile_approx(F.col("keys")[c], shares, 20 * ranges) for c in range(CURVES))).first() if shares else [[]] * CURVES
    limits = [np.array(x, np.int64) for x in limits]

    def place(batch: pa.RecordBatch) -> list[pa.Array]:
        keys = _matrix_of_keys(batch.column("keys"))
        return [pa.array(list(np.stack([np.searchsorted(limits[c], keys[:, c], "right") for c in range(CURVES)], 1)), pa.list_(pa.int64()))]

    placed = lambda df: append_columns(df, [StructField("places", ArrayType(LongType()))], place, keep=["vec_id", "embedding"]).select("vec_id", "embedding", F.posexplode("places").alias("curve", "place"))
    low = F.greatest(F.lit(0), F.least(F.col("place") - reach, F.lit(ranges - 1 - 2 * reach)))
    asked = placed(keyed(queries)).select("vec_id", "embedding", "curve", F.explode(F.sequence(low, F.least(low + 2 * reach, F.lit(ranges - 1)))).alias("place"))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if left.num_rows and right.num_rows:
            found = list(nearest_in(_matrix(left["embedding"]), left["vec_id"].to_numpy(), _matrix(right["embedding"]), right["vec_id"].to_numpy(), count))
        join = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
        names = np.repeat([f[0] for f in found], [len(f[1]) for f in found]).astype(np.int64)
        return pa.table({"query_id": names, "vec_id": join([f[1] for f in found], np.int64), "score": join([f[2] for f in found], np.float64)})

    found = asked.groupBy("curve", "place").cogroup(placed(indexed).groupBy("curve", "place")).applyInArrow(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    merged = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score")).withColumn("rank", F.row_number().over(best))
    return merged.where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def _matrix_of_keys(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), CURVES)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings to every hundredth one."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"))
