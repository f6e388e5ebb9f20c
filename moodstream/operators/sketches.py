"""Bounded-memory heavy hitters: mergeable Misra-Gries summaries.

A summary keeps at most ``k`` counters.  Merging two summaries adds their counters and,
if more than ``k`` remain, subtracts the (k+1)-th largest value from all of them and
keeps ``k`` of those that do not fall below zero, so ties never empty a summary.  Each counter then underestimates its item's
count by at most ``n / (k + 1)`` where ``n`` is the number of items summarised, and an
item without a counter occurred at most that often.  Summaries of disjoint parts of
the data can be summed per item and keep the bound with ``n`` the total.

Every task folds its words into one summary, one Arrow batch at a time (each batch is
exactly counted with pandas, then merged), so task memory is ``k`` counters plus one
batch, whatever the data size.  The per-task summaries are then summed by a small
``groupBy``.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Ship the task function to Python workers by value; it needs only pandas.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _shrink(counts: pd.Series, k: int) -> pd.Series:
    if len(counts) <= k:
        return counts
    cut = counts.nlargest(k + 1).iloc[-1]
    return counts.nlargest(k) - cut


def misra_gries(k: int, col: str = "word"):
    """A ``mapInPandas`` function emitting one task's summary as ``item, count`` rows."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        for batch in batches:
            counts = batch[col].value_counts()
            summary = _shrink(summary.add(counts, fill_value=0).astype("int64"), k)
        yield pd.DataFrame({"item": summary.index.astype(str), "count": summary.values.astype("int64")})

    return run


def heavy_hitters(words: DataFrame, col: str = "word", eps: float = 0.001) -> DataFrame:
    """Estimated counts ``item, est_count`` of the frequent values of ``col``; each
    estimate is low by at most ``eps`` times the number of rows."""
    k = math.ceil(1 / eps)
    parts = words.select(col).mapInPandas(misra_gries(k, col), "item string, count long")
    return parts.groupBy("item").agg(F.sum("count").cast("bigint").alias("est_count"))
