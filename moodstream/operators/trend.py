"""Exponentially smoothed sentiment over count windows, time windows and whole groups.

The smoothing is the ordered fold ``e1 = x1, ei = (1 - alpha) * e(i-1) + alpha * xi``.
Its closed form needs only each row's distance ``j`` from the last row of its window:

    e_n = sum over rows of alpha * (1 - alpha)^j * x  +  (1 - alpha)^n * x_first

so a window is one grouped aggregation (partial sums per task, then a merge) and never
has to be gathered into one list.  Weights of distant rows underflow to zero, as their
contribution to the fold does.  The result is clamped to the window's [min, max], which
the fold, a convex combination, never leaves; constant input therefore gives that value.
Shares divide each smoothed value by the sum of the three, NULL when the sum is 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodstream.operators.sequence import ordered_index

SHARES = ("neg", "neu", "pos")
ARRIVAL_ORDER = ("msg_ts", "topic_partition", "msg_offset")


def _smoothed(x: str, alpha: float, j: Column) -> list[Column]:
    """Aggregates for one value: weighted sum, first value, min and max."""
    keep = 1.0 - alpha
    return [
        F.sum(F.lit(alpha) * F.pow(F.lit(keep), j) * F.col(x)).alias(f"_s_{x}"),
        F.max_by(F.col(x), j).alias(f"_f_{x}"),
        F.min(x).alias(f"_lo_{x}"),
        F.max(x).alias(f"_hi_{x}"),
    ]


def _finish(x: str, alpha: float, rows: Column) -> Column:
    keep = 1.0 - alpha
    e = F.col(f"_s_{x}") + F.pow(F.lit(keep), rows) * F.col(f"_f_{x}")
    return F.least(F.greatest(e, F.col(f"_lo_{x}")), F.col(f"_hi_{x}"))


def smooth_groups(indexed: DataFrame, groups: Sequence[str], j: str, values: Sequence[str], alpha: float,
                  extra: Sequence[Column] = ()) -> DataFrame:
    """Fold ``values`` per group, given each row's distance ``j`` from the group's last
    row.  Returns ``groups..., rows, values...`` and the ``extra`` aggregates."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for x in values:
        aggs += _smoothed(x, alpha, F.col(j))
    out = indexed.groupBy(*groups).agg(*aggs, *extra)
    extra_names = [c for c in out.columns if c not in set(groups) | {"rows"} and not c.startswith("_")]
    done = [F.col(g) for g in groups] + [F.col("rows")]
    done += [_finish(x, alpha, F.col("rows")).alias(x) for x in values]
    return out.select(*done, *extra_names)


def normalize(df: DataFrame, cols: Sequence[str] = SHARES) -> DataFrame:
    """Divide each of ``cols`` by their sum; all NULL when the sum is 0."""
    total = sum((F.col(c) for c in cols[1:]), F.col(cols[0]))
    return df.select(*[F.try_divide(F.col(c), total).alias(c) if c in cols else F.col(c) for c in df.columns])


def count_window_trend(points: DataFrame, n: int = 100, keys: Sequence[str] = (), order: Sequence[str] = ARRIVAL_ORDER,
                       alpha: float = 0.05, label: str = "label") -> DataFrame:
    """One smoothed, normalised point per ``n`` consecutive rows (per key) in ``order``.

    ``points`` holds ``keys..., order..., label, neg, neu, pos``.  Windows count from 0;
    a trailing partial window gives no row.  ``label`` is the window's last row's.
    Returns ``keys..., window_id, label, neg, neu, pos``.
    """
    idx = ordered_index(points, order, keys)
    idx = idx.withColumn("window_id", F.floor(F.col("_idx") / n).cast("bigint")).withColumn(
        "_j", (F.lit(n - 1) - F.col("_idx") % n).cast("int"))
    smoothed = smooth_groups(idx, [*keys, "window_id"], "_j", SHARES, alpha,
                             extra=[F.min_by(F.col(label), F.col("_j")).alias("label")])
    full = smoothed.where(F.col("rows") == n)
    return normalize(full.select(*keys, "window_id", "label", *SHARES))


def time_window_trend(points: DataFrame, time_col: str, seconds: int, order: Sequence[str] = ARRIVAL_ORDER,
                      alpha: float = 0.05, label: str = "label") -> DataFrame:
    """One smoothed, normalised point per tumbling window of ``seconds`` on ``time_col``.

    ``window_id`` is the window start in epoch seconds; ``label`` the last row's.
    """
    start = (F.floor(F.unix_micros(F.col(time_col)) / (seconds * 1_000_000)) * seconds).cast("bigint")
    keyed = points.withColumn("window_id", start)
    idx = ordered_index(keyed, order, ["window_id"], descending=True, name="_j")
    smoothed = smooth_groups(idx, ["window_id"], "_j", SHARES, alpha,
                             extra=[F.min_by(F.col(label), F.col("_j")).alias("label")])
    return normalize(smoothed.select("window_id", "label", *SHARES))


def group_ewma(points: DataFrame, keys: Sequence[str], order: Sequence[str] = ARRIVAL_ORDER, alpha: float = 0.05,
               values: Sequence[str] = SHARES, label: str = "label") -> DataFrame:
    """The fold over each group's whole history: ``keys..., rows, label, values...``
    (unnormalised; ``label`` is the last row's)."""
    idx = ordered_index(points, order, keys, descending=True, name="_j")
    smoothed = smooth_groups(idx, keys, "_j", values, alpha, extra=[F.min_by(F.col(label), F.col("_j")).alias("label")])
    return smoothed.select(*keys, "rows", "label", *values)
