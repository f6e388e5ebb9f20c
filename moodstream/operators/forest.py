"""Trees given by each node's parent: root, depth and number of nodes below, in few rounds.

A plain walk needs one round for every level.  Here every node points to its ancestor at distance 1, 2, 4, ...
(pointer doubling), so a chain of 10,000 takes 14 rounds.  In the round for distance d a node hands its ancestor there the
number of nodes it knows of within distance d below itself.  Only nodes that still have an ancestor so far up go on, which
in real discussions are few after three rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodstream.session import checkpoint_root


def place_in_trees(nodes: DataFrame) -> DataFrame:
    """``id, root_id, depth, descendants`` for ``nodes`` with a unique ``id`` and the ``parent`` that each hangs from.

    A node whose parent is null or not among the ids is a root, with depth 1.  Nodes on a circle, or below one, have no
    root and give no row.
    """
    checkpoint_root(nodes.sparkSession)
    parents = nodes.select(F.col("id").alias("parent"))
    active = nodes.select("id", "parent").join(parents, "parent", "left_semi")
    roots = nodes.select("id", F.col("id").alias("top"), F.lit(0).alias("steps")).join(active.select("id"), "id", "left_anti")
    # top is the highest ancestor known so far, steps its distance; size counts the node and those known below it.
    active = active.select("id", F.col("parent").alias("up"), F.col("id").alias("top"), F.lit(0).alias("steps"), F.lit(1).cast("bigint").alias("size"))
    active, done = active.checkpoint(), roots.checkpoint()
    gained = None
    distance, left, before = 1, active.count(), None
    while left and left != before:
        gain = active.groupBy(F.col("up").alias("id")).agg(F.sum("size").alias("gain")).checkpoint()
        gained = gain if gained is None else gained.unionByName(gain)
        above = active.select("id", "up", "top", "steps").unionByName(done.withColumn("up", F.lit(None).cast("string")))
        above = above.select(F.col("id").alias("up"), F.col("up").alias("next"), F.col("top").alias("next_top"), F.col("steps").alias("more"))
        moved = active.join(above, "up").join(gain, "id", "left").select(
            "id", F.col("next").alias("up"), F.col("next_top").alias("top"), (F.col("more") + distance).alias("steps"),
            (F.col("size") + F.coalesce("gain", F.lit(0))).alias("size")).checkpoint()
        done = done.unionByName(moved.where("up is null").select("id", "top", "steps"))
        active = moved.where("up is not null")
        before, left = left, active.count()
        distance *= 2
    placed = done.select("id", F.col("top").alias("root_id"), (F.col("steps") + 1).cast("int").alias("depth"))
    if gained is None:
        return placed.withColumn("descendants", F.lit(0).cast("bigint"))
    below = gained.groupBy("id").agg(F.sum("gain").alias("descendants"))
    return placed.join(below, "id", "left").fillna(0, ["descendants"])
