"""Standing of people who vote for each other: a vote counts for more if its voter has a high standing.

Everyone starts a walk with equal chance; it follows a random vote of whoever it is at with chance FOLLOW, and else begins
again anywhere, as it does at people who cast no vote.  Standing is the share of time that the walk spends at each.  Beginning
again is equal for all, so it only scales the result: steps add up plain weights, and one division at the end makes them shares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodstream.session import checkpoint_root

FOLLOW = 0.85
#: Weights are final once a step adds less than this share to their total.
TOLERANCE = 1e-10
#: Steps between two checkpoints.
_STEPS = 8


def standing(people: DataFrame, votes: DataFrame) -> DataFrame:
    """``name, standing`` for ``people`` with a unique ``name``; ``votes`` has a ``voter``, a ``name`` and ``votes``, how many.

    Voters and names must be among the people, and each pair of them comes once.  Standings add up to 1.
    """
    checkpoint_root(people.sparkSession)
    cast = votes.groupBy("voter").agg(F.sum("votes").alias("cast"))
    shares = votes.join(cast, "voter").select("voter", "name", (FOLLOW * F.col("votes") / F.col("cast")).alias("share")).checkpoint()
    start = people.select("name", F.lit(1.0).alias("weight"), F.lit(0.0).alias("added")).checkpoint()
    weights = start.withColumn("added", F.col("weight"))
    while True:
        for _ in range(_STEPS):
            passed = weights.withColumnRenamed("name", "voter").join(shares, "voter")
            passed = passed.select("name", *((F.col(c) * F.col("share")).alias(c) for c in ("weight", "added")))
            weights = start.unionByName(passed).groupBy("name").agg(F.sum("weight").alias("weight"), F.sum("added").alias("added"))
        weights = weights.checkpoint()
        total, added = weights.agg(F.sum("weight"), F.sum("added")).first()
        if not total or added <= TOLERANCE * total:
            return weights.select("name", (F.col("weight") / F.lit(total)).alias("standing"))
