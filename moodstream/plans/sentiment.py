"""Table-scoring sentiment job over scored comment bodies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodstream.operators.sentiment import score_text
from moodstream.plans.inputs import scored_comments
from moodstream.tables import load

KEY = ("topic_partition", "msg_offset")


def score_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Our lexicon-and-rule scores for each valid scored comment's body:
    ``topic_partition, msg_offset, id, neg, neu, pos, compound``."""
    comments = scored_comments(spark, root).select(*KEY, "id", "body")
    # The id rides along as a key, so the scores need no join back to the messages.
    return score_text(comments, "body", [*KEY, "id"], load(spark, root, "lexicon"), load(spark, root, "modifier_words"))


def score_agreement(spark: SparkSession, root: str) -> DataFrame:
    """How far the lexicon scorer is from the upstream scorer, per scored topic:
    ``topic, messages, neg_mae, neu_mae, pos_mae, compound_mae, sign_agreement``."""
    from pyspark.sql import functions as F

    from moodstream.functions import messages as M

    lexicon, mods = load(spark, root, "lexicon"), load(spark, root, "modifier_words")
    parts = []
    for topic, text in ((M.COMMENTS_SCORED, "body"), (M.TWEETS_SCORED, "text")):
        recs = M.valid_records(load(spark, root, "scored_messages"), topic).select(
            *KEY, F.col(text).alias("text"), *[F.col(k).alias(f"up_{k}") for k in M.SENTIMENT_FIELDS])
        ours = score_text(recs, "text", KEY, lexicon, mods)
        parts.append(recs.join(ours, list(KEY)).withColumn("topic", F.lit(topic)))
    both = parts[0].unionByName(parts[1])
    return both.groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"),
        *[F.avg(F.abs(F.col(k) - F.col(f"up_{k}"))).alias(f"{k}_mae") for k in M.SENTIMENT_FIELDS],
        F.avg((F.signum("compound") == F.signum("up_compound")).cast("double")).alias("sign_agreement"))
