"""Lexicon-and-rule sentiment scoring (VADER-style) as a distributed table job.

Each text is split on whitespace; one-character tokens are dropped and outer ASCII
punctuation is trimmed unless the raw token is itself a lexicon entry (emoticons).
Token valences come from a broadcast join with the lexicon, rule words from a broadcast
join with the modifier table, and the context rules look back up to three tokens with
``lag`` over a window per message:

* an all-capitals lexicon word in mixed-case text gains ``caps_boost`` in magnitude;
* a degree adverb 1, 2 or 3 tokens earlier moves the magnitude by its weight times
  1, 0.95 or 0.9; degree adverbs themselves score 0;
* each negator among the three preceding tokens multiplies the valence by its weight;
* valences before the first contrast word are multiplied by ``before_contrast`` and
  those after it by the contrast word's weight.

Then ``s`` is the sum of valences moved away from zero by the emphasis of '!' (at most
four) and '?' marks, ``compound = s / sqrt(s^2 + alpha)`` to 4 places; positive,
negative and neutral mass give the three shares, to 3 places.  Texts without tokens
score four zeros.  The constants are parameters; the scores are VADER-style, not
guaranteed equal to any other implementation's.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodstream.functions.text import ASCII_PUNCT


@dataclass(frozen=True)
class Rules:
    caps_boost: float = 0.733
    distance_factors: tuple[float, float, float] = (1.0, 0.95, 0.9)
    before_contrast: float = 0.5
    exclaim_weight: float = 0.292
    exclaim_max: int = 4
    question_weight: float = 0.18
    question_max_weight: float = 0.96
    alpha: float = 15.0


def _sign(x: Column) -> Column:
    return F.signum(x)


def _count_char(text: Column, ch: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(ch), F.lit("")))


def score_text(df: DataFrame, text_col: str, keys: Sequence[str], lexicon: DataFrame, modifiers: DataFrame,
               rules: Rules = Rules()) -> DataFrame:
    """Score ``text_col`` of each row: ``keys..., neg, neu, pos, compound``.

    ``keys`` must identify rows.  ``lexicon`` has ``token, valence``; ``modifiers`` has
    ``word, kind, weight`` with kinds ``increment``, ``decrement``, ``negator`` and
    ``contrast``.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    toks = F.filter(F.split(F.trim(text), r"\s+"), lambda t: F.length(t) > 1)
    base = df.select(*keys, toks.alias("_toks"), _count_char(text, "!").alias("_excl"), _count_char(text, "?").alias("_ques"))
    # Each text moves once, before it is split, instead of every token with its joined columns.
    base = base.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
    exploded = base.select(*keys, "_excl", "_ques", F.posexplode_outer("_toks").alias("pos", "raw"))

    lex = (lexicon.select(F.lower("token").alias("_lt"), F.col("valence").alias("_lv"))
                             .groupBy("_lt").agg(F.max("_lv").alias("_lv")))
    mods = (modifiers.select(F.lower("word").alias("_mw"), "kind", "weight")
                              .groupBy("_mw").agg(F.min("kind").alias("kind"), F.min("weight").alias("weight")))
    raw_lower = F.lower("raw")
    stripped = F.lower(F.regexp_replace("raw", f"^[{ASCII_PUNCT}]+|[{ASCII_PUNCT}]+$", ""))
    t = exploded.withColumn("_rl", raw_lower).withColumn("_sl", stripped)
    t = t.join(lex.withColumnRenamed("_lt", "_rl").withColumnRenamed("_lv", "_v_raw"), "_rl", "left")
    t = t.withColumn("word", F.when(F.col("_v_raw").isNotNull(), F.col("_rl")).otherwise(
        F.when(F.col("_sl") != "", F.col("_sl")).otherwise(F.col("_rl"))))
    t = t.join(lex.withColumnRenamed("_lt", "word").withColumnRenamed("_lv", "_v_word"), "word", "left")
    t = t.join(mods.withColumnRenamed("_mw", "word"), "word", "left")
    is_caps = (F.upper("raw") == F.col("raw")) & (F.lower("raw") != F.col("raw"))
    t = t.withColumn("_caps", is_caps)

    # All window columns in one projection: one sort by (message, position) serves both
    # the whole-message aggregates and the look-back of three tokens.
    ordered = Window.partitionBy(*keys).orderBy("pos")
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    real = F.col("raw").isNotNull()
    context = [
        F.count(F.when(real, 1)).over(whole).alias("_n"),
        F.count(F.when(real & F.col("_caps"), 1)).over(whole).alias("_ncaps"),
        F.min(F.when(F.col("kind") == "contrast", F.col("pos"))).over(whole).alias("_but"),
        F.max(F.when(F.col("kind") == "contrast", F.col("weight"))).over(whole).alias("_but_w"),
    ]
    for d in (1, 2, 3):
        context += [F.lag("kind", d).over(ordered).alias(f"_k{d}"), F.lag("weight", d).over(ordered).alias(f"_w{d}")]
    t = t.select("*", *context)

    # Each rule reads the previous rule's column, so no step re-inlines the ones before it.
    v = F.col("_v")
    t = t.withColumn("_v", F.when(F.col("kind").isin("increment", "decrement"), F.lit(0.0))
                     .otherwise(F.coalesce(F.col("_v_word"), F.lit(0.0))))
    mixed = (F.col("_ncaps") > 0) & (F.col("_ncaps") < F.col("_n"))
    t = t.withColumn("_v", F.when((v != 0) & F.col("_caps") & mixed, v + _sign(v) * rules.caps_boost).otherwise(v))
    boost = F.lit(0.0)
    for d, factor in zip((1, 2, 3), rules.distance_factors):
        booster = F.col(f"_k{d}").isin("increment", "decrement")
        boost = boost + F.when(booster, F.col(f"_w{d}") * factor).otherwise(F.lit(0.0))
    t = t.withColumn("_v", F.when(v != 0, v + _sign(v) * boost).otherwise(v))
    flips = F.lit(1.0)
    for d in (1, 2, 3):
        flips = flips * F.when(F.col(f"_k{d}") == "negator", F.col(f"_w{d}")).otherwise(F.lit(1.0))
    t = t.withColumn("_v", v * flips)
    contrast = (F.when(F.col("_but").isNull(), F.lit(1.0))
                .when(F.col("pos") < F.col("_but"), F.lit(rules.before_contrast))
                .when(F.col("pos") > F.col("_but"), F.col("_but_w"))
                .otherwise(F.lit(1.0)))
    t = t.withColumn("_v", F.when(real, v * contrast))

    agg = t.groupBy(*keys).agg(
        F.sum("_v").alias("_s"),
        F.sum(F.when(F.col("_v") > 0, F.col("_v") + 1)).alias("_p"),
        F.sum(F.when(F.col("_v") < 0, 1 - F.col("_v"))).alias("_m"),
        F.count(F.when(F.col("_v") == 0, 1)).alias("_z"),
        F.count(F.when(real, 1)).alias("_tokens"),
        F.first("_excl").alias("_excl"), F.first("_ques").alias("_ques"))
    q = F.col("_ques")
    emphasis = (F.least(F.col("_excl"), F.lit(rules.exclaim_max)) * rules.exclaim_weight
                + F.when(q > 3, F.lit(rules.question_max_weight)).when(q > 1, q * rules.question_weight).otherwise(F.lit(0.0)))
    s = F.coalesce(F.col("_s"), F.lit(0.0))
    s = s + _sign(s) * emphasis
    compound = F.round(F.least(F.greatest(s / F.sqrt(s * s + rules.alpha), F.lit(-1.0)), F.lit(1.0)), 4)
    p, m = F.coalesce(F.col("_p"), F.lit(0.0)), F.coalesce(F.col("_m"), F.lit(0.0))
    p2 = F.when(p > m, p + emphasis).otherwise(p)
    m2 = F.when(m > p, m + emphasis).otherwise(m)
    total = p2 + m2 + F.col("_z")

    def share(x: Column) -> Column:
        return F.coalesce(F.round(F.try_divide(x, total), 3), F.lit(0.0))

    return agg.select(*keys, share(m2).alias("neg"), share(F.col("_z").cast("double")).alias("neu"),
                      share(p2).alias("pos"), F.when(F.col("_tokens") > 0, compound).otherwise(F.lit(0.0)).alias("compound"))


def attach_sentiment(records: DataFrame, scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Records with a nested ``sentiment`` struct of the four scores."""
    nested = scores.select(*keys, F.struct("neg", "neu", "pos", "compound").alias("sentiment"))
    return records.join(nested, list(keys), "left")
