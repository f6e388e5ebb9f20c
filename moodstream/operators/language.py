"""English detection for untagged text: a function-word share rule and a learned model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodstream.functions.text import ASCII_PUNCT

# Common English function words whose share marks a text as English.
FUNCTION_WORDS = (
    "the a an and or but is are was were be been to of in on at for with from by as that this it its "
    "not no i you he she we they my your me what if so just will can do have has"
).split()


# Outer punctuation of whitespace-separated tokens: at the text's ends or next to whitespace.
_OUTER_PUNCT = rf"(?:\A|(?<=\s))[{ASCII_PUNCT}]+|[{ASCII_PUNCT}]+(?=\s|\z)"


def function_word_counts(text: Column) -> Column:
    """A struct with the number of tokens (``n``) and of function words among them (``h``).

    Tokens are the lower-cased text split on runs of ASCII whitespace with outer ASCII
    punctuation removed (stripped from the whole text at once).  One ``aggregate`` pass
    over the tokens counts both numbers, so the token array is built once per row.
    """
    clean = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), _OUTER_PUNCT, "")
    toks = F.filter(F.split(clean, r"\s+"), lambda t: t != "")
    zero = F.struct(F.lit(0).alias("n"), F.lit(0).alias("h"))
    return F.aggregate(toks, zero, lambda acc, t: F.struct(
        (acc["n"] + 1).alias("n"), (acc["h"] + t.isin(FUNCTION_WORDS).cast("int")).alias("h")))


def flag_english(df: DataFrame, text_col: str, min_ratio: float = 0.15) -> DataFrame:
    """Add ``tokens``, ``ratio`` and ``english`` (a token and ratio >= min_ratio)."""
    # inline keeps the counts apart from what uses them; merged, they would be counted anew for every use.
    out = df.select("*", F.inline(F.array(function_word_counts(F.col(text_col)))).alias("tokens", "_hits"))
    out = out.withColumn("ratio", F.try_divide(F.col("_hits").cast("double"), F.col("tokens").cast("double"))).drop("_hits")
    return out.withColumn("english", (F.col("tokens") > 0) & F.coalesce(F.col("ratio") >= min_ratio, F.lit(False)))


def language_model(train: DataFrame, text_col: str = "text", label_col: str = "lang", num_features: int = 1 << 18,
                   smoothing: float = 0.5):
    """Fit a multinomial naive Bayes language identifier on lower-cased words.

    The tokenizer lower-cases and splits on whitespace runs, so case and surrounding
    whitespace never change a prediction.  Returns a fitted ``PipelineModel`` whose
    ``transform`` adds ``predicted`` (a training label).
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import NaiveBayes
    from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer

    labels = StringIndexer(inputCol=label_col, outputCol="_label").fit(train)
    stages = [
        labels,
        RegexTokenizer(inputCol=text_col, outputCol="_words", pattern=r"[\s\p{Punct}]+", toLowercase=True, minTokenLength=1),
        HashingTF(inputCol="_words", outputCol="_tf", numFeatures=num_features),
        NaiveBayes(featuresCol="_tf", labelCol="_label", predictionCol="_pred", modelType="multinomial", smoothing=smoothing),
        IndexToString(inputCol="_pred", outputCol="predicted", labels=labels.labels),
    ]
    return Pipeline(stages=stages).fit(train)


def predict_language(model, df: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``predicted`` to ``df`` (texts that are NULL are scored as empty)."""
    scored = model.stages[1:]
    from pyspark.ml import PipelineModel
    prepared = df.withColumn(text_col, F.coalesce(F.col(text_col), F.lit("")))
    out = PipelineModel(stages=scored).transform(prepared)
    return out.drop("_words", "_tf", "rawPrediction", "probability", "_pred")
