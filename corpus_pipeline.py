"""Clean a document corpus and pack it for training, in five stages.

Every stage is a function of (spark, documents so far, folder of the other tables).  All but the
last return documents with the columns they got.  run writes each stage's result as Parquet in the
shared checkpoint folder, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodstream.llm.decontamination import mark_contamination
from moodstream.llm.near_duplicates import near_duplicate_components, row_key
from moodstream.llm.packing import pack_documents
from moodstream.llm.repeated_passages import remove_repeated_passages
from moodstream.llm.rows import read_table, stored
from moodstream.llm.subwords import tokenizer_file
from moodstream.llm.toxicity import learn_toxicity, score_toxicity, training_labels


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the clause grammar does not find toxic."""
    model = learn_toxicity(docs, training_labels(read_table(spark, sf_dir, "labels")))
    return score_toxicity(docs, model).where("predicted = 0").select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group, and once if its row repeats."""
    spare = near_duplicate_components(docs).where("doc_id is distinct from component_id").select("row").distinct()
    kept = docs.withColumn("row", row_key()).join(spare, "row", "left_anti")
    return kept.withColumn("copy", F.row_number().over(Window.partitionBy("row").orderBy("row"))).where("copy = 1").select(docs.columns)


def readable(kept: Column) -> Column:
    """The whole characters of bytes from which passages were cut.

    Spark marks the halves of cut characters with a replacement character.  Those that the text had itself are written
    as a null character and a letter meanwhile, and so are its null characters.
    """
    text = F.replace(F.replace(kept.cast("string"), F.lit("\0"), F.lit("\0N")), F.lit("\ufffd"), F.lit("\0F"))
    whole = F.replace(F.make_valid_utf8(text), F.lit("\ufffd"), F.lit(""))
    return F.replace(F.replace(whole, F.lit("\0F"), F.lit("\ufffd")), F.lit("\0N"), F.lit("\0"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one holds; characters cut in half go too."""
    cut = remove_repeated_passages(docs).withColumn("text", F.when(F.col("n_removed") > 0, readable(F.col("kept"))).otherwise(F.col("text")))
    return cut.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which benchmark passages do not make up a twentieth or more."""
    return mark_contamination(docs, read_table(spark, sf_dir, "benchmark")).where("not contaminated").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents in training sequences."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed training sequences of the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
