from collections import Counter

from pyspark.sql import functions as F

from moodstream.operators.language import language_model, predict_language
from moodstream.plans import archive as P


def test_held_out_accuracy(spark, sf001):
    rows = P.language_id_model(spark, sf001).collect()
    ids = {r.doc_id for r in rows}
    assert ids and all(i % 5 == 0 for i in ids)
    total, right = Counter(), Counter()
    for r in rows:
        total[r.lang] += 1
        right[r.lang] += r.lang == r.predicted
    assert sum(right.values()) >= 0.9 * sum(total.values())
    assert all(right[k] >= 0.8 * total[k] for k in total)


def test_case_and_whitespace_do_not_change_predictions(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    model = language_model(docs.where(F.col("doc_id") % 5 != 0).select("text", "lang"))
    test = docs.where(F.col("doc_id") % 5 == 0).select("doc_id", "text")
    plain = {r.doc_id: r.predicted for r in predict_language(model, test).collect()}
    shouty = test.withColumn("text", F.concat(F.lit("  \t"), F.upper("text"), F.lit(" \n")))
    assert {r.doc_id: r.predicted for r in predict_language(model, shouty).collect()} == plain


def test_model_is_stored_and_every_comment_tagged(spark, sf001):
    from pyspark.ml import PipelineModel

    from moodstream.session import job_dir
    from moodstream.tables import table_path
    P.language_id_model(spark, sf001).count()
    out = job_dir(spark, "language_id_model", table_path(sf001, "documents"))
    tagged = spark.read.parquet(f"{out}/comment_languages")
    archive = spark.read.parquet(f"{sf001}/comment_archive.parquet")
    assert tagged.count() == archive.count()
    assert tagged.where(F.col("lang").isNull()).count() == 0
    model = PipelineModel.load(f"{out}/model")
    assert len(model.stages) == 5
