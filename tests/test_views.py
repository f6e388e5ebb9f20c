from moodstream.plans import words as PW
from moodstream.plans.views import register_views


def test_sql_over_views_matches_jobs(spark, sf001):
    register_views(spark, sf001)
    n = spark.sql("SELECT count(*) FROM scored_comments").first()[0]
    assert n == PW.vocabulary_size(spark, sf001).first().messages
    en = spark.sql("SELECT count(*) FROM scored_tweets WHERE lang = 'en'").first()[0]
    assert en > 0
