from moodstream.operators.filters import filter_community, filter_keywords, filter_language, filter_numeric_time


def test_filters(spark):
    df = spark.createDataFrame(
        [("en", "#Bitcoin up", "t5_a", "123"), ("EN", "library", "t5_b", ""), ("en-gb", "BITCOIN!", "t5_a", "-1"),
         (None, "btc2 bitcoins", None, "123.0"), ("en", None, "T5_A", "123\n")],
        "lang string, text string, subreddit_id string, created_utc string")
    assert filter_language(df).count() == 2
    assert sorted(r.text for r in filter_keywords(df, ["bitcoin", "libra"]).collect()) == ["#Bitcoin up", "BITCOIN!"]
    assert filter_community(df, ["t5_a"]).count() == 2 and filter_community(df, []).count() == 0
    assert sorted(r.created_utc for r in filter_numeric_time(df).collect()) == ["", "123"]
