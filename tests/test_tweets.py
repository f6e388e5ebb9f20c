from pyspark.sql import functions as F

import datetime as dt
import json
import re
from collections import defaultdict

from moodstream.plans import monitoring
from moodstream.plans import tweets as P
from moodstream.sources.topics import TOPIC_SCHEMA
from tests import brute

TERMS = {"croptocurrency", "bitcoin", "ethereum", "ripple", "litecoin", "tether", "libra", "monero"}


def test_keyword_mention_counts_match_brute_force(spark, sf001):
    groups = defaultdict(list)
    for r in brute.valid(sf001, "scored_messages", "tweets.scored"):
        if r["rec"]["lang"] != "en":
            continue
        day = r["msg_ts"].replace(tzinfo=dt.timezone.utc).date()
        for term in set(re.findall(r"[a-z0-9]+", (r["rec"]["text"] or "").lower())) & TERMS:
            groups[(term, day)].append(brute.shares(r["rec"])[3])
    got = {(r.term, r.day): (r.tweets, r.compound) for r in P.keyword_mention_counts(spark, sf001).collect()}
    assert got.keys() == groups.keys() and groups
    assert all(got[k][0] == len(v) and abs(got[k][1] - sum(v) / len(v)) < 1e-12 for k, v in groups.items())


def test_top_influential_order(spark, sf001):
    top = P.top_influential_tweets(spark, sf001, k=10).collect()
    scores = sorted(((-r.influence, r.id_str) for r in P.influence_score(spark, sf001).collect()))[:10]
    assert [r.id_str for r in top] == [s[1] for s in scores]
    assert [r.rank for r in top] == list(range(1, 11))


def test_keyword_tweet_word_counts_match_brute_force(spark, sf001):
    from collections import Counter

    from moodstream.plans import words as PW
    stops = brute.stop_set(sf001)
    want = Counter()
    for r in brute.valid(sf001, "scored_messages", "tweets.scored"):
        text = r["rec"]["text"] or ""
        if r["rec"]["lang"] == "en" and set(re.findall(r"[a-z0-9]+", text.lower())) & TERMS:
            want.update(brute.kept_words(text, stops))
    got = {r.word: r["count"] for r in PW.keyword_tweet_word_counts(spark, sf001).collect()}
    assert got == dict(want) and want


def test_words_are_cut_before_lower_case(spark):
    from moodstream.functions.text import alnum_words
    row = spark.createDataFrame([("Bitcoin\u0130 ETH2",)], "t string").select(alnum_words(F.col("t")).alias("w")).first()
    assert row.w == ["bitcoin", "eth2"]


def test_tweet_lines_keep_their_json_types(spark, tmp_path):
    # Tweet lines made up for the test: counts and ids written as the wrong type, and lines that are not one object.
    full = {"id_str": "1", "favorite_count": 2, "retweet_count": 1, "user": {"followers_count": 10}}
    lines = [full, {**full, "id_str": "2", "user": {"followers_count": "55"}}, {**full, "id_str": 3}, {**full, "id_str": "4", "favorite_count": None}]
    lines = [json.dumps(x) for x in lines] + [json.dumps({**full, "id_str": "5"}) * 2, json.dumps({**full, "id_str": "6"}).replace('"', "'")]
    spark.createDataFrame([("f", i, x) for i, x in enumerate(lines)], "file_path string, line_no bigint, line string").write.parquet(f"{tmp_path}/tweet_lines.parquet")
    keys = ["created_at", "quote_count", "reply_count", "geo", "coordinates", "timestamp_ms", "lang", "text", "retweet_count", "favorite_count"]
    messages = [("tweets.scored", 0, i, None, None, json.dumps({**dict.fromkeys(keys, ""), "id_str": str(i), "sentiment": {"compound": 0.5}}).encode()) for i in range(7)]
    spark.createDataFrame(messages, TOPIC_SCHEMA).write.parquet(f"{tmp_path}/scored_messages.parquet")
    got = {r.id_str: (r.followers, r.likes, r.influence) for r in P.influence_score(spark, str(tmp_path)).collect()}
    assert got == {"1": (10, 2, 30.0), "2": (0, 2, 0.0), "4": (10, 0, 10.0)}
    assert {r.id_str for r in monitoring.dedupe_tweet_archive(spark, str(tmp_path)).collect()} == {"1", "2", "4"}
