from collections import Counter

from pyspark.sql import functions as F

from moodstream.operators import words as W
from moodstream.plans import words as P
from tests import brute


def test_hand_worked_word_ranking(spark):
    # Comment bodies made up for the test.
    bodies = ["Bitcoin is GOOD", "bitcoin,  to the moon", "don't sell BTC2 bitcoin", "good\nnews café",
              "moon\tshot [deleted]", None]
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    stops = spark.createDataFrame([("is",), ("to",), (" The ",), ("",)], "word string")
    counts = W.word_counts(W.kept_words(df, "body", stops))
    got = {r.word: r["count"] for r in counts.collect()}
    assert got == {"bitcoin": 2, "good": 1, "moon": 1, "sell": 1}
    top = W.rank_buckets(W.top_k(counts, 30)).collect()
    assert [(r.rank, r.word, r.bucket) for r in top] == [(1, "bitcoin", 1), (2, "sell", 1), (3, "moon", 1), (4, "good", 2)]


def test_top_k_is_exact_and_ties_go_to_larger_word(spark):
    counts = spark.createDataFrame([("a", 3), ("b", 3), ("c", 1), ("d", 5)], "word string, count bigint")
    got = [(r.rank, r.word) for r in W.top_k(counts, 3).collect()]
    assert got == [(1, "d"), (2, "b"), (3, "a")]
    assert W.top_k(counts, 10).count() == 4


def test_comment_word_counts_match_brute_force(spark, any_root):
    stops = brute.stop_set(any_root)
    expected = Counter()
    for r in brute.valid(any_root, "scored_messages", "comments.scored"):
        expected.update(brute.kept_words(r["rec"]["body"], stops))
    got = {r.word: r["count"] for r in P.comment_word_counts(spark, any_root).collect()}
    assert got == dict(expected)
    top = P.top_words(spark, any_root).collect()
    want = sorted(expected.items(), key=lambda kv: (-kv[1], [-ord(c) for c in kv[0]]))[:30]
    assert [(r.word, r["count"]) for r in top] == want


def test_tokens_and_clean_tokens_match_brute_force(spark, any_root):
    stops = brute.stop_set(any_root)
    toks, clean = set(), set()
    for r in brute.valid(any_root, "scored_messages", "comments.scored"):
        pieces = [t for t in (r["rec"]["body"] or "").lower().split(" ") if t]
        for i, t in enumerate(pieces):
            toks.add((r["topic_partition"], r["msg_offset"], i, t))
            if brute.ALPHA.fullmatch(t) and t not in stops:
                clean.add((r["topic_partition"], r["msg_offset"], i, t))
    got = P.tokenize_comments(spark, any_root).collect()
    assert len(got) == len(toks) and set(map(tuple, got)) == toks
    assert set(map(tuple, P.clean_tokens(spark, any_root).collect())) == clean


def test_vocabulary_and_estimate(spark, sf001):
    exact = P.vocabulary_size(spark, sf001).first()
    counts = P.comment_word_counts(spark, sf001)
    assert exact.words == counts.count()
    assert exact.tokens == counts.agg(F.sum("count")).first()[0]
    est = P.approx_vocabulary_size(spark, sf001).first()
    assert est.tokens == exact.tokens
    assert abs(est.words_estimate - exact.words) <= 0.05 * exact.words


def test_document_top_words_counts(spark, sf001):
    stops = brute.stop_set(sf001)
    expected = Counter()
    for r in brute.rows(sf001, "documents"):
        if r["lang"] == "en":
            expected.update(brute.kept_words(r["text"], stops))
    got = P.document_top_words(spark, sf001).collect()
    assert len(got) == 30
    assert all(expected[r.word] == r["count"] for r in got)
    assert got[0]["count"] == max(expected.values())


def test_tweet_word_counts_only_english(spark, any_root):
    stops = brute.stop_set(any_root)
    expected = Counter()
    for r in brute.valid(any_root, "scored_messages", "tweets.scored"):
        if r["rec"]["lang"] == "en":
            expected.update(brute.kept_words(r["rec"]["text"], stops))
    got = {r.word: r["count"] for r in P.tweet_word_counts(spark, any_root).collect()}
    assert got == dict(expected)


def test_community_counts_sum_to_all_comment_counts(spark, sf001):
    per = P.community_word_counts(spark, sf001).groupBy("word").agg(F.sum("count").alias("c"))
    allc = P.comment_word_counts(spark, sf001)
    diff = per.join(allc, "word", "full").where(F.col("c").isNull() | F.col("count").isNull() | (F.col("c") != F.col("count")))
    assert diff.count() == 0


def test_words_by_length_keeps_every_word_in_order(spark):
    rows = [("2018-01-01 00:00:02", 0, 2, "bb a"), ("2018-01-01 00:00:01", 1, 1, "A  cc b"), ("2018-01-01 05:00:00", 0, 3, None)]
    df = spark.createDataFrame(rows, "ts string, topic_partition int, msg_offset bigint, body string").withColumn(
        "msg_ts", F.col("ts").cast("timestamp"))
    got = {r.length: (r["count"], r.words) for r in W.words_by_length(df, "body", ("msg_ts", "topic_partition", "msg_offset"), chunk_words=1).collect()}
    assert got == {1: (3, "A b a"), 2: (2, "cc bb")}


def test_words_by_length_orders_copies_and_missing_keys(spark):
    # Texts made up for the test.  Rows at the same place in the order take turns word by word; missing keys come first.
    rows = [(2, 1, "x yy zz"), (2, 1, "x yy zz"), (1, None, "late  b"), (None, 5, "first"), (3, 1, ""), (3, 2, None), (3, 3, "\U0001f680 Ab")]
    df = spark.createDataFrame(rows, "a int, b int, body string").repartition(3)
    for chunk_words in (1, 200, 10_000):
        got = {r.length: (r["count"], r.words) for r in W.words_by_length(df, "body", ("a", "b"), chunk_words).collect()}
        assert got == {1: (4, "b x x \U0001f680"), 2: (5, "yy yy zz zz Ab"), 4: (1, "late"), 5: (1, "first")}
    assert W.words_by_length(df.where("a = 3 and b < 3"), "body", ("a", "b")).count() == 0


def test_words_by_length_shuffles_single_words_never(spark):
    df = spark.createDataFrame([(1, "to the moon"), (2, "no")], "a int, body string")
    plan = W.words_by_length(df, "body", ["a"])._jdf.queryExecution().executedPlan().toString()
    after_splitting = plan[: plan.index("Generate posexplode")]
    assert after_splitting.count("Exchange ") == 1  # the joined texts of each length


def test_words_by_length_matches_brute_force(spark, sf001):
    rows = sorted(brute.valid(sf001, "scored_messages", "comments.scored"), key=brute.arrival)
    groups = {}
    for r in rows:
        for w in (r["rec"]["body"] or "").split(" "):
            if w:
                groups.setdefault(len(w), []).append(w)
    got = {r.length: (r["count"], r.words) for r in P.words_by_length(spark, sf001).collect()}
    assert got == {k: (len(v), " ".join(v)) for k, v in groups.items()}
