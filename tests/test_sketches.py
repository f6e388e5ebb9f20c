from collections import Counter

import pandas as pd

from moodstream.operators.sketches import _shrink, heavy_hitters
from moodstream.plans import words as P


def test_shrink_keeps_k_counters_and_bound():
    s = pd.Series({"a": 10, "b": 7, "c": 3, "d": 2, "e": 1})
    out = _shrink(s, 3)
    assert len(out) <= 3 and out["a"] == 8 and out["b"] == 5


def test_heavy_hitters_error_bound(spark):
    # Skewed made-up word stream: one word a third of all rows.
    words = ["hot"] * 3000 + [f"w{i % 400}" for i in range(6000)]
    df = spark.createDataFrame([(w,) for w in words], "word string").repartition(7)
    est = {r.item: r.est_count for r in heavy_hitters(df, eps=0.01).collect()}
    exact = Counter(words)
    n = len(words)
    assert all(0 <= exact[w] - c <= 0.01 * n for w, c in est.items())
    assert all(w in est for w, c in exact.items() if c > 0.01 * n)


def test_words_of_equal_count_still_fill_the_summary(spark):
    words = spark.range(3000).selectExpr("concat('w', id) AS word")
    assert heavy_hitters(words, eps=0.001).count() >= 1000


def test_approx_top_words_error_bounds(spark, sf001):
    exact = {r.word: r["count"] for r in P.comment_word_counts(spark, sf001).collect()}
    n = sum(exact.values())
    c30 = sorted(exact.values(), reverse=True)[29]
    got = P.approx_top_words(spark, sf001).collect()
    assert len(got) == 30
    names = {r.word for r in got}
    assert all(abs(r.est_count - exact[r.word]) <= 0.001 * n for r in got)
    assert all(w in names for w, c in exact.items() if c > c30 + 0.001 * n)
    assert not any(exact[w] < c30 - 0.001 * n for w in names)
