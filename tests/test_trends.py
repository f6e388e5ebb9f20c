import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from moodstream.operators import trend as TR
from moodstream.operators.sequence import ordered_index
from moodstream.plans import trends as P
from tests import brute

ORDER = ["msg_ts", "topic_partition", "msg_offset"]


def _close(a, b, tol=1e-12):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= tol


def _comments(spark, rows):
    t0 = dt.datetime(2018, 1, 1)
    data = [(t0 + dt.timedelta(seconds=i), 0, i, c, float(neg), float(neu), float(pos), lk) for i, (c, neg, neu, pos, lk) in enumerate(rows)]
    return spark.createDataFrame(data, "msg_ts timestamp, topic_partition int, msg_offset bigint, created_utc string, "
                                       "neg double, neu double, pos double, link_id string")


def test_hand_worked_count_windows(spark):
    # Comment times and shares made up for the test.
    rows = [("100", 0, 1, 0), ("101", .5, .5, 0), ("102.0", 1, 0, 0), ("99", 0, .2, .8), ("103", 0, 0, 0),
            ("104", 0, 0, 0), ("105", .2, .6, .2), ("106", 0, 0, 0), ("107", 0, 0, 0), ("108", 0, 0, 0), ("109", 0, 1, 0)]
    df = _comments(spark, [(*r, "t") for r in rows])
    got = TR.count_window_trend(P.comment_points(df), 3).orderBy("window_id").collect()
    assert [(r.window_id, r.label) for r in got] == [(0, 99), (1, 105), (2, 108)]
    assert all(_close(a, b) for a, b in zip(got[0][2:], (0.02375, 0.93625, 0.04)))
    assert all(_close(a, b) for a, b in zip(got[1][2:], (0.2, 0.6, 0.2)))
    assert got[2].neg is None and got[2].neu is None and got[2].pos is None


def _expected_windows(points, n):
    out = {}
    for w in range(len(points) // n):
        chunk = points[w * n:(w + 1) * n]
        out[w] = (chunk[-1][0], brute.normalised(brute.fold([p[1:] for p in chunk])))
    return out


def _points(root, key=None):
    pts = {}
    for r in brute.valid(root, "scored_messages", "comments.scored"):
        c = r["rec"]["created_utc"]
        if isinstance(c, str) and c.isascii() and (c == "" or c.isdigit()):
            k = (r["rec"].get(key) or "") if key else None
            pts.setdefault(k, []).append((brute.arrival(r), int(c) if c else None, *brute.shares(r["rec"])[:3]))
    return {k: [p[1:] for p in sorted(v)] for k, v in pts.items()}


@pytest.mark.parametrize("partitions", ["3", "8"])
def test_count_window_trend_matches_fold(spark, sf001, partitions):
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        expected = _expected_windows(_points(sf001)[None], 100)
        got = {r.window_id: (r.label, [r.neg, r.neu, r.pos]) for r in P.count_window_trend(spark, sf001).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert got.keys() == expected.keys() and len(got) > 0
    for w, (label, vals) in expected.items():
        assert got[w][0] == label and all(_close(a, b) for a, b in zip(got[w][1], vals))


def test_thread_count_window_trend_matches_fold(spark, any_root):
    expected = {}
    for k, pts in _points(any_root, "link_id").items():
        for w, v in _expected_windows(pts, 10).items():
            expected[(k, w)] = v
    got = {(r.link_id, r.window_id): (r.label, [r.neg, r.neu, r.pos]) for r in P.thread_count_window_trend(spark, any_root, n=10).collect()}
    assert got.keys() == expected.keys()
    assert all(got[k][0] == v[0] and all(_close(a, b) for a, b in zip(got[k][1], v[1])) for k, v in expected.items())


def test_tweet_time_trend_matches_fold(spark, any_root):
    windows = {}
    for r in brute.valid(any_root, "scored_messages", "tweets.scored"):
        if r["rec"]["lang"] != "en":
            continue
        secs = int(r["msg_ts"].replace(tzinfo=dt.timezone.utc).timestamp() // 1)
        windows.setdefault(secs // 5 * 5, []).append((brute.arrival(r), secs, brute.shares(r["rec"])[:3]))
    got = {r.window_id: r for r in P.tweet_time_trend(spark, any_root).collect()}
    assert got.keys() == windows.keys()
    for w, rows in windows.items():
        rows.sort()
        vals = brute.normalised(brute.fold([x[2] for x in rows]))
        assert got[w].label == rows[-1][1]
        assert all(_close(a, b) for a, b in zip([got[w].neg, got[w].neu, got[w].pos], vals))


def test_thread_ewma_constant_input_is_exact(spark):
    df = _comments(spark, [("1", 0.1, 0.7, 0.2, "t")] * 57 + [("2", 0.3, 0.3, 0.4, "u")])
    points = df.select("link_id", *ORDER, F.col("created_utc").alias("label"), *TR.SHARES)
    got = {r.link_id: r for r in TR.group_ewma(points, ["link_id"]).collect()}
    assert (got["t"].rows, got["t"].neg, got["t"].neu, got["t"].pos) == (57, 0.1, 0.7, 0.2)
    assert (got["u"].rows, got["u"].label, got["u"].pos) == (1, "2", 0.4)


def test_ordered_index_spreads_a_hot_key(spark):
    hot = spark.range(0, 3000).select(F.lit("hot").alias("k"), F.col("id").alias("o"))
    cold = spark.range(0, 40).select(F.concat(F.lit("c"), (F.col("id") % 7).cast("string")).alias("k"), F.col("id").alias("o"))
    idx = ordered_index(hot.unionByName(cold), ["o"], ["k"], partitions=6)
    rows = idx.collect()
    by_key = {}
    for r in rows:
        by_key.setdefault(r.k, []).append((r.o, r._idx))
    for k, v in by_key.items():
        v.sort()
        assert [i for _, i in v] == list(range(len(v))), k


def test_latest_trend_order_and_format(spark, sf001):
    got = P.latest_trend(spark, sf001, k=5).collect()
    trend = sorted(P.count_window_trend(spark, sf001).collect(), key=lambda r: (r.label is not None, r.label or 0, r.window_id), reverse=True)
    assert [r.window_id for r in got] == [r.window_id for r in trend[:5]]
    assert [r.rank for r in got] == [1, 2, 3, 4, 5]
    first = trend[0]
    assert got[0].time == dt.datetime.fromtimestamp(first.label, dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")


def test_normalize_shares_law(spark, sf001):
    for r in P.normalize_shares(spark, sf001).collect():
        if r.neg is not None:
            assert math.isclose(r.neg + r.neu + r.pos, 1.0, rel_tol=1e-12)


def test_thread_ewma_matches_fold(spark, any_root):
    groups = {}
    for r in brute.valid(any_root, "scored_messages", "comments.scored"):
        groups.setdefault(r["rec"]["link_id"] or "", []).append((brute.arrival(r), r["rec"]["created_utc"], brute.shares(r["rec"])[:3]))
    got = {r.link_id: r for r in P.thread_sentiment_ewma(spark, any_root).collect()}
    assert got.keys() == groups.keys()
    for k, rows in groups.items():
        rows.sort()
        e = brute.fold([x[2] for x in rows])
        assert (got[k].rows, got[k].label) == (len(rows), rows[-1][1])
        assert all(_close(a, b) for a, b in zip([got[k].neg, got[k].neu, got[k].pos], e))


def test_community_and_comment_time_trends_match_fold(spark, sf001):
    expected = {}
    for k, pts in _points(sf001, "subreddit_id").items():
        for w, v in _expected_windows(pts, 100).items():
            expected[(k, w)] = v
    got = {(r.subreddit_id, r.window_id): (r.label, [r.neg, r.neu, r.pos]) for r in P.community_count_window_trend(spark, sf001).collect()}
    assert got.keys() == expected.keys()
    assert all(got[k][0] == v[0] and all(_close(a, b) for a, b in zip(got[k][1], v[1])) for k, v in expected.items())
    windows = {}
    for r in brute.valid(sf001, "scored_messages", "comments.scored"):
        c = r["rec"]["created_utc"]
        if isinstance(c, str) and c.isascii() and (c == "" or c.isdigit()):
            secs = int(r["msg_ts"].replace(tzinfo=dt.timezone.utc).timestamp() // 1)
            windows.setdefault(secs // 5 * 5, []).append((brute.arrival(r), int(c) if c else None, brute.shares(r["rec"])[:3]))
    got = {r.window_id: r for r in P.comment_time_trend(spark, sf001).collect()}
    assert got.keys() == windows.keys()
    for w, rows in windows.items():
        rows.sort()
        vals = brute.normalised(brute.fold([x[2] for x in rows]))
        assert got[w].label == rows[-1][1]
        assert all(_close(a, b) for a, b in zip([got[w].neg, got[w].neu, got[w].pos], vals))
