import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from moodstream.functions import messages as M
from moodstream.operators.dedupe import drop_resent
from moodstream.plans import monitoring as P
from tests import brute

RAW = {"comments.raw": brute.COMMENT, "tweets.raw": brute.TWEET}


def _topic_rows(spark, payloads, topic="comments.raw"):
    rows = [(topic, 0, i, dt.datetime(2018, 1, 1, 0, 0, i), p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "topic string, topic_partition int, msg_offset bigint, msg_ts timestamp, payload binary")


def test_reasons_in_order(spark):
    # Payloads made up for the test, including deliberately broken bytes and JSON.
    full = '{"id": "a", "created_utc": null, "link_id": "t3_x", "subreddit_id": "t5_y", "score": "1", "stickied": "False", "body": "hi"}'
    payloads = [b"\xff\xfe{}", b"your_sentence", b'{"id": "a", "body"', b"[1, 2]", b'{"id": "a"}', full.encode(),
                (full[:-1] + ', "extra": {"k": 1}}').encode()]
    got = M.classify_messages(_topic_rows(spark, payloads), RAW).orderBy("msg_offset").collect()
    assert [r.reason for r in got] == ["not_utf8", "not_json", "not_json", "not_json", "missing_keys", None, None]
    assert got[4].missing == ["body", "created_utc", "link_id", "score", "stickied", "subreddit_id"]
    assert got[0].missing == [] and got[5].missing == []


def test_only_one_whole_json_object_is_valid(spark):
    # Payloads made up for the test: text after the object, a raw line feed, a repeated key.
    full = '{"id": "a", "created_utc": null, "link_id": "l", "subreddit_id": "s", "score": "1", "stickied": "False", "body": "hi"}'
    payloads = [full + full, full + "," + full, full + " junk}", full.replace("hi", "h\ni"), full[:-1] + ', "id": "b"}', f" {full} "]
    # Single quotes, a closed array or object after the text, and a number that JSON does not have.
    payloads = [full.replace('"', "'"), full + "] junk", full + ",7] ", full + ',"end":1} junk', full.replace('"1"', "NaN"), *payloads]
    got = M.classify_messages(_topic_rows(spark, [p.encode() for p in payloads]), RAW).orderBy("msg_offset").collect()
    assert [r.reason for r in got] == ["not_json"] * 9 + [None] * 2


def test_malformed_and_summary_match_brute_force(spark, any_root):
    expected, outcomes = {}, Counter()
    for r in brute.rows(any_root, "raw_messages"):
        reason, missing, _ = brute.classify(RAW[r["topic"]], r["payload"])
        outcomes[(r["topic"], reason or "valid")] += 1
        if reason:
            expected[(r["topic"], r["topic_partition"], r["msg_offset"])] = (reason, missing)
    got = {(r.topic, r.topic_partition, r.msg_offset): (r.reason, r.missing) for r in P.malformed_messages(spark, any_root).collect()}
    assert got == expected
    summary = {(r.topic, r.outcome): r.messages for r in P.reject_summary(spark, any_root).collect()}
    assert summary == dict(outcomes)


def test_hourly_volume_matches_brute_force(spark, any_root):
    expected = Counter()
    for stage, table in (("raw", "raw_messages"), ("scored", "scored_messages")):
        for r in brute.rows(any_root, table):
            hour = r["msg_ts"].replace(minute=0, second=0, microsecond=0)
            reason, _, _ = brute.classify(brute.REQUIRED[r["topic"]], r["payload"])
            key = (stage, r["topic"], hour)
            expected[key + ("m",)] += 1
            expected[key + ("b",)] += len(r["payload"])
            expected[key + ("v",)] += reason is None
    got = P.hourly_message_volume(spark, any_root).collect()
    assert len(got) == len({k[:3] for k in expected})
    for r in got:
        key = (r.stage, r.topic, r.hour.replace(tzinfo=None))
        assert (r.messages, r.bytes, r.valid) == (expected[key + ("m",)], expected[key + ("b",)], expected[key + ("v",)])


def test_filter_community_is_union_of_single_values(spark, sf001):
    both = P.filter_community(spark, sf001, ["t5_2wlj3q", "t5_2y0c7m"])
    a = P.filter_community(spark, sf001, ["t5_2wlj3q"])
    b = P.filter_community(spark, sf001, ["t5_2y0c7m"])
    assert both.count() == a.count() + b.count() > 0
    assert P.filter_community(spark, sf001, []).count() == 0


def test_tweet_line_rejects_match_brute_force(spark, any_root):
    expected = {}
    for r in brute.rows(any_root, "tweet_lines"):
        reason, missing, _ = brute.classify(brute.TWEET, r["line"])
        if reason:
            expected[(r["file_path"], r["line_no"])] = (reason, missing)
    got = {(r.file_path, r.line_no): (r.reason, r.missing) for r in P.tweet_line_rejects(spark, any_root).collect()}
    assert got == expected and expected


def _naive_drop_resent(rows, horizon):
    kept, last = [], {}
    for r in sorted(rows, key=brute.arrival):
        key = (r["topic"], bytes(r["payload"]))
        prev = last.get(key)
        if prev is None or (r["msg_ts"] - prev).total_seconds() > horizon:
            kept.append((r["topic"], r["topic_partition"], r["msg_offset"]))
        last[key] = r["msg_ts"]
    return set(kept)


def test_drop_resent_chains_and_boundaries(spark):
    # Messages made up for the test.
    t0 = dt.datetime(2018, 1, 1)

    def at(s):
        return t0 + dt.timedelta(seconds=s)

    rows = [("a", 0, 1, at(0)), ("a", 1, 2, at(480)), ("a", 0, 3, at(960)), ("a", 0, 4, at(2000)),
            ("a", 1, 5, at(2600)), ("b", 0, 6, at(2600)), ("a", 2, 7, at(2600)), ("a", 0, 8, at(3201))]
    df = spark.createDataFrame([("t", p, o, ts, pl.encode()) for pl, p, o, ts in rows],
                               "topic string, topic_partition int, msg_offset bigint, msg_ts timestamp, payload binary")
    got = {r.msg_offset for r in drop_resent(df, 600).collect()}
    # 2 and 3 chain within ten minutes of a copy; 5 is exactly ten minutes after 4.
    assert got == {1, 4, 6, 8}


def test_dedupe_resent_matches_naive(spark, any_root):
    raw = brute.rows(any_root, "raw_messages")
    expected = _naive_drop_resent(raw, 600)
    got = {(r.topic, r.topic_partition, r.msg_offset) for r in P.dedupe_resent_messages(spark, any_root).collect()}
    assert got == expected
    assert len(expected) < len(raw)


def test_dedupe_tweet_archive(spark, any_root):
    groups = {}
    for r in brute.rows(any_root, "tweet_lines"):
        _, _, obj = brute.classify([], r["line"])
        if obj is not None and isinstance(obj.get("id_str"), str) and obj["id_str"]:
            groups.setdefault(obj["id_str"], []).append((r["file_path"], r["line_no"], r["line"]))
    got = {r.id_str: (r.file_path, r.line_no, r.line, r.copies) for r in P.dedupe_tweet_archive(spark, any_root).collect()}
    assert got == {k: (*min(v), len(v)) for k, v in groups.items()}
