"""Mood alerts and typed tweets as streams, against plain versions over rows made up for the tests."""

import datetime as dt
import json
import os
import random
from statistics import fmean, pstdev

from pyspark.sql import functions as F

from moodstream.sources import topics as T
from moodstream.streaming import jobs as J
from moodstream.streaming import sinks

N, HISTORY = 5, 20
START = dt.datetime(2018, 1, 1)


def expected_windows(points):
    moods, out = [], []
    for w in range(len(points) // N):
        part = points[w * N : (w + 1) * N]
        e = list(part[0])
        for x in part[1:]:
            e = [0.95 * a + 0.05 * b for a, b in zip(e, x)]
        mood = (e[2] - e[0]) / sum(e) if sum(e) else None
        past = [m for m in moods[-HISTORY:] if m is not None]
        usable = mood is not None and len(past) >= 5 and min(past) < max(past)
        deviation = (mood - fmean(past)) / pstdev(past) if usable else None
        out.append((w, mood, deviation, deviation is not None and abs(deviation) >= 3))
        moods.append(mood)
    return out


def test_alerts_equal_a_plain_fold_across_batches_restarts_and_repeats(spark, tmp_path):
    pick = random.Random(8)
    points = [(0.1, 0.8, 0.1)] * (N * 7)  # no spread at first
    points += [(pick.random() / 9, 0.8, pick.random() / 9) for _ in range(N * 40)]
    points += [(0.0, 0.0, 0.0)] * N + [(0.0, 0.1, 0.9)] * N + [(0.1, 0.8, 0.1)] * (N * 3 + 2)
    folder, out = str(tmp_path / "in"), str(tmp_path / "out")
    schema = "msg_ts timestamp, topic_partition int, msg_offset bigint, neg double, neu double, pos double"

    def arrive(low, high):
        rows = [(START + dt.timedelta(seconds=i), 0, i, *points[i]) for i in range(low, high)]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)

    def run():
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder).withColumn("label", F.col("msg_ts"))
        J.run_to_end([J.alerts_stream(spark, stream, out, n=N, history=HISTORY)])

    for low, high in [(0, 3), (3, 113), (113, 200), (200, len(points))]:
        arrive(low, high)
        run()
    last = max(int(f) for f in os.listdir(f"{out}/_checkpoint/commits") if f.isdigit())
    for name in (f"{last}", f".{last}.crc"):  # as if the last micro-batch had not been recorded as done
        os.rename(f"{out}/_checkpoint/commits/{name}", tmp_path / name)
    run()

    found = sorted(sinks.read_appended(spark, f"{out}/windows").collect())
    expected = expected_windows(points)
    assert len(found) == len(expected) and any(e[3] for e in expected)
    for r, (window, mood, deviation, alert) in zip(found, expected):
        assert (r.window_id, r.alert, r.closed_at) == (window, alert, START + dt.timedelta(seconds=window * N + N - 1))
        for a, b in ((r.mood, mood), (r.deviation, deviation)):
            assert (a is None) == (b is None) and (a is None or abs(a - b) < 1e-6)
    alerts = [json.loads(bytes(r.payload))["window_id"] for r in T.topic_table(spark, f"{out}/alerts/topic").collect()]
    assert sorted(alerts) == [e[0] for e in expected if e[3]]


def test_tweet_lines_land_typed_or_rejected(spark, tmp_path):
    full = {"id_str": "1", "created_at": "Wed Oct 10 20:19:24 +0000 2018", "user": {"screen_name": "someone", "followers_count": 7},
            "lang": "en", "text": "short", "extended_tweet": {"full_text": "the whole text"}, "entities": {"hashtags": [{"text": "B"}, {"text": "b"}, {"text": "B"}]},
            "coordinates": {"type": "Point", "coordinates": [1.5, -2]}, "quote_count": 1, "reply_count": 2, "retweet_count": 3, "favorite_count": 4}
    odd = {"id_str": "2", "created_at": "2018-10-10", "user": {"followers_count": "7"}, "extended_tweet": {"full_text": 5}, "text": None, "quote_count": 1.5, "coordinates": None}
    lines = [json.dumps(x) for x in (full, odd, full, {"delete": {}}, {**full, "id_str": 3}, {"id_str": ""}, {**full, "created_at": "Wed Feb 30 20:19:24 +0000 2018"})]
    lines += [json.dumps(full)[:50], json.dumps(full) + json.dumps(full), ""]
    table = str(tmp_path / "lines")
    spark.createDataFrame([("f", i, x) for i, x in enumerate(lines)], "file_path string, line_no bigint, line string").write.parquet(table)
    for _ in range(2):
        stream = spark.readStream.schema("file_path string, line_no bigint, line string").parquet(table)
        J.run_to_end([J.land_tweet_lines(spark, stream, str(tmp_path / "out"))])
    found = {r.line_no: r for r in sinks.read_appended(spark, f"{tmp_path}/out/typed").collect()}
    rejects = {r.line_no: r.reason for r in sinks.read_appended(spark, f"{tmp_path}/out/rejects").collect()}
    assert rejects == {3: "no_id", 4: "no_id", 7: "not_json", 8: "not_json", 9: "not_json"}
    assert sorted([*found, *rejects]) == list(range(len(lines)))
    assert tuple(found[0])[2:] == ("1", dt.datetime(2018, 10, 10, 20, 19, 24), "someone", 7, 1, 2, 3, 4, "en", "the whole text", ["B", "b", "B"], 1.5, -2.0)
    assert tuple(found[1])[2:] == ("2", None, "", 0, 0, 0, 0, 0, "", "", [], None, None)
    assert found[6].created_at is None and found[5].text == ""
