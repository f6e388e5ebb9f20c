import os
import time

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from moodstream.functions import messages as M
from moodstream.operators import trend as TR
from moodstream.plans import trends as PT
from moodstream.plans import words as PW
from moodstream.plans.inputs import scored_comments
from moodstream.session import job_dir
from moodstream.sources.topics import read_topic, topic_stream
from moodstream.streaming import jobs as J
from moodstream.streaming import sinks


def split_topic(src: str, folder: str, chunks: int) -> list[str]:
    """Write a topic table as ``chunks`` files in arrival order, oldest first."""
    table = pq.read_table(src)
    table = table.take(pc.sort_indices(table, [("msg_ts", "ascending"), ("topic_partition", "ascending"),
                                               ("msg_offset", "ascending")]))
    os.makedirs(folder, exist_ok=True)
    size = -(-table.num_rows // chunks)
    paths = []
    for i in range(chunks):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        os.utime(path, (time.time() - 1000 + i, time.time() - 1000 + i))
        paths.append(path)
    return paths


@pytest.fixture(scope="module")
def topic_dir(sf001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("topic") / "scored")
    split_topic(f"{sf001}/scored_messages.parquet", folder, 4)
    return folder


def test_landing_equals_batch_and_restart_adds_nothing(spark, sf001, topic_dir, tmp_path):
    out = str(tmp_path / "land")
    J.run_to_end([J.land_scored(spark, topic_dir, out, M.COMMENTS_SCORED, max_files_per_trigger=1)])
    first = sinks.read_appended(spark, f"{out}/typed")
    batch = scored_comments(spark, sf001)
    assert first.count() == batch.count()
    assert first.select("topic_partition", "msg_offset").subtract(batch.select("topic_partition", "msg_offset")).count() == 0
    J.run_to_end([J.land_scored(spark, topic_dir, out, M.COMMENTS_SCORED, max_files_per_trigger=1)])
    assert sinks.read_appended(spark, f"{out}/typed").count() == batch.count()
    rejects = sinks.read_appended(spark, f"{out}/rejects")
    assert rejects.count() > 0 and rejects.where(F.col("reason").isNull()).count() == 0


def test_typed_comment_defaults(spark):
    # Payloads made up for the test.
    rows = [(0, 1, '{"id": "a", "created_utc": "1", "link_id": null, "subreddit_id": "s", "score": "12", "stickied": "False", "body": "x", "sentiment": {"neg": 0.1}}'),
            (0, 2, '{"id": "b", "created_utc": "1", "link_id": "l", "subreddit_id": "s", "score": "None", "stickied": "False", "body": null, "sentiment": "None"}'),
            (0, 3, '{"id": "c", "created_utc": "1", "link_id": "l", "subreddit_id": "s", "score": null, "stickied": "False", "body": "y", "sentiment": {}}')]
    df = spark.createDataFrame([("comments.scored", p, o, None, None, b.encode()) for p, o, b in rows],
                               "topic string, topic_partition int, msg_offset bigint, msg_ts timestamp, msg_key binary, payload binary")
    got = J.typed_comments(M.valid_records(df, M.COMMENTS_SCORED)).orderBy("msg_offset").collect()
    assert [r.score for r in got] == [12.0, 0.0, 0.0]
    assert got[0].link_id == "" and got[1].text == "" and got[0].sentiment_neg == 0.1 and got[1].sentiment_neg == 0.0


def test_word_counts_stream_equals_batch_and_replay_is_harmless(spark, sf001, topic_dir, tmp_path):
    out = str(tmp_path / "words")
    stops = spark.read.parquet(f"{sf001}/stop_words.parquet")
    J.run_to_end([J.word_counts_stream(spark, topic_dir, M.COMMENTS_SCORED, "body", stops, out, max_files_per_trigger=1)])
    got = {r.word: r["count"] for r in sinks.read_upserted(spark, out, ["word"]).collect()}
    assert got == {r.word: r["count"] for r in PW.comment_word_counts(spark, sf001).collect()}
    batches = sorted(int(d.split("=")[1]) for d in os.listdir(out) if d.startswith("batch_id="))
    assert len(batches) >= 4
    # Replaying an early micro-batch adds nothing and changes no final count.
    early = spark.read.parquet(f"{out}/batch_id={batches[1]}").cache()
    early.count()
    sinks.upsert_changes(early, out, batches[1])
    assert {r.word: r["count"] for r in sinks.read_upserted(spark, out, ["word"]).collect()} == got


def test_count_window_stream_equals_batch(spark, sf001, topic_dir, tmp_path):
    out = str(tmp_path / "trend")
    valid = M.valid_records(topic_stream(spark, topic_dir, M.COMMENTS_SCORED, 1), M.COMMENTS_SCORED)
    J.run_to_end([J.count_window_trend_stream(spark, J.comment_points(valid), out, n=100)])
    got = {r.window_id: r for r in sinks.read_appended(spark, out).collect()}
    want = {r.window_id: r for r in PT.count_window_trend(spark, sf001).collect()}
    assert got.keys() == want.keys()
    for w in want:
        assert got[w].label == want[w].label
        assert all(abs(a - b) < 1e-12 for a, b in zip(got[w][2:], want[w][2:]))


def test_count_window_state_across_micro_batches(spark, tmp_path):
    # Three micro-batches of 85 rows with n = 100 close windows at rows 100 and 200.
    import datetime as dt
    folder = str(tmp_path / "in")
    os.makedirs(folder)
    t0 = dt.datetime(2018, 1, 1)
    for b in range(3):
        rows = [(t0 + dt.timedelta(seconds=85 * b + i), 0, 85 * b + i, str(85 * b + i), 0.1, 0.8, 0.1) for i in range(85)]
        spark.createDataFrame(rows, "msg_ts timestamp, topic_partition int, msg_offset bigint, created_utc string, "
                                    "neg double, neu double, pos double").coalesce(1).write.parquet(f"{folder}/b{b}")
    schema = spark.read.parquet(f"{folder}/b0").schema
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", True).parquet(folder)
    out = str(tmp_path / "trend")
    J.run_to_end([J.count_window_trend_stream(spark, J.comment_points(stream), out, n=100)])
    got = sorted((r.window_id, r.label) for r in sinks.read_appended(spark, out).collect())
    assert got == [(0, 99), (1, 199)]


def test_stats_stream_keeps_first_start(spark, topic_dir, tmp_path):
    out = str(tmp_path / "stats")
    J.run_to_end([J.stats_stream(spark, topic_dir, M.COMMENTS_SCORED, out, max_files_per_trigger=2)])
    first = sinks.read_latest(spark, out).collect()
    assert len(first) == 1 and first[0].seconds >= 0
    started = spark.read.parquet(f"{out}/_started_at").first()[0]
    J.run_to_end([J.stats_stream(spark, topic_dir, M.COMMENTS_SCORED, out)])
    assert spark.read.parquet(f"{out}/_started_at").first()[0] == started


def test_read_topic_commits_and_resumes(spark, sf001, tmp_path):
    folder = str(tmp_path / "raw")
    paths = split_topic(f"{sf001}/raw_messages.parquet", folder, 2)
    later = str(tmp_path / "later.parquet")
    os.rename(paths[1], later)
    commits = str(tmp_path / "commits")
    first = read_topic(spark, folder, M.COMMENTS_RAW, "earliest", commits)
    n1 = first.count()
    assert read_topic(spark, folder, M.COMMENTS_RAW, "committed", commits).count() == 0
    assert read_topic(spark, folder, M.COMMENTS_RAW, "latest").count() == 0
    os.rename(later, paths[1])
    rest = read_topic(spark, folder, M.COMMENTS_RAW, "committed", commits)
    total = spark.read.parquet(f"{sf001}/raw_messages.parquet").where(F.col("topic") == M.COMMENTS_RAW).count()
    assert n1 + rest.count() == total and rest.count() > 0


def test_time_window_points_match_batch_windows(spark, sf001):
    # The batch operator gives the expected window contents.
    pts = PT.comment_points(scored_comments(spark, sf001))
    got = TR.time_window_trend(pts, "msg_ts", 3600).count()
    hours = pts.select((F.floor(F.unix_seconds("msg_ts") / 3600)).alias("h")).distinct().count()
    assert got == hours


def test_dedupe_stream_equals_batch(spark, sf001, tmp_path):
    from moodstream.plans import monitoring
    folder = str(tmp_path / "raw")
    split_topic(f"{sf001}/raw_messages.parquet", folder, 3)
    out = str(tmp_path / "dedupe")
    J.run_to_end([J.dedupe_stream(spark, folder, out, 600, max_files_per_trigger=1)])
    got = {(r.topic, r.topic_partition, r.msg_offset) for r in sinks.read_appended(spark, out).collect()}
    want = {(r.topic, r.topic_partition, r.msg_offset) for r in monitoring.dedupe_resent_messages(spark, sf001).collect()}
    assert got == want
    J.run_to_end([J.dedupe_stream(spark, folder, out, 600, max_files_per_trigger=1)])
    assert sinks.read_appended(spark, out).count() == len(want)


def test_archive_daily_folders_hold_their_days(spark, sf001, tmp_path):
    import datetime as dt
    import glob
    folder = str(tmp_path / "raw")
    split_topic(f"{sf001}/raw_messages.parquet", folder, 2)
    out = str(tmp_path / "daily")
    J.run_to_end([J.archive_daily(spark, folder, M.TWEETS_RAW, out, max_files_per_trigger=1)])
    J.run_to_end([J.archive_daily(spark, folder, M.TWEETS_RAW, out, max_files_per_trigger=1)])
    index = sinks.read_appended(spark, f"{out}/index").collect()
    raw = [r for r in pq.read_table(f"{sf001}/raw_messages.parquet").to_pylist() if r["topic"] == M.TWEETS_RAW]
    from tests import brute
    valid = {(r["topic_partition"], r["msg_offset"]): r for r in raw
             if brute.classify(brute.TWEET, r["payload"])[0] is None}
    assert {(r.topic_partition, r.msg_offset) for r in index} == set(valid) and len(index) == len(valid)
    for day_dir in glob.glob(f"{out}/lines/day=*"):
        day = day_dir.rsplit("=", 1)[1]
        lines = [ln for f in glob.glob(f"{day_dir}/*/*.txt") for ln in open(f, encoding="utf-8").read().splitlines()]
        want = [r["payload"].decode() for r in valid.values()
                if r["msg_ts"].astimezone(dt.timezone.utc).strftime("%Y%m%d") == day]
        assert sorted(lines) == sorted(want)


def test_replay_round_trip_and_resume(spark, sf001, tmp_path):
    from moodstream.sources.archives import normalized_comments
    from moodstream.streaming import replay as R
    from moodstream.tables import stream
    out = str(tmp_path / "replay")
    J.run_to_end([R.replay_comments(spark, stream(spark, sf001, "comment_archive"), out)])
    J.run_to_end([R.replay_comments(spark, stream(spark, sf001, "comment_archive"), out)])
    got = R.decoded(spark, out, ("source_file", "line_no"), M.COMMENT_FIELDS)
    want = normalized_comments(spark.read.parquet(f"{sf001}/comment_archive.parquet"))
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0
    published = sinks.read_appended(spark, f"{out}/topic")
    sample = published.select(F.col("payload").cast("string").alias("p")).first().p
    import json
    assert sorted(json.loads(sample)) == sorted(M.COMMENT_FIELDS)
    assert "\n" not in "".join(r.body for r in got.select("body").collect())


def test_enrich_keeps_record_bytes_and_adds_sentiment(spark, sf001, tmp_path):
    import json
    out = str(tmp_path / "enrich")
    lex = spark.read.parquet(f"{sf001}/lexicon.parquet")
    mods = spark.read.parquet(f"{sf001}/modifier_words.parquet")
    J.run_to_end([J.enrich_stream(spark, f"{sf001}/raw_messages.parquet", M.COMMENTS_RAW, out, lex, mods)])
    pub = {(r.topic_partition, r.msg_offset): r for r in sinks.read_appended(spark, f"{out}/topic").collect()}
    raw = {(r["topic_partition"], r["msg_offset"]): r for r in pq.read_table(f"{sf001}/raw_messages.parquet").to_pylist()
           if r["topic"] == M.COMMENTS_RAW}
    from tests import brute
    valid = {k for k, r in raw.items() if brute.classify(brute.COMMENT, r["payload"])[0] is None}
    assert set(pub) == valid
    for k in list(valid)[:50]:
        before = json.loads(raw[k]["payload"])
        after = json.loads(bytes(pub[k].payload))
        assert pub[k].topic == M.COMMENTS_SCORED
        assert {a: b for a, b in after.items() if a != "sentiment"} == before
        assert set(after["sentiment"]) == {"neg", "neu", "pos", "compound"}
        assert -1 <= after["sentiment"]["compound"] <= 1


def test_time_window_stream_equals_batch_for_closed_windows(spark, sf001, topic_dir, tmp_path):
    out = str(tmp_path / "tw")
    valid = M.valid_records(topic_stream(spark, topic_dir, M.TWEETS_SCORED, 1), M.TWEETS_SCORED).where(F.col("lang") == "en")
    points = valid.select(*J.ARRIVAL, F.unix_seconds("msg_ts").alias("label"), "neg", "neu", "pos")
    J.run_to_end([J.time_window_trend_stream(spark, points, "msg_ts", out, seconds=5, delay="10 seconds")])
    got = {r.window_id: r for r in sinks.read_appended(spark, out).collect()}
    want = {r.window_id: r for r in PT.tweet_time_trend(spark, sf001).collect()}
    assert got and set(got) <= set(want)
    # Every window but the ones still open behind the final watermark has been emitted.
    assert len(want) - len(got) <= 2
    for w, r in got.items():
        assert r.label == want[w].label
        assert all(abs(a - b) < 1e-12 for a, b in zip(r[2:], want[w][2:]) if a is not None)


def test_compacted_upsert_table_reads_the_same(spark, tmp_path):
    table = str(tmp_path / "wc")
    batches = [[("btc", 2), ("eth", 1)], [("btc", 5)], [("xrp", 1), ("eth", 4)], [("btc", 7)]]
    for b, rows in enumerate(batches):
        sinks.upsert_changes(spark.createDataFrame(rows, "word string, count bigint"), table, b)
        if b == 1:
            sinks.compact_upserted(spark, table, ["word"], 1)
    before = {r.word: r["count"] for r in sinks.read_upserted(spark, table, ["word"]).collect()}
    assert before == {"btc": 7, "eth": 4, "xrp": 1}
    sinks.compact_upserted(spark, table, ["word"], 3)
    # A replayed batch after compaction rewrites its folder; the snapshot already covers it.
    sinks.upsert_changes(spark.createDataFrame([("btc", 7)], "word string, count bigint"), table, 3)
    assert {r.word: r["count"] for r in sinks.read_upserted(spark, table, ["word"]).collect()} == before


def test_archive_pipeline_trend_equals_batch_over_its_scored_topic(spark, data_root, tmp_path):
    from moodstream.plans import streams
    from moodstream.plans.trends import comment_points
    root = os.path.join(data_root, "sf0.001")
    out = str(tmp_path / "pipeline")
    got = {r.window_id: r for r in streams.comment_archive_pipeline(spark, root, n=20, out=out).collect()}
    scored = sinks.read_appended(spark, f"{out}/enrich/topic")
    assert scored.count() == spark.read.parquet(f"{root}/comment_archive.parquet").count()
    want = {r.window_id: r for r in TR.count_window_trend(comment_points(M.valid_records(scored, M.COMMENTS_SCORED)), 20).collect()}
    assert got.keys() == want.keys() and got
    for w in want:
        assert got[w].label == want[w].label
        assert all(abs(a - b) < 1e-12 for a, b in zip(got[w][2:], want[w][2:]) if a is not None)


def test_reports_read_the_topic_whatever_lies_beside_it(spark, tmp_path):
    # Messages made up for the test; one has no creation time.
    body = '{"id": "%s", "created_utc": %s, "link_id": "l", "subreddit_id": "s", "score": "1", "stickied": "False", "body": "x", "sentiment": {"neg": "Infinity"}}'
    rows = [("comments.scored", 0, i, None, None, (body % (i, c)).encode()) for i, c in enumerate(("null", '"15"'))]
    schema = "topic string, topic_partition int, msg_offset long, msg_ts timestamp, msg_key binary, payload binary"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/scored_messages.parquet")
    spark.range(3).write.parquet(f"{tmp_path}/scored_comments.parquet")
    found = {r.id: (r.created_utc, r.neg) for r in scored_comments(spark, str(tmp_path)).collect()}
    assert found == {"0": (None, 0.0), "1": ("15", 0.0)}


def test_a_lost_state_is_an_error(spark, tmp_path):
    assert sinks.read_state(spark, f"{tmp_path}/none", 0, "a int").count() == 0
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        sinks.read_state(spark, f"{tmp_path}/none", 3, "a int")


def test_time_window_stream_drops_rows_of_closed_windows(spark, tmp_path):
    import datetime as dt
    # Made-up points: the second micro-batch brings a row for a window already closed.
    t0 = dt.datetime(2018, 1, 1)
    folder = str(tmp_path / "in")
    batches = [[(0, 0.1), (3, 0.2), (7, 0.3), (40, 0.4)], [(2, 0.9), (41, 0.5), (90, 0.6)]]
    for b, rows in enumerate(batches):
        data = [(t0 + dt.timedelta(seconds=s), 0, 10 * b + i, s, x, 1.0 - x, 0.0) for i, (s, x) in enumerate(rows)]
        spark.createDataFrame(data, "msg_ts timestamp, topic_partition int, msg_offset bigint, label bigint, "
                                    "neg double, neu double, pos double").coalesce(1).write.parquet(f"{folder}/b{b}")
    schema = spark.read.parquet(f"{folder}/b0").schema
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", True).parquet(folder)
    out = str(tmp_path / "tw")
    J.run_to_end([J.time_window_trend_stream(spark, stream, "msg_ts", out, seconds=5, delay="10 seconds")])
    got = {r.window_id - 1514764800: r for r in sinks.read_appended(spark, out).collect()}
    # Windows [0,5) and [5,10) closed after the first batch (watermark 30 s); the late row at
    # 2 s is dropped, so window 0 keeps its first-batch value.  [40,45) closes after the second.
    assert sorted(got) == [0, 5, 40]
    e0 = 0.95 * 0.1 + 0.05 * 0.2
    assert abs(got[0].neg - e0) < 1e-12 and got[0].label == 3
    assert abs(got[40].neg - (0.95 * 0.4 + 0.05 * 0.5)) < 1e-12 and got[40].label == 41


def test_replayed_batch_adds_nothing_to_a_stream_on_its_table(spark, tmp_path):
    table, seen = str(tmp_path / "table"), str(tmp_path / "seen")
    rows = spark.range(5).coalesce(1)

    def read_on() -> int:
        source = spark.readStream.schema("id long").parquet(table)
        query = (source.writeStream.option("checkpointLocation", f"{seen}/_checkpoint")
                 .foreachBatch(lambda df, i: sinks.write_batch(df, f"{seen}/rows", i)).trigger(availableNow=True).start())
        query.awaitTermination()
        return sinks.read_appended(spark, f"{seen}/rows").count()

    sinks.write_batch(rows, table, 0)
    assert read_on() == 5
    sinks.write_batch(rows, table, 0)
    assert read_on() == 5
    sinks.write_batch(rows, table, 1)
    assert read_on() == 10


def test_unreadable_table_is_an_error_and_a_missing_one_is_empty(spark, tmp_path):
    assert sinks.read_appended(spark, str(tmp_path / "none"), "id long").count() == 0
    (tmp_path / "bad" / "batch_id=0").mkdir(parents=True)
    # Deliberately damaged file, made up for the test.
    (tmp_path / "bad" / "batch_id=0" / "part.parquet").write_text("not parquet")
    with pytest.raises(Exception):
        sinks.read_appended(spark, str(tmp_path / "bad"), "id long").count()


def test_job_folder_depends_on_source_and_parameters_only(spark, tmp_path, monkeypatch):
    first = job_dir(spark, "job", "hdfs://host/topic", seconds=5)
    monkeypatch.chdir(tmp_path)
    assert job_dir(spark, "job", "hdfs://host/topic", seconds=5) == first
    assert job_dir(spark, "job", "hdfs://host/topic", seconds=6) != first


def test_community_trend_stream_equals_batch(spark, sf001, topic_dir, tmp_path):
    out = str(tmp_path / "trend")
    valid = M.valid_records(topic_stream(spark, topic_dir, M.COMMENTS_SCORED, 1), M.COMMENTS_SCORED)
    J.run_to_end([J.count_window_trend_stream(spark, J.comment_points(valid, "subreddit_id"), out, keys=["subreddit_id"])])
    got = {(r.subreddit_id, r.window_id): r for r in sinks.read_appended(spark, out).collect()}
    want = {(r.subreddit_id, r.window_id): r for r in PT.community_count_window_trend(spark, sf001).collect()}
    assert want and set(got) == set(want)
    assert all(got[k].label == want[k].label and abs(got[k].neg - want[k].neg) < 1e-9 for k in want)


def test_analytics_tables_from_one_read_survive_restart_and_replay(spark, sf001, tmp_path):
    from moodstream.plans import streams as PS
    root, out = str(tmp_path / "tables"), str(tmp_path / "out")
    split_topic(f"{sf001}/scored_messages.parquet", f"{root}/scored_messages.parquet", 3)
    spark.read.parquet(f"{sf001}/stop_words.parquet").write.parquet(f"{root}/stop_words.parquet")

    def tables():
        PS._comment_analytics(spark, root, out, max_files_per_trigger=1)
        words = {r.word: r["count"] for r in sinks.read_upserted(spark, f"{out}/words", ["word"]).collect()}
        stats = [r.messages for r in sinks.read_latest(spark, f"{out}/stats").collect()]
        return words, stats, sorted(map(tuple, sinks.read_appended(spark, f"{out}/trend").collect()))

    first = tables()
    assert first[0] == {r.word: r["count"] for r in PW.comment_word_counts(spark, sf001).collect()}
    assert first[1] == [scored_comments(spark, sf001).count()]
    assert [w[0] for w in first[2]] == sorted(r.window_id for r in PT.count_window_trend(spark, sf001).collect())
    # Without the record that the last micro-batch was done, it runs again.
    commits = sorted((f for f in os.listdir(f"{out}/_checkpoint/commits") if f.isdigit()), key=int)
    assert len(commits) == 3
    for name in (commits[-1], f".{commits[-1]}.crc"):
        os.rename(f"{out}/_checkpoint/commits/{name}", tmp_path / name)
    assert tables() == first
    assert os.path.exists(f"{out}/_checkpoint/commits/{commits[-1]}")
