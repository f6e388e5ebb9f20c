"""Publishing to topics, reading them in ranges, and replaying archive files.  All rows are made up for the tests."""

import bz2
import csv
import json
import random

import pytest

from moodstream.functions import messages as M
from moodstream.sources import archives as A
from moodstream.sources import topics as T
from moodstream.streaming import replay as R
from moodstream.streaming import sinks
from moodstream.streaming.jobs import run_to_end

BODIES = ["plain", "two\nlines", 'say "hi", all', "\r\n odd \t", "é́​\U0001f600", "", "back\\slash", "a,b\n\n\nc"]


def publish(spark, folder, topic, ids, batch_id):
    rows = spark.createDataFrame([(i, None if i % 3 else f"text {i}\n") for i in ids], "n bigint, body string")
    T.write_topic(rows, folder, topic, ["n"], batch_id=batch_id, partitions=3)


def contents(df):
    return sorted(json.loads(bytes(r.payload))["n"] for r in df.collect())


def test_a_batch_is_published_once_and_offsets_go_on(spark, tmp_path):
    folder = str(tmp_path)
    for batch_id, ids in [(0, range(50)), (0, range(50)), (1, range(50, 60)), (1, range(50, 60)), (2, [])]:
        publish(spark, folder, "a", ids, batch_id)
    rows = T.topic_table(spark, f"{folder}/topic", "a").collect()
    assert sorted(json.loads(bytes(r.payload))["n"] for r in rows) == list(range(60))
    assert {json.loads(bytes(r.payload))["body"] for r in rows if json.loads(bytes(r.payload))["n"] in (1, 3)} == {None, "text 3\n"}
    for partition in {r.topic_partition for r in rows}:
        mine = sorted((r.msg_offset, json.loads(bytes(r.payload))["n"]) for r in rows if r.topic_partition == partition)
        assert [o for o, _ in mine] == list(range(len(mine))) and [n for _, n in mine] == sorted(n for _, n in mine)
    assert {r.msg_key for r in rows} == {None}


def test_read_topic_delivers_exact_ranges(spark, tmp_path):
    folder, commits = str(tmp_path / "bus"), str(tmp_path / "commits")
    topic = f"{folder}/topic"
    publish(spark, folder, "a", range(40), 0)
    first = T.read_topic(spark, topic, "a", "earliest", commits)
    publish(spark, folder, "a", range(40, 60), 1)
    assert contents(first) == list(range(40))  # messages that arrive later don't belong to it
    second = T.read_topic(spark, topic, "a", "committed", commits)
    assert contents(second) == list(range(40, 60))
    assert T.read_topic(spark, topic, "a", "committed", commits).count() == 0
    assert T.read_topic(spark, topic, "a", "latest").count() == 0
    assert T.read_topic(spark, topic, "b", "committed", commits).count() == 0
    assert T.committed_offsets(spark, commits, "a") == T.end_offsets(spark, topic, "a")
    with pytest.raises(ValueError):
        T.read_topic(spark, topic, "a", "committed")


def write_export(path, names, rows):
    with open(path, "w", newline="") as f:
        out = csv.writer(f, lineterminator="\n")
        out.writerow(names)
        out.writerows([[r.get(n, "x") for n in names] for r in rows])


def test_exports_with_different_column_orders_replay_across_a_restart(spark, tmp_path):
    (tmp_path / "in").mkdir()
    rows = [{f: f"{f}{i}" for f in M.COMMENT_FIELDS} | {"body": BODIES[i % len(BODIES)]} for i in range(40)]
    names = ["extra", *M.COMMENT_FIELDS]
    write_export(tmp_path / "in" / "a.csv", names, rows[:25])

    def replay():
        stream = A.comment_archive_stream(spark, str(tmp_path / "in"), max_files_per_trigger=1)
        run_to_end([R.replay_comments(spark, stream, str(tmp_path / "out"), row_key=("file_path", "file_line"))])
        found = T.topic_table(spark, f"{tmp_path}/out/topic", M.COMMENTS_RAW).collect()
        return sorted((json.loads(bytes(r.payload)) for r in found), key=lambda r: int(r["id"][2:]))

    expected = [r | {"body": r["body"].replace("\n", "")} for r in rows]
    assert replay() == expected[:25]
    write_export(tmp_path / "in" / "b.csv", names[::-1], rows[25:])
    assert replay() == replay() == expected
    lines = {r.id: r.file_line for r in A.read_comment_archive(spark, str(tmp_path / "in")).collect()}
    at, starts = 2, {}
    for r in rows[:25]:
        starts[r["id"]], at = at, at + 1 + r["body"].count("\n")
    assert {k: lines[k] for k in starts} == starts


def test_tweet_tree_replays_across_a_restart_with_exact_line_numbers(spark, tmp_path):
    pick = random.Random(5)

    def write(name, ids):
        path = tmp_path / "stream" / name
        path.parent.mkdir(parents=True)
        noise = ["".join(pick.choices("abcdefghijklmnop", k=3000)) for _ in ids]
        tweets = [json.dumps(dict.fromkeys(M.TWEET_FIELDS, 1) | {"id_str": str(i), "lang": "en" if i % 2 else "fr", "text": t}) for i, t in zip(ids, noise)]
        path.write_bytes(bz2.compress("\n".join(["", *tweets[:5], "", *tweets[5:]]).encode() + b"\n", 1))

    def replay():
        stream = A.tweet_archive_stream(spark, str(tmp_path / "stream"), max_files_per_trigger=1)
        run_to_end([R.replay_tweets(spark, stream, str(tmp_path / "out"))])
        return sorted(int(json.loads(bytes(r.payload))["id_str"]) for r in sinks.read_appended(spark, f"{tmp_path}/out/topic").collect())

    write("2018-01/02/03-000.json.bz2", range(400))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200k")  # several tasks for one file
    try:
        lines = A.read_tweet_archive(spark, str(tmp_path / "stream"))
        assert lines.rdd.getNumPartitions() > 1
        found = {int(json.loads(r.line)["id_str"]): r.line_no for r in lines.collect()}
        assert found == {i: i + 2 + (i >= 5) for i in range(400)}
        assert replay() == list(range(1, 400, 2))
        write("2018-02/01/00-000.json.bz2", range(400, 410))
        assert replay() == replay() == list(range(1, 410, 2))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_whole_table_comes_back_from_the_topic(spark, tmp_path):
    from moodstream.plans.streams import write_topic
    rows = [("f", i, None if i % 5 == 0 else b, b) for i, b in enumerate(BODIES * 3)]
    spark.createDataFrame(rows, "source_file string, line_no bigint, author string, body string").write.parquet(f"{tmp_path}/comment_archive.parquet")
    for _ in range(2):
        assert sorted(map(tuple, write_topic(spark, str(tmp_path), out=str(tmp_path / "out")).collect())) == sorted(rows, key=lambda r: r[1])
