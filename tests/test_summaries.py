import datetime as dt
import re

from moodstream.operators import stats as S

EPOCH = re.compile(r"([0-9]+)(\.[0-9]+)?")


def _t(c):
    m = EPOCH.fullmatch(c) if isinstance(c, str) else None
    return int(m.group(1)) if m else None


def test_throughput_examples(spark):
    stats = spark.createDataFrame([(612288, 96), (5, 0), (3, None)], "messages bigint, seconds bigint")
    got = [r.messages_per_sec for r in S.throughput(stats).collect()]
    assert got == [6378.0, None, None]


def test_processing_stats_truncates_and_handles_empty(spark):
    rows = [(dt.datetime(2018, 1, 1, 0, 0, 0),), (dt.datetime(2018, 1, 1, 0, 0, 59, 900000),)]
    df = spark.createDataFrame(rows, "msg_ts timestamp")
    assert tuple(S.processing_stats(df).first()) == (2, 59)
    assert tuple(S.processing_stats(df.where("false")).first()) == (0, None)


def test_format_epoch_example(spark):
    from pyspark.sql import functions as F

    from moodstream.functions.timefmt import decimal_seconds, utc_text
    df = spark.createDataFrame([("1516913152",), ("1516913152.9",), ("abc",), ("",), ("-1.5",)], "c string")
    got = [r.t for r in df.select(utc_text(decimal_seconds(F.col("c"))).alias("t")).collect()]
    assert got == ["2018-01-25 20:45:52", "2018-01-25 20:45:52", None, None, "1969-12-31 23:59:59"]
