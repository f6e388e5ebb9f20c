"""Physical-plan properties: no row-at-a-time Python, no single-task windows over the data,
filters and column pruning reaching the scans."""

import pytest

from moodstream.plans import  trends, tweets, words


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [trends.thread_count_window_trend, trends.thread_sentiment_ewma, trends.tweet_time_trend])
def test_keyed_windows_never_use_one_task(spark, sf001, job):
    assert "SinglePartition" not in _plan(job(spark, sf001))


def test_scan_prunes_columns_and_pushes_topic(spark, sf001):
    plan = _plan(words.comment_word_counts(spark, sf001))
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,comments.scored)]" in plan
    assert "ReadSchema: struct<topic:string,payload:binary>" in plan
