from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from moodstream.operators import trend as TR
from moodstream.operators.sequence import ordered_index
from tests import brute

# Made-up rows: keys drawn from a few values, one of them dominant, orders unique.
rows_strategy = st.lists(st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b", None]),
                                   st.floats(0, 1, allow_nan=False)), min_size=1, max_size=120)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, partitions=st.integers(1, 7), descending=st.booleans())
def test_ordered_index_matches_sorting(spark, rows, partitions, descending):
    data = [(k, i, x) for i, (k, x) in enumerate(rows)]
    df = spark.createDataFrame(data, "k string, o long, x double")
    got = {(r.k, r.o): r._idx for r in ordered_index(df, ["o"], ["k"], descending=descending, partitions=partitions).collect()}
    want = {}
    for key in {k for k, _, _ in data}:
        orders = sorted((o for k, o, _ in data if k == key), reverse=descending)
        want.update({(key, o): i for i, o in enumerate(orders)})
    assert got == want


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.tuples(st.floats(0, 1), st.floats(0, 1), st.floats(0, 1)), min_size=1, max_size=60),
       n=st.integers(1, 12), partitions=st.integers(1, 5))
def test_count_windows_match_fold_and_count_law(spark, values, n, partitions):
    import datetime as dt
    t0 = dt.datetime(2018, 1, 1)
    data = [(t0 + dt.timedelta(seconds=i), 0, i, i, *v) for i, v in enumerate(values)]
    df = spark.createDataFrame(data, "msg_ts timestamp, topic_partition int, msg_offset bigint, label bigint, "
                                     "neg double, neu double, pos double")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        got = {r.window_id: r for r in TR.count_window_trend(df, n).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert len(got) == len(values) // n
    for w, r in got.items():
        want = brute.normalised(brute.fold(values[w * n:(w + 1) * n]))
        assert r.label == (w + 1) * n - 1
        for a, b in zip([r.neg, r.neu, r.pos], want):
            assert (a is None and b is None) or abs(a - b) < 1e-9
