"""The bucketed row-frame windows equal plain per-key windows for any data
and any bucket width."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tickerlake.operators.indicators import LOOKBACK, running_means, window_columns
from tickerlake.operators.rolling import bucketed_sequence_windows

EPOCH = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)

series_rows = st.lists(
    st.tuples(
        st.sampled_from(["A", "B", "C"]),
        st.integers(min_value=0, max_value=5 * 86_400),
        st.integers(min_value=1, max_value=50_000),
        st.integers(min_value=1, max_value=1_000),
    ),
    min_size=1,
    max_size=120,
    unique_by=lambda r: (r[0], r[1]),
)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=series_rows, bucket_seconds=st.sampled_from([60, 600, 3_600, 86_400, 10 * 86_400]))
def test_bucketed_windows_equal_plain_windows(spark, rows, bucket_seconds):
    data = [(t, EPOCH + dt.timedelta(seconds=s), cents / 100.0, vol) for t, s, cents, vol in rows]
    df = spark.createDataFrame(data, "ticker string, timestamp timestamp, close double, volume bigint")
    got = bucketed_sequence_windows(df, "ticker", "timestamp", LOOKBACK, window_columns,
                                    bucket_seconds)
    want = df.withColumns(window_columns(["ticker"]))
    assert got.count() == len(rows)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_lag_only_lookback(spark):
    data = [("A", EPOCH + dt.timedelta(hours=h), float(h), 1) for h in range(50)]
    df = spark.createDataFrame(data, "ticker string, timestamp timestamp, close double, volume bigint")

    def prev(parts):
        return {"prev": F.lag("close").over(Window.partitionBy(*parts).orderBy("timestamp"))}

    got = bucketed_sequence_windows(df, "ticker", "timestamp", 1, prev, 3_600 * 7)
    out = {r.close: r.prev for r in got.collect()}
    assert out[0.0] is None and all(out[float(h)] == h - 1 for h in range(1, 50))


def test_moving_averages_need_few_window_functions(spark):
    ticks = spark.createDataFrame([], "ticker string, timestamp timestamp, close double")
    means = ticks.withColumns(running_means(["ticker"], {"ma_7": 7, "ma_14": 14, "ma_30": 30}))
    assert means._jdf.queryExecution().optimizedPlan().toString().count("windowspecdefinition(") <= 20
