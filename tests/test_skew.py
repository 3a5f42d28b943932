"""A ticker holding most of the rows is cut into bounded buckets, and the
result does not change."""

import datetime as dt

from pyspark.sql import functions as F

from tickerlake.operators.indicators import LOOKBACK, window_columns
from tickerlake.operators.rolling import (
    bucketed_sequence_windows,
    estimate_bucket_seconds,
    time_bucket,
)

EPOCH = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)


def test_hot_ticker_is_split_into_bounded_buckets(spark):
    hot = spark.range(30_000).select(
        F.lit("HOT").alias("ticker"),
        (F.lit(EPOCH) + F.make_interval(secs=F.col("id") * 7)).alias("timestamp"),
        (F.lit(100.0) + (F.col("id") % 97) / 100).alias("close"),
        (F.col("id") % 1000 + 1).alias("volume"),
    )
    cold = spark.range(1_000).select(
        F.concat(F.lit("C"), (F.col("id") % 10).cast("string")).alias("ticker"),
        (F.lit(EPOCH) + F.make_interval(secs=F.col("id") * 191)).alias("timestamp"),
        (F.lit(50.0) + (F.col("id") % 13) / 100).alias("close"),
        (F.col("id") + 1).alias("volume"),
    )
    df = hot.unionByName(cold)
    width = estimate_bucket_seconds(df, "ticker", "timestamp", rows_per_bucket=2_000)
    sizes = (
        df.groupBy("ticker", time_bucket("timestamp", width).alias("b")).count()
        .where(F.col("ticker") == "HOT").agg(F.max("count"), F.count(F.lit(1))).first()
    )
    assert sizes[1] >= 10 and sizes[0] <= 4_000
    got = bucketed_sequence_windows(df, "ticker", "timestamp", LOOKBACK, window_columns, width)
    want = df.withColumns(window_columns(["ticker"]))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_far_off_timestamp_does_not_widen_buckets(spark):
    ticks = spark.range(5_000).select(F.lit("A").alias("ticker"), F.timestamp_seconds("id").alias("timestamp"))
    far = spark.sql("SELECT 'A' AS ticker, TIMESTAMP '9999-12-31 00:00:00' AS timestamp")
    widths = [estimate_bucket_seconds(df, "ticker", "timestamp", rows_per_bucket=100)
              for df in (ticks, ticks.unionByName(far))]
    assert widths == [1_728, 1_728]
