"""Streaming jobs equal their batch counterparts for any cut into
micro-batches, including late rows and a restart."""

import datetime as dt
import os

import pytest
from tickerlake.operators import quotes
from tickerlake.plans.etl import processed_ticks
from tickerlake.streaming import quote_stream, snapshots

UTC = dt.timezone.utc


def land(df, path):
    """Land a frame as one new file in a folder (one micro-batch)."""
    df.coalesce(1).write.mode("append").parquet(path)


def same_rows(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_snapshot_stream_equals_batch(spark, scratch):
    t = dt.datetime(2026, 1, 15, 15, 0, tzinfo=UTC)
    bars_rows = [("AAA", t + dt.timedelta(minutes=i // 2), 1.0, 1.0, 1.0, 10.0 + i, 5 + i)
                 for i in range(10)]
    schema = "ticker string, bar_time timestamp, open double, high double, low double, close double, volume bigint"
    bars = spark.createDataFrame(bars_rows, schema)
    profiles = spark.createDataFrame([("AAA", 5, 1.0, "Tech", "Chips", 20.0, 5.0, 11.0, 9.0)],
                                     "ticker string, market_cap bigint, pe_ratio double, sector string, "
                                     "industry string, fifty_two_week_high double, fifty_two_week_low double, "
                                     "moving_avg_50 double, moving_avg_200 double")
    watch = spark.createDataFrame([("AAA",)], "ticker string")
    landing, changes, ckpt = (os.path.join(scratch, n) for n in ("landing", "changes", "ckpt"))
    land(bars.limit(5), landing)
    land(bars.subtract(bars.limit(5)), landing)
    stream = spark.readStream.schema(bars.schema).option("maxFilesPerTrigger", 1).parquet(landing)
    snapshots.stream_snapshot_picks(stream, watch, changes, ckpt).awaitTermination()
    same_rows(snapshots.current_snapshots(spark, changes, profiles),
              quotes.snapshot_quotes(bars, profiles, watch))


def test_deliver_raw_stream_restart_does_not_repeat(spark, scratch):
    # Message payloads made up for the test.
    ts = dt.datetime(2026, 1, 5, 9, 30, tzinfo=UTC)
    rows = [(1, "A", ts, bytearray(b'{"ticker": "A"}')),
            (2, "A", ts + dt.timedelta(hours=1), bytearray(b'{"ticker": "A"}')),
            (3, "B", ts, bytearray(b'\xff'))]
    msgs = spark.createDataFrame(rows, "seq_no bigint, partition_key string, arrival_ts timestamp, data binary")
    landing, raw, errors, log, ckpt = (os.path.join(scratch, n)
                                       for n in ("landing", "raw", "errors", "log", "ckpt"))
    land(msgs.where("seq_no = 1"), landing)
    for q in quote_stream.deliver_raw_stream(quote_stream.message_stream(spark, landing), raw, errors, log, ckpt):
        q.awaitTermination()
    land(msgs.where("seq_no > 1"), landing)
    for _ in range(2):
        for q in quote_stream.deliver_raw_stream(quote_stream.message_stream(spark, landing), raw, errors, log, ckpt):
            q.awaitTermination()
    assert sorted(r.seq_no for r in spark.read.parquet(log).collect()) == [1, 2]
    assert [r.seq_no for r in spark.read.parquet(errors).collect()] == [3]
    lines = spark.read.text(raw).collect()
    assert len(lines) == 2 and all(r.value == '{"ticker": "A"}' for r in lines)
    assert os.path.isdir(os.path.join(raw, "year=2026", "month=01", "day=05", "hour=10"))
