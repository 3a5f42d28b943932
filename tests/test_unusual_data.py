"""Valid input unlike everyday quotes: it must neither stop a job nor change or
lose a row."""

import gzip
import json

import pytest
from pyspark.sql import functions as F
from tickerlake.functions.parsing import parse_event_time
from tickerlake.operators import indicators
from tickerlake.sources import messages


def test_one_object_messages(spark):
    rows = [(1, b'{"ticker":"A","meta":{"x":1}}'), (2, b"{'a':1}"), (3, b'{"a":1}{"b":2}'), (4, b"{abc}")]
    frame = spark.createDataFrame(rows, "n int, data binary").select("n", messages.message_status(F.col("data")).alias("s"))
    assert {r.n: r.s for r in frame.collect()} == {1: None, 2: "json", 3: "json", 4: "json"}


def test_means_of_many_high_prices(spark):
    ticks = spark.range(140_000).select(
        F.lit("A").alias("ticker"), F.timestamp_seconds("id").alias("timestamp"), F.lit(700_000.01).alias("close")
    )
    means = ticks.withColumns(indicators.running_means(["ticker"], {"ma": 30}))
    assert [r.ma for r in means.select("ma").distinct().collect()] == [700_000.01]


def test_long_fractions_of_a_second(spark):
    frame = spark.createDataFrame([("2026-01-05T14:30:00.1234567Z",), ("2026-01-05T14:30:00.12+00:00",)], "t string")
    got = [str(r[0]) for r in frame.select(parse_event_time("t")).collect()]
    assert got[0].endswith("14:30:00.123456")
