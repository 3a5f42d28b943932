"""Quote assembly and monitoring on small built tables."""

import datetime as dt

from tickerlake.operators import quotes

UTC = dt.timezone.utc
BARS = "ticker string, bar_time timestamp, open double, high double, low double, close double, volume bigint"
PROFILES = ("ticker string, market_cap bigint, pe_ratio double, sector string, industry string, "
            "fifty_two_week_high double, fifty_two_week_low double, moving_avg_50 double, "
            "moving_avg_200 double")


def _bars(spark, rows):
    return spark.createDataFrame(rows, BARS)


def test_assemble_quotes_defaults_and_guards(spark):
    t = dt.datetime(2026, 1, 15, 19, 59, tzinfo=UTC)
    bars = _bars(spark, [
        ("AAA", t, 192.5, 194.2, 191.8, 193.4, 52_000_000),
        ("AAA", t - dt.timedelta(minutes=1), 1.0, 1.0, 1.0, 1.0, 1),
        ("BBB", t, 10.0, 10.0, 10.0, 10.0, 5),
        ("CCC", t, 10.0, 10.0, 10.0, float("nan"), 5),
        ("DDD", t + dt.timedelta(hours=1), 10.0, 10.0, 10.0, 10.0, 5),
    ])
    profiles = spark.createDataFrame([
        ("AAA", 3_000_000_000_000, 28.5, "Technology", "Consumer Electronics", 220.0, 164.0, 188.0, 182.0),
        ("BBB", None, None, None, None, 50.0, 50.0, None, None),
    ], PROFILES)
    watch = spark.createDataFrame([("AAA",), ("BBB",), ("CCC",), ("DDD",), ("ZZZ",)], "ticker string")
    out = {r.ticker: r for r in quotes.assemble_quotes(bars, profiles, watch, "2026-01-15T20:00:00Z").collect()}
    assert set(out) == {"AAA", "BBB"}
    a = out["AAA"]
    assert a.timestamp == "2026-01-15T20:00:00+00:00"
    assert (a.close, a.volume, a.above_50ma, a.position_in_52w_range) == (193.4, 52_000_000, True, 52.5)
    b = out["BBB"]
    assert (b.market_cap, b.pe_ratio, b.sector, b.industry) == (0, 0.0, "Unknown", "Unknown")
    assert b.above_50ma is None and b.position_in_52w_range is None


def test_stale_bar_fetched_twice_gives_two_quotes(spark):
    t = dt.datetime(2026, 1, 15, 15, 0, tzinfo=UTC)
    bars = _bars(spark, [("AAA", t, 1.0, 1.0, 1.0, 1.0, 1)])
    a = quotes.build_quotes(bars, "2026-01-15T15:01:00+00:00")
    b = quotes.build_quotes(bars, "2026-01-15T15:02:00+00:00")
    assert a.unionByName(b).select("timestamp").distinct().count() == 2


def test_latest_bar_tie_breaks(spark):
    t = dt.datetime(2026, 1, 15, 15, 0, tzinfo=UTC)
    bars = _bars(spark, [
        ("AAA", t, 1.0, 1.0, 1.0, 5.0, None),
        ("AAA", t, 1.0, 1.0, 1.0, 4.0, 10),
        ("AAA", t, 1.0, 1.0, 1.0, float("nan"), 10),
        ("AAA", t, 1.0, 1.0, 1.0, 3.0, 10),
    ])
    r = quotes.latest_bar(bars).collect()[0]
    assert (r.volume, r.close) == (10, 4.0)


def test_missing_tickers_and_watchlist_filter(spark):
    t = dt.datetime(2026, 1, 15, 15, 0, tzinfo=UTC)
    bars = _bars(spark, [("AAA", t, 1.0, 1.0, 1.0, 1.0, 1), ("aaa", t, 1.0, 1.0, 1.0, 1.0, 1)])
    watch = spark.createDataFrame([("AAA",), ("AAA",), ("ZZZ",)], "ticker string")
    assert quotes.filter_watchlist(bars, watch).count() == 1
    assert [r.ticker for r in quotes.missing_tickers(watch, bars).collect()] == ["ZZZ"]


def test_snapshot_uses_latest_bar_of_each_interval(spark):
    t = dt.datetime(2026, 1, 15, 15, 0, tzinfo=UTC)
    bars = _bars(spark, [("AAA", t, 1.0, 1.0, 1.0, 1.0, 1), ("AAA", t, 1.0, 1.0, 1.0, 2.0, 9),
                         ("AAA", t + dt.timedelta(minutes=1), 1.0, 1.0, 1.0, 3.0, 1)])
    profiles = spark.createDataFrame([], PROFILES)
    watch = spark.createDataFrame([("AAA",)], "ticker string")
    out = quotes.snapshot_quotes(bars, profiles, watch).orderBy("window_start").collect()
    assert [(r.close, r.timestamp) for r in out] == [
        (2.0, "2026-01-15T15:01:00+00:00"), (3.0, "2026-01-15T15:02:00+00:00")]
