"""Golden values: the producer's sample record and an 8-tick series whose
expected indicators were worked out by hand with exact decimal arithmetic."""

import datetime as dt

import pytest

from tests.conftest import quote, raw_frame, series
from tickerlake.plans.etl import processed_ticks

GOLDEN = [
    # close, volume, price_change_pct, ma_7, ma_14 (= ma_30), vol_ma_7,
    # volatility_7d, volume_spike, value_at_risk_1d, risk_tier
    (100, 100, None, 100.00, 100.00, 100, None, 0, None, "HIGH"),
    (101, 100, 1.0000, 100.50, 100.50, 100, 0.7071, 0, 117.48, "LOW"),
    (103, 100, 1.9802, 101.33, 101.33, 100, 1.5275, 0, 258.81, "MODERATE"),
    (102, 100, -0.9709, 101.50, 101.50, 100, 1.2910, 0, 216.62, "MODERATE"),
    (108, 100, 5.8824, 102.80, 102.80, 100, 3.1145, 0, 553.32, "ELEVATED"),
    (95, 100, -12.0370, 101.50, 101.50, 100, 4.2308, 0, 661.17, "ELEVATED"),
    (110, 1000, 15.7895, 102.71, 102.71, 229, 5.0238, 1, 909.06, "HIGH"),
    (111, 100, 0.9091, 104.29, 103.75, 229, 5.7071, 0, 1042.09, "HIGH"),
]


@pytest.mark.parametrize("bucket_seconds", [60, 180, 86_400])
def test_golden_series(spark, bucket_seconds):
    rows = series([g[0] for g in GOLDEN], [g[1] for g in GOLDEN])
    out = processed_ticks(raw_frame(spark, rows), bucket_seconds).orderBy("timestamp").collect()
    assert len(out) == len(GOLDEN)
    for r, g in zip(out, GOLDEN):
        close, volume, pct, ma7, ma14, vol7, vty, spike, var, tier = g
        assert r.close == close and r.volume == volume
        assert r.price_change_pct == pct
        assert r.ma_7 == ma7 and r.ma_14 == ma14 and r.ma_30 == ma14
        assert r.vol_ma_7 == vol7
        assert r.volatility_7d == vty
        assert r.volume_spike == spike
        assert r.value_at_risk_1d == var
        assert r.risk_tier == tier


def test_sample_record(spark):
    # The producer's documented sample record, processed alone.
    row = quote(timestamp="2026-03-14T14:00:00+00:00", open=192.50, high=194.20, low=191.80,
                close=193.40, volume=52_000_000,
                landed_at=dt.datetime(2026, 3, 14, 14, 5, tzinfo=dt.timezone.utc))
    r = processed_ticks(raw_frame(spark, [row])).collect()[0]
    assert (r.intraday_range, r.intraday_range_pct) == (2.4, 1.2468)
    assert (r.date, r.hour, r.day_of_week, r.week_of_year) == (dt.date(2026, 3, 14), 14, 7, 11)
    assert (r.ma_7, r.ma_14, r.ma_30, r.vol_ma_7) == (193.4, 193.4, 193.4, 52_000_000.0)
    assert (r.above_ma_7, r.above_ma_30, r.volume_spike) == (0, 0, 0)
    assert r.price_change is None and r.price_change_pct is None
    assert r.volatility_7d is None and r.value_at_risk_1d is None
    assert r.risk_tier == "HIGH"


def test_single_indicator_operators_match_combined(spark):
    from tickerlake.operators import indicators as ind
    from tickerlake.operators.cleaning import clean_quotes

    rows = series([g[0] for g in GOLDEN], [g[1] for g in GOLDEN])
    clean = clean_quotes(raw_frame(spark, rows))
    one = ind.add_risk(ind.add_volatility_7d(ind.add_vol_ma_7(ind.moving_average(
        ind.add_price_change(clean, 120), rows=30, bucket_seconds=120), 120), 120))
    got = {r.timestamp: r for r in one.collect()}
    want = {r.timestamp: r for r in ind.with_indicators(clean, 120).collect()}
    for ts, w in want.items():
        g = got[ts]
        assert (g.price_change_pct, g.ma_30, g.vol_ma_7, g.volatility_7d, g.value_at_risk_1d,
                g.risk_tier) == (w.price_change_pct, w.ma_30, w.vol_ma_7, w.volatility_7d,
                                 w.value_at_risk_1d, w.risk_tier)
