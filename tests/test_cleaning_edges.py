"""Edge cases of cleaning and indicators on small built rows."""

import datetime as dt
import math

from pyspark.sql import functions as F

from tests.conftest import quote, raw_frame, series
from tickerlake.operators import cleaning
from tickerlake.operators.indicators import with_indicators
from tickerlake.plans.etl import processed_ticks


def test_incomplete_and_non_positive_rows_are_dropped(spark):
    rows = [
        quote(ticker=None), quote(close=None), quote(timestamp=None), quote(volume=None),
        quote(close=0.0), quote(open=-1.0), quote(volume=0), quote(open=None),
        quote(open=float("nan")), quote(close=float("nan")),
        quote(timestamp="not-a-time"), quote(timestamp=""),
        quote(ticker="KEEP", high=None),
    ]
    out = cleaning.clean_quotes(raw_frame(spark, rows)).collect()
    assert [r.ticker for r in out] == ["KEEP"]
    ind = with_indicators(cleaning.clean_quotes(raw_frame(spark, rows))).collect()[0]
    assert ind.intraday_range is None and ind.intraday_range_pct is None


def test_same_tick_in_other_case_and_offset_is_one_row(spark):
    rows = [
        quote(ticker=" aapl", timestamp="2026-01-05T09:00:00-05:00", volume=5),
        quote(ticker="AAPL", timestamp="2026-01-05T14:00:00+00:00", volume=7),
        quote(ticker="AAPL ", timestamp="2026-01-05T14:00:00Z", volume=7, close=99.0),
    ]
    out = cleaning.clean_quotes(raw_frame(spark, rows)).collect()
    assert len(out) == 1
    # Highest volume wins, then highest close.
    assert out[0].volume == 7 and out[0].close == 100.0
    assert out[0].timestamp == dt.datetime(2026, 1, 5, 14, 0)


def test_survivor_prefers_earliest_landing_on_ties(spark):
    early = dt.datetime(2026, 1, 5, 15, 0, tzinfo=dt.timezone.utc)
    late = early + dt.timedelta(hours=3)
    rows = [quote(landed_at=late, industry="late"), quote(landed_at=early, industry="early")]
    out = cleaning.clean_quotes(raw_frame(spark, rows)).collect()
    assert [r.industry for r in out] == ["early"]


def test_sector_title_case_without_trim(spark):
    rows = [quote(sector="oil&gas  FINANCIAL services", ticker="A"), quote(sector=None, ticker="B")]
    out = {r.ticker: r.sector for r in cleaning.clean_quotes(raw_frame(spark, rows)).collect()}
    assert out == {"A": "Oil&gas  Financial Services", "B": None}


def test_calendar_columns_are_utc(spark):
    rows = [quote(timestamp="2025-12-29T23:30:00-05:00")]
    r = cleaning.clean_quotes(raw_frame(spark, rows)).collect()[0]
    assert (r.date, r.year, r.month, r.hour) == (dt.date(2025, 12, 30), 2025, 12, 4)
    assert (r.week_of_year, r.day_of_week) == (1, 3)


def test_ticks_days_apart_share_a_frame(spark):
    rows = series([100, 102], step_minutes=60 * 24 * 5)
    out = processed_ticks(raw_frame(spark, rows)).orderBy("timestamp").collect()
    assert out[1].ma_7 == 101.0 and out[1].price_change == 2.0


def test_tier_boundaries(spark):
    # Closes chosen so the 2-row sample deviation is exactly 1, 3 and 5.
    cases = {"A": (1.0, "MODERATE"), "B": (3.0, "ELEVATED"), "C": (5.0, "HIGH")}
    rows = []
    for t, (sd, _) in cases.items():
        d = sd * math.sqrt(2)
        rows += series([100.0, round(100.0 + d, 10)], ticker=t)
    out = processed_ticks(raw_frame(spark, rows)).where(F.col("price_change").isNotNull()).collect()
    got = {r.ticker: (r.volatility_7d, r.risk_tier) for r in out}
    for t, (sd, tier) in cases.items():
        assert got[t] == (sd, tier)


def test_flags_are_strict(spark):
    # Volume exactly twice the mean including itself: 100, 100, 400 -> mean 200.
    rows = series([100.0, 100.0, 100.0], volumes=[100, 100, 400])
    out = processed_ticks(raw_frame(spark, rows)).orderBy("timestamp").collect()
    assert out[2].vol_ma_7 == 200.0 and out[2].volume_spike == 0
    assert all(r.above_ma_7 == 0 for r in out)


def test_half_cent_mean_rounds_up(spark):
    rows = series([100.00, 100.01])
    out = processed_ticks(raw_frame(spark, rows)).orderBy("timestamp").collect()
    assert out[1].ma_7 == 100.01


def test_check_quote_contract_counts_every_rule(spark):
    rows = [
        quote(),
        quote(ticker=None, open=float("nan")),
        quote(high=1.0, low=2.0, volume=0),
        quote(ticker="aapl", source="other", pipeline_version=""),
        quote(position_in_52w_range=120.0),
    ]
    got = {r.rule: r.violations for r in cleaning.check_quote_contract(raw_frame(spark, rows)).collect()}
    assert got == {
        "required_fields": 1, "prices_positive": 1, "high_not_below_low": 1,
        "volume_positive": 1, "ticker_upper_case": 1, "source_expected": 1,
        "version_present": 1, "position_in_range": 1,
    }
