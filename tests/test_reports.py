"""Report semantics on small built rows."""

import datetime as dt

from tests.conftest import raw_frame, series
from tickerlake.plans import reports
from tickerlake.plans.etl import processed_ticks

UTC = dt.timezone.utc


def _ticks(spark, rows):
    return processed_ticks(raw_frame(spark, rows))


def test_latest_price_one_row_per_ticker_groups_per_price(spark):
    rows = series([10.0, 11.0, 12.0], start=dt.datetime(2026, 1, 5, 15, tzinfo=UTC))
    ticks = _ticks(spark, rows)
    assert reports.latest_price_groups(ticks, 2026, 1).count() == 3
    latest = reports.latest_price(ticks, 2026, 1).collect()
    assert len(latest) == 1 and latest[0].latest_price == 12.0


def test_golden_cross_on_first_tick_of_year(spark):
    # Falling then rising closes: ma_7 crosses above ma_30 on the first 2026 tick.
    closes = [100.0 - i for i in range(30)] + [200.0]
    start = dt.datetime(2025, 12, 31, 23, 30, tzinfo=UTC)
    rows = series(closes, start=start)
    ticks = _ticks(spark, rows)
    crosses = reports.golden_cross(ticks, 2026, bucket_seconds=600).collect()
    assert [c.timestamp for c in crosses] == [dt.datetime(2026, 1, 1, 0, 0)]
    assert reports.golden_cross(ticks, 2025).count() == 0


def test_weekly_returns_groups_iso_week_across_years(spark):
    rows = series([100.0], start=dt.datetime(2025, 12, 29, 15, tzinfo=UTC)) + series(
        [110.0], start=dt.datetime(2026, 1, 2, 15, tzinfo=UTC))
    ticks = _ticks(spark, rows)
    out = reports.weekly_returns(ticks, 2026).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.week_year, r.week_of_year, r.week_open, r.week_close) == (2026, 1, 100.0, 110.0)
    assert abs(r.weekly_return_pct - 10.0) < 1e-9
    # The per-tick weekly report pairs the ISO week with the calendar year.
    assert reports.weekly_ticks(ticks, 2026).count() == 1


def test_top_movers_ties_are_stable(spark):
    rows = []
    for t in ["BBB", "AAA", "CCC"]:
        rows += series([100.0, 101.0], ticker=t, start=dt.datetime(2026, 1, 15, 15, tzinfo=UTC))
    ticks = _ticks(spark, rows)
    out = [r.ticker for r in reports.top_movers(ticks, "2026-01-15", k=2).collect()]
    assert out == ["AAA", "BBB"]


def test_top_volume_spikes_ratio(spark):
    rows = series([100.0] * 3, volumes=[100, 100, 1000], start=dt.datetime(2026, 1, 6, 15, tzinfo=UTC))
    out = reports.top_volume_spikes(_ticks(spark, rows), 2026).collect()
    assert len(out) == 1 and out[0].volume_vs_avg_pct == 250.0


def test_sector_summary_exact_means(spark):
    rows = series([100.00, 100.01], ticker="A", sector="Energy",
                  start=dt.datetime(2026, 1, 6, 15, tzinfo=UTC))
    out = reports.sector_summary(_ticks(spark, rows), 2026).collect()
    assert len(out) == 1
    assert (out[0].num_stocks, out[0].avg_price, out[0].avg_volume) == (1, 100.01, 100.0)


def test_ticker_gaps_across_the_year_boundary(spark):
    rows = series([10.0, 11.0], start=dt.datetime(2025, 12, 30, 15, tzinfo=UTC)) + series(
        [12.0, 13.0], start=dt.datetime(2026, 1, 5, 15, tzinfo=UTC))
    out = reports.ticker_gaps(_ticks(spark, rows), 2026, 86_400, bucket_seconds=3_600).collect()
    assert len(out) == 1
    assert out[0].timestamp == dt.datetime(2026, 1, 5, 15, 0)
    assert out[0].prev_timestamp == dt.datetime(2025, 12, 30, 15, 1)
    assert out[0].gap_seconds == (dt.timedelta(days=6) - dt.timedelta(minutes=1)).total_seconds()
