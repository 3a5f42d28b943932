"""Daily bars, value-at-risk backtest, rejected quotes and publishing batches on small rows."""

import datetime as dt
import re

from tests.conftest import quote, raw_frame
from tickerlake.operators import cleaning
from tickerlake.plans import daily

UTC = dt.timezone.utc


def test_days_combine_ticks(spark):
    rows = [quote(timestamp=f"2026-01-0{day}T1{hour}:00:00Z", open=close - 1, high=high, low=close - 2, close=close, volume=10)
            for day, hour, close, high in [(5, 4, 10.0, 12.0), (5, 5, 20.0, float("nan")), (7, 4, 15.0, None)]]
    got = daily.daily_indicators(cleaning.clean_quotes(raw_frame(spark, rows))).orderBy("date").collect()
    assert [(r.open, r.high, r.low, r.close, r.volume, r.ticks) for r in got] == [
        (9.0, 12.0, 8.0, 20.0, 20, 2), (14.0, None, 13.0, 15.0, 10, 1)]
    assert [r.price_change for r in got] == [None, -5.0] and [r.ma_7 for r in got] == [20.0, 17.5]


def test_backtest_counts_losses_beyond_the_risk(spark):
    closes = [100.0, 101.0, 100.0, 50.0]
    rows = [quote(timestamp=f"2026-01-0{5 + i}T15:00:00Z", close=c) for i, c in enumerate(closes)]
    row = daily.var_backtest(cleaning.clean_quotes(raw_frame(spark, rows))).first()
    # The value at risk is in squared prices: 101 * 0.7071 * 1.645 covers even the fall by 50.
    assert (row.forecasts, row.exceptions, row.loss_95, row.within_95) == (2, 0, 50.0, True)


def test_every_dropped_quote_has_a_reason(spark):
    rows = [quote(), quote(), quote(ticker=" aapl", volume=1), quote(ticker=None), quote(timestamp=""),
            quote(open=float("nan")), quote(close=float("nan"), open=0.0)]
    raw = raw_frame(spark, rows).repartition(3)
    got = cleaning.rejected_quotes(raw)
    assert got.columns == [*raw.columns, "reason"]
    assert sorted(r.reason for r in got.collect()) == [
        "bad_timestamp", "duplicate", "duplicate", "missing_field", "missing_field", "not_positive"]
    assert got.count() + cleaning.clean_quotes(raw).count() == len(rows)


def test_rejected_quotes_shuffle_no_second_copy_of_a_row(spark, capsys):
    cleaning.rejected_quotes(raw_frame(spark, [quote(), quote()])).explain("formatted")
    nodes = capsys.readouterr().out.split("\n\n")
    exchanged = [n for n in nodes if re.match(r"\(\d+\) Exchange", n.strip())]
    assert exchanged and not [n for n in exchanged if "raw#" in n and ("place#" in n or "kept#" in n)]
