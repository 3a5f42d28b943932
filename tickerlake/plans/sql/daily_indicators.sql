-- Daily bars per ticker with indicators over days.
SELECT
    ticker, date, open, high, low, close, volume, ticks,
    price_change, price_change_pct, intraday_range, intraday_range_pct,
    ma_7, ma_14, ma_30, vol_ma_7, volatility_7d, above_ma_7, above_ma_30,
    volume_spike, value_at_risk_1d, risk_tier
FROM ({daily_computed})
