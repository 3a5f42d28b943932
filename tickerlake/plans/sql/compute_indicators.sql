-- Indicator and risk columns of every clean tick.
WITH processed AS (
{processed_ticks}
)
SELECT ticker, "timestamp", price_change, price_change_pct, intraday_range,
       intraday_range_pct, ma_7, ma_14, ma_30, vol_ma_7, volatility_7d, above_ma_7,
       above_ma_30, volume_spike, value_at_risk_1d, risk_tier
FROM processed
