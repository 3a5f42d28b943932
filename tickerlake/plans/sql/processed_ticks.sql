-- Processed ticks: clean ticks with rolling indicators and risk measures, in
-- the 35-column layout (DuckDB dialect).
WITH clean AS (
{clean_quotes}
),
{indicator_steps}
SELECT
    ticker, "timestamp", date, year, month, week_of_year, day_of_week, hour,
    open, high, low, close, volume,
    price_change, price_change_pct, intraday_range, intraday_range_pct,
    ma_7, ma_14, ma_30, vol_ma_7, volatility_7d, above_ma_7, above_ma_30,
    volume_spike, value_at_risk_1d, risk_tier,
    market_cap, pe_ratio, sector, industry, fifty_two_week_high, fifty_two_week_low,
    source, pipeline_version
FROM computed
