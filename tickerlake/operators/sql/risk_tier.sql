-- risk tier of every clean tick.
WITH processed AS (
{processed_ticks}
)
SELECT ticker, "timestamp", volatility_7d, risk_tier FROM processed
