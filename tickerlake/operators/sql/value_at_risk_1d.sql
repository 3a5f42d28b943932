-- value at risk 1d of every clean tick.
WITH processed AS (
{processed_ticks}
)
SELECT ticker, "timestamp", value_at_risk_1d FROM processed
