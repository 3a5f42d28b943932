-- volatility 7d of every clean tick.
WITH processed AS (
{processed_ticks}
)
SELECT ticker, "timestamp", volatility_7d FROM processed
