-- price change pct of every clean tick.
WITH processed AS (
{processed_ticks}
)
SELECT ticker, "timestamp", price_change_pct FROM processed
