-- price change of every clean tick.
WITH processed AS (
{processed_ticks}
)
SELECT ticker, "timestamp", price_change FROM processed
