-- above ma flags of every clean tick.
WITH processed AS (
{processed_ticks}
)
SELECT ticker, "timestamp", above_ma_7, above_ma_30 FROM processed
