-- moving averages of every clean tick.
WITH processed AS (
{processed_ticks}
)
SELECT ticker, "timestamp", ma_7, ma_14, ma_30 FROM processed
