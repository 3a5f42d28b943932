-- vol ma 7 of every clean tick.
WITH processed AS (
{processed_ticks}
)
SELECT ticker, "timestamp", vol_ma_7 FROM processed
