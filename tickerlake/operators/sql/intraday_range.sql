-- intraday range of every clean tick.
WITH processed AS (
{processed_ticks}
)
SELECT ticker, "timestamp", intraday_range FROM processed
