-- intraday range pct of every clean tick.
WITH processed AS (
{processed_ticks}
)
SELECT ticker, "timestamp", intraday_range_pct FROM processed
