-- volume spike of every clean tick.
WITH processed AS (
{processed_ticks}
)
SELECT ticker, "timestamp", volume_spike FROM processed
