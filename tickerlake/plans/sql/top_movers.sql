-- The ten ticks of 2026-01-15 with the largest absolute percentage change.
WITH processed AS (
{processed_ticks}
)
SELECT ticker, close, price_change, price_change_pct, volume, sector
FROM processed
WHERE date = DATE '2026-01-15' AND price_change_pct IS NOT NULL
ORDER BY abs(price_change_pct) DESC, ticker, "timestamp"
LIMIT 10
