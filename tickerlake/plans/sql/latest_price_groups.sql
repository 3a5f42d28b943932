-- Newest time per distinct (ticker, close, change, tier, sector) in 2026-01.
WITH processed AS (
{processed_ticks}
)
SELECT ticker, max("timestamp") AS latest_timestamp, close AS latest_price,
       price_change_pct AS daily_change_pct, risk_tier, sector
FROM processed
WHERE year = 2026 AND month = 1
GROUP BY ticker, close, price_change_pct, risk_tier, sector
ORDER BY ticker
