-- One row per ticker: its newest tick in 2026-01.
WITH processed AS (
{processed_ticks}
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY "timestamp" DESC) AS rn
    FROM processed
    WHERE year = 2026 AND month = 1
)
SELECT ticker, "timestamp" AS latest_timestamp, close AS latest_price,
       price_change_pct AS daily_change_pct, risk_tier, sector
FROM ranked
WHERE rn = 1
ORDER BY ticker
