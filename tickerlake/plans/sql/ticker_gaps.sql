-- Ticks of 2026 more than a day after their ticker's previous tick (any year).
WITH processed AS (
{processed_ticks}
),
lagged AS (
    SELECT ticker, "timestamp", year,
           lag("timestamp") OVER (PARTITION BY ticker ORDER BY "timestamp") AS prev_timestamp
    FROM processed
)
SELECT ticker, "timestamp", prev_timestamp,
       (epoch_us("timestamp") - epoch_us(prev_timestamp)) / 1000000.0 AS gap_seconds
FROM lagged
WHERE year = 2026 AND (epoch_us("timestamp") - epoch_us(prev_timestamp)) / 1000000.0 > 86400
