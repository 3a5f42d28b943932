-- Ticks of 2026 where ma_7 rises above ma_30 against the previous tick of any year.
WITH processed AS (
{processed_ticks}
),
lagged AS (
    SELECT *, lag(ma_7) OVER w AS prev_ma_7, lag(ma_30) OVER w AS prev_ma_30
    FROM processed
    WINDOW w AS (PARTITION BY ticker ORDER BY "timestamp")
)
SELECT ticker, "timestamp", date, close, ma_7, ma_30
FROM lagged
WHERE year = 2026 AND ma_7 > ma_30 AND prev_ma_7 <= prev_ma_30
