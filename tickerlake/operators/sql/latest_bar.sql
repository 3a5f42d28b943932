-- Most recent bar per ticker: newest time, then highest volume, then highest
-- valid close.
SELECT ticker, timezone('UTC', bar_time) AS bar_time, open, high, low, close, volume FROM (
    SELECT *, row_number() OVER (
        PARTITION BY ticker
        ORDER BY bar_time DESC, volume DESC NULLS LAST,
                 (close IS NOT NULL AND isfinite(close)) DESC,
                 CASE WHEN isfinite(close) THEN close END DESC NULLS LAST,
                 open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST) AS rn
    FROM bars
) WHERE rn = 1
