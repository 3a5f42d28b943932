-- Every tick of 2026 labelled from its position against the 7- and 30-tick means.
WITH processed AS (
{processed_ticks}
)
SELECT ticker, date, close, ma_7, ma_30, above_ma_7, above_ma_30,
       CASE WHEN above_ma_7 = 1 AND above_ma_30 = 1 THEN 'BULLISH'
            WHEN above_ma_7 = 0 AND above_ma_30 = 0 THEN 'BEARISH'
            ELSE 'NEUTRAL' END AS signal
FROM processed
WHERE year = 2026
ORDER BY ticker, date
