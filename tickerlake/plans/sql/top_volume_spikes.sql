-- The twenty 2026 spike ticks with the highest volume relative to vol_ma_7.
WITH processed AS (
{processed_ticks}
),
rated AS (
    SELECT *, volume / nullif(vol_ma_7, 0) * 100 AS ratio FROM processed
    WHERE year = 2026 AND volume_spike = 1
)
SELECT ticker, "timestamp", close, volume, vol_ma_7,
       coalesce(CAST(round(TRY_CAST(CAST(ratio AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE),
                ratio) AS volume_vs_avg_pct,
       price_change_pct
FROM rated
ORDER BY volume_vs_avg_pct DESC NULLS LAST, ticker, "timestamp"
LIMIT 20
