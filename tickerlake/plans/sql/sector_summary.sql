-- Per sector in 2026: distinct tickers and exact means rounded half up.
WITH processed AS (
{processed_ticks}
),
sums AS (
    SELECT sector,
           count(DISTINCT ticker) AS num_stocks,
           sum(volume::HUGEINT) AS vs, count(volume) AS vn,
           sum(round(close * 100000000)::HUGEINT) AS cs, count(close) AS cn,
           sum(round(volatility_7d * 100000000)::HUGEINT) AS ts, count(volatility_7d) AS tn
    FROM processed
    WHERE year = 2026
    GROUP BY sector
)
SELECT sector, num_stocks,
       CAST((2 * vs + vn) // (2 * vn) AS DOUBLE) AS avg_volume,
       ((2 * cs + cn * 1000000) // (2 * cn * 1000000)) / 100.0 AS avg_price,
       CASE WHEN tn > 0 THEN ((2 * ts + tn * 10000) // (2 * tn * 10000)) / 10000.0 END
           AS avg_volatility
FROM sums
ORDER BY avg_volatility DESC NULLS LAST
