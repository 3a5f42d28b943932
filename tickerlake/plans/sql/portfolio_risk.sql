-- Per (ticker, sector, risk tier) in 2026: exact mean price and volatility,
-- worst value at risk and tick count.
WITH processed AS (
{processed_ticks}
),
sums AS (
    SELECT ticker, sector, risk_tier,
           sum(round(close * 100000000)::HUGEINT) AS cs, count(close) AS cn,
           sum(round(volatility_7d * 100000000)::HUGEINT) AS ts, count(volatility_7d) AS tn,
           max(value_at_risk_1d) AS max_var_1d,
           count(*) AS data_points
    FROM processed
    WHERE year = 2026
    GROUP BY ticker, sector, risk_tier
)
SELECT ticker, sector,
       ((2 * cs + cn * 1000000) // (2 * cn * 1000000)) / 100.0 AS avg_price,
       CASE WHEN tn > 0 THEN ((2 * ts + tn * 10000) // (2 * tn * 10000)) / 10000.0 END
           AS avg_volatility,
       max_var_1d, risk_tier, data_points
FROM sums
ORDER BY avg_volatility DESC NULLS LAST
