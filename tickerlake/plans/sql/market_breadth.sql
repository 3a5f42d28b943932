-- Rising and falling tickers per date and sector; the mean change is exact, in
-- units of 1e-4, rounded half away from zero.
WITH days AS (
    SELECT *, CAST(round(price_change_pct * 10000) AS HUGEINT) AS units FROM ({daily_computed})
)
SELECT date, sector, count(*) AS num_stocks,
       count(*) FILTER (WHERE price_change > 0) AS advancers,
       count(*) FILTER (WHERE price_change < 0) AS decliners,
       count(*) FILTER (WHERE price_change = 0) AS unchanged,
       CAST(sum(volume) AS BIGINT) AS total_volume,
       sign(sum(units)) * ((2 * abs(sum(units)) + count(units)) // (2 * count(units))) / 10000.0 AS avg_change_pct
FROM days
GROUP BY date, sector
