-- Late ticks per landing hour, and the earlier landed ticks whose frames they reach.
WITH typed AS (
    SELECT upper(trim(ticker)) AS symbol, {parsed_event_time} AS ts, landed_at
    FROM quotes_raw
    WHERE volume > 0 AND isfinite(close) AND close > 0 AND isfinite(open) AND open > 0
),
ticks AS (
    SELECT symbol, ts, min(timezone('UTC', landed_at)) AS landed, date_trunc('hour', min(timezone('UTC', landed_at))) AS h
    FROM typed WHERE symbol IS NOT NULL AND ts IS NOT NULL
    GROUP BY ALL
),
late AS (
    SELECT * FROM (
        SELECT *, min(h) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS sooner
        FROM ticks)
    WHERE sooner < h
),
followers AS (
    SELECT late.h AS landing_hour, t.symbol, t.ts, t.h,
           row_number() OVER (PARTITION BY late.symbol, late.ts ORDER BY t.ts) AS place
    FROM late JOIN ticks t ON t.symbol = late.symbol AND t.ts > late.ts AND t.h <= late.h
),
recomputed AS (
    SELECT landing_hour, count(DISTINCT (symbol, ts)) AS rows_recomputed
    FROM followers WHERE place <= 29 AND h < landing_hour
    GROUP BY landing_hour
)
SELECT timezone('UTC', late.h) AS landing_hour, count(*) AS late_ticks,
       avg(epoch_us(landed) - epoch_us(ts)) / 1e6 AS avg_delay_s,
       max(epoch_us(landed) - epoch_us(ts)) / 1e6 AS max_delay_s,
       coalesce(any_value(rows_recomputed), 0) AS rows_recomputed
FROM late LEFT JOIN recomputed ON recomputed.landing_hour = late.h
GROUP BY late.h
