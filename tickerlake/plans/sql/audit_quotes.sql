-- Ticks per ticker and date: closes outside their minute's bars, and repeated bars.
WITH ticks AS (
    SELECT ticker, date, "timestamp", close, volume,
           row_number() OVER w > 1
               AND open IS NOT DISTINCT FROM lag(open) OVER w AND high IS NOT DISTINCT FROM lag(high) OVER w
               AND low IS NOT DISTINCT FROM lag(low) OVER w AND close = lag(close) OVER w
               AND volume = lag(volume) OVER w AS is_repeat
    FROM ({clean_quotes})
    WINDOW w AS (PARTITION BY ticker ORDER BY "timestamp")
),
ranges AS (
    SELECT upper(trim(ticker)) AS ticker, date_trunc('minute', timezone('UTC', bar_time)) AS bar_minute,
           min(round_even(CAST(CAST(low AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE) AS lowest,
           max(round_even(CAST(CAST(high AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE) AS highest
    FROM bars
    WHERE high IS NOT NULL AND low IS NOT NULL AND isfinite(high) AND isfinite(low)
    GROUP BY 1, 2
)
SELECT t.ticker, t.date, count(*) AS ticks, count(lowest) AS checked,
       count(*) FILTER (WHERE close < lowest OR close > highest) AS off_price,
       count(*) FILTER (WHERE is_repeat) AS repeated,
       CAST(coalesce(sum(volume) FILTER (WHERE is_repeat), 0) AS BIGINT) AS repeated_volume
FROM ticks t LEFT JOIN ranges r ON t.ticker = r.ticker AND date_trunc('minute', t."timestamp") = r.bar_minute
GROUP BY t.ticker, t.date
