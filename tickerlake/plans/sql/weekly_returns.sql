-- Per ticker and ISO week of ISO year 2026: range, first and last close,
-- volume and return.
WITH processed AS (
{processed_ticks}
)
SELECT ticker, CAST(isoyear("timestamp") AS INTEGER) AS week_year, week_of_year,
       min(close) AS week_low, max(close) AS week_high,
       arg_min(close, "timestamp") AS week_open, arg_max(close, "timestamp") AS week_close,
       CAST(sum(volume) AS BIGINT) AS total_volume,
       (arg_max(close, "timestamp") / arg_min(close, "timestamp") - 1) * 100
           AS weekly_return_pct
FROM processed
WHERE isoyear("timestamp") = 2026
GROUP BY ticker, isoyear("timestamp"), week_of_year
