-- Every 2026 tick with the first and last close of its ticker's ISO week in 2026.
WITH processed AS (
{processed_ticks}
)
SELECT ticker, "timestamp", week_of_year, close,
       first_value(close) OVER w AS week_open,
       last_value(close) OVER w AS week_close
FROM processed
WHERE year = 2026
WINDOW w AS (PARTITION BY ticker, week_of_year ORDER BY "timestamp"
             ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
