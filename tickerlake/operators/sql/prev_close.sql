-- Previous tick's close of every clean tick.
WITH clean AS (
{clean_quotes}
)
SELECT ticker, "timestamp", close,
       lag(close) OVER (PARTITION BY ticker ORDER BY "timestamp") AS prev_close
FROM clean
