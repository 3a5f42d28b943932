-- Raw quotes per arrival-hour folder (UTC, zero-padded text).
SELECT strftime(timezone('UTC', landed_at), '%Y') AS year,
       strftime(timezone('UTC', landed_at), '%m') AS month,
       strftime(timezone('UTC', landed_at), '%d') AS day,
       strftime(timezone('UTC', landed_at), '%H') AS hour,
       count(*) AS records
FROM quotes_raw
GROUP BY ALL
