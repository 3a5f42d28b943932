-- Daily bars per ticker (with their last tick's sector) and indicators over days.
WITH clean AS (
    SELECT q.ticker, q.date, CAST(q.date AS TIMESTAMP) AS "timestamp",
           arg_min(q.open, q."timestamp") AS open,
           max(q.high) FILTER (WHERE isfinite(q.high)) AS high,
           min(q.low) FILTER (WHERE isfinite(q.low)) AS low,
           arg_max(q.close, q."timestamp") AS close,
           CAST(sum(q.volume) AS BIGINT) AS volume,
           count(*) AS ticks,
           first(q.sector ORDER BY q."timestamp" DESC) AS sector
    FROM ({clean_quotes}) q
    GROUP BY q.ticker, q.date
),
{indicator_steps}
SELECT * FROM computed
