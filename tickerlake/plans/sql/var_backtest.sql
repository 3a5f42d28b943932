-- Next-day losses of each ticker against its one-day value at risk.
WITH days AS (
    SELECT ticker, value_at_risk_1d AS var_1d,
           close - lead(close) OVER (PARTITION BY ticker ORDER BY date) AS fall
    FROM ({daily_computed})
),
forecasts AS (
    SELECT ticker, var_1d, CAST(round(CAST(CAST(fall AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS loss
    FROM days
    WHERE var_1d IS NOT NULL AND fall IS NOT NULL
)
SELECT ticker, count(*) AS forecasts, count(*) FILTER (WHERE loss > var_1d) AS exceptions,
       count(*) FILTER (WHERE loss > var_1d) / count(*) * 100 AS exception_pct,
       avg(var_1d) AS avg_var_1d,
       list_sort(list(loss))[(95 * count(*) + 99) // 100] AS loss_95,
       count(*) FILTER (WHERE loss > var_1d) * 20 <= count(*) AS within_95
FROM forecasts
GROUP BY ticker
