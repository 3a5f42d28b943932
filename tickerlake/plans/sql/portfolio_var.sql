-- Daily return and value at risk of the watched tickers held in equal amounts.
WITH returns AS (
    SELECT ticker, date, (close / lag(close) OVER (PARTITION BY ticker ORDER BY date) - 1) * 100 AS return_pct
    FROM ({daily_computed})
    WHERE ticker IN (SELECT upper(trim(ticker)) FROM watchlist)
),
singles AS (
    SELECT *, 1.645 * stddev_samp(return_pct) OVER (
        PARTITION BY ticker ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS single_var
    FROM returns WHERE return_pct IS NOT NULL
),
portfolio AS (
    SELECT date, count(*) AS num_stocks, avg(return_pct) AS return_pct, avg(single_var) AS avg_single_var_1d
    FROM singles GROUP BY date
)
SELECT date, num_stocks, return_pct, stddev_samp(return_pct) OVER w AS volatility_7d,
       stddev_samp(return_pct) OVER w * 1.645 AS value_at_risk_1d, avg_single_var_1d
FROM portfolio
WINDOW w AS (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
