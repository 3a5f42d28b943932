-- Rows and distinct tickers per year and month of the processed ticks.
WITH processed AS (
{processed_ticks}
)
SELECT year, month, count(*) AS records, count(DISTINCT ticker) AS unique_tickers
FROM processed
GROUP BY year, month
ORDER BY year, month
