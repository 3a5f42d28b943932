-- Rows per (year, month, ticker) folder of the processed table.
WITH processed AS (
{processed_ticks}
)
SELECT year, month, ticker, count(*) AS records
FROM processed
GROUP BY year, month, ticker
