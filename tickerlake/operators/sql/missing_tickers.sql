-- Watched tickers with no bars.
SELECT DISTINCT ticker FROM watchlist WHERE ticker NOT IN (SELECT ticker FROM bars)
