-- Bars of tracked tickers (exact text match), repeats kept.
SELECT b.ticker, timezone('UTC', b.bar_time) AS bar_time, b.open, b.high, b.low, b.close, b.volume
FROM bars b WHERE b.ticker IN (SELECT ticker FROM watchlist)
