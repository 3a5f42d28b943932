-- Raw quotes whose close, open and volume are all above zero.
SELECT ticker, timestamp, open, high, low, close, volume, market_cap, pe_ratio, sector, industry,
       fifty_two_week_high, fifty_two_week_low, moving_avg_50, moving_avg_200, source,
       pipeline_version, above_50ma, position_in_52w_range,
       timezone('UTC', landed_at) AS landed_at
FROM quotes_raw
WHERE close > 0 AND isfinite(close) AND open > 0 AND isfinite(open) AND volume > 0
