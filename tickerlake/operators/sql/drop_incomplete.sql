-- Raw quotes with ticker, close, timestamp and volume present (close not NaN).
SELECT ticker, timestamp, open, high, low, close, volume, market_cap, pe_ratio, sector, industry,
       fifty_two_week_high, fifty_two_week_low, moving_avg_50, moving_avg_200, source,
       pipeline_version, above_50ma, position_in_52w_range,
       timezone('UTC', landed_at) AS landed_at
FROM quotes_raw
WHERE ticker IS NOT NULL AND close IS NOT NULL AND isfinite(close)
  AND timestamp IS NOT NULL AND volume IS NOT NULL
