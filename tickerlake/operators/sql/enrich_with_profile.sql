-- Every bar with its profile fields, defaults for missing values.
SELECT b.ticker, timezone('UTC', b.bar_time) AS bar_time, b.open, b.high, b.low, b.close, b.volume,
       coalesce(p.market_cap, 0) AS market_cap, coalesce(p.pe_ratio, 0) AS pe_ratio,
       coalesce(p.sector, 'Unknown') AS sector, coalesce(p.industry, 'Unknown') AS industry,
       coalesce(p.fifty_two_week_high, 0) AS fifty_two_week_high,
       coalesce(p.fifty_two_week_low, 0) AS fifty_two_week_low,
       coalesce(p.moving_avg_50, 0) AS moving_avg_50,
       coalesce(p.moving_avg_200, 0) AS moving_avg_200
FROM bars b LEFT JOIN profiles p ON b.ticker = p.ticker
