-- One quote per watched ticker from its latest bar at or before 2026-01-15 20:00 UTC.
WITH bars_asof AS (
    SELECT * FROM bars
    WHERE bar_time <= TIMESTAMPTZ '2026-01-15 20:00:00+00'
      AND ticker IN (SELECT ticker FROM watchlist)
),
chosen AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY ticker
            ORDER BY bar_time DESC, volume DESC NULLS LAST,
                     (close IS NOT NULL AND isfinite(close)) DESC,
                     CASE WHEN isfinite(close) THEN close END DESC NULLS LAST,
                     open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST) AS rn
        FROM bars_asof
    ) WHERE rn = 1 AND volume IS NOT NULL AND close IS NOT NULL AND isfinite(close)
),
q AS (
    SELECT c.ticker,
           coalesce(CAST(round_even(TRY_CAST(CAST(c.open AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE), c.open) AS open,
           coalesce(CAST(round_even(TRY_CAST(CAST(c.high AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE), c.high) AS high,
           coalesce(CAST(round_even(TRY_CAST(CAST(c.low AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE), c.low) AS low,
           CAST(round_even(CAST(CAST(c.close AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS close,
           c.volume,
           coalesce(p.market_cap, 0) AS market_cap, coalesce(p.pe_ratio, 0) AS pe_ratio,
           coalesce(p.sector, 'Unknown') AS sector, coalesce(p.industry, 'Unknown') AS industry,
           coalesce(p.fifty_two_week_high, 0) AS fifty_two_week_high,
           coalesce(p.fifty_two_week_low, 0) AS fifty_two_week_low,
           coalesce(p.moving_avg_50, 0) AS moving_avg_50,
           coalesce(p.moving_avg_200, 0) AS moving_avg_200
    FROM chosen c LEFT JOIN profiles p ON c.ticker = p.ticker
)
SELECT ticker, '2026-01-15T20:00:00+00:00' AS "timestamp", open, high, low, close, volume,
       market_cap, pe_ratio, sector, industry, fifty_two_week_high, fifty_two_week_low,
       moving_avg_50, moving_avg_200, 'market_feed' AS source, '1.0.0' AS pipeline_version,
       CASE WHEN close <> 0 AND moving_avg_50 <> 0 THEN close > moving_avg_50 END AS above_50ma,
       CASE WHEN fifty_two_week_low <> 0 AND fifty_two_week_high <> 0
                 AND fifty_two_week_high > fifty_two_week_low
            THEN CAST(round_even(CAST(CAST((close - fifty_two_week_low)
                 / (fifty_two_week_high - fifty_two_week_low) * 100 AS VARCHAR)
                 AS DECIMAL(38,18)), 2) AS DOUBLE) END AS position_in_52w_range
FROM q
