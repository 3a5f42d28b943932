-- Bars as quote records fetched at 2026-01-15T20:00:00Z.
SELECT ticker, '2026-01-15T20:00:00+00:00' AS "timestamp",
       coalesce(CAST(round_even(TRY_CAST(CAST(open AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE), open) AS open,
       coalesce(CAST(round_even(TRY_CAST(CAST(high AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE), high) AS high,
       coalesce(CAST(round_even(TRY_CAST(CAST(low AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE), low) AS low,
       coalesce(CAST(round_even(TRY_CAST(CAST(close AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE), close) AS close,
       volume, 'market_feed' AS source, '1.0.0' AS pipeline_version
FROM bars
