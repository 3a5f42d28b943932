-- Latest bar per ticker with its profile (defaults) and the close in cents.
WITH latest AS (
{latest_bar}
)
SELECT l.ticker,
       coalesce(CAST(round_even(TRY_CAST(CAST(l.close AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE), l.close) AS close,
       coalesce(p.moving_avg_50, 0) AS moving_avg_50,
       coalesce(p.fifty_two_week_low, 0) AS fifty_two_week_low,
       coalesce(p.fifty_two_week_high, 0) AS fifty_two_week_high
FROM latest l LEFT JOIN profiles p ON l.ticker = p.ticker
