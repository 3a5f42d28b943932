-- Whether each ticker's latest close is above its 50-day average.
WITH q AS (
{latest_quote_inputs}
)
SELECT ticker, close, moving_avg_50,
       CASE WHEN close <> 0 AND moving_avg_50 <> 0 THEN close > moving_avg_50 END AS above_50ma
FROM q
