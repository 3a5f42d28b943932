-- Where each ticker's latest close sits in its 52-week range, in percent.
WITH q AS (
{latest_quote_inputs}
)
SELECT ticker, close, fifty_two_week_low, fifty_two_week_high,
       CASE WHEN fifty_two_week_low <> 0 AND fifty_two_week_high <> 0
                 AND fifty_two_week_high > fifty_two_week_low
            THEN CAST(round_even(CAST(CAST((close - fifty_two_week_low)
                 / (fifty_two_week_high - fifty_two_week_low) * 100 AS VARCHAR)
                 AS DECIMAL(38,18)), 2) AS DOUBLE) END AS position_in_52w_range
FROM q
