-- One raw quote per normalised ticker and parsed instant, fixed survivor.
WITH typed AS (
    SELECT upper(trim(ticker)) AS ticker_n, {parsed_event_time} AS ts, *
    FROM quotes_raw
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY ticker_n, ts
        ORDER BY volume DESC NULLS LAST, close DESC NULLS LAST, landed_at ASC NULLS FIRST,
                 open NULLS FIRST, high NULLS FIRST, low NULLS FIRST, market_cap NULLS FIRST,
                 pe_ratio NULLS FIRST, sector NULLS FIRST, industry NULLS FIRST,
                 fifty_two_week_high NULLS FIRST, fifty_two_week_low NULLS FIRST,
                 moving_avg_50 NULLS FIRST, moving_avg_200 NULLS FIRST, source NULLS FIRST,
                 pipeline_version NULLS FIRST, above_50ma NULLS FIRST,
                 position_in_52w_range NULLS FIRST) AS rn
    FROM typed
    WHERE ticker_n IS NOT NULL AND ts IS NOT NULL
)
SELECT ticker_n AS ticker, ts AS "timestamp", open, high, low, close, volume, market_cap,
       pe_ratio, sector, industry, fifty_two_week_high, fifty_two_week_low, moving_avg_50,
       moving_avg_200, source, pipeline_version, above_50ma, position_in_52w_range,
       timezone('UTC', landed_at) AS landed_at
FROM ranked
WHERE rn = 1
