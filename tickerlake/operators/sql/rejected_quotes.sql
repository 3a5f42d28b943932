-- Landed quotes that cleaning drops, with the first reason that applies.
WITH typed AS (
    SELECT *, upper(trim(ticker)) AS symbol, {parsed_event_time} AS ts FROM quotes_raw
),
judged AS (
    SELECT *, CASE
        WHEN ticker IS NULL OR timestamp IS NULL OR volume IS NULL OR close IS NULL OR NOT isfinite(close)
            THEN 'missing_field'
        WHEN ts IS NULL THEN 'bad_timestamp'
        WHEN close > 0 AND volume > 0 AND open IS NOT NULL AND isfinite(open) AND open > 0 THEN NULL
        ELSE 'not_positive' END AS fault
    FROM typed
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY fault, symbol, ts
        ORDER BY volume DESC, close DESC, landed_at NULLS FIRST, open, high NULLS FIRST, low NULLS FIRST,
                 market_cap NULLS FIRST, pe_ratio NULLS FIRST, sector NULLS FIRST, industry NULLS FIRST,
                 fifty_two_week_high NULLS FIRST, fifty_two_week_low NULLS FIRST,
                 moving_avg_50 NULLS FIRST, moving_avg_200 NULLS FIRST, source NULLS FIRST,
                 pipeline_version NULLS FIRST, ticker, timestamp, above_50ma NULLS FIRST,
                 position_in_52w_range NULLS FIRST) AS place
    FROM judged
)
SELECT * EXCLUDE (symbol, ts, fault, place), coalesce(fault, 'duplicate') AS reason
FROM ranked
WHERE fault IS NOT NULL OR place > 1
