-- Clean ticks: typed, normalised, checked and deduplicated raw quotes with
-- calendar columns (DuckDB dialect).  NaN checks use isfinite, which DuckDB
-- evaluates correctly inside pushed-down Parquet filters.
WITH typed AS (
    SELECT
        upper(trim(ticker)) AS ticker,
        {parsed_event_time} AS ts,
        open, high, low, close, volume, market_cap, pe_ratio, sector, industry,
        fifty_two_week_high, fifty_two_week_low, moving_avg_50, moving_avg_200,
        source, pipeline_version, landed_at
    FROM quotes_raw
),
checked AS (
    SELECT * FROM typed
    WHERE ticker IS NOT NULL AND ts IS NOT NULL AND volume IS NOT NULL
      AND close IS NOT NULL AND isfinite(close) AND close > 0
      AND open IS NOT NULL AND isfinite(open) AND open > 0
      AND volume > 0
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY ticker, ts
        ORDER BY volume DESC NULLS LAST, close DESC NULLS LAST, landed_at ASC NULLS FIRST,
                 open NULLS FIRST, high NULLS FIRST, low NULLS FIRST, market_cap NULLS FIRST,
                 pe_ratio NULLS FIRST, sector NULLS FIRST, industry NULLS FIRST,
                 fifty_two_week_high NULLS FIRST, fifty_two_week_low NULLS FIRST,
                 moving_avg_50 NULLS FIRST, moving_avg_200 NULLS FIRST, source NULLS FIRST,
                 pipeline_version NULLS FIRST) AS rn
    FROM checked
)
SELECT
    ticker,
    ts AS "timestamp",
    open, high, low, close, volume, market_cap, pe_ratio,
    array_to_string(list_transform(string_split(lower(sector), ' '),
                    lambda w: upper(w[1:1]) || w[2:]), ' ') AS sector,
    industry, fifty_two_week_high, fifty_two_week_low, moving_avg_50, moving_avg_200,
    source, pipeline_version, timezone('UTC', landed_at) AS landed_at,
    CAST(ts AS DATE) AS date,
    CAST(year(ts) AS INTEGER) AS year,
    CAST(month(ts) AS INTEGER) AS month,
    CAST(weekofyear(ts) AS INTEGER) AS week_of_year,
    CAST(dayofweek(ts) + 1 AS INTEGER) AS day_of_week,
    CAST(hour(ts) AS INTEGER) AS hour
FROM ranked
WHERE rn = 1
