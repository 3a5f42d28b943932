-- Calendar parts of every distinct event time text that parses.
WITH parsed AS (
    SELECT DISTINCT timestamp AS timestamp_text, {parsed_event_time} AS ts FROM quotes_raw
)
SELECT timestamp_text, ts AS "timestamp", CAST(ts AS DATE) AS date,
       CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
       CAST(weekofyear(ts) AS INTEGER) AS week_of_year,
       CAST(dayofweek(ts) + 1 AS INTEGER) AS day_of_week, CAST(hour(ts) AS INTEGER) AS hour
FROM parsed
WHERE ts IS NOT NULL
