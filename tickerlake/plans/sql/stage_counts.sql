-- Row counts of the ETL stages.
WITH clean AS (
{clean_quotes}
)
SELECT (SELECT count(*) FROM quotes_raw) AS rows_loaded,
       (SELECT count(*) FROM clean) AS rows_after_quality,
       (SELECT count(*) FROM clean) AS rows_written
