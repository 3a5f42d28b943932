-- Processed ticks computed from the records of landed files.
WITH quotes_raw AS (
{landed_records}
)
SELECT * FROM (
{processed_ticks}
)
