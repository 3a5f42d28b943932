-- Good messages parsed into typed raw quotes.
WITH m AS (
{message_status}
)
SELECT seq_no, timezone('UTC', arrival_ts) AS arrival_ts, partition_key,
{raw_record_fields}
FROM m
WHERE reason IS NULL
