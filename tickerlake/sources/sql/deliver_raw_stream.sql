-- Good messages with their arrival-hour folders (UTC) and record text.
WITH m AS (
{message_status}
)
SELECT seq_no, partition_key, timezone('UTC', arrival_ts) AS arrival_ts,
       strftime(timezone('UTC', arrival_ts), '%Y') AS year,
       strftime(timezone('UTC', arrival_ts), '%m') AS month,
       strftime(timezone('UTC', arrival_ts), '%d') AS day,
       strftime(timezone('UTC', arrival_ts), '%H') AS hour,
       record
FROM m
WHERE reason IS NULL
