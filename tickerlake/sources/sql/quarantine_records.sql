-- Messages that are not valid UTF-8 holding exactly one JSON object.
WITH m AS (
{message_status}
)
SELECT seq_no, timezone('UTC', arrival_ts) AS arrival_ts, partition_key, data, reason FROM m WHERE reason IS NOT NULL
