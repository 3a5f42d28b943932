-- Per publishing batch: records, sent, failed and running totals.
WITH b AS (
    SELECT batch_id, min(sent_at) AS first_sent_at, count(*) AS records,
           count(*) FILTER (WHERE ok) AS sent, count(*) FILTER (WHERE NOT ok) AS failed
    FROM delivery_outcomes
    GROUP BY batch_id
)
SELECT batch_id, timezone('UTC', first_sent_at) AS first_sent_at, records, sent, failed,
       CAST(sum(sent) OVER w AS BIGINT) AS total_sent,
       CAST(sum(failed) OVER w AS BIGINT) AS total_failed
FROM b
WINDOW w AS (ORDER BY first_sent_at, batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
