-- Periods at whose end an alarm holds: throttling (300 s, sum > 10, two
-- consecutive periods) and failed tasks (3600 s, sum > 5, one period).
WITH rules(alarm, metric, p, threshold, n) AS (
    VALUES ('throttling', 'write_throttled', 300, 10, 2),
           ('failed_tasks', 'failed_tasks', 3600, 5, 1)
),
sums AS (
    SELECT r.alarm, r.p, r.threshold, r.n,
           CAST(floor(epoch(m.ts) / r.p) AS BIGINT) AS k, sum(m.value) AS s
    FROM service_metrics m JOIN rules r ON m.metric = r.metric
    GROUP BY ALL
),
runs AS (
    SELECT a.alarm, a.p, a.k, a.s,
           (SELECT count(*) FROM sums b
            WHERE b.alarm = a.alarm AND b.k > a.k - a.n AND b.k <= a.k AND b.s > b.threshold) AS breaches,
           a.n
    FROM sums a
    WHERE a.s > a.threshold
)
SELECT alarm, timezone('UTC', to_timestamp(k * p)) AS period_start,
       timezone('UTC', to_timestamp((k + 1) * p)) AS period_end,
       CAST(s AS BIGINT) AS period_sum
FROM runs
WHERE breaches = n
