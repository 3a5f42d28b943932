-- Processed ticks of 2026-01.
WITH processed AS (
{processed_ticks}
)
SELECT * FROM processed WHERE year = 2026 AND month = 1
