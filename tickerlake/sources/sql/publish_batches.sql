-- Quotes per one-minute batch of arrival; those without a ticker cannot be sent.
SELECT CAST(floor(epoch_us(landed_at) / 60000000) AS BIGINT) AS batch_id,
       make_timestamp(CAST(floor(epoch_us(landed_at) / 60000000) AS BIGINT) * 60000000) AS batch_start,
       count(*) AS records,
       count(*) FILTER (WHERE ticker <> '') AS sent,
       count(*) FILTER (WHERE ticker IS NULL OR ticker = '') AS failed
FROM quotes_raw
GROUP BY ALL
