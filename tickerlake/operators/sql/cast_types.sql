-- Typed raw fields; no row dropped.
SELECT ticker, {parsed_event_time} AS "timestamp", CAST(open AS DOUBLE) AS open,
       CAST(high AS DOUBLE) AS high, CAST(low AS DOUBLE) AS low, CAST(close AS DOUBLE) AS close,
       CAST(volume AS BIGINT) AS volume, CAST(market_cap AS BIGINT) AS market_cap
FROM quotes_raw
