-- Every version of each ticker's week that hourly runs over the landed quotes publish:
-- each run's report is computed anew from all quotes it sees.
WITH typed AS (
    SELECT upper(trim(ticker)) AS ticker, {parsed_event_time} AS ts, volume, close,
           date_trunc('hour', timezone('UTC', landed_at)) + INTERVAL 1 HOUR AS run
    FROM quotes_raw
    WHERE volume > 0 AND close > 0 AND isfinite(close) AND open > 0 AND isfinite(open)
),
landed AS (
    SELECT *, CAST(isoyear(ts) AS INTEGER) AS week_year, CAST(weekofyear(ts) AS INTEGER) AS week_of_year
    FROM typed WHERE ticker IS NOT NULL AND ts IS NOT NULL
),
runs AS (SELECT DISTINCT ticker, week_year, week_of_year, run FROM landed),
seen AS (
    SELECT r.ticker, r.week_year, r.week_of_year, r.run, l.ts,
           max({'volume': l.volume, 'close': l.close}) AS best
    FROM runs r JOIN landed l
      ON r.ticker = l.ticker AND r.week_year = l.week_year AND r.week_of_year = l.week_of_year AND l.run <= r.run
    GROUP BY ALL
),
report AS (
    SELECT ticker, week_year, week_of_year, run, date_trunc('week', max(ts)) + INTERVAL 7 DAY AS week_end,
           {'low': min(best.close), 'high': max(best.close), 'open': arg_min(best.close, ts),
            'close': arg_max(best.close, ts), 'volume': CAST(sum(best.volume) AS BIGINT)} AS v
    FROM seen GROUP BY ALL
),
published AS (
    SELECT *, lag(v) OVER (PARTITION BY ticker, week_year, week_of_year ORDER BY run) AS before FROM report
)
SELECT ticker, week_year, week_of_year,
       CAST(row_number() OVER (PARTITION BY ticker, week_year, week_of_year ORDER BY run) AS INTEGER) AS version,
       run AS published_at, run > week_end AS after_week_end,
       v.low AS week_low, v.high AS week_high, v.open AS week_open, v.close AS week_close,
       v.volume AS total_volume, (v.close / v.open - 1) * 100 AS weekly_return_pct
FROM published
WHERE v IS DISTINCT FROM before
