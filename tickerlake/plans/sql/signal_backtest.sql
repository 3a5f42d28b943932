-- Following the trend signals day by day against holding, per ticker.
WITH signals AS (
    SELECT ticker, date, close, lead(close) OVER w AS next_close,
           CASE WHEN above_ma_7 = 1 AND above_ma_30 = 1 THEN 1
                WHEN above_ma_7 = 0 AND above_ma_30 = 0 THEN 0 END AS signal
    FROM ({daily_computed})
    WINDOW w AS (PARTITION BY ticker ORDER BY date)
),
positions AS (
    SELECT *, coalesce(last_value(signal IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY date), 0) AS held
    FROM signals
),
periods AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date)
              - row_number() OVER (PARTITION BY ticker, held ORDER BY date) AS run
    FROM positions WHERE next_close IS NOT NULL
),
trades AS (
    SELECT ticker, count(*) AS trades,
           count(*) FILTER (WHERE sold > bought) AS winning_trades
    FROM (SELECT ticker, run, arg_min(close, date) AS bought, arg_max(next_close, date) AS sold
          FROM periods WHERE held = 1 GROUP BY ticker, run)
    GROUP BY ticker
)
SELECT p.ticker, count(*) AS periods, CAST(sum(held) AS BIGINT) AS periods_held,
       coalesce(any_value(t.trades), 0) AS trades, coalesce(any_value(t.winning_trades), 0) AS winning_trades,
       product(CASE WHEN held = 1 THEN next_close / close ELSE 1 END) AS signal_growth,
       arg_max(next_close, date) / arg_min(close, date) AS hold_growth
FROM periods p LEFT JOIN trades t ON p.ticker = t.ticker
GROUP BY p.ticker
