-- Every tick of 2026 beside the first and last close of its ticker's week.
WITH ticks AS (
    SELECT * FROM ({processed_ticks}) WHERE year = 2026
),
weeks AS (
    SELECT ticker, week_of_year, arg_min(close, "timestamp") AS opened, arg_max(close, "timestamp") AS closed
    FROM ticks
    GROUP BY ALL
)
SELECT t.ticker, t.week_of_year, t.year, t.close AS week_low, t.close AS week_high,
       w.opened AS week_open, w.closed AS week_close, t.volume AS total_volume
FROM ticks t
JOIN weeks w USING (ticker, week_of_year)
ORDER BY t.ticker, t.week_of_year
