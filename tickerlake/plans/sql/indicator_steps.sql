-- Common table expressions from "clean" (one row per ticker and timestamp) to
-- "computed": the same rows with indicators and risk measures.  Means of cents are
-- exact: sums of prices in units of 1e-8, then half-up integer division.  Other
-- roundings round the shortest decimal text of the double half away from zero.
win AS (
    SELECT *,
        lag(close) OVER w AS prev_close,
        sum(round(close * 100000000)::HUGEINT) OVER w7 AS s7,
        count(*) OVER w7 AS n7,
        sum(round(close * 100000000)::HUGEINT) OVER w14 AS s14,
        count(*) OVER w14 AS n14,
        sum(round(close * 100000000)::HUGEINT) OVER w30 AS s30,
        count(*) OVER w30 AS n30,
        avg(volume) OVER w7 AS vavg7,
        stddev_samp(close) OVER w7 AS sd7
    FROM clean
    WINDOW w AS (PARTITION BY ticker ORDER BY "timestamp"),
           w7 AS (PARTITION BY ticker ORDER BY "timestamp" ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
           w14 AS (PARTITION BY ticker ORDER BY "timestamp" ROWS BETWEEN 13 PRECEDING AND CURRENT ROW),
           w30 AS (PARTITION BY ticker ORDER BY "timestamp" ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
),
base AS (
    SELECT *,
        close - prev_close AS price_change,
        coalesce(CAST(round(TRY_CAST(CAST(high - low AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE), high - low) AS intraday_range,
        ((2 * s7 + n7 * 1000000) // (2 * n7 * 1000000)) / 100.0 AS ma_7,
        ((2 * s14 + n14 * 1000000) // (2 * n14 * 1000000)) / 100.0 AS ma_14,
        ((2 * s30 + n30 * 1000000) // (2 * n30 * 1000000)) / 100.0 AS ma_30,
        coalesce(CAST(round(TRY_CAST(CAST(vavg7 AS VARCHAR) AS DECIMAL(38,18)), 0) AS DOUBLE), vavg7) AS vol_ma_7,
        coalesce(CAST(round(TRY_CAST(CAST(sd7 AS VARCHAR) AS DECIMAL(38,18)), 4) AS DOUBLE), sd7) AS volatility_7d
    FROM win
),
computed AS (
SELECT *,
    coalesce(CAST(round(TRY_CAST(CAST(price_change / prev_close * 100 AS VARCHAR) AS DECIMAL(38,18)), 4) AS DOUBLE), price_change / prev_close * 100)
        AS price_change_pct,
    coalesce(CAST(round(TRY_CAST(CAST(intraday_range / open * 100 AS VARCHAR) AS DECIMAL(38,18)), 4) AS DOUBLE), intraday_range / open * 100)
        AS intraday_range_pct,
    CAST(close > ma_7 AS INTEGER) AS above_ma_7,
    CAST(close > ma_30 AS INTEGER) AS above_ma_30,
    CAST(volume > vol_ma_7 * 2 AS INTEGER) AS volume_spike,
    coalesce(CAST(round(TRY_CAST(CAST(close * volatility_7d * 1.645 AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE), close * volatility_7d * 1.645)
        AS value_at_risk_1d,
    CASE WHEN volatility_7d IS NULL THEN 'HIGH'
         WHEN volatility_7d < 1 THEN 'LOW'
         WHEN volatility_7d < 3 THEN 'MODERATE'
         WHEN volatility_7d < 5 THEN 'ELEVATED'
         ELSE 'HIGH' END AS risk_tier
FROM base
)
