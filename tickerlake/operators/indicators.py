"""Per-ticker rolling indicators and risk measures.

Frames count rows, not time: an N-row frame is the tick and up to N-1
preceding ticks of the same ticker, whatever the gaps between them, with no
minimum size and no reset at day or month boundaries.  The "7-day" names
therefore describe 7 ticks.  Each derived column reads the already rounded
columns it names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.functions import window_mean_half_up
from tickerlake.functions.rounding import UNIT_SCALE, half_up_from_sums, large_price, price_units
from tickerlake.operators.rolling import bucketed_sequence_windows

# Largest frame (30 rows) reaches 29 rows back; lag needs 1.
LOOKBACK = 29

# Standard-normal quantile used for the one-tick 95% value at risk.
VAR_Z = 1.645

# Volatility cut-offs between LOW, MODERATE, ELEVATED and HIGH.
RISK_CUTS = (1.0, 3.0, 5.0)

INDICATOR_COLUMNS = [
    "price_change", "price_change_pct", "intraday_range", "intraday_range_pct",
    "ma_7", "ma_14", "ma_30", "vol_ma_7", "volatility_7d",
    "above_ma_7", "above_ma_30", "volume_spike", "value_at_risk_1d", "risk_tier",
]


def _frames(parts: list[str]):
    w = Window.partitionBy(*parts).orderBy("timestamp")
    return w, w.rowsBetween(-6, 0), w.rowsBetween(-13, 0), w.rowsBetween(-29, 0)


def window_columns(parts: list[str]) -> dict[str, Column]:
    """The window-based columns, defined over ``parts`` ordered by time.

    Moving averages use the exact decimal mean rounded half up, so 100.00 and
    100.01 average to 100.01 on every engine.  ``volatility_7d`` is the sample standard deviation of the close
    price (null for a one-row frame).
    """
    w, w7, _, _ = _frames(parts)
    return {
        "prev_close": F.lag("close", 1).over(w),
        **running_means(parts, {"ma_7": 7, "ma_14": 14, "ma_30": 30}),
        "vol_ma_7": F.round(F.avg("volume").over(w7), 0),
        "volatility_7d": F.round(F.stddev_samp("close").over(w7), 4),
    }


def running_means(parts: list[str], frames: dict[str, int], column: str = "close",
                  places: int = 2) -> dict[str, Column]:
    """Exact half-up means of ``column`` over the last N rows, for each
    ``name: N`` in ``frames``.

    Prices are summed as whole units of 1e-8 in longs, large prices as decimals.  Spark computes a
    window function once for each time it is written, so every sum is used as rarely as can be.
    """
    w = Window.partitionBy(*parts).orderBy("timestamp")
    out = {}
    for name, n in frames.items():
        frame = w.rowsBetween(1 - n, 0)
        out[name] = half_up_from_sums(
            F.sum(price_units(column)).over(frame), F.sum(large_price(column)).over(frame),
            F.least(F.row_number().over(w), F.lit(n)), places)
    return out


def price_change() -> Column:
    """Close minus the previous tick's close, not rounded."""
    return F.col("close") - F.col("prev_close")


def price_change_pct() -> Column:
    """round(price_change / prev_close * 100, 4), half away from zero."""
    return F.round(F.try_divide(F.col("price_change"), F.col("prev_close")) * 100, 4)


def intraday_range() -> Column:
    """round(high - low, 2); null when either is null, negative kept."""
    return F.round(F.col("high") - F.col("low"), 2)


def intraday_range_pct() -> Column:
    """round(intraday_range / open * 100, 4)."""
    return F.round(F.try_divide(F.col("intraday_range"), F.col("open")) * 100, 4)


def above(col: str, mean: str) -> Column:
    """1 if the value is strictly above the mean, else 0."""
    return F.coalesce((F.col(col) > F.col(mean)).cast("int"), F.lit(0))


def volume_spike(factor: float = 2.0) -> Column:
    """1 if volume > factor * vol_ma_7 (the mean includes the tick itself)."""
    return F.coalesce((F.col("volume") > F.col("vol_ma_7") * factor).cast("int"), F.lit(0))


def value_at_risk_1d(z: float = VAR_Z) -> Column:
    """round(close * volatility_7d * z, 2).

    The volatility is that of the price, not of returns, so the unit is price
    squared and the value can exceed the price; it is kept as defined.
    """
    return F.round(F.col("close") * F.col("volatility_7d") * z, 2)


def risk_tier(cuts: tuple[float, float, float] = RISK_CUTS, null_tier: str = "HIGH") -> Column:
    """LOW / MODERATE / ELEVATED / HIGH by volatility_7d; a null volatility
    (a ticker's first tick) gets ``null_tier``."""
    v = F.col("volatility_7d")
    low, moderate, elevated = cuts
    return (
        F.when(v.isNull(), F.lit(null_tier))
        .when(v < low, "LOW")
        .when(v < moderate, "MODERATE")
        .when(v < elevated, "ELEVATED")
        .otherwise("HIGH")
    )


def derived_columns(df: DataFrame) -> DataFrame:
    """Row-level indicators computed from the window columns."""
    df = df.withColumns({"price_change": price_change(), "intraday_range": intraday_range()})
    df = df.withColumns(
        {
            "price_change_pct": price_change_pct(),
            "intraday_range_pct": intraday_range_pct(),
            "above_ma_7": above("close", "ma_7"),
            "above_ma_30": above("close", "ma_30"),
            "volume_spike": volume_spike(),
            "value_at_risk_1d": value_at_risk_1d(),
            "risk_tier": risk_tier(),
        }
    )
    return df


def with_indicators(clean: DataFrame, bucket_seconds: int | None = None) -> DataFrame:
    """Clean ticks with every indicator column (and ``prev_close``) added.

    The windows run per (ticker, time bucket) with edge rows recomputed, so a
    hot ticker is spread over many tasks; see ``operators.rolling``.  Without
    ``bucket_seconds`` the width is estimated from ``clean``.
    """
    windowed = bucketed_sequence_windows(
        clean, "ticker", "timestamp", LOOKBACK, window_columns, bucket_seconds
    )
    return derived_columns(windowed)


def compute_indicators(clean: DataFrame, bucket_seconds: int | None = None) -> DataFrame:
    """Key columns plus the 14 indicator and risk columns."""
    return with_indicators(clean, bucket_seconds).select(
        "ticker", "timestamp", *INDICATOR_COLUMNS
    )


# ---- one indicator at a time ------------------------------------------------
# Each function below adds one indicator to clean ticks (ticker, timestamp,
# close, volume, ...).  They use the same skew-safe windows as the combined
# pass; computing several at once with ``with_indicators`` shares one shuffle.


def _add_windowed(df: DataFrame, name: str, make, lookback: int,
                  bucket_seconds: int | None) -> DataFrame:
    return bucketed_sequence_windows(
        df, "ticker", "timestamp", lookback, lambda parts: {name: make(parts)}, bucket_seconds)


def add_prev_close(df: DataFrame, bucket_seconds: int | None = None) -> DataFrame:
    """``prev_close``: the previous tick's close (null on a ticker's first)."""
    return _add_windowed(df, "prev_close",
                         lambda p: F.lag("close", 1).over(_frames(p)[0]), 1, bucket_seconds)


def moving_average(df: DataFrame, column: str = "close", rows: int = 7, places: int = 2,
                   name: str | None = None, bucket_seconds: int | None = None) -> DataFrame:
    """Exact mean of ``column`` over the tick and up to ``rows - 1`` before it,
    rounded half up to ``places`` (``ma_7``, ``ma_14``, ``ma_30``)."""
    out = name or f"ma_{rows}"

    def make(parts):
        w = Window.partitionBy(*parts).orderBy("timestamp").rowsBetween(-(rows - 1), 0)
        return window_mean_half_up(column, w, places)

    return _add_windowed(df, out, make, rows - 1, bucket_seconds)


def add_vol_ma_7(df: DataFrame, bucket_seconds: int | None = None) -> DataFrame:
    """``vol_ma_7``: mean volume over 7 ticks, rounded to 0 places."""
    return _add_windowed(df, "vol_ma_7",
                         lambda p: F.round(F.avg("volume").over(_frames(p)[1]), 0), 6,
                         bucket_seconds)


def add_volatility_7d(df: DataFrame, bucket_seconds: int | None = None) -> DataFrame:
    """``volatility_7d``: sample standard deviation of close over 7 ticks, 4
    places (null for a single tick)."""
    return _add_windowed(df, "volatility_7d",
                         lambda p: F.round(F.stddev_samp("close").over(_frames(p)[1]), 4), 6,
                         bucket_seconds)


def add_price_change(df: DataFrame, bucket_seconds: int | None = None) -> DataFrame:
    """``price_change`` and ``price_change_pct`` against the previous tick."""
    out = add_prev_close(df, bucket_seconds).withColumn("price_change", price_change())
    return out.withColumn("price_change_pct", price_change_pct())


def add_intraday_range(df: DataFrame) -> DataFrame:
    """``intraday_range`` and ``intraday_range_pct`` (row-level, no window)."""
    out = df.withColumn("intraday_range", intraday_range())
    return out.withColumn("intraday_range_pct", intraday_range_pct())


def add_risk(df: DataFrame) -> DataFrame:
    """``value_at_risk_1d`` and ``risk_tier`` from ``close`` and
    ``volatility_7d``."""
    return df.withColumns({"value_at_risk_1d": value_at_risk_1d(), "risk_tier": risk_tier()})
