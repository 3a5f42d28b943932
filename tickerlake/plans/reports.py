"""Reports over processed ticks.

Each report takes the processed ticks (the table, or the lazy ETL output) and
returns a DataFrame.  Year, month and day filters are written on the
partition columns, so over the stored table Spark lists and reads only the
matching folders.  Report filters apply after the ETL's windows, never
before them, so no history is lost.

Distinct counts are computed in two levels, first per (group, ticker) with a
map-side partial aggregate and then per group, instead of Spark's
expand-based rewrite for a distinct aggregate mixed with other aggregates.
Per-ticker windows go through ``bucketed_sequence_windows`` so a hot ticker
is spread over many tasks; per-week first and last closes are aggregates
joined back, not windows over a whole ticker-week.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.functions import (
    exact_decimal,
    grouped_integer_mean_half_up,
    grouped_mean_half_up,
    mean_half_up,
)
from tickerlake.functions.rounding import COUNT_DECIMAL
from tickerlake.operators.rolling import bucketed_sequence_windows, estimate_bucket_seconds


def _in_year(year: int) -> Column:
    return F.col("year") == year


def latest_price_groups(ticks: DataFrame, year: int, month: int) -> DataFrame:
    """Newest time per distinct (ticker, close, change, tier, sector) in a
    month: the grouped form of the latest-price report.  Grouping by price
    returns nearly one row per tick; ``latest_price`` gives one row per
    ticker."""
    return (
        ticks.where(_in_year(year) & (F.col("month") == month))
        .groupBy("ticker", "close", "price_change_pct", "risk_tier", "sector")
        .agg(F.max("timestamp").alias("latest_timestamp"))
        .select(
            "ticker",
            "latest_timestamp",
            F.col("close").alias("latest_price"),
            F.col("price_change_pct").alias("daily_change_pct"),
            "risk_tier",
            "sector",
        )
        # The time as last key lets a sort split a ticker with very many rows.
        .orderBy(F.col("ticker").asc_nulls_last(), "latest_timestamp")
    )


def latest_price(ticks: DataFrame, year: int, month: int) -> DataFrame:
    """Exactly one row per ticker: its newest tick in the month."""
    newest = F.max_by(
        F.struct("close", "price_change_pct", "risk_tier", "sector"), "timestamp"
    )
    return (
        ticks.where(_in_year(year) & (F.col("month") == month))
        .groupBy("ticker")
        .agg(F.max("timestamp").alias("latest_timestamp"), newest.alias("t"))
        .select(
            "ticker",
            "latest_timestamp",
            F.col("t.close").alias("latest_price"),
            F.col("t.price_change_pct").alias("daily_change_pct"),
            F.col("t.risk_tier").alias("risk_tier"),
            F.col("t.sector").alias("sector"),
        )
        .orderBy("ticker")
    )


def top_movers(ticks: DataFrame, as_of_date: dt.date | str, k: int = 10) -> DataFrame:
    """The k ticks of a UTC day with the largest absolute percentage change.

    Ties break on ticker, then timestamp, so the cut-off is stable.  The
    implied year and month filters prune the scan to one partition month;
    ``orderBy(...).limit(k)`` plans as a top-k, not a full sort.
    """
    day = dt.date.fromisoformat(as_of_date) if isinstance(as_of_date, str) else as_of_date
    return (
        ticks.where(
            _in_year(day.year)
            & (F.col("month") == day.month)
            & (F.col("date") == F.lit(day))
            & F.col("price_change_pct").isNotNull()
        )
        .orderBy(F.abs("price_change_pct").desc(), F.col("ticker").asc(), F.col("timestamp").asc())
        .limit(k)
        .select("ticker", "close", "price_change", "price_change_pct", "volume", "sector")
    )


def _sector_ticker_sums(ticks: DataFrame, year: int) -> DataFrame:
    """Exact sums and counts per (sector, ticker): the first level of the
    sector summary."""
    vol = F.col("volatility_7d")
    return (
        ticks.where(_in_year(year))
        .groupBy("sector", "ticker")
        .agg(
            F.sum(F.col("volume").cast(COUNT_DECIMAL)).alias("vol_sum"),
            F.count("volume").alias("vol_n"),
            F.sum(exact_decimal("close")).alias("close_sum"),
            F.count(exact_decimal("close")).alias("close_n"),
            F.sum(exact_decimal(vol)).alias("vty_sum"),
            F.count(exact_decimal(vol)).alias("vty_n"),
        )
    )


def _sector_means(num_stocks: Column) -> list[Column]:
    return [
        num_stocks.alias("num_stocks"),
        mean_half_up(F.sum("vol_sum"), F.sum("vol_n"), 0).alias("avg_volume"),
        mean_half_up(F.sum("close_sum"), F.sum("close_n"), 2).alias("avg_price"),
        mean_half_up(F.sum("vty_sum"), F.sum("vty_n"), 4).alias("avg_volatility"),
    ]


def sector_summary(ticks: DataFrame, year: int) -> DataFrame:
    """Per sector: distinct tickers and exact per-tick means of volume (0
    places), close (2) and volatility (4), most volatile first."""
    per_ticker = _sector_ticker_sums(ticks, year)
    return (
        per_ticker.groupBy("sector")
        .agg(*_sector_means(F.count(F.lit(1))))
        .orderBy(F.col("avg_volatility").desc_nulls_last())
    )


def sector_summary_approx(ticks: DataFrame, year: int, rsd: float = 0.01) -> DataFrame:
    """Sector summary with a HyperLogLog++ estimate of distinct tickers.

    One aggregation level only: the sketch merges map-side, so no
    (sector, ticker) intermediate is built.  The means stay exact.
    """
    return (
        ticks.where(_in_year(year))
        .groupBy("sector")
        .agg(
            F.approx_count_distinct("ticker", rsd).alias("num_stocks"),
            grouped_integer_mean_half_up("volume").alias("avg_volume"),
            grouped_mean_half_up("close", 2).alias("avg_price"),
            grouped_mean_half_up("volatility_7d", 4).alias("avg_volatility"),
        )
        .orderBy(F.col("avg_volatility").desc_nulls_last())
    )


def portfolio_risk(ticks: DataFrame, year: int) -> DataFrame:
    """Per (ticker, sector, risk tier): exact mean price and volatility, worst
    one-tick value at risk and tick count, most volatile first."""
    return (
        ticks.where(_in_year(year))
        .groupBy("ticker", "sector", "risk_tier")
        .agg(
            grouped_mean_half_up("close", 2).alias("avg_price"),
            grouped_mean_half_up("volatility_7d", 4).alias("avg_volatility"),
            F.round(F.max("value_at_risk_1d"), 2).alias("max_var_1d"),
            F.count(F.lit(1)).alias("data_points"),
        )
        .select("ticker", "sector", "avg_price", "avg_volatility", "max_var_1d",
                "risk_tier", "data_points")
        .orderBy(F.col("avg_volatility").desc_nulls_last())
    )


def high_risk_alerts(ticks: DataFrame, year: int,
                     tiers: tuple[str, ...] = ("ELEVATED", "HIGH")) -> DataFrame:
    """Ticks of a year in the ELEVATED or HIGH tiers, most volatile first.

    A ticker's first tick has no volatility and counts as HIGH, so it is
    included."""
    return (
        ticks.where(_in_year(year) & F.col("risk_tier").isin(*tiers))
        .select("ticker", "date", "close", "volatility_7d", "value_at_risk_1d",
                "volume", "volume_spike")
        .orderBy(F.col("volatility_7d").desc_nulls_last())
    )


def trend_signals(ticks: DataFrame, year: int) -> DataFrame:
    """BULLISH when close is above both the 7- and 30-tick means, BEARISH when
    above neither, otherwise NEUTRAL; every tick of the year."""
    a7, a30 = F.col("above_ma_7"), F.col("above_ma_30")
    signal = (
        F.when((a7 == 1) & (a30 == 1), "BULLISH")
        .when((a7 == 0) & (a30 == 0), "BEARISH")
        .otherwise("NEUTRAL")
    )
    return (
        ticks.where(_in_year(year))
        .orderBy(F.col("ticker").asc_nulls_last(), F.col("date").asc_nulls_last(), "timestamp")
        .select("ticker", "date", "close", "ma_7", "ma_30", "above_ma_7", "above_ma_30",
                signal.alias("signal"))
    )


def golden_cross(ticks: DataFrame, year: int, bucket_seconds: int | None = None) -> DataFrame:
    """Ticks where ma_7 rises above ma_30: ma_7 > ma_30 now, and the ticker's
    previous tick (in any year) had ma_7 <= ma_30.

    Only the year's partitions are read in full.  The previous tick of each
    ticker's first tick in the year comes from a per-ticker aggregate over
    earlier years that reads three columns, so a cross on the first tick of
    the year is found without windowing all history.
    """
    cols = ["ticker", "timestamp", "date", "close", "ma_7", "ma_30"]
    this_year = ticks.where(_in_year(year)).select(*cols)
    before = (
        ticks.where(F.col("year") < year)
        .groupBy("ticker")
        .agg(F.max_by(F.struct("timestamp", "ma_7", "ma_30"), "timestamp").alias("p"))
        .select(
            "ticker",
            F.col("p.timestamp").alias("timestamp"),
            F.lit(None).cast("date").alias("date"),
            F.lit(None).cast("double").alias("close"),
            F.col("p.ma_7").alias("ma_7"),
            F.col("p.ma_30").alias("ma_30"),
        )
    )
    seq = this_year.withColumn("_in_year", F.lit(True)).unionByName(
        before.withColumn("_in_year", F.lit(False))
    )

    def prev_means(parts: list[str]) -> dict[str, Column]:
        w = Window.partitionBy(*parts).orderBy("timestamp")
        return {"prev_ma_7": F.lag("ma_7").over(w), "prev_ma_30": F.lag("ma_30").over(w)}

    if bucket_seconds is None:
        bucket_seconds = estimate_bucket_seconds(this_year, "ticker", "timestamp")
    lagged = bucketed_sequence_windows(seq, "ticker", "timestamp", 1, prev_means, bucket_seconds)
    return lagged.where(
        F.col("_in_year")
        & (F.col("ma_7") > F.col("ma_30"))
        & (F.col("prev_ma_7") <= F.col("prev_ma_30"))
    ).select(*cols)


def top_volume_spikes(ticks: DataFrame, year: int, k: int = 20) -> DataFrame:
    """The k spike ticks with the highest volume relative to their 7-tick mean
    volume, ``round(volume / nullif(vol_ma_7, 0) * 100, 1)``; ties break on
    ticker then timestamp."""
    ratio = F.round(F.col("volume") / F.nullif(F.col("vol_ma_7"), F.lit(0.0)) * 100, 1)
    return (
        ticks.where(_in_year(year) & (F.col("volume_spike") == 1))
        .withColumn("volume_vs_avg_pct", ratio)
        .orderBy(F.col("volume_vs_avg_pct").desc_nulls_last(), F.col("ticker").asc(),
                 F.col("timestamp").asc())
        .limit(k)
        .select("ticker", "timestamp", "close", "volume", "vol_ma_7", "volume_vs_avg_pct",
                "price_change_pct")
    )


def partition_stats(ticks: DataFrame) -> DataFrame:
    """Rows and distinct tickers per (year, month)."""
    return (
        ticks.groupBy("year", "month", "ticker")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("year", "month")
        .agg(F.sum("n").alias("records"), F.count(F.lit(1)).alias("unique_tickers"))
        .orderBy("year", "month")
    )


def partition_stats_approx(ticks: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and a HyperLogLog++ estimate of distinct tickers per (year, month)."""
    return (
        ticks.groupBy("year", "month")
        .agg(F.count(F.lit(1)).alias("records"),
             F.approx_count_distinct("ticker", rsd).alias("unique_tickers"))
        .orderBy("year", "month")
    )


def _week_bounds(ticks: DataFrame, keys: list[str]) -> DataFrame:
    """First and last close per group, by time (aggregates, combined
    map-side)."""
    return ticks.groupBy(*keys).agg(
        F.min_by("close", "timestamp").alias("week_open"),
        F.max_by("close", "timestamp").alias("week_close"),
    )


def week_open_close(ticks: DataFrame, year: int) -> DataFrame:
    """Every tick of a calendar year with the first and last close of its
    ticker's ISO week within that year."""
    keys = ["ticker", "year", "week_of_year"]
    rows = ticks.where(_in_year(year)).select(*keys, "timestamp", "close")
    bounds = _week_bounds(rows, keys)
    return rows.join(bounds, keys).select(
        "ticker", "timestamp", "week_of_year", "close", "week_open", "week_close"
    )


def weekly_ticks(ticks: DataFrame, year: int) -> DataFrame:
    """Every tick of a calendar year beside the first and last close of its
    ticker's ISO week within that year.  Low and high are the tick's own
    close; ``weekly_returns`` gives one row per week."""
    keys = ["ticker", "year", "week_of_year"]
    rows = ticks.where(_in_year(year)).select(*keys, "timestamp", "close", "volume")
    return (
        rows.join(_week_bounds(rows, keys), keys)
        .orderBy(F.col("ticker").asc_nulls_last(), F.col("week_of_year").asc_nulls_last(), "timestamp")
        .select("ticker", "week_of_year", "year", F.col("close").alias("week_low"),
                F.col("close").alias("week_high"), "week_open", "week_close",
                F.col("volume").alias("total_volume"))
    )


def weekly_returns(ticks: DataFrame, week_year: int) -> DataFrame:
    """Per ticker and ISO week of an ISO week-based year: low, high, first
    and last close, total volume and the week's percentage return.

    2025-12-29 belongs to week 1 of 2026.  The calendar years that can hold
    such a week are pruned to week_year - 1 .. week_year + 1.
    """
    week_year_col = F.extract(F.lit("YEAROFWEEK"), F.col("timestamp"))
    rows = ticks.where(
        F.col("year").between(week_year - 1, week_year + 1) & (week_year_col == week_year)
    ).withColumn("week_year", week_year_col.cast("int"))
    return (
        rows.groupBy("ticker", "week_year", "week_of_year")
        .agg(
            F.min("close").alias("week_low"),
            F.max("close").alias("week_high"),
            F.min_by("close", "timestamp").alias("week_open"),
            F.max_by("close", "timestamp").alias("week_close"),
            F.sum("volume").alias("total_volume"),
        )
        .withColumn("weekly_return_pct", (F.col("week_close") / F.col("week_open") - 1) * 100)
        .select("ticker", "week_year", "week_of_year", "week_low", "week_high", "week_open",
                "week_close", "total_volume", "weekly_return_pct")
    )


def ticker_gaps(ticks: DataFrame, year: int, min_gap_seconds: int = 86_400,
                bucket_seconds: int | None = None) -> DataFrame:
    """Ticks of a year that follow the ticker's previous tick (in any year)
    after more than ``min_gap_seconds``.

    Rolling frames count ticks whatever the time between them, so these are
    the places where a 7-tick mean or volatility spans a stale feed.  Like
    ``golden_cross`` it reads the year plus one seed row per ticker from
    earlier years, and the lag runs on the skew-safe bucketed windows.
    """
    this_year = ticks.where(_in_year(year)).select("ticker", "timestamp")
    before = (
        ticks.where(F.col("year") < year)
        .groupBy("ticker")
        .agg(F.max("timestamp").alias("timestamp"))
    )
    seq = this_year.withColumn("_in_year", F.lit(True)).unionByName(
        before.withColumn("_in_year", F.lit(False))
    )

    def prev_time(parts: list[str]) -> dict[str, Column]:
        w = Window.partitionBy(*parts).orderBy("timestamp")
        return {"prev_timestamp": F.lag("timestamp").over(w)}

    if bucket_seconds is None:
        bucket_seconds = estimate_bucket_seconds(this_year, "ticker", "timestamp")
    lagged = bucketed_sequence_windows(seq, "ticker", "timestamp", 1, prev_time, bucket_seconds)
    gap = (F.unix_micros("timestamp") - F.unix_micros("prev_timestamp")) / F.lit(1_000_000.0)
    return (
        lagged.where(F.col("_in_year"))
        .withColumn("gap_seconds", gap)
        .where(F.col("gap_seconds") > min_gap_seconds)
        .select("ticker", "timestamp", "prev_timestamp", "gap_seconds")
    )
