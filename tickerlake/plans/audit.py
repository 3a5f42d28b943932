"""Landed quotes held against the vendor's minute bars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.functions import normalize_ticker_col
from tickerlake.operators.rolling import bucketed_sequence_windows

BAR_FIELDS = ["open", "high", "low", "close", "volume"]


def _repeats_previous(parts: list[str]) -> dict[str, Column]:
    """Whether a tick has the same bar as the one before it; null equals null."""
    bar = F.struct(*BAR_FIELDS)
    before = F.lag(bar).over(Window.partitionBy(*parts).orderBy("timestamp"))
    return {"is_repeat": bar.eqNullSafe(before)}


def audit_quotes(clean: DataFrame, bars: DataFrame, bucket_seconds: int | None = None) -> DataFrame:
    """Per ticker and UTC date: ticks, how many have bars in their minute, closes outside the
    range of those bars, and ticks that repeat the one before them, with their volume.

    A repeated tick is mostly a stale bar fetched again, whose volume then counts twice.
    Bars without a high or low are left out.  They are combined per ticker and minute before
    the join, so repeated bars change nothing and no ticker gathers in one task.
    """
    minute = F.date_trunc("minute", F.col("bar_time"))
    ranges = (
        bars.where("high IS NOT NULL AND low IS NOT NULL AND NOT isnan(high) AND NOT isnan(low)")
        .groupBy(normalize_ticker_col("ticker").alias("ticker"), minute.alias("minute"))
        .agg(F.bround(F.min("low"), 2).alias("lowest"), F.bround(F.max("high"), 2).alias("highest"))
    )
    ticks = bucketed_sequence_windows(
        clean.select("ticker", "timestamp", "date", *BAR_FIELDS), "ticker", "timestamp", 1, _repeats_previous, bucket_seconds
    ).select("ticker", "date", "close", "volume", "is_repeat", F.date_trunc("minute", "timestamp").alias("minute"))
    outside = (F.col("close") < F.col("lowest")) | (F.col("close") > F.col("highest"))
    return (
        ticks.join(ranges, ["ticker", "minute"], "left")
        .groupBy("ticker", "date")
        .agg(
            F.count(F.lit(1)).alias("ticks"),
            F.count("lowest").alias("checked"),
            F.count_if(outside).alias("off_price"),
            F.count_if("is_repeat").alias("repeated"),
            F.coalesce(F.sum(F.when(F.col("is_repeat"), F.col("volume"))), F.lit(0)).alias("repeated_volume"),
        )
    )
