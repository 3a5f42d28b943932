"""Polling snapshots from a stream of minute bars.

The latest bar per ticker and interval is a streaming aggregation in update
mode (a later bar of an interval replaces the earlier pick); updated picks go
to an idempotent changelog and the quote records are built from the current
picks with the profiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickerlake.operators.quotes import (
    _has_valid_bar,
    filter_watchlist,
    latest_in_windows,
    snapshot_records,
)
from tickerlake.streaming import changelog


def stream_snapshot_picks(
    bars: DataFrame, watchlist: DataFrame, changes_path: str, checkpoint: str,
    interval: str = "60 seconds", trigger: dict | None = None,
) -> StreamingQuery:
    """Maintain the latest bar per watched ticker and interval.

    Every interval stays in state, so a bar arriving late still updates its interval.
    """
    picks = latest_in_windows(filter_watchlist(bars, watchlist), interval)
    return (
        picks.writeStream.outputMode("update")
        .foreachBatch(lambda df, bid: changelog.write_batch(df, changes_path, bid))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def current_snapshots(spark: SparkSession, changes_path: str, profiles: DataFrame) -> DataFrame:
    """Quote records from the current picks."""
    picks = changelog.latest_per_key(spark, changes_path, ["ticker", "window_start"])
    chosen = picks.where(_has_valid_bar())
    cols = ["window_start", "window_end", "ticker", "bar_time", "open", "high", "low",
            "close", "volume"]
    return snapshot_records(chosen.select(*cols), profiles)
