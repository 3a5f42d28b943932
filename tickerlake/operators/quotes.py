"""Quote assembly: from vendor minute bars and company profiles to quote
records, as the producer builds them.

Every lookup is a relational operator over tables (bars, profiles,
watchlist).  Joins to the per-ticker tables broadcast them after a size check
(``operators.joins.join_small``), so the bars are never shuffled for a
lookup; a table too large to broadcast falls back to a shuffled join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.operators.joins import join_small
from tickerlake.schemas import PIPELINE_VERSION, QUOTE_SOURCE

BAR_COLUMNS = ["ticker", "bar_time", "open", "high", "low", "close", "volume"]

# Profile fields with the default used when a ticker has no profile or the
# field is null: 0 means "unknown" for numbers, 'Unknown' for text.
PROFILE_DEFAULTS: dict[str, object] = {
    "market_cap": 0,
    "pe_ratio": 0.0,
    "sector": "Unknown",
    "industry": "Unknown",
    "fifty_two_week_high": 0.0,
    "fifty_two_week_low": 0.0,
    "moving_avg_50": 0.0,
    "moving_avg_200": 0.0,
}

QUOTE_COLUMNS = [
    "ticker", "timestamp", "open", "high", "low", "close", "volume", "market_cap",
    "pe_ratio", "sector", "industry", "fifty_two_week_high", "fifty_two_week_low",
    "moving_avg_50", "moving_avg_200", "source", "pipeline_version", "above_50ma",
    "position_in_52w_range",
]


def filter_watchlist(bars: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Bars of tracked tickers (exact text match); a ticker listed twice does
    not double rows (semi join)."""
    return join_small(bars, watchlist.select("ticker"), "ticker", "left_semi")


def _bar_rank() -> Column:
    """Order key of bars within a ticker: newest time, then highest volume
    (nulls last), then highest close (NaN and null last)."""
    close_ok = F.col("close").isNotNull() & ~F.isnan("close")
    return F.struct(
        F.col("bar_time"),
        F.col("volume").isNotNull(),
        F.col("volume"),
        close_ok,
        F.when(close_ok, F.col("close")),
        # Remaining fields only make the pick deterministic among equal bars.
        F.col("open"),
        F.col("high"),
        F.col("low"),
    )


def latest_bar(bars: DataFrame) -> DataFrame:
    """The most recent bar of each ticker (a grouped aggregate, combined
    map-side, so a hot ticker never gathers in one task)."""
    row = F.struct(*[F.col(c) for c in BAR_COLUMNS if c != "ticker"])
    picked = bars.groupBy("ticker").agg(F.max_by(row, _bar_rank()).alias("_bar"))
    return picked.select("ticker", *[F.col(f"_bar.{c}").alias(c) for c in BAR_COLUMNS[1:]])


def enrich_with_profile(bars: DataFrame, profiles: DataFrame) -> DataFrame:
    """Attach the eight profile fields, with defaults for a missing profile or
    a null field."""
    prof = profiles.select("ticker", *PROFILE_DEFAULTS.keys())
    joined = join_small(bars, prof, "ticker", "left")
    return joined.withColumns(
        {c: F.coalesce(F.col(c), F.lit(v)) for c, v in PROFILE_DEFAULTS.items()}
    )


def missing_tickers(watchlist: DataFrame, bars: DataFrame) -> DataFrame:
    """Distinct watched tickers with no bars at all."""
    seen = bars.select("ticker").distinct()
    return watchlist.select("ticker").distinct().join(seen, "ticker", "left_anti")


def iso_utc_text(as_of: dt.datetime | str) -> str:
    """ISO-8601 text of a UTC instant with a +00:00 offset."""
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of.replace("Z", "+00:00"))
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    return as_of.astimezone(dt.timezone.utc).isoformat()


def iso_utc_col(ts: Column) -> Column:
    """ISO-8601 text of a timestamp column in UTC with a +00:00 offset (the
    fraction only when non-zero, as Python's isoformat writes it)."""
    whole = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    frac = F.date_format(ts, ".SSSSSS")
    micros = F.unix_micros(ts) % 1_000_000
    return F.concat(whole, F.when(micros != 0, frac).otherwise(F.lit("")), F.lit("+00:00"))


def build_quotes(bars: DataFrame, as_of: dt.datetime | str | Column) -> DataFrame:
    """Bars to quote records: prices rounded to 2 places (ties to even),
    volume as a whole number, the fetch time as ISO text, lineage stamps."""
    stamp = as_of if isinstance(as_of, Column) else F.lit(iso_utc_text(as_of))
    return bars.withColumns(
        {
            "timestamp": stamp,
            **{c: F.bround(F.col(c), 2) for c in ("open", "high", "low", "close")},
            "volume": F.col("volume").cast("long"),
            "source": F.lit(QUOTE_SOURCE),
            "pipeline_version": F.lit(PIPELINE_VERSION),
        }
    )


def above_50ma() -> Column:
    """close > moving_avg_50 when both are non-zero and non-null, else null."""
    c, m = F.col("close"), F.col("moving_avg_50")
    return F.when(c.isNotNull() & m.isNotNull() & (c != 0) & (m != 0), c > m)


def position_in_52w_range() -> Column:
    """round((close - low) / (high - low) * 100, 2), ties to even, where both
    bounds are non-zero and high > low; not clamped to 0..100."""
    c, lo, hi = F.col("close"), F.col("fifty_two_week_low"), F.col("fifty_two_week_high")
    guard = lo.isNotNull() & hi.isNotNull() & (lo != 0) & (hi != 0) & (hi > lo)
    return F.when(guard, F.bround((c - lo) / (hi - lo) * 100, 2))


def with_quote_indicators(df: DataFrame) -> DataFrame:
    """Add the producer's two optional indicator fields."""
    return df.withColumns(
        {"above_50ma": above_50ma(), "position_in_52w_range": position_in_52w_range()}
    )


def _has_valid_bar() -> Column:
    return (
        F.col("volume").isNotNull() & F.col("close").isNotNull() & ~F.isnan("close")
    )


def assemble_quotes(
    bars: DataFrame, profiles: DataFrame, watchlist: DataFrame, as_of: dt.datetime | str
) -> DataFrame:
    """One quote record per watched ticker from its latest bar at or before
    ``as_of`` and its profile.  A ticker whose chosen bar lacks a volume or a
    close gives no record."""
    cutoff = dt.datetime.fromisoformat(iso_utc_text(as_of))
    tracked = filter_watchlist(bars.where(F.col("bar_time") <= F.lit(cutoff)), watchlist)
    chosen = latest_bar(tracked).where(_has_valid_bar())
    quotes = build_quotes(enrich_with_profile(chosen, profiles), as_of)
    return with_quote_indicators(quotes).select(*QUOTE_COLUMNS)


def snapshot_quotes(
    bars: DataFrame,
    profiles: DataFrame,
    watchlist: DataFrame,
    interval: str = "60 seconds",
) -> DataFrame:
    """Polling snapshots: per watched ticker and epoch-aligned interval, the
    quote built from the latest bar in it, stamped with the interval end."""
    tracked = filter_watchlist(bars, watchlist)
    chosen = latest_in_windows(tracked, interval).where(_has_valid_bar())
    return snapshot_records(chosen, profiles)


def latest_in_windows(bars: DataFrame, interval: str) -> DataFrame:
    """Latest bar per ticker and tumbling window (grouped aggregate)."""
    row = F.struct(*[F.col(c) for c in BAR_COLUMNS if c != "ticker"])
    picked = bars.groupBy("ticker", F.window("bar_time", interval).alias("w")).agg(
        F.max_by(row, _bar_rank()).alias("_bar")
    )
    return picked.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "ticker",
        *[F.col(f"_bar.{c}").alias(c) for c in BAR_COLUMNS if c != "ticker"],
    )


def snapshot_records(chosen: DataFrame, profiles: DataFrame) -> DataFrame:
    """Quote records for chosen window bars (as_of = window end)."""
    quotes = build_quotes(enrich_with_profile(chosen, profiles), iso_utc_col(F.col("window_end")))
    return with_quote_indicators(quotes).select("window_start", "window_end", *QUOTE_COLUMNS)


def latest_with_profile(bars: DataFrame, profiles: DataFrame) -> DataFrame:
    """Latest bar per ticker with its profile and the close rounded to cents,
    the input of the two optional indicator reports."""
    latest = enrich_with_profile(latest_bar(bars), profiles)
    return latest.withColumn("close", F.bround("close", 2))
