"""Ticks that land after later ticks of their ticker, and what must be recomputed for them.

Both questions look across a ticker's whole timeline, yet no ticker is held in one task.  Ticks are
cut into buckets of time.  From later buckets a tick needs only two things: the earliest hour in which one
of their ticks landed, and the first few ticks of each bucket.  The second step works on these edges
alone, so its size grows with the number of buckets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.operators.cleaning import checked_quotes
from tickerlake.operators.indicators import LOOKBACK
from tickerlake.operators.joins import join_small
from tickerlake.operators.rolling import estimate_bucket_seconds, time_bucket
from tickerlake.session import ensure_checkpoint_dir

_STEP = 64
_NEVER = np.iinfo(np.int64).max
_FOUND = "ticker string, kind string, time long, hour long, start long, missing int"


def first_landings(raw: DataFrame) -> DataFrame:
    """Every distinct clean tick with the time at which its first copy landed."""
    return checked_quotes(raw).groupBy("ticker", "timestamp").agg(F.min("landed_at").alias("landed_at"))


def _followers(
    hours: np.ndarray, start: np.ndarray, hour: np.ndarray, missing: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each late tick the next ``missing`` ticks from position ``start`` on that landed up to its ``hour``.

    Yields late ticks and positions; the last item holds all late ticks with what is still missing at the end."""
    earliest = np.append(np.minimum.accumulate(hours[::-1])[::-1], _NEVER)  # from a position to the end
    start, missing = start.copy(), missing.copy()
    padded = np.append(hours, np.full(_STEP, _NEVER))
    active = np.arange(len(start))
    while True:
        active = active[(missing[active] > 0) & (earliest[np.minimum(start[active], len(hours))] <= hour[active])]
        if not len(active):
            break
        for own in np.array_split(active, len(active) // 50_000 + 1):
            places = start[own, None] + np.arange(_STEP)
            landed = padded[np.minimum(places, len(padded) - 1)] <= hour[own, None]
            taken = landed & (landed.cumsum(1) <= missing[own, None])
            late, at = np.nonzero(taken)
            yield own[late], places[late, at], missing
            missing[own] -= taken.sum(1).astype(missing.dtype)
        start[active] += _STEP
    yield np.zeros(0, np.int64), np.zeros(0, np.int64), missing


def _leading(hours: np.ndarray, count: int) -> np.ndarray:
    """Positions that are among the first ``count`` of the ticks landed up to some hour."""
    lowest: list[int] = []  # the ``count`` smallest hours so far
    places, at = [], 0
    while at < len(hours):
        if len(lowest) == count:
            ahead = hours[at : at + 4096] < lowest[-1]
            if not ahead.any():
                at += 4096
                continue
            at += int(ahead.argmax())
        places.append(at)
        lowest = sorted([*lowest, int(hours[at])])[:count]
        at += 1
    return np.array(places, np.int64)


def _frame(ticker: str, kind: str, time, hour, start=0, missing=0) -> pd.DataFrame:
    columns = {"time": time, "hour": hour, "start": start, "missing": missing}
    return pd.DataFrame(columns, index=range(len(time))).assign(ticker=ticker, kind=kind)[
        ["ticker", "kind", "time", "hour", "start", "missing"]
    ]


def _changed(ticker: str, times, hours, late_hour, start, missing) -> tuple[list[pd.DataFrame], np.ndarray]:
    """Earlier landed ticks that follow late ones, once per hour, and what each late tick still misses."""
    found, left = [], missing
    for late, places, left in _followers(hours, start, late_hour, missing):
        earlier = hours[places] < late_hour[late]
        marks = np.unique(np.stack([late_hour[late[earlier]], times[places[earlier]]], 1), axis=0)
        found.append(_frame(ticker, "changed", marks[:, 1], marks[:, 0]))
    return found, left


def _within_bucket(group: pd.DataFrame) -> pd.DataFrame:
    """Late ticks of a bucket and the ticks they change in it; what the edges need to know."""
    group = group.sort_values("time")
    ticker, times, hours = group["ticker"].iloc[0], group["time"].to_numpy(), group["hour"].to_numpy()
    later = int(group["later"].iloc[0])  # earliest landing in any later bucket
    after = np.minimum(np.append(np.minimum.accumulate(hours[::-1])[::-1][1:], _NEVER), later)
    late = np.flatnonzero(after < hours)
    missing = np.full(len(late), LOOKBACK, np.int32)
    found, left = _changed(ticker, times, hours, hours[late], late + 1, missing)
    found.append(_frame(ticker, "late", times[late], hours[late]))
    open_ = (left > 0) & (later <= hours[late])
    end = int(group["bucket"].iloc[0]) + 1
    found.append(_frame(ticker, "open", times[late][open_], hours[late][open_], end, left[open_]))
    head = _leading(hours, LOOKBACK)
    found.append(_frame(ticker, "head", times[head], hours[head], end - 1))
    return pd.concat(found)


def _across_buckets(group: pd.DataFrame) -> pd.DataFrame:
    """Ticks changed by late ones of earlier buckets, from the first ticks of each bucket."""
    heads = group[group["kind"] == "head"].sort_values("time")
    late = group[group["kind"] == "open"]
    start = np.searchsorted(heads["start"].to_numpy(), late["start"].to_numpy())
    found, _ = _changed(
        group["ticker"].iloc[0],
        heads["time"].to_numpy(),
        heads["hour"].to_numpy(),
        late["hour"].to_numpy(),
        start,
        late["missing"].to_numpy(),
    )
    return pd.concat(found)


def late_arrivals(raw: DataFrame, bucket_seconds: int | None = None) -> DataFrame:
    """One row per UTC hour in which late ticks landed.

    A tick is late if a later tick of its ticker landed in an earlier hour.  ``late_ticks`` counts them,
    ``avg_delay_s`` and ``max_delay_s`` are seconds from event to landing.  ``rows_recomputed`` counts the ticks that had landed before
    and have one of the hour's late ticks among the 29 ticks before them, as known at the end of the hour:
    their rolling indicators change.  A tick that several late ones reach counts once.

    ``bucket_seconds`` only changes how the work is split.  The session's time zone must be UTC.
    """
    ensure_checkpoint_dir(raw.sparkSession)
    landed = F.unix_micros("landed_at")
    ticks = (
        first_landings(raw)
        .select(
            "ticker",
            "timestamp",
            F.unix_micros("timestamp").alias("time"),
            landed.alias("landed"),
            F.floor(landed / 3_600_000_000).cast("long").alias("hour"),
        )
        .checkpoint()
    )
    if bucket_seconds is None:
        bucket_seconds = estimate_bucket_seconds(ticks, "ticker", "timestamp")
    ticks = ticks.withColumn("bucket", time_bucket("timestamp", bucket_seconds)).drop("timestamp")

    following = Window.partitionBy("ticker").orderBy("bucket").rowsBetween(1, Window.unboundedFollowing)
    buckets = ticks.groupBy("ticker", "bucket").agg(F.min("hour").alias("first"))
    buckets = buckets.select("ticker", "bucket", F.coalesce(F.min("first").over(following), F.lit(_NEVER)).alias("later"))
    found = (
        join_small(ticks.drop("landed"), buckets, ["ticker", "bucket"])
        .groupBy("ticker", "bucket")
        .applyInPandas(_within_bucket, _FOUND)
        .checkpoint()
    )
    # Tickers without an open late tick need no second step.
    edges = found.where("kind IN ('head', 'open')")
    edges = edges.join(found.where("kind = 'open'").select("ticker").distinct(), "ticker", "left_semi")
    changed = found.where("kind = 'changed'").union(edges.groupBy("ticker").applyInPandas(_across_buckets, _FOUND))
    recomputed = changed.select("hour", "ticker", "time").distinct().groupBy("hour").agg(F.count("*").alias("rows"))

    delay = F.col("landed") - F.col("time")
    late = found.where("kind = 'late'").select("ticker", "time").join(ticks, ["ticker", "time"])
    hours = late.groupBy("hour").agg(
        F.count("*").alias("late_ticks"),
        (F.sum(delay) / F.count("*") / 1e6).alias("avg_delay_s"),
        (F.max(delay) / 1e6).alias("max_delay_s"),
    )
    return hours.join(recomputed, "hour", "left").select(
        F.timestamp_seconds(F.col("hour") * 3600).alias("landing_hour"),
        "late_ticks",
        "avg_delay_s",
        "max_delay_s",
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows_recomputed"),
    )
