"""Row-frame windows over long per-key sequences, split so no key is one task.

Rolling indicators need, for every tick, the ticks just before it in the
ticker's time order.  ``Window.partitionBy("ticker")`` would put a whole
ticker in one task; one hot ticker can hold a large share of all rows.

``bucketed_sequence_windows`` instead partitions by (key, time bucket).  A row
whose frame lies inside its own bucket (its position in the bucket is past the
lookback) is computed there.  The first ``lookback`` rows of each bucket need
rows of earlier buckets; they are recomputed from a small set holding only the
first and last ``lookback`` rows of every bucket.  That set always contains
the full frame of every such row, because the rows just before a bucket start
are the last rows of the previous buckets, so its windows over the plain key
are exact.  The two branches share one shuffle of the data (Spark reuses the
exchange), and the extra work grows with the number of buckets, not rows.

The bucket width decides the split.  ``bucket_width_seconds`` sizes it from one
number, the most rows that any key has on one day, so even that day gets about
``rows_per_bucket`` rows per bucket: a small table keeps each key in one bucket
(only its first ``lookback`` rows are recomputed), while a key holding a third of
a huge table is cut into many task-sized pieces.  Rows far away in time do not
widen the buckets.  Any key is then either split the same way or small enough
that recomputing its edge rows in one task is cheap.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ColumnBuilder = Callable[[list[str]], dict[str, Column]]

_BUCKET = "_seq_bucket"
_POS = "_seq_pos"
_SIZE = "_seq_size"


DEFAULT_ROWS_PER_BUCKET = 1_000_000
MIN_BUCKET_SECONDS = 60
MAX_BUCKET_SECONDS = 100 * 366 * 86_400


def bucket_width_seconds(
    busiest_day_rows: float | None,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    min_seconds: int = MIN_BUCKET_SECONDS,
) -> int:
    """Bucket width at which the busiest day of any key fills buckets of about
    ``rows_per_bucket`` rows (at least ``min_seconds``, at most a century)."""
    width = 86_400 * rows_per_bucket / max(busiest_day_rows or 1, 1)
    return int(max(min_seconds, min(width, MAX_BUCKET_SECONDS)))


def estimate_bucket_seconds(
    df: DataFrame, key: str, order: str, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET
) -> int:
    """Width for ``df`` from one small aggregate: the rows of each key and day,
    of which only the largest number reaches the driver."""
    days = df.groupBy(key, time_bucket(order, 86_400).alias("_day")).count()
    return bucket_width_seconds(days.agg(F.max("count")).first()[0], rows_per_bucket)


def time_bucket(ts: Column | str, bucket_seconds: int) -> Column:
    """Index of the fixed-width UTC interval holding a timestamp."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(col) / F.lit(bucket_seconds * 1_000_000)).cast("long")


def bucketed_sequence_windows(
    df: DataFrame,
    key: str,
    order: str,
    lookback: int,
    build: ColumnBuilder,
    bucket_seconds: int | None = None,
) -> DataFrame:
    """Add the window columns made by ``build`` per ``key`` in ``order``.

    ``build(partition_cols)`` returns the new columns, defined with windows
    ``Window.partitionBy(*partition_cols).orderBy(order)`` whose frames reach
    at most ``lookback`` rows back and never forward.  ``order`` must be
    unique within a key.  ``bucket_seconds`` only changes how work is split,
    never the result; when omitted it is estimated from ``df`` with
    ``estimate_bucket_seconds`` (one small extra job).
    """
    if lookback < 1:
        return df.withColumns(build([key]))
    if bucket_seconds is None:
        bucket_seconds = estimate_bucket_seconds(df, key, order)
    base_cols = df.columns
    parts = [key, _BUCKET]
    w_bucket = Window.partitionBy(*parts).orderBy(order)
    staged = df.withColumn(_BUCKET, time_bucket(order, bucket_seconds)).withColumns(
        {
            _POS: F.row_number().over(w_bucket),
            _SIZE: F.count(F.lit(1)).over(
                w_bucket.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            ),
        }
    )
    new_cols = build(parts)
    inner = (
        staged.withColumns(new_cols)
        .where(F.col(_POS) > lookback)
        .select(*base_cols, *new_cols.keys())
    )
    edges = staged.where(
        (F.col(_POS) <= lookback) | (F.col(_POS) > F.col(_SIZE) - lookback)
    ).select(*base_cols, _POS)
    heads = (
        edges.withColumns(build([key]))
        .where(F.col(_POS) <= lookback)
        .select(*base_cols, *new_cols.keys())
    )
    return inner.unionByName(heads)

