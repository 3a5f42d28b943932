"""Running totals over a global order without a single-task window.

``Window.orderBy(...)`` with no partition puts every row in one task.  Here
rows are cut into ordered ranges (time buckets of the leading order column),
totals are accumulated inside each range with a partitioned window, and each
range is offset by the sum of all earlier ranges.  The table of range totals
has one row per bucket, so only it is ever ordered as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.operators.rolling import time_bucket


def running_totals(
    df: DataFrame,
    time_col: str,
    tie_cols: list[str],
    value_cols: dict[str, str],
    bucket_seconds: int = 3600,
) -> DataFrame:
    """Add cumulative sums ``{out: sum(value) over rows up to this one}``.

    Rows are ordered by ``time_col`` then ``tie_cols`` (which must make the
    order total).  ``bucket_seconds`` only sets the size of the ranges.
    """
    bucket = "_run_bucket"
    staged = df.withColumn(bucket, time_bucket(time_col, bucket_seconds))
    totals = staged.groupBy(bucket).agg(
        *[F.sum(v).alias(f"_bt_{o}") for o, v in value_cols.items()]
    )
    before = Window.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        bucket,
        *[F.coalesce(F.sum(f"_bt_{o}").over(before), F.lit(0)).alias(f"_off_{o}")
          for o in value_cols],
    )
    within = Window.partitionBy(bucket).orderBy(time_col, *tie_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    inner = staged.withColumns({f"_in_{o}": F.sum(v).over(within) for o, v in value_cols.items()})
    joined = inner.join(offsets, bucket)
    return joined.select(
        *df.columns,
        *[(F.col(f"_off_{o}") + F.col(f"_in_{o}")).alias(o) for o in value_cols],
    )
