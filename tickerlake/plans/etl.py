"""The batch ETL: landed raw quotes to the processed, partitioned tick table.

One action does everything: the scan (explicit schema), cleaning, the
rolling indicators, the 35-column projection and the partitioned write.  The
stage counts (rows loaded, kept after quality checks, written) are observed
while that action runs instead of by rescanning the data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tickerlake.functions import normalize_ticker_col
from tickerlake.operators.cleaning import clean_quotes
from tickerlake.operators.indicators import with_indicators
from tickerlake.operators.rolling import DEFAULT_ROWS_PER_BUCKET, bucket_width_seconds
from tickerlake.schemas import PROCESSED_FIELDS
from tickerlake.sources.lake import write_processed


def select_processed(df: DataFrame) -> DataFrame:
    """Project computed ticks to the fixed 35-column processed layout.

    Drops ``prev_close``, ``moving_avg_50``, ``moving_avg_200``, the optional
    producer fields and ``landed_at``; every column gets its declared type.
    """
    return df.select(*[F.col(n).cast(t).alias(n) for n, t in PROCESSED_FIELDS])


def raw_bucket_seconds(raw: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> int:
    """Bucket width for the rolling windows, estimated from the raw quotes.

    Reads only the ticker and the date part of the event-time text and counts
    the quotes of each normalised ticker and date.  Only the largest count
    reaches the driver.
    """
    day = F.regexp_extract("timestamp", r"^(\d{4}-\d{2}-\d{2})T", 1)
    days = (
        raw.select(normalize_ticker_col("ticker").alias("ticker"), day.alias("day"))
        .where(F.col("day") != "")
        .groupBy("ticker", "day")
        .count()
    )
    return bucket_width_seconds(days.agg(F.max("count")).first()[0], rows_per_bucket)


def processed_ticks(raw: DataFrame, bucket_seconds: int | None = None) -> DataFrame:
    """Raw quotes to processed ticks (lazy apart from the bucket-width
    estimate; nothing is filtered by date, so every month's ticks feed the
    rolling frames)."""
    if bucket_seconds is None:
        bucket_seconds = raw_bucket_seconds(raw)
    return select_processed(with_indicators(clean_quotes(raw), bucket_seconds))


@dataclass
class StageCounts:
    """Row counts of one ETL run."""

    rows_loaded: int
    rows_after_quality: int
    rows_written: int


def observed_processed_ticks(raw: DataFrame, bucket_seconds: int | None = None):
    """Processed ticks plus three observations filled when an action runs.

    The observations sit before the shuffles, on plan parts Spark runs once,
    so they count rows exactly once.
    """
    if bucket_seconds is None:
        bucket_seconds = raw_bucket_seconds(raw)
    loaded, kept, written = Observation("loaded"), Observation("kept"), Observation("written")
    raw_o = raw.observe(loaded, F.count(F.lit(1)).alias("n"))
    clean = clean_quotes(raw_o).observe(kept, F.count(F.lit(1)).alias("n"))
    out = select_processed(with_indicators(clean, bucket_seconds))
    out = out.observe(written, F.count(F.lit(1)).alias("n"))
    return out, (loaded, kept, written)


def process_quotes(
    raw: DataFrame,
    output_path: str,
    mode: str = "overwrite",
    bucket_seconds: int | None = None,
    max_records_per_file: int = 5_000_000,
) -> StageCounts:
    """Run the ETL over ``raw`` and write the processed table to ``output_path``.

    ``mode="overwrite"`` replaces only the (year, month, ticker) partitions
    present in this run's output, so re-running over the same input leaves
    the table unchanged and other partitions survive; ``mode="append"`` adds
    rows as they are.  Returns the stage counts of this single run.
    """
    out, (loaded, kept, written) = observed_processed_ticks(raw, bucket_seconds)
    write_processed(out, output_path, mode, max_records_per_file=max_records_per_file)
    return StageCounts(
        rows_loaded=loaded.get["n"],
        rows_after_quality=kept.get["n"],
        rows_written=written.get["n"],
    )


def stage_counts_frame(spark: SparkSession, counts: StageCounts) -> DataFrame:
    """The stage counts as a one-row DataFrame."""
    return spark.createDataFrame(
        [(counts.rows_loaded, counts.rows_after_quality, counts.rows_written)],
        "rows_loaded bigint, rows_after_quality bigint, rows_written bigint",
    )

