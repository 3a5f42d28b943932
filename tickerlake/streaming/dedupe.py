"""Deduplication across micro-batches: first arrival wins.

A streaming aggregation keeps, per (ticker, instant), the best row seen so
far under the order (earliest landed_at, then highest volume, then highest
close).  Because the pick is a minimum over a total order, the result does
not depend on how rows are cut into micro-batches, and no row is dropped as
late.  Updated keys go to an idempotent changelog; the last emission of a key
is its survivor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickerlake.operators.cleaning import typed_quotes
from tickerlake.schemas import RAW_QUOTE_COLUMNS
from tickerlake.session import session_settings
from tickerlake.streaming import changelog

KEYS = ["ticker", "timestamp"]
# A query keeps the settings that hold when it starts.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",  # 500 MB an executor, for all partitions
}
VALUE_COLUMNS = [c for c in RAW_QUOTE_COLUMNS if c not in KEYS] + ["landed_at"]


def first_arrival_order():
    """A row's values after its place among the arrivals of a tick, ascending: earliest
    landed_at, highest volume, highest close; the remaining fields, nulls first, only make
    exact ties deterministic.  One struct is both order and row, so state holds each value once."""
    rest = [c for c in VALUE_COLUMNS if c not in ("landed_at", "volume", "close")]
    return F.struct(
        F.col("landed_at"),
        F.col("volume").isNull().alias("no_volume"),
        F.bitwise_not(F.col("volume")).alias("volume_order"),
        F.col("close").isNull().alias("no_close"),
        (~F.isnan("close")).alias("close_is_number"),
        (-F.col("close")).alias("close_order"),
        *[F.col(c) for c in rest],
        F.col("volume"),
        F.col("close"),
    )


def first_arrivals(landed: DataFrame) -> DataFrame:
    """One row per normalised (ticker, instant): the first arrival.  Works on
    a batch or a streaming frame (as an update-mode aggregation)."""
    typed = typed_quotes(landed).where(
        F.col("ticker").isNotNull() & F.col("timestamp").isNotNull())
    picked = typed.groupBy(*KEYS).agg(F.min(first_arrival_order()).alias("_r"))
    return picked.select(*KEYS, *[F.col(f"_r.{c}").alias(c) for c in VALUE_COLUMNS])


def dedupe_stream(
    landed: DataFrame, changes_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Run the streaming dedup, writing updated survivors per micro-batch.

    Every tick seen stays in the state, so it is kept on disk (RocksDB) rather than in the
    executors' memory.  A checkpoint begun with another kind of store goes on with that one.
    """
    writer = (
        first_arrivals(landed)
        .writeStream.outputMode("update")
        .foreachBatch(lambda df, bid: changelog.write_batch(df, changes_path, bid))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
    )
    with session_settings(landed.sparkSession, STATE_ON_DISK):
        return writer.start()


def read_dedupe_result(spark: SparkSession, changes_path: str) -> DataFrame:
    """Current survivors from the changelog."""
    return changelog.latest_per_key(spark, changes_path, KEYS).select(*KEYS, *VALUE_COLUMNS)
