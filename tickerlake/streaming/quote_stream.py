"""The keyed quote stream: consuming, parsing and delivering to the raw zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickerlake.schemas import QUOTE_MESSAGE_SCHEMA
from tickerlake.sources.messages import decode_messages, message_status, message_text
from tickerlake.sources.raw_zone import RAW_PARTITIONS, raw_zone_folders


def message_stream(spark: SparkSession, source_path: str, fmt: str = "parquet",
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Keyed messages (``seq_no, partition_key, arrival_ts, data``) landing
    as files under ``source_path``, as a stream."""
    reader = spark.readStream.schema(QUOTE_MESSAGE_SCHEMA).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(source_path)


def read_quote_stream(messages: DataFrame) -> DataFrame:
    """Parse each good message into a typed raw quote; bad messages give no
    row (see ``quarantine_stream``).  Works on batch and streaming frames."""
    good = messages.where(message_status(F.col("data")).isNull())
    return decode_messages(good)


def quarantine_stream(messages: DataFrame) -> DataFrame:
    """Bad messages with their reason ('encoding' or 'json')."""
    flagged = messages.withColumn("reason", message_status(F.col("data")))
    return flagged.where(F.col("reason").isNotNull()).select(
        "seq_no", "arrival_ts", "partition_key", "data", "reason")


def delivery_rows(messages: DataFrame) -> DataFrame:
    """Readable messages with their arrival-hour folders and decoded record."""
    good = messages.where(message_status(F.col("data")).isNull())
    return good.select(
        "seq_no", "partition_key", "arrival_ts",
        *[v.alias(k) for k, v in raw_zone_folders(F.col("arrival_ts")).items()],
        message_text(F.col("data")).alias("record"),
    )


def deliver_raw_stream(
    messages: DataFrame,
    raw_path: str,
    errors_path: str,
    log_path: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> list[StreamingQuery]:
    """Land readable messages in the raw zone and unreadable ones in errors.

    Three file sinks, each exactly-once through its own checkpoint and sink
    log: gzip JSON lines (one record per line) under
    ``year=/month=/day=/hour=`` of arrival; a Parquet delivery log with the
    message ids; and the errors location.  A restart resumes from the
    checkpoints without losing or repeating a message.
    """
    trig = trigger or {"availableNow": True}
    rows = delivery_rows(messages)
    folders = [n for n, _ in RAW_PARTITIONS]
    raw = (
        # A line break in JSON text can only stand between tokens, where a space does as well.
        rows.select(F.regexp_replace("record", r"[\r\n]+", " ").alias("value"), *folders)
        .writeStream.format("text")
        .option("compression", "gzip")
        .option("checkpointLocation", f"{checkpoint}/raw")
        .partitionBy(*folders)
        .trigger(**trig)
        .start(raw_path)
    )
    log = (
        rows.writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint}/log")
        .partitionBy(*folders)
        .trigger(**trig)
        .start(log_path)
    )
    errors = (
        quarantine_stream(messages)
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint}/errors")
        .trigger(**trig)
        .start(errors_path)
    )
    return [raw, log, errors]
