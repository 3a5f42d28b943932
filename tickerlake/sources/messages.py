"""The keyed quote stream: encoding, publishing, decoding and quarantine.

A message is the ticker as key and one quote record as UTF-8 JSON.  Anything
that is not valid UTF-8 holding exactly one JSON object is quarantined with a
reason instead of being dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tickerlake.schemas import RAW_QUOTE_COLUMNS
from tickerlake.sources.raw_zone import SINGLE_OBJECT_PATTERN, is_json_object, parse_records


def encode_messages(quotes: DataFrame) -> DataFrame:
    """One keyed message per quote: ``key`` = ticker as is, ``value`` = the 19
    raw fields as UTF-8 JSON (null fields left out)."""
    record = F.to_json(F.struct(*[F.col(c) for c in RAW_QUOTE_COLUMNS]))
    return quotes.select(
        F.col("ticker").alias("key"), F.encode(record, "UTF-8").alias("value")
    )


def publish_messages(messages: DataFrame, target: str, fmt: str = "parquet") -> int:
    """Write keyed messages to a folder target and return how many were sent.

    Messages are range-partitioned on (key, input position) and sorted, so
    one key's messages keep their input order in consecutive files while a
    hot key still spreads over several writers.  An empty input writes no
    message and returns 0.
    """
    sent = Observation("sent")
    ordered = (
        messages.withColumn("position", F.monotonically_increasing_id())
        .repartitionByRange("key", "position")
        .sortWithinPartitions("key", "position")
        .observe(sent, F.count(F.lit(1)).alias("n"))
    )
    ordered.write.mode("append").format(fmt).save(target)
    return int(sent.get.get("n", 0) or 0)


def publish_batches(quotes: DataFrame, target: str, outcomes: str, seconds: int = 60) -> DataFrame:
    """Publish quotes in batches by arrival time and record what became of each.

    A batch holds the quotes that landed in one interval of ``seconds`` since the
    epoch.  A quote without a ticker has no key: it is not sent and counts as failed.
    The messages go to ``target``; then one row per quote goes to ``outcomes`` in the
    layout that ``delivery_stats`` reads, so a failed write leaves no claim of success.
    Returns records, sent and failed per batch.
    """
    has_key = F.coalesce(F.col("ticker") != "", F.lit(False))
    publish_messages(encode_messages(quotes.where(has_key)), target)
    batch_id = F.floor(F.unix_micros("landed_at") / F.lit(seconds * 1_000_000))
    quotes.select(
        batch_id.alias("batch_id"), "ticker", F.col("landed_at").alias("sent_at"), has_key.alias("ok"),
        F.when(~has_key, "missing_key").alias("error_code"),
    ).write.mode("append").parquet(outcomes)
    return (
        quotes.sparkSession.read.parquet(outcomes)
        .groupBy("batch_id", F.timestamp_seconds(F.col("batch_id") * seconds).alias("batch_start"))
        .agg(F.count(F.lit(1)).alias("records"), F.count_if("ok").alias("sent"), F.count_if(~F.col("ok")).alias("failed"))
    )


def read_published(spark: SparkSession, target: str, fmt: str = "parquet") -> DataFrame:
    """Messages of a folder target, in per-key publishing order."""
    return spark.read.format(fmt).load(target)


def message_text(data: Column) -> Column:
    """The message bytes as text (not validated)."""
    return data.cast("string")


def message_status(data: Column) -> Column:
    """Null for a good message, else the quarantine reason: 'encoding' for
    invalid UTF-8, 'json' for empty text or anything but one JSON object."""
    text = message_text(data)
    one_object = text.rlike(SINGLE_OBJECT_PATTERN) & is_json_object(text)
    return (
        F.when(data.isNull(), F.lit("json"))
        .when(~F.is_valid_utf8(text), F.lit("encoding"))
        .when(F.coalesce(one_object, F.lit(False)), F.lit(None).cast("string"))
        .otherwise(F.lit("json"))
    )


def quarantine_records(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split messages into (good, bad).  Bad rows keep ``seq_no``,
    ``arrival_ts``, ``partition_key`` and ``data`` unchanged, plus a reason."""
    flagged = messages.withColumn("reason", message_status(F.col("data")))
    good = flagged.where(F.col("reason").isNull()).drop("reason")
    bad = flagged.where(F.col("reason").isNotNull()).select(
        "seq_no", "arrival_ts", "partition_key", "data", "reason"
    )
    return good, bad


def decode_messages(good: DataFrame) -> DataFrame:
    """Parse good messages into typed raw quotes: ``seq_no``, ``arrival_ts``,
    ``partition_key`` and the 19 raw fields (``timestamp`` stays text)."""
    staged = good.select("seq_no", "arrival_ts", "partition_key",
                         message_text(F.col("data")).alias("record"))
    return parse_records(staged)
