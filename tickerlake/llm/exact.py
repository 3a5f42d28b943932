"""Exact duplicates: texts that are identical after lower-casing A-Z.

Every text is fingerprinted where it is read.  Counting quotient filters, one
set per partition, merge into the fingerprints that occur more than once; only
texts with such a fingerprint are compared byte by byte.  That comparison is an
aggregation on the text itself, so each partition sends one copy of a text
however many rows repeat it, and a text held by a third of all rows stays small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.quotient import fingerprint_bits, repeated_fingerprints
from tickerlake.llm.text import lower_ascii, texts_by_id
from tickerlake.operators.joins import join_small

_REMAINDER_BYTES = 5
# Repeated fingerprints sent to every task (8 bytes each); more are joined by a shuffle.
BROADCAST_FINGERPRINTS = 1_000_000


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``doc_id``, ``keep_id`` (largest id among equal
    texts), ``group_size``, ``kept`` and ``text_sha256`` of the normalised text.

    A null text equals an empty one.  Rows repeated under one id count towards
    the group and share its decision.  A null id is never chosen over another
    id.  An empty table gives no rows; other columns are ignored.
    """
    rows = texts_by_id(docs, id_col, text_col).select("doc_id", lower_ascii(F.col("text")).alias("body"))
    fingerprint = F.shiftrightunsigned(F.xxhash64("body"), 64 - fingerprint_bits(_REMAINDER_BYTES))
    repeated = repeated_fingerprints(rows.select(fingerprint.alias("fingerprint")), _REMAINDER_BYTES)
    groups = (
        join_small(
            rows.withColumn("fingerprint", fingerprint),
            repeated.persist(),
            "fingerprint",
            "left_semi",
            max_rows=BROADCAST_FINGERPRINTS,
        )
        .groupBy("body")
        .agg(F.max("doc_id").alias("last_id"), F.count("*").alias("copies"))
        .select(F.sha2("body", 256).alias("text_sha256"), "last_id", "copies")
    )
    return (
        rows.select("doc_id", F.sha2("body", 256).alias("text_sha256"))
        .join(groups, "text_sha256", "left")
        .select(
            "doc_id",
            F.coalesce("last_id", "doc_id").alias("keep_id"),
            F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
            F.coalesce("last_id", "doc_id").eqNullSafe(F.col("doc_id")).alias("kept"),
            "text_sha256",
        )
    )
