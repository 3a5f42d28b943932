"""The corpus operators as jobs over the tables of a folder.

Each function takes ``(spark, tables_dir)``, applies one operator to its whole
table and returns a row per document with counts and digests of the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm import (
    bpe,
    collocations,
    exact,
    forest,
    lm,
    mixing,
    quality,
    secrets,
    simhash,
    suffixes,
    whitening,
)
from tickerlake.session import read_table


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents whose SimHash fingerprints are linked at three bits or fewer."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=3, max_distance=3)


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes from each document, with its source's target."""
    sizes = mixing.document_sizes(read_table(spark, tables_dir, "documents"))
    return mixing.apply_mix(sizes, mixing.mixing_plan(sizes)).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source"
    )


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and the verdict on every document."""
    judged = quality.judge_quality(read_table(spark, tables_dir, "documents"), trusted_ids(spark, tables_dir))
    return judged.select("doc_id", "quality.*")


def trusted_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents labelled as good and not toxic."""
    return read_table(spark, tables_dir, "labels").where("quality = 1 AND toxic = 0").select("doc_id")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of the token ids of every document and of the text they decode to."""
    decoded = bpe.decode(bpe.encode(read_table(spark, tables_dir, "documents")))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with equal text and the document that stays."""
    return exact.exact_duplicates(read_table(spark, tables_dir, "documents"))


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document; a tenth, by the checksum of the id, is held out."""
    number = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary"))
    return lm.score_texts(read_table(spark, tables_dir, "documents"), held_out=number % 10 == 0)


def documents_with_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number, places and a digest of the secrets in every document."""
    found = secrets.scan_secrets(read_table(spark, tables_dir, "documents"))
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *map(count, secrets.KINDS),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        listed("spans").alias("spans"),
    )


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes that each document loses because an earlier one has them."""
    cut = suffixes.drop_repeated_bytes(read_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's coordinates along the 32 strongest components, one row for each.

    ``deviation`` is null if it does not fit a long."""
    found = whitening.whiten(read_table(spark, tables_dir, "embeddings"), components=32)
    return found.select("*", F.posexplode("whitened").alias("at", "value")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        "n",
        F.col("deviation").try_cast("long").alias("deviation"),
        F.col("value").alias("whitened"),
        F.col("explained")[F.col("at")].alias("explained"),
        "identity_error",
    )


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return collocations.collocations(read_table(spark, tables_dir, "documents"), least=30, best=2000)


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents linked by equal shares of four-word shingles, and which of them stay."""
    return forest.similar_texts(read_table(spark, tables_dir, "documents"), shingle_words=4, percent=80)
