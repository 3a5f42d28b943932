"""From raw documents to token ids in five stages.

Each stage takes what the one before it kept, written as Parquet and read again:
poor texts go, of equal texts one stays, of near copies one stays, sources are
mixed to target weights, and the mix is encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm import bpe, exact, mixing, quality, simhash
from tickerlake.llm.queries import trusted_ids
from tickerlake.llm.text import lower_ascii
from tickerlake.operators.joins import join_small
from tickerlake.session import fresh_location, read_table

# Ids of dropped documents sent to every task; more are joined by a shuffle.
BROADCAST_IDS = 2_000_000


def _without(docs: DataFrame, dropped: DataFrame, on: list[str]) -> DataFrame:
    """``docs`` without the rows that equal one of ``dropped`` in the columns ``on``."""
    return join_small(docs, dropped.persist(), on, "left_anti", max_rows=BROADCAST_IDS)


def _with_row(docs: DataFrame, *needed: str) -> DataFrame:
    """The ``needed`` columns and the whole row as ``row``, so that what an operator adds
    cannot replace a column of the documents."""
    return docs.select(F.struct("*").alias("row"), *needed)


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules.  Null and blank texts fail; repeated rows
    are judged alike."""
    judged = quality.judge_quality(_with_row(docs, "doc_id", "text"), trusted_ids(spark, sf_dir))
    return judged.where("quality.kept").select("row.*")


def drop_equal_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the largest id of every group of equal texts.

    Of rows that repeat a text under that id one stays.  Another text under the same id is
    another document.  A null id stays only if no other document has the text.
    """
    key = ["_id", "_text"]
    judged = exact.exact_duplicates(docs).select(
        F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("_id"), F.col("text_sha256").alias("_text"), "kept", "group_size"
    )
    body = lower_ascii(F.coalesce("text", F.lit("")))
    keyed = docs.withColumns({"_id": F.coalesce(F.col("doc_id").cast("string"), F.lit("")), "_text": F.sha2(body, 256)})
    repeated = judged.where("kept AND group_size > 1").groupBy(*key).count().where("count > 1").select(*key).persist()
    dropped = judged.where("NOT kept").select(*key).union(repeated)
    one_each = join_small(keyed, repeated, key, "left_semi", max_rows=BROADCAST_IDS).dropDuplicates(key)
    return _without(keyed, dropped, key).select(docs.columns).union(one_each.select(docs.columns))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near copies.

    Several texts under one id go only if each is a copy of an earlier document, so no
    text is lost with another one.  Rows without an id stay.
    """
    near = simhash.near_duplicates(docs).groupBy("doc_id").agg(F.max("component_id").alias("component_id"))
    return _without(docs, near.where("component_id < doc_id").select("doc_id"), ["doc_id"])


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as often as the mix takes them; repeated ones are repeated rows."""
    mixed = mixing.mix_sources(_with_row(docs, "doc_id", "source", "text")).where("copies > 0")
    return mixed.withColumn("copies", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document of the mix."""
    return bpe.encode(docs)


STAGES = [
    ("quality rules", keep_good_texts),
    ("exact dedup", drop_equal_texts),
    ("near dedup", drop_near_copies),
    ("source mix", mix_to_weights),
    ("token encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of a folder; returns the last
    stage's rows.  Every stage is stored in the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = fresh_location(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
