"""The stages of the corpus pipeline on small tables with odd rows."""

import random

import corpus_pipeline as pipeline
import pytest
from pyspark.sql import functions as F


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder with labels only: documents 100 to 119 are trusted."""
    folder = str(tmp_path_factory.mktemp("tables"))
    labels = spark.range(100, 120).select(F.col("id").alias("doc_id"), F.lit(1).alias("quality"), F.lit(0).alias("toxic"))
    labels.write.parquet(f"{folder}/labels.parquet")
    return folder


def ids(frame):
    return sorted((r.doc_id is None, r.doc_id or 0) for r in frame.collect())


def wanted(*found):
    return sorted((i is None, i or 0) for i in found)


def long_text(seed, n=120):
    return " ".join(f"word{random.Random(seed * 1000 + i).randrange(5000)}" for i in range(n))


def test_all_but_the_last_stage_keep_the_columns_of_documents(spark, documents, odd_rows, tables):
    rows = odd_rows + [(100 + i, long_text(i)) for i in range(30)]
    docs = documents(rows).withColumns({"quality": F.lit("own"), "copies": F.lit("own"), "kept": F.lit("own")})
    for _, stage in pipeline.STAGES[:-1]:
        for table in (docs, docs.limit(0)):
            got = stage(spark, table, tables)
            assert got.schema.names == docs.schema.names
            assert got.where("quality != 'own' OR copies != 'own' OR kept != 'own'").isEmpty()


def test_good_texts_stay_and_short_ones_go(spark, documents, tables):
    docs = documents([(100 + i, long_text(i)) for i in range(30)] + [(1, None), (2, "too short")])
    assert ids(pipeline.keep_good_texts(spark, docs, tables)) == wanted(*range(100, 130))


def test_one_of_equal_texts_stays_whatever_the_ids(spark, documents, tables):
    rows = [(1, "a b"), (2, "A b"), (3, "c"), (3, "a b"), (3, "a b"), (4, "d"), (4, "d"), (None, "d"), (None, "e"), (None, "e"), (5, None), (6, "")]
    kept = pipeline.drop_equal_texts(spark, documents(rows), tables).select("doc_id", "text").collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [(3, "c"), (3, "a b"), (4, "d"), (None, "e"), (6, "")]))


def test_near_copies_go_without_taking_other_texts_along(spark, documents, tables):
    first, other = long_text(1, 3000), long_text(2, 3000)
    docs = documents([(1, first), (2, first + " end"), (3, first + " end"), (3, other), (None, first), (4, long_text(3))])
    assert ids(pipeline.drop_near_copies(spark, docs, tables)) == wanted(1, 3, 3, 4, None)
