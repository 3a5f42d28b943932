import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType

SCHEMA = StructType(
    [
        StructField("doc_id", LongType()),
        StructField("text", StringType()),
        StructField("lang", StringType()),
        StructField("source", StringType()),
        StructField("n_chars", LongType()),
        # Clashes with names that operators use inside.
        StructField("size", StringType()),
        StructField("fingerprint", StringType()),
    ]
)


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from (id, text) or (id, text, source) rows."""

    def build(rows):
        full = [(r[0], r[1], None, r[2] if len(r) > 2 else "a", None, "x", "y") for r in rows]
        return spark.createDataFrame(full, SCHEMA).repartition(4)

    return build


@pytest.fixture(scope="session")
def odd_rows():
    """Null, blank, short, repeated, very long and non-ASCII texts, and a null id."""
    return [
        (1, None), (2, ""), (3, " \t\n\x0b"), (4, "one"), (5, "one two"), (6, "One  TWO"), (6, "One  TWO"),
        (7, "ÀB é x"), (8, "a b c\r\nd e f\na b c\n\na b c"), (9, "w " * 60_000), (10, "w " * 60_000),
        (None, "one two"), (11, "\x00 nul \x7f"), (12, "x" * 5000), (13, "the same words again the same words again"),
    ]
