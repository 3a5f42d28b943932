"""Text conventions shared by the corpus operators.

Words are maximal runs of characters other than the ASCII space, tab, line
feed, vertical tab, form feed and carriage return.  Lower-casing touches only
A-Z, so results do not depend on locale or Unicode version.  A null text is an
empty text.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
LOWER_BYTES = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())


def lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def words(text: Column) -> Column:
    """The array of words of a text; empty for a null or blank text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, r"\s+")
    )


def texts_by_id(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only the id (as ``doc_id``) and the text (as ``text``, null as empty),
    so other columns of the input can neither clash nor be read."""
    return docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )


def in_slices(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The batches in slices of few rows, so that Python objects made from
    them stay few at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def utf8_texts(column: pa.Array) -> list[bytes]:
    """A string column of an Arrow batch as UTF-8 byte strings."""
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return column.cast(kind).to_pylist()
