"""Near-duplicate texts by a forest of sorted MinHash signatures, confirmed on whole shingle sets.

A text's signature holds, for each of many hash functions, the smallest hash of its word shingles.
Two texts agree in a value with a probability equal to their similarity.  The forest
sorts the signatures in several orders, each starting with other values.
Texts with a long common prefix stand side by side there, and those with the first values in common form a region.
In a region all texts are candidates of each other if their signatures agree in enough other values; a crowded region
is cut by further values until its parts are small, and neighbours in the order stay candidates.

Candidates only decide which texts meet: all texts that a chain of candidates connects form a family.
Within a family every pair is compared on the full sets, so one missed candidate rarely matters and no link
rests on an estimate.  Equal sets are collapsed first, and of the links found only those that hold a
component together leave a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.components import connected_components, local_components
from tickerlake.llm.rolling import mixed
from tickerlake.llm.text import LOWER_BYTES, in_slices, texts_by_id, utf8_texts
from tickerlake.operators.joins import join_small
from tickerlake.session import fresh_location

ORDERS = 20  # ways to sort the signatures
PREFIX = 3  # leading values that a region shares
VALUES = ORDERS * PREFIX
# Values of 60 in which candidates agree.  Texts with a similarity of 0.8 agree in
# fewer once in 300,000 pairs, and share no region once in a million.
LEAST_AGREEING = 33
# Texts compared with each other at once.
REGION_ROWS = 4000
# Limits of what one task holds of a family: texts, and shingles of all of them.
FAMILY_ROWS = 2000
FAMILY_SHINGLES = 2_000_000
# Family members sent to every task (16 bytes each); more are joined by a shuffle.
BROADCAST_MEMBERS = 2_000_000

_FACTORS = np.random.Generator(np.random.PCG64(11)).integers(0, 2**63, (2, VALUES, 1), np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(text: bytes, shingle_words: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct word shingles of a UTF-8 text."""
    words = text.translate(LOWER_BYTES).split()
    if not words:
        return np.zeros(0, np.uint64)
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    return np.unique(np.array([xxhash.xxh3_64_intdigest(s) for s in shingles], np.uint64))


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over the shingles."""
    lowest = np.full(VALUES, 2**32 - 1, np.uint32)
    for at in range(0, len(shingles), 16_384):
        hashes = shingles[at : at + 16_384] * _FACTORS[0] + _FACTORS[1]
        lowest = np.minimum(lowest, (hashes.min(1) >> np.uint64(32)).astype(np.uint32))
    return lowest


def _fixed(values: np.ndarray) -> pa.Array:
    """Rows of bytes as an Arrow binary column."""
    rows, width = values.shape
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(pa.binary(), rows, [None, pa.py_buffer(np.arange(rows + 1, dtype=np.int32) * width), data])


def _rows_of_bytes(column: pa.Array, kind: type = np.uint8) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def signatures(docs: DataFrame, shingle_words: int, id_col: str, text_col: str) -> DataFrame:
    """``doc_id``, ``n_shingles``, a digest of the shingle set (``shingles``), and its signature."""

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            sets = [shingle_set(t, shingle_words) for t in utf8_texts(batch.column(1))]
            columns = [
                batch.column(0),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([xxhash.xxh3_128_digest(s) for s in sets], pa.binary()),
                _fixed(np.array([signature(s) for s in sets], np.uint32).reshape(-1, VALUES).view(np.uint8)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "shingles", "signature"])

    schema = "doc_id long, n_shingles long, shingles binary, signature binary"
    return texts_by_id(docs, id_col, text_col).mapInArrow(signed, schema)


def _spanning(nodes: np.ndarray, a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    """Edges (node, smallest node) that connect what the pairs of positions connect."""
    root = local_components(len(nodes), a, b)
    tied = np.flatnonzero(root != np.arange(len(nodes)))
    return pa.RecordBatch.from_arrays([pa.array(nodes[tied]), pa.array(nodes[root[tied]])], ["a", "b"])


def _groups(batches: Iterator[pa.RecordBatch], most: int | None) -> Iterator[pa.RecordBatch]:
    """Rows with equal first columns, which arrive side by side, from two rows on.  A group of over ``most``
    rows comes in pieces that share a row."""

    def cut(table: pa.Table) -> Iterator[pa.RecordBatch]:
        keys = table.column(0).to_numpy()
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        sizes = np.diff(np.append(starts, len(keys)))
        rows = table.combine_chunks().to_batches()[0]
        for start, size in zip(starts[sizes > 1].tolist(), sizes[sizes > 1].tolist()):
            step = size if most is None else most
            for at in range(0, size - 1, step - 1 if step < size else size):
                yield rows.slice(start + at, min(step, size - at))

    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(0).to_numpy()
        if held and len(keys) and keys[-1] != held[0].column(0)[0].as_py():
            at = int(np.argmax(keys == keys[-1]))
            yield from cut(pa.Table.from_batches([*held, batch.slice(0, at)]))
            held, batch = [], batch.slice(at)
        elif not held and len(keys) and keys[0] != keys[-1]:
            at = int(np.argmax(keys == keys[-1]))
            yield from cut(pa.Table.from_batches([batch.slice(0, at)]))
            batch = batch.slice(at)
        if batch.num_rows:
            held.append(batch)
        if most is not None and sum(b.num_rows for b in held) > 2 * most:
            rows = pa.Table.from_batches(held)
            yield from cut(rows)
            held = rows.slice(rows.num_rows - 1).to_batches()
    if held:
        yield from cut(pa.Table.from_batches(held))


def candidates(nodes: DataFrame, region_rows: int = REGION_ROWS) -> DataFrame:
    """Edges ``a``, ``b`` between texts that may be similar.  ``nodes`` holds ``node``, ``n_shingles``
    and ``signature`` of texts with distinct shingle sets."""

    def planted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, 2000):
            values = _rows_of_bytes(batch.column(2), np.uint32)
            for order in range(ORDERS):
                own = np.roll(values, -order * PREFIX, 1)
                region = np.full(len(own), order, np.uint64)
                for i in range(PREFIX):
                    region = mixed(region * np.uint64(0x9E3779B97F4A7C15) + own[:, i])
                columns = [pa.array(region.view(np.int64)), batch.column(0), batch.column(1), _fixed(own.astype(np.uint8))]
                yield pa.RecordBatch.from_arrays(columns, ["region", "node", "n_shingles", "order"])

    rows = nodes.select("node", "n_shingles", "signature").mapInArrow(
        planted, "region long, node long, n_shingles long, order binary"
    )
    crowded = (
        rows.groupBy("region")
        .count()
        .where(F.col("count") > region_rows)
        .select("region", (2 * F.ceil(F.log2(F.col("count") / region_rows))).cast("int").alias("deeper"))
    )
    deeper = F.xxhash64("region", F.substring("order", F.lit(PREFIX + 1), F.col("deeper")))
    rows = rows.join(crowded, "region", "left").select(
        F.when(F.col("deeper").isNull(), F.col("region")).otherwise(deeper).alias("region"), "node", "n_shingles", "order"
    )

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches, region_rows):
            nodes_, sizes = group.column(1).to_numpy(), group.column(2).to_numpy()
            values = _rows_of_bytes(group.column(3))
            found = [(np.zeros(0, np.int64),) * 2]
            for i in range(0, len(values), 256):
                for j in range(i, len(values), 256):
                    agreeing = (values[i : i + 256, None] == values[None, j : j + 256]).sum(2, dtype=np.uint8)
                    x, y = np.nonzero(agreeing >= LEAST_AGREEING)
                    x, y = x + i, y + j
                    near = (x < y) & (5 * np.minimum(sizes[x], sizes[y]) >= 4 * np.maximum(sizes[x], sizes[y]))
                    found.append((x[near], y[near]))
            yield _spanning(nodes_, *map(np.concatenate, zip(*found)))

    return rows.repartition("region").sortWithinPartitions("region", "order").mapInArrow(compared, "a long, b long")


def similar_pairs(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions i < j of sets whose intersection has at least ``percent`` of their union."""
    sizes = np.array([len(s) for s in sets])
    shingles, at, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    shared = uses > 1
    column = (np.cumsum(shared) - 1)[at]
    owner, column = owner[shared[at]], column[shared[at]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(shared.sum()), 4096):
        own = slice(*np.searchsorted(column, [start, start + 4096]))
        holds = np.zeros((len(sets), min(4096, int(shared.sum()) - start)), np.float32)
        holds[owner[own], column[own] - start] = 1
        common += holds @ holds.T
    union = sizes[:, None] + sizes[None, :] - common.astype(np.int64)
    a, b = np.nonzero(100 * common.astype(np.int64) >= percent * union)
    return a[a < b], b[a < b]


def confirmed_links(texts: DataFrame, families: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Edges ``a``, ``b`` that connect all similar texts of every family.  ``texts`` holds ``doc_id`` and ``text``,
    ``families`` ``node``, ``family`` and ``n_shingles``."""
    sizes = families.groupBy("family").agg(
        F.ceil(
            F.greatest(F.count("*") / FAMILY_ROWS, F.sum("n_shingles") / FAMILY_SHINGLES)
        ).cast("int").alias("parts")
    )
    members = families.join(sizes, "family").select(F.col("node").alias("doc_id"), "family", "parts")
    # A part of a large family meets every other part in a task of its own.
    part = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda o: (o != F.col("part")) | (F.col("parts") == 1))
    dealt = (
        join_small(texts, members.persist(), "doc_id", max_rows=BROADCAST_MEMBERS)
        .withColumn("part", part)
        .withColumn("other", F.explode(others))
        .select(F.xxhash64("family", F.least("part", "other"), F.greatest("part", "other")).alias("meeting"), "doc_id", "text")
    )

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            sets = [shingle_set(t, shingle_words).tobytes() for t in utf8_texts(batch.column(2))]
            columns = [batch.column(0), batch.column(1), pa.array(sets, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["meeting", "node", "shingles"])

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(in_slices(batches), None):
            sets = [np.frombuffer(s, np.uint64) for s in group.column(2).to_pylist()]
            yield _spanning(group.column(1).to_numpy(), *similar_pairs(sets, percent))

    return (
        dealt.mapInArrow(hashed, "meeting long, node long, shingles binary")
        .repartition("meeting")
        .sortWithinPartitions("meeting")
        .mapInArrow(compared, "a long, b long")
    )


def similar_texts(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (smallest id reachable) and ``kept``.

    Texts are linked when the intersection of their sets of word shingles has at least ``percent`` (80 or more)
    of the union.  A text with fewer words is one shingle.  A text that is null or has no word has an empty set,
    is linked with nothing and kept.  Texts of any length are compared whole.

    Repeated rows share a component and a decision; rows with one id but different texts count as linked.
    A null id takes part in no link: it gets the component of an equal set, or null.
    An empty table gives no rows; other columns are ignored.
    """
    if percent < 80:
        raise ValueError("signatures are laid out for similarities of 80 percent or more")
    spark = docs.sparkSession
    path = fresh_location(spark, "signatures")
    signatures(docs, shingle_words, id_col, text_col).write.parquet(path)
    rows = spark.read.parquet(path)
    path = fresh_location(spark, "shingle-sets")
    (
        rows.where("doc_id IS NOT NULL AND n_shingles > 0")
        .groupBy("shingles", "n_shingles")
        .agg(F.min("doc_id").alias("node"), F.first("signature").alias("signature"))
        .write.parquet(path)
    )
    nodes = spark.read.parquet(path)
    families = connected_components(candidates(nodes)).withColumnRenamed("component", "family")
    families = nodes.select("node", "n_shingles").join(families, "node")
    links = connected_components(
        confirmed_links(texts_by_id(docs, id_col, text_col), families, shingle_words, percent)
    )
    labels = nodes.join(links, "node", "left").select("shingles", F.coalesce("component", "node").alias("component"))
    component = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component"))
    return (
        rows.select("doc_id", "n_shingles", "shingles")
        .join(labels, "shingles", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )
