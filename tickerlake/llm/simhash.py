"""Near-duplicate texts by SimHash fingerprints compared exactly in tiles.

A fingerprint has 64 bits, each the majority vote of that bit over the XXH64
hashes of all word shingles of the text.  Two texts are linked when their fingerprints differ
in at most ``max_distance`` bits.

Equal fingerprints are collapsed first.  The rest is dealt out by segments: when the 64
bits are cut into ``max_distance + 1`` segments, fingerprints within the
distance agree in at least one of them, so only fingerprints sharing a segment
meet and none that should link is missed.  Fingerprints that meet are compared in tiles with
exclusive-or and bit counts.  Tiles are ordered by population count, and two
tiles whose population counts differ by more than the distance are skipped: one differing bit
changes the population count by one at most.

From each comparison only the edges of a spanning forest leave the task, so a
group of thousands of near copies gives thousands of edges, not millions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.components import connected_components, local_components
from tickerlake.llm.text import LOWER_BYTES, texts_by_id, utf8_texts
from tickerlake.session import ensure_checkpoint_dir

TILE = 1024
# Fingerprints sharing a segment that one task compares at once; larger groups
# are split into tiles by population count and hash, and compared by many tasks.
GROUP_ROWS = 20_000
_SHIFTED_ROWS = 64


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The SimHash of one UTF-8 text, as a signed 64-bit integer."""
    words = text.translate(LOWER_BYTES).split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.array([xxhash.xxh64_intdigest(s, 42) for s in shingles], ">u8")
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65_536):  # bounds the unpacked bits of a very long text
        votes += np.unpackbits(hashes[at : at + 65_536].view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes)).view(">i8")[0])


def simhash(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``fingerprint`` (long) of every row."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t, shingle_words) for t in utf8_texts(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], ["doc_id", "fingerprint"])

    return texts_by_id(docs, id_col, text_col).mapInArrow(hashed, "doc_id long, fingerprint long")


def close_pairs(left: np.ndarray, right: np.ndarray | None, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (i in left, j in right) of fingerprints within the distance;
    with no ``right``, the pairs i < j within ``left``.  Both are sorted by
    population count."""
    within = right is None
    right = left if within else right
    ones, others = np.bitwise_count(left).astype(int), np.bitwise_count(right).astype(int)
    found = [(np.zeros(0, np.int64),) * 2]
    for i in range(0, len(left), TILE):
        for j in range(i if within else 0, len(right), TILE):
            a, b = left[i : i + TILE], right[j : j + TILE]
            if others[j] - ones[min(i + TILE, len(left)) - 1] > distance:
                break  # every later tile holds even more ones
            if ones[i] - others[min(j + TILE, len(right)) - 1] > distance:
                continue
            x, y = np.nonzero(np.bitwise_count(a[:, None] ^ b[None, :]) <= distance)
            if within and i == j:
                x, y = x[x < y], y[x < y]
            found.append((x + i, y + j))
    return np.concatenate([x for x, _ in found]), np.concatenate([y for _, y in found])


def _forest(nodes: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Edges (node, smallest node) that connect what the given edges connect."""
    if not len(a):
        return np.zeros((0, 2), np.int64)
    ids, at = np.unique(np.concatenate([nodes[a], nodes[b]]), return_inverse=True)
    root = local_components(len(ids), at[: len(a)], at[len(a) :])
    return np.stack([ids, ids[root]], 1)[root != np.arange(len(ids))]


def _links(group: np.ndarray, tile: np.ndarray, bits: np.ndarray, nodes: np.ndarray, distance: int) -> Iterator[np.ndarray]:
    """Forest edges within each group; rows come sorted by group."""
    starts = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
    sizes = np.diff(np.append(starts, len(group)))
    small = np.repeat(sizes <= _SHIFTED_ROWS, sizes)
    g, f, n = group[small], bits[small], nodes[small]
    found = [(np.zeros(0, np.int64),) * 2]
    for step in range(1, _SHIFTED_ROWS):  # small groups side by side: each row against the step-th after it
        same = np.flatnonzero(g[step:] == g[:-step])
        if not len(same):
            break
        near = same[np.bitwise_count(f[same] ^ f[same + step]) <= distance]
        found.append((near, near + step))
    yield _forest(n, np.concatenate([x for x, _ in found]), np.concatenate([y for _, y in found]))
    for at, size in zip(starts[sizes > _SHIFTED_ROWS], sizes[sizes > _SHIFTED_ROWS]):
        own = slice(at, at + size)
        order = np.argsort(np.bitwise_count(bits[own]), kind="stable")
        f, n, t = bits[own][order], nodes[own][order], tile[own][order]
        first = t == t.min()
        if first.all():
            a, b = close_pairs(f, None, distance)
        else:  # two tiles of a large group: each against the other
            a, b = close_pairs(f[first], f[~first], distance)
            a, b = np.flatnonzero(first)[a], np.flatnonzero(~first)[b]
        yield _forest(n, a, b)


def near_links(prints: DataFrame, max_distance: int, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Edges ``a``, ``b`` that connect all fingerprints within the distance.

    ``prints`` holds distinct fingerprints (``fingerprint``) with a ``node`` id."""
    segments = max_distance + 1
    cuts = [64 * i // segments for i in range(segments + 1)]
    keys = [
        F.struct(
            F.lit(i).alias("segment"),
            F.shiftrightunsigned(F.shiftleft("fingerprint", lo), 64 - (hi - lo)).alias("value"),
        )
        for i, (lo, hi) in enumerate(zip(cuts, cuts[1:]))
    ]
    dealt = prints.select("fingerprint", "node", F.explode(F.array(*keys)).alias("key")).select(
        "fingerprint", "node", "key.segment", "key.value"
    )
    # Groups too large for one task: the number of hash parts each population count is cut into.
    large = (
        dealt.groupBy("segment", "value")
        .count()
        .where(F.col("count") > group_rows)
        .select("segment", "value", F.ceil(F.col("count") / (4 * group_rows)).cast("int").alias("parts"))
    )
    ones = F.bit_count("fingerprint")
    tile = ones * F.col("parts") + F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    reach = F.sequence(
        F.greatest(ones - max_distance, F.lit(0)) * F.col("parts"),
        (F.least(ones + max_distance, F.lit(64)) + 1) * F.col("parts") - 1,
    )
    members = (
        dealt.join(large, ["segment", "value"], "left")
        .withColumn("tile", F.when(F.col("parts").isNull(), F.lit(0)).otherwise(tile))
        .withColumn("other", F.explode(F.when(F.col("parts").isNull(), F.array(F.lit(0))).otherwise(reach)))
        .select(
            F.xxhash64(
                "segment", "value", F.least("tile", "other"), F.greatest("tile", "other")
            ).alias("meeting"),
            "tile",
            "fingerprint",
            "node",
        )
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = []

        def edges(columns: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
            meeting, tiles, bits, nodes = columns
            for found in _links(meeting, tiles, bits.view(np.uint64), nodes, max_distance):
                if len(found):
                    yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])

        for batch in batches:
            held.append([np.ascontiguousarray(c.to_numpy(zero_copy_only=False)) for c in batch.columns])
            last = held[-1][0]
            cut = np.searchsorted(last == last[-1], True) if len(last) else 0
            if cut:  # a group ended inside this batch: compare all groups that are complete
                yield from edges([np.concatenate([*x[:-1], x[-1][:cut]]) for x in zip(*held)])
                held = [[c[cut:] for c in held[-1]]]
        if held:
            yield from edges([np.concatenate(x) for x in zip(*held)])

    return (
        members.repartition("meeting")
        .sortWithinPartitions("meeting")
        .mapInArrow(compare, "a long, b long")
    )


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per input row: ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id reachable over links.

    Texts without a word have fingerprint zero and link like any other; a text
    shorter than a shingle is one shingle.  Repeated rows share a component.
    Null ids take part in no link and get the component of their fingerprint.
    An empty table gives no rows; other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    prints = simhash(docs, shingle_words, id_col, text_col).checkpoint()
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    linked = connected_components(near_links(nodes.where("node IS NOT NULL"), max_distance))
    labels = nodes.join(linked, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(labels, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )
