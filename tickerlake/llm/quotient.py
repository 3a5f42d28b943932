"""Counting quotient filters over fingerprints, built per partition and merged.

A fingerprint is cut into a bucket (its top bits), a quotient within the bucket
and a remainder.  A filter of one bucket keeps the remainders sorted by
quotient, one bit per quotient that occurs, one bit per remainder that ends the
run of its quotient, and a count per remainder.  Because every filter is
sorted, filters of the same bucket merge without loss by merging their
remainders and adding the counts of equal ones.

A fingerprint that a partition holds a million times is one remainder with a
count, so no common fingerprint makes a large group after the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickerlake.llm.rolling import mixed

BUCKET_BITS = 12
QUOTIENT_BITS = 8
# Fingerprints held back before they are counted and compacted.
_COMPACT_AT = 2_000_000


def fingerprint_bits(remainder_bytes: int) -> int:
    """Width of the fingerprints that filters with such remainders hold."""
    return BUCKET_BITS + QUOTIENT_BITS + 8 * remainder_bytes


def encode(keys: np.ndarray, counts: np.ndarray, remainder_bytes: int) -> bytes:
    """The filter of sorted distinct fingerprints that share a bucket."""
    quotients = (keys >> np.uint64(8 * remainder_bytes)) & np.uint64(2**QUOTIENT_BITS - 1)
    occupied = np.zeros(2**QUOTIENT_BITS, bool)
    occupied[quotients.astype(np.int64)] = True
    ends = np.append(quotients[1:] != quotients[:-1], True)
    remainders = keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :remainder_bytes]
    return b"".join(
        (
            len(keys).to_bytes(4, "little"),
            np.packbits(occupied).tobytes(),
            np.packbits(ends).tobytes(),
            remainders.tobytes(),
            counts.astype("<u4").tobytes(),
        )
    )


def decode(bucket: int, data: bytes, remainder_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted fingerprints and their counts of one filter."""
    n = int.from_bytes(data[:4], "little")
    at = 4 + 2**QUOTIENT_BITS // 8
    occupied = np.flatnonzero(np.unpackbits(np.frombuffer(data, np.uint8, at - 4, 4)))
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(data, np.uint8, (n + 7) // 8, at), count=n))
    at += (n + 7) // 8
    quotients = np.repeat(occupied, np.diff(ends, prepend=-1)).astype(np.uint64)
    keys = np.zeros((n, 8), np.uint8)
    keys[:, :remainder_bytes] = np.frombuffer(data, np.uint8, n * remainder_bytes, at).reshape(n, -1)
    counts = np.frombuffer(data, "<u4", n, at + n * remainder_bytes)
    high = (np.uint64(bucket) << np.uint64(QUOTIENT_BITS)) | quotients
    return keys.view("<u8").ravel() | (high << np.uint64(8 * remainder_bytes)), counts


def merge(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct fingerprints with their counts added up."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[first], np.add.reduceat(counts[order].astype(np.int64), first)


def build_filters(fingerprints: DataFrame, remainder_bytes: int) -> DataFrame:
    """One filter per bucket and partition: ``bucket``, ``filter``.

    The first column of ``fingerprints`` holds non-negative longs of
    :func:`fingerprint_bits` bits."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        waiting: list[np.ndarray] = []

        def compact():
            new = np.concatenate([*waiting, np.zeros(0, np.int64)]).astype(np.uint64)
            waiting.clear()
            return merge(np.concatenate([keys, new]), np.concatenate([counts, np.ones(len(new), np.int64)]))

        held = 0
        for batch in batches:
            waiting.append(batch.column(0).to_numpy(zero_copy_only=False))
            held += batch.num_rows
            if held >= _COMPACT_AT:
                keys, counts = compact()
                held = 0
        keys, counts = compact()
        if not len(keys):
            return
        buckets = (keys >> np.uint64(QUOTIENT_BITS + 8 * remainder_bytes)).astype(np.int32)
        starts = np.flatnonzero(np.append(True, buckets[1:] != buckets[:-1]))
        stops = np.append(starts[1:], len(keys))
        for at in range(0, len(starts), 256):
            pieces = list(zip(starts[at : at + 256], stops[at : at + 256]))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(buckets[starts[at : at + 256]], pa.int32()),
                    pa.array([encode(keys[a:b], counts[a:b], remainder_bytes) for a, b in pieces], pa.binary()),
                ],
                ["bucket", "filter"],
            )

    return fingerprints.mapInArrow(build, "bucket int, filter binary")


def merged_bucket(table: pa.Table, remainder_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """All filters of one bucket merged into sorted fingerprints and counts."""
    bucket = table.column("bucket")[0].as_py()
    parts = [decode(bucket, f, remainder_bytes) for f in table.column("filter").to_pylist()]
    return merge(np.concatenate([k for k, _ in parts]), np.concatenate([c for _, c in parts]))


def repeated_fingerprints(fingerprints: DataFrame, remainder_bytes: int) -> DataFrame:
    """The fingerprints that occur more than once over all partitions
    (column ``fingerprint``)."""

    def repeated(table: pa.Table) -> pa.Table:
        keys, counts = merged_bucket(table, remainder_bytes)
        return pa.table({"fingerprint": pa.array(keys[counts > 1].astype(np.int64), pa.int64())})

    return (
        build_filters(fingerprints, remainder_bytes)
        .groupBy("bucket")
        .applyInArrow(repeated, "fingerprint long")
    )


# Bits in the map of repeated fingerprints for each bucket: 16 MB in all at least, 128 MB at most.
LEAST_MAP_BITS, MOST_MAP_BITS = 15, 18
MAP_BITS_PER_KEY = 8


def spread(hashes: np.ndarray, remainder_bytes: int) -> np.ndarray:
    """Fingerprints of 64-bit hashes.  Hashes chosen for being small, as those of anchors are,
    differ little in their top bits; mixed again, they fill buckets and map evenly."""
    return mixed(hashes) >> np.uint64(64 - fingerprint_bits(remainder_bytes))


class RepeatedMap:
    """Tells which fingerprints may be repeated: always yes for those that are,
    and for few others while the map is not crowded."""

    def __init__(self, slices: dict[int, bytes], width: int):
        self.below = np.uint64(width - BUCKET_BITS)
        empty = bytes(2**LEAST_MAP_BITS // 8)
        self.bits = np.frombuffer(b"".join([empty, *slices.values()]), np.uint8)
        # Where the slice of each bucket starts, and how far its fingerprints are shifted to index it.
        self.start = np.zeros(2**BUCKET_BITS, np.int64)
        self.shift = np.full(2**BUCKET_BITS, int(self.below) - LEAST_MAP_BITS, np.uint64)
        at = 8 * len(empty)
        for bucket, packed in slices.items():
            self.start[bucket] = at
            self.shift[bucket] = int(self.below) - (8 * len(packed)).bit_length() + 1
            at += 8 * len(packed)

    def __contains__(self, key: int) -> bool:
        return bool(self.test(np.array([key], np.uint64))[0])

    def test(self, keys: np.ndarray) -> np.ndarray:
        keys = keys.astype(np.uint64)
        bucket = (keys >> self.below).astype(np.int64)
        own = keys & ((np.uint64(1) << self.below) - np.uint64(1))
        at = self.start[bucket] + (own >> self.shift[bucket]).astype(np.int64)
        return (self.bits[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1 > 0


def repeated_map(fingerprints: DataFrame, remainder_bytes: int) -> RepeatedMap:
    """A map of the repeated fingerprints.  It grows with their number up to 128 MB, so that it
    can be sent to every task however large the input.  A crowded map lets more through
    and never hides a repeated one, so what follows stays right."""
    below = fingerprint_bits(remainder_bytes) - BUCKET_BITS

    def marked(table: pa.Table) -> pa.Table:
        keys, counts = merged_bucket(table, remainder_bytes)
        keys = keys[counts > 1] & np.uint64(2**below - 1)
        bits = min(MOST_MAP_BITS, max(LEAST_MAP_BITS, (MAP_BITS_PER_KEY * len(keys)).bit_length()))
        own = np.zeros(2**bits, bool)
        own[(keys >> np.uint64(below - bits)).astype(np.int64)] = True
        bucket = table.column("bucket")[:1].combine_chunks()
        return pa.table({"bucket": bucket, "bits": pa.array([np.packbits(own).tobytes()], pa.binary())})

    slices = (
        build_filters(fingerprints, remainder_bytes)
        .groupBy("bucket")
        .applyInArrow(marked, "bucket int, bits binary")
        .toArrow()
    )
    found = dict(zip(slices.column("bucket").to_pylist(), slices.column("bits").to_pylist()))
    return RepeatedMap(found, fingerprint_bits(remainder_bytes))
