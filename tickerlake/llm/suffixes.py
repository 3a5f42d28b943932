"""Removing bytes that an earlier document already has, by sorted suffixes.

A string of 50 bytes that occurs in two documents has the same anchor in both
(see :mod:`rolling`), so only suffixes that start at anchors are sorted.  Counting quotient filters first
rule out the anchors that occur once.  Each task sorts the remaining suffixes,
with the bytes before the anchor appended, and sends them as front-coded runs: each string without the
prefix it shares with the one before.  The runs of a bucket are then merged.

After the merge, strings with the same anchor stand together.  For each 50-byte window in them the
first document that has it is noted, and every document looks up its own
windows with a join.  A run holds a string once however many documents repeat it, so a passage
in a third of all documents is neither sent nor merged a third of all times.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.quotient import repeated_map, spread
from tickerlake.llm.rolling import PIECE_BITS, prefix_sums, span_hashes, window_anchors
from tickerlake.llm.text import in_slices, utf8_texts
from tickerlake.session import ensure_checkpoint_dir, session_settings

SPAN = 50  # bytes of a string that counts as repeated
ANCHOR = 24  # bytes hashed to choose anchors
_OFFSETS = SPAN - ANCHOR + 1
_WIDTH = SPAN + _OFFSETS + 1  # suffix, bytes before the anchor, and the two offsets
_REMAINDER_BYTES = 4
_RUN_STRINGS = 150_000
_COMPARED = 10_000  # strings whose windows are compared at once
_LAST_ID = 2**63 - 1
_TEXT_BITS = 32  # of a place in a text
_SPANS = "array<struct<start: long, end: long>>"
# Spans sent to every task (16 bytes each); with more, texts are joined to them by a shuffle.
BROADCAST_SPANS = 2_000_000


def _anchors(text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of a text with their hash, and how far before them the windows they
    stand for start (least and most bytes)."""
    found = []
    step = 2**PIECE_BITS - SPAN
    for at in range(0, max(1, len(text) - SPAN + 1), step):
        piece = text[at : at + step + SPAN - 1]
        if len(piece) < SPAN:
            break
        hashes = span_hashes(prefix_sums(piece), slice(0, len(piece) - ANCHOR + 1), slice(ANCHOR, None))
        owner = window_anchors(hashes, _OFFSETS)
        first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
        last = np.append(first[1:], len(owner)) - 1
        place = owner[first]
        found.append((place + at, hashes[place], place - last, place - first))
    if not found:
        return (np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))
    return tuple(np.concatenate(x) for x in zip(*found))


def _strings(text: np.ndarray, place: np.ndarray, least: np.ndarray, most: np.ndarray) -> np.ndarray:
    """One row of bytes per anchor: what follows it and, backwards, what precedes it,
    as far as its windows reach, then the two offsets."""
    padded = np.concatenate([np.zeros(_OFFSETS, np.uint8), text, np.zeros(SPAN, np.uint8)])
    rows = np.zeros((len(place), _WIDTH), np.uint8)
    after, before = np.arange(SPAN), np.arange(_OFFSETS - 1)
    at = place[:, None] + _OFFSETS
    rows[:, :SPAN] = padded[at + after] * (after < SPAN - least[:, None])
    rows[:, SPAN : SPAN + _OFFSETS - 1] = padded[at - 1 - before] * (before < most[:, None])
    rows[:, -2], rows[:, -1] = least, most
    return rows


def _front_coded(rows: np.ndarray, low: np.ndarray, high: np.ndarray) -> bytes:
    """A sorted run: shared prefix lengths, the other bytes, smallest and largest ids."""
    shared = np.append(0, (rows[1:] != rows[:-1]).argmax(1)).astype(np.uint8)
    rest = rows[np.arange(_WIDTH) >= shared[:, None]]
    return b"".join((len(rows).to_bytes(4, "little"), shared.tobytes(), low.tobytes(), high.tobytes(), rest.tobytes()))


def _packed(run: bytes) -> bytes:
    return len(run).to_bytes(8, "little") + pa.compress(run, "zstd", asbytes=True)


def _unpacked(packed: bytes) -> bytes:
    return pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), "zstd", asbytes=True)


@dataclass
class SortedStrings:
    """Strings in order, one row of bytes each, with how many bytes each shares with the one
    before and the smallest and largest id that came with it."""

    rows: np.ndarray
    shared: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def __iter__(self) -> Iterator[tuple[bytes, int, int, int]]:
        return zip(map(bytes, self.rows), self.shared.tolist(), self.low.tolist(), self.high.tolist())


def _read_run(run: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    n = int.from_bytes(run[:4], "little")
    own = np.arange(_WIDTH) >= np.frombuffer(run, np.uint8, n, 4)[:, None]
    rows = np.zeros((n, _WIDTH), np.uint8)
    rows[own] = np.frombuffer(run, np.uint8, offset=4 + 17 * n)
    # A shared byte stands in the last string before that has it written out.
    source = np.maximum.accumulate(np.where(own, np.arange(n, dtype=np.int32)[:, None], 0), axis=0)
    return np.take_along_axis(rows, source, 0), np.frombuffer(run, "<i8", n, 4 + n), np.frombuffer(run, "<i8", n, 4 + 9 * n)


def merge_runs(runs: list[bytes]) -> SortedStrings:
    """All strings of the runs in order.  The stable sort finds the runs and merges them."""
    rows, low, high = (np.concatenate(x) for x in zip(*map(_read_run, runs)))
    order = np.argsort(rows.view(f"S{_WIDTH}").ravel(), kind="stable")
    rows = rows[order]
    differ = rows[1:] != rows[:-1]
    shared = np.append(0, np.where(differ.any(1), differ.argmax(1), _WIDTH))
    return SortedStrings(rows, shared, low[order], high[order])


def _first_owners(strings: SortedStrings) -> tuple[np.ndarray, ...]:
    """For strings of whole anchors: hash of the string, offsets from and to, and the first
    document with the windows at these offsets, where a document may be too late."""
    first = np.flatnonzero(strings.shared < _WIDTH)
    rows = strings.rows[first]
    low, high = np.minimum.reduceat(strings.low, first), np.maximum.reduceat(strings.high, first)
    # Anchors of one document only need no comparison.
    anchor = np.flatnonzero(strings.shared[first] < ANCHOR)
    several = np.minimum.reduceat(low, anchor) < np.maximum.reduceat(high, anchor)
    keep = np.repeat(several, np.diff(np.append(anchor, len(first))))
    rows, low, high = rows[keep], low[keep], high[keep]
    # The bytes in the order of the text, and the hash of each window in them.
    text = np.concatenate([rows[:, SPAN : SPAN + _OFFSETS - 1][:, ::-1], rows[:, :SPAN]], 1)
    least, sizes = rows[:, -2].astype(np.int64), rows[:, -1].astype(np.int64) - rows[:, -2] + 1
    string = np.repeat(np.arange(len(rows)), sizes)
    offset = np.arange(len(string)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + least[string]
    start = string * text.shape[1] + _OFFSETS - 1 - offset
    windows = span_hashes(prefix_sums(text.ravel()), start, start + SPAN)
    _, window = np.unique(windows, return_inverse=True)
    owners = np.full(len(windows), _LAST_ID)
    np.minimum.at(owners, window, low[string])
    owner = owners[window]
    begins = np.append(True, (owner[1:] != owner[:-1]) | (string[1:] != string[:-1]))[: len(owner)]
    begin = np.flatnonzero(begins)
    end = np.append(begin[1:], len(owner))[: len(begin)] - 1
    late = owner[begin] < high[string[begin]]
    begin, end = begin[late], end[late]
    return _hashes(rows)[string[begin]], offset[begin], offset[end], owner[begin]


def _hashes(strings: np.ndarray) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, strings), np.uint64, len(strings)).view(np.int64)


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = F.coalesce(F.col(text_col), F.lit(""))
    doc_id = F.col(id_col).cast("long")
    return docs.select(doc_id.alias("doc_id"), text.alias("text"), F.xxhash64(doc_id, text).alias("row"))


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``row`` (hash of id and text) and ``spans``: where the text has strings of
    50 bytes that also start in a document with a smaller id (start and end bytes), joined
    where they touch."""
    rows = _keyed(docs, id_col, text_col)

    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(_anchors(np.frombuffer(t, np.uint8))[1]) for t in utf8_texts(batch.column(0))]
            keys = spread(np.concatenate([*found, np.zeros(0, np.uint64)]), _REMAINDER_BYTES)
            yield pa.RecordBatch.from_arrays([pa.array(keys.astype(np.int64))], ["key"])

    shared = docs.sparkSession.sparkContext.broadcast(
        repeated_map(rows.select("text").mapInArrow(fingerprints, "key long"), _REMAINDER_BYTES)
    )
    buckets = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def candidates(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places, anchor hashes and strings of the anchors that may be repeated."""
        data = np.frombuffer(text, np.uint8)
        place, hashes, least, most = _anchors(data)
        keep = shared.value.test(spread(hashes, _REMAINDER_BYTES))
        return place[keep], hashes[keep], _strings(data, place[keep], least[keep], most[keep])

    def sort_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def runs() -> Iterator[pa.RecordBatch]:
            ids, hashes, strings = (np.concatenate(x) for x in zip(*held))
            bucket = (hashes % np.uint64(buckets)).astype(np.int32)
            order = np.lexsort((strings.view(f"S{_WIDTH}").ravel(), bucket))
            ids, bucket, strings = ids[order], bucket[order], strings[order]
            new = np.append(True, (strings[1:] != strings[:-1]).any(1) | (bucket[1:] != bucket[:-1]))
            first = np.flatnonzero(new)
            low, high = np.minimum.reduceat(ids, first), np.maximum.reduceat(ids, first)
            bucket, strings = bucket[first], strings[first]
            starts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
            for a, b in zip(starts, np.append(starts[1:], len(bucket))):
                run = _packed(_front_coded(strings[a:b], low[a:b], high[a:b]))
                yield pa.RecordBatch.from_arrays([pa.array([bucket[a]]), pa.array([run])], ["bucket", "run"])

        for batch in in_slices(batches):
            for doc_id, text in zip(batch.column(0).to_pylist(), utf8_texts(batch.column(1))):
                _, hashes, strings = candidates(text)
                if len(hashes):
                    held.append((np.full(len(hashes), _LAST_ID if doc_id is None else doc_id), hashes, strings))
                    size += len(hashes)
                if size >= _RUN_STRINGS:
                    yield from runs()
                    held, size = [], 0
        if held:
            yield from runs()

    def merge(table: pa.Table) -> pa.Table:
        strings = merge_runs([_unpacked(run) for run in table.column("run").to_pylist()])
        # Some whole anchors at a time.
        anchors = np.flatnonzero(strings.shared < ANCHOR)
        cuts = np.unique(anchors[np.searchsorted(anchors, np.arange(0, len(strings.rows), _COMPARED), "right") - 1])
        found = [
            _first_owners(SortedStrings(*(x[a:b] for x in (strings.rows, strings.shared, strings.low, strings.high))))
            for a, b in zip(cuts, np.append(cuts[1:], len(strings.rows)))
        ]
        kinds = (pa.int64(), pa.int32(), pa.int32(), pa.int64())
        columns = (np.concatenate(x) for x in zip(*found))
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], ["string", "least", "most", "first"])

    def lookups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            places, hashes, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], []
            for text in utf8_texts(batch.column(1)):
                place, _, strings = candidates(text)
                places.append(place)
                counts.append(len(place))
                hashes.append(_hashes(strings))
            source = pa.array(np.repeat(np.arange(len(counts)), counts))
            yield pa.RecordBatch.from_arrays(
                [batch.column(2).take(source), batch.column(0).take(source), pa.array(np.concatenate(hashes)), pa.array(np.concatenate(places))],
                ["row", "doc_id", "string", "place"],
            )

    def join_touching(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = batch.column(1)
            start, end = (x.to_numpy() for x in spans.flatten().flatten())
            of = np.repeat(np.arange(len(spans)), np.diff(spans.offsets.to_numpy()))
            order = np.lexsort((start, of))
            # Places in all texts one after another, so that one running maximum serves all.
            start, end, of = start[order], end[order], of[order]
            base = of << _TEXT_BITS
            reached = np.maximum.accumulate(end + base)
            first = np.flatnonzero(np.append(True, (start + base)[1:] > reached[:-1])[: len(start)])
            last = np.append(first[1:], len(start))[: len(first)] - 1
            joined = pa.StructArray.from_arrays([pa.array(start[first]), pa.array((reached - base)[last])], ["start", "end"])
            ends = np.append(0, np.cumsum(np.bincount(of[first], minlength=len(spans)))).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(pa.array(ends), joined)], ["row", "spans"])

    owners = (
        rows.select("doc_id", "text")
        .mapInArrow(sort_runs, "bucket int, run binary")
        .groupBy("bucket")
        .applyInArrow(merge, "string long, least int, most int, first long")
    )
    start = F.col("place") - F.col("most")
    return (
        rows.mapInArrow(lookups, "row long, doc_id long, string long, place long")
        .join(owners, "string")
        .where(F.col("first") < F.coalesce("doc_id", F.lit(_LAST_ID)))
        .select("row", F.struct(start.alias("start"), (F.col("place") - F.col("least") + SPAN).alias("end")).alias("span"))
        .groupBy("row")
        .agg(F.collect_set("span").alias("spans"))
        .mapInArrow(join_touching, f"row long, spans {_SPANS}")
    )


def drop_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal
    removed runs), ``removed`` (their start and end bytes) and ``kept``, the remaining bytes.

    Texts are UTF-8; a null text is empty.  Texts shorter than 50 bytes lose nothing.  Rows
    under one id take nothing from each other.  A null id comes after all others.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            out = []
            spans = batch.column(2)
            start, end = (x.to_pylist() for x in spans.flatten().flatten())
            at = 0
            for text, n in zip(utf8_texts(batch.column(1)), spans.value_lengths().to_pylist()):
                kept = b"".join(text[a:b] for a, b in zip([0, *end[at : at + n]], [*start[at : at + n], len(text)]))
                out.append((len(text), len(text) - len(kept), n, kept))
                at += n
            n_bytes, n_removed, n_spans, kept = zip(*out)
            counts = (pa.array(c, pa.int64()) for c in (n_bytes, n_removed, n_spans))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *counts, spans, pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "removed", "kept"],
            )

    ensure_checkpoint_dir(docs.sparkSession)
    # Texts come to Python workers a few megabytes at a time.
    with session_settings(docs.sparkSession, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1000"}):
        spans = repeated_spans(docs, id_col, text_col).checkpoint()
    if (spans.agg(F.sum(F.size("spans") + 1)).first()[0] or 0) <= BROADCAST_SPANS:
        spans = F.broadcast(spans)
    return (
        _keyed(docs, id_col, text_col)
        .join(spans, "row", "left")
        .select("doc_id", "text", F.coalesce("spans", F.array().cast(_SPANS)).alias("spans"))
        .mapInArrow(
            cut,
            f"doc_id long, n_bytes long, n_removed long, n_spans long, removed {_SPANS}, kept binary",
        )
    )
