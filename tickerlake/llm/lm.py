"""A bigram language model in a log-frequency Bloom filter.

Counts of words and word pairs are gathered over all training texts.  The filter
holds the pairs, not with counts but with levels: a pair whose logarithmic count reaches level q
is stored with each level up to q, so its count is read back by probing level after level
until one is missing.  The filter grows with the pairs.  It is sent to all workers in slices of
bounded size, and each slice is probed for its own pairs in a pass over the texts.

The probability of a word is interpolated from the pair and the word alone.  The pair's
share is the chance that a pair has been seen before, estimated from how many pairs the
training texts hold only once.
Beside the model's score stands that of the words alone.  Word counts are exact in both.
Frequent words are looked up in a table of bounded size; the rest is joined, which is little,
because rare words are rare.  A pair that holds a rare word waits for that join, unless the pair
is unknown: then it adds the same whatever its words are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.text import LOWER_BYTES, utf8_texts
from tickerlake.session import ensure_checkpoint_dir

ADDED = 0.1
BASE = 1.5  # ratio of the counts of neighbouring levels
FREQUENT_WORDS = 1_000_000
BLOCK_BITS = 2**16
SLICE_BLOCKS = 2**14  # 128 MB
BITS_PER_LEVEL = 10
_GATHER = 2_500_000  # tokens counted at once
_PACKED = 500_000  # n-grams kept in one row
_SCORED_BYTES = 2_000_000  # of texts scored at once
_END, _START = (np.int64(xxhash.xxh64_intdigest(s) >> 1) for s in (b" end", b" start"))
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _tokens(text: bytes) -> np.ndarray:
    """Hashes of the lower-cased words of a text and of the end."""
    words = text.translate(LOWER_BYTES).split()
    found = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)).view(np.int64)
    return np.append(found, _END)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = x.astype(np.int64).view(np.uint64)
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def _pairs(tokens: np.ndarray, starts: np.ndarray | int = 0) -> np.ndarray:
    """A hash of every token with the one before it; texts begin at ``starts``."""
    before = np.roll(tokens, 1)
    before[starts] = _START
    before = before.view(np.uint64)
    return _mixed((before * _MIX + tokens.view(np.uint64)).view(np.int64)).view(np.int64)


def count_ngrams(texts: DataFrame, pairs: bool) -> DataFrame:
    """``gram`` and its number ``n`` over all texts (column ``text``); summed in
    each partition before the shuffle.  Each partition of the result holds whole ranges of
    n-grams, so the filter's blocks can be filled where they lie."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def flush() -> pa.RecordBatch:
            grams, n = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(grams), pa.array(n.astype(np.int64))], ["gram", "n"])

        for batch in batches:
            for text in utf8_texts(batch.column(0)):
                tokens = _tokens(text)
                held.append(_pairs(tokens) if pairs else tokens)
                size += len(tokens)
                if size >= _GATHER:
                    yield flush()
                    held, size = [], 0
        if held:
            yield flush()

    ranges = 4 * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        texts.select("text")
        .mapInArrow(count, "gram long, n long")
        .withColumn("range", F.shiftrightunsigned("gram", 64 - ranges.bit_length()))
        .repartition("range")
        .groupBy("range", "gram")
        .agg(F.sum("n").alias("n"))
        .select("gram", "n")
    )


def _levels(counts: np.ndarray) -> np.ndarray:
    return 1 + np.floor(np.log(np.maximum(counts, 1)) / np.log(BASE) + 1e-9).astype(np.int64)


def _middle(level: np.ndarray) -> np.ndarray:
    """The mean of the counts that share a level: 1, 2, 3, 4.5 and so on; 0 for level 0."""
    least = np.ceil(BASE ** np.arange(level.max(initial=0) + 1) - 1e-9)
    return np.append(0.0, (least[:-1] + least[1:] - 1) / 2)[level]


def _blocks(grams: np.ndarray, blocks: int) -> np.ndarray:
    """The block of each n-gram, of ``blocks`` in all; neighbouring n-grams share blocks."""
    return ((grams.view(np.uint64) >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int64)


def _places(grams: np.ndarray, level: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The block of each n-gram and its four bits there for a level."""
    bits = _mixed((grams.view(np.uint64) + _MIX * level.astype(np.uint64)).view(np.int64))
    return _blocks(grams, blocks), bits.view(np.uint16).reshape(-1, 4).astype(np.int64)


class LogFrequencyFilter:
    """Reads quantised counts by repeated membership probes.  Holds the blocks from
    ``first`` on, of ``blocks`` in all."""

    def __init__(self, bits: np.ndarray, first: int, blocks: int):
        self.bits, self.first, self.blocks = bits, first, blocks

    def holds(self, grams: np.ndarray) -> np.ndarray:
        """Whether an n-gram belongs to these blocks, stored or not."""
        block = _blocks(grams, self.blocks) - self.first
        return (block >= 0) & (block < len(self.bits) * 8 // BLOCK_BITS)

    def counts(self, grams: np.ndarray) -> np.ndarray:
        """The mean count of each n-gram's level; 0 if absent."""
        return _middle(self.levels(grams))

    def levels(self, grams: np.ndarray) -> np.ndarray:
        level = np.zeros(len(grams), np.int64)
        left = np.flatnonzero(self.holds(grams))
        while len(left):
            block, bits = _places(grams[left], level[left] + 1, self.blocks)
            at = (block - self.first)[:, None] * BLOCK_BITS + bits
            left = left[((self.bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1).all(1)]
            level[left] += 1
        return level


def packed_counts(counts: DataFrame) -> DataFrame:
    """N-grams (``gram``, ``n``) to be kept on disk: sorted ``grams`` and their levels (``each``), many
    to a row and compressed, with the sum of ``levels`` and the number of n-grams that occur ``once``."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def row() -> pa.RecordBatch:
            grams, n = (np.concatenate(x) for x in zip(*held))
            order = np.argsort(grams)
            grams, level = grams[order], _levels(n[order])
            # All first bytes, then all second ones: those of neighbours are nearly equal.
            columns = np.ascontiguousarray(grams.view(np.uint8).reshape(-1, 8).T)
            packed = (pa.compress(x.tobytes(), "zstd", asbytes=True) for x in (columns, level.astype(np.uint8)))
            numbers = len(grams), int(level.sum()), int((n == 1).sum())
            return pa.RecordBatch.from_arrays(
                [*(pa.array([x]) for x in numbers), *(pa.array([x]) for x in packed)],
                ["size", "levels", "once", "grams", "each"],
            )

        for batch in batches:
            held.append((batch.column(0).to_numpy(), batch.column(1).to_numpy()))
            size += batch.num_rows
            if size >= _PACKED:
                yield row()
                held, size = [], 0
        if size:
            yield row()

    return counts.select("gram", "n").mapInArrow(pack, "size long, levels long, once long, grams binary, each binary")


def _unpacked(size: int, grams: bytes, each: bytes) -> tuple[np.ndarray, np.ndarray]:
    columns = np.frombuffer(pa.decompress(grams, 8 * size, "zstd", asbytes=True), np.uint8).reshape(8, -1)
    level = np.frombuffer(pa.decompress(each, size, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(columns.T).view(np.int64).ravel(), level


def build_filter(counts: DataFrame) -> LogFrequencyFilter:
    """The filter of a few n-grams (``gram``, ``n``), in one slice."""
    packed = packed_counts(counts)
    return filter_slice(packed, 0, blocks_for(packed.agg(F.sum("levels")).first()[0] or 0))


def blocks_for(levels: int) -> int:
    """How many blocks of 8 KB a filter with so many levels needs."""
    return max(1, -(-int(levels) * BITS_PER_LEVEL // BLOCK_BITS))


def filter_slice(packed: DataFrame, first: int, blocks: int) -> LogFrequencyFilter:
    """A slice of the filter of packed n-grams: at most :data:`SLICE_BLOCKS` blocks from
    ``first`` on, of ``blocks`` in all.

    Each task fills the blocks of its own n-grams, and the driver joins what tasks have of
    the same block.  With the ranges of :func:`count_ngrams` few blocks lie in several tasks."""
    size = min(SLICE_BLOCKS, blocks - first)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filled: dict[int, np.ndarray] = {}
        for grams, n in (_unpacked(*row) for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns))):
            block = _blocks(grams, blocks)
            own = (block >= first) & (block < first + size)
            grams, n = grams[own], n[own]
            for level in range(1, int(n.max(initial=0)) + 1):
                own = grams[n >= level]
                block, bits = _places(own, np.full(len(own), level), blocks)
                order = np.argsort(block, kind="stable")
                block, bits = block[order], bits[order]
                starts = np.flatnonzero(np.append(True, block[1:] != block[:-1]))
                for a, b in zip(starts, np.append(starts[1:], len(block))):
                    filled.setdefault(int(block[a]), np.zeros(BLOCK_BITS, bool))[bits[a:b].ravel()] = True
        for block, bits in filled.items():
            packed = np.packbits(bits, bitorder="little").tobytes()
            yield pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([packed])], ["block", "bits"])

    rows = packed.select("size", "grams", "each").mapInArrow(fill, "block int, bits binary").toArrow()
    bits = np.zeros((size, BLOCK_BITS // 8), np.uint8)
    for block, packed in zip(rows.column("block").to_pylist(), rows.column("bits")):
        bits[block - first] |= np.frombuffer(packed.as_buffer(), np.uint8)
    return LogFrequencyFilter(bits.ravel(), first, blocks)


def _frequent(words: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent words and their counts, at most :data:`FREQUENT_WORDS`:
    all words from the lowest power of two on at which they are no more."""
    sizes = words.groupBy(F.floor(F.log2("n") + 1e-9).alias("power")).count().collect()
    total, least = 0, 62
    for power, size in sorted(sizes, reverse=True):
        total += size
        if total > FREQUENT_WORDS:
            break
        least = power
    table = words.where(F.col("n") >= 2**least).select("gram", "n").toArrow()
    grams, n = table.column("gram").to_numpy(), table.column("n").to_numpy()
    order = np.argsort(grams)
    return np.ascontiguousarray(grams[order]), n[order]


def score_texts(docs: DataFrame, held_out, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Scores of every row by a model of the rows that are not held out.

    ``held_out`` is a boolean column expression over ``docs``.  Returns ``doc_id``,
    ``held_out``, ``n_tokens`` (words and the end), ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (the words alone) and ``score`` (the model), both
    log10 probabilities.  A null text is empty and has its end only.
    Repeated rows count each time in training and get the same scores.  If nothing is
    trained on, all words are equally unlikely.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
        F.coalesce(held_out, F.lit(True)).alias("held_out"),
    )
    training = rows.where("NOT held_out")
    words = count_ngrams(training, pairs=False).checkpoint()
    pairs = packed_counts(count_ngrams(training, pairs=True)).checkpoint()
    levels, once = pairs.agg(F.coalesce(F.sum("levels"), F.lit(0)), F.coalesce(F.sum("once"), F.lit(0))).first()
    n, v = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    scale = np.log10(n + ADDED * (v + 1))
    pair_weight = (n - once + 1) / (n + 2)
    grams, counts = _frequent(words)
    # The start of a text, as frequent as its end, stands behind the frequent words.
    starts = words.where(F.col("gram") == int(_END)).agg(F.coalesce(F.max("n"), F.lit(0))).first()[0]
    frequent = docs.sparkSession.sparkContext.broadcast((grams, np.append(counts, starts)))

    def gains(level: np.ndarray, word: np.ndarray, before: np.ndarray) -> np.ndarray:
        """What the pairs add to the log-probabilities of the words alone."""
        share = np.minimum(1.0, _middle(level) / np.maximum(before, 1))
        return np.log10(pair_weight * share * 10**scale / (word + ADDED) + 1 - pair_weight)

    def score(batches: Iterator[pa.RecordBatch], stored: LogFrequencyFilter) -> Iterator[pa.RecordBatch]:
        grams, counts = frequent.value

        def scores(texts: list[bytes]) -> list[pa.Array]:
            """Columns for some texts, computed over all their tokens together."""
            own = [_tokens(t) for t in texts]
            sizes = np.array([len(t) for t in own])
            starts = np.cumsum(sizes) - sizes
            tokens = np.concatenate(own)
            # A frequent word's place in the table, or the inverted number of a rare word in its text.
            word = np.minimum(np.searchsorted(grams, tokens), max(0, len(grams) - 1))
            rare = grams[word] != tokens if len(grams) else np.ones(len(tokens), bool)
            ends = np.append(0, np.cumsum(np.add.reduceat(rare.astype(np.int64), starts))).astype(np.int32)
            alone = np.where(rare, 0.0, np.log10(counts[word] + ADDED)) - scale
            word[rare] = ~(np.arange(ends[-1]) - np.repeat(ends[:-1], np.diff(ends)))
            before = np.roll(word, 1)
            before[starts] = len(grams)
            linked = _pairs(tokens, starts)
            level = stored.levels(linked)
            waits = (level > 0) & ((word < 0) | (before < 0))
            known = [counts[np.maximum(place, 0)] for place in (word, before)]
            gain = np.where(waits | ~stored.holds(linked), 0.0, gains(level, *known))
            waiting = np.stack([level, word, before], 1)[waits].astype(np.int32)
            cuts = np.append(0, 3 * np.cumsum(np.add.reduceat(waits.astype(np.int64), starts))).astype(np.int32)
            return [
                pa.array(sizes),
                pa.array(sizes - np.diff(ends)),
                pa.array(np.add.reduceat(alone, starts)),
                pa.array(np.add.reduceat(gain, starts)),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(tokens[rare])),
                pa.ListArray.from_arrays(pa.array(cuts), pa.array(waiting.ravel())),
            ]

        for batch in batches:
            texts = utf8_texts(batch.column(1))
            group = np.cumsum([len(t) for t in texts]) // _SCORED_BYTES
            cuts = [0, *(np.flatnonzero(group[1:] != group[:-1]) + 1).tolist(), len(texts)]
            for a, b in zip(cuts, cuts[1:]):
                ids = [batch.column(i).slice(a, b - a) for i in (0, 2, 3)]
                yield pa.RecordBatch.from_arrays(
                    [*ids, *scores(texts[a:b])],
                    ["doc_id", "held_out", "row", "n_tokens", "n_frequent", "frequent_score", "gain", "rare", "waiting"],
                )

    keyed = rows.select("doc_id", "text", "held_out", F.xxhash64("doc_id", "text").alias("row"))
    blocks, passes = blocks_for(levels), []
    for first in range(0, blocks, SLICE_BLOCKS):
        shared = docs.sparkSession.sparkContext.broadcast(filter_slice(pairs, first, blocks))
        part = keyed.mapInArrow(
            lambda batches: score(batches, shared.value),
            "doc_id long, held_out boolean, row long, n_tokens long, n_frequent long, frequent_score double,"
            " gain double, rare array<long>, waiting array<int>",
        )
        if first:  # the first pass has all that does not depend on pairs
            part = part.select("row", F.lit(first).alias("first"), "gain", "waiting")
        passes.append(part.checkpoint())
        shared.destroy()
    scored = passes[0]
    if len(passes) > 1:
        more = (
            reduce(DataFrame.union, passes[1:])
            .dropDuplicates(["row", "first"])
            .groupBy("row")
            .agg(F.sum("gain").alias("more_gain"), F.flatten(F.collect_list("waiting")).alias("more_waiting"))
        )
        scored = scored.join(more, "row").select(
            "doc_id", "held_out", "row", "n_tokens", "n_frequent", "frequent_score", "rare",
            (F.col("gain") + F.col("more_gain")).alias("gain"),
            F.concat("waiting", "more_waiting").alias("waiting"),
        )
    # Counts of the rare words of each text in their order.  Repeated rows have them once.
    rest = (
        passes[0].select("row", F.posexplode("rare").alias("pos", "gram"))
        .join(words, "gram", "left")
        .groupBy("row")
        .agg(F.array_sort(F.collect_set(F.struct("pos", F.coalesce("n", F.lit(0)).alias("n"))))["n"].alias("rare_counts"))
    )

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = frequent.value[1]
        for batch in batches:
            doc_id, held, n_tokens, n_known, base, gain, waiting, rare = batch.columns
            sizes = pc.fill_null(pc.list_value_length(rare), 0).to_numpy(zero_copy_only=False)
            starts, rare = np.cumsum(sizes) - sizes, rare.flatten().to_numpy(zero_copy_only=False)
            of = np.repeat(np.arange(len(sizes)), sizes)
            total = lambda of, values: np.bincount(of, values, len(sizes))
            base = base.to_numpy() + total(of, np.log10(rare + ADDED))
            n_known = n_known.to_numpy() + total(of, rare > 0).astype(np.int64)
            of = np.repeat(np.arange(len(sizes)), pc.list_value_length(waiting).to_numpy() // 3)
            level, word, before = waiting.flatten().to_numpy().reshape(-1, 3).T

            def count(place: np.ndarray) -> np.ndarray:
                found, late = counts[np.maximum(place, 0)], place < 0
                found[late] = rare[starts[of[late]] + ~place[late]]
                return found

            score = base + gain.to_numpy() + total(of, gains(level, count(word), count(before)))
            yield pa.RecordBatch.from_arrays(
                [doc_id, held, n_tokens, *map(pa.array, (n_known, np.full(len(sizes), int(n)), base, score))],
                ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
            )

    return (
        scored.join(rest, "row", "left")
        .select("doc_id", "held_out", "n_tokens", "n_frequent", "frequent_score", "gain", "waiting", "rare_counts")
        .mapInArrow(
            finish,
            "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
        )
    )
