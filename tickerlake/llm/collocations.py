"""Phrases whose words occur together more often than apart.

A first pass over the texts counts pairs of neighbouring words in a fixed number of slots.  Pairs in
slots that stay rare cannot be part of a frequent phrase, so in the second pass the suffix
that starts at a word (the word and up to three after it) ends where such a pair does.  Equal suffixes are
added up and routed by their two leading words.  There, suffix pointers are sorted by multikey quicksort:
each step splits them by one word into smaller, equal and larger ones.  The weight of an equal part is
the count of a phrase; a part too light to hold a frequent phrase is abandoned unsorted.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.llm.rolling import mixed
from tickerlake.llm.text import in_slices, utf8_texts
from tickerlake.session import fresh_location

MOST_WORDS = 4
# Slots in which word pairs are counted; their map has one bit each (16 MB) whatever the input.
_SLOT_BITS = 27
_MAP_BYTES = 4096
_SLICE_ROWS = 2000
_SORT_ROWS = 300_000
_UPPER_AND_ENDS = string.ascii_uppercase.encode() + b".,;:!?\x0b\x0c\r\t"
_LOWER_AND_BREAKS = string.ascii_lowercase.encode() + b"\n" * 9 + b" "
_NORMAL = bytes.maketrans(_UPPER_AND_ENDS, _LOWER_AND_BREAKS)


def _words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of all words of the texts in order, -1 where a piece ends, and the words by number."""
    tokens = b"\n".join(texts).translate(_NORMAL).replace(b"\n", b" \n ").split(b" ")
    numbers, known = pd.factorize(np.array([*tokens, b"\n", b""], object))
    end, blank = numbers[-2:]
    numbers = numbers[numbers != blank]
    return np.where(numbers == end, -1, numbers), known


def _by_lang(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray, np.ndarray, np.ndarray]]:
    """Language, word numbers, words, and the slot of each word with the next one; -1 if a piece ends between."""
    for batch in in_slices(batches, _SLICE_ROWS):
        texts: dict[str, list[bytes]] = {}
        for lang, text in zip(batch.column(0).to_pylist(), utf8_texts(batch.column(1))):
            texts.setdefault(lang, []).append(text)
        for lang, own in texts.items():
            numbers, known = _words(own)
            seed = xxhash.xxh3_64_intdigest(lang)
            hashes = np.array([xxhash.xxh3_64_intdigest(w, seed) for w in known], np.uint64)[numbers]
            pairs = mixed(hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashes[1:]) >> np.uint64(64 - _SLOT_BITS)
            slots = np.append(np.where((numbers[:-1] >= 0) & (numbers[1:] >= 0), pairs.astype(np.int64), -1), -1)
            yield lang, numbers, known, slots[: len(numbers)]


def _busy_slots(texts: DataFrame, least: int) -> np.ndarray:
    """A map with a bit for every slot whose word pairs occur at least ``least`` times together."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, _, slots in _by_lang(batches):
            found, uses = np.unique(slots[slots >= 0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(uses)], ["slot", "uses"])

    busy = (
        texts.mapInArrow(counted, "slot long, uses long")
        .groupBy("slot")
        .agg(F.sum("uses").alias("uses"))
        .where(F.col("uses") >= least)
    )
    part = F.floor(F.col("slot") / (8 * _MAP_BYTES))
    bits = F.bitmap_construct_agg(F.col("slot") % (8 * _MAP_BYTES))
    found = np.zeros((2**_SLOT_BITS // (8 * _MAP_BYTES), _MAP_BYTES), np.uint8)
    for row in busy.groupBy(part.alias("part")).agg(bits.alias("bits")).toLocalIterator():
        found[row.part] = np.frombuffer(row.bits, np.uint8)
    return found.ravel()


def _suffixes(numbers: np.ndarray, follows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct suffixes as rows of word numbers (-1 after their end), with how often each occurs.
    ``follows`` tells where a word may be extended by the next one."""
    starts = np.flatnonzero(numbers >= 0)
    columns, open_ = [numbers[starts]], np.ones(len(starts), bool)
    padded, follows = np.append(numbers, [-1] * MOST_WORDS), np.append(follows, [False] * MOST_WORDS)
    for i in range(1, MOST_WORDS):
        open_ = open_ & follows[starts + i - 1]
        columns.append(np.where(open_, padded[starts + i], -1))
    width = numbers.max(initial=0) + 2
    halves = [np.unique((a + 1) * width + b + 1, return_inverse=True)[1] for a, b in zip(columns[::2], columns[1::2])]
    pairs = halves[0] * (halves[1].max(initial=0) + 1) + halves[1]
    _, first, uses = np.unique(pairs, return_index=True, return_counts=True)
    return np.stack(columns, 1)[first], uses


def frequent_prefixes(suffixes: np.ndarray, weights: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """Length, pointer to a suffix that starts with it, and weight of every sequence of numbers that at
    least ``least`` suffixes start with.  A row of ``suffixes`` holds numbers from zero, then -1."""
    parts = [(np.arange(len(suffixes)), 0)]
    while parts:
        pointers, depth = parts.pop()
        if weights[pointers].sum() < least:
            continue
        words = suffixes[pointers, depth]
        pivot = words[len(words) // 2]
        parts += [(pointers[words < pivot], depth), (pointers[words > pivot], depth)]
        equal = pointers[words == pivot]
        weight = int(weights[equal].sum())
        if pivot >= 0 and weight >= least:
            yield depth + 1, int(equal[0]), weight
            if depth + 1 < suffixes.shape[1]:
                parts.append((equal, depth + 1))


def _sorted_phrases(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Frequent phrases of two words or more; rows come with equal routes side by side."""

    def phrases(table: pa.Table) -> pa.RecordBatch:
        texts = [t.split(" ") for t in table["suffix"].to_pylist()]
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        numbers, _ = pd.factorize(np.array([w for t in texts for w in t], object))
        # The language leads, then the words.
        suffixes = np.full((len(texts), 1 + MOST_WORDS), -1)
        suffixes[:, 0] = pd.factorize(np.array(table["lang"].to_pylist(), object))[0]
        suffixes[:, 1:][np.arange(MOST_WORDS) < lengths[:, None]] = numbers
        found = [f for f in frequent_prefixes(suffixes, table["uses"].to_numpy(), least) if f[0] > 2]
        langs = table["lang"].take(pa.array([at for _, at, _ in found], pa.int64())).combine_chunks()
        columns = {
            "lang": langs,
            "phrase": pa.array([" ".join(texts[at][: depth - 1]) for depth, at, _ in found], pa.string()),
            "a": pa.array([weight for _, _, weight in found], pa.int64()),
        }
        return pa.RecordBatch.from_pydict({**columns, "lang": columns["lang"].cast(pa.string())})

    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        routes = batch["route"].to_numpy()
        if sum(b.num_rows for b in held) < _SORT_ROWS or routes[0] == routes[-1]:
            continue
        cut = int(np.argmax(routes == routes[-1]))  # the last route may go on in the next batch
        yield phrases(pa.Table.from_batches([*held[:-1], batch.slice(0, cut)]))
        held = [batch.slice(cut)]
    if held:
        yield phrases(pa.Table.from_batches(held))


def phrase_counts(texts: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """Every word and every phrase of two to four words that occurs ``least`` times, each with
    ``lang``, ``phrase`` and its count ``a``.  ``texts`` holds ``lang`` and ``text`` without nulls."""
    spark = texts.sparkSession
    shared = spark.sparkContext.broadcast(_busy_slots(texts, least))

    def started(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        busy = shared.value
        for lang, numbers, known, slots in _by_lang(batches):
            follows = (slots >= 0) & (busy[slots >> 3] >> (slots & 7).astype(np.uint8) & 1).astype(bool)
            rows, uses = _suffixes(numbers, follows)
            written = known[rows]
            written[rows < 0] = b""
            suffixes = pa.array([b" ".join(r).rstrip(b" ") for r in written.tolist()], pa.binary()).cast(pa.string())
            langs = pa.array([lang]).take(pa.array(np.zeros(len(rows), np.int64)))
            yield pa.RecordBatch.from_arrays([langs, suffixes, pa.array(uses, pa.int64())], ["lang", "suffix", "uses"])

    path = fresh_location(spark, "suffixes")
    (
        texts.mapInArrow(started, "lang string, suffix string, uses long")
        .groupBy("lang", "suffix")
        .agg(F.sum("uses").alias("uses"))
        .write.parquet(path)
    )
    suffixes = spark.read.parquet(path)
    first = F.substring_index("suffix", " ", 1)
    words = suffixes.groupBy("lang", first.alias("phrase")).agg(F.sum("uses").alias("a"))
    phrases = (
        suffixes.where(F.contains("suffix", F.lit(" ")))
        .withColumn("route", F.xxhash64("lang", F.substring_index("suffix", " ", 2)))
        .repartition("route")
        .sortWithinPartitions("route")
        .mapInArrow(lambda batches: _sorted_phrases(batches, least), "lang string, phrase string, a long")
    )
    return words, phrases


def collocations(
    docs: DataFrame, least: int = 30, best: int = 2000, text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """The ``best`` phrases of every language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    Punctuation and line ends cut a text into pieces, spaces and tabs cut these into words; A-Z is lower-cased.
    A phrase has two to four words and occurs ``a`` times, at least ``least``.  It is cut in two where that gives
    the lowest score floor(2000000 a / (l + r)), with ``l`` and ``r`` the counts of both parts; of equal scores the first cut
    counts.  ``n`` is the number of words of the language.  A phrase inside a longer one that has 80 % of its
    occurrences is left out.  Equal scores are ordered by count, then by the phrase's bytes.

    A null language is ``und``, a null text is empty, repeated rows count each time, and texts of any length are
    read whole.  A language without such a phrase and an empty table give no rows; other columns are ignored.
    """
    texts = docs.select(F.coalesce(lang_col, F.lit("und")).alias("lang"), F.coalesce(text_col, F.lit("")).alias("text"))
    words, phrases = phrase_counts(texts, least)
    path = fresh_location(docs.sparkSession, "phrases")
    words.withColumn("size", F.lit(1)).union(phrases.withColumn("size", F.size(F.split("phrase", " ")))).write.parquet(path)
    counts = docs.sparkSession.read.parquet(path)
    totals = counts.where("size = 1").groupBy("lang").agg(F.sum("a").alias("n"))
    parts = counts.where(F.col("a") >= least)
    phrases = parts.where("size > 1")

    cuts = (
        phrases.withColumn("k", F.explode(F.expr("sequence(1, size - 1)")))
        .withColumn("first", F.expr("substring_index(phrase, ' ', k)"))
        .withColumn("rest", F.expr("substring_index(phrase, ' ', k - size)"))
        .join(parts.select("lang", F.col("phrase").alias("first"), F.col("a").alias("l")), ["lang", "first"])
        .join(parts.select("lang", F.col("phrase").alias("rest"), F.col("a").alias("r")), ["lang", "rest"])
        .withColumn("score", F.expr("CAST(2000000 AS DECIMAL(18, 0)) * CAST(a AS DECIMAL(19, 0)) div (l + r)"))
    )
    lowest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = F.expr(
        "flatten(transform(sequence(2, size - 1), long -> transform(sequence(1, size - long + 1), "
        "at -> array_join(slice(split(phrase, ' '), at, long), ' '))))"
    )
    longer = (
        phrases.where("size > 2")
        .select("lang", "a", F.explode(inner).alias("phrase"))
        .groupBy("lang", "phrase")
        .agg(F.max("a").alias("longer"))
    )
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (
        lowest.join(longer, ["lang", "phrase"], "left")
        .where("longer IS NULL OR 100 * longer < 80 * a")
        .withColumn("rank", F.row_number().over(order).cast("long"))
        .where(F.col("rank") <= best)
        .join(totals, "lang")
        .select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    )
