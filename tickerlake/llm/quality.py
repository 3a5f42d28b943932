"""Quality rules: counts of suspicious features, and a comparison of a text's
n-grams with trusted texts.

The words and word pairs of a text are hashed into buckets.  Two multinomials
over the buckets, one of trusted texts and one of the whole corpus, give every
bucket a log-likelihood ratio.  The mean ratio over a text's n-grams says
whether it reads more like the trusted texts than the corpus does; dividing by their number
makes long and short texts comparable.  Every document is
judged by the same fixed threshold, so a decision can be repeated and explained.

Everything runs on built-in functions: counts are aggregations over the
buckets, and only the ratios, one number per bucket, pass through the driver.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.text import SPACES, texts_by_id, words

BUCKETS = 65_536
# Trusted texts that the model is fitted on; chosen by the hash of their id.
TRUSTED_ROWS = 20_000
# N-grams that each bucket is taken to hold beside those seen, at equal odds.
PRIOR = 20.0
# Mean log-likelihood ratio per n-gram below which a text is rejected.
THRESHOLD = -0.12
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often (and in
    whatever nested lambda) the body uses it."""
    return F.transform(F.array(value), body)[0]


def _hashes(tokens: Column) -> Column:
    return F.transform(tokens, lambda w: F.xxhash64(w))


def _with_next(hashes: Column) -> Column:
    following = F.slice(hashes, 2, F.greatest(F.size(hashes) - 1, F.lit(0)))
    return F.arrays_zip(hashes.alias("word"), following.alias("next"))


def fit_ratios(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> list[float]:
    """The log-likelihood ratio of each bucket, trusted texts against all texts.

    ``trusted`` holds ids of trusted documents; at most :data:`TRUSTED_ROWS` of them
    are used.  :data:`PRIOR` draws the ratio of a bucket with few n-grams towards 0, so a
    small corpus rejects nothing for want of evidence."""
    some = (
        trusted.select(F.col(id_col).cast("long").alias("doc_id"))
        .where("doc_id IS NOT NULL")
        .distinct()
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(TRUSTED_ROWS)
        .withColumn("trusted", F.lit(1))
    )
    counts = (
        texts_by_id(docs, id_col, text_col)
        .join(F.broadcast(some), "doc_id", "left")
        # Every word beside the next one; the last has none.
        .select("trusted", F.explode(_let(_hashes(words(F.col("text"))), _with_next)).alias("pair"))
        .select(
            "trusted",
            F.explode(F.array("pair.word", F.when(F.col("pair.next").isNotNull(), F.xxhash64("pair.word", "pair.next")))).alias("ngram"),
        )
        .where("ngram IS NOT NULL")
        .select("trusted", F.pmod("ngram", F.lit(BUCKETS)).cast("int").alias("bucket"))
        .groupBy("bucket")
        .agg(F.count("*").alias("n"), F.count("trusted").alias("n_trusted"))
        .collect()
    )
    every, good = [0] * BUCKETS, [0] * BUCKETS
    for row in counts:
        every[row.bucket], good[row.bucket] = row.n, row.n_trusted
    part = sum(good) / max(1, sum(every))
    return [math.log((g + PRIOR) / (part * e + PRIOR)) for g, e in zip(good, every)]


def mean_ratio(hashes: Column, ratios: list[float]) -> Column:
    """The mean ratio over a text's n-grams; 0 without a word."""
    table = F.from_json(F.lit(json.dumps(ratios)), "array<double>")
    ratio = lambda h: F.get(table, F.pmod(h, F.lit(BUCKETS)).cast("int"))
    found = F.transform(
        hashes,
        lambda h, i: ratio(h) + F.when(i > 0, ratio(F.xxhash64(F.get(hashes, i - 1), h))).otherwise(0.0),
    )
    total = F.aggregate(found, F.lit(0.0), lambda acc, r: acc + r)
    return F.when(F.size(hashes) > 0, total / (2 * F.size(hashes) - 1)).otherwise(0.0)


def _places(windows: Column, repeated: Column) -> Column:
    """Where the repeated windows start, in order."""
    few = F.filter(
        F.transform(windows, lambda h, i: F.when(F.array_contains(repeated, h), i)), lambda i: i.isNotNull()
    )
    # With many different ones, looking each window up among them would take quadratic time.
    same = lambda a, b: F.coalesce(a["hash"] == b["hash"], F.lit(False))
    many = _let(
        F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("place")))),
        lambda s: F.sort_array(
            F.transform(
                F.filter(s, lambda w, i: same(F.get(s, i - 1), w) | same(F.get(s, i + 1), w)), lambda w: w["place"]
            )
        ),
    )
    return F.when(F.size(repeated) <= 50, few).otherwise(many)


def _repeated_words(hashes: Column) -> Column:
    """Words lying in three-word windows that occur more than once."""
    windows = F.transform(
        F.slice(hashes, 1, F.greatest(F.size(hashes) - 2, F.lit(0))),
        lambda h, i: F.xxhash64(h, F.get(hashes, i + 1), F.get(hashes, i + 2)),
    )

    def covered(places: Column) -> Column:
        gained = F.transform(places, lambda at, i: F.least(F.lit(3), F.coalesce(F.get(places, i + 1) - at, F.lit(3))))
        return F.aggregate(gained, F.lit(0), lambda acc, n: acc + n)

    def count(w: Column) -> Column:
        repeated = _let(
            F.sort_array(w), lambda s: F.array_distinct(F.filter(s, lambda h, i: F.coalesce(F.get(s, i + 1) == h, F.lit(False))))
        )
        return F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(
            _let(repeated, lambda r: _let(_places(w, r), covered))
        )

    return _let(windows, count)


def _repeated_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    return _let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found)))


def quality(text: Column, ratios: list[float], threshold: float = THRESHOLD) -> Column:
    """A struct of the counts, ``base_failed``, ``score`` and ``kept``."""
    text = F.coalesce(text, F.lit(""))

    def judged(tokens: Column) -> Column:
        return _let(_hashes(tokens), lambda hashes: verdict(tokens, hashes))

    def verdict(tokens: Column, hashes: Column) -> Column:
        counts = F.struct(
            F.size(tokens).cast("long").alias("n_words"),
            F.length(F.array_join(tokens, "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
            _repeated_lines(text).cast("long").alias("n_dup_lines"),
            _repeated_words(hashes).cast("long").alias("n_repeat_words"),
            mean_ratio(hashes, ratios).alias("score"),
        )
        return _let(
            counts,
            lambda c: _let(
                (c["n_words"] < MIN_WORDS) | (100 * c["n_repeat_words"] > MAX_REPEATED_PERCENT * c["n_words"]),
                lambda failed: F.struct(
                    *[c[k].alias(k) for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
                    failed.alias("base_failed"),
                    c["score"].alias("score"),
                    (~failed & (c["score"] >= threshold)).alias("kept"),
                ),
            ),
        )

    return _let(words(text), judged)


def judge_quality(docs: DataFrame, trusted: DataFrame, threshold: float = THRESHOLD, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with a struct column ``quality`` added (replacing one of that name).

    ``trusted`` holds the ids of trusted documents.  Null and blank texts have
    no words and fail.  Repeated rows are judged alike.  Without a trusted
    document every ratio follows the corpus alone and the counts decide."""
    ratios = fit_ratios(docs, trusted, id_col, text_col)
    return docs.withColumn("quality", quality(F.col(text_col), ratios, threshold))
