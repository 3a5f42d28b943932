"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target number of words.  A source whose target is 1.4 times
its size takes each document once for certain and needs another 0.4 of its
words.  Those come from a fixed-size sample: each document draws a uniform
number u from its id, is ranked by its random odds u / (1 - u) divided by its
inclusion odds p / (1 - p), and the smallest ranks are taken until the words
suffice.

The cut in the ranking is found without sorting a source: words are summed in
bins of the rank, and only the bin that holds the cut is ordered.
What leaves is one small row per source, so applying the mix needs no shuffle of texts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.llm.text import words
from tickerlake.operators.joins import join_small
from tickerlake.session import ensure_checkpoint_dir

RANK_BINS = 65_536


def source_targets(
    sizes: DataFrame, share: float, weights: Sequence[float], max_copies: float
) -> DataFrame:
    """``source``, ``source_size``, ``target`` for every source.

    Sources in code-point order (null last) take the weights in turn and share
    ``share`` times all sizes by them.  No target exceeds ``max_copies`` times its
    source's size; what is cut off goes to the others by weight.  At the end
    every source below its limit has the same target per weight, so the targets follow
    from one pass over the sources ordered by limit per weight.
    """
    everything = Window.partitionBy(F.lit(0))
    position = F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1
    limited = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.get(F.array(*map(F.lit, map(float, weights))), F.pmod(position, F.lit(len(weights)))))
        .withColumn("limit", F.col("source_size") * float(max_copies))
    )
    by_limit = everything.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) * float(share) - before) / rest
    free = F.when(F.col("level") * F.col("weight") < F.col("limit"), F.struct("place", "level"))
    return (
        limited.withColumn("level", level)
        .withColumn("place", F.row_number().over(by_limit))
        .withColumn("level", F.min(free).over(everything)["level"])
        .select(
            "source",
            "source_size",
            F.coalesce(F.least("limit", F.col("level") * F.col("weight")), F.col("limit")).alias("target"),
        )
    )


def _uniform(doc_id: Column, seed: int) -> Column:
    """A number in (0, 1) that depends on the id and the seed alone."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id), 12) + F.lit(0.5)) / F.lit(float(2**52))


def _rank(doc_id: Column, chance: Column, seed: int) -> Column:
    """The Pareto rank q, as q / (1 + q) so that it lies between 0 and 1."""
    u = _uniform(doc_id, seed)
    drawn, kept = u * (1 - chance), (1 - u) * chance
    return drawn / (drawn + kept)


def mixing_plan(
    sizes: DataFrame, share: float = 1.5, weights: Sequence[float] = (5, 2, 1), max_copies: float = 2, seed: int = 0
) -> DataFrame:
    """How each source enters the mix, from rows of ``doc_id, source, size``:
    its target, the ``certain`` copies of each document, the ``chance`` of one more
    and the last rank and id (``cut``) that get it."""
    targets = source_targets(sizes, share, weights, max_copies).select(
        "*",
        F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("copies"),
    )
    targets = targets.select(
        "source",
        "source_size",
        "target",
        F.floor("copies").cast("int").alias("certain"),
        (F.col("copies") - F.floor("copies")).alias("chance"),
    )
    # Null sources join by a flag beside the text, since null equals nothing in a join.
    key = [F.col("source").isNull().alias("no_source"), F.coalesce("source", F.lit("")).alias("source_key")]
    on = ["no_source", "source_key"]
    targets = targets.select("*", *key).checkpoint()
    ranked = (
        join_small(sizes.select("doc_id", "size", *key), targets.select(*on, "chance"), on)
        .where("chance > 0 AND size > 0")
        .withColumn("rank", _rank(F.col("doc_id"), F.col("chance"), seed))
        .withColumn("bin", F.floor(F.col("rank") * RANK_BINS))
    )
    needed = targets.select(*on, (F.col("target") - F.col("certain") * F.col("source_size")).alias("needed"))
    upto = Window.partitionBy(*on).orderBy("bin")
    bins = (
        ranked.groupBy(*on, "bin")
        .agg(F.sum("size").alias("words"))
        .withColumn("before", F.sum("words").over(upto) - F.col("words"))
        .join(needed, on)
        .where("before < needed AND needed <= before + words")
        .select(*on, "bin", (F.col("needed") - F.col("before")).alias("needed"))
    )
    in_order = Window.partitionBy(*on).orderBy("rank", "doc_id")
    cuts = (
        join_small(ranked, bins, [*on, "bin"])
        .withColumn("before", F.sum("size").over(in_order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
        .groupBy(*on)
        # The document across the limit is taken when that comes nearer to the target.
        .agg(
            F.max(F.when(F.col("before") + F.col("size") / 2 <= F.col("needed"), F.struct("rank", "doc_id"))).alias("cut"),
            F.first("bin").alias("bin"),
        )
        .select(*on, F.coalesce("cut", F.struct((F.col("bin") / RANK_BINS).alias("rank"), F.lit(None).cast("long").alias("doc_id"))).alias("cut"))
    )
    return targets.join(cuts, on, "left").drop("source")


def apply_mix(docs: DataFrame, plan: DataFrame, id_col: str = "doc_id", source_col: str = "source", seed: int = 0) -> DataFrame:
    """``docs`` with ``copies``, ``source_size`` and ``target`` added: how often
    the mix takes each document."""
    entry = F.struct("source_size", "target", "certain", "chance", "cut").alias("_mix")
    rank = F.struct(_rank(F.col(id_col), F.col("_mix.chance"), seed), F.col(id_col))
    extra = (F.col("_mix.chance") > 0) & (rank <= F.col("_mix.cut"))
    names = [c for c in docs.columns if c not in ("copies", "source_size", "target")]
    return join_small(
        docs.withColumns({"_no_source": F.col(source_col).isNull(), "_source_key": F.coalesce(source_col, F.lit(""))}),
        plan.select(F.col("no_source").alias("_no_source"), F.col("source_key").alias("_source_key"), entry),
        ["_no_source", "_source_key"],
    ).select(
        *names,
        (F.col("_mix.certain") + F.coalesce(extra, F.lit(False)).cast("int")).alias("copies"),
        F.col("_mix.source_size").alias("source_size"),
        F.col("_mix.target").alias("target"),
    )


def document_sizes(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``source`` and the number of words (``size``) of every row,
    written to the checkpoint folder because the plan reads it several times."""
    ensure_checkpoint_dir(docs.sparkSession)
    return docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.col(source_col).alias("source"),
        F.size(words(F.col(text_col))).cast("long").alias("size"),
    ).checkpoint()


def mix_sources(
    docs: DataFrame,
    share: float = 1.5,
    weights: Sequence[float] = (5, 2, 1),
    max_copies: float = 2,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """Every input row with ``copies``, the times the mix takes it, and its
    source's ``source_size`` and ``target`` in words.

    Null texts have no words.  A null source is a source of its own.  Rows
    repeated under one id draw the same number.  Documents without words and
    with a null id get the certain copies and, by their rank, one more.
    Columns of the input named like the three added ones are replaced.
    The same ids and seed give the same mix.
    """
    plan = mixing_plan(document_sizes(docs, id_col, source_col, text_col), share, weights, max_copies, seed)
    return apply_mix(docs, plan, id_col, source_col, seed)
